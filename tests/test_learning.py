"""Tests for trained models, evaluated on held-out rows. The person records generated here are synthetic."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from string import ascii_lowercase
from unittest import mock

import pytest

from tests.raw_data import write_tables
from tests.support import bag
from zonewright.errors import LoadError
from zonewright.jobs.mastering.golden_contacts import learn_source_precedence
from zonewright.jobs.mastering.identity import probabilistic_record_linkage
from zonewright.jobs.mastering.matching import learned_lead_matching
from zonewright.jobs.raw import RawTables
from zonewright.jobs.reporting.predictions import (
    impute_lead_segment,
    lead_conversion_score,
)
from zonewright.jobs.schedule import APRIL
from zonewright.learning import comparison
from zonewright.learning.classifier import Classifier
from zonewright.learning.comparison import (
    FIELDS,
    candidate_pairs,
    normalize_fields,
    compare_pairs,
)
from zonewright.learning.linkage import link_records
from zonewright.learning.reliability import propose_precedence
from zonewright.plans.spec import ColumnMapping

PERSON_SCHEMA = ", ".join(f"{name} string" for name in ("label", *FIELDS))


def collect_latest_rows(spark, data_dir, entity):
    return {row.id: row for row in RawTables(spark, data_dir).latest(entity).collect()}


def get_recent_lead_ids(spark, data_dir):
    return {
        lead_id
        for lead_id, row in collect_latest_rows(spark, data_dir, "lead").items()
        if (row.createddate or APRIL.min) >= APRIL
    }


def success_rate(outcomes):
    assert len(outcomes) >= 100
    return sum(outcomes) / len(outcomes)


def test_conversion_score_meets_minimum_auc_on_recent_leads(spark, small_data):
    rows = lead_conversion_score(spark, small_data).collect()
    negative_scores = sorted(
        row.conversion_score for row in rows if row.converted is False
    )
    positive_scores = [row.conversion_score for row in rows if row.converted]
    assert (
        success_rate(
            [
                (bisect_left(negative_scores, x) + bisect_right(negative_scores, x))
                / 2
                / len(negative_scores)
                for x in positive_scores
            ]
        )
        >= 0.68
    )


def test_segment_imputation_meets_minimum_accuracy_on_recent_leads(spark, small_data):
    rows = impute_lead_segment(spark, small_data).collect()
    assert (
        success_rate(
            [
                row.predicted_segment == row.known_segment
                for row in rows
                if row.known_segment
            ]
        )
        >= 0.75
    )


def test_legacy_matching_meets_minimum_accuracy_on_recent_leads(spark, small_data):
    leads = collect_latest_rows(spark, small_data, "lead")
    legacy_leads = collect_latest_rows(spark, small_data, "legacy_lead")
    matches = learned_lead_matching(spark, small_data).collect()
    id_pairs = [(row.legacy_id, leads[row.lead_id].bf_leadid__c) for row in matches]
    assert (
        success_rate(
            [
                predicted_id == true_id
                for predicted_id, true_id in id_pairs
                if true_id in legacy_leads
            ]
        )
        >= 0.88
    )


@pytest.fixture(scope="module")
def without_answers(spark, odd_data, tmp_path_factory):
    """Write a copy of the edge-case tables with the target labels of recent leads masked."""
    recent_ids = get_recent_lead_ids(spark, odd_data)
    masked_labels = {
        "isconverted": True,
        "leadersegment__c": "hidden",
        "bf_leadid__c": "hidden",
    }

    def mask_labels(table_name, rows):
        return [
            (
                row | masked_labels
                if table_name == "lead_landing" and row["id"] in recent_ids
                else row
            )
            for row in rows
        ]

    return write_tables(
        odd_data, tmp_path_factory.mktemp("without_answers"), mask_labels
    )


@pytest.mark.parametrize(
    "job", [lead_conversion_score, impute_lead_segment, learned_lead_matching]
)
def test_edge_case_leads_are_scored_without_label_leakage(
    spark, odd_data, without_answers, job
):
    results = [
        job(spark, data_dir).collect() for data_dir in (odd_data, without_answers)
    ]
    original_scores, masked_scores = [
        {row[0]: row[-1] for row in rows} for rows in results
    ]
    assert original_scores.keys() >= get_recent_lead_ids(spark, odd_data)
    assert original_scores == pytest.approx(masked_scores, abs=1e-6)
    allow_null = job is learned_lead_matching
    assert all(
        allow_null if score is None else 0 <= score <= 1
        for score in original_scores.values()
    )


def test_classifier_handles_single_class_and_unseen_values_but_requires_labels(frame):
    train_df = frame("f string, y string", ("a", "only"), (None, "only"), ("b", None))
    predictions_df = Classifier.fit(train_df, ["f"], "y").predict(
        frame("f string", ("unseen",), (None,))
    )
    assert {row.predicted for row in predictions_df.collect()} == {"only"}
    with pytest.raises(LoadError):
        Classifier.fit(train_df.filter("y IS NULL"), ["f"], "y")


def test_unsupervised_linkage_recovers_known_cross_system_links(spark, small_data):
    rows = probabilistic_record_linkage(spark, small_data).collect()
    entity_ids = {
        (row.source_system_name, row.source_system_record_id): row.entity_id
        for row in rows
    }
    leads = collect_latest_rows(spark, small_data, "lead").values()
    known_links = [(("sfdc", lead.id), ("legacy", lead.bf_leadid__c)) for lead in leads]
    assert (
        success_rate(
            [
                entity_ids[lead_key] == entity_ids[legacy_key]
                for lead_key, legacy_key in known_links
                if legacy_key in entity_ids
            ]
        )
        >= 0.9
    )
    entity_sizes = Counter(entity_ids.values())
    assert all(row.entity_size == entity_sizes[row.entity_id] for row in rows)


def test_unsupervised_linkage_does_not_merge_colleagues(frame):
    rng = random.Random(8)

    def generate_word():
        return "".join(rng.choices(ascii_lowercase, k=8))

    def add_noise(value):
        return rng.choices(
            [value, value.upper(), value[:-1], None], weights=[14, 2, 2, 2]
        )[0]

    companies = [
        (f"{generate_word()} Ltd", str(rng.randrange(10**9, 10**10)))
        for _ in range(150)
    ]
    rows = []
    for person_id in range(600):
        company, company_phone = rng.choice(companies)
        phone = (
            company_phone if person_id % 10 == 0 else str(rng.randrange(10**9, 10**10))
        )
        attributes = (
            generate_word(),
            generate_word(),
            company,
            f"{generate_word()}@made-up.example",
            phone,
            rng.choice(["Peru", "Chad"]),
        )
        rows += [
            (f"{person_id}/{copy_index}", *map(add_noise, attributes))
            for copy_index in range(rng.randint(1, 3))
        ]
    linked_rows = (
        link_records(normalize_fields(frame(PERSON_SCHEMA, *rows)), "label")
        .select("label", "entity_id")
        .collect()
    )

    def count_pairs(group_ids):
        return sum(size * (size - 1) for size in Counter(group_ids).values())

    person_ids = [label.partition("/")[0] for label, _ in linked_rows]
    entity_ids = [entity_id for _, entity_id in linked_rows]
    assert count_pairs(zip(person_ids, entity_ids)) >= 0.97 * max(
        count_pairs(person_ids), count_pairs(entity_ids)
    )


def test_candidate_pairs_are_bounded_when_all_records_share_a_value(frame):
    shared_values = ("firm", "same@made-up.example", None, None)
    records_df = frame(
        PERSON_SCHEMA, *[(str(n), f"f{n}", f"l{n}", *shared_values) for n in range(500)]
    )
    assert candidate_pairs(records_df, records_df).count() <= 2 * 500


@pytest.mark.parametrize("colleagues", [10, 50, 2000])
def test_blocking_pairs_misspelled_duplicates_with_shared_surname_and_company(
    frame, colleagues
):
    rng = random.Random(colleagues)
    names = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(colleagues)]
    typo_fns = [
        lambda name: name[1:],
        lambda name: f"{name[:3]}#{name[4:]}",
        lambda name: name[1::-1] + name[2:],
    ]

    def make_people_df(first_names):
        rows = [
            (first_name, "smith", "firm", f"{first_name}@made-up.example", None, None)
            for first_name in first_names
        ]
        return frame(PERSON_SCHEMA, *[(name, *row) for name, row in zip(names, rows)])

    left_df = make_people_df([rng.choice(typo_fns)(name) for name in names])
    right_df = make_people_df(names)
    comparisons = compare_pairs(
        candidate_pairs(left_df, right_df), left_df, right_df, "label"
    ).collect()
    assert {row.label_a for row in comparisons if row.label_a == row.label_b} == set(
        names
    )
    assert len(comparisons) <= 10 * colleagues


def make_similar_contacts(count):
    """Generate synthetic contacts that share only a surname and company."""
    rng = random.Random(count)
    names = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(count)]
    return [
        (name, name, "smith", "acme", f"{name}@made-up.example", name[::-1], None)
        for name in names
    ]


@pytest.mark.parametrize(("count", "options"), [(17, {}), (60, {"tile_records": 7})])
def test_noisy_record_is_paired_with_every_variant_in_oversized_block(
    frame, count, options
):
    person = ("michael", "smith", "acme", "michael@made-up.example")
    variants = [(f"variant {n}", *person, f"555{n:04}", None) for n in range(count)]
    query_rows = [
        ("misspelt", "micheal", "smith", "acme", "micheal@made-up.example", None, None),
        ("initial", "m", "smith", "acme", None, None, None),
        ("moved", "michael", "smith", "acme", "other@made-up.example", None, None),
        ("mailbox", "micheal", None, None, "michael@made-up.example", None, None),
    ]
    left_df = frame(PERSON_SCHEMA, *query_rows)
    right_df = frame(PERSON_SCHEMA, *variants, *make_similar_contacts(200))
    comparisons = compare_pairs(
        candidate_pairs(left_df, right_df, **options), left_df, right_df, "label"
    ).collect()
    assert {(row.label_a, row.label_b) for row in comparisons} >= {
        (a[0], b[0]) for a in query_rows for b in variants
    }


def test_sparse_non_conflicting_record_is_paired_in_oversized_block(frame):
    left_df = frame(
        PERSON_SCHEMA,
        ("ann", "ann", "smith", "acme", "ann@made-up.example", None, None),
    )
    right_df = frame(
        PERSON_SCHEMA,
        ("sparse", None, "smith", "acme", None, None, None),
        *make_similar_contacts(200),
    )
    comparisons = compare_pairs(
        candidate_pairs(left_df, right_df), left_df, right_df, "label"
    ).collect()
    assert "sparse" in {row.label_b for row in comparisons}


def test_record_outside_oversized_blocks_is_shuffled_under_five_blocking_keys(frame):
    unrelated_rows = [
        (name, name, name, name[::-1], email, phone, "peru")
        for name, *_, email, phone, _ in make_similar_contacts(50)
    ]
    records_df = frame(PERSON_SCHEMA, *unrelated_rows)
    with mock.patch.object(
        comparison, "lookup_join", wraps=comparison.lookup_join
    ) as join_spy:
        pairs_df = candidate_pairs(records_df, records_df)
    assert max(call.args[0].count() for call in join_spy.call_args_list) == 5 * 50
    assert [a == b for a, b in pairs_df.collect()] == [True] * 50


def test_oversized_block_yields_same_pairs_in_single_task_and_distributed(frame):
    rng = random.Random(3)
    first_names = ["michael", "micheal", "m", "maria", "marie", "ann", None]
    field_choices = (
        first_names,
        ["smith", "smyth", None],
        ["acme", "acne"],
        ["m@made-up.example", None],
        ["5550001", None],
    )
    rows = [
        (str(n), *map(rng.choice, field_choices), rng.choice(["peru", "chad", None]))
        for n in range(80)
    ]
    records_df = frame(PERSON_SCHEMA, *rows)
    copy_df = frame(PERSON_SCHEMA, *rows)
    single_task_pairs = bag(candidate_pairs(records_df, records_df, block_size=4))
    assert single_task_pairs == bag(
        candidate_pairs(records_df, copy_df, block_size=4, tile_records=4)
    )
    assert 80 < len(single_task_pairs) < len({row[1:] for row in rows}) ** 2


def test_propose_precedence_ranks_source_systems_by_reliability(frame):
    rng = random.Random(9)
    accuracy = {"poor": 0.6, "good": 0.95, "fair": 0.8}
    rows = [
        (
            key,
            system,
            "true" if rng.random() < probability else f"wrong {rng.random()}",
            None,
        )
        for key in range(2_000)
        for system, probability in accuracy.items()
        if rng.random() < 0.9
    ]
    records_df = frame(
        "k int, source_system_name string, v string, never string", *rows
    )
    report = (
        propose_precedence(records_df, "k", ["v", "never"], list(accuracy))
        .filter("attribute = 'v'")
        .collect()
    )
    assert {row.source_system_name: row.reliability for row in report} == pytest.approx(
        accuracy, abs=0.03
    )
    tiers = ColumnMapping("v", 1, "VARCHAR", merge_rule=report[0].merge_rule).rule()
    assert [tier.comparison_value for tier in tiers] == ["good", "fair", "poor"]


def test_merge_rule_covers_all_source_systems_for_each_attribute(spark, odd_data):
    for row in learn_source_precedence(spark, odd_data).collect():
        assert (
            json.loads(row.merge_rule)[row.precedence - 1]["comparison_value"]
            == row.source_system_name
        )
        assert 0 < row.reliability < 1 and row.confirmed <= row.compared
