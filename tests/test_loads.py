"""Tests for incremental loads, including crash recovery."""

import random
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    assert_rows,
    day,
    get_physical_plan,
    stopping_at_commit,
)
from zonewright import Run
from zonewright.errors import BatchKeyError, CastError
from zonewright.jobs.loading.marks import load_legacy_leads
from zonewright.operators.audit import Audit
from zonewright.operators.changes import (
    ChangeCounts,
    replace_if_changed,
    replace_if_newer,
    incremental_filter,
    tag_inserts_and_updates,
)
from zonewright.operators.mapping import TargetColumn
from zonewright.plans.derived_tables import (
    GoldenRecords,
    GroupCounts,
    LookupSpec,
    refresh_lookups,
    with_lookups,
)
from zonewright.plans.loads import (
    IncrementalSpec,
    load_incremental_model,
    load_by_source_watermarks,
    load_typed,
    load_with_deletes,
    plan_changes,
    upsert_batch,
)
from zonewright.sources.scratch import materialize
from zonewright.sources.table import Table

TIMESTAMPED_SCHEMA = "k string, v int, at timestamp_ntz"
AMOUNTS_SPEC = IncrementalSpec(
    "k", "at", [TargetColumn("k"), TargetColumn("amount", "NUMBER"), TargetColumn("at")]
)


def load_with_crash_and_resume(load_fn, batches, crash_at_commit):
    """Load each batch in its own run. Crash the last run before the given commit, then resume and replay it."""
    *earlier_loads, last_load = [
        (batch, Run(f"b{batch_number}"))
        for batch_number, batch in enumerate(batches, start=1)
    ]
    for batch, run in earlier_loads:
        load_fn(batch, run)
    with stopping_at_commit(crash_at_commit), pytest.raises(SimulatedCrash):
        load_fn(*last_load)
    load_fn(*last_load)
    load_fn(*last_load)


@pytest.fixture
def offered(frame):
    return frame(
        TIMESTAMPED_SCHEMA,
        ("A", 9, day(2)),
        ("B", 20, day(4)),
        ("C", 30, day(3)),
        ("D", 40, day(5)),
        ("E", 50, None),
    )


def test_only_rows_strictly_above_watermark_are_loaded_and_audited(
    warehouse, frame, offered
):
    table = warehouse.table("t")
    upsert_batch(
        table,
        frame(TIMESTAMPED_SCHEMA, ("A", 1, day(1)), ("B", 2, day(3))),
        "k",
        Run("b1", day(10)),
        Audit("zone"),
    )
    for run in (Run("b2", day(20)), Run("replay")):
        upsert_batch(
            table,
            incremental_filter(offered, table.read(), "at"),
            "k",
            run,
            Audit("zone"),
        )
    assert_rows(
        table.read(),
        ("A", 1, day(1), "b1", day(10), "b1", day(10), 1),
        ("B", 20, day(4), "b1", day(10), "b2", day(20), 2),
        ("D", 40, day(5), "b2", day(20), "b2", day(20), 1),
    )


def test_incremental_filter_keeps_all_rows_without_watermark(frame, offered):
    for target_df in (
        None,
        frame(TIMESTAMPED_SCHEMA),
        frame(TIMESTAMPED_SCHEMA, ("Z", 0, None)),
    ):
        assert incremental_filter(offered, target_df, "at").count() == 5


def test_watermark_filter_is_pushed_down_and_applies_lookback(frame, offered):
    target_df = frame(TIMESTAMPED_SCHEMA, ("Z", 0, day(4)))
    recent_df = incremental_filter(
        materialize(offered), target_df, "at", lookback=timedelta(days=1)
    )
    assert "GreaterThan(at," in get_physical_plan(recent_df)
    assert_rows(recent_df.select("k"), ("B",), ("D",))


def test_null_key_is_always_tagged_as_insert(frame):
    target_df = frame("k string", ("a",), (None,))
    batch_df = frame("k string", ("a",), ("A",), (None,))
    assert_rows(
        tag_inserts_and_updates(batch_df, target_df, "k"),
        ("a", "update"),
        ("A", "insert"),
        (None, "insert"),
    )


def test_plan_changes_scans_target_once(warehouse, offered):
    table = warehouse.table("t")
    upsert_batch(table, offered, "k", Run(), Audit())
    assert (
        get_physical_plan(
            plan_changes(table, offered, "k", Run(), Audit(), replace_if_newer(["at"]))
        ).count("FileScan")
        == 1
    )


def test_upsert_skips_unchanged_rows(warehouse, frame):
    table = warehouse.table("t")
    schema = "k int, v string"
    upsert_batch(table, frame(schema, (1, None), (2, None), (3, "a")), "k", Run())
    batch_df = frame(schema, (1, None), (2, ""), (3, "A"), (4, None))
    assert upsert_batch(
        table, batch_df, "k", Run(), replace=replace_if_changed(["v"])
    ) == ChangeCounts(inserted=1, updated=2)
    assert (
        upsert_batch(table, batch_df, "k", Run(), replace=replace_if_changed(["v"]))
        == ChangeCounts()
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_upsert_keeps_latest_row_regardless_of_batch_order(warehouse, frame, order):
    batches = [
        [("A", 1, None), ("B", 1, day(9))],
        [("A", 2, day(1)), ("B", 2, day(2))],
        [("A", 0, day(1))],
    ]
    table = warehouse.table("t")
    for batch_index in order:
        upsert_batch(
            table,
            frame(TIMESTAMPED_SCHEMA, *batches[batch_index]),
            "k",
            Run(),
            replace=replace_if_newer(["at", "v"]),
        )
    assert_rows(table.read(), ("A", 2, day(1)), ("B", 1, day(9)))


@pytest.mark.parametrize("commit", [1, 2])
def test_incremental_model_logs_each_cast_failure_once(warehouse, frame, commit):
    def load(rows, run):
        source_df = frame("k string, amount string, at int", *rows)
        load_incremental_model(
            source_df,
            warehouse.table("t"),
            warehouse.table("unreadable"),
            AMOUNTS_SPEC,
            run,
        )

    load_with_crash_and_resume(
        load,
        [[("A", "1.5", 1)], [("A", "$3k", 2), ("B", None, 2), ("late", "n/a", 1)]],
        commit,
    )
    assert_rows(warehouse.read("t"), ("A", None, 2), ("B", None, 2))
    assert_rows(
        warehouse.read("unreadable").select("batch_id", "k", "original_text.amount"),
        ("b2", "A", "$3k"),
    )


def test_incremental_job_pushes_down_watermark_filter(spark, tiny_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with mock.patch.object(
        Table, "prepare_upsert", autospec=True, side_effect=Table.prepare_upsert
    ) as upsert_spy:
        load_legacy_leads(spark, tiny_data)
    pushed_down = [
        "GreaterThan(sfk_record_update_dt" in get_physical_plan(call.args[1])
        for call in upsert_spy.call_args_list
    ]
    assert pushed_down == [False, True]


def test_rejected_incremental_load_writes_nothing(warehouse, frame):
    source_df = frame("k string, amount string, at int", ("A", "n/a", 1), ("A", "2", 2))
    with pytest.raises(BatchKeyError):
        load_incremental_model(
            source_df,
            warehouse.table("t"),
            warehouse.table("unreadable"),
            AMOUNTS_SPEC,
            Run(),
        )
    assert not warehouse.table("t").exists and not warehouse.table("unreadable").exists


def test_strict_typed_load_fails_before_writing(warehouse, frame):
    source_df = frame("k int, flag string", (1, " yes"), (2, "on"), (3, None))
    contract = [TargetColumn("flag", "BOOLEAN")]
    clean_table = warehouse.table("clean")
    rejected_table = warehouse.table("rejected")
    with pytest.raises(CastError, match="flag"):
        load_typed(source_df, contract, clean_table, rejected_table, strict=True)
    assert not clean_table.exists and not rejected_table.exists
    load_typed(source_df, contract, clean_table, rejected_table)
    assert_rows(clean_table.read(), (1, True), (3, None))
    assert_rows(
        rejected_table.read().select("k", "failed_columns", "original_text.flag"),
        (2, "flag", "on"),
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_watermarks_are_independent_per_source_system(warehouse, frame, commit):
    def load(rows_by_system, run):
        source_dfs = {
            system: frame("k string, at int", *rows)
            for system, rows in rows_by_system.items()
        }
        load_by_source_watermarks(
            warehouse.table("t"), warehouse.table("log"), source_dfs, "k", "at", run
        )

    load_with_crash_and_resume(
        load,
        [{"x": [("A", 9)], "y": []}, {"x": [("A", 10), ("B", 9)], "y": [("A", 1)]}],
        commit,
    )
    assert_rows(
        warehouse.read("log"),
        ("b1", "x", None, 9, 1, 1, 0, 0, 1),
        ("b1", "y", None, None, 0, 0, 0, 0, 0),
        ("b2", "x", 9, 10, 2, 0, 1, 1, 1),
        ("b2", "y", None, 1, 1, 1, 0, 0, 1),
    )
    assert_rows(warehouse.read("t"), ("A", 10, "x"), ("A", 1, "y"))


@pytest.fixture
def shuffled_batches():
    """Return three batches of ``(k, version, grp, deleted)`` rows, with each key's versions in random order."""
    rng = random.Random(7)
    versions = {key: rng.sample(range(3), 3) for key in range(150)}
    groups = [None, "hot", "hot", *"abcdefghijklmnopqrstuvwxyz", *map(str, range(90))]
    batches = [
        [
            (
                key,
                versions[key][batch_index],
                rng.choice(groups),
                rng.choice([True, False, None]),
            )
            for key in keys
        ]
        for batch_index, keys in enumerate(
            rng.sample(range(150), 110) for _ in range(3)
        )
    ]
    deleted_and_restored = [
        (150, batch_index, "hot", batch_index == 1) for batch_index in range(3)
    ]
    return [[*batch, row] for batch, row in zip(batches, deleted_and_restored)]


VERSION_SCHEMA = "k int, version int, grp string, deleted boolean"


def compute_expected_states(batches):
    """Yield the highest-version row per key after each batch."""
    latest_by_key = {}
    for batch in batches:
        latest_by_key = latest_by_key | {
            row[0]: row
            for row in batch
            if row[0] not in latest_by_key or row[1] > latest_by_key[row[0]][1]
        }
        yield latest_by_key


@pytest.mark.parametrize("commit", [1, 2])
def test_deletes_restores_and_late_rows_match_reference_implementation(
    warehouse, frame, shuffled_batches, commit
):
    def load(rows, run):
        tables = warehouse.table("live"), warehouse.table("deletions")
        load_with_deletes(
            *tables,
            frame(VERSION_SCHEMA, *rows),
            "k",
            ["version"],
            F.col("deleted"),
            run,
        )

    load_with_crash_and_resume(load, shuffled_batches, commit)
    live_rows, inserted_by, insert_counts = {}, {}, Counter()
    for batch_number, state in enumerate(
        compute_expected_states(shuffled_batches), start=1
    ):
        previous_rows, live_rows = live_rows, {
            key: row for key, row in state.items() if not row[3]
        }
        inserted_by.update(
            dict.fromkeys(live_rows.keys() - previous_rows, f"b{batch_number}")
        )
        insert_counts.update(live_rows.keys() - previous_rows)
    assert_rows(
        warehouse.read("live"),
        *[
            (*row, inserted_by[key], insert_counts[key])
            for key, row in live_rows.items()
        ],
    )
    assert max(insert_counts.values()) == 2


@pytest.mark.parametrize("commit", [1, 2])
def test_incremental_group_counts_match_full_recount(
    warehouse, frame, shuffled_batches, commit
):
    def load(rows, run):
        tables = warehouse.table("records"), warehouse.table("totals", "batch_id")
        batch_df = frame(VERSION_SCHEMA, *rows).withColumn(
            "live", F.expr("deleted IS NOT TRUE")
        )
        GroupCounts(*tables, "k", ["version"], ["grp"], "live").refresh(batch_df, run)

    load_with_crash_and_resume(load, shuffled_batches, commit)
    expected, counts = [], Counter()
    for batch_number, state in enumerate(
        compute_expected_states(shuffled_batches), start=1
    ):
        previous_counts, counts = counts, Counter(
            row[2] for row in state.values() if not row[3]
        )
        expected += [
            (
                f"b{batch_number}",
                group,
                counts[group],
                counts[group] - previous_counts[group],
            )
            for group in previous_counts | counts
        ]
    assert_rows(warehouse.read("totals"), *expected)


@pytest.mark.parametrize("commit", [1, 2])
def test_refreshed_golden_records_match_full_rebuild(
    warehouse, frame, shuffled_batches, commit
):
    def load(rows, run):
        tables = (warehouse.table("records"), warehouse.table("golden"))
        rules = {"size": F.count("*")}
        GoldenRecords(*tables, "k", ["version"], "grp", rules).refresh(
            frame(VERSION_SCHEMA, *rows), run
        )

    load_with_crash_and_resume(load, shuffled_batches, commit)
    *_, previous_sizes, final_sizes = [
        Counter(row[2] for row in state.values() if row[2])
        for state in compute_expected_states(shuffled_batches)
    ]
    assert_rows(warehouse.read("golden").select("grp", "size"), *final_sizes.items())
    assert (
        previous_sizes.keys() - final_sizes.keys()
    ), "the last batch should empty some entity"


def test_refresh_lookups_reports_changed_values_and_is_idempotent(warehouse, frame):
    def make_lookups(*rows):
        return [
            LookupSpec(
                "name",
                by="ref",
                rows=frame("id int, label string", *rows),
                key="id",
                value="label",
            )
        ]

    table = warehouse.table("t")
    table.replace(
        with_lookups(
            frame("k int, ref int", *[(n, n) for n in range(4)]),
            make_lookups((0, "same"), (1, "old")),
        )
    )
    updated_lookups = make_lookups((0, "same"), (1, "new"), (2, "late"), (3, None))
    changed_df = refresh_lookups(table, "k", updated_lookups, Run())
    assert_rows(
        changed_df.select("k", "previous.name", "name"),
        (1, "old", "new"),
        (2, None, "late"),
    )
    assert_rows(
        table.read().select("k", "name"),
        (0, "same"),
        (1, "new"),
        (2, "late"),
        (3, None),
    )
    assert_rows(refresh_lookups(table, "k", updated_lookups, Run()))
