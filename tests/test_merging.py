"""Tests for merge rules, overlays, provenance and conflict reports."""

import pytest

from tests.support import assert_rows, get_physical_plan
from zonewright.functions.merge_rules import (
    PrecedenceTier,
    merge_max,
    merge_min,
    merge_precedence,
    build_tiers,
)
from zonewright.operators.joins import overlay_existing
from zonewright.operators.merging import (
    SYSTEM,
    majority_vote,
    merge_group_by,
    build_provenance,
    count_system_conflicts,
)

CRM_THEN_ERP = build_tiers(SYSTEM, ["crm", "erp"])


@pytest.fixture
def records(frame):
    return frame(
        f"key int, {SYSTEM} string, source_system_record_id string, name string, amount int",
        (1, "crm", "a", "Acme", 10),
        (1, "erp", "b", " ACME", 30),
        (2, "crm", "c", None, 5),
        (2, "erp", "d", "Bolt", None),
        (3, "web's", "e", "Core", 7),
        (4, "crm", "f", "Dune", 1),
        (4, "crm", "h", "Dyne", 2),
        (4, "crm", "g", "Dyne", 2),
    )


def test_merge_rules_use_single_shuffle(records):
    rules = {
        "most": merge_max("amount"),
        "least": merge_min("amount"),
        "name": merge_precedence("name", CRM_THEN_ERP),
    }
    merged_df = merge_group_by(records, "key", rules)
    assert get_physical_plan(merged_df).count("Exchange") == 1
    assert_rows(
        merged_df,
        (1, 30, 10, "Acme"),
        (2, 5, 5, "Bolt"),
        (3, 7, 7, None),
        (4, 2, 1, "Dyne"),
    )


@pytest.mark.parametrize(
    ("tiers", "amounts"),
    [
        (
            [
                PrecedenceTier(SYSTEM, "crm", "sum", precedence=2),
                PrecedenceTier(SYSTEM, "erp", precedence=1),
            ],
            [30, 5, None, 5],
        ),
        (
            [PrecedenceTier(SYSTEM, "crm", "min"), PrecedenceTier(SYSTEM, "erp")],
            [10, 5, None, 1],
        ),
        (
            [
                PrecedenceTier(SYSTEM, "erp", "count"),
                PrecedenceTier(SYSTEM, "crm", "count"),
            ],
            [1, 0, 0, 0],
        ),
        (
            [PrecedenceTier("name", "Dune"), PrecedenceTier(SYSTEM, "web's")],
            [None, None, 7, 1],
        ),
    ],
    ids=[
        "by_precedence",
        "ties_in_list_order",
        "count_never_falls_through",
        "own_columns_and_any_text",
    ],
)
def test_precedence_tiers(records, tiers, amounts):
    assert_rows(
        merge_group_by(records, "key", {"amount": merge_precedence("amount", tiers)}),
        *enumerate(amounts, 1),
    )


@pytest.mark.parametrize(
    ("prefer", "names"),
    [
        ("existing", ["Old Acme", "Bolt", "Core", "Dyne"]),
        ("incoming", ["Acme", "Bolt", None, "Dyne"]),
    ],
)
def test_precedence_with_existing_row_overlay(frame, records, prefer, names):
    existing_df = frame(
        f"key int, {SYSTEM} string, name string",
        (1, "crm", "Old Acme"),
        (3, "crm", None),
    )
    overlaid_df = overlay_existing(
        records, existing_df, "key", [SYSTEM, "name"], prefer
    )
    assert_rows(
        merge_group_by(
            overlaid_df, "key", {"name": merge_precedence("name", CRM_THEN_ERP)}
        ),
        *enumerate(names, 1),
    )


def test_majority_vote_ignores_nulls_and_breaks_ties_by_min_value(records):
    assert_rows(
        majority_vote(records, "key", "name"),
        (1, " ACME", 1),
        (2, "Bolt", 1),
        (3, "Core", 1),
        (4, "Dyne", 2),
    )


def test_provenance_reports_min_record_id_with_winning_value(records):
    assert_rows(
        build_provenance(records, "key", {"name": ["crm", "erp"]}),
        (1, "name", "Acme", "crm", "a", 2, 2),
        (2, "name", "Bolt", "erp", "d", 1, 1),
        (4, "name", "Dyne", "crm", "g", 3, 2),
    )


def test_conflict_counts_include_systems_without_shared_keys(records):
    assert_rows(
        count_system_conflicts(records, "key", ["name"], ["web's", "crm", "erp"]),
        ("name", "crm", "erp", 1, 0, 1, 0, 0.0),
        ("name", "crm", "web's", 0, 0, 0, 0, None),
        ("name", "erp", "web's", 0, 0, 0, 0, None),
    )
