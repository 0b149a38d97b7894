"""Tests for staging landed record versions and mapping them to target columns."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import NumberFormatException

from tests.support import assert_rows, bag, day, get_physical_plan
from zonewright.errors import SchemaError
from zonewright.operators.mapping import (
    TargetColumn,
    cast_to_contract,
    select_curated_columns,
    run_source_query,
    fill_unmapped,
    filter_source,
    map_columns,
    normalize_column_names,
    select_by_ordinal,
    add_surrogate_key,
    union_sources,
)
from zonewright.operators.staging import get_latest_per_key
from zonewright.plans.models import StagingSpec, staging_model
from zonewright.sources.scratch import materialize

ORDER_COLUMNS = ["updated", "loaded"]


@pytest.fixture
def landed(frame):
    rows = [
        ("L1", "New", 1, 1),
        ("L1", "Working", 2, 2),
        ("L2", "New", 2, 2),
        ("L2", "Qualified", 2, 3),
        ("L3", "Undated", None, 3),
        ("L3", "New", 1, 1),
        ("l3", "Closed", 1, 1),
        (None, "Orphan1", 1, 1),
        (None, "Orphan2", 2, 2),
    ]
    timestamped_rows = [
        (key, status, day(updated), day(loaded))
        for key, status, updated, loaded in rows
    ]
    return frame(
        "id string, status string, updated timestamp_ntz, loaded timestamp_ntz",
        *timestamped_rows,
    )


@pytest.mark.parametrize(
    ("nulls", "status_of_l3"), [("last", "New"), ("first", "Undated")]
)
def test_latest_row_per_key(landed, nulls, status_of_l3):
    assert dict(
        get_latest_per_key(landed, "id", ORDER_COLUMNS, nulls)
        .select("id", "status")
        .collect()
    ) == {
        "L1": "Working",
        "L2": "Qualified",
        "L3": status_of_l3,
        "l3": "Closed",
        None: "Orphan2",
    }


def test_rank_column_is_included_only_when_requested(landed):
    assert get_latest_per_key(landed, "id", ORDER_COLUMNS).columns == landed.columns
    assert bag(
        get_latest_per_key(landed, "id", ORDER_COLUMNS, rank_column="rnk").select("rnk")
    ) == {(1,): 5}


def test_partial_deduplication_runs_before_shuffle(landed):
    assert (
        "Partial"
        in get_physical_plan(get_latest_per_key(landed, "id", ORDER_COLUMNS)).partition(
            "Exchange"
        )[2]
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "A", None]), st.none() | st.integers(0, 3)),
        min_size=4,
    )
)
def test_latest_per_key_returns_max_version_and_is_idempotent(frame, versions):
    rows = [(key, timestamp, seq) for seq, (key, timestamp) in enumerate(versions)]
    expected_by_key = {
        row[0]: row
        for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2]))
    }
    latest_df = get_latest_per_key(
        frame("id string, stamp int, number int", *rows, *reversed(rows)),
        "id",
        ["stamp", "number"],
    )
    assert_rows(
        get_latest_per_key(latest_df, "id", ["stamp", "number"]),
        *expected_by_key.values(),
    )


def test_staging_model_drops_null_keys_and_records_lineage(landed):
    staged_df = staging_model(
        landed, StagingSpec("crm", "leads", "id", ORDER_COLUMNS, columns=["status"])
    )
    assert staged_df.count() == 4
    assert_rows(
        staged_df.filter("id = 'L2'"),
        ("L2", "Qualified", day(2), day(3), "crm", "leads", "L2", day(2)),
    )


def test_staging_wide_table_uses_single_shuffle_and_prunes_columns(spark):
    columns = [f"c{i}" for i in range(462)]
    wide_df = spark.range(30).selectExpr(
        "id % 10 AS k", "id AS at", *[f"string(id) AS {name}" for name in columns]
    )
    staged_df = staging_model(
        materialize(wide_df), StagingSpec("crm", "leads", "k", ["at"], columns)
    )
    assert (
        len(staged_df.columns) == 468
        and get_physical_plan(staged_df).count("Exchange") == 1
    )
    assert sorted(row["c461"] for row in staged_df.collect()) == [
        str(i) for i in range(20, 30)
    ]
    assert "ReadSchema: struct<k:bigint,at:bigint,c7:string>" in get_physical_plan(
        staged_df.select("c7")
    )


@pytest.mark.parametrize(
    ("predicate", "kept"),
    [
        (None, [1, 2, 3]),
        (" ", [1, 2, 3]),
        ("n > 1", [2, 3]),
        ("where t.n > 1 -- a comment", [2, 3]),
        ("'{Environment}' = 'dev' OR n = 3", [3]),
        ("string(n) RLIKE '^[12]{1}$'", [1, 2]),
        ("WHERE n < 3 ORDER BY n DESC LIMIT 1", [2]),
    ],
)
def test_filter_source_applies_predicate(frame, predicate, kept):
    assert_rows(
        filter_source(frame("n int", (1,), (2,), (3,)), predicate, "prod", "t"),
        *zip(kept),
    )


def test_source_query_does_not_leak_temp_views(spark, frame):
    inputs = {"a": frame("n int", (1,), (2,)), "b": frame("n int", (2,))}
    assert_rows(
        run_source_query(
            inputs, "SELECT n, '{Environment}' FROM a JOIN b USING (n)", "qa"
        ),
        (2, "qa"),
    )
    assert not spark.catalog.tableExists("a")


def test_branch_schemas_align_when_columns_are_unmapped(frame):
    mappings = {
        "name": {"crm": "upper(n)", "erp": "n"},
        "size": {"crm": "length(n)", "erp": " "},
    }
    contract = [TargetColumn("name", "VARCHAR"), TargetColumn("size", "INTEGER")]
    source_df = frame("n string", ("ab",), ("ab",))
    branch_dfs = [
        fill_unmapped(map_columns(source_df, mappings, system), contract)
        for system in ("erp", "crm")
    ]
    assert branch_dfs[0].dtypes == [("name", "string"), ("size", "int")]
    assert bag(union_sources(branch_dfs)) == {("ab", None): 2, ("AB", 2): 2}


def test_rejects_column_names_that_collide_after_normalization(frame):
    assert normalize_column_names(frame("`Lead Status` int, `a.b` int")).columns == [
        "lead_status",
        "a_b",
    ]
    with pytest.raises(SchemaError, match="a_b"):
        normalize_column_names(frame("`a b` int, `a-b` int"))


def test_casts_are_strict_by_default(frame):
    df = frame("amount string, note string", ("2.5", "kept"), ("1,000", "kept"))
    contract = [TargetColumn("amount", "NUMBER"), TargetColumn("note")]
    assert_rows(
        cast_to_contract(df, contract, lenient=True), (3, "kept"), (None, "kept")
    )
    with pytest.raises(NumberFormatException):
        cast_to_contract(df, contract).collect()


def test_columns_are_ordered_by_ordinal_then_declaration_order(frame):
    contract = [
        TargetColumn("c", ordinal=2),
        TargetColumn("b", ordinal=2),
        TargetColumn("a", ordinal=1),
    ]
    assert select_by_ordinal(
        frame("a int, b int, c int, k int, x int"), contract, "k"
    ).columns == ["k", "a", "c", "b"]


def test_curated_projection_selects_orders_and_renames_columns(frame):
    projected_df = select_curated_columns(
        frame("a int, b int, c int", (1, 2, 3)), ["c", "a"], {"a": "b"}
    )
    assert projected_df.first().asDict() == {"c": 3, "b": 1}


@pytest.mark.parametrize(("separator", "keys"), [("-", 1), ("|", 2)])
def test_custom_separator_avoids_surrogate_key_collisions(frame, separator, keys):
    df = frame("a string, b string", ("a-b", "c"), ("a", "b-c"))
    assert (
        add_surrogate_key(df, "key", ["a", "b"], separator)
        .select("key")
        .distinct()
        .count()
        == keys
    )
