"""Tests for comparing snapshots of a wide table. All test data is synthetic."""

from datetime import datetime
from unittest import mock

from tests.support import assert_rows, get_physical_plan
from zonewright.jobs.monitoring import profiles
from zonewright.jobs.raw import VERSION_ORDER
from zonewright.operators import profiling
from zonewright.operators.profiling import count_column_changes

VERSION_SCHEMA = "k long, at long, seq long, v string"


def test_leads_are_ranked_without_business_columns(spark, landed):
    city_by_month = {4: "superseded", 5: "old", 6: "new"}
    leads = [
        dict(id="a", city=city, loaded=datetime(2024, month, 1))
        for month, city in city_by_month.items()
    ]
    with mock.patch.object(profiles, "latest", wraps=profiles.latest) as latest_spy:
        changes_df = profiles.diff_staged_snapshots(spark, landed(lead=leads))
    assert [call.args[0].columns for call in latest_spy.call_args_list] == [
        ["id", *VERSION_ORDER]
    ] * 2
    assert_rows(changes_df.filter("column_name = 'city'"), ("city", 0, 0, 0, 1))


def test_change_counts_ignore_duplicate_late_and_superseded_versions(frame):
    old_rows = [
        (1, None, 1, "a"),
        (2, 5, 2, "a"),
        (3, 5, 3, None),
        (4, 5, 4, "a"),
        (None, 5, 5, "a"),
    ]
    new_rows = [
        (1, None, 6, "b"),
        (2, 4, 7, "late"),
        (3, 6, 8, ""),
        (5, 6, 9, "added"),
        (None, 6, 10, "b"),
    ]
    snapshot_dfs = [frame(VERSION_SCHEMA, *old_rows), frame(VERSION_SCHEMA, *new_rows)]
    versions_df = frame(VERSION_SCHEMA, *old_rows * 2, *new_rows * 3, (3, 1, 0, ""))
    version_key_dfs = [df.drop("v") for df in snapshot_dfs]
    assert_rows(
        count_column_changes(*snapshot_dfs, "k", ["at", "seq"], ["v"]),
        ("v", 3, 0, 1, 1),
    )
    assert_rows(
        count_column_changes(*version_key_dfs, "k", ["at", "seq"], ["v"], versions_df),
        ("v", 3, 0, 1, 1),
    )


def test_partition_count_scales_with_replaced_value_count(spark):
    old_df, new_df = (
        spark.range(1000).selectExpr(
            "id AS k", f"{version} AS at", f"id * {version} AS v"
        )
        for version in (1, 2)
    )
    with mock.patch.object(profiling, "VALUES_PER_TASK", 10):
        assert ", 600), REPARTITION_BY_NUM" in get_physical_plan(
            count_column_changes(old_df, new_df, "k", ["at"], ["v"])
        )
