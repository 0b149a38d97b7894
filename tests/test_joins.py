"""Tests for lookup joins."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, bag, get_physical_plan
from zonewright.operators.conditions import JoinCondition, RangePredicate
from zonewright.operators.joins import (
    LookupRole,
    inner_join,
    left_join,
    lookup_join,
    nullable_lookup_join,
    cross_join_dimension,
    range_join,
    role_playing_join,
    theta_join,
)
from zonewright.operators.mapping import filter_source
from zonewright.plans.models import join_branch
from zonewright.plans.spec import Branch, Join


@pytest.fixture
def leads(frame):
    rows = [("L1", "U1", "U2"), ("L2", "U2", "U1"), ("L3", None, "U1")]
    return frame("id string, owner string, creator string", *rows).alias("l")


@pytest.fixture
def active_users(frame):
    users_df = frame(
        "id string, team string, active string",
        ("U1", "North", "Y"),
        ("U2", "South", "N"),
    )
    return filter_source(users_df, "WHERE active = 'Y'")


def test_role_playing_join_with_filtered_lookup(leads, active_users):
    joined_df = role_playing_join(
        leads,
        active_users,
        [LookupRole("o", "l.owner = o.id"), LookupRole("c", "l.creator = c.id")],
    )
    teams_df = joined_df.select("l.id", "o.team", "c.team")
    assert_rows(
        teams_df, ("L1", "North", None), ("L2", None, "North"), ("L3", None, "North")
    )


def test_inner_join_drops_unmatched_rows(leads, active_users):
    assert_rows(
        inner_join(leads, active_users, "o", "l.owner = o.id").select("l.id"), ("L1",)
    )


@pytest.mark.parametrize(
    ("condition", "is_equality", "bounds"),
    [
        ("lower(a.x) = B.x AND (a.y = 1 OR b.y = 2)", True, None),
        ("b.x <=> CASE WHEN a.y > 1 AND a.z = 'or (' THEN a.x END", True, None),
        ("(b.ok AND (`user id` = trim(owner))) -- or not", True, None),
        ("a.x = 'b.x' AND (a.y = b.y) = false", False, None),
        ("a.x = b.x OR a.y = b.y", False, None),
        (
            "a.x = 1 AND b.x = 2 AND a.x != b.y AND NOT a.y = b.y AND a.x + b.x = b.y",
            False,
            None,
        ),
        (
            "a.v BETWEEN b.low AND b.high AND b.ok",
            False,
            RangePredicate("a.v", "b.low", "b.high"),
        ),
        (
            "b.low <= a.v and (b.high IS NULL OR a.v < b.high)",
            False,
            RangePredicate("a.v", "b.low", "b.high"),
        ),
        ("a.v NOT BETWEEN b.low AND b.high", False, None),
        ("NOT a.v BETWEEN b.low AND b.high", False, None),
        ("a.v >= b.low AND a.w < b.high", False, None),
    ],
)
def test_detects_equality_and_range_predicates(condition, is_equality, bounds):
    parsed_condition = JoinCondition(
        condition, "b", row_columns=["Owner"], lookup_columns=["user id"]
    )
    assert (parsed_condition.has_equality(), parsed_condition.range()) == (
        is_equality,
        bounds,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "condition",
    ["a.id < b.id", "a.id = b.id OR a.id = b.top", "a.id BETWEEN b.id AND b.top"],
)
def test_theta_join_returns_same_rows_above_and_below_broadcast_threshold(
    spark, configure, condition, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(12).selectExpr("nullif(id, 0) AS id").alias("a")
    lookup_df = spark.range(6).selectExpr(
        "nullif(id, 1) AS id", "nullif(id * 2 - 1, 5) AS top"
    )
    expected = bag(df.join(lookup_df.alias("b"), F.expr(condition), how))
    broadcast_df, shuffled_df = (
        theta_join(df, lookup_df, "b", condition, how, max_bytes)
        for max_bytes in (1000, 1)
    )
    assert (
        bag(broadcast_df)
        == bag(shuffled_df.select("a.id", "b.id", "b.top"))
        == expected
    )
    assert "Broadcast" not in get_physical_plan(
        shuffled_df
    ) and "Cartesian" not in get_physical_plan(shuffled_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_null_value_matches_all_ranges_allowed_by_condition(spark, how):
    df = spark.range(12).selectExpr("nullif(id, 0) AS v").alias("a")
    lookup_df = spark.range(6).selectExpr(
        "id AS low", "if(id < 3, id + 2, NULL) AS high"
    )
    condition = "(a.v IS NULL OR b.low <= a.v) AND (b.high IS NULL OR a.v < b.high)"
    joined_df = theta_join(df, lookup_df, "b", condition, how)
    assert bag(joined_df) == bag(df.join(lookup_df.alias("b"), F.expr(condition), how))


def test_null_join_keys_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(4000).selectExpr("id", "if(id < 10, id, NULL) AS k")
    joined_df = nullable_lookup_join(
        df, spark.range(6).selectExpr("nullif(id, 0) AS k", "id AS found"), "k", "id"
    )
    assert (
        joined_df.count(),
        joined_df.filter("found = id").count(),
        joined_df.filter("found >= 0").count(),
    ) == (4000, 5, 5)
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 800
    )


@pytest.mark.parametrize(
    ("condition", "is_spread"),
    [
        ("a.k = b.k", True),
        ("b.n = a.id % 2 AND abs(b.k) = a.k + 0", True),
        ("a.k <=> b.k", False),
    ],
)
def test_spec_left_join_spreads_null_keys_unless_null_safe(
    spark, configure, condition, is_spread
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(4000).selectExpr("id", "if(id < 10, id, NULL) AS k")
    lookup_df = spark.range(6).selectExpr(
        "id", "nullif(id, 0) AS k", "nullif(id, 5) % 2 AS n"
    )
    joined_df = join_branch(
        Branch("rows", "crm", "a", [Join("b", "b", condition)]),
        {"a": df, "b": lookup_df},
    )
    assert bag(joined_df) == bag(
        df.alias("a").join(lookup_df.alias("b"), F.expr(condition), "left")
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 800
    ) == is_spread


@pytest.mark.parametrize(("hot_keys", "shuffles"), [(True, 3), (False, 2)])
def test_join_without_hot_keys_reuses_input_partitioning(
    spark, configure, hot_keys, shuffles
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    input_dfs = {
        alias: spark.range(n).groupBy(F.expr("id % 2").alias("k")).count()
        for alias, n in (("a", 4), ("b", 6))
    }
    joined_df = join_branch(
        Branch("rows", "crm", "a", [Join("b", "b", "a.k = b.k", "JOIN", hot_keys)]),
        input_dfs,
    )
    assert_rows(joined_df, (0, 2, 0, 3), (1, 2, 1, 3))
    assert get_physical_plan(joined_df).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "join",
    [
        lambda df, counts_df: lookup_join(df, counts_df, "k"),
        lambda df, counts_df: left_join(df, counts_df, "b", "a.k = b.k"),
    ],
    ids=["by_name", "by_condition"],
)
def test_skew_join_applies_when_lookup_is_already_grouped_by_join_key(
    spark, configure, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    counts_df = spark.range(60_000).groupBy(F.expr("id % 30000").alias("k")).count()
    totals_df = join(skewed_df.alias("a"), counts_df).agg(
        F.count("*"), F.max("v"), F.sum("count")
    )
    assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("range_count", [0, 1, 150])
def test_range_join_matches_brute_force(frame, configure, range_count):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    choice = random.Random(range_count).choice
    bounds = [None, *range(-5, 40)]
    values = [(choice(["x", "y", None]), choice(bounds)) for _ in range(200)]
    ranges = [
        (choice("xy"), choice(bounds), choice(bounds)) for _ in range(range_count)
    ]

    def find_matching_ranges(key, value):
        candidates = [
            (low, high)
            for range_key, low, high in ranges
            if range_key == key and None not in (value, low)
        ]
        return [
            (low, high)
            for low, high in candidates
            if low <= value and (high is None or value < high)
        ]

    points_df = frame("k string, v long", *values)
    intervals_df = frame("k string, low int, high int", *ranges)
    joined_df = range_join(points_df, intervals_df, "v", "low", "high", "k")
    assert_rows(
        joined_df,
        *[
            (*row, *match)
            for row in values
            for match in find_matching_ranges(*row) or [(None, None)]
        ],
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("max_bytes", [1, 1000])
def test_cross_join_returns_all_pairs_regardless_of_dimension_size(
    spark, frame, max_bytes
):
    dimension_df = frame("name string", ("a",), (None,))
    assert_rows(
        cross_join_dimension(spark.range(2), dimension_df, max_bytes),
        (0, "a"),
        (0, None),
        (1, "a"),
        (1, None),
    )
    assert_rows(cross_join_dimension(spark.range(2), dimension_df.limit(0), max_bytes))
