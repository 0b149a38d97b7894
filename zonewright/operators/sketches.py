"""Approximate statistics from fixed-size sketches. Each task builds its own, so raw values are never shuffled.

Table-wide sketches are merged in two stages, so that no single task has to read all the partial sketches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.names import quoted, sql_string_literal
from zonewright.operators.profiling import scan_in_column_batches
from zonewright.session import create_small_dataframe

# Sketches have 2^14 slots, which gives a standard error below 1%.
LOG_SKETCH_SIZE = 14
PARTIAL_MERGE_GROUPS = 512


def _partial_merge_key() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(PARTIAL_MERGE_GROUPS))


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact ``non_null_count`` and the approximate distinct count of each column."""

    def unpivot_hashes(names: Sequence[str]) -> DataFrame:
        # Hash the values first, because the HLL sketch supports only a few types and ignores empty strings.
        stack_args = [
            f"{sql_string_literal(name)}, nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
            for name in names
        ]
        return df.selectExpr(
            f"stack({len(names)}, {', '.join(stack_args)}) AS (column_name, hash)"
        ).dropna()

    partial_sketches = (
        scan_in_column_batches(df, unpivot_hashes)
        .groupBy("column_name", _partial_merge_key())
        .agg(
            F.count("*").alias("filled"),
            F.hll_sketch_agg("hash", LOG_SKETCH_SIZE).alias("sketch"),
        )
    )
    zero_counts = create_small_dataframe(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, filled long",
    )
    return (
        partial_sketches.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("filled").alias("non_null_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("approx_distinct"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's non-null values whose estimated fraction of all rows is at least ``min_support``.

    The error in ``approx_rows`` is less than ``0.1 * min_support * total_rows``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = 20 * top_k
    string_df = df.select([F.col(quoted(name)).cast("string") for name in columns])
    partial_sketches = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", _partial_merge_key())
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
    )
    top_items = merged.select("column_name", "row_count", F.inline("top"))
    return top_items.filter(
        F.col("item").isNotNull() & (F.col("count") >= min_support * F.col("row_count"))
    ).selectExpr(
        "column_name",
        "item AS hot_value",
        "count AS approx_rows",
        "row_count AS total_rows",
    )


def build_daily_sketches(
    df: DataFrame, date_column: str, value_column: str
) -> DataFrame:
    """Return each day's ``row_count`` and an HLL ``sketch`` of its distinct values."""
    non_null_df = df.filter(
        F.col(date_column).isNotNull() & F.col(value_column).isNotNull()
    )
    return non_null_df.groupBy(date_column).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(value_column), LOG_SKETCH_SIZE).alias("sketch"),
    )


def estimate_rolling_distinct(
    sketches: DataFrame, date_column: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over the named windows ending on each day, from :func:`build_daily_sketches` output."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
    )
    totals = exploded.groupBy(F.date_add(date_column, age).alias(date_column)).agg(
        F.max(F.when(age == 0, F.col("row_count"))).alias("row_count"),
        *[
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(age < days, F.col("sketch")))
            ).alias(name)
            for name, days in window_days.items()
        ],
    )
    return totals.filter("row_count IS NOT NULL")


def estimate_value_overlap(
    left: DataFrame,
    left_exprs: Mapping[str, Column],
    right: DataFrame,
    right_exprs: Mapping[str, Column],
) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct values for each ``left_name`` and ``right_name`` pair."""

    def build_sketches(
        df: DataFrame, exprs: Mapping[str, Column], side: str
    ) -> DataFrame:
        sketches = [
            F.theta_sketch_agg(expr, LOG_SKETCH_SIZE) for expr in exprs.values()
        ]
        merged = [
            F.theta_union_agg(F.col(side)[index], LOG_SKETCH_SIZE)
            for index in range(len(exprs))
        ]
        return (
            df.groupBy(_partial_merge_key())
            .agg(F.array(*sketches).alias(side))
            .agg(F.array(*merged).alias(side))
        )

    unioned = build_sketches(left, left_exprs, "lefts").unionByName(
        build_sketches(right, right_exprs, "rights"), True
    )
    combined = unioned.selectExpr(
        "any_value(lefts, true) AS lefts", "any_value(rights, true) AS rights"
    )
    pairs = [
        f"struct({sql_string_literal(left_name)} AS left_name, {sql_string_literal(right_name)} AS right_name, {i} AS i, {j} AS j)"
        for i, left_name in enumerate(left_exprs)
        for j, right_name in enumerate(right_exprs)
    ]
    intersection_size = "theta_sketch_estimate(theta_intersection(lefts[i], rights[j]))"
    union_size = (
        f"theta_sketch_estimate(theta_union(lefts[i], rights[j], {LOG_SKETCH_SIZE}))"
    )
    return combined.selectExpr("*", f"inline(array({', '.join(pairs)}))").selectExpr(
        "left_name",
        "right_name",
        f"least(1D, coalesce(try_divide({intersection_size}, {union_size}), 0D)) AS overlap",
    )
