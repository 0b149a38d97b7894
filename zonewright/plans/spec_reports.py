"""Dry-run reports that profile a mapping spec's joins and casts before any data is written."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewright.functions.casts import parse_spark_type
from zonewright.functions.names import quoted
from zonewright.operators.joins import left_join
from zonewright.operators.mapping import union_sources
from zonewright.plans.models import join_branch, map_branch
from zonewright.plans.spec import Branch, ModelSpec

JOIN_REPORT_SCHEMA = """
    model_name string, branch string, join_alias string, join_type string,
    rows_in long, unmatched_rows long, extra_rows long, rows_out long"""
COLUMN_REPORT_SCHEMA = """
    model_name string, branch string, column_name string, is_mapped boolean,
    row_count long, filled_rows long, uncastable_rows long"""


def join_reports(
    spec: ModelSpec, relations: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Report the input, unmatched, fan-out and output row counts for each join."""
    return [
        _build_join_report(spec, branch, index, relations)
        for branch in spec.branches
        for index in range(len(branch.joins))
    ]


def _build_join_report(
    spec: ModelSpec, branch: Branch, index: int, relations: Mapping[str, DataFrame]
) -> DataFrame:
    join = branch.joins[index]
    left_df = join_branch(replace(branch, joins=branch.joins[:index]), relations)
    right_df = relations[join.relation.lower()].withColumn("_matched", F.lit(True))
    joined_df = left_join(left_df, right_df, join.alias, join.condition)
    flags_df = union_sources(
        [
            left_df.selectExpr("true AS enters"),
            joined_df.selectExpr("_matched IS NULL AS misses"),
        ],
        True,
    )
    return flags_df.agg(
        F.lit(spec.name).alias("model_name"),
        F.lit(branch.name).alias("branch"),
        F.lit(join.alias).alias("join_alias"),
        F.lit(join.how).alias("join_type"),
        F.count("enters").alias("rows_in"),
        F.count_if("misses").alias("unmatched_rows"),
        (F.count("misses") - F.count("enters")).alias("extra_rows"),
        (
            F.count("misses") if join.how == "left" else F.count_if(~F.col("misses"))
        ).alias("rows_out"),
    )


def column_reports(
    spec: ModelSpec, relations: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Report the non-null and cast failure counts for each branch and column."""
    return [_build_column_report(spec, branch, relations) for branch in spec.branches]


def _build_column_report(
    spec: ModelSpec, branch: Branch, relations: Mapping[str, DataFrame]
) -> DataFrame:
    metrics = []
    for column in spec.columns:
        value = F.col(quoted(column.name))
        metrics.append(
            F.struct(
                F.lit(column.name).alias("column_name"),
                F.lit(bool(column.expressions.get(branch.system))).alias("is_mapped"),
                F.count("*").alias("row_count"),
                F.count(value).alias("filled_rows"),
                (
                    F.count(value)
                    - F.count(value.try_cast(parse_spark_type(column.data_type)))
                ).alias("uncastable_rows"),
            )
        )
    metrics_df = map_branch(spec, branch, relations).agg(
        F.array(*metrics).alias("figures")
    )
    return metrics_df.select(
        F.lit(spec.name).alias("model_name"),
        F.lit(branch.name).alias("branch"),
        F.inline("figures"),
    )
