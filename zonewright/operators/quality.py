"""Data quality checks that detect invalid rows before they reach a published table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.casts import try_cast_string, parse_spark_type
from zonewright.operators.mapping import TargetColumn, union_sources

VIOLATED_RULES = "broken_rules"
FAILED_COLUMNS = "failed_columns"
ORIGINAL_TEXT = "original_text"
CAST_REPORT_COLUMNS = (FAILED_COLUMNS, ORIGINAL_TEXT)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if there are none."""
    return F.nullif(
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in conditions.items()]
        ),
        F.lit(""),
    )


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames, adding a ``broken_rules`` array to the invalid rows.

    ``rules`` maps each rule name to a condition that is true when a row violates it. A null result passes.
    """
    has_violation = reduce(or_, rules.values(), F.lit(False)).eqNullSafe(True)
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    ).cast("array<string>")
    return df.filter(~has_violation), df.filter(has_violation).withColumn(
        VIOLATED_RULES, F.array_compact(violations)
    )


def cast_with_failures(df: DataFrame, contract: Sequence[TargetColumn]) -> DataFrame:
    """Cast string columns to their declared types, setting invalid values to null and recording the failures.

    ``failed_columns`` lists the failed columns alphabetically, and ``original_text`` maps every contract column
    to its raw string. Both are null for a row with no failures. A null input is not a failure.
    """
    raw_columns = {
        column.name: f"_text_{index}" for index, column in enumerate(contract)
    }
    typed = df.withColumns(
        {raw: F.col(name) for name, raw in raw_columns.items()}
    ).withColumns(
        {
            column.name: try_cast_string(
                column.name, parse_spark_type(column.data_type)
            )
            for column in contract
        }
    )
    cast_failed = {
        name: F.col(name).isNull() & F.col(raw).isNotNull()
        for name, raw in sorted(raw_columns.items())
    }
    raw_values = F.create_map(
        *[
            expr
            for name, raw in raw_columns.items()
            for expr in (F.lit(name), F.col(raw))
        ]
    )
    return (
        typed.withColumn(FAILED_COLUMNS, concat_matching_names(cast_failed))
        .withColumn(
            ORIGINAL_TEXT,
            F.when(
                F.col(FAILED_COLUMNS).isNotNull(), raw_values.cast("map<string,string>")
            ),
        )
        .drop(*raw_columns.values())
    )


def find_invalid_keys(
    df: DataFrame, batch: str, key: str, order: Sequence[str], row_id: str
) -> DataFrame:
    """Return the keys that are null or duplicated within a batch, classified in the ``problem`` column.

    Rows with the same ``row_id`` are exact duplicates. Versions are tied if ``order`` gives no single latest one.
    """
    version_counts = df.groupBy(batch, key, *order).agg(
        F.count("*").alias("row_count"), F.count_distinct(row_id).alias("distinct_rows")
    )
    key_counts = version_counts.groupBy(batch, key).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.max_by("distinct_rows", F.struct(*order)).alias("newest_rows"),
    )
    problem = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("distinct_rows") == 1, "repeated_row")
        .when(F.col("newest_rows") > 1, "tied_versions")
        .otherwise("several_versions")
    )
    invalid_keys = key_counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))
    return invalid_keys.select(
        batch, key, problem.alias("problem"), "row_count", "distinct_rows"
    )


def find_orphan_references(
    df: DataFrame, parent_ids: Mapping[str, DataFrame], *measures: Column
) -> DataFrame:
    """Return non-null foreign keys with no parent record, as ``reference``, ``missing_id`` and the measures.

    ``parent_ids`` maps each foreign key column to a single-column DataFrame of valid ids. ``df`` is scanned
    once and aggregated before the join, so a frequent value is looked up only once.
    """
    structs = [
        F.struct(F.lit(column).alias("reference"), F.col(column).alias("missing_id"))
        for column in parent_ids
    ]
    references = df.select("*", F.inline(F.array(*structs))).filter(
        "missing_id IS NOT NULL"
    )
    valid_ids = union_sources(
        ids.toDF("missing_id").withColumn("reference", F.lit(name))
        for name, ids in parent_ids.items()
    )
    join_keys = ["reference", "missing_id"]
    return (
        references.groupBy(join_keys)
        .agg(*measures)
        .join(valid_ids.distinct(), join_keys, "left_anti")
    )
