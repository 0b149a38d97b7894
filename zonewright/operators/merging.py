"""Merge duplicate records into golden records, and report provenance and conflicts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.names import as_list
from zonewright.functions.text import lower_trim
from zonewright.operators.mapping import SOURCE_RECORD_KEY

SYSTEM, RECORD_ID = SOURCE_RECORD_KEY


def merge_group_by(
    df: DataFrame, keys: str | Sequence[Column | str], rules: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and aggregate one column per merge rule. Null is treated as a regular key value.

    Each rule is evaluated independently, so a merged row may combine values from several records.
    """
    if not rules:
        return df.select(*as_list(keys)).distinct()
    return df.groupBy(*as_list(keys)).agg(
        *[rule.alias(name) for name, rule in rules.items()]
    )


def majority_vote(
    df: DataFrame,
    key: str,
    column: str,
    sum_exprs: Mapping[str, Column] | None = None,
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key, with its count as ``<column>_votes``.

    Ties resolve to the smallest value. Unlike Spark's ``mode``, this never holds a key's values in memory.
    ``sum_exprs`` and ``max_exprs`` are aggregated over all of a key's rows in the same pass.
    """
    measures = [(F.sum, *item) for item in (sum_exprs or {}).items()]
    measures += [(F.max, *item) for item in (max_exprs or {}).items()]
    vote_counts = df.groupBy(key, column).agg(
        F.count(column).alias("_votes"),
        *[agg_fn(expr).alias(name) for agg_fn, name, expr in measures],
    )
    return vote_counts.groupBy(key).agg(
        F.min_by(column, F.struct(-F.col("_votes"), column)).alias(column),
        F.max("_votes").alias(f"{column}_votes"),
        *[agg_fn(name).alias(name) for agg_fn, name, _ in measures],
    )


def build_provenance(
    records: DataFrame, key: str, precedence: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the surviving value, its source record and the candidate counts for each key and attribute.

    ``precedence`` lists each attribute's source systems, highest priority first. The surviving value is the
    maximum from the first system that has a value. Ties between records resolve to the smallest record id.
    """
    candidate_structs = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(attribute).alias("value"),
            F.array_position(F.lit(list(systems)), F.col(SYSTEM)).alias("tier"),
        )
        for attribute, systems in precedence.items()
    ]
    candidates = records.select(
        key, SYSTEM, RECORD_ID, F.inline(F.array(*candidate_structs))
    )
    value_stats = (
        candidates.filter("value IS NOT NULL AND tier > 0")
        .groupBy(key, "attribute", "value")
        .agg(
            F.count("*").alias("holders"),
            F.min(F.struct("tier", RECORD_ID, SYSTEM)).alias("best"),
        )
    )
    merged = value_stats.groupBy(key, "attribute").agg(
        F.max(F.struct(-F.col("best.tier"), "value", "best")).alias("winner"),
        F.sum("holders").alias("candidate_count"),
        F.count("*").alias("distinct_values"),
    )
    return merged.select(
        key,
        "attribute",
        F.col("winner.value").alias("surviving_value"),
        f"winner.best.{SYSTEM}",
        f"winner.best.{RECORD_ID}",
        "candidate_count",
        "distinct_values",
    )


def collect_values_by_system(
    records: DataFrame, key: str, attributes: Sequence[str], systems: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each attribute as an array of the maximum value from each system."""

    def collect_system_values(attribute: str) -> Column:
        return F.array(
            *[
                F.max(F.when(F.col(SYSTEM) == system, F.col(attribute)))
                for system in systems
            ]
        )

    return merge_group_by(
        records,
        key,
        {attribute: collect_system_values(attribute) for attribute in attributes},
    )


def count_system_conflicts(
    records: DataFrame, key: str, attributes: Sequence[str], systems: Sequence[str]
) -> DataFrame:
    """Count exact matches, format-only differences and conflicts for each attribute and pair of systems."""
    systems = sorted(systems)

    def compare_systems(attribute: str, index_a: int, index_b: int) -> Column:
        value_a = F.col(attribute)[index_a]
        value_b = F.col(attribute)[index_b]
        return F.struct(
            F.lit(attribute).alias("attribute"),
            F.lit(systems[index_a]).alias("system_a"),
            F.lit(systems[index_b]).alias("system_b"),
            F.count(value_a == value_b).alias("compared"),
            F.count_if(value_a == value_b).alias("identical"),
            F.count_if(
                (value_a != value_b) & (lower_trim(value_a) == lower_trim(value_b))
            ).alias("format_only"),
        )

    system_pairs = list(combinations(range(len(systems)), 2))
    comparisons = F.array(
        *[
            compare_systems(attribute, *pair)
            for attribute in attributes
            for pair in system_pairs
        ]
    )
    return (
        collect_values_by_system(records, key, attributes, systems)
        .agg(comparisons.alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("conflicting", F.expr("compared - identical - format_only"))
        .withColumn("conflict_rate", F.try_divide("conflicting", "compared"))
    )
