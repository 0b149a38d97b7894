"""Map tables from multiple source systems to a common target schema."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.errors import SchemaError
from zonewright.functions.casts import try_cast_string, parse_spark_type
from zonewright.functions.keys import hash_key
from zonewright.functions.names import clean_name, quoted, find_duplicate_names
from zonewright.operators.staging import select_staging_columns
from zonewright.run import substitute_environment

# The columns that identify a record across source systems.
SOURCE_RECORD_KEY = ("source_system_name", "source_system_record_id")

_CLAUSE_START = re.compile(
    r"\s*(WHERE|ORDER\s+BY|LIMIT\s+\d+|LATERAL\s+VIEW)\b", re.IGNORECASE
)


@dataclass(frozen=True)
class TargetColumn:
    """A column in a model's schema contract. If ``data_type`` is not set, the source type is preserved."""

    name: str
    data_type: str | None = None
    ordinal: int = 0


def run_source_query(
    inputs: Mapping[str, DataFrame], query: str, environment: str = ""
) -> DataFrame:
    """Run a SQL query with each input exposed as a named CTE, so the names do not leak into the session."""

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    input_dfs = {f"input_{index}": df for index, df in enumerate(inputs.values())}
    ctes = [
        f"{escape_braces(quoted(name))} AS (SELECT * FROM {{{param}}})"
        for name, param in zip(inputs, input_dfs)
    ]
    body = escape_braces(substitute_environment(query, environment))
    return input_dfs["input_0"].sparkSession.sql(
        f"WITH {', '.join(ctes)} SELECT * FROM ({body}\n)", **input_dfs
    )


def filter_source(
    df: DataFrame,
    predicate: str | None,
    environment: str = "",
    alias: str = "source",
    other_inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Filter an input by a SQL predicate or the clauses that follow ``FROM``. A blank predicate keeps all rows.

    Subqueries may reference ``other_inputs`` by name. Apply this before joining, so that a filtered-out lookup
    row produces nulls instead of dropping the row that references it.
    """
    if not predicate or not predicate.strip():
        return df
    clauses = predicate if _CLAUSE_START.match(predicate) else f"WHERE {predicate}"
    inputs = {
        **(other_inputs if other_inputs and "select" in predicate.lower() else {}),
        alias: df,
    }
    return run_source_query(
        inputs, f"SELECT * FROM {quoted(alias)} {clauses}", environment
    )


def map_columns(
    df: DataFrame, mappings: Mapping[str, Mapping[str, str]], system: str
) -> DataFrame:
    """Compute the target columns mapped for a source system. ``mappings`` is ``{target: {system: SQL expression}}``."""
    expressions = {
        target: by_system.get(system) for target, by_system in mappings.items()
    }
    return df.select(
        [
            F.expr(sql).alias(target)
            for target, sql in expressions.items()
            if sql and sql.strip()
        ]
    )


def fill_unmapped(df: DataFrame, contract: Sequence[TargetColumn]) -> DataFrame:
    """Add missing contract columns as typed nulls, so that sources can be unioned."""
    existing_names = {name.lower() for name in df.columns}
    missing = [
        column for column in contract if column.name.lower() not in existing_names
    ]
    nulls = [
        F.lit(None)
        .cast(parse_spark_type(column.data_type or "VOID"))
        .alias(column.name)
        for column in missing
    ]
    return df.select("*", *nulls)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize column names, e.g. ``Lead Status`` to ``lead_status``. Raise ``SchemaError`` on collisions."""
    names = [clean_name(name) for name in df.columns]
    if collisions := find_duplicate_names(names):
        raise SchemaError(f"several column names clean to {', '.join(collisions)}")
    return df.toDF(*names)


def cast_to_contract(
    df: DataFrame, contract: Sequence[TargetColumn], lenient: bool = False
) -> DataFrame:
    """Cast columns to their declared types.

    An invalid value fails the job under Spark's ANSI mode, or becomes null if ``lenient`` is set.
    """
    dtypes = {name.lower(): data_type for name, data_type in df.dtypes}

    def cast_column(column: TargetColumn) -> Column:
        value = F.col(quoted(column.name))
        data_type = parse_spark_type(column.data_type)
        if not lenient:
            return value.cast(data_type)
        return (
            try_cast_string(value, data_type)
            if dtypes.get(column.name.lower()) == "string"
            else value.try_cast(data_type)
        )

    return df.withColumns(
        {column.name: cast_column(column) for column in contract if column.data_type}
    )


def select_by_ordinal(
    df: DataFrame, contract: Sequence[TargetColumn], key: str | None = None
) -> DataFrame:
    """Select the surrogate ``key``, if any, then the contract columns by ordinal. Ties keep declaration order."""
    names = [
        column.name for column in sorted(contract, key=lambda column: column.ordinal)
    ]
    return select_staging_columns(df, [key, *names] if key else names)


def select_curated_columns(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Select the curated columns in order and apply the business names in ``renames``."""
    return select_staging_columns(df, columns).toDF(
        *[renames.get(name, name) for name in dict.fromkeys(columns)]
    )


def union_sources(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def add_surrogate_key(
    df: DataFrame,
    name: str,
    columns: Sequence[str] = SOURCE_RECORD_KEY,
    separator: str = "-",
) -> DataFrame:
    """Prepend a hashed surrogate key. It depends only on its own row, so it is stable and needs no shuffle."""
    return df.select(hash_key(*columns, separator=separator).alias(name), "*")
