"""Staging operators that deduplicate ingested versions to one current row per record."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewright.functions.names import ColumnNames, as_list, quoted

_DESCENDING = {"last": F.desc_nulls_last, "first": F.desc_nulls_first}


def select_staging_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, ignoring repeated names."""
    return df.selectExpr(*map(quoted, dict.fromkeys(columns)))


def add_lineage_columns(
    df: DataFrame, system: str, table: str, key: str, updated_at: str
) -> DataFrame:
    """Add lineage columns for the source system, table, primary key and update timestamp."""
    return df.withColumns(
        {
            "source_system_name": F.lit(system),
            "source_system_primary_table_name": F.lit(table),
            "source_system_primary_key": F.col(key),
            "landing_updated_date_time": F.col(updated_at),
        }
    )


def get_latest_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    nulls: Literal["last", "first"] = "last",
    rank_column: str | None = None,
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Null keys form one group.

    By default nulls sort last, so rows with a timestamp take precedence. End ``order_by`` with a unique column
    to break ties deterministically. Spark plans this as a window group limit on both sides of the shuffle, so
    each task shuffles at most one row per key, regardless of how many versions the key has.
    """
    newest_first = [_DESCENDING[nulls](name) for name in as_list(order_by)]
    rank = F.row_number().over(Window.partitionBy(*as_list(key)).orderBy(*newest_first))
    latest = df.select("*", rank.alias("_rank")).filter("_rank = 1")
    return (
        latest.withColumnRenamed("_rank", rank_column)
        if rank_column
        else latest.drop("_rank")
    )
