"""Audit columns that track which run created a row, which run last updated it, and its record version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.names import ColumnNames
from zonewright.functions.times import timestamp_ntz_literal
from zonewright.operators.changes import CHANGE_TYPE, STORED, join_stored_rows
from zonewright.operators.mapping import TargetColumn
from zonewright.run import Run

# Audit column names and types in output order, and the ordinal of the first audit column.
AUDIT_TYPES = {
    "created_batch_id": "VARCHAR",
    "created_date_time": "TIMESTAMP_NTZ",
    "updated_batch_id": "VARCHAR",
    "updated_date_time": "TIMESTAMP_NTZ",
    "record_version": "INTEGER",
}
FIRST_AUDIT_ORDINAL = 1000


@dataclass(frozen=True)
class Audit:
    """Builds a zone's audit columns, prefixed with the zone name.

    The expressions read the stored row added by ``join_stored_rows``, so all five columns share one join.
    """

    zone: str = ""

    def name(self, column: str) -> str:
        """Return the audit column's name with the zone prefix, if any."""
        return f"{self.zone}_{column}" if self.zone else column

    @property
    def contract(self) -> list[TargetColumn]:
        """Target column definitions for the five audit columns, in the same form as a model's columns."""
        numbered = enumerate(AUDIT_TYPES.items(), start=FIRST_AUDIT_ORDINAL)
        return [
            TargetColumn(self.name(column), data_type, ordinal)
            for ordinal, (column, data_type) in numbered
        ]

    @property
    def carried(self) -> list[str]:
        """Names of the audit columns that the next write must read from the target."""
        return [
            self.name(column)
            for column in ("created_batch_id", "created_date_time", "record_version")
        ]

    def created(self, run: Run) -> dict[str, Column]:
        """Return the ``created_*`` expressions: the stored batch id and timestamp, or this run's for a new key."""
        defaults = {
            self.name("created_batch_id"): F.lit(run.batch_id),
            self.name("created_date_time"): timestamp_ntz_literal(run.clock),
        }
        return {
            name: F.coalesce(F.col(STORED)[name], value)
            for name, value in defaults.items()
        }

    def updated(self, run: Run) -> dict[str, Column]:
        """Return the ``updated_*`` expressions: this run's batch id and timestamp."""
        return {
            self.name("updated_batch_id"): F.lit(run.batch_id),
            self.name("updated_date_time"): timestamp_ntz_literal(run.clock),
        }

    def version(self) -> dict[str, Column]:
        """Return the version expression: 1 for a new key, else the stored version plus 1, even if no value changed."""
        name = self.name("record_version")
        return {name: F.coalesce(F.col(STORED)[name], F.lit(0)) + 1}

    def columns(self, run: Run) -> dict[str, Column]:
        """Return all five audit column expressions in output order."""
        return {**self.created(run), **self.updated(run), **self.version()}


def _add_audit_columns(
    df: DataFrame,
    target: DataFrame | None,
    key: ColumnNames,
    columns: Mapping[str, Column],
) -> DataFrame:
    return (
        join_stored_rows(df, target, key, list(columns))
        .withColumns(columns)
        .drop(STORED, CHANGE_TYPE)
    )


def add_created_audit_columns(
    df: DataFrame, target: DataFrame | None, key: ColumnNames, zone: str, run: Run
) -> DataFrame:
    """Add the ``created_*`` columns. Existing keys keep their stored values, and new keys get this run's."""
    return _add_audit_columns(df, target, key, Audit(zone).created(run))


def add_updated_audit_columns(df: DataFrame, zone: str, run: Run) -> DataFrame:
    """Add the ``updated_*`` columns, set to this run's batch id and timestamp on every row."""
    return df.withColumns(Audit(zone).updated(run))


def record_version(
    df: DataFrame, target: DataFrame | None, key: ColumnNames, zone: str
) -> DataFrame:
    """Add the record version column, which counts how many times each key has been written."""
    return _add_audit_columns(df, target, key, Audit(zone).version())
