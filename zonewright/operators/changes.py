"""Incremental loading: watermark filtering, change detection and upserts.

``target`` is always the table's contents before the load, or None on the initial load.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from zonewright.errors import BatchKeyError, SchemaError
from zonewright.functions.names import ColumnNames, as_list, quoted
from zonewright.functions.times import timestamp_ntz_literal
from zonewright.operators.quality import concat_matching_names

CHANGE_TYPE = "change_type"
CHANGED_COLUMNS = "changed_columns"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Struct column on each batch row that holds the stored row with the same key.
STORED = "_stored"


@dataclass(frozen=True)
class ChangeCounts:
    """Number of rows inserted, updated and deleted by a load."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def total(self) -> int:
        """Total number of rows in the batch."""
        return self.inserted + self.updated + self.deleted


@dataclass(frozen=True)
class ReplaceRule:
    """Update condition for an upsert: ``test`` compares the incoming and stored values of ``columns``."""

    columns: Sequence[str]
    test: Callable[[Column, Column], Column]

    def admits(self, stored_col: str = STORED) -> Column:
        """Return a predicate matching new keys and rows that pass ``test`` against the ``stored_col`` struct."""
        stored_values = F.struct(
            *[F.col(stored_col)[name].alias(name) for name in self.columns]
        )
        return F.col(stored_col).isNull() | self.test(
            F.struct(*self.columns), stored_values
        )


def replace_if_newer(order_by: Sequence[str]) -> ReplaceRule:
    """Replace a stored row only if the incoming row is greater by ``order_by``. Nulls sort first."""
    return ReplaceRule(order_by, lambda incoming, stored: incoming > stored)


def replace_if_changed(columns: Sequence[str]) -> ReplaceRule:
    """Replace a stored row only if any of ``columns`` differs, using null-safe equality."""
    return ReplaceRule(columns, lambda incoming, stored: ~incoming.eqNullSafe(stored))


@dataclass(frozen=True)
class LatestVersions:
    """A source built by ``stage`` from the latest of each record's ``versions``, ranked by ``updated_at`` first.

    A watermark filter on that column selects the same records before or after ranking. It is therefore pushed
    down, so a load neither reads nor ranks old versions.
    """

    versions: DataFrame
    stage: Callable[[DataFrame], DataFrame]
    updated_at: str

    @cached_property
    def rows(self) -> DataFrame:
        """The result of applying ``stage`` to all versions."""
        return self.stage(self.versions)


Source = DataFrame | LatestVersions


def read_full_source(source: Source) -> DataFrame:
    """Return the source's rows without a watermark filter."""
    return source.rows if isinstance(source, LatestVersions) else source


def high_water_mark(target: DataFrame, column: str, by: ColumnNames = ()) -> DataFrame:
    """Compute the maximum of ``column`` as ``high_water_mark``, for the whole table or per group."""
    return target.groupBy(*as_list(by)).agg(F.max(column).alias("high_water_mark"))


def get_high_water_mark(target: DataFrame | None, column: str) -> Any:
    """Return the table's high-water mark as a scalar, or None if the table is missing or empty."""
    return None if target is None else high_water_mark(target, column).first()[0]


def above_mark(source: Source, column: str, mark: Any) -> DataFrame:
    """Return rows strictly above ``mark``, or all rows if it is None. The filter is pushed down to the file scan."""
    if (
        isinstance(source, LatestVersions)
        and column.lower() == source.updated_at.lower()
    ):
        return source.stage(above_mark(source.versions, column, mark))
    df = read_full_source(source)
    if mark is None:
        return df
    is_ntz = isinstance(df.select(column).schema[0].dataType, TimestampNTZType)
    return df.filter(
        F.col(column) > (timestamp_ntz_literal(mark) if is_ntz else F.lit(mark))
    )


def incremental_filter(
    df: DataFrame,
    target: DataFrame | None,
    column: str,
    target_column: str | None = None,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Keep rows strictly above the target's high-water mark, dropping equal, older and null values.

    ``target_column`` is the column's name in the target if it differs, and ``lookback`` lowers the watermark to
    catch late-arriving rows. A missing or empty target has no watermark, so all rows are kept.
    """
    mark = get_high_water_mark(target, target_column or column)
    return above_mark(
        df, column, mark - lookback if mark is not None and lookback else mark
    )


def join_stored_rows(
    batch: DataFrame,
    target: DataFrame | None,
    key: ColumnNames,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Tag each row with its ``change_type`` and attach ``columns`` of the matching stored row as a struct.

    This is a load's only lookup against the target, and it reads just the key and the requested columns. Columns
    not yet in the target are null. Null keys never match, so those rows are tagged as inserts.
    """
    key = as_list(key)
    batch_types = dict(batch.dtypes)
    target_columns = (
        set() if target is None else {name.lower() for name in target.columns}
    )
    fields = [
        (
            quoted(name)
            if name.lower() in target_columns
            else f"CAST(NULL AS {batch_types.get(name, 'VOID')}) AS {quoted(name)}"
        )
        for name in dict.fromkeys(columns)
    ]
    stored_expr = f"struct({', '.join(['true AS _found', *fields])})"
    if target is None:
        return batch.selectExpr(
            "*",
            f"if(false, {stored_expr}, NULL) AS {STORED}",
            f"'{INSERT}' AS {CHANGE_TYPE}",
        )
    joined = batch.join(
        target.selectExpr(*map(quoted, key), f"{stored_expr} AS {STORED}"), key, "left"
    )
    change_type_expr = f"if({STORED} IS NULL, '{INSERT}', '{UPDATE}') AS {CHANGE_TYPE}"
    return joined.selectExpr(*map(quoted, batch.columns), STORED, change_type_expr)


def filter_upsert_rows(
    batch: DataFrame,
    target: DataFrame | None,
    key: ColumnNames,
    rule: ReplaceRule | None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`join_stored_rows`, keeping all inserts and the updates that satisfy ``rule``, if given."""
    if rule is None:
        return join_stored_rows(batch, target, key, columns)
    return join_stored_rows(batch, target, key, [*rule.columns, *columns]).filter(
        rule.admits()
    )


def tag_inserts_and_updates(
    batch: DataFrame, target: DataFrame | None, key: ColumnNames
) -> DataFrame:
    """Add ``change_type``: ``update`` if the key exists in the target, else ``insert``. No rows are dropped."""
    return join_stored_rows(batch, target, key).drop(STORED)


def diff_snapshots(old: DataFrame, new: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``. Keys must be unique in both.

    Deletes carry the old values. For updates, ``changed_columns`` lists the columns that differ.
    """
    key = as_list(key)
    value_columns = [name for name in new.columns if name not in key]
    before, after = F.col("_old"), F.col("_new")
    snapshots = [
        df.select(*key, F.struct(*map(quoted, value_columns))) for df in (old, new)
    ]
    joined = (
        snapshots[0]
        .toDF(*key, "_old")
        .join(snapshots[1].toDF(*key, "_new"), key, "full")
    )
    change_type = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_flags = {
        name: (change_type == UPDATE) & ~before[name].eqNullSafe(after[name])
        for name in value_columns
    }
    return joined.filter(~before.eqNullSafe(after)).select(
        *[
            name if name in key else F.coalesce(after, before)[name].alias(name)
            for name in new.columns
        ],
        change_type.alias(CHANGE_TYPE),
        concat_matching_names(changed_flags).alias(CHANGED_COLUMNS),
    )


def count_changes(changes: DataFrame, key: ColumnNames) -> ChangeCounts:
    """Count rows by change type, raising ``BatchKeyError`` on null or duplicate keys."""
    key = as_list(key)
    operations = (INSERT, UPDATE, DELETE)
    counts_by_key = changes.groupBy(*key).agg(
        F.expr("count(*) AS _rows"),
        *[F.expr(f"count_if({CHANGE_TYPE} = '{op}') AS _{op}") for op in operations],
    )
    has_null_key = " OR ".join(f"{quoted(name)} IS NULL" for name in key)
    null_count, duplicate_count, *counts = counts_by_key.selectExpr(
        f"coalesce(sum(_rows) FILTER (WHERE {has_null_key}), 0)",
        f"count_if(_rows > 1 AND NOT ({has_null_key}))",
        *[f"coalesce(sum(_{op}), 0)" for op in operations],
    ).first()
    if null_count or duplicate_count:
        raise BatchKeyError(
            f"key {', '.join(key)}: {null_count} rows have a null key, {duplicate_count} keys are repeated"
        )
    return ChangeCounts(*counts)


def merge_schemas(target_schema: StructType, batch_schema: StructType) -> StructType:
    """Append the batch's new fields to the target schema, raising ``SchemaError`` if a column's type changes."""
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target_schema
    }
    type_changes = [
        f"{field.name} from {target_types[field.name.lower()]} to {field.dataType.simpleString()}"
        for field in batch_schema
        if target_types.get(field.name.lower())
        not in (None, field.dataType.simpleString())
    ]
    if type_changes:
        raise SchemaError(f"the batch changes the type of {', '.join(type_changes)}")
    return StructType(
        target_schema.fields
        + [field for field in batch_schema if field.name.lower() not in target_types]
    )


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the batch's new columns to the target, filled with nulls."""
    new_fields = merge_schemas(target.schema, batch.schema).fields[
        len(target.columns) :
    ]
    return target.select(
        "*",
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in new_fields],
    )


def incremental_upsert(
    target: DataFrame | None, batch: DataFrame, key: ColumnNames
) -> DataFrame:
    """Upsert the batch into the target, fully replacing rows with a matching key and inserting the rest.

    New columns are appended. Columns missing from the batch are retained and are null for the batch's rows.
    """
    if target is None:
        return batch
    evolved_target = append_new_columns(target, batch)
    unmatched = evolved_target.join(
        batch.select(*as_list(key)), as_list(key), "left_anti"
    )
    return unmatched.unionByName(batch, allowMissingColumns=True).selectExpr(
        *map(quoted, evolved_target.columns)
    )


def apply_changes(
    target: DataFrame | None, changes: DataFrame, key: ColumnNames
) -> DataFrame:
    """Merge tagged changes into the target with :func:`incremental_upsert`, removing keys tagged ``delete``."""
    return (
        incremental_upsert(target, changes, key)
        .filter(f"NOT {CHANGE_TYPE} <=> '{DELETE}'")
        .drop(CHANGE_TYPE)
    )
