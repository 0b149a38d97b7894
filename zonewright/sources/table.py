"""A versioned Parquet table with atomic commits.

Spark cannot merge into Parquet or overwrite a path that it is reading. Each load therefore stages its rows in
a new folder, validates them, and commits by publishing a small version manifest that lists the table's
active folders::

    <table>/data/_write=<id>/[<column>=<value>/...]/part-*.parquet
    <table>/versions/<number>.json

An interrupted load leaves only an unreferenced folder. Committed data is never overwritten.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewright.errors import (
    BatchKeyError,
    ConcurrentLoadError,
    MissingTableError,
    SchemaError,
)
from zonewright.functions.names import ColumnNames, as_list
from zonewright.operators.changes import (
    CHANGE_TYPE,
    INSERT,
    ChangeCounts,
    apply_changes,
    count_changes,
    incremental_upsert,
    get_high_water_mark,
    merge_schemas,
)
from zonewright.run import Run
from zonewright.sources.folders import Folder
from zonewright.sources.layout import Layout

# An unpartitioned table keeps changes in a merge-on-read delta until they exceed this fraction of its row count.
MAX_RECENT_RATIO = 0.1

# Larger tables are pre-filtered by a batch's keys, provided the keys are few enough to broadcast.
SMALL_TABLE_ROWS = 50_000
MAX_BROADCAST_KEYS = 1_000_000
# Broadcasting collects the keys on the driver, so it is worthwhile only if they filter out most of the table.
MAX_BROADCAST_RATIO = 0.1

# Parsers for serialized high-water marks, by Spark SQL type.
_HIGH_WATER_MARK_PARSERS = {
    "timestamp_ntz": datetime.fromisoformat,
    "date": date.fromisoformat,
    "bigint": int,
    "int": int,
}

_WRITE_PREFIX = "_write=w"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. ``recent`` is a delta folder, merged on read into the base ``folders`` by ``key``.

    Loads record statistics they already have, to save later scans: ``rows`` is the approximate base row count,
    ``waiting`` counts the uncompacted changes in ``recent``, and ``marks`` holds per-column high-water marks.
    """

    schema: dict
    layout: dict
    folders: list[str]
    recent: str | None = None
    key: list[str] = dataclasses.field(default_factory=list)
    number: int = 0
    batches: dict[str, str] = dataclasses.field(default_factory=dict)
    rows: int | None = None
    waiting: int = 0
    marks: dict[str, str] = dataclasses.field(default_factory=dict)


@dataclasses.dataclass(frozen=True)
class StagedLoad:
    """A load that is staged but not committed. ``batch()`` reads its rows from the staged files."""

    version: Version
    batch: Callable[[], DataFrame]
    counts: ChangeCounts = ChangeCounts()

    def with_mark(self, column: str) -> StagedLoad:
        """Record the batch's maximum of ``column`` as the table's high-water mark. No other row may exceed it."""
        high_water_mark = (
            get_high_water_mark(self.batch(), column) if self.counts.total else None
        )
        if high_water_mark is None:
            return self
        return dataclasses.replace(
            self,
            version=dataclasses.replace(
                self.version, marks={column: str(high_water_mark)}
            ),
        )


class Table:
    """A snapshot of a table taken when it was opened, plus any commits made through this instance.

    All reads within a load therefore see the same state. Writes use optimistic concurrency: if another
    load commits first, this one fails instead of overwriting its changes.

    A multi-table load calls ``prepare_*`` on its main table, writes the others from the staged batch, and
    commits the main table last. ``notes`` lists auxiliary batch columns that are used only for those writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: ColumnNames = (),
        on_commit: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._on_commit = on_commit
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self.data_path = self._data.path
        self.version = self._newest_version()
        use_existing_layout = self.exists and not partition_by
        self.layout = (
            Layout(**self.version.layout)
            if use_existing_layout
            else Layout(as_list(partition_by))
        )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.version is not None

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        return StructType.fromJson(self._current().schema)

    @property
    def batch_ids(self) -> list[str]:
        """The batch IDs of committed runs, oldest first."""
        return list(self.version.batches.values()) if self.exists else []

    def has_taken(self, run: Run | None) -> bool:
        """Return whether the run has already been committed to this table."""
        return run is not None and run.batch_id in self.batch_ids

    def read(self, staged_load: StagedLoad | None = None) -> DataFrame:
        """Read the current snapshot, or the one a staged load would commit. Later loads do not affect the result."""
        version = staged_load.version if staged_load else self._current()
        schema = StructType.fromJson(version.schema)
        base_df = Layout(**version.layout).read(
            self.spark, schema, self.data_path, version.folders
        )
        return (
            apply_changes(base_df, self._recent(version), version.key)
            if version.recent
            else base_df
        )

    def read_if_exists(self) -> DataFrame | None:
        """Read the table, or return None if it does not exist yet."""
        return self.read() if self.exists else None

    def read_for(self, batch_df: DataFrame, key: ColumnNames) -> DataFrame | None:
        """Like :meth:`read_if_exists`, but for a lookup join: rows whose key is not in the batch may be omitted.

        A small batch's keys are broadcast to pre-filter a large table, so the lookup shuffles only matching
        rows. A large batch uses a shuffle join, and neither side's keys are broadcast.
        A bucketed table is not shuffled in either case.
        """
        if (
            not self.exists
            or self.layout.buckets
            or self._stored_rows() <= SMALL_TABLE_ROWS
        ):
            return self.read_if_exists()
        keys_df = batch_df.select(*as_list(key))
        if self._is_large(keys_df.count()):
            return _force_shuffle_join(self.read())
        return self.read().join(F.broadcast(keys_df), as_list(key), "left_semi")

    def mark(self, column: str) -> Any:
        """Return a column's high-water mark, or None if there are no rows. A recorded value avoids a scan."""
        if self.exists and column in self.version.marks:
            if parser := _HIGH_WATER_MARK_PARSERS.get(
                self.schema[column].dataType.simpleString()
            ):
                return parser(self.version.marks[column])
        return get_high_water_mark(self.read_if_exists(), column)

    def replace(
        self, rows: DataFrame, run: Run | None = None, key: ColumnNames = ()
    ) -> None:
        """Overwrite the table with ``rows``.

        If ``key`` is given, the layout is chosen for later loads on that key, and null or duplicate keys are rejected.
        """
        if not self.has_taken(run):
            self.commit(self.prepare_replace(rows, key), run)

    def append(self, rows: DataFrame, run: Run | None = None) -> None:
        """Append rows, adding any new columns to the table schema."""
        if not self.has_taken(run):
            self.commit(self.prepare_append(rows), run)

    def replace_partitions(
        self, rows: DataFrame, predicate: Column, run: Run | None = None
    ) -> None:
        """Overwrite only the partitions that match a predicate on the partition columns.

        Input rows that do not match are ignored, and partitions left empty are dropped.
        """
        if self.has_taken(run):
            return
        schema = self._widened(rows.schema)
        replaced = (
            self._folders_of(
                self.read().select(self.layout.partition_by).filter(predicate)
            )
            if self.exists
            else []
        )
        self._publish(
            self._version(
                schema,
                self._folders(without=replaced) + self._write(rows.filter(predicate)),
            ),
            run,
        )

    def upsert(
        self, changes_df: DataFrame, key: ColumnNames, run: Run | None = None
    ) -> ChangeCounts:
        """Apply rows tagged as inserts, updates and deletes. Null or duplicate keys are rejected."""
        if self.has_taken(run):
            return ChangeCounts()
        staged_load = self.prepare_upsert(changes_df, key)
        self.commit(staged_load, run)
        return staged_load.counts

    def prepare_replace(
        self, rows: DataFrame, key: ColumnNames = (), notes: Sequence[str] = ()
    ) -> StagedLoad:
        """Stage a :meth:`replace` without committing it."""
        self._lay_out_for(key)
        staged_folders, counts = (
            self._write_keyed(rows, key) if key else (self._write(rows), ChangeCounts())
        )
        version = self._version(
            _drop_fields(rows.schema, notes),
            staged_folders,
            rows=counts.total if key else None,
        )
        return StagedLoad(
            version, partial(self._scan, rows.schema, staged_folders), counts
        )

    def prepare_append(self, rows: DataFrame) -> StagedLoad:
        """Stage an :meth:`append` without committing it."""
        schema = self._widened(rows.schema)
        # Compact the delta first, or its changes would also override the appended rows.
        existing = (
            self._write(self.read())
            if self.exists and self.version.recent
            else self._folders()
        )
        staged = self._write(rows)
        return StagedLoad(
            self._version(schema, existing + staged),
            partial(self._scan, rows.schema, staged),
        )

    def prepare_upsert(
        self, changes_df: DataFrame, key: ColumnNames, notes: Sequence[str] = ()
    ) -> StagedLoad:
        """Stage an :meth:`upsert` without committing it. The batch is computed once.

        Keys are validated before any existing rows are rewritten, and a rejected batch's files are deleted.
        """
        key = as_list(key)
        schema = self._widened(_drop_fields(changes_df.schema, [CHANGE_TYPE, *notes]))
        if not self.exists:
            self._lay_out_for(key)
        staged_folders, counts = self._write_keyed(changes_df, key)
        batch_df = self._scan(changes_df.schema, staged_folders)
        return StagedLoad(
            self._merge(schema, batch_df.drop(*notes), staged_folders, counts, key),
            lambda: batch_df,
            counts,
        )

    def commit(self, staged_load: StagedLoad, run: Run | None = None) -> None:
        """Atomically make a staged load visible to readers and record its run as committed."""
        self._publish(staged_load.version, run)

    def compact(self) -> None:
        """Rewrite the whole table, merging the delta and consolidating small files left by appends."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """Return the data folders not referenced by the current version, for a retention job to delete."""
        referenced = {folder.partition("/")[0] for folder in self._folders()} | {
            self.exists and self.version.recent
        }
        return [
            f"{self.data_path}/{folder}"
            for folder in self._data.find("*")
            if folder not in referenced
        ]

    def purge(self) -> list[str]:
        """Delete the unreferenced folders written by this instance, and return the remaining unreferenced ones.

        This breaks readers of earlier versions, so use it only for data that must not be retained.
        """
        for folder in self.unused_folders():
            if self._data.owns(name := folder.rpartition("/")[2]):
                self._data.remove(name)
        return self.unused_folders()

    def _write_keyed(
        self, rows: DataFrame, key: ColumnNames
    ) -> tuple[list[str], ChangeCounts]:
        """Stage rows and count them by change type. On a null or duplicate key, delete the files and raise."""
        folder = self._data.new_name(_WRITE_PREFIX)
        staged_folders = self._write(rows, folder)
        staged_df = self._scan(rows.schema, staged_folders)
        changes_df = (
            staged_df
            if CHANGE_TYPE in rows.columns
            else staged_df.withColumn(CHANGE_TYPE, F.lit(INSERT))
        )
        try:
            return staged_folders, count_changes(changes_df, key)
        except BatchKeyError:
            self._data.remove(folder)
            raise

    def _stored_rows(self) -> int:
        """Return the approximate row count of the base folders. Used only to choose between plans."""
        if self.exists and self.version.rows is None:
            self.version = dataclasses.replace(
                self.version, rows=self._scan(self.schema, self._folders()).count()
            )
        return self.version.rows if self.exists else 0

    def _is_large(self, key_count: int) -> bool:
        """Return whether a batch has too many keys to broadcast, in absolute terms or relative to the table."""
        return key_count > min(
            MAX_BROADCAST_KEYS, MAX_BROADCAST_RATIO * self._stored_rows()
        )

    def _merge(
        self,
        schema: StructType,
        changes_df: DataFrame,
        staged_folders: list[str],
        counts: ChangeCounts,
        key: list[str],
    ) -> Version:
        """Build a version with the staged changes applied, rewriting as few existing rows as the layout allows.

        A partitioned table rewrites only partitions with updated or deleted rows. Other tables accumulate
        changes in a delta until it exceeds ``MAX_RECENT_RATIO``, which limits write amplification.
        """
        if self.exists and not counts.total:
            return dataclasses.replace(self.version, schema=schema.jsonValue())
        delta_count = counts.total
        affected_folders = self._folders()
        if self.exists and self.version.recent:
            if key != self.version.key:
                raise SchemaError(
                    f"{self.path} is keyed by {self.version.key}, not {key}"
                )
            changes_df = incremental_upsert(self._recent(self.version), changes_df, key)
            staged_folders = []
            delta_count += self.version.waiting
        delta_df = (
            _force_shuffle_join(changes_df)
            if delta_count > SMALL_TABLE_ROWS and self._is_large(delta_count)
            else changes_df
        )
        if affected_folders and self.layout.partition_by:
            affected_folders = self._folders_of(
                self.read().join(delta_df, key, "left_semi")
            )
        elif affected_folders and delta_count <= MAX_RECENT_RATIO * self._stored_rows():
            delta_folder = (staged_folders or self._write(changes_df))[0]
            return self._version(
                schema,
                affected_folders,
                recent=delta_folder,
                key=key,
                rows=self._stored_rows(),
                waiting=delta_count,
            )

        base_df = self._scan(schema, affected_folders)
        if staged_folders and not counts.deleted:
            # Every staged row belongs in the new version, so reuse the staged files instead of rewriting them.
            new_folders = staged_folders + (
                self._write(base_df.join(delta_df, key, "left_anti"))
                if affected_folders
                else []
            )
        else:
            new_folders = self._write(apply_changes(base_df, delta_df, key))
        # Rows added by an earlier delta are not tracked, so the next load recounts from the Parquet footers.
        net_added = counts.inserted - counts.deleted if self.exists else counts.total
        row_count = (
            max(counts.updated, self._stored_rows() + net_added)
            if staged_folders
            else None
        )
        return self._version(
            schema,
            self._folders(without=affected_folders) + new_folders,
            rows=row_count,
        )

    def _publish(self, version: Version, run: Run | None) -> None:
        next_number, batches = (
            (self.version.number + 1, dict(self.version.batches))
            if self.exists
            else (1, {})
        )
        if run:
            batches.pop(run.stream, None)
            batches[run.stream or run.batch_id] = run.batch_id
        version = dataclasses.replace(version, number=next_number, batches=batches)
        if not self._versions.publish_text(
            f"{next_number}.json", json.dumps(dataclasses.asdict(version))
        ):
            raise ConcurrentLoadError(
                f"another load has changed {self.path}; run this one again"
            )
        self.version = version
        if self._on_commit:
            self._on_commit(self)

    def _newest_version(self) -> Version | None:
        latest_number = self._versions.last_number(".json")
        return (
            Version(**json.loads(self._versions.read_text(f"{latest_number}.json")))
            if latest_number
            else None
        )

    def _current(self) -> Version:
        if not self.exists:
            raise MissingTableError(f"nothing is stored at {self.path}")
        return self.version

    def _lay_out_for(self, key: ColumnNames) -> None:
        if key and not self.layout.partition_by:
            self.layout = Layout.for_key(self.spark, as_list(key), self.layout.buckets)

    def _version(self, schema: StructType, folders: list[str], **kwargs) -> Version:
        return Version(
            schema.jsonValue(), dataclasses.asdict(self.layout), folders, **kwargs
        )

    def _widened(self, batch_schema: StructType) -> StructType:
        if not self.exists:
            return batch_schema
        if self.layout != Layout(**self.version.layout):
            raise SchemaError(
                f"{self.path} must be replaced whole to get {self.layout}"
            )
        return merge_schemas(self.schema, batch_schema)

    def _folders(self, without: Collection[str] = ()) -> list[str]:
        excluded = set(without)
        return (
            [folder for folder in self.version.folders if folder not in excluded]
            if self.exists
            else []
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Return the folders of the partitions present in ``df``. Only one row per partition is collected."""
        partitions_df = df.select(
            [F.col(name).cast("string") for name in self.layout.partition_by]
        ).distinct()
        partition_values = {tuple(row) for row in partitions_df.collect()}
        return [
            folder
            for folder in self._folders()
            if parse_partition_values(folder) in partition_values
        ]

    def _recent(self, version: Version) -> DataFrame:
        return self._scan(
            StructType.fromJson(version.schema).add(CHANGE_TYPE, "string"),
            [version.recent],
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.layout.read(self.spark, schema, self.data_path, folders)

    def _write(self, rows: DataFrame, folder: str | None = None) -> list[str]:
        """Write rows to a new folder, and return its partition folders."""
        folder = folder or self._data.new_name(_WRITE_PREFIX)
        self.layout.write(rows, f"{self.data_path}/{folder}")
        return self._data.find(folder + "/*=*" * len(self.layout.partition_by))


def parse_partition_values(folder: str) -> tuple[str | None, ...]:
    """Parse a Hive-style folder path into string partition values, with None for the null partition."""
    values = [unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]]
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark greatly underestimates the size of key columns in wide files."""
    return df.hint("merge")


def _drop_fields(schema: StructType, names: Collection[str]) -> StructType:
    return StructType([field for field in schema if field.name not in names])
