"""Change history and point-in-time queries over all ingested versions of each record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.keys import row_digest
from zonewright.functions.merge_rules import merge_latest
from zonewright.functions.text import is_not_blank
from zonewright.functions.times import timestamp_ntz_literal
from zonewright.operators.changes import replace_if_changed
from zonewright.operators.staging import get_latest_per_key, select_staging_columns
from zonewright.operators.timeline import Timeline
from zonewright.sources.scratch import materialize


@dataclass(frozen=True)
class History:
    """Record versions, in any order and possibly with duplicates.

    ``order`` sorts each key's versions, nulls first. It starts with the change timestamp and ends with a
    row ID shared only by duplicates of the same row. Rows with a null key do not belong to any record.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]

    @property
    def stamp(self) -> str:
        """Name of the column holding each version's effective timestamp."""
        return self.order[0]

    @property
    def row_id(self) -> str:
        """Name of the column that identifies distinct rows."""
        return self.order[-1]

    @property
    def keyed(self) -> DataFrame:
        """Rows with a non-null key."""
        return self.rows.filter(F.col(self.key).isNotNull())

    def dated(self) -> History:
        """Return the history filtered to versions with a non-null timestamp."""
        return replace(self, rows=self.rows.filter(F.col(self.stamp).isNotNull()))

    def versions(self, columns: Sequence[str]) -> DataFrame:
        """Return deduplicated versions with the key, the ordering columns and ``columns``."""
        return select_staging_columns(
            self.keyed, [self.key, *self.order, *columns]
        ).distinct()

    def timeline(self) -> Timeline:
        """Build a :class:`Timeline` for window operations over each record's versions."""
        return Timeline(self.keyed, self.key, self.order)


def _find_period_starts(
    timeline: Timeline, versions: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's first version and every version that changes a tracked column."""
    lagged = timeline.with_previous(versions, "_before", tracked_columns)
    return materialize(
        lagged.filter(replace_if_changed(tracked_columns).admits("_before")).drop(
            "_before"
        )
    )


def build_validity_periods(
    history: History, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity periods for the tracked columns, without gaps or overlaps.

    Versions are ordered by effective timestamp, not arrival time. Versions with a null timestamp are ignored,
    and only the latest version per key and timestamp is used.
    """
    history = history.dated()
    key = history.key
    time_col = history.stamp
    timeline = history.timeline()
    projected = select_staging_columns(
        history.keyed, [key, *history.order, *tracked_columns]
    )
    starts = _find_period_starts(
        timeline,
        get_latest_per_key(projected, [key, time_col], history.order),
        tracked_columns,
    )
    periods = timeline.with_next(
        timeline.with_running_sum(starts, "version_no", F.lit(1)), "_after", time_col
    )
    return periods.select(
        key,
        F.col("version_no").cast("int"),
        *tracked_columns,
        F.col(time_col).alias("valid_from"),
        F.col("_after")[time_col].alias("valid_to"),
        F.col("_after").isNull().alias("is_current"),
    )


def get_state_transitions(history: History, state: str) -> DataFrame:
    """Return each transition of a state column as ``from_state``, ``to_state``, ``entered_at`` and ``left_at``."""
    history = history.dated()
    time_col = history.stamp
    timeline = history.timeline()
    periods = timeline.with_next(
        _find_period_starts(timeline, history.versions([state]), [state]),
        "_after",
        [state, time_col],
    )
    return periods.filter("_after IS NOT NULL").select(
        history.key,
        F.col(state).alias("from_state"),
        F.col("_after")[state].alias("to_state"),
        F.col(time_col).alias("entered_at"),
        F.col("_after")[time_col].alias("left_at"),
    )


def get_field_changes(
    history: History, fields: Sequence[str], context_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per field changed between consecutive versions, with the old and new values as strings."""
    versions = history.timeline().with_previous(
        history.versions([*fields, *context_columns]), "_before", fields
    )
    value_pairs = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col("_before")[field].cast("string").alias("old_value"),
            F.col(field).cast("string").alias("new_value"),
        )
        for field in fields
    ]
    return (
        versions.filter("_before IS NOT NULL")
        .select(
            history.key,
            *history.order,
            *context_columns,
            F.inline(F.array(*value_pairs)),
        )
        .filter("NOT old_value <=> new_value")
    )


def as_of_join(
    events: DataFrame, history: History, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add an ``as_of`` struct to each event with the version of record ``key`` in effect at ``time_col``.

    Events and versions are unioned and the latest version is forward-filled, so the cost scales with the sum
    of their row counts rather than the product. ``as_of`` is null if no version exists at or before the event.
    """
    history = history.dated()
    projected = select_staging_columns(
        history.keyed, [history.key, *history.order, *columns]
    )

    def to_timeline_entries(versions: DataFrame) -> DataFrame:
        return versions.select(
            F.col(history.key).alias("_key"),
            F.col(history.stamp).alias("_at"),
            F.lit(None).cast("long").alias("_event_hash"),
            F.struct(*columns).alias("_version"),
        )

    # Versions have a null hash, so they sort before events with the same timestamp. The hash also lets
    # large groups of simultaneous events be split across partitions.
    event_entries = events.select(
        F.col(key).alias("_key"),
        F.col(time_col).alias("_at"),
        F.xxhash64("*").alias("_event_hash"),
        F.struct("*").alias("_event"),
    )
    version_entries = to_timeline_entries(
        get_latest_per_key(projected, [history.key, history.stamp], history.order)
    )
    entries = materialize(
        event_entries.unionByName(version_entries, allowMissingColumns=True)
    )
    timeline = Timeline(entries, "_key", ["_at", "_event_hash"])
    forward_filled = timeline.with_last_known(entries, "as_of", F.col("_version"))
    return forward_filled.filter("_event_hash IS NOT NULL").select("_event.*", "as_of")


def get_last_known_values(history: History, fields: Sequence[str]) -> DataFrame:
    """Return the latest non-blank value of every field for each record.

    ``restored_count`` is the number of fields that were blank in the latest version and filled from an earlier one.
    """
    merged = (
        history.versions(fields)
        .groupBy(history.key)
        .agg(
            *[
                merge_latest(field, history.order, is_not_blank(field)).alias(field)
                for field in fields
            ],
            merge_latest(
                sum(is_not_blank(field).cast("int") for field in fields), history.order
            ).alias("_still_filled"),
            F.count("*").alias("version_count"),
        )
    )
    restored_count = sum(
        F.col(field).isNotNull().cast("int") for field in fields
    ) - F.col("_still_filled")
    return merged.select(
        history.key, *fields, restored_count.alias("restored_count"), "version_count"
    )


def build_daily_snapshots(
    history: History,
    days: Sequence[date],
    time_columns: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Build start-of-day snapshots of each record for multiple time columns in a single shuffle.

    ``time_columns`` maps each output name to a timestamp column. Each output is a struct of the latest version
    before that day, or null. A record is included on days when at least one output is non-null.
    """

    def build_snapshot(day: date) -> Column:
        states = [
            merge_latest(
                F.struct(*columns),
                history.order,
                F.col(time_col) < timestamp_ntz_literal(day),
            ).alias(name)
            for name, time_col in time_columns.items()
        ]
        return F.struct(F.lit(day).alias("snapshot_date"), *states)

    snapshots_by_key = history.keyed.groupBy(history.key).agg(
        F.array(*map(build_snapshot, days)).alias("_snapshots")
    )
    return snapshots_by_key.select(history.key, F.inline("_snapshots")).filter(
        F.coalesce(*time_columns).isNotNull()
    )


def compact(history: History, tracked_columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows and drop versions that change no tracked column, keeping each record's first and last.

    Changes are detected using row digests, so the wide rows are shuffled only once.
    """
    key = history.key
    row_id = history.row_id
    timeline = history.timeline()
    digests = replace(
        history,
        rows=history.rows.select(
            key, *history.order, row_digest(tracked_columns).alias("_digest")
        ),
    )
    versions = materialize(digests.versions(["_digest"]))
    windowed = timeline.with_next(
        timeline.with_previous(versions, "_before", "_digest"), "_after", row_id
    )
    redundant = windowed.filter(
        "_before._digest = _digest AND _after IS NOT NULL"
    ).select(row_id)
    return (
        get_latest_per_key(history.rows, row_id, row_id)
        .join(redundant, row_id, "left_anti")
        .select(history.rows.columns)
    )
