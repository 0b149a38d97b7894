"""Derived tables that are refreshed incrementally from changed rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.names import ColumnNames
from zonewright.operators.audit import Audit
from zonewright.operators.changes import (
    CHANGE_TYPE,
    CHANGED_COLUMNS,
    DELETE,
    STORED,
    UPDATE,
    filter_upsert_rows,
    diff_snapshots,
    replace_if_changed,
    replace_if_newer,
)
from zonewright.operators.history import History, build_validity_periods
from zonewright.operators.joins import lookup_join, allow_skew_split
from zonewright.operators.mapping import union_sources
from zonewright.operators.merging import merge_group_by
from zonewright.plans.loads import plan_changes, write_changes, upsert_batch
from zonewright.run import Run
from zonewright.sources.scratch import materialize
from zonewright.sources.table import MAX_BROADCAST_KEYS, StagedLoad, Table


@dataclass(frozen=True)
class GoldenRecords:
    """A golden record table and the current source records that are merged into it.

    The ``entity`` column identifies each record's entity. If it is null, the record belongs to no entity.
    """

    records: Table
    golden: Table
    record_key: ColumnNames
    order: Sequence[str]
    entity: str
    rules: Mapping[str, Column]

    def refresh(self, batch: DataFrame, run: Run) -> None:
        """Upsert a batch with one version per record, and re-merge the records' old and new entities.

        Versions that are not newer than the stored ones are ignored. An entity without records is deleted.
        """
        if self.records.has_taken(run):
            return
        stored = self.records.read_for(batch, self.record_key)
        changes = filter_upsert_rows(
            batch, stored, self.record_key, replace_if_newer(self.order), [self.entity]
        )
        staged = self.records.prepare_upsert(changes, self.record_key, notes=[STORED])
        members = self.records.read(staged).filter(F.col(self.entity).isNotNull())
        if stored is None:
            upsert_batch(
                self.golden,
                merge_group_by(members, self.entity, self.rules),
                self.entity,
                run,
                Audit(),
            )
        else:
            write_changes(
                self.golden, self._merged_again(staged, members, run), self.entity, run
            )
        # Commit the source records last so that a retry finds the same affected entities.
        self.records.commit(staged, run)

    def _merged_again(
        self, staged: StagedLoad, members: DataFrame, run: Run
    ) -> DataFrame:
        """Recompute golden records for the staged records' old and new entities, tagged with a change type."""
        entity = self.entity
        entity_keys = staged.batch().select(
            F.explode(F.array(entity, F.col(STORED)[entity])).alias(entity)
        )
        affected_keys = entity_keys.dropna().distinct()
        join_keys = (
            F.broadcast(affected_keys)
            if 2 * staged.counts.total <= MAX_BROADCAST_KEYS
            else allow_skew_split(affected_keys)
        )
        merged = merge_group_by(
            allow_skew_split(members.join(join_keys, entity, "left_semi")),
            entity,
            self.rules,
        )
        refreshed = affected_keys.join(
            merged.withColumn("_has_records", F.lit(True)), entity, "left"
        )
        change_type = F.when(F.col("_has_records"), F.col(CHANGE_TYPE)).otherwise(
            DELETE
        )
        changes = plan_changes(self.golden, refreshed, entity, run, Audit())
        return changes.withColumn(CHANGE_TYPE, change_type).drop("_has_records")


@dataclass(frozen=True)
class GroupCounts:
    """Record counts per group after each run, and each record's current group.

    ``totals`` holds the group columns plus ``batch_id``, ``record_count`` and ``count_change`` for every
    group that was non-empty before or after that run. Partition it by ``batch_id``.
    """

    records: Table
    totals: Table
    key: ColumnNames
    order: Sequence[str]
    groups: Sequence[str]
    counted: str

    def refresh(self, batch: DataFrame, run: Run) -> None:
        """Update group counts from the batch's newer records, counting only those whose ``counted`` flag is true."""
        if self.records.has_taken(run):
            return
        membership_columns = [*self.groups, self.counted]
        changes = filter_upsert_rows(
            batch,
            self.records.read_for(batch, self.key),
            self.key,
            replace_if_newer(self.order),
            membership_columns,
        )
        staged = self.records.prepare_upsert(changes, self.key, notes=[STORED])

        def build_deltas(df: DataFrame, delta: int) -> DataFrame:
            return df.filter(F.col(self.counted)).selectExpr(
                *self.groups, "0L AS before", f"{delta}L AS change"
            )

        contributions = [
            build_deltas(staged.batch(), 1),
            build_deltas(staged.batch().select(f"{STORED}.*"), -1),
        ]
        if self.records.exists:
            previous_totals = self.totals.read().filter(
                F.col("batch_id") == self.records.batch_ids[-1]
            )
            contributions.append(
                previous_totals.selectExpr(
                    *self.groups, "record_count AS before", "0L AS change"
                )
            )
        counts = (
            union_sources(contributions)
            .groupBy(*self.groups)
            .agg(
                F.expr("sum(before + change) AS record_count"),
                F.expr("sum(change) AS count_change"),
            )
        )
        active_groups = counts.filter("record_count > 0 OR count_change <> 0")
        self.totals.append(
            active_groups.select(F.lit(run.batch_id).alias("batch_id"), "*"), run
        )
        self.records.commit(staged, run)


def refresh_periods(
    table: Table, history: History, batch: DataFrame, tracked: Sequence[str], run: Run
) -> None:
    """Refresh validity periods for the batch's keys only, with the same result as a full rebuild.

    A late-arriving version can split, shift or remove existing periods, so each affected record is rebuilt
    from its full history. Only changed periods are written.
    """
    if table.has_taken(run):
        return
    key = [history.key, "version_no"]
    if not table.exists:
        table.replace(build_validity_periods(history, tracked), run, key)
        return
    affected_keys = materialize(batch.select(history.key).distinct())

    def filter_affected(df: DataFrame) -> DataFrame:
        return allow_skew_split(
            lookup_join(df, affected_keys, history.key, "left_semi")
        )

    versions = materialize(
        filter_affected(history.keyed.select(history.key, *history.order, *tracked))
    )
    changes = diff_snapshots(
        filter_affected(table.read()),
        build_validity_periods(replace(history, rows=versions), tracked),
        key,
    )
    write_changes(table, changes.drop(CHANGED_COLUMNS), key, run)


@dataclass(frozen=True)
class LookupSpec:
    """A denormalized column ``name`` that copies ``value`` from the lookup row whose ``key`` equals column ``by``."""

    name: str
    by: str
    rows: DataFrame
    key: str
    value: str

    @property
    def found(self) -> str:
        """Name of the flag column that distinguishes an unmatched lookup from a match with a null value."""
        return f"{self.name}_found"


def with_lookups(df: DataFrame, lookups: Sequence[LookupSpec]) -> DataFrame:
    """Add the value column and match flag for each lookup."""
    for lookup in lookups:
        lookup_df = lookup.rows.select(
            F.col(lookup.key).alias("_key"), F.col(lookup.value).alias(lookup.name)
        )
        df = lookup_join(df, lookup_df, F.col(lookup.by) == F.col("_key"))
        df = df.withColumn(lookup.found, F.col("_key").isNotNull()).drop("_key")
    return df


def refresh_lookups(
    table: Table, key: ColumnNames, lookups: Sequence[LookupSpec], run: Run
) -> DataFrame:
    """Recompute the lookup columns and update only rows whose value or match flag changed.

    Returns the rows in which a value changed, with their old lookup columns in the ``previous`` struct.
    """
    lookup_columns = [
        name for lookup in lookups for name in (lookup.name, lookup.found)
    ]
    stored = (
        table.read()
        .withColumn("previous", F.struct(*lookup_columns))
        .drop(*lookup_columns)
    )
    changes = with_lookups(stored, lookups).filter(
        replace_if_changed(lookup_columns).admits("previous")
    )
    staged = table.prepare_upsert(
        changes.withColumn(CHANGE_TYPE, F.lit(UPDATE)), key, notes=["previous"]
    )
    table.commit(staged, run)
    return (
        staged.batch()
        .drop(CHANGE_TYPE)
        .filter(
            replace_if_changed([lookup.name for lookup in lookups]).admits("previous")
        )
    )
