"""Remove rows from stored tables to retract bad batches or fulfill data subject erasure requests.

As with loads, each step can be retried with the same run after a failure at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.operators.changes import CHANGE_TYPE, DELETE, UPDATE
from zonewright.operators.joins import broadcast_if_small, lookup_join, allow_skew_split
from zonewright.operators.mapping import union_sources
from zonewright.operators.staging import get_latest_per_key, select_staging_columns
from zonewright.plans.loads import write_changes
from zonewright.run import Run
from zonewright.sources.scratch import materialized
from zonewright.sources.table import MAX_BROADCAST_KEYS, Table

log = logging.getLogger(__name__)

WITHDRAWN_BY = "withdrawn_batch_id"


@dataclass(frozen=True)
class RetractableHistory:
    """A partitioned ``landing`` table, the ``current`` version of each record, and retracted rows in ``withdrawn``.

    ``current`` has the same columns as the landing table.
    """

    landing: Table
    current: Table
    withdrawn: Table
    key: str
    order: Sequence[str]

    def retract(self, partition_filter: Column, run: Run) -> None:
        """Move the matching partitions to ``withdrawn`` and roll back their effect on the other two tables.

        Only records whose current version is in those partitions are written: they revert to their latest
        remaining version, or are deleted if there is none. No other partition is rewritten.
        """
        if self.landing.has_taken(run):
            return
        landing_df = self.landing.read()
        self.withdrawn.append(
            landing_df.filter(partition_filter).withColumn(
                WITHDRAWN_BY, F.lit(run.batch_id)
            ),
            run,
        )
        with materialized(
            self.current.read().filter(partition_filter).select(self.key)
        ) as affected_keys:
            join_keys = broadcast_if_small(affected_keys, MAX_BROADCAST_KEYS)
            remaining = allow_skew_split(
                lookup_join(
                    landing_df.filter(~partition_filter.eqNullSafe(True)),
                    join_keys,
                    self.key,
                    "semi",
                )
            )
            reverted = get_latest_per_key(remaining, self.key, self.order).withColumn(
                CHANGE_TYPE, F.lit(UPDATE)
            )
            changes = affected_keys.join(reverted, self.key, "left").fillna(
                {CHANGE_TYPE: DELETE}
            )
            write_changes(self.current, changes, self.key, run)
        # Write the landing table last so that a retry finds the same rows to retract.
        self.landing.replace_partitions(landing_df.limit(0), partition_filter, run)


@dataclass(frozen=True)
class ErasableTable:
    """A landing table and a ``ledger`` that logs the records erased from it.

    A row matches if its ``subject`` is on the erasure list. Matching rows are erased along with all stored and
    future rows that share their ``key``. The ledger holds the key, ``batch_id``, ``removed_rows`` (stored rows
    deleted), ``refused_rows`` (incoming rows rejected) and ``step`` (the sequence number of the ledger write).
    Null keys are grouped into one entry.
    """

    table: Table
    ledger: Table
    key: str
    subject: Column

    def erased_keys(self) -> DataFrame:
        """Return the non-null keys that have been erased."""
        return self.ledger.read().select(self.key).dropna()

    def erase(
        self, subjects: DataFrame, run: Run, batch: DataFrame | None = None
    ) -> list[str]:
        """Erase the ``subjects`` (a single-column DataFrame) and load any non-erased rows from ``batch``.

        Rejected rows are never written. Earlier copies of erased rows are purged if this job wrote them.
        Directories written by other jobs are logged and returned, and must be deleted to complete the erasure.
        """
        erasure_run = Run(f"{run.batch_id}/erase", run.clock) if batch is None else run
        if not self.table.has_taken(erasure_run):
            inputs = {True: self.table.read_if_exists(), False: batch}
            tagged = [
                df.withColumn("_is_stored", F.lit(is_stored))
                for is_stored, df in inputs.items()
                if df is not None
            ]
            df = _add_membership_flag(
                union_sources(tagged, fill_missing=True),
                self.subject,
                subjects,
                "_is_hit",
            )
            self._record(df, run.batch_id, erasure_run)
            retained_df = _add_membership_flag(
                df, F.col(self.key), self.erased_keys(), "_is_known"
            ).filter("NOT (_is_hit OR _is_known)")
            columns = [
                name for name in df.columns if name not in ("_is_stored", "_is_hit")
            ]
            is_current_step = F.col("step") == self.ledger.batch_ids.index(
                erasure_run.batch_id
            )
            if (
                self.ledger.read()
                .filter(is_current_step & (F.col("removed_rows") > 0))
                .isEmpty()
            ):
                self.table.append(
                    select_staging_columns(
                        retained_df.filter("NOT _is_stored"), columns
                    ),
                    erasure_run,
                )
            else:
                self.table.replace(
                    select_staging_columns(retained_df, columns), erasure_run
                )
        if unpurged_paths := self.table.purge():
            log.warning(
                "erased rows may remain until these folders are deleted: %s",
                " ".join(unpurged_paths),
            )
        return unpurged_paths

    def _record(self, df: DataFrame, batch_id: str, erasure_run: Run) -> None:
        keys = df.filter("_is_hit").select(self.key)
        keys = keys.union(self.erased_keys()) if self.ledger.exists else keys
        erased_df = _add_membership_flag(df, F.col(self.key), keys, "_is_known").filter(
            "_is_hit OR _is_known"
        )
        entries = (
            allow_skew_split(erased_df)
            .groupBy(self.key)
            .agg(
                F.lit(batch_id).alias("batch_id"),
                F.lit(len(self.ledger.batch_ids)).alias("step"),
                F.count_if("_is_stored").alias("removed_rows"),
                F.count_if(~F.col("_is_stored")).alias("refused_rows"),
            )
        )
        self.ledger.append(entries, erasure_run)


def _add_membership_flag(
    df: DataFrame, value: Column, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether ``value`` appears in the single-column ``lookup_df``."""
    joined = lookup_join(
        df, lookup_df.toDF("_listed").distinct(), value == F.col("_listed")
    )
    return joined.withColumn(flag_column, F.col("_listed").isNotNull()).drop("_listed")
