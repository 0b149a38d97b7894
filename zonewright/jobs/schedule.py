"""Load windows and schedules for backfilling landed history in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.times import timestamp_ntz_literal
from zonewright.run import Run
from zonewright.sources.landing import ARRIVAL_DAY, LOADED_AT


@dataclass(frozen=True)
class Load:
    """A run and its arrival-time window. A load with no ``end`` also includes rows with a null arrival time."""

    run: Run
    start: datetime | None = None
    end: datetime | None = None

    def seen(self, landing: DataFrame) -> DataFrame:
        """Return all rows that arrived before the end of this load's window."""
        return _filter_arrived_before(landing, self.end) if self.end else landing

    def delivered(self, landing: DataFrame) -> DataFrame:
        """Return the rows that arrived within this load's window."""
        return (
            _filter_arrived_since(self.seen(landing), self.start)
            if self.start
            else self.seen(landing)
        )

    def earlier(self, landing: DataFrame) -> DataFrame:
        """Return the rows covered by previous loads."""
        return (
            _filter_arrived_before(landing, self.start)
            if self.start
            else landing.limit(0)
        )


def _prune_day_partitions(landing: DataFrame, partition_filter: Column) -> DataFrame:
    """Apply the partition filter if the table is partitioned by arrival day."""
    return (
        landing.filter(partition_filter) if ARRIVAL_DAY in landing.columns else landing
    )


def _filter_arrived_before(landing: DataFrame, cutoff: datetime) -> DataFrame:
    return _prune_day_partitions(landing, F.col(ARRIVAL_DAY) <= cutoff.date()).filter(
        F.col(LOADED_AT) < timestamp_ntz_literal(cutoff)
    )


def _filter_arrived_since(landing: DataFrame, cutoff: datetime) -> DataFrame:
    arrival_day = F.col(ARRIVAL_DAY)
    loaded_at = F.col(LOADED_AT)
    pruned = _prune_day_partitions(
        landing, (arrival_day >= cutoff.date()) | arrival_day.isNull()
    )
    return pruned.filter(
        (loaded_at >= timestamp_ntz_literal(cutoff)) | loaded_at.isNull()
    )


def build_load_schedule(run_times: Sequence[datetime]) -> tuple[Load, ...]:
    """Build loads ``b1``, ``b2``, etc. at the given run times. Together they cover every row exactly once."""
    bounds = [None, *run_times[:-1], None]
    return tuple(
        Load(Run(f"b{index + 1}", run_time), *bounds[index : index + 2])
        for index, run_time in enumerate(run_times)
    )


# By default, jobs backfill the first half of 2024.
MONTH_CLOSES = tuple(datetime(2024, month, 1) for month in range(2, 8))
FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY = MONTH_CLOSES

MONTHLY = build_load_schedule(MONTH_CLOSES)
TWO_MONTHLY = build_load_schedule([MARCH, MAY, JULY])
QUARTERLY = build_load_schedule([APRIL, JULY])
SPLIT_AT_JUNE = build_load_schedule([JUNE, JULY])
SINGLE_LOAD = build_load_schedule([JULY])

SINCE_MAY = TWO_MONTHLY[-1]
SINCE_JUNE = SPLIT_AT_JUNE[-1]
