"""Sessionization that stays correct for arbitrarily late-arriving events.

Events are grouped into time bins (tumbling windows) as wide as the session gap. Events in one bin are less
than a gap apart, so they always share a session, and a bin only needs its first timestamp, last timestamp
and event count. Each key has one row per bin, regardless of its number of events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonewright.functions.times import seconds_between


def aggregate_activity_bins(
    events: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Aggregate batch or streaming events by key and time bin. Events with a null key or timestamp are ignored."""
    time_bin = F.window(time_column, f"{gap // timedelta(microseconds=1)} microseconds")
    bins = (
        events.filter(F.col(key).isNotNull())
        .groupBy(key, time_bin)
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            F.count("*").alias("row_count"),
        )
    )
    return bins.select(
        key,
        F.col("window.start").alias("cell_start"),
        "first_at",
        "last_at",
        "row_count",
    )


def sessionize_bins(bins: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge bins into sessions, starting a new session after at least ``gap`` of inactivity."""
    window = Window.partitionBy(key).orderBy("cell_start")
    is_new_session = (
        seconds_between(F.lag("last_at").over(window), "first_at")
        >= gap.total_seconds()
    )
    flagged = bins.withColumn("after_pause", is_new_session)
    numbered = flagged.withColumn("session", F.count_if("after_pause").over(window))
    sessions = numbered.groupBy(key, "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("row_count").alias("row_count"),
    )
    return sessions.drop("session")
