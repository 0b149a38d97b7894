"""Streaming jobs that monitor incoming data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.times import seconds_between, whole_seconds_between
from zonewright.jobs.raw import LOADED_AT, UPDATED_AT, RawTables
from zonewright.operators.joins import JoinInterval
from zonewright.operators.sessions import aggregate_activity_bins, sessionize_bins
from zonewright.sources.warehouse import DEV, Environment
from zonewright.streaming.feeds import Feed
from zonewright.streaming.operators import (
    deduplicate_stream,
    append_interval_join,
    upsert_aggregates,
)

HOURLY_LOAD = "{Environment}_reporting.hourly_lead_load"
EARLY_ACTIVITIES = "{Environment}_reporting.early_activity"
UPDATE_CELLS = "{Environment}_reporting.lead_update_cell"

LATENESS_THRESHOLD = timedelta(hours=24)
FIRST_DAY_WINDOW = JoinInterval(
    "lead_id", start="createddate", at="activitydatetime", length=timedelta(hours=24)
)
BURST_GAP = timedelta(hours=6)
MIN_BURST_ROWS = 3


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Publish lead row counts, late-arrival counts and maximum lag for each hourly window of update time.

    Every row with an update time is counted, however late it arrives. Late rows update previously published windows.
    """
    feed = Feed(environment.open(spark), "load_monitor", interval)
    hourly_metrics = (
        RawTables(spark, data_dir)
        .landing_stream("lead")
        .groupBy(F.window(UPDATED_AT, "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("isdeleted").alias("deleted_rows"),
            F.count_if(
                seconds_between(UPDATED_AT, LOADED_AT)
                > LATENESS_THRESHOLD.total_seconds()
            ).alias("late_rows"),
            F.max(whole_seconds_between(UPDATED_AT, LOADED_AT)).alias(
                "max_lag_seconds"
            ),
        )
    )
    windows = hourly_metrics.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
    upsert_aggregates(feed, windows, HOURLY_LOAD, "window_start").awaitTermination()
    return feed.warehouse.read(HOURLY_LOAD)


def stream_early_activities(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Append completed activities that occurred within 24 hours of lead creation, without duplicates.

    Either the lead or the activity may arrive first, with any delay. Later versions do not retract emitted rows.
    """
    raw = RawTables(spark, data_dir)
    feed = Feed(environment.open(spark), "early_activities", interval)
    leads = raw.landing_stream("lead").selectExpr("id AS lead_id", "createddate")
    completed = raw.landing_stream("activity").filter("status = 'Completed'")
    activities = completed.selectExpr(
        "whoid AS lead_id", "id AS activity_id", "activitydatetime"
    )
    append_interval_join(
        feed, leads.dropna(), activities.dropna(), FIRST_DAY_WINDOW, EARLY_ACTIVITIES
    ).awaitTermination()
    wait_seconds = whole_seconds_between("createddate", "activitydatetime")
    return feed.warehouse.read(EARLY_ACTIVITIES).withColumn(
        "wait_seconds", wait_seconds
    )


def stream_update_bursts(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Detect bursts of closely spaced updates to a lead, such as those caused by a sync loop.

    The stream stores each lead's updates aggregated into time bins, which are sessionized on read. A late
    row therefore updates only one bin, even if it merges two bursts.
    """
    feed = Feed(environment.open(spark), "update_bursts", interval)
    updates = (
        RawTables(spark, data_dir)
        .landing_stream("lead")
        .select("row_seq", "id", "lastmodifieddate")
    )
    bins = aggregate_activity_bins(
        deduplicate_stream(updates.dropna()), "id", "lastmodifieddate", BURST_GAP
    )
    upsert_aggregates(feed, bins, UPDATE_CELLS, ["id", "cell_start"]).awaitTermination()
    sessions = sessionize_bins(feed.warehouse.read(UPDATE_CELLS), "id", BURST_GAP)
    return sessions.filter(F.col("row_count") >= MIN_BURST_ROWS)
