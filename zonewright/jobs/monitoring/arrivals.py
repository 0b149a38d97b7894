"""Ingestion volume and latency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewright.functions.times import day_of, month_of, whole_seconds_between
from zonewright.jobs.raw import LOADED_AT, UPDATED_AT, RawTables
from zonewright.operators.joins import lookup_join, allow_skew_split
from zonewright.operators.sketches import (
    build_daily_sketches,
    estimate_rolling_distinct,
)
from zonewright.sources.scratch import materialize
from zonewright.sources.warehouse import DEV, Environment

VOLUME_BASELINE_DAYS = 7
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def _build_watermark_calendar(df: DataFrame) -> DataFrame:
    """Return one row per table and day, from first load to last, with the watermark before and after that day.

    The windows run over daily aggregates, so their partitions stay small regardless of table size.
    """
    window = Window.partitionBy("table_name").orderBy("load_day")
    daily_stats = df.groupBy("table_name", "load_day").agg(
        F.count("*").alias("loaded"), F.max(UPDATED_AT).alias("newest")
    )
    until_next_load = F.sequence(
        "load_day",
        F.coalesce(F.date_sub(F.lead("load_day").over(window), 1), "load_day"),
    )
    days = daily_stats.withColumn("days", until_next_load).withColumn(
        "day", F.explode("days")
    )
    days = days.selectExpr(
        "table_name",
        "day AS load_day",
        "if(day = load_day, loaded, 0) AS row_count",
        "newest",
    )

    baseline = F.avg("row_count").over(window.rowsBetween(-VOLUME_BASELINE_DAYS, -1))
    return days.withColumns(
        {
            "high_water_mark": F.max("newest").over(window),
            "previous_mark": F.max("newest").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "volume_ratio": F.when(
                F.row_number().over(window) > VOLUME_BASELINE_DAYS,
                F.try_divide("row_count", baseline),
            ),
        }
    )


def daily_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing table's daily volume, watermark and late-arriving rows, including days without loads.

    ``behind_mark_rows`` counts the rows that a daily watermark-based load would have skipped. ``volume_ratio``
    is a day's row count divided by the mean of the previous seven days.
    """
    keys = ["table_name", "load_day"]
    landed = (
        RawTables(spark, data_dir)
        .deliveries()
        .withColumn("load_day", day_of(LOADED_AT))
        .dropna(subset=LOADED_AT)
    )
    calendar = materialize(_build_watermark_calendar(landed))
    late_rows = allow_skew_split(lookup_join(landed, calendar, keys, "inner")).filter(
        F.col(UPDATED_AT) <= F.col("previous_mark")
    )
    return calendar.join(late_rows.groupBy(*keys).count(), keys, "left").selectExpr(
        *keys,
        "row_count",
        "high_water_mark",
        "coalesce(count, 0) AS behind_mark_rows",
        "volume_ratio",
    )


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of update-to-load lag in seconds, by table and month, for sizing a lookback window.

    The row count and maximum lag are exact; the percentiles are approximate. Clock skew can produce a
    negative lag.
    """
    lags = (
        RawTables(spark, data_dir)
        .deliveries()
        .withColumn("lag", whole_seconds_between(UPDATED_AT, LOADED_AT))
    )
    percentiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        lags.filter("lag IS NOT NULL")
        .groupBy("table_name", month_of(LOADED_AT).alias("load_month"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(["p50_lag", "p95_lag", "p99_lag"])
            ],
            F.max("lag").alias("max_lag"),
        )
    )


def rolling_distinct_leads(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Estimate the distinct leads loaded over rolling 1-, 7- and 28-day windows from persisted daily sketches.

    Daily distinct counts are not additive, but their sketches can be merged, so no window needs to rescan
    the leads.
    """
    leads = (
        RawTables(spark, data_dir)
        .landing("lead")
        .withColumn("load_day", day_of(LOADED_AT))
    )
    table = environment.open(spark).table("{Environment}_reporting.daily_lead_sketch")
    table.replace(build_daily_sketches(leads, "load_day", "id"))
    return estimate_rolling_distinct(
        table.read(), "load_day", {"leads_1d": 1, "leads_7d": 7, "leads_28d": 28}
    )
