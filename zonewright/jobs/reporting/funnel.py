"""Sales funnel reports, excluding soft-deleted leads."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewright.functions.times import month_of, seconds_between
from zonewright.jobs.raw import MILESTONES, RawTables, is_live
from zonewright.operators.profiling import exact_percentiles

SECONDS_PER_HOUR = 3600

REPORT_NAMES = {
    "region__c": "region",
    "leadersegment__c": "leader_segment",
    "subsegment__c": "sub_segment",
    "channelpartneraccount__c": "channel_partner",
    "leadsource": "lead_source",
}


def _read_live_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        RawTables(spark, data_dir)
        .latest("lead")
        .filter(is_live())
        .withColumnsRenamed(REPORT_NAMES)
    )


def _lead_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("lead_count"),
        F.count_if("isconverted").alias("converted_count"),
    ]


def funnel_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute milestone counts and the conversion rate by creation month and lead source.

    Each non-deleted lead is counted once, using its latest version. A milestone counts as reached if its date is
    not null, even if the dates are out of order.
    """
    return (
        _read_live_leads(spark, data_dir)
        .groupBy(month_of("createddate").alias("cohort_month"), "lead_source")
        .agg(
            F.count("*").alias("lead_count"),
            *[
                F.count(MILESTONES[name]).alias(f"{name}_count")
                for name in ("mal", "mql", "sal")
            ],
            F.count_if("isconverted").alias("converted_count"),
            (F.count_if("isconverted") / F.count("*")).alias("conversion_rate"),
        )
    )


def funnel_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of the hours between consecutive milestones, by region.

    A lead is included in a step only if both dates are present and in order. The percentiles are exact.
    """
    steps = {
        f"{start}_to_{end}": seconds_between(MILESTONES[start], MILESTONES[end]).cast(
            "double"
        )
        / SECONDS_PER_HOUR
        for start, end in pairwise(MILESTONES)
    }
    durations = (
        _read_live_leads(spark, data_dir)
        .withColumns(steps)
        .unpivot("region", list(steps), "funnel_step", "hours")
    )
    percentiles = {"median_hours": 0.5, "p90_hours": 0.9}
    summary = exact_percentiles(
        durations.filter("hours >= 0"), ["region", "funnel_step"], "hours", percentiles
    )
    return summary.withColumnsRenamed({"row_count": "lead_count", "mean": "mean_hours"})


def segment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads, conversions and owners by region, segment and sub-segment, with subtotals and a grand total.

    ``detail_level`` is the number of dimensions a row is grouped by, which distinguishes subtotals from null values.
    """
    dimensions = ["region", "leader_segment", "sub_segment"]
    by_owner = (
        _read_live_leads(spark, data_dir)
        .groupBy(*dimensions, "ownerid")
        .agg(*_lead_count_aggregates())
    )
    aggregates = [
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("lead_count", "converted_count")
        ],
        F.count_distinct("ownerid").alias("owner_count"),
    ]
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail_level")
    subtotals = by_owner.groupingSets(
        [dimensions[:1], dimensions[:2], dimensions], *dimensions
    ).agg(level, *aggregates)
    # A rollup over empty input returns no grand total row, so compute it separately.
    grand_total = by_owner.agg(F.lit(0).alias("detail_level"), *aggregates)
    report = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return report.select(
        "detail_level", *dimensions, "lead_count", "converted_count", "owner_count"
    )


def top_channel_partners(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the channel partners with the most converted leads in each region.

    Ties are broken by highest lead count, then lowest id. Partners with no matching account are kept with a null name.
    """
    leads = _read_live_leads(spark, data_dir).filter("channel_partner IS NOT NULL")
    partners = leads.groupBy("region", "channel_partner").agg(*_lead_count_aggregates())
    sort_order = [F.desc("converted_count"), F.desc("lead_count"), "channel_partner"]
    ranked = partners.withColumn(
        "partner_rank",
        F.row_number().over(Window.partitionBy("region").orderBy(*sort_order)),
    )
    partner_names = (
        RawTables(spark, data_dir)
        .latest("account")
        .selectExpr("id AS channel_partner", "name AS partner_name")
    )
    return (
        ranked.filter(F.col("partner_rank") <= top)
        .join(partner_names, "channel_partner", "left")
        .select(
            "region",
            "partner_rank",
            "channel_partner",
            "partner_name",
            "lead_count",
            "converted_count",
        )
    )
