"""Reports on lead change history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.text import match_key
from zonewright.functions.times import seconds_between
from zonewright.jobs.raw import LOADED_AT, UPDATED_AT, RawTables
from zonewright.jobs.schedule import SPLIT_AT_JUNE, MONTH_CLOSES, Load
from zonewright.operators.history import (
    as_of_join,
    get_field_changes,
    get_last_known_values,
    get_state_transitions,
    build_daily_snapshots,
    build_validity_periods,
)
from zonewright.plans.derived_tables import refresh_periods
from zonewright.sources.warehouse import DEV, Environment

LEAD_HISTORY = "{Environment}_conformed.lead_history"
PERIOD_COLUMNS = ("status", "ownerid", "isdeleted")


def lead_validity_periods(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each lead's status, owner and delete flag.

    A period runs from ``valid_from`` up to ``valid_to``, which is null for the current period. Late-arriving rows
    are ordered by update time, and reverting to an earlier value starts a new period.
    """
    table = environment.open(spark).table(LEAD_HISTORY)
    table.replace(
        build_validity_periods(
            RawTables(spark, data_dir).history("lead"), PERIOD_COLUMNS
        )
    )
    return table.read()


def extend_lead_history(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = SPLIT_AT_JUNE,
) -> DataFrame:
    """Update the SCD Type 2 history incrementally, rebuilding only the leads in each load."""
    raw = RawTables(spark, data_dir)
    table = environment.open(spark).table(LEAD_HISTORY)
    for load in loads:
        history = raw.narrowed(load.seen).history("lead")
        refresh_periods(
            table, history, load.delivered(history.rows), PERIOD_COLUMNS, load.run
        )
    return table.read()


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    month_closes: Sequence[datetime] = MONTH_CLOSES,
) -> DataFrame:
    """Write month-end snapshots of every lead, both as known at the time and as restated with late-arriving rows.

    Partitions for other snapshot dates are left unchanged.
    """
    snapshot_dates = [close.date() for close in month_closes]
    time_columns = {"known": LOADED_AT, "restated": UPDATED_AT}
    snapshots = build_daily_snapshots(
        RawTables(spark, data_dir).history("lead"),
        snapshot_dates,
        time_columns,
        ["status", "ownerid"],
    ).selectExpr(
        "snapshot_date",
        "id",
        "known.status AS known_status",
        "known.ownerid AS known_owner",
        "restated.status AS restated_status",
        "restated.ownerid AS restated_owner",
        "NOT known <=> restated AS is_restated",
    )
    table = environment.open(spark).table(
        "{Environment}_reporting.lead_snapshot", partition_by="snapshot_date"
    )
    table.replace_partitions(snapshots, F.col("snapshot_date").isin(snapshot_dates))
    return table.read()


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail for leads, with the old and new values, change time and modifying user.

    There is one row per version and field that differs from the previous version. A lead's first version and
    duplicate rows produce no output.
    """
    fields = ["status", "ownerid", "email", "company", "annualrevenue"]
    return get_field_changes(
        RawTables(spark, data_dir).history("lead"), fields, ["lastmodifiedbyid"]
    ).selectExpr(
        "id",
        "row_seq",
        "field_name",
        "old_value",
        "new_value",
        f"{UPDATED_AT} AS changed_at",
        "lastmodifiedbyid AS changed_by",
    )


def activity_lead_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity to the version of its lead that was valid as of the activity time.

    This attributes the activity to the lead's status and owner at that point in time. The lead columns are null
    if the lead is unknown or had no version yet.
    """
    raw = RawTables(spark, data_dir)
    activities = raw.latest("activity").selectExpr(
        "id AS activity_id", "whoid", "activitydatetime"
    )
    lead_columns = ["row_seq", "status", "ownerid", UPDATED_AT]
    return as_of_join(
        activities, raw.history("lead"), "whoid", "activitydatetime", lead_columns
    ).selectExpr(
        *activities.columns,
        "as_of.row_seq AS lead_row_seq",
        "as_of.status AS lead_status",
        "as_of.ownerid AS lead_owner",
        f"as_of.{UPDATED_AT} AS lead_valid_from",
    )


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage leads with the last known value of each contact field, even if a later version clears it.

    Returns one row per lead, which may combine values from several versions. ``restored_count`` is the number of
    fields that keeping only the latest version would have lost.
    """
    fields = ["email", "phone", "company", "country", "annualrevenue"]
    return get_last_known_values(RawTables(spark, data_dir).history("lead"), fields)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lead status transitions, with the dwell time in the preceding status.

    Status comparison ignores case and surrounding spaces. Versions without a status or an update time are ignored,
    and time in a lead's current status is not counted.
    """
    history = RawTables(spark, data_dir).history("lead")
    with_status = history.rows.withColumn("status", match_key("status")).filter(
        "status IS NOT NULL"
    )
    dwell_seconds = seconds_between("entered_at", "left_at")
    transitions = get_state_transitions(replace(history, rows=with_status), "status")
    return transitions.groupBy(
        F.col("from_state").alias("from_status"), F.col("to_state").alias("to_status")
    ).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("id").alias("lead_count"),
        (F.sum(dwell_seconds).cast("double") / F.count("*")).alias(
            "mean_dwell_seconds"
        ),
        F.max(dwell_seconds).cast("double").alias("max_dwell_seconds"),
    )
