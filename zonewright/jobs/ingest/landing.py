"""Create, backfill and compact landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonewright.functions.times import day_of
from zonewright.jobs.raw import LOADED_AT, UPDATED_AT, RawTables, landing_name
from zonewright.jobs.schemas import business_columns, declared_schema
from zonewright.operators.history import compact
from zonewright.sources.extracts import LOAD_DATE_COLUMNS
from zonewright.sources.landing import ARRIVAL_DAY, create_landing_table
from zonewright.sources.table import Table
from zonewright.sources.warehouse import DEV, Environment

# Columns that the CRM updates on every save, including no-op saves.
SYSTEM_AUDIT_COLUMNS = (
    "lastmodifieddate",
    "lastmodifiedbyid",
    "systemmodstamp",
    "lastactivitydate",
)


def replace_lead_landing(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    columns: str | None = None,
) -> DataFrame:
    """Create or replace an environment's wide lead landing table, and return statistics per load day.

    The schema is all 205 lead columns, or the DDL in ``columns``. Input with a missing column or a type mismatch is
    rejected, and rows with strings exceeding a declared length are quarantined. The table is partitioned by
    arrival day and becomes the source for the environment's staging models.
    """
    warehouse = environment.open(spark)
    table_name = landing_name("lead")
    schema = StructType.fromDDL(columns) if columns else declared_schema("lead_landing")
    create_landing_table(
        warehouse,
        table_name,
        schema,
        RawTables(spark, data_dir).as_delivered("lead_landing"),
        ARRIVAL_DAY,
    )
    return (
        warehouse.read(table_name)
        .groupBy(*LOAD_DATE_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("input_file_name").alias("file_count"),
            F.max(UPDATED_AT).alias("newest_update"),
        )
    )


def replace_activity_landing(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Create or replace the activity landing table, partitioned by load month, and return its rows.

    The table is fully overwritten, so the job is idempotent.
    """
    warehouse = environment.open(spark)
    table_name = landing_name("activity")
    activities = RawTables(spark, data_dir).as_delivered("activity_landing")
    return create_landing_table(
        warehouse,
        table_name,
        declared_schema("activity_landing"),
        activities,
        LOAD_DATE_COLUMNS[:2],
    ).read()


def _add_load_metadata(activities: DataFrame, batch_id: str) -> DataFrame:
    return activities.withColumns(
        {"load_day": day_of(LOADED_AT), "batch_id": F.lit(batch_id)}
    )


def reload_days(
    table: Table, activities: DataFrame, first_day: date, last_day: date, batch_id: str
) -> None:
    """Idempotently overwrite a range of load day partitions, dropping duplicates and rows with null ids."""
    cleaned = activities.filter("id IS NOT NULL").distinct()
    table.replace_partitions(
        _add_load_metadata(cleaned, batch_id),
        F.col("load_day").between(first_day, last_day),
    )


def backfill_load_days(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 14),
    batch_id: str = "b2",
) -> DataFrame:
    """Backfill a range of load days with cleaned activities, and return statistics per day.

    If the table does not exist, it is first initialized with all raw activities as batch ``b1``.
    """
    activities = RawTables(spark, data_dir).landing("activity")
    table = environment.open(spark).table(
        "{Environment}_landing.activity_by_day", "load_day"
    )
    if not table.exists:
        table.replace(_add_load_metadata(activities, "b1"))
    reload_days(table, activities, first_day, last_day, batch_id)
    return (
        table.read()
        .groupBy("load_day", "batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("total_seconds"),
        )
    )


def compact_lead_landing(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Write the lead history without duplicates or no-op versions, and return the retained rows.

    Staging gives the same result from the compacted table as from the original.
    """
    history = RawTables(spark, data_dir).history("lead", all_columns=True)
    tracked_columns = [
        name
        for name in business_columns(history.rows.columns)
        if name not in SYSTEM_AUDIT_COLUMNS
    ]
    table = environment.open(spark).table("{Environment}_landing.lead_compacted")
    table.replace(compact(history, tracked_columns))
    return table.read().select("row_seq", "id", "status", UPDATED_AT, LOADED_AT)
