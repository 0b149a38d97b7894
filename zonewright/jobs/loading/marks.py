"""Watermark-based incremental loads, and checks for the rows they miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.jobs.contacts import CONTACT_ENTITY_BY_SYSTEM
from zonewright.jobs.raw import UPDATED_AT, VERSION_ORDER, RawTables, latest
from zonewright.jobs.schedule import QUARTERLY, TWO_MONTHLY, Load
from zonewright.operators.audit import Audit
from zonewright.operators.changes import (
    STORED,
    LatestVersions,
    filter_upsert_rows,
    high_water_mark,
    replace_if_changed,
    incremental_filter,
)
from zonewright.operators.mapping import TargetColumn
from zonewright.plans.loads import (
    IncrementalSpec,
    load_incremental_model,
    load_by_source_watermarks,
    upsert_batch,
)
from zonewright.sources.warehouse import DEV, Environment, Warehouse

WATERMARK_COLUMN = "landing_updated_date_time"

LEGACY_LEAD_SPEC = IncrementalSpec(
    key="id",
    mark=UPDATED_AT,
    contract=[
        TargetColumn("id", "VARCHAR"),
        TargetColumn("status", "VARCHAR"),
        TargetColumn("isconverted", "BOOLEAN"),
        TargetColumn("annualrevenue", "NUMBER"),
        TargetColumn("createddate", "TIMESTAMP_NTZ"),
        TargetColumn(UPDATED_AT, "TIMESTAMP_NTZ"),
    ],
)


def landing_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum update timestamp of each non-empty landing table."""
    return high_water_mark(
        RawTables(spark, data_dir).deliveries(), UPDATED_AT, by="table_name"
    )


def activities_above_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity landing rows that are newer than the first quarter's watermark."""
    activities = RawTables(spark, data_dir).landing("activity")
    new_rows = incremental_filter(activities, QUARTERLY[0].seen(activities), UPDATED_AT)
    return new_rows.select("row_seq", "id", "status", UPDATED_AT)


def load_legacy_leads(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = QUARTERLY,
) -> DataFrame:
    """Load legacy leads newer than the watermark at the end of each quarter, and return the typed table."""
    warehouse = environment.open(spark)
    table = warehouse.table("{Environment}_conformed.legacy_lead")
    rejected_table = warehouse.table("{Environment}_conformed.legacy_lead_unreadable")
    landing = RawTables(spark, data_dir).landing("legacy_lead")
    for load in loads:
        source = LatestVersions(load.seen(landing), latest, UPDATED_AT)
        load_incremental_model(
            source, table, rejected_table, LEGACY_LEAD_SPEC, load.run
        )
    return table.read()


def leads_missed_by_mark(
    spark: SparkSession, data_dir: str, loads: Sequence[Load] = TWO_MONTHLY
) -> DataFrame:
    """Return the leads that strict watermark loads leave missing or stale, compared with a full refresh.

    The loads are replayed in a scratch table. A lead is missed if its latest version has a null timestamp, or
    arrived after the watermark had passed it. Many missed leads indicate that a lookback window is needed.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    columns = ["id", "status", UPDATED_AT, "row_seq"]
    table = Warehouse.scratch(spark).table("lead_by_mark")
    for load in loads:
        new_rows = incremental_filter(
            load.seen(landing), table.read_if_exists(), UPDATED_AT
        )
        upsert_batch(table, latest(new_rows).select(columns), "id", load.run)
    missed = filter_upsert_rows(
        latest(landing).select(columns),
        table.read(),
        "id",
        replace_if_changed(["row_seq"]),
        columns,
    )
    return missed.select(
        "id",
        F.when(F.col(STORED).isNull(), "missing").otherwise("stale").alias("problem"),
        F.when(F.col(UPDATED_AT).isNull(), "undated")
        .otherwise("not_above_mark")
        .alias("cause"),
        F.col(STORED)["status"].alias("stored_status"),
        F.col(STORED)[UPDATED_AT].alias("stored_update"),
        F.col("status").alias("latest_status"),
        F.col(UPDATED_AT).alias("latest_update"),
    )


def load_with_lookback(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = TWO_MONTHLY,
    lookback_days: float = 7,
) -> DataFrame:
    """Load leads with a lookback window before the watermark to capture most late-arriving rows.

    Rows in the window that are already stored are not rewritten, so ``record_version`` increments once per
    loaded version. Rows with a null timestamp are loaded on the first run only.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    columns = ["id", "status", "ownerid", "row_seq", WATERMARK_COLUMN]
    lookback = timedelta(days=lookback_days)
    table = environment.open(spark).table("{Environment}_conformed.lead_status")
    for load in loads:
        recent = incremental_filter(
            load.seen(landing),
            table.read_if_exists(),
            UPDATED_AT,
            WATERMARK_COLUMN,
            lookback,
        )
        batch = (
            latest(recent)
            .withColumnRenamed(UPDATED_AT, WATERMARK_COLUMN)
            .select(columns)
        )
        upsert_batch(
            table,
            batch,
            "id",
            load.run,
            Audit(),
            replace=replace_if_changed(["row_seq"]),
        )
    return table.read().select(*columns, "updated_batch_id", "record_version")


def per_source_run_log(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = TWO_MONTHLY,
) -> DataFrame:
    """Load three source systems into one table using per-source watermarks, and return the run log.

    With a shared watermark, a fast source would cause a lagging source's rows to be skipped. The log has one row
    per run and system, in which ``offered`` is the sum of ``inserted``, ``updated`` and ``skipped``.
    """
    raw = RawTables(spark, data_dir)
    warehouse = environment.open(spark)
    table = warehouse.table("{Environment}_sanitized.source_contact")
    run_log = warehouse.table("{Environment}_sanitized.source_contact_run_log")
    for load in loads:
        versions_by_system = {
            system: load.seen(raw.landing(entity)).selectExpr(
                "string(id) AS id", "email", "company", *VERSION_ORDER
            )
            for system, entity in CONTACT_ENTITY_BY_SYSTEM.items()
        }
        load_by_source_watermarks(
            table, run_log, versions_by_system, "id", VERSION_ORDER, load.run
        )
    return run_log.read()
