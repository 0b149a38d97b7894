"""Individual staging steps and end-to-end staging jobs for landing records."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from zonewright.jobs.raw import (
    ENTITY_SOURCES,
    UPDATED_AT,
    VERSION_ORDER,
    RawTables,
    staging_name,
)
from zonewright.jobs.schedule import SPLIT_AT_JUNE, Load
from zonewright.jobs.schemas import ENTITIES
from zonewright.operators.audit import Audit
from zonewright.operators.changes import replace_if_newer
from zonewright.operators.mapping import TargetColumn
from zonewright.operators.quality import ORIGINAL_TEXT
from zonewright.operators.staging import (
    get_latest_per_key,
    select_staging_columns,
    add_lineage_columns,
)
from zonewright.plans.loads import load_typed, upsert_batch
from zonewright.session import create_small_dataframe
from zonewright.sources.warehouse import DEV, Environment

CORE_LEAD_COLUMNS = (
    "id",
    "isdeleted",
    "company",
    "country",
    "status",
    "annualrevenue",
    "ownerid",
    "createddate",
)

# Target types for the legacy CRM's string columns.
LEGACY_TYPES = (
    TargetColumn("isdeleted", "BOOLEAN"),
    TargetColumn("isconverted", "BOOLEAN"),
    TargetColumn("annualrevenue", "NUMBER"),
    TargetColumn("numberofemployees", "NUMBER"),
    TargetColumn("createddate", "TIMESTAMP_NTZ"),
    TargetColumn("mal_date__c", "TIMESTAMP_NTZ"),
)


def landed_accounts(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Read an environment's account landing table by name."""
    warehouse = RawTables(spark, data_dir).attach_to(environment.open(spark))
    return warehouse.read("{Environment}_landing.account")


def narrowed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the core columns from the wide lead landing table."""
    return select_staging_columns(
        RawTables(spark, data_dir).landing("lead", all_columns=True), CORE_LEAD_COLUMNS
    )


def prospects_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prospect landing rows with lineage columns for source system, table, record and version."""
    prospects = (
        RawTables(spark, data_dir)
        .landing("prospect")
        .select("id", "email", "campaign", *VERSION_ORDER)
    )
    return add_lineage_columns(prospects, *ENTITY_SOURCES["prospect"], "id", UPDATED_AT)


def latest_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each activity. Rows with a null id are treated as one activity."""
    return get_latest_per_key(
        RawTables(spark, data_dir).landing("activity"), "id", VERSION_ORDER
    )


def staged_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead staging model: each lead's latest version, with all landing and lineage columns."""
    return RawTables(spark, data_dir).staged("lead", all_columns=True)


def refresh_staging(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = SPLIT_AT_JUNE,
) -> DataFrame:
    """Materialize the staging models incrementally, upserting only the rows delivered by each load.

    This saves downstream models from ranking the full landing history on every run. Returns insert and
    update counts per load and entity.
    """
    raw = RawTables(spark, data_dir)
    warehouse = environment.open(spark)
    metrics = []
    for load, entity in product(loads, ENTITIES):
        table = warehouse.table(staging_name(entity))
        batch = raw.narrowed(load.delivered).staged(entity, all_columns=True)
        counts = upsert_batch(
            table,
            batch,
            "id",
            load.run,
            Audit("staging"),
            replace=replace_if_newer(VERSION_ORDER),
        )
        metrics.append((load.run.batch_id, entity, counts.inserted, counts.updated))
    return create_small_dataframe(
        spark, metrics, "batch_id string, entity string, inserted long, updated long"
    )


def cast_legacy_leads(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    strict: bool = False,
) -> DataFrame:
    """Cast the all-string legacy leads, writing valid rows and quarantining the rest with their original text.

    Returns both valid and rejected rows, with ``failed_columns`` listing the failed casts. If ``strict``, any
    cast failure fails the job before it writes.
    """
    warehouse = environment.open(spark)
    valid_table = warehouse.table("{Environment}_staging.legacy_lead_typed")
    rejected_table = warehouse.table("{Environment}_staging.legacy_lead_rejected")
    leads = (
        RawTables(spark, data_dir)
        .latest("legacy_lead")
        .select("id", *[column.name for column in LEGACY_TYPES])
    )
    load_typed(leads, LEGACY_TYPES, valid_table, rejected_table, strict)
    return valid_table.read().unionByName(
        rejected_table.read().drop(ORIGINAL_TEXT), allowMissingColumns=True
    )
