"""Streaming jobs that keep warehouse tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.jobs.contacts import union_contacts
from zonewright.jobs.ingest.extracts import lead_extract_landing
from zonewright.jobs.mastering.golden_contacts import MASTERED_COLUMNS, contact_master
from zonewright.jobs.modelling.sales_lead import crm_key
from zonewright.jobs.raw import UPDATED_AT, VERSION_ORDER, RawTables, latest
from zonewright.jobs.schemas import business_columns
from zonewright.operators.audit import Audit
from zonewright.operators.changes import STORED, replace_if_newer, join_stored_rows
from zonewright.operators.joins import lookup_join
from zonewright.operators.mapping import SOURCE_RECORD_KEY, add_surrogate_key
from zonewright.operators.merging import RECORD_ID
from zonewright.operators.staging import get_latest_per_key
from zonewright.plans.loads import write_changes, upsert_batch
from zonewright.run import Run
from zonewright.sources.scratch import materialized
from zonewright.sources.table import Table
from zonewright.sources.warehouse import DEV, Environment
from zonewright.streaming.feeds import Feed
from zonewright.streaming.operators import deduplicate_stream

MANIFEST = "{Environment}_landing.lead_extract_manifest"
CURRENT_LEAD = "{Environment}_conformed.current_lead"
KEYLESS_LEAD = "{Environment}_landing.lead_keyless"
CONTACT_CHANGES = "{Environment}_sanitized.contact_change"

CURRENT_LEAD_COLUMNS = ("id", "status", "ownerid", "email", "company", "isdeleted")
STREAMED_LEAD_COLUMNS = (*CURRENT_LEAD_COLUMNS, *VERSION_ORDER, "input_file_name")


def _update_manifest(
    manifest: Table, lines: DataFrame, new_lines: DataFrame, run: Run
) -> None:
    """Add a batch's new lines to the per-file counts. Every file in the batch is recorded, even with no new lines."""
    line_statuses = new_lines.selectExpr("file_name", "reason IS NULL AS is_landed")
    file_stats = (
        lines.unionByName(line_statuses, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("is_landed").alias("landed_lines"),
            F.count_if(~F.col("is_landed")).alias("rejected_lines"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    stored = F.col(STORED)
    totals = {
        name: F.col(name) + F.coalesce(stored[name], F.lit(0))
        for name in ("landed_lines", "rejected_lines")
    }
    totals["first_arrived_at"] = F.least("first_arrived_at", stored["first_arrived_at"])
    changes = join_stored_rows(
        file_stats,
        manifest.read_for(file_stats, "file_name"),
        "file_name",
        list(totals),
    ).withColumns(totals)
    write_changes(manifest, changes.drop(STORED), "file_name", run)


def stream_land_extracts(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each CSV line once, as either a typed or a quarantined row, and return the file manifest.

    The manifest holds each file's landed and rejected line counts and first arrival time, even if the file spans
    multiple micro-batches.
    """
    warehouse = environment.open(spark)

    def ingest_lines(batch_df: DataFrame, run: Run) -> None:
        landing = lead_extract_landing(warehouse)
        with materialized(landing.new_lines(batch_df)) as new_lines:
            # Update the manifest first: once the lines are stored, a retried batch no longer treats them as new.
            _update_manifest(warehouse.table(MANIFEST), batch_df, new_lines, run)
            landing.store(new_lines, run)

    stream = RawTables(spark, data_dir).stream("extract_lines")
    Feed(warehouse, "lead_extracts", interval).each_batch(
        stream, ingest_lines
    ).awaitTermination()
    return warehouse.read(MANIFEST)


def stream_drop_repeats(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate activity versions, regardless of how often or how late they are redelivered.

    Rows are duplicates if their id, business columns and update time match, regardless of their source file
    or load.
    """
    feed = Feed(environment.open(spark), "activity_versions", interval)
    activities = RawTables(spark, data_dir).landing_stream("activity")
    feed.append_output(
        deduplicate_stream(
            activities.select("id", *business_columns(activities.columns), UPDATED_AT)
        )
    ).awaitTermination()
    return feed.output()


def stream_audited_upsert(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each lead, recording the micro-batches that created and last updated it.

    Rows with a null id are quarantined along with their source file name.
    """
    warehouse = environment.open(spark)

    def upsert_leads(batch_df: DataFrame, run: Run) -> None:
        warehouse.table(KEYLESS_LEAD).append(batch_df.filter("id IS NULL"), run)
        latest_leads = latest(batch_df).select(
            crm_key().alias("sales_lead_row_id"), "*"
        )
        upsert_batch(
            warehouse.table(CURRENT_LEAD),
            latest_leads,
            "id",
            run,
            Audit(),
            replace=replace_if_newer(VERSION_ORDER),
        )

    stream = (
        RawTables(spark, data_dir).landing_stream("lead").select(*STREAMED_LEAD_COLUMNS)
    )
    Feed(warehouse, "current_leads", interval).each_batch(
        stream, upsert_leads
    ).awaitTermination()
    return warehouse.read(CURRENT_LEAD).selectExpr(
        "sales_lead_row_id",
        *CURRENT_LEAD_COLUMNS,
        "row_seq",
        f"{UPDATED_AT} AS landing_updated_date_time",
        "created_batch_id",
        "updated_batch_id",
        "record_version",
    )


def stream_sanitize_sources(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Append all rows from the three source systems to one change feed, adding a surrogate key and the owner's team.

    The join runs per micro-batch, so it uses the latest user data and skewed owner keys can be split.
    """
    raw = RawTables(spark, data_dir)
    warehouse = environment.open(spark)

    def append_changes(batch_df: DataFrame, run: Run) -> None:
        teams = raw.latest("user").selectExpr("id AS ownerid", "team AS owner_team")
        changes = lookup_join(batch_df, teams, "ownerid").selectExpr(
            *SOURCE_RECORD_KEY,
            "row_seq",
            "email_key",
            "status AS lead_status",
            "owner_team",
            f"{UPDATED_AT} AS landing_updated_date_time",
        )
        warehouse.table(CONTACT_CHANGES).append(
            add_surrogate_key(changes, "row_id"), run
        )

    crm_columns = ["status", "ownerid"]
    stream = union_contacts(
        raw.landing_stream, {"sfdc": crm_columns, "legacy": crm_columns}
    )
    stream = stream.select(
        *SOURCE_RECORD_KEY, "row_seq", "email_key", UPDATED_AT, *crm_columns
    )
    Feed(warehouse, "contact_changes", interval).each_batch(
        stream, append_changes
    ).awaitTermination()
    return warehouse.read(CONTACT_CHANGES)


def stream_golden_records(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    interval: str | None = None,
) -> DataFrame:
    """Update golden contact records, including when an email change reassigns a source record to another contact.

    Each micro-batch re-merges only the affected contacts. Versions older than the stored version
    are ignored.
    """
    warehouse = environment.open(spark)

    def refresh_contacts(batch_df: DataFrame, run: Run) -> None:
        contact_master(warehouse).refresh(
            get_latest_per_key(batch_df, SOURCE_RECORD_KEY, VERSION_ORDER), run
        )

    stream = (
        union_contacts(RawTables(spark, data_dir).landing_stream)
        .dropna(subset=RECORD_ID)
        .select(*MASTERED_COLUMNS)
    )
    Feed(warehouse, "golden_contacts", interval).each_batch(
        stream, refresh_contacts
    ).awaitTermination()
    master = contact_master(warehouse)
    return master.golden.read().select(master.entity, *master.rules)
