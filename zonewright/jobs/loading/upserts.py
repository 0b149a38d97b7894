"""Jobs that upsert each batch into a target lead table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.times import month_of
from zonewright.jobs.raw import UPDATED_AT, VERSION_ORDER, RawTables, latest
from zonewright.jobs.schedule import MONTHLY, SINCE_MAY, TWO_MONTHLY, Load
from zonewright.operators.audit import Audit
from zonewright.operators.changes import (
    CHANGE_TYPE,
    STORED,
    replace_if_changed,
    replace_if_newer,
    join_stored_rows,
)
from zonewright.operators.staging import get_latest_per_key
from zonewright.plans.loads import load_with_deletes, plan_changes, upsert_batch
from zonewright.sources.warehouse import DEV, Environment

LANDING_UPDATED_EXPR = f"{UPDATED_AT} AS landing_updated_date_time"

TRACKED_COLUMNS = ("status", "ownerid", "email", "company", "isdeleted")

# The columns selected by each of three successive versions of the lead model.
DRIFTING_COLUMNS = (
    ("status", "rating"),
    ("status", "rating", "numberofemployees"),
    ("status", "numberofemployees", "region__c"),
)

# The two-monthly loads in arrival order when the first is delayed.
OUT_OF_ORDER_LOADS = [TWO_MONTHLY[index] for index in (1, 0, 2)]


def tag_batch_rows(
    spark: SparkSession, data_dir: str, load: Load = SINCE_MAY
) -> DataFrame:
    """Tag each lead in a batch as an insert or an update relative to previously delivered leads.

    The change feed includes every row of the batch, changed or not, with its previous status. A row with a
    null id never matches and is tagged as an insert. Nothing is written.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    batch = get_latest_per_key(load.delivered(landing), "id", VERSION_ORDER).selectExpr(
        "id", "status", LANDING_UPDATED_EXPR
    )
    tagged = join_stored_rows(batch, latest(load.earlier(landing)), "id", ["status"])
    return tagged.select(
        *batch.columns, CHANGE_TYPE, F.col(STORED)["status"].alias("stored_status")
    )


def resume_stopped_load(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Simulate failure recovery: the second load is interrupted and retried, and the third is submitted twice.

    Each attempt reopens the table, so it relies only on persisted state. Returns the audited table, which
    matches the result of three uninterrupted loads.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    warehouse = environment.open(spark)
    table_name = "{Environment}_conformed.audited_lead"
    audit = Audit("conformed")

    def read_batch(load: Load) -> DataFrame:
        return latest(load.delivered(landing)).selectExpr(
            "id", "status", "ownerid", LANDING_UPDATED_EXPR
        )

    def run_load(load: Load) -> None:
        upsert_batch(
            warehouse.table(table_name), read_batch(load), "id", load.run, audit
        )

    def write_without_commit(load: Load) -> None:
        table = warehouse.table(table_name)
        table.prepare_upsert(
            plan_changes(table, read_batch(load), "id", load.run, audit), "id"
        )

    first_load, second_load, third_load = TWO_MONTHLY
    run_load(first_load)
    write_without_commit(second_load)
    for load in (second_load, third_load, third_load):
        run_load(load)
    return warehouse.read(table_name)


def append_new_columns(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Upsert three batches with schema drift, adding new columns to the table and keeping existing ones.

    A batch that changes a column's type is rejected, leaving the table unchanged.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    table = environment.open(spark).table("{Environment}_conformed.evolving_lead")
    for load, columns in zip(TWO_MONTHLY, DRIFTING_COLUMNS):
        batch = latest(load.delivered(landing)).select(
            "id", F.lit(load.run.batch_id).alias("batch_id"), *columns
        )
        upsert_batch(table, batch, "id", load.run)
    return table.read()


def upsert_newer_wins(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = OUT_OF_ORDER_LOADS,
) -> DataFrame:
    """Upsert out-of-order batches into the wide lead table, never overwriting a row with an older version.

    The table is partitioned by creation month, and only partitions that contain a replaced row are rewritten.
    """
    landing = RawTables(spark, data_dir).landing("lead", all_columns=True)
    table = environment.open(spark).table(
        "{Environment}_conformed.wide_lead", partition_by="created_month"
    )
    for load in loads:
        batch = latest(load.delivered(landing)).withColumn(
            "created_month", month_of("createddate")
        )
        upsert_batch(
            table,
            batch,
            "id",
            load.run,
            Audit(),
            replace=replace_if_newer(VERSION_ORDER),
        )
    return table.read().selectExpr(
        "id",
        "created_month",
        "status",
        "ownerid",
        "row_seq",
        "updated_batch_id AS written_batch_id",
        "record_version AS write_count",
    )


def load_changed_rows_only(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = MONTHLY,
) -> DataFrame:
    """Upsert a lead only if a tracked column changed, so that its record version counts actual changes.

    Comparisons are exact and null-safe. The tracked columns always match those of a full refresh.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    table = environment.open(spark).table("{Environment}_conformed.tracked_lead")
    for load in loads:
        batch = latest(load.seen(landing)).select("id", *TRACKED_COLUMNS)
        upsert_batch(
            table,
            batch,
            "id",
            load.run,
            Audit(),
            replace=replace_if_changed(TRACKED_COLUMNS),
        )
    return table.read().select(
        "id", *TRACKED_COLUMNS, "created_batch_id", "updated_batch_id", "record_version"
    )


def apply_lead_deletes(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = TWO_MONTHLY,
) -> DataFrame:
    """Maintain a table of live leads by applying deletes and restores.

    Tombstones are kept in a separate table, so late-arriving older versions cannot restore a deleted lead. Each
    row includes the batch that last inserted the lead and the number of times it was inserted.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    warehouse = environment.open(spark)
    live_table = warehouse.table("{Environment}_conformed.live_lead")
    tombstone_table = warehouse.table("{Environment}_conformed.lead_deletion")
    for load in loads:
        batch = latest(load.delivered(landing)).select(
            "id", "status", "ownerid", "isdeleted", *VERSION_ORDER
        )
        load_with_deletes(
            live_table,
            tombstone_table,
            batch,
            "id",
            VERSION_ORDER,
            F.col("isdeleted"),
            load.run,
        )
    return live_table.read().selectExpr(
        "id",
        "status",
        "ownerid",
        LANDING_UPDATED_EXPR,
        "inserted_batch_id",
        "times_inserted",
    )
