"""Individual steps of the Q2 account load, applied to the rows loaded in Q1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewright.jobs.raw import RawTables, latest
from zonewright.jobs.schedule import QUARTERLY, Load
from zonewright.operators.audit import (
    add_created_audit_columns,
    add_updated_audit_columns,
    record_version,
)
from zonewright.operators.changes import incremental_upsert, tag_inserts_and_updates
from zonewright.plans.loads import upsert_batch
from zonewright.sources.warehouse import DEV, Environment

ZONE = "conformed"
ACCOUNT = "{Environment}_conformed.account"
ACCOUNT_VIEW = "{Environment}_curated.account_v"
COLUMNS = ["id", "name", "account_type", "ownerid"]

FIRST, SECOND = QUARTERLY


def _read_account_batch(spark: SparkSession, data_dir: str, load: Load) -> DataFrame:
    return latest(load.delivered(RawTables(spark, data_dir).landing("account"))).select(
        COLUMNS
    )


def tagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch with each account tagged as an insert or an update."""
    return tag_inserts_and_updates(
        _read_account_batch(spark, data_dir, SECOND),
        _read_account_batch(spark, data_dir, FIRST),
        "id",
    )


def accounts_with_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch with audit columns for the run and time of each account's first write."""
    existing = add_created_audit_columns(
        _read_account_batch(spark, data_dir, FIRST), None, "id", ZONE, FIRST.run
    )
    return add_created_audit_columns(
        _read_account_batch(spark, data_dir, SECOND), existing, "id", ZONE, SECOND.run
    )


def accounts_with_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch with audit columns for the run and time of this load."""
    return add_updated_audit_columns(
        _read_account_batch(spark, data_dir, SECOND), ZONE, SECOND.run
    )


def versioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch with each account's record version: the number of loads that wrote it, including this one."""
    existing = record_version(
        _read_account_batch(spark, data_dir, FIRST), None, "id", ZONE
    )
    return record_version(
        _read_account_batch(spark, data_dir, SECOND), existing, "id", ZONE
    )


def upserted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts after upserting the batch."""
    return incremental_upsert(
        _read_account_batch(spark, data_dir, FIRST),
        _read_account_batch(spark, data_dir, SECOND),
        "id",
    )


def rebuild_accounts(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Run a full refresh instead of an upsert, overwriting the table with the latest version of each account."""
    warehouse = environment.open(spark)
    warehouse.table(ACCOUNT).replace(
        RawTables(spark, data_dir).latest("account").select(COLUMNS)
    )
    return warehouse.read(ACCOUNT)


def publish_account_view(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Publish the business view after the first load, and return its rows after the second."""
    warehouse = environment.open(spark)
    upsert_batch(
        warehouse.table(ACCOUNT),
        _read_account_batch(spark, data_dir, FIRST),
        "id",
        FIRST.run,
    )
    warehouse.publish_view(
        ACCOUNT_VIEW, ACCOUNT, COLUMNS[:3], {"id": "account_id", "name": "account_name"}
    )
    upsert_batch(
        warehouse.table(ACCOUNT),
        _read_account_batch(spark, data_dir, SECOND),
        "id",
        SECOND.run,
    )
    return warehouse.read(ACCOUNT_VIEW)
