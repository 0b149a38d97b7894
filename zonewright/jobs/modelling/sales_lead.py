"""Sales lead pipeline: staging models, conformed table and curated view."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.keys import hash_key
from zonewright.jobs.raw import UPDATED_AT, RawTables, landing_name, staging_name
from zonewright.jobs.schedule import TWO_MONTHLY, Load
from zonewright.jobs.schemas import declared_schema
from zonewright.operators.changes import ChangeCounts, above_mark
from zonewright.operators.joins import lookup_join, nullable_lookup_join
from zonewright.operators.mapping import (
    TargetColumn,
    select_curated_columns,
    union_sources,
)
from zonewright.plans.loads import (
    IncrementalSpec,
    full_refresh,
    load_incremental_model,
    cast_source_rows,
)
from zonewright.run import Run
from zonewright.sources.landing import land_delivery
from zonewright.sources.scratch import materialize
from zonewright.sources.table import Table
from zonewright.sources.warehouse import DEV, PROD, Environment, Warehouse

USERS_MODEL = "{Environment}_staging.user_with_senior_manager"
MAPPED_MODEL = "{Environment}_staging.sales_lead_map"
CONFORMED_TABLE = "{Environment}_conformed.sales_lead"
INVALID_AMOUNTS_TABLE = "{Environment}_conformed.sales_lead_unreadable"
CURATED_VIEW = "{Environment}_curated.sales_lead_v"

MANAGER_LEVELS = 4

# Target column -> (source column in the staged lead or a lookup, storage type), in table order.
# Monetary amounts land as strings and are stored in whole units.
COLUMNS = {
    "lead_id": ("lead_key", "VARCHAR"),
    "source_system_created_by_id": ("creator_key", "VARCHAR"),
    "source_system_created_date": ("createddate", "TIMESTAMP_NTZ"),
    "source_system_updated_by_id": ("editor_key", "VARCHAR"),
    "source_system_updated_date": ("lastmodifieddate", "TIMESTAMP_NTZ"),
    "lead_source_id": ("id", "VARCHAR"),
    "region": ("region__c", "VARCHAR"),
    "converted_account_source_id": ("convertedaccountid", "VARCHAR"),
    "sales_person_id": ("sales_person_key", "VARCHAR"),
    "converted_account_id": ("account_key", "VARCHAR"),
    "owner_source_id": ("ownerid", "VARCHAR"),
    "owner_id": ("owner_key", "VARCHAR"),
    "lead_status": ("status", "VARCHAR"),
    "isdeleted": ("isdeleted", "BOOLEAN"),
    "country": ("country", "VARCHAR"),
    "isconverted": ("isconverted", "BOOLEAN"),
    "mal_date": ("maldate__c", "TIMESTAMP_NTZ"),
    "new_mql_date": ("mqldate__c", "TIMESTAMP_NTZ"),
    "sal_date": ("saldate__c", "TIMESTAMP_NTZ"),
    "converted_date": ("converteddate", "TIMESTAMP_NTZ"),
    "lead_type": ("gbptype__c", "VARCHAR"),
    "lead_last_modified_date": ("lastmodifieddate", "TIMESTAMP_NTZ"),
    "lead_last_source_update_date": ("systemmodstamp", "TIMESTAMP_NTZ"),
    "annual_sales": ("annualfxvolume__c", "NUMBER"),
    "annual_revenue": ("annualrevenue", "NUMBER"),
    "duns_number": ("dnbconnectduns__c", "VARCHAR"),
    "last_activity_date": ("lastactivitydate", "TIMESTAMP_NTZ"),
    "lead_source": ("leadsource", "VARCHAR"),
    "lead_source_name": ("firsttouchcampaign__c", "VARCHAR"),
    "created_by_source_id": ("createdbyid", "VARCHAR"),
    "channel_partner": ("channelpartneraccount__c", "VARCHAR"),
    "channel_partner_type": ("channelpartnertype__c", "VARCHAR"),
    "leader_segment": ("leadersegment__c", "VARCHAR"),
    "sub_segment": ("subsegment__c", "VARCHAR"),
    "strategic_segment": ("strategicsegment__c", "VARCHAR"),
    "landing_updated_date_time": (UPDATED_AT, "TIMESTAMP_NTZ"),
    "owner_l4_manager": ("senior_manager", "VARCHAR"),
    "sales_lead_row_id": ("lead_key", "VARCHAR"),
}

SALES_LEAD_SPEC = IncrementalSpec(
    key="sales_lead_row_id",
    mark="landing_updated_date_time",
    contract=[
        TargetColumn(name, data_type) for name, (_, data_type) in COLUMNS.items()
    ],
)

# The curated view's columns, in order, and the business-facing aliases for four of them.
VIEW_COLUMNS = """
    lead_id lead_type source_system_created_date lead_last_modified_date lead_last_source_update_date
    lead_source_id annual_sales annual_revenue duns_number last_activity_date lead_source lead_source_name
    region converted_account_source_id sales_person_id converted_account_id owner_source_id owner_id
    created_by_source_id source_system_created_by_id lead_status isdeleted country isconverted channel_partner
    channel_partner_type sub_segment strategic_segment mal_date new_mql_date sal_date converted_date
    owner_l4_manager leader_segment
""".split()
BUSINESS_NAMES = {
    "lead_id": "gdw_lead_id",
    "source_system_created_date": "lead_created_date",
    "source_system_created_by_id": "created_by_id",
    "channel_partner_type": "partner_type",
}


def crm_key(id_column: str = "id") -> Column:
    """Return the surrogate key of a CRM record, or null if its id is null."""
    return F.when(F.col(id_column).isNotNull(), hash_key(F.lit("sfdc"), id_column))


def _with_senior_managers(users: DataFrame) -> DataFrame:
    """Return each user's ``id`` and the name of their manager ``MANAGER_LEVELS`` levels up. Cycles are followed."""
    managers = users.selectExpr("id AS above", "name AS senior_manager", "managerid")
    hierarchy = users.selectExpr("id", "managerid AS above")
    for _ in range(MANAGER_LEVELS - 1):
        hierarchy = lookup_join(hierarchy, managers, "above").selectExpr(
            "id", "managerid AS above"
        )
    return lookup_join(hierarchy, managers, "above").select("id", "senior_manager")


def map_leads(leads: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map staged leads to the sales lead schema. Unmatched foreign keys get a null surrogate key.

    ``users`` must have the columns ``id`` and ``senior_manager``.
    """
    lookups = {
        "ownerid": users.select("id", crm_key().alias("owner_key"), "senior_manager"),
        "createdbyid": users.select("id", crm_key().alias("creator_key")),
        "lastmodifiedbyid": users.select("id", crm_key().alias("editor_key")),
        "salesperson__c": users.select("id", crm_key().alias("sales_person_key")),
        # The account table is large and hashes do not compress, so hash after the join to keep the shuffle small.
        "convertedaccountid": accounts.select("id", F.lit(True).alias("has_account")),
    }
    joined = leads
    for join_key, lookup in lookups.items():
        joined = nullable_lookup_join(
            joined, lookup.withColumnRenamed("id", join_key), join_key, spread_by="id"
        )
    account_key = F.when(F.col("has_account"), crm_key("convertedaccountid"))
    keyed = joined.withColumns({"lead_key": crm_key(), "account_key": account_key})
    return keyed.selectExpr(
        *[f"{source} AS {name}" for name, (source, _) in COLUMNS.items()]
    )


def _map_staged_leads(warehouse: Warehouse) -> DataFrame:
    return map_leads(
        *map(
            warehouse.read, (staging_name("lead"), USERS_MODEL, staging_name("account"))
        )
    )


def _get_conformed_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    return warehouse.table(CONFORMED_TABLE), warehouse.table(INVALID_AMOUNTS_TABLE)


def define_layers(
    warehouse: Warehouse, raw: RawTables, stored_lookups: bool = False
) -> Warehouse:
    """Register the staging models and the mapped model, none of which is persisted as a table.

    With ``stored_lookups``, users and accounts are read from the staging tables maintained by ``refresh_staging``.
    """
    raw.attach_to(warehouse, all_columns=False).define(
        MAPPED_MODEL, partial(_map_staged_leads, warehouse)
    )
    for name in map(staging_name, ("user", "account") if stored_lookups else ()):
        warehouse.define(name, warehouse.table(name).read)
    # Every load joins to users four times, so materialize them once.
    warehouse.define(
        USERS_MODEL,
        cache(
            lambda: materialize(
                _with_senior_managers(warehouse.read(staging_name("user")))
            )
        ),
    )
    return warehouse


def load_conformed(warehouse: Warehouse, raw: RawTables, run: Run) -> ChangeCounts:
    """Incrementally load the conformed table from the leads in ``raw``. Call :func:`define_layers` first."""
    leads = replace(raw, warehouse=warehouse).staging_source("lead")

    def map_leads_after_watermark(watermark: datetime | None) -> DataFrame:
        forked = warehouse.fork()
        forked.define(
            staging_name("lead"), partial(above_mark, leads, UPDATED_AT, watermark)
        )
        forked.define(MAPPED_MODEL, partial(_map_staged_leads, forked))
        return forked.read(MAPPED_MODEL)

    return load_incremental_model(
        map_leads_after_watermark,
        *_get_conformed_tables(warehouse),
        SALES_LEAD_SPEC,
        run,
    )


def refresh_all_layers(warehouse: Warehouse, raw: RawTables, run: Run) -> None:
    """Rebuild the conformed table from all landed rows and publish the view. This is idempotent."""
    full_refresh(
        define_layers(warehouse, raw).read(MAPPED_MODEL),
        *_get_conformed_tables(warehouse),
        SALES_LEAD_SPEC,
        run,
    )
    warehouse.publish_view(CURATED_VIEW, CONFORMED_TABLE, VIEW_COLUMNS, BUSINESS_NAMES)


def map_sales_lead(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Map every lead to the 38-column sales lead schema, resolving users and accounts to surrogate keys.

    Returns the latest version of each lead, including soft-deleted ones. An unmatched user or account reference
    keeps its source id and gets a null key. Amounts remain strings until the conformed load casts them.
    """
    return define_layers(environment.open(spark), RawTables(spark, data_dir)).read(
        MAPPED_MODEL
    )


def load_sales_lead(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = TWO_MONTHLY,
    stored_lookups: bool = False,
) -> DataFrame:
    """Load the conformed table incrementally, processing only leads newer than the watermark in each load.

    Unparseable amounts are stored as null and recorded in ``sales_lead_unreadable``. Also publishes the curated
    view. With ``stored_lookups``, users and accounts are read from the persisted staging tables.
    """
    raw = RawTables(spark, data_dir)
    warehouse = define_layers(environment.open(spark), raw, stored_lookups)
    for load in loads:
        load_conformed(warehouse, raw.narrowed(load.seen, "lead"), load.run)
    warehouse.publish_view(CURATED_VIEW, CONFORMED_TABLE, VIEW_COLUMNS, BUSINESS_NAMES)
    return warehouse.read(CONFORMED_TABLE)


def deliver_leads(
    warehouse: Warehouse, raw: RawTables, loads: Sequence[Load]
) -> DataFrame:
    """Land each load's batch, load the conformed table from the landing table, and return the curated view.

    Fails before writing anything if a table is missing, or a declared column is missing or has changed type.
    """
    layers = define_layers(warehouse, raw)
    raw_leads = raw.landing("lead", all_columns=True)
    for lookup in ("user", "account"):
        layers.read(landing_name(lookup))
    for load in loads:
        land_delivery(
            layers,
            landing_name("lead"),
            declared_schema("lead_landing"),
            load.delivered(raw_leads),
            load.run,
        )
        load_conformed(layers, raw, load.run)
        layers.publish_view(CURATED_VIEW, CONFORMED_TABLE, VIEW_COLUMNS, BUSINESS_NAMES)
    return warehouse.reopened().read(CURATED_VIEW)


def load_lead_deliveries(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = PROD,
    loads: Sequence[Load] = TWO_MONTHLY,
) -> DataFrame:
    """Run the recurring lead load: land each batch, stage the landed rows, load incrementally and publish the view.

    Quarantined rows never reach the view, and rows that are not newer than the watermark are landed but not loaded.
    Redelivering a batch with the same batch id is a no-op.
    """
    return deliver_leads(environment.open(spark), RawTables(spark, data_dir), loads)


def deliveries_to_curated_view(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all lead batches into ``prod`` and only the second into ``dev``, and return the union of both views.

    The environments share the warehouse at ``root``, but their data is isolated.
    """
    warehouse = Environment(root=root).open(spark)
    raw = RawTables(spark, data_dir)
    return union_sources(
        deliver_leads(warehouse.reopened(name), raw, loads).select(
            F.lit(name).alias("environment"), "*"
        )
        for name, loads in ((PROD.name, TWO_MONTHLY), (DEV.name, TWO_MONTHLY[1:2]))
    )


def landing_to_curated_view(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Rebuild every layer of an environment from landing, and return the curated sales lead view.

    Unlike the incremental load, this full refresh picks up late-arriving rows. The result does not depend on
    existing table contents or on where a previous attempt failed.
    """
    warehouse = environment.open(spark)
    refresh_all_layers(warehouse, RawTables(spark, data_dir), Run())
    return warehouse.read(CURATED_VIEW)


def preview_curated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what the curated view would contain after a full refresh, without writing any tables."""
    return select_curated_columns(
        cast_source_rows(map_sales_lead(spark, data_dir), SALES_LEAD_SPEC),
        VIEW_COLUMNS,
        BUSINESS_NAMES,
    )
