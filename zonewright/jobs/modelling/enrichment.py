"""Enriching staged records from lookups and derived relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.casts import read_number
from zonewright.functions.merge_rules import merge_latest
from zonewright.functions.times import whole_seconds_between
from zonewright.jobs.raw import RawTables, is_live
from zonewright.operators.joins import (
    LookupRole,
    inner_join,
    left_join,
    lookup_join,
    cross_join_dimension,
    range_join,
    role_playing_join,
    allow_skew_split,
    theta_join,
)
from zonewright.operators.mapping import run_source_query, filter_source
from zonewright.sources.warehouse import PROD, Environment

# Soft-deleted leads are included in dev and filtered out in every other environment.
VISIBLE_LEADS_FILTER = "WHERE '{Environment}' = 'dev' OR isdeleted IS NOT TRUE"


def visible_leads(
    spark: SparkSession, data_dir: str, environment: Environment = PROD
) -> DataFrame:
    """Return the leads visible to models in the given environment."""
    leads = RawTables(spark, data_dir).latest("lead")
    return filter_source(leads, VISIBLE_LEADS_FILTER, environment.name).select(
        "id", "status", "ownerid", "isdeleted"
    )


def open_work_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open activities per lead, with the lead's owner, using a SQL query over leads and activities."""
    raw = RawTables(spark, data_dir)
    query = """
        WITH open_work AS (
            SELECT whoid, count(*) AS open_activities, min(activitydatetime) AS due_at
            FROM activities WHERE status = 'Open' GROUP BY whoid
        )
        SELECT id, ownerid, open_activities, due_at FROM leads JOIN open_work ON id = whoid
    """
    return run_source_query(
        {"leads": raw.latest("lead"), "activities": raw.latest("activity")}, query
    )


def activities_of_known_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each activity with its lead's status and company, dropping activities with no matching lead."""
    raw = RawTables(spark, data_dir)
    joined = inner_join(
        raw.latest("activity").alias("a"), raw.latest("lead"), "l", "a.whoid = l.id"
    )
    return joined.selectExpr(
        "a.id AS activity_id",
        "a.activity_type",
        "l.id AS lead_id",
        "l.status",
        "l.company",
    )


def leads_with_live_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each lead to its converted account. Account columns are null if the account is missing or deleted."""
    raw = RawTables(spark, data_dir)
    accounts = raw.latest("account").filter(is_live())
    joined = left_join(
        raw.latest("lead").alias("l"),
        accounts,
        "a",
        "l.convertedaccountid = a.id",
        spread_by="l.id",
    )
    return joined.selectExpr(
        "l.id", "l.convertedaccountid", "a.name AS account_name", "a.account_type"
    )


def account_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join accounts to add each account's parent and grandparent names."""
    accounts = RawTables(spark, data_dir).latest("account")
    roles = [
        LookupRole("parent", "a.parentid = parent.id"),
        LookupRole("grandparent", "parent.parentid = grandparent.id"),
    ]
    return role_playing_join(
        accounts.alias("a"), accounts, roles, spread_by="a.id"
    ).selectExpr(
        "a.id",
        "a.name",
        "parent.name AS parent_name",
        "grandparent.name AS grandparent_name",
    )


def rates_while_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates for each lead's currency that took effect between its creation and conversion."""
    raw = RawTables(spark, data_dir)
    join_condition = "l.currencyisocode = r.currencyisocode AND r.valid_from BETWEEN l.createddate AND l.converteddate"
    joined = theta_join(
        raw.latest("lead").alias("l"), raw.table("currency_rates"), "r", join_condition
    )
    return joined.select("l.id", "r.rate_id", "r.valid_from", "r.usd_per_unit")


def account_band_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join accounts with size bands to build an empty grid for account planning."""
    raw = RawTables(spark, data_dir)
    accounts = raw.latest("account").selectExpr(
        "id AS account_id", "name AS account_name"
    )
    return cross_join_dimension(accounts, raw.table("size_bands"))


def lead_user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each lead's creator, owner, owner's manager and last editor in a role-playing dimension of active users.

    A lead whose creator is not an active user is dropped. The other roles are optional.
    """
    raw = RawTables(spark, data_dir)
    roles = [
        LookupRole("creator", "l.createdbyid = creator.id", "inner"),
        LookupRole("owner", "l.ownerid = owner.id"),
        LookupRole("manager", "owner.managerid = manager.id"),
        LookupRole("editor", "l.lastmodifiedbyid = editor.id"),
    ]
    leads = raw.latest("lead").alias("l")
    active_users = raw.latest("user").filter("isactive")
    return role_playing_join(leads, active_users, roles, spread_by="l.id").selectExpr(
        "l.id",
        "creator.name AS creator_name",
        "owner.name AS owner_name",
        "owner.team AS owner_team",
        "manager.name AS manager_name",
        "editor.name AS editor_name",
    )


def convert_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lead's revenue to USD at every exchange rate that was valid when the lead was created.

    Overlapping rate periods produce multiple rows per lead and gaps produce a row with a null rate, exposing both
    data quality issues in the rate table. Revenue that cannot be parsed as a number is null.
    """
    raw = RawTables(spark, data_dir)
    revenue = read_number("annualrevenue", digits=18).alias("annual_revenue")
    leads = raw.latest("lead").select("id", "currencyisocode", "createddate", revenue)
    leads_with_rates = range_join(
        leads,
        raw.table("currency_rates"),
        "createddate",
        "valid_from",
        "valid_to",
        "currencyisocode",
    )
    return leads_with_rates.selectExpr(
        "id",
        "rate_id",
        "currencyisocode",
        "annual_revenue",
        "annual_revenue * usd_per_unit AS revenue_usd",
    )


def _join_size_bands(leads: DataFrame, bands: DataFrame, how: str) -> DataFrame:
    return range_join(
        leads, bands, "numberofemployees", "min_employees", "max_employees", how=how
    )


def band_leads_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each lead to every size band that contains its employee count.

    Lower bounds are inclusive and upper bounds are exclusive. Overlapping bands produce multiple rows per lead.
    """
    raw = RawTables(spark, data_dir)
    leads_with_bands = _join_size_bands(
        raw.latest("lead").select("id", "numberofemployees"),
        raw.table("size_bands"),
        "left",
    )
    return leads_with_bands.select("id", "numberofemployees", "band_id", "band_name")


def partner_band_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads by channel partner and size band, including combinations with no leads.

    Returns one row per non-deleted partner account and band, so that a coverage report shows gaps as zeros.
    """
    raw = RawTables(spark, data_dir)
    grid_keys = ["account_id", "band_id"]
    bands = raw.table("size_bands")
    partners = raw.latest("account").filter(
        is_live() & (F.col("account_type") == "Partner")
    )
    grid = cross_join_dimension(
        partners.selectExpr("id AS account_id", "name AS account_name"), bands
    )
    leads = raw.latest("lead").selectExpr(
        "channelpartneraccount__c AS account_id", "numberofemployees"
    )
    return grid.join(
        _join_size_bands(leads, bands, "inner").groupBy(*grid_keys).count(),
        grid_keys,
        "left",
    ).selectExpr(
        "account_id",
        "account_name",
        "band_id",
        "band_name",
        "coalesce(count, 0) AS lead_count",
    )


def lead_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lead's touch count, total duration, last touch and time to first response.

    Returns one row per lead, with zero totals if it has no touches. A touch is a completed activity with a
    timestamp; touches that predate the lead's creation are excluded from the response time.
    """
    raw = RawTables(spark, data_dir)
    leads = raw.latest("lead").selectExpr("id AS whoid", "createddate")
    touches = raw.latest("activity").filter(
        "status = 'Completed' AND activitydatetime IS NOT NULL"
    )
    elapsed_seconds = whole_seconds_between("createddate", "activitydatetime")
    touch_summary = (
        allow_skew_split(lookup_join(touches, leads, "whoid", "inner"))
        .groupBy("whoid")
        .agg(
            F.count("*").alias("touch_count"),
            F.sum("duration_seconds").alias("total_seconds"),
            F.max("activitydatetime").alias("last_activity_date"),
            merge_latest("activity_type", ["activitydatetime", "id"]).alias(
                "last_activity_type"
            ),
            F.min(F.when(elapsed_seconds >= 0, elapsed_seconds)).alias(
                "response_seconds"
            ),
        )
    )
    all_lead_ids = raw.landing("lead").select("id").dropna().distinct()
    lead_summary = all_lead_ids.join(
        touch_summary.withColumnRenamed("whoid", "id"), "id", "left"
    )
    return lead_summary.fillna(0, ["touch_count", "total_seconds"])
