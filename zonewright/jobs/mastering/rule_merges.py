"""Merging duplicate records with per-column survivorship rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.merge_rules import (
    PrecedenceTier,
    merge_max,
    merge_min,
    merge_precedence,
    build_tiers,
)
from zonewright.functions.text import lower_trim
from zonewright.jobs.contacts import (
    CRM_FIRST,
    MARKETING_FIRST,
    union_contacts,
    merge_by_source_priority,
)
from zonewright.jobs.raw import UPDATED_AT, RawTables
from zonewright.operators.joins import overlay_existing
from zonewright.operators.mapping import union_sources
from zonewright.operators.merging import SYSTEM, merge_group_by


def distinct_firm_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company and country pairs across leads."""
    return merge_group_by(
        RawTables(spark, data_dir).latest("lead"), ["company", "country"], {}
    )


def largest_firm_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads by DUNS number, taking the maximum employee count, company name and update time."""
    rules = {
        name: merge_max(name) for name in ("numberofemployees", "company", UPDATED_AT)
    }
    return merge_group_by(
        RawTables(spark, data_dir).latest("lead"), "dnbconnectduns__c", rules
    )


def earliest_firm_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads by DUNS number, taking the minimum id and the earliest creation and conversion dates."""
    rules = {name: merge_min(name) for name in ("id", "createddate", "converteddate")}
    return merge_group_by(
        RawTables(spark, data_dir).latest("lead"), "dnbconnectduns__c", rules
    )


def trusted_contact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contacts by email, taking last name and phone each from the highest-priority system with a value."""
    records = union_contacts(RawTables(spark, data_dir).latest).filter(
        "email_key IS NOT NULL"
    )
    rules = {
        "lastname": merge_by_source_priority("lastname", CRM_FIRST),
        "phone": merge_by_source_priority("phone", MARKETING_FIRST),
    }
    return merge_group_by(records, "email_key", rules)


def firm_anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation date of each DUNS number's earliest converted lead, falling back to its latest hot lead."""
    tiers = [
        PrecedenceTier("status", "Converted", "min", precedence=1),
        PrecedenceTier("rating", "Hot", "max", precedence=2),
    ]
    rules = {"anchor_date": merge_precedence("createddate", tiers)}
    return merge_group_by(
        RawTables(spark, data_dir).latest("lead"), "dnbconnectduns__c", rules
    )


def prospects_with_crm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override each prospect's company and phone with its CRM lead's values, where present."""
    raw = RawTables(spark, data_dir)
    prospects = raw.latest("prospect").select("id", "crm_lead_id", "company", "phone")
    leads = raw.latest("lead").withColumnRenamed("id", "crm_lead_id")
    return overlay_existing(prospects, leads, "crm_lead_id", ["company", "phone"])


def merge_within_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leads by company and country within each CRM. A company present in both yields two rows.

    Each system is merged before the union, like the source branches of a conformed model. Rules ignore nulls,
    and a column that a system does not supply is null.
    """
    raw = RawTables(spark, data_dir)

    def merge_branch(
        system: str, entity: str, duns_column: str, region: Column
    ) -> DataFrame:
        keys = {
            SYSTEM: F.lit(system),
            "company_key": lower_trim("company"),
            "country_key": lower_trim("country"),
        }
        rules = {
            "least_record_id": merge_min("id"),
            "duns_number": merge_max(duns_column),
            "oldest_update": merge_min(UPDATED_AT),
            "newest_update": merge_max(UPDATED_AT),
            "region": merge_max(region),
        }
        return merge_group_by(raw.latest(entity).withColumns(keys), list(keys), rules)

    return union_sources(
        [
            merge_branch(
                "sfdc", "lead", "dnbconnectduns__c", region=F.col("region__c")
            ),
            merge_branch(
                "legacy",
                "legacy_lead",
                "duns_number__c",
                region=F.lit(None).cast("string"),
            ),
        ]
    )


def precedence_with_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each lead's activities using precedence tiers, each with its own aggregate and comparison column.

    Each column takes the first non-null tier result. A count of 0 is not null, so ``meeting_count`` never falls
    back to the call count.
    """
    activity_priority = ("Meeting", "Call")
    max_meeting_tier = PrecedenceTier("activity_type", "Meeting", "max")
    rules = {
        "engaged_seconds": merge_precedence(
            "duration_seconds", build_tiers("activity_type", activity_priority, "sum")
        ),
        "anchor_time": merge_precedence(
            "activitydatetime",
            [
                PrecedenceTier("status", "Open", "min"),
                max_meeting_tier,
                PrecedenceTier("status", "Completed", "max"),
            ],
        ),
        "contact_user": merge_precedence(
            "ownerid", [max_meeting_tier, PrecedenceTier("status", "Completed", "min")]
        ),
        "meeting_count": merge_precedence(
            "id", build_tiers("activity_type", activity_priority, "count")
        ),
    }
    return merge_group_by(RawTables(spark, data_dir).latest("activity"), "whoid", rules)


def overlay_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay CRM lead values on marketing prospects, then merge the prospects by CRM lead id.

    ``company_incoming_first`` shows what the company would be if the prospects' values took precedence.
    """
    raw = RawTables(spark, data_dir)
    join_key = "crm_lead_id"
    source_priority = ["sfdc", "marketing"]

    def prepare_source(
        system: str, records: DataFrame, lead_id_column: str
    ) -> DataFrame:
        projected = records.select(
            F.col(lead_id_column).alias(join_key),
            F.lit(system).alias(SYSTEM),
            "company",
            "phone",
            UPDATED_AT,
        )
        return projected.filter(F.col(join_key).isNotNull()).selectExpr(
            "*", f"{SYSTEM} AS own_system", "company AS own_company"
        )

    incoming = prepare_source("marketing", raw.latest("prospect"), join_key)
    existing = prepare_source("sfdc", raw.latest("lead"), "id")
    preferred_sides = {
        **dict.fromkeys([SYSTEM, "company", "phone"], "existing"),
        **dict.fromkeys(["own_system", "own_company"], "incoming"),
    }
    rules = {
        "company": merge_by_source_priority("company", source_priority),
        "phone": merge_by_source_priority("phone", ["sfdc"]),
        "company_incoming_first": merge_precedence(
            "own_company", build_tiers("own_system", source_priority)
        ),
        "newest_update": merge_max(UPDATED_AT),
    }
    return merge_group_by(
        overlay_existing(
            incoming, existing, join_key, list(preferred_sides), preferred_sides
        ),
        join_key,
        rules,
    )
