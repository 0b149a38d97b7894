"""Matching leads to accounts, and to the legacy leads that they were migrated from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.text import lower_trim, match_key, words_only
from zonewright.functions.times import timestamp_ntz_literal
from zonewright.jobs.contacts import PLACEHOLDERS
from zonewright.jobs.raw import RawTables, is_live
from zonewright.jobs.schedule import APRIL
from zonewright.learning.comparison import FIELDS, normalize_fields
from zonewright.learning.linkage import find_best_matches
from zonewright.operators.joins import lookup_join, nullable_lookup_join
from zonewright.operators.quality import concat_matching_names
from zonewright.operators.similarity import find_similar_names
from zonewright.sources.scratch import materialize

# Lead-to-account match rules in priority order: rule name -> (lead column, account column).
ACCOUNT_RULES = {
    "duns": ("dnbconnectduns__c", "dunsnumber"),
    "domain": ("domain__c", "domain__c"),
    "name": ("company", "name"),
}

MIGRATED_COLUMNS = ("company", "country", "email", "lastname")


def match_leads_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unconverted lead to an account by DUNS number, falling back to web domain, then company name.

    Accounts are first aggregated to one row per join key, so duplicate keys do not cause join fan-out.
    """
    raw = RawTables(spark, data_dir)
    accounts = raw.latest("account").filter(is_live())
    leads = raw.latest("lead").filter("isconverted IS NOT TRUE")
    leads = leads.select(
        "id",
        *[match_key(column).alias(rule) for rule, (column, _) in ACCOUNT_RULES.items()],
    )
    for rule, (_, column) in ACCOUNT_RULES.items():
        match_struct = F.struct(
            F.lit(rule).alias("match_rule"),
            F.count("*").alias("candidate_count"),
            F.min("id").alias("account_id"),
            F.min_by("ownerid", "id").alias("account_owner"),
        )
        account_lookup = accounts.groupBy(match_key(column).alias(rule)).agg(
            match_struct.alias(f"by_{rule}")
        )
        leads = nullable_lookup_join(leads, account_lookup, rule, spread_by="id")
    best_match = F.coalesce(*[f"by_{rule}" for rule in ACCOUNT_RULES])
    return (
        leads.select("id", best_match.alias("best"))
        .select("id", "best.*")
        .fillna(0, "candidate_count")
    )


def reconcile_migrated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify legacy leads as unchanged, changed, duplicated or missing in the new CRM, and flag orphaned references.

    Returns one row per pair of a legacy lead and a lead that references it, plus unmatched rows from either side.
    Comparisons ignore case and surrounding spaces. ``copies`` above 1 means a lead was migrated more than once.
    """
    raw = RawTables(spark, data_dir)
    normalized_values = F.struct(
        *[lower_trim(name).alias(name) for name in MIGRATED_COLUMNS]
    )
    legacy_leads = raw.latest("legacy_lead").select(
        F.col("id").alias("legacy_id"), normalized_values.alias("old")
    )
    leads = raw.latest("lead").filter("bf_leadid__c IS NOT NULL")
    leads = leads.select(
        F.col("bf_leadid__c").alias("legacy_id"),
        F.col("id").alias("lead_id"),
        normalized_values.alias("new"),
    )
    # A full outer join cannot split skewed partitions, so aggregate to one row per legacy id first.
    legacy_with_counts = legacy_leads.join(
        leads.groupBy("legacy_id").agg(F.count("*").alias("copies")),
        "legacy_id",
        "full",
    )
    joined = lookup_join(leads, legacy_with_counts, "legacy_id").unionByName(
        legacy_with_counts.filter("copies IS NULL"), allowMissingColumns=True
    )

    old, new = F.col("old"), F.col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    differing_columns = concat_matching_names(
        {
            name: is_matched & ~old[name].eqNullSafe(new[name])
            for name in MIGRATED_COLUMNS
        }
    )
    outcome = (
        F.when(new.isNull(), "not_migrated")
        .when(old.isNull(), "unknown_legacy_id")
        .when(differing_columns.isNull(), "same")
        .otherwise("different")
    )
    report = joined.withColumns(
        {"outcome": outcome, "differing_columns": differing_columns}
    ).fillna(0, "copies")
    return report.select(
        "legacy_id", "lead_id", "outcome", "differing_columns", "copies"
    )


def fuzzy_company_match(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return pairs of similar lead company names and account names, with the record count for each name.

    Names are normalized to lowercase words and compared by trigram similarity, which tolerates typos and
    different legal suffixes. Every pair at or above the threshold is returned.
    """
    raw = RawTables(spark, data_dir)

    def count_by_name(entity: str, column: str, alias: str) -> DataFrame:
        grouped = raw.latest(entity).groupBy(words_only(column).alias(alias))
        return materialize(grouped.agg(F.count("*").alias(f"{entity}_count")))

    lead_counts = count_by_name("lead", "company", "left_name")
    account_counts = count_by_name("account", "name", "right_name")
    pairs = find_similar_names(
        lead_counts.select("left_name"), account_counts.select("right_name"), threshold
    )
    return (
        pairs.join(account_counts, "right_name")
        .join(lead_counts, "left_name")
        .selectExpr(
            "left_name AS lead_company",
            "right_name AS account_name",
            "similarity",
            "lead_count",
            "account_count",
        )
    )


def learned_lead_matching(
    spark: SparkSession, data_dir: str, learn_before: datetime = APRIL
) -> DataFrame:
    """Train on the migration links of earlier leads, and predict the matching legacy record for each newer lead.

    Returns one row per newer lead, with nulls if there is no plausible match. Only names and contact details are
    compared; a newer lead's own migration link is never used.
    """
    raw = RawTables(spark, data_dir)
    is_newer = F.col("createddate") >= timestamp_ntz_literal(learn_before)
    leads = raw.latest("lead").select(
        "id",
        *FIELDS,
        is_newer.alias("is_newer"),
        F.when(~is_newer, F.col("bf_leadid__c")).alias("known_match"),
    )
    leads = materialize(
        normalize_fields(
            leads.filter("is_newer OR known_match IS NOT NULL"), PLACEHOLDERS
        )
    )
    legacy_leads = materialize(
        normalize_fields(raw.latest("legacy_lead").select("id", *FIELDS), PLACEHOLDERS)
    )
    matches = find_best_matches(
        leads,
        legacy_leads,
        "id",
        known=leads.filter("NOT is_newer").select("id", "known_match"),
    )
    return (
        leads.filter("is_newer")
        .join(matches, F.col("id") == F.col("label_a"), "left")
        .selectExpr("id AS lead_id", "label_b AS legacy_id", "match_score")
    )
