"""Data profiles of the wide lead table, for use when writing mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewright.functions.text import match_key
from zonewright.jobs.raw import VERSION_ORDER, RawTables, latest
from zonewright.jobs.schedule import SINCE_JUNE, Load
from zonewright.jobs.schemas import business_columns
from zonewright.operators.profiling import count_column_changes, profile_columns
from zonewright.operators.sketches import (
    profile_cardinality,
    find_frequent_values,
    estimate_value_overlap,
)

KEY_AND_MATCH_COLUMNS = ("id", "ownerid", "createdbyid", "email", "phone", "company")
# Midpoint between the frequency that is always reported as hot (1%) and the one that never is (0.5%).
HOT_KEY_THRESHOLD = 0.0075

# Candidate columns for mapping the legacy CRM to the current one.
_COMMON_COLUMNS = ("id", "lastname", "company", "email", "phone", "status", "ownerid")
LEGACY_CANDIDATES = (*_COMMON_COLUMNS, "duns_number__c")
LEAD_CANDIDATES = (
    *_COMMON_COLUMNS,
    "bf_leadid__c",
    "leadsource",
    "dnbconnectduns__c",
    "createdbyid",
)


def _read_wide_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).landing("lead", all_columns=True)


def profile_lead_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed lead columns for completeness, constant values, blanks, padding and value length.

    Returns one row per column, over all landed rows. Blank, padding and length metrics apply to string columns only.
    """
    return profile_columns(_read_wide_leads(spark, data_dir).drop("row_seq"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each landed lead column to identify candidate keys and categorical columns.

    The non-null count is exact, and the distinct count has a standard error below 1%.
    """
    return profile_cardinality(_read_wide_leads(spark, data_dir).drop("row_seq"))


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot values in key and match columns, such as records in an update loop, default owners and placeholders.

    These values skew joins and cause unrelated records to be merged. Values in at least 1% of the landed rows are
    always reported, and values in fewer than 0.5% never are.
    """
    return find_frequent_values(
        RawTables(spark, data_dir).landing("lead"),
        KEY_AND_MATCH_COLUMNS,
        HOT_KEY_THRESHOLD,
    )


def column_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value overlap between legacy and current lead columns, to suggest and validate mappings.

    Returns one row per pair of candidate columns. ``overlap`` is the Jaccard similarity of their distinct values,
    ignoring case, leading and trailing spaces, and blanks.
    """
    raw = RawTables(spark, data_dir)
    legacy_values = {name: match_key(name) for name in LEGACY_CANDIDATES}
    lead_values = {name: match_key(name) for name in LEAD_CANDIDATES}
    overlaps = estimate_value_overlap(
        raw.landing("legacy_lead"), legacy_values, raw.landing("lead"), lead_values
    )
    return overlaps.toDF("legacy_column", "lead_column", "overlap")


def diff_staged_snapshots(
    spark: SparkSession, data_dir: str, load: Load = SINCE_JUNE
) -> DataFrame:
    """Summarize the column-level changes that a load made to previously staged leads.

    For each business column, counts the leads whose value was unchanged, set to null, populated or modified.
    A column that suddenly becomes null suggests a broken extract.
    """
    landing = _read_wide_leads(spark, data_dir)
    version_keys = landing.select("id", *VERSION_ORDER)
    staged = latest(load.earlier(version_keys))
    batch = latest(load.delivered(version_keys))
    return count_column_changes(
        staged,
        batch,
        "id",
        VERSION_ORDER,
        business_columns(landing.columns),
        versions=landing,
    )
