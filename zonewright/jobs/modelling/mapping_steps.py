"""Intermediate results of each step in the contact mapping for the legacy CRM and the marketing tool.

Mapping authors can use these to trace an unexpected value in the final model to the step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewright.jobs.contacts import CONTACT_ENTITY_BY_SYSTEM
from zonewright.jobs.raw import RawTables
from zonewright.operators.mapping import (
    TargetColumn,
    cast_to_contract,
    fill_unmapped,
    map_columns,
    normalize_column_names,
    select_by_ordinal,
    add_surrogate_key,
    union_sources,
)

EXPRESSIONS = {
    "Source System Name": {"legacy": "'legacy'", "marketing": "'marketing'"},
    "Source System Record Id": {"legacy": "id", "marketing": "id"},
    "Full Name": dict.fromkeys(
        ("legacy", "marketing"), "concat_ws(' ', trim(firstname), trim(lastname))"
    ),
    "Revenue ($)": {"legacy": "annualrevenue"},
    "Score": {"marketing": "greatest(score, 0)"},
    "Created - At": {"legacy": "createddate", "marketing": "createddate"},
}

CONTRACT = (
    TargetColumn("source_system_name", "VARCHAR", 1),
    TargetColumn("source_system_record_id", "VARCHAR", 2),
    TargetColumn("full_name", "VARCHAR", 4),
    TargetColumn("revenue_", "NUMBER", 5),
    TargetColumn("score", "INTEGER", 5),
    TargetColumn("created_at", "TIMESTAMP_NTZ", 3),
)


def mapped_contacts(
    spark: SparkSession, data_dir: str, system: str = "legacy"
) -> DataFrame:
    """Apply a system's mapping expressions to its contacts, keeping the target column names as written."""
    return map_columns(
        RawTables(spark, data_dir).latest(CONTACT_ENTITY_BY_SYSTEM[system]),
        EXPRESSIONS,
        system,
    )


def renamed_contacts(
    spark: SparkSession, data_dir: str, system: str = "legacy"
) -> DataFrame:
    """Normalize the column names of a system's mapped contacts."""
    return normalize_column_names(mapped_contacts(spark, data_dir, system))


def completed_contacts(
    spark: SparkSession, data_dir: str, system: str = "marketing"
) -> DataFrame:
    """Add typed nulls for the contract columns missing from a system's mapped contacts."""
    return fill_unmapped(renamed_contacts(spark, data_dir, system), CONTRACT)


def typed_contacts(
    spark: SparkSession, data_dir: str, system: str = "legacy"
) -> DataFrame:
    """Cast a system's mapped contacts to the contract types. Unparseable values become null."""
    return cast_to_contract(
        completed_contacts(spark, data_dir, system), CONTRACT, lenient=True
    )


def stacked_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed contacts of both systems."""
    return union_sources(
        typed_contacts(spark, data_dir, system) for system in ("legacy", "marketing")
    )


def keyed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a surrogate key, derived from source system and record id, to the unioned contacts."""
    return add_surrogate_key(stacked_contacts(spark, data_dir), "contact_row_id")


def ordered_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model, with the surrogate key first and the remaining columns in ordinal order."""
    return select_by_ordinal(
        keyed_contacts(spark, data_dir), CONTRACT, key="contact_row_id"
    )
