"""Contacts from the three source systems, conformed to a common schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.merge_rules import merge_precedence, build_tiers
from zonewright.functions.text import match_key
from zonewright.jobs.raw import VERSION_ORDER
from zonewright.learning.comparison import FIELDS
from zonewright.operators.mapping import union_sources
from zonewright.operators.merging import RECORD_ID, SYSTEM

# The entity that stores contacts in each source system.
CONTACT_ENTITY_BY_SYSTEM = {
    "sfdc": "lead",
    "legacy": "legacy_lead",
    "marketing": "prospect",
}
SYSTEMS = tuple(CONTACT_ENTITY_BY_SYSTEM)

# Source priority orders. The CRM is the most reliable for identity fields; marketing gets new phone numbers first.
CRM_FIRST = ("sfdc", "legacy", "marketing")
MARKETING_FIRST = ("marketing", "sfdc", "legacy")

# Placeholders that users enter in required form fields when they have no real value.
PLACEHOLDER_EMAIL = "noemail@none.example"
PLACEHOLDERS = (PLACEHOLDER_EMAIL, "[not provided]")


def union_contacts(
    read: Callable[[str], DataFrame],
    extra_columns: Mapping[str, Sequence[Column | str]] | None = None,
) -> DataFrame:
    """Union each system's contacts, loaded with ``read``, and add ``email_key`` as a match key.

    ``extra_columns`` lists additional columns per system; they are null for systems that do not provide them.
    """
    source_dfs = [
        read(entity).select(
            F.lit(system).alias(SYSTEM),
            F.col("id").cast("string").alias(RECORD_ID),
            *FIELDS,
            *VERSION_ORDER,
            *(extra_columns or {}).get(system, ()),
        )
        for system, entity in CONTACT_ENTITY_BY_SYSTEM.items()
    ]
    return union_sources(source_dfs, fill_missing=True).withColumn(
        "email_key", match_key("email")
    )


def merge_by_source_priority(column: str, systems: Sequence[str]) -> Column:
    """Return the group's maximum value from the highest-priority system that has a non-null value."""
    return merge_precedence(column, build_tiers(SYSTEM, systems))
