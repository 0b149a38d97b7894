"""Build golden contact records by matching three source systems on email address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.merge_rules import merge_max
from zonewright.functions.text import null_if_empty
from zonewright.jobs.contacts import (
    CRM_FIRST,
    MARKETING_FIRST,
    PLACEHOLDERS,
    SYSTEMS,
    union_contacts,
    merge_by_source_priority,
)
from zonewright.jobs.raw import UPDATED_AT, VERSION_ORDER, RawTables
from zonewright.jobs.schedule import SPLIT_AT_JUNE, Load
from zonewright.learning.comparison import normalize_fields
from zonewright.learning.reliability import propose_precedence
from zonewright.operators.mapping import SOURCE_RECORD_KEY
from zonewright.operators.merging import (
    SYSTEM,
    majority_vote,
    merge_group_by,
    build_provenance,
    count_system_conflicts,
)
from zonewright.plans.derived_tables import GoldenRecords
from zonewright.sources.warehouse import DEV, Environment, Warehouse

COMPARED_ATTRIBUTES = ("lastname", "company", "phone", "country")
MASTERED_COLUMNS = (*SOURCE_RECORD_KEY, "email_key", "company", "phone", *VERSION_ORDER)


def _read_contacts_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_contacts(RawTables(spark, data_dir).latest).filter(
        "email_key IS NOT NULL"
    )


def contact_master(warehouse: Warehouse) -> GoldenRecords:
    """Return a warehouse's golden contacts, with their source records and survivorship rules."""
    return GoldenRecords(
        records=warehouse.table("{Environment}_sanitized.contact"),
        golden=warehouse.table("{Environment}_conformed.contact"),
        record_key=SOURCE_RECORD_KEY,
        order=VERSION_ORDER,
        entity="email_key",
        rules={
            "company": merge_by_source_priority("company", CRM_FIRST),
            "phone": merge_by_source_priority("phone", MARKETING_FIRST),
            "record_count": F.count("*"),
            "newest_update": merge_max(UPDATED_AT),
        },
    )


def refresh_touched_golden_records(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = SPLIT_AT_JUNE,
) -> DataFrame:
    """Incrementally refresh the golden contacts, recomputing only those with a changed source record.

    An email change affects both the old and the new contact, and a contact with no remaining source records is
    deleted. The values always match those of a full refresh.
    """
    raw = RawTables(spark, data_dir)
    master = contact_master(environment.open(spark))
    for load in loads:
        master.refresh(
            union_contacts(raw.narrowed(load.delivered).latest).select(
                *MASTERED_COLUMNS
            ),
            load.run,
        )
    return master.golden.read().select(
        "email_key", "company", "record_count", "updated_batch_id", "record_version"
    )


def golden_record_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source record and the number of candidate values for each golden attribute.

    There is one row per email and populated attribute, so a data steward can trace a suspect value to the
    record that needs correcting.
    """
    precedence = {
        "lastname": CRM_FIRST,
        "company": ("legacy", "sfdc"),
        "phone": MARKETING_FIRST,
    }
    return build_provenance(
        _read_contacts_with_email(spark, data_dir), "email_key", precedence
    )


def survive_by_recency_and_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contacts without source precedence, keeping the latest phone and the most frequent country.

    Returns one row per email. Blank values and older record versions are ignored. Ties are broken by the maximum
    phone and the minimum country, so the result is deterministic.
    """
    records = _read_contacts_with_email(spark, data_dir).withColumns(
        {
            "phone": null_if_empty(F.trim("phone")),
            "country": null_if_empty(F.upper(F.trim("country"))),
        }
    )
    timestamped_phone = F.when(
        F.col("phone").isNotNull(), F.struct(UPDATED_AT, "phone")
    )
    return majority_vote(
        records,
        "email_key",
        "country",
        {"record_count": F.lit(1)},
        {"newest": timestamped_phone},
    ).select(
        "email_key",
        "record_count",
        "newest.phone",
        F.col("newest")[UPDATED_AT].alias("phone_updated_at"),
        "country",
        "country_votes",
    )


def merge_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the email suppression list from the current opt-outs in any active system.

    Returns one row per opted-out email, with each system's flag (null if absent) and the number of records that
    need correcting because they do not reflect the opt-out yet.
    """
    opt_out_flags = {
        "sfdc": [F.col("hasoptedoutofemail").alias("crm")],
        "marketing": [F.col("opted_out").alias("marketing")],
    }
    records = union_contacts(RawTables(spark, data_dir).latest, opt_out_flags)
    rules = {
        "crm_opted_out": merge_max("crm"),
        "marketing_opted_out": merge_max("marketing"),
        "record_count": F.count("*"),
        "records_to_correct": F.count_if(~F.coalesce("crm", "marketing", F.lit(False))),
    }
    active_system_records = records.filter(
        F.col(SYSTEM).isin(list(opt_out_flags)) & F.col("email_key").isNotNull()
    )
    return merge_group_by(active_system_records, "email_key", rules).filter(
        "crm_opted_out OR marketing_opted_out"
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting values for the same contact, per attribute and pair of systems.

    Differences only in case or surrounding spaces are counted separately. Source precedence matters most for
    attributes with many conflicts.
    """
    return count_system_conflicts(
        _read_contacts_with_email(spark, data_dir),
        "email_key",
        COMPARED_ATTRIBUTES,
        SYSTEMS,
    )


def learn_source_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's reliability for each attribute, and propose merge rules for the mapping spec.

    Values are normalized before comparison, so that formatting differences do not count as errors.
    """
    records = normalize_fields(
        union_contacts(RawTables(spark, data_dir).latest), PLACEHOLDERS
    ).filter("email IS NOT NULL")
    return propose_precedence(
        records, "email", ("firstname", *COMPARED_ATTRIBUTES), SYSTEMS
    )
