"""Data quality checks for keys, referential integrity, validation rules and row counts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.text import is_not_blank
from zonewright.jobs.raw import LOADED_AT, MILESTONES, UPDATED_AT, RawTables
from zonewright.jobs.schemas import ENTITIES
from zonewright.operators.mapping import union_sources
from zonewright.operators.quality import (
    VIOLATED_RULES,
    find_orphan_references,
    split_by_rules,
    find_invalid_keys,
)
from zonewright.session import create_small_dataframe
from zonewright.sources.scratch import materialized
from zonewright.sources.warehouse import DEV, Environment

STATUSES = (
    "New",
    "Working",
    "Qualified",
    "Accepted",
    "Converted",
    "Disqualified",
    "Recycled",
)

# Referencing entity -> {foreign key column: referenced entity}.
FOREIGN_KEYS = {
    "lead": {
        "ownerid": "user",
        "convertedaccountid": "account",
        "bf_leadid__c": "legacy_lead",
        "masterrecordid": "lead",
    },
    "account": {"parentid": "account"},
    "prospect": {"crm_lead_id": "lead"},
    "activity": {"whoid": "lead"},
}


def lead_rules() -> dict[str, Column]:
    """Return the violation conditions that block a lead from being published, keyed by rule name."""
    milestones = [F.col(name) for name in MILESTONES.values()]
    return {
        "unknown_status": F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
        "missing_owner": ~is_not_blank("ownerid"),
        "incomplete_conversion": F.expr(
            "isconverted AND (converteddate IS NULL OR convertedaccountid IS NULL)"
        ),
        "milestones_out_of_order": F.greatest(
            *[later < earlier for earlier, later in combinations(milestones, 2)]
        ),
        "bad_email": ~F.trim("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
        "bad_employee_count": F.col("numberofemployees") < 1,
    }


def lead_rule_violations(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Publish valid leads, quarantine invalid ones, and return one row per lead and violated rule.

    Only the latest version of each lead is validated against :func:`lead_rules`. Valid leads are not returned.
    """
    warehouse = environment.open(spark)
    quarantine = warehouse.table("{Environment}_staging.lead_rejected")
    with materialized(RawTables(spark, data_dir).latest("lead")) as leads:
        valid_leads, invalid_leads = split_by_rules(leads, lead_rules())
        quarantine.replace(invalid_leads)
        warehouse.table("{Environment}_staging.lead_checked").replace(valid_leads)
    return quarantine.read().select(
        "id", F.explode(VIOLATED_RULES).alias("rule_name"), "row_seq"
    )


def check_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null, duplicate or multi-version ids that would make a delivered lead file unsafe to upsert.

    Returns one row per file and invalid id. ``problem`` is ``null_key``, ``repeated_row``, ``several_versions``,
    or ``tied_versions`` if the update and load timestamps do not identify a single latest version.
    """
    leads = RawTables(spark, data_dir).landing("lead")
    return find_invalid_keys(
        leads, "input_file_name", "id", [UPDATED_AT, LOADED_AT], "row_seq"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in current records, which a join would silently drop or resolve to null.

    Returns one row per foreign key column and missing id, with the count and earliest load time of the referencing
    records. Ids must match exactly, and null foreign keys are ignored.
    """
    raw = RawTables(spark, data_dir)

    def find_entity_orphans(entity: str) -> DataFrame:
        parent_ids = {
            column: raw.landing(target).select("id")
            for column, target in FOREIGN_KEYS[entity].items()
        }
        aggregates = [
            F.count("*").alias("record_count"),
            F.min(LOADED_AT).alias("first_loaded"),
        ]
        return find_orphan_references(
            raw.latest(entity), parent_ids, *aggregates
        ).selectExpr(
            f"'{entity}_landing.' || reference AS reference_name",
            "missing_id",
            "record_count",
            "first_loaded",
        )

    return union_sources(map(find_entity_orphans, FOREIGN_KEYS))


def reconcile_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing and staging counts, classifying each row as duplicate, null-key, superseded or current.

    Returns one row per landing table, including empty tables. The four categories sum to the landed row count,
    so a row lost in staging for any other reason would show up as a discrepancy.
    """
    key_stats = (
        RawTables(spark, data_dir)
        .deliveries()
        .groupBy("table_name", "id")
        .agg(
            F.count("*").alias("landed"),
            F.count_distinct("row_seq").alias("versions"),
            F.max(UPDATED_AT).alias("newest"),
        )
    )
    zero_counts = create_small_dataframe(
        spark,
        [(f"{entity}_landing", None, 0, 0, None) for entity in ENTITIES],
        key_stats.schema,
    )
    return (
        key_stats.unionByName(zero_counts)
        .groupBy("table_name")
        .agg(
            F.expr("sum(landed) AS landed_rows"),
            F.expr("sum(landed - versions) AS repeated_rows"),
            F.expr("sum(if(id IS NULL, versions, 0)) AS keyless_rows"),
            F.expr("sum(if(id IS NULL, 0, versions - 1)) AS superseded_rows"),
            F.expr("count(id) AS staged_rows"),
            F.expr(
                "count_if(id IS NOT NULL AND newest IS NULL) AS undated_staged_rows"
            ),
            F.expr("max(if(id IS NULL, NULL, newest)) AS high_water_mark"),
        )
    )
