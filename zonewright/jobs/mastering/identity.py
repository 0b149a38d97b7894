"""Identity resolution across the contact records of three source systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewright.functions.keys import hash_key
from zonewright.functions.text import phone_key
from zonewright.jobs.contacts import (
    CRM_FIRST,
    MARKETING_FIRST,
    PLACEHOLDER_EMAIL,
    PLACEHOLDERS,
    SYSTEMS,
    union_contacts,
    merge_by_source_priority,
)
from zonewright.jobs.raw import LOADED_AT, RawTables
from zonewright.jobs.schedule import SINCE_MAY, Load
from zonewright.learning.comparison import FIELDS, normalize_fields
from zonewright.learning.linkage import link_records
from zonewright.operators.clusters import (
    assign_entities,
    diff_entities,
    link_by_shared_value,
)
from zonewright.operators.joins import lookup_join
from zonewright.operators.mapping import union_sources
from zonewright.operators.merging import RECORD_ID, SYSTEM, merge_group_by
from zonewright.sources.scratch import materialize
from zonewright.sources.warehouse import DEV, Environment

CROSSWALK_COLUMNS = [SYSTEM, RECORD_ID, "entity_id", "entity_size"]
MATCH_KEY_COLUMNS = ("email_key", "phone_key")


def _label(system: Column | str = SYSTEM, record_id: str = RECORD_ID) -> Column:
    """Build a system-qualified record label, such as ``legacy:123``. Null if the record id is null."""
    return F.concat(system, F.lit(":"), record_id).alias("label")


def _add_match_keys(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the label, email and phone match keys and ``extra_columns``, materialized to avoid recomputation."""
    email_key = F.nullif("email_key", F.lit(PLACEHOLDER_EMAIL)).alias("email_key")
    return materialize(
        records.select(
            _label(), email_key, phone_key("phone").alias("phone_key"), *extra_columns
        )
    )


def _link_by_match_keys(records: DataFrame) -> DataFrame:
    return link_by_shared_value(
        records, "label", [F.col(name) for name in MATCH_KEY_COLUMNS]
    )


def source_key_crosswalk(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Write the surrogate key of every source record ever landed, and flag hash collisions.

    Keys are hashes, so this table provides the reverse lookup from key to source record. Rows with a null id
    are grouped into one row per system.
    """
    records = (
        union_contacts(RawTables(spark, data_dir).landing)
        .groupBy(SYSTEM, RECORD_ID)
        .agg(
            hash_key(SYSTEM, RECORD_ID).alias("row_id"),
            F.count("*").alias("landed_rows"),
            F.min(LOADED_AT).alias("first_loaded"),
            F.max(LOADED_AT).alias("last_loaded"),
        )
    )
    table = environment.open(spark).table("{Environment}_sanitized.key_crosswalk")
    table.replace(
        records.withColumn(
            "key_collides", F.count("*").over(Window.partitionBy("row_id")) > 1
        )
    )
    return table.read()


def identity_clusters(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Write the record-to-entity crosswalk, linking records transitively by email, phone and cross-system reference.

    The entity id is the minimum label in the cluster, such as ``legacy:123``, regardless of input order.
    Placeholder emails, phones with fewer than seven digits and references to unknown records create no links.
    """
    references = {
        "sfdc": [_label(F.lit("legacy"), "bf_leadid__c").alias("refers_to")],
        "marketing": [_label(F.lit("sfdc"), "crm_lead_id").alias("refers_to")],
    }
    records = _add_match_keys(
        union_contacts(RawTables(spark, data_dir).latest, references),
        SYSTEM,
        RECORD_ID,
        "refers_to",
    )
    reference_links = records.filter("refers_to IS NOT NULL").selectExpr(
        "label AS a", "refers_to AS b"
    )
    valid_reference_links = lookup_join(
        reference_links, records.selectExpr("label AS b"), "b", "left_semi"
    )
    links = _link_by_match_keys(records).unionByName(valid_reference_links)
    table = environment.open(spark).table("{Environment}_conformed.identity_crosswalk")
    table.replace(assign_entities(records, "label", links).select(CROSSWALK_COLUMNS))
    return table.read()


def golden_record_by_cluster(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Cluster contacts by shared emails and phones, and write one golden record per cluster.

    Unlike a merge by email alone, this can match a person whose email address has changed. Also writes the
    record-to-cluster crosswalk.
    """
    source_priority = {
        "lastname": CRM_FIRST,
        "email": CRM_FIRST,
        "company": CRM_FIRST,
        "phone": MARKETING_FIRST,
    }
    records = _add_match_keys(
        union_contacts(RawTables(spark, data_dir).latest),
        SYSTEM,
        RECORD_ID,
        *source_priority,
    )
    warehouse = environment.open(spark)
    crosswalk_table = warehouse.table("{Environment}_conformed.person_crosswalk")
    golden_table = warehouse.table("{Environment}_conformed.person")
    crosswalk_table.replace(
        assign_entities(records, "label", _link_by_match_keys(records)).select(
            *CROSSWALK_COLUMNS, *source_priority
        )
    )
    rules = {
        **{
            name: merge_by_source_priority(name, systems)
            for name, systems in source_priority.items()
        },
        "record_count": F.count("*"),
        "system_count": sum(
            F.max(F.col(SYSTEM) == system).cast("int") for system in SYSTEMS
        ),
    }
    golden_table.replace(merge_group_by(crosswalk_table.read(), "entity_id", rules))
    return golden_table.read()


def entity_id_changes(
    spark: SparkSession, data_dir: str, load: Load = SINCE_MAY
) -> DataFrame:
    """Report how a load merged, split or created entities, so that downstream keys can be remapped.

    Returns one row per pair of old and new entities that share records. Records added by the load have no old entity.
    """
    raw = RawTables(spark, data_dir)
    snapshot_filters = {"old": load.earlier, "new": load.seen}
    snapshots = union_sources(
        union_contacts(raw.narrowed(row_filter).latest).withColumn(
            "state", F.lit(state)
        )
        for state, row_filter in snapshot_filters.items()
    )
    # Resolve both snapshots in one pass. Prefixing labels and match keys with the state prevents links between them.
    prefixed_columns = {
        name: F.concat("state", name) for name in ("label", *MATCH_KEY_COLUMNS)
    }
    records = _add_match_keys(snapshots, "state").withColumns(prefixed_columns)
    resolved = assign_entities(records, "label", _link_by_match_keys(records)).select(
        "state",
        *[
            F.substr(name, F.length("state") + 1).alias(name)
            for name in ("label", "entity_id")
        ],
    )
    resolved = materialize(resolved)
    return diff_entities(
        resolved.filter("state = 'old'"), resolved.filter("state = 'new'"), "label"
    )


def probabilistic_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all records into entities using unsupervised, weighted fuzzy matching on names and contact details.

    Returns each record's ``entity_id`` and ``entity_size``, and the probability of its strongest link.
    """
    records = union_contacts(RawTables(spark, data_dir).latest).select(
        SYSTEM, RECORD_ID, _label(), *FIELDS
    )
    return link_records(normalize_fields(records, PLACEHOLDERS), "label").select(
        *CROSSWALK_COLUMNS, "match_probability"
    )
