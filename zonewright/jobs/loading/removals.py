"""Jobs that retract deliveries and erase personal data from the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.text import match_key
from zonewright.functions.times import day_of, timestamp_ntz_literal
from zonewright.jobs.contacts import PLACEHOLDER_EMAIL
from zonewright.jobs.raw import LOADED_AT, UPDATED_AT, VERSION_ORDER, RawTables, latest
from zonewright.jobs.schedule import JULY, MAY, Load, build_load_schedule
from zonewright.operators.mapping import union_sources
from zonewright.plans.removals import WITHDRAWN_BY, ErasableTable, RetractableHistory
from zonewright.run import Run
from zonewright.sources.landing import ARRIVAL_DAY
from zonewright.sources.warehouse import DEV, Environment, Warehouse

# Entities that contain PII. Activities come last because their erasure cascades from leads.
PII_ENTITIES = ("lead", "legacy_lead", "prospect", "activity")


def retract_deliveries(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    first_day: date = date(2024, 5, 6),
    last_day: date = date(2024, 5, 19),
    batch_id: str = "b2",
) -> DataFrame:
    """Retract the lead deliveries in a date range, and report whether each lead was kept, reverted or removed.

    A lead whose current row is retracted reverts to its latest remaining version, however old, which a watermark
    load cannot do. If the tables do not exist, they are first initialized with all deliveries as batch ``b1``.
    """
    warehouse = environment.open(spark)
    landing_table = warehouse.table("{Environment}_landing.lead_by_day", ARRIVAL_DAY)
    current_table = warehouse.table("{Environment}_staging.lead_current")
    retracted_table = warehouse.table("{Environment}_landing.lead_withdrawn")
    if not landing_table.exists:
        leads = (
            RawTables(spark, data_dir)
            .landing("lead", all_columns=True)
            .withColumn(ARRIVAL_DAY, day_of(LOADED_AT))
        )
        current_table.replace(latest(leads), Run("b1"), "id")
        landing_table.replace(leads, Run("b1"))
    history = RetractableHistory(
        landing_table, current_table, retracted_table, "id", VERSION_ORDER
    )
    history.retract(F.col(ARRIVAL_DAY).between(first_day, last_day), Run(batch_id))

    version = F.struct(*VERSION_ORDER, "status", "ownerid")
    retractions = (
        retracted_table.read()
        .filter(F.col(WITHDRAWN_BY) == batch_id)
        .dropna(subset="id")
        .groupBy("id")
    )
    retractions = retractions.agg(
        F.count("*").alias("withdrawn_rows"), F.max(version).alias("taken")
    )
    current_version = F.col("now")
    previous_version = F.greatest("now", "taken")
    return (
        current_table.read()
        .select("id", version.alias("now"))
        .join(retractions, "id", "full")
        .select(
            "id",
            F.when(current_version.isNull(), "removed")
            .when(F.col("taken") > current_version, "reverted")
            .otherwise("kept")
            .alias("outcome"),
            F.coalesce("withdrawn_rows", F.lit(0)).alias("withdrawn_rows"),
            *[
                previous_version[name].alias(f"old_{name}")
                for name in ("row_seq", "status")
            ],
            *[
                current_version[name].alias(name)
                for name in ("row_seq", "status", "ownerid")
            ],
            current_version[UPDATED_AT].alias("landing_updated_date_time"),
        )
    )


def _email_digest() -> Column:
    return F.sha2(F.nullif(match_key("email"), F.lit(PLACEHOLDER_EMAIL)), 256)


def _get_erasable_table(warehouse: Warehouse, entity: str) -> ErasableTable:
    table, ledger = (
        warehouse.table(f"{{Environment}}_{zone}.{entity}")
        for zone in ("personal", "erasure")
    )
    return ErasableTable(
        table, ledger, "id", F.col("whoid") if entity == "activity" else _email_digest()
    )


def _build_erasure_report(entity: str, erasable: ErasableTable) -> DataFrame:
    row_counts = union_sources(
        [
            erasable.table.read().selectExpr("id", "1 AS stored_rows"),
            erasable.ledger.read(),
        ],
        True,
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("stored_rows", "removed_rows", "refused_rows")
    ]
    by_record = row_counts.groupBy(
        F.lit(f"{entity}_landing").alias("table_name"),
        F.expr("string(id) AS record_id"),
    )
    return by_record.agg(
        *sum_exprs, F.min_by("batch_id", "step").alias("erased_batch_id")
    )


def erase_persons(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = build_load_schedule([MAY, JULY]),
    opted_out_before: datetime = MAY,
) -> DataFrame:
    """Erase opted-out data subjects and their activities from every system's history, and suppress their later rows.

    Subjects are identified by the emails of opted-out leads that arrived before ``opted_out_before``. Only hashes
    of those emails are retained. Returns each record's stored, removed and refused row counts, and its erasure batch.
    """
    raw = RawTables(spark, data_dir)
    warehouse = environment.open(spark)
    landing_by_entity = {
        entity: raw.landing(entity, all_columns=True) for entity in PII_ENTITIES
    }
    tables = {entity: _get_erasable_table(warehouse, entity) for entity in PII_ENTITIES}
    suppression_table = warehouse.table("{Environment}_erasure.email")
    opt_outs = raw.landing("lead").filter(
        F.col("hasoptedoutofemail")
        & (F.col(LOADED_AT) < timestamp_ntz_literal(opted_out_before))
    )

    def get_erasure_keys(entity: str) -> DataFrame:
        return (
            tables["lead"].erased_keys()
            if entity == "activity"
            else suppression_table.read()
        )

    for load in loads:
        # A resubmitted run keeps its position, so the first load is never filtered by the suppression list it created.
        is_first_load = (
            not suppression_table.exists
            or suppression_table.batch_ids[0] == load.run.batch_id
        )
        for entity, erasable in tables.items():
            if is_first_load:
                erasable.table.append(
                    load.delivered(landing_by_entity[entity]), load.run
                )
            else:
                erasable.erase(
                    get_erasure_keys(entity),
                    load.run,
                    load.delivered(landing_by_entity[entity]),
                )
        erasure_requests = (
            load.delivered(opt_outs)
            .select(_email_digest().alias("email_sha256"))
            .dropna()
            .distinct()
        )
        if is_first_load or not erasure_requests.isEmpty():
            suppression_table.append(erasure_requests, load.run)
            for entity, erasable in tables.items():
                erasable.erase(get_erasure_keys(entity), load.run)
    return union_sources(
        _build_erasure_report(entity, erasable) for entity, erasable in tables.items()
    )
