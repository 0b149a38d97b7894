"""Keep lookup values and aggregates in sync with their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonewright.jobs.raw import VERSION_ORDER, RawTables, is_live, latest
from zonewright.jobs.schedule import QUARTERLY, TWO_MONTHLY, Load
from zonewright.plans.derived_tables import (
    GroupCounts,
    LookupSpec,
    refresh_lookups,
    with_lookups,
)
from zonewright.run import Run
from zonewright.sources.warehouse import DEV, Environment


def _build_lead_lookups(raw: RawTables) -> list[LookupSpec]:
    return [
        LookupSpec(
            "account_name",
            by="convertedaccountid",
            rows=raw.latest("account"),
            key="id",
            value="name",
        ),
        LookupSpec(
            "owner_team", by="ownerid", rows=raw.latest("user"), key="id", value="team"
        ),
    ]


def repair_stale_lookups(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Refresh lookup values for leads loaded in the first quarter whose account or owner arrived or changed later.

    The lead watermark does not detect these changes. Returns each updated lead with its old and new values.
    """
    raw = RawTables(spark, data_dir)
    first_load = QUARTERLY[0]
    snapshot = raw.narrowed(first_load.seen)
    table = environment.open(spark).table("{Environment}_conformed.lead_lookup")
    leads = snapshot.latest("lead").select("id", "convertedaccountid", "ownerid")
    table.replace(with_lookups(leads, _build_lead_lookups(snapshot)), first_load.run)
    return refresh_lookups(table, "id", _build_lead_lookups(raw), Run()).selectExpr(
        "id",
        "previous.account_name AS old_account_name",
        "account_name AS new_account_name",
        "previous.owner_team AS old_owner_team",
        "owner_team AS new_owner_team",
        "account_name_found AND NOT previous.account_name_found AS account_arrived_late",
    )


def maintain_owner_totals(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = TWO_MONTHLY,
) -> DataFrame:
    """Incrementally maintain live lead counts by owner and status from the leads changed in each load.

    Returns one row per load, owner and status that had leads before or after the load, with the count delta. A lead
    that changes owner or status moves between groups; a deleted lead only decrements its old group.
    """
    landing = RawTables(spark, data_dir).landing("lead")
    warehouse = environment.open(spark)
    counts = GroupCounts(
        records=warehouse.table("{Environment}_reporting.lead_owner"),
        totals=warehouse.table(
            "{Environment}_reporting.owner_total", partition_by="batch_id"
        ),
        key="id",
        order=VERSION_ORDER,
        groups=["ownerid", "status"],
        counted="is_live",
    )
    for load in loads:
        leads = latest(load.delivered(landing))
        counts.refresh(
            leads.select(
                "id", "ownerid", "status", is_live().alias("is_live"), *VERSION_ORDER
            ),
            load.run,
        )
    return counts.totals.read().withColumnRenamed("record_count", "lead_count")
