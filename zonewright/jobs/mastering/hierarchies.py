"""Resolve manager, merged lead and parent account hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.jobs.raw import RawTables, is_live
from zonewright.operators.hierarchies import find_ancestors, find_terminal_nodes
from zonewright.operators.joins import lookup_join
from zonewright.sources.warehouse import DEV, Environment


def manager_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's hierarchy root and depth, with the headcount and live lead count at or below them.

    The root and depth are null for a user whose management chain contains a cycle.
    """
    raw = RawTables(spark, data_dir)
    lead_counts = (
        raw.latest("lead")
        .filter(is_live())
        .groupBy(F.col("ownerid").alias("node"))
        .count()
    )
    ancestors = find_ancestors(raw.latest("user"), "id", "managerid")
    team_totals = (
        ancestors.join(lead_counts, "node", "left")
        .fillna(0, "count")
        .groupBy(F.col("ancestor").alias("user_id"))
        .agg(
            F.count("*").alias("team_size"),
            F.sum(F.when(F.col("distance") == 0, F.col("count"))).alias("own_leads"),
            F.sum("count").alias("team_leads"),
        )
    )
    roots = ancestors.filter("is_top").selectExpr(
        "node AS user_id", "ancestor AS top_user_id", "distance AS depth"
    )
    return roots.join(team_totals, "user_id", "right")


def resolve_merged_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lead's merge chain to the surviving lead, so that references can be remapped.

    The ``outcome`` is ``unmerged``, ``merged``, ``dangling`` if the chain ends at a lead that references an unknown
    lead, or ``cycle``, for which there is no survivor.
    """
    outcome = (
        F.when(F.col("last").isNull(), "cycle")
        .when(F.col("dangling"), "dangling")
        .when(F.col("hops") == 0, "unmerged")
        .otherwise("merged")
    )
    terminal_nodes = find_terminal_nodes(
        RawTables(spark, data_dir).latest("lead"), "id", "masterrecordid"
    ).withColumn("outcome", outcome)
    return terminal_nodes.selectExpr(
        "node AS id", "last AS surviving_id", "int(hops) AS hops", "outcome"
    )


def account_ancestor_bridge(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Write a bridge table linking each account to itself and all its ancestors, for corporate hierarchy rollups.

    ``distance`` is the minimum number of hops to the ancestor. An account has one ultimate parent, or none if its
    parent chain contains a cycle.
    """
    accounts = RawTables(spark, data_dir).latest("account")
    ancestor_names = accounts.selectExpr("id AS ancestor", "name AS ancestor_name")
    bridge = lookup_join(
        find_ancestors(accounts, "id", "parentid"), ancestor_names, "ancestor"
    ).selectExpr(
        "node AS account_id",
        "ancestor AS ancestor_id",
        "distance",
        "is_top AS is_ultimate_parent",
        "ancestor_name",
    )
    table = environment.open(spark).table("{Environment}_conformed.account_ancestor")
    table.replace(bridge)
    return table.read()
