"""Cluster linked records into entities using connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.operators.joins import lookup_join
from zonewright.sources.scratch import materialize


def link_by_shared_value(
    records: DataFrame, label: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Build links ``(a, b)`` between records that agree on any of the string ``match_keys``. Nulls never match.

    Each record is linked only to the minimum label with the same value, so a group of n records needs just
    n - 1 links.
    """
    exploded = records.select(
        F.col(label).alias("a"),
        F.posexplode(F.array(*match_keys)).alias("kind", "value"),
    )
    exploded = exploded.filter("value IS NOT NULL")
    groups = exploded.groupBy("kind", "value").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    return (
        lookup_join(exploded, groups.filter("holders > 1"), ["kind", "value"], "inner")
        .filter("a <> b")
        .select("a", "b")
    )


def _leaders(links: DataFrame, seed: int) -> DataFrame:
    """Assign each linked ``node`` a ``leader``: its min-hash neighbour or that neighbour's, whichever hashes lower.

    All nodes around a hub choose between the same two candidates, so a star of any size merges in one iteration.
    """

    def hash_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("label"),
        )

    symmetric_links = links.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_links.groupBy("node").agg(
        F.min(hash_rank("neighbour"))["label"].alias("choice")
    )
    candidates = lookup_join(
        min_neighbours, min_neighbours.toDF("choice", "next_choice"), "choice"
    )
    return candidates.select(
        "node",
        F.least(hash_rank("choice"), hash_rank("next_choice"))["label"].alias("leader"),
    )


def _contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate links."""
    for side in ("a", "b"):
        links = (
            lookup_join(links, leaders.toDF(side, "leader"), side)
            .drop(side)
            .withColumnRenamed("leader", side)
        )
    return (
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the ``leader`` that represents its connected component.

    Each iteration contracts neighbourhoods around leaders chosen by hash, so the graph shrinks by a constant factor
    regardless of shape or labels (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). Adjacency lists are never collected, so high-degree nodes are safe.
    """
    links = materialize(links.filter("a <> b").select("a", "b"))
    leader_mappings = []
    while not links.isEmpty():
        leader_mappings.append(materialize(_leaders(links, seed=len(leader_mappings))))
        links = materialize(_contract_links(links, leader_mappings[-1]))
    roots = leader_mappings.pop() if leader_mappings else links.toDF("node", "leader")
    for leaders in reversed(leader_mappings):
        joined = lookup_join(leaders, roots.toDF("leader", "root"), "leader")
        roots = joined.select("node", F.coalesce("root", "leader").alias("leader"))
    return roots


def assign_entities(records: DataFrame, label: str, links: DataFrame) -> DataFrame:
    """Add ``entity_id`` (the minimum label in each record's connected component) and ``entity_size``.

    Labels must be unique, and both endpoints of every link ``(a, b)`` must be labels in ``records``.
    """
    components = materialize(find_connected_components(links))
    entities = components.groupBy("leader").agg(
        F.min("node").alias("entity_id"), F.count("*").alias("entity_size")
    )
    members = lookup_join(components, entities, "leader").select(
        F.col("node").alias(label), "entity_id", "entity_size"
    )
    return records.join(members, label, "left").withColumns(
        {
            "entity_id": F.coalesce("entity_id", label),
            "entity_size": F.coalesce("entity_size", F.lit(1)),
        }
    )


def diff_entities(old: DataFrame, new: DataFrame, label: str) -> DataFrame:
    """Compare two ``entity_id`` assignments, returning one row per pair of old and new entities that share records.

    ``change_type`` is ``added`` for new records, ``split`` if the old entity maps to multiple new ones, ``merged``
    if the new entity maps to multiple old ones, ``regrouped`` if both apply, and ``kept`` otherwise.
    """
    joined = new.select(label, F.col("entity_id").alias("new_entity_id")).join(
        old.select(label, F.col("entity_id").alias("old_entity_id")), label, "left"
    )
    overlaps = materialize(
        joined.groupBy("old_entity_id", "new_entity_id").agg(
            F.count("*").alias("record_count")
        )
    )
    flagged = overlaps
    for id_col, flag in (("old_entity_id", "split"), ("new_entity_id", "merged")):
        entity_flags = (
            overlaps.filter("old_entity_id IS NOT NULL")
            .groupBy(id_col)
            .agg((F.count("*") > 1).alias(flag))
        )
        flagged = lookup_join(flagged, entity_flags.filter(flag), id_col)
    change_type = (
        F.when(F.col("old_entity_id").isNull(), "added")
        .when(F.col("split") & F.col("merged"), "regrouped")
        .when(F.col("split"), "split")
        .when(F.col("merged"), "merged")
        .otherwise("kept")
    )
    return flagged.select(*overlaps.columns, change_type.alias("change_type"))
