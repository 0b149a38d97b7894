"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both traversals use pointer jumping, doubling the distance covered per iteration, so a chain of length n takes about
log2(n) iterations. Each iteration is materialized to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewright.operators.joins import lookup_join
from zonewright.operators.mapping import union_sources
from zonewright.sources.scratch import materialize


def _resolve_parents(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each node with its parent as ``ancestor``, which is null if the parent is null or does not exist."""
    links = materialize(
        nodes.select(F.col(key).alias("node"), F.col(parent_key).alias("named"))
    )
    node_ids = links.selectExpr("node AS ancestor")
    joined = lookup_join(
        links.filter("named IS NOT NULL"), node_ids, F.col("named") == F.col("ancestor")
    )
    return materialize(
        joined.unionByName(links.filter("named IS NULL"), allowMissingColumns=True)
    )


def find_ancestors(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Build a closure table pairing every ``node`` with itself and each ``ancestor`` at the shortest ``distance``.

    Keys must be unique and non-null. ``is_top`` marks the root, the ancestor with no parent in ``nodes``;
    a chain that leads into a cycle has no root.
    """
    links = _resolve_parents(nodes, key, parent_key)
    paths = links.filter("ancestor <> node").select(
        "node", "ancestor", F.lit(1).alias("distance")
    )
    frontier, depth = paths, 1
    while not frontier.isEmpty():
        extensions = paths.withColumnRenamed("node", "via")
        new_paths = lookup_join(
            frontier.select("node", F.col("ancestor").alias("via")),
            extensions,
            "via",
            "inner",
        )
        new_paths = new_paths.filter("ancestor <> node").selectExpr(
            "node", "ancestor", f"distance + {depth} AS distance"
        )
        new_paths = materialize(
            new_paths.join(paths, ["node", "ancestor"], "left_anti")
        )
        depth *= 2
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(F.col("distance") == depth)
    self_paths = links.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    root_flags = links.select(
        F.col("node").alias("ancestor"), F.col("ancestor").isNull().alias("is_top")
    )
    return lookup_join(self_paths.unionByName(paths), root_flags, "ancestor").select(
        "node", "ancestor", "distance", "is_top"
    )


def find_terminal_nodes(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each ``node`` with its terminal node (``last``) and the ``hops`` to it, both null if it reaches a cycle.

    Keys must be unique and non-null. ``dangling`` is true if the terminal node references a parent that does not
    exist. Unlike :func:`find_ancestors`, this keeps one row per node regardless of chain length.
    """
    links = _resolve_parents(nodes, key, parent_key)
    active = links.filter("ancestor IS NOT NULL").selectExpr(
        "node", "ancestor AS last", "1L AS hops", "false AS ended"
    )
    completed: list[DataFrame] = []
    # Each iteration resolves at least the shortest remaining acyclic chain. If an iteration resolves
    # none, all remaining chains lead into cycles.
    while not active.isEmpty() and not (completed and completed[-1].isEmpty()):
        pointers = union_sources([active, *completed]).select(
            F.col("node").alias("via"), F.struct("*").alias("ahead")
        )
        advanced = lookup_join(
            active, pointers, F.col("last") == F.col("via")
        ).selectExpr(
            "node",
            "coalesce(ahead.last, last) AS last",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.ended, true) AS ended",
        )
        advanced = materialize(advanced)
        completed.append(advanced.filter("ended"))
        active = advanced.filter("NOT ended")
    terminals = links.filter("ancestor IS NULL")
    resolved = union_sources(
        [
            terminals.selectExpr("node", "node AS last", "0L AS hops", "true AS ended"),
            *completed,
        ]
    )
    dangling = terminals.filter("named IS NOT NULL").selectExpr("node AS last", "named")
    all_nodes = union_sources(
        [lookup_join(resolved, dangling, "last"), active.select("node")],
        fill_missing=True,
    )
    return all_nodes.selectExpr("node", "last", "hops", "named IS NOT NULL AS dangling")
