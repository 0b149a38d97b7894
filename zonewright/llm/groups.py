"""Group linked near duplicates into connected components without enumerating each component's pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewright.operators.clusters import find_connected_components
from zonewright.operators.joins import lookup_join
from zonewright.sources.scratch import materialize


class UnionFind:
    """Vectorised union-find over the rows of one task. Stores one parent index per row, regardless of link count."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's root, which is the smallest row index in its component."""
        ancestors = self._parents[rows]
        while ((next_ancestors := self._parents[ancestors]) != ancestors).any():
            self._parents[ancestors] = self._parents[next_ancestors]
            ancestors = self._parents[ancestors]
        self._parents[rows] = ancestors
        return ancestors

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def assign_components(
    members_df: DataFrame, node_column: str, id_column: str, links_df: DataFrame
) -> DataFrame:
    """Add each member's connected ``component``, ``component_id`` and ``component_size``.

    ``links_df`` holds edges between nodes ``a`` and ``b``. Members may share a node, but it must not be null.
    ``component_id`` is the minimum member id, or null if all ids are null. ``component_size`` is the member count.
    """
    roots_df = materialize(find_connected_components(links_df)).toDF(
        node_column, "component"
    )
    assigned_df = materialize(
        lookup_join(members_df, roots_df, node_column).withColumn(
            "component", F.coalesce("component", node_column)
        )
    )
    aggs = F.min(id_column).alias("component_id"), F.count("*").alias("component_size")
    joined_df = lookup_join(
        assigned_df,
        assigned_df.groupBy("component").agg(*aggs).filter("component_size > 1"),
        "component",
    )
    return joined_df.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    ).fillna({"component_size": 1})
