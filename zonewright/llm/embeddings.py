"""Near-duplicate vector detection using an inverted index of pivot permutations.

Each distinct vector is added to the posting lists of its nearest pivots. Two vectors in a list are a candidate pair
if their permutations share enough pivots, and are linked if their double-precision cosine similarity meets the
threshold. A pair is evaluated only in the first list that contains both, so links are counted without being stored.

Postings store int8-quantised codes instead of full vectors. The quantisation error is bounded, so prefiltering on
codes prunes most candidates with no false negatives. Only the remaining postings are joined to their vectors for
exact verification.

No posting list or component has to fit in a single task. Exact duplicates are indexed once. Long lists are split
into blocks, and each task compares a pair of blocks (a tile). Vectors within half the threshold angle of the same
pivot form a clique: the triangle inequality guarantees their links, so these are counted without any comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.arrays import lists_to_matrix
from zonewright.llm.groups import UnionFind, assign_components
from zonewright.llm.pivots import (
    quantise_vectors,
    relax_threshold,
    find_nearest_pivots,
    count_shared_pivots,
    select_pivots,
    normalise_rows,
    verify_candidates,
)
from zonewright.llm.sampling import bounded_sample
from zonewright.operators.joins import broadcast_if_small, lookup_join
from zonewright.sources.scratch import materialize

_MAX_BROADCAST_ROWS = 500_000
_TILE_COLUMNS = ["dimensions", "pivot", "low", "high"]


@dataclass(frozen=True)
class PivotOptions:
    """Tuning parameters for the pivot index.

    A vector's permutation is its ``described`` nearest pivots, and it is indexed under the first ``posted`` of them.
    Candidate pairs must share at least ``min_shared`` pivots. The pivot sample size is ``posted`` times the square
    root of the distinct vector count, which balances encoding cost against comparison cost, capped at
    ``max_pivots``. Posting lists are split into blocks of about ``block_rows`` rows.
    """

    described: int = 16
    posted: int = 5
    min_shared: int = 4
    max_pivots: int = 65_536
    block_rows: int = 1000


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit deduplication key, or null unless the vector is finite and non-zero."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    ]
    return F.when(
        is_finite & F.exists(vector, lambda value: value != 0),
        F.unhex(F.concat(*hashes)),
    )


def _described(
    distinct_df: DataFrame, threshold: float, options: PivotOptions
) -> DataFrame:
    """Encode each vector as a quantised ``code``, a pivot ``permutation`` and a ``clique`` id.

    The clique id is the nearest pivot if it is within half the threshold angle, otherwise the vector's own key.
    """
    row_count = distinct_df.count()
    num_pivots = min(
        options.max_pivots,
        max(4 * options.described, round(options.posted * math.sqrt(row_count))),
    )
    pivots = select_pivots(
        lists_to_matrix(
            bounded_sample(distinct_df, "key", num_pivots, row_count).toArrow()[
                "vector"
            ]
        )
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("code binary, permutation array<int>, at_pivot boolean")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(lists_to_matrix(vectors, pivots.shape[1]))
        nearest = find_nearest_pivots(
            unit_vectors, pivots, min(options.described, len(pivots))
        )
        at_pivot = (
            np.einsum("ij,ij->i", unit_vectors, pivots[nearest[:, 0]])
            >= half_angle_cosine
        )
        at_pivot &= vectors.value_lengths().to_numpy() == pivots.shape[1]
        permutations = pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), nearest.shape[1]
        ).cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [quantise_vectors(vectors), permutations, at_pivot],
            ["code", "permutation", "at_pivot"],
        )

    encoded_df = distinct_df.withColumn("found", encode_vectors("vector"))
    clique = F.when(
        F.col("found.at_pivot"),
        F.col("found.permutation")[0].cast("string").cast("binary"),
    )
    permutation_type = "array<smallint>" if len(pivots) <= 1 << 15 else "array<int>"
    permutation = F.col("found.permutation").cast(permutation_type).alias("permutation")
    return encoded_df.select(
        "key",
        "copies",
        "found.code",
        permutation,
        F.coalesce(clique, "key").alias("clique"),
    )


def _tiles(described: DataFrame, options: PivotOptions) -> DataFrame:
    """Assign each posting to a ``block`` and replicate it to every block pair ``low <= high`` that compares it.

    A list's largest clique gets dedicated blocks if it exceeds one block. These are paired only with regular blocks.
    """
    list_keys = ["dimensions", "pivot"]
    indexed_pivot = F.explode(F.slice("permutation", 1, options.posted))
    postings_df = described.select(
        "*", F.length("code").alias("dimensions"), indexed_pivot.alias("pivot")
    )
    clique_sizes = (
        postings_df.groupBy(*list_keys, F.nullif("clique", "key").alias("clique"))
        .count()
        .groupBy(*list_keys)
    )
    is_skewed = F.col("clique").isNotNull() & (F.col("count") > options.block_rows)
    hot_clique = F.max(F.when(is_skewed, F.struct("count", "clique")))
    hot_clique_size = F.coalesce(hot_clique["count"], F.lit(0))
    layout_df = clique_sizes.agg(
        hot_clique["clique"].alias("crowd"),
        F.ceil(hot_clique_size / options.block_rows).alias("crowd_blocks"),
        F.ceil((F.sum("count") - hot_clique_size) / options.block_rows).alias("blocks"),
    )
    layout_df = broadcast_if_small(
        materialize(layout_df.filter("blocks > 0")), _MAX_BROADCAST_ROWS
    )
    num_blocks = F.col("blocks")
    num_hot_blocks = F.col("crowd_blocks")
    in_hot_clique = F.col("clique") == F.col("crowd")
    salt = F.xxhash64("key")
    block = F.when(in_hot_clique, num_blocks + F.pmod(salt, num_hot_blocks)).otherwise(
        F.pmod(salt, num_blocks)
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(in_hot_clique, num_blocks).otherwise(num_blocks + num_hot_blocks) - 1,
    )
    joined_df = lookup_join(postings_df, layout_df, list_keys, "inner")
    paired_df = joined_df.select(
        *postings_df.columns,
        block.alias("block"),
        F.explode(other_blocks).alias("other"),
    )
    return paired_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _find_similar_pairs(
    tile: pa.Table, vectors: np.ndarray, min_cosine: float, options: PivotOptions
) -> tuple[np.ndarray, ...]:
    """Return the row indices of this tile's candidate pairs with a cosine similarity of at least ``min_cosine``."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    unit_vectors = normalise_rows(vectors)
    permutations = lists_to_matrix(tile["permutation"])
    cliques = tile["clique"].combine_chunks().dictionary_encode().indices.to_numpy()
    indexed_pivots = permutations[:, : options.posted]
    min_shared = min(options.min_shared, permutations.shape[1])

    candidates = (
        count_shared_pivots(permutations[left], permutations[right]) >= min_shared
    )
    candidates &= (
        count_shared_pivots(indexed_pivots[left], indexed_pivots[right], below=pivot)
        == 0
    )
    candidates &= (np.less if low == high else np.not_equal)(
        cliques[left, None], cliques[right]
    )
    left_matches, right_matches = verify_candidates(
        candidates, unit_vectors[left], unit_vectors[right], min_cosine
    )
    return left[left_matches], right[right_matches]


def _prefilter_postings(
    tiles: DataFrame, threshold: float, options: PivotOptions
) -> DataFrame:
    """Keep the postings whose quantised codes indicate a possible link, emitting each at most once per tile."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
            len(tile), -1
        )
        candidate_rows = np.union1d(
            *_find_similar_pairs(
                tile, codes, relax_threshold(threshold, codes), options
            )
        )
        return tile.drop_columns("code").take(candidate_rows)

    return tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
        prefilter_tile, tiles.drop("code").schema
    )


def _tile_links(tiles: DataFrame, threshold: float, options: PivotOptions) -> DataFrame:
    """Return the ``key``, the ``linked`` row count and one edge for each vector that has links in a tile.

    The edge connects the vector's clique ``a`` to the root clique ``b`` of its component within the tile.
    """

    def find_links(tile: pa.Table) -> pa.Table:
        left, right = _find_similar_pairs(
            tile, lists_to_matrix(tile["vector"]), threshold, options
        )
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        union_find = UnionFind(len(tile))
        linked_rows = np.flatnonzero(degrees)
        union_find.link(left, right)
        endpoints = {
            "a": tile["clique"].take(linked_rows),
            "b": tile["clique"].take(union_find.roots(linked_rows)),
        }
        return pa.table(
            {
                "key": tile["key"].take(linked_rows),
                "linked": degrees[linked_rows].astype(np.int64),
                **endpoints,
            }
        )

    return tiles.groupBy(*_TILE_COLUMNS).applyInArrow(
        find_links, "key binary, linked long, a binary, b binary"
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    options: PivotOptions = PivotOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``component_size``. Other input columns are not read.

    Every link has a cosine similarity of at least ``threshold``, but a few qualifying pairs may be missed.
    ``n_links`` counts the other rows directly linked to a row, and ``component_id`` is the minimum id in its
    connected component.

    Null, empty and zero vectors, and vectors with null or non-finite values, are never linked. Vectors of different
    dimensions are not linked to each other. Repeated rows count as exact duplicates. Null ids are ignored when
    choosing ``component_id``.
    """
    keyed_df = vectors_df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    keyed_df = keyed_df.withColumn("key", _hash_vector(F.col("vector")))
    grouped_by_key = keyed_df.dropna(subset="key").groupBy("key")
    distinct_df = materialize(
        grouped_by_key.agg(
            F.first("vector").alias("vector"), F.count("*").alias("copies")
        )
    )
    encoded_df = materialize(_described(distinct_df, threshold, options))
    candidates_df = materialize(
        _prefilter_postings(_tiles(encoded_df, options), threshold, options)
    )
    with_vectors_df = distinct_df.select("key", "vector").join(
        broadcast_if_small(candidates_df, _MAX_BROADCAST_ROWS), "key"
    )
    links_df = materialize(_tile_links(with_vectors_df, threshold, options))

    cliques_df = (
        encoded_df.groupBy("clique")
        .agg((F.sum("copies") - 1).alias("inside"))
        .filter("inside > 0")
    )
    degrees_df = lookup_join(encoded_df.select("key", "clique"), cliques_df, "clique")
    degrees_df = degrees_df.join(
        links_df.groupBy("key").agg(F.sum("linked").alias("outside")), "key", "left"
    ).fillna(0)
    degrees_df = degrees_df.select(
        "key", "clique", (F.col("inside") + F.col("outside")).alias("n_links")
    )
    keys_df = materialize(keyed_df.select("id", "key"))
    components_df = assign_components(
        lookup_join(keys_df, degrees_df, "key", "inner"), "clique", "id", links_df
    )
    invalid_df = keys_df.filter("key IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id", "1L AS component_size"
    )
    return (
        components_df.select(*invalid_df.columns)
        .union(invalid_df)
        .withColumnRenamed("id", id_column)
    )
