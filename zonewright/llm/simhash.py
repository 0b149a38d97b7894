"""Near-duplicate detection with SimHash, using an exact Hamming search sharded by vantage-point trees.

Texts are read once and never shuffled. Exact duplicates share a fingerprint and are searched only once. Each shard
emits at most one edge per fingerprint, so the number of edges is linear in the size of a duplicate group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.groups import UnionFind, assign_components
from zonewright.llm.sampling import bounded_sample
from zonewright.llm.vantage_tree import (
    HALF_MASKS,
    VantageTree,
    find_pairs_within_radius,
)
from zonewright.llm.words import chunk_text, batch_texts
from zonewright.operators.joins import broadcast_if_small
from zonewright.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_SAMPLES_PER_SHARD = 64
_MAX_BROADCAST_ROWS = 1_000_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(chunk.lower().split() for chunk in chunk_text(text))
    first_shingle = list(islice(words, shingle_words))
    word_iters = tee(chain(first_shingle, words), len(first_shingle))
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            ]
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint as a long: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle. Null or blank text has fingerprint 0. Tied bits resolve to 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(doc, shingle_words)
                for batch in batch_texts(texts)
                for doc in batch
            ],
            pa.int64(),
        )

    return fingerprints(text)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def find_hamming_links(
    fingerprints: DataFrame,
    radius: int = 3,
    shard_rows: int = 10_000,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of ``fingerprint`` values within Hamming ``radius``.

    The sharding trees are fitted on 64 sampled fingerprints per ``shard_rows`` rows, capped at ``max_sample``;
    beyond that cap, shards get larger. Neither parameter affects the connected components.
    """
    non_null_df = fingerprints.select("fingerprint").dropna()
    row_count = non_null_df.count()
    sample_size = min(max_sample, row_count * _SAMPLES_PER_SHARD // shard_rows)
    sample = _to_uint64(
        bounded_sample(non_null_df, "fingerprint", sample_size, row_count).toArrow()[0]
    )
    trees = [
        VantageTree.fit(sample, mask, radius, _SAMPLES_PER_SHARD) for mask in HALF_MASKS
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(trees):
                leaves, indices = tree.route(_to_uint64(batch[0]))
                yield pa.record_batch(
                    {
                        "shard": leaves * len(trees) + tree_id,
                        "fingerprint": batch[0].take(indices),
                    }
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        points = np.sort(_to_uint64(shard["fingerprint"]))
        union_find = UnionFind(len(points))
        for left, right in find_pairs_within_radius(
            points, HALF_MASKS[shard["shard"][0].as_py() % len(HALF_MASKS)], radius
        ):
            union_find.link(left, right)
        roots = points[union_find.roots(np.arange(len(points)))]
        is_non_root = roots != points
        return pa.table(
            {
                "a": points[is_non_root].view(np.int64),
                "b": roots[is_non_root].view(np.int64),
            }
        )

    sharded_df = non_null_df.distinct().mapInArrow(
        route_to_shards, "shard long, fingerprint long"
    )
    return sharded_df.groupBy("shard").applyInArrow(search_shard, "a long, b long")


def _cluster_documents(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, radius: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text_column).alias("text_hash"),
            simhash(text_column, shingle_words).alias("fingerprint"),
        )
    )
    return assign_components(
        fingerprints, "fingerprint", "id", find_hamming_links(fingerprints, radius)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size``. Other columns are not read.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts count as duplicates of each other. Duplicate input
    rows are preserved. A row with a null id is assigned to its component but never supplies the ``component_id``.
    """
    components_df = _cluster_documents(
        docs, id_column, text_column, shingle_words, radius
    )
    return components_df.select(
        F.col("id").alias(id_column), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Exactly one row per group is kept, even with duplicate rows or null ids. Ties on id are broken by text hash.
    """
    clustered = _cluster_documents(
        docs, id_column, text_column, shingle_words, radius
    ).filter("component_size > 1")
    has_min_id = F.bool_or(F.expr("id <=> component_id")).alias("leads")
    duplicate_keys = clustered.groupBy("id", "text_hash").agg(
        F.first("component").alias("component"), has_min_id
    )
    duplicate_keys = broadcast_if_small(
        materialize(duplicate_keys), _MAX_BROADCAST_ROWS
    )
    rows_df = docs.select(F.struct("*").alias("row"))
    row = F.col("row")
    join_condition = row[id_column].eqNullSafe(F.col("id")) & (
        F.xxhash64(row[text_column]) == F.col("text_hash")
    )
    candidates_df = rows_df.join(duplicate_keys.filter("leads"), join_condition)
    canonical_df = candidates_df.groupBy("component").agg(
        F.min_by("row", "text_hash").alias("row")
    )
    return (
        rows_df.join(duplicate_keys, join_condition, "left_anti")
        .select("row.*")
        .union(canonical_df.select("row.*"))
    )
