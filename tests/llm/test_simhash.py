"""Tests for SimHash fingerprints, vantage-point trees and near-duplicate grouping."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_random_text,
)
from tests.support import assert_rows, bag
from zonewright.llm import simhash as module
from zonewright.llm.groups import UnionFind
from zonewright.llm.jobs import group_similar_documents, read_table
from zonewright.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
    simhash,
)
from zonewright.llm.vantage_tree import (
    HALF_MASKS,
    VantageTree,
    find_pairs_within_radius,
    iter_leaves,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(points, radius):
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


def make_clustered_points():
    """Generate random 64-bit points, chains of points a few bits apart, and one dense cluster."""
    rng = np.random.default_rng(1)
    points = [int(point) for point in rng.integers(0, 1 << 64, 2000, np.uint64)]
    for i in range(1500):
        points.append(
            points[-1 - i % 3]
            ^ sum(1 << int(bit) for bit in rng.choice(64, i % 6, False))
        )
    cluster = [points[0] ^ int(flips) << 26 for flips in rng.integers(0, 1 << 15, 1500)]
    return np.unique(np.array(points + cluster, np.uint64))


def test_simhash_matches_reference_implementation(corpus, malformed_docs):
    fingerprints = [
        row[0] % 2**64
        for row in corpus(*EDGE_CASE_TEXTS).select(simhash("text")).collect()
    ]
    assert fingerprints == [reference_simhash(text) for text in EDGE_CASE_TEXTS]
    assert fingerprints[:3] == [0, 0, 0]
    assert malformed_docs.select(simhash("text")).first()[0] != 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_radius_search_matches_brute_force(radius):
    points = make_clustered_points()
    pairs = {
        pair
        for mask in HALF_MASKS
        for left, right in find_pairs_within_radius(points, mask, radius)
        for pair in zip(left, right)
    }
    assert pairs == brute_force_close_pairs(points, radius)


def test_vantage_tree_prunes_most_comparisons():
    points = np.random.default_rng(2).integers(0, 1 << 64, 100_000, np.uint64)
    leaf_sizes = [len(rows) for rows in iter_leaves(points, HALF_MASKS[0], 3)]
    assert (
        max(leaf_sizes) <= 256
        and sum(size**2 for size in leaf_sizes) < 0.01 * len(points) ** 2
    )


def test_vantage_tree_splits_cluster_with_identical_low_bits():
    cluster = np.unique(
        np.random.default_rng(3).integers(0, 1 << 32, 50_000, np.uint64)
        << np.uint64(32)
    )
    shards, rows = VantageTree.fit(cluster, HALF_MASKS[0], 3, 5000).route(cluster)
    assert (
        np.bincount(shards).max() <= 5000
        and np.bincount(rows, minlength=len(cluster)).all()
    )


def test_sharded_search_preserves_connected_components_with_fewer_links(frame):
    points = make_clustered_points()
    fingerprints = points.view(np.int64).tolist()
    links = find_hamming_links(
        frame("fingerprint long", *[(value,) for value in fingerprints]), shard_rows=300
    ).collect()
    indices = {value: i for i, value in enumerate(fingerprints)}
    pairs = brute_force_close_pairs(points, 3)
    assert reference_connected_components(
        len(indices), [(indices[a], indices[b]) for a, b in links]
    ) == reference_connected_components(len(indices), pairs)
    assert len(links) < len(pairs)


def test_union_find_resolves_long_chains():
    union_find = UnionFind(5000)
    nodes = np.random.default_rng(4).permutation(5000)
    union_find.link(nodes[1:], nodes[:-1])
    assert not union_find.roots(np.arange(5000)).any()


def test_sample_corpus_groups_match_brute_force(spark, small_data):
    docs = read_table(spark, small_data, "documents").orderBy("doc_id").collect()
    points = np.array([reference_simhash(doc.text) for doc in docs], np.uint64)
    roots = reference_connected_components(
        len(docs), brute_force_close_pairs(points, 3)
    )
    expected = [
        (doc.doc_id, f"{point:016x}", docs[root].doc_id)
        for doc, point, root in zip(docs, points, roots)
    ]
    assert_rows(
        group_similar_documents(spark, small_data).drop("component_size"), *expected
    )


def test_assigns_groups_to_edge_case_rows(odd_docs):
    assert_rows(
        find_near_duplicate_groups(odd_docs).select(
            "doc_id", "component_id", "component_size"
        ),
        *[(doc_id, 0, 4) for doc_id in (0, 1, 2, None)],
        *[(doc_id, 5, 3) for doc_id in (5, 5, None)],
        *[(doc_id, doc_id, 1) for doc_id in (3, 4, 6, 7, 8, None)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_unmodified_row_per_group(
    odd_docs, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(module, "_MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns and not bag(deduplicated) - bag(
        odd_docs
    )
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, 8, None]
    )


def test_group_with_only_null_ids_keeps_one_row(frame):
    docs = frame(
        "doc_id long, text string",
        (None, "same"),
        (None, "SAME"),
        (None, "same"),
        (1, "b"),
        (2, "b"),
    )
    assert_rows(
        drop_near_duplicates(docs).selectExpr("doc_id", "lower(text)"),
        (None, "same"),
        (1, "b"),
    )


def test_drops_near_duplicates_and_handles_empty_input(corpus):
    text = make_random_text(5, 3000)
    assert_rows(
        drop_near_duplicates(
            corpus(f"{text} more", text.upper(), make_random_text(6, 3000))
        ).select("doc_id"),
        (0,),
        (2,),
    )
    assert (
        drop_near_duplicates(corpus()).isEmpty()
        and find_near_duplicate_groups(corpus()).isEmpty()
    )
