"""Tests for hierarchies, clustering and name similarity, checked against pure Python reference implementations."""

import random
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from zonewright.operators import clusters
from zonewright.operators.clusters import (
    assign_entities,
    diff_entities,
    link_by_shared_value,
)
from zonewright.operators.hierarchies import find_ancestors, find_terminal_nodes
from zonewright.operators.similarity import find_similar_names

# A chain of depth 40, a path into a cycle, a self-loop, a dangling parent, a high-degree node and an isolated node.
PARENTS = {
    **{node: node - 1 for node in range(1, 41)},
    0: None,
    **{50: 51, 51: 52, 52: 53, 53: 54, 54: 52},
    **{60: 60, 61: 60},
    **{70: 999, 71: 70},
    **dict.fromkeys(range(100, 130), 3),
    200: None,
}


def walk_ancestors(node):
    """Return the node and its distinct ancestors in order, and whether the path terminates without a cycle."""
    visited = []
    while node in PARENTS and node not in visited:
        visited.append(node)
        node = PARENTS[node]
    return visited, node not in PARENTS


@pytest.fixture
def nodes(frame):
    return frame("id int, parent int", *PARENTS.items())


def test_finds_each_ancestor_once_at_shortest_distance(nodes):
    expected = []
    for node in PARENTS:
        path, terminates = walk_ancestors(node)
        expected += [
            (node, ancestor, distance, terminates and ancestor == path[-1])
            for distance, ancestor in enumerate(path)
        ]
    assert_rows(find_ancestors(nodes, "id", "parent"), *expected)


def test_find_terminal_nodes_handles_roots_dangling_parents_and_cycles(nodes):
    expected = []
    for node in PARENTS:
        path, terminates = walk_ancestors(node)
        terminal = (
            (path[-1], len(path) - 1, PARENTS[path[-1]] is not None)
            if terminates
            else (None, None, False)
        )
        expected.append((node, *terminal))
    assert_rows(find_terminal_nodes(nodes, "id", "parent"), *expected)


def test_assign_entities_finds_connected_components(frame):
    rng = random.Random(6)
    labels = rng.sample(range(900), 900)
    edges = list(zip(labels[:200], labels[1:201]))
    edges += [(labels[300], label) for label in labels[300:500]]
    edges += [tuple(rng.choices(labels[500:], k=2)) for _ in range(200)] * 2
    components = {label: {label} for label in labels}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    resolved_df = assign_entities(
        frame("label int", *zip(labels)), "label", frame("a int, b int", *edges)
    )
    assert_rows(
        resolved_df,
        *[
            (label, min(component), len(component))
            for label, component in components.items()
        ],
    )


def test_star_graphs_converge_in_one_pass(spark):
    labels_df = spark.range(5_000).toDF("label")
    with mock.patch.object(
        clusters, "_leaders", wraps=clusters._leaders
    ) as leaders_spy:
        resolved_df = assign_entities(
            labels_df, "label", labels_df.selectExpr("label AS a", "label % 5 AS b")
        )
    assert_rows(
        resolved_df.select("entity_id", "entity_size").distinct(),
        *[(hub, 1_000) for hub in range(5)],
    )
    assert leaders_spy.call_count == 1


def test_records_sharing_a_value_link_to_one_representative(frame):
    rows = [
        (1, "same", None),
        (2, "same", None),
        (3, "same", "x"),
        (4, None, "same"),
        (5, None, None),
    ]
    records_df = frame("label int, email string, phone string", *rows)
    assert_rows(
        link_by_shared_value(records_df, "label", [F.col("email"), F.col("phone")]),
        (2, 1),
        (3, 1),
    )


def test_diff_entities_classifies_all_change_types(frame):
    old = dict(a="a", b="b", c="b", d="d", e="d", f="f")
    new = dict(a="a", b="b", c="c", d="d", e="e", f="e", g="a")
    snapshot_dfs = [
        frame("label string, entity_id string", *snapshot.items())
        for snapshot in (old, new)
    ]
    assert_rows(
        diff_entities(*snapshot_dfs, "label").drop("record_count"),
        ("a", "a", "kept"),
        (None, "a", "added"),
        ("b", "b", "split"),
        ("b", "c", "split"),
        ("d", "d", "split"),
        ("d", "e", "regrouped"),
        ("f", "e", "merged"),
    )


@pytest.mark.parametrize(
    ("threshold", "tile_names"), [(0.3, 1000), (0.7, 1000), (0.7, 3), (1.0, 1000)]
)
def test_finds_all_similar_names_regardless_of_tile_size(frame, threshold, tile_names):
    # The names and their typos are synthetic.
    rng = random.Random(7)
    lengths = [2, 3, 4, 5, 6, 8, 12, 20, 40, 90, 110, 160] * 5
    right_names = {
        "".join(rng.choices("abcdeé𝒜 " if length > 8 else "ab", k=length))
        for length in lengths
    }
    left_names = right_names | {
        name[:pos] + "z" + name[pos + 1 :]
        for name in sorted(right_names)
        for pos in (0, len(name) // 2)
    }
    left_names |= {name[: len(name) * 4 // 5] for name in right_names}

    def jaccard_similarity(*names):
        left_trigrams, right_trigrams = [
            {name[i : i + 3] for i in range(len(name) - 2)} for name in names
        ]
        return Fraction(
            len(left_trigrams & right_trigrams),
            len(left_trigrams | right_trigrams) or 1,
        )

    pairs = [
        (left, right, jaccard_similarity(left, right))
        for left in left_names
        for right in right_names
    ]
    input_dfs = [
        frame("name string", (None,), *zip(names))
        for names in (left_names, right_names)
    ]
    matches_df = find_similar_names(*input_dfs, threshold, tile_names)
    assert_rows(
        matches_df,
        *[
            (*names, float(score))
            for *names, score in pairs
            if score >= Fraction(str(threshold))
        ],
    )
