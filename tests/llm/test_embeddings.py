"""Tests for near-duplicate vector detection against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import reference_connected_components
from tests.support import assert_rows
from zonewright.llm import embeddings
from zonewright.llm.embeddings import PivotOptions, find_near_duplicate_vectors
from zonewright.llm.jobs import group_similar_embeddings
from zonewright.llm.pivots import (
    quantise_vectors,
    relax_threshold,
    count_shared_pivots,
    normalise_rows,
)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return a random vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_pairs(spark, vectors, options=PivotOptions()):
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    actual = (
        find_near_duplicate_vectors(vectors_df, options=options)
        .toArrow()
        .sort_by("vec_id")
        .to_pydict()
    )
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return actual, adjacency


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(4000, 64)))
    vectors = np.concatenate(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.9501, rng),
            make_vectors_at_cosine(base[-1000:], 0.9499, rng),
        ]
    )
    actual, adjacency = get_actual_and_expected_pairs(
        spark, vectors * rng.uniform(0.1, 10, (len(vectors), 1))
    )
    assert (actual["n_links"] <= adjacency.sum(axis=1)).all()
    assert sum(actual["n_links"]) >= 0.97 * adjacency.sum()


def test_dense_clusters_and_duplicates_are_counted_exactly_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    base = normalise_rows(rng.normal(size=(600, 32)))
    core = make_vectors_at_cosine(base[[0] * 400], 0.998, rng)
    border = make_vectors_at_cosine(base[[0] * 40], 0.985, rng)
    vectors = rng.permutation(
        np.concatenate([base, core, border, border[:9], base[[1] * 300]])
    )
    actual, adjacency = get_actual_and_expected_pairs(
        spark, vectors, PivotOptions(block_rows=25)
    )
    assert actual["n_links"] == adjacency.sum(axis=1).tolist()
    assert actual["component_id"] == reference_connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )


def test_tile_rows_scale_linearly_with_dense_cluster_size(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tile_row_counts = []
    original_tiles = embeddings._tiles

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args).limit(0)

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    base = normalise_rows(rng.normal(size=(100, 32)))
    for size in (500, 2000):
        vectors = np.concatenate(
            [base, make_vectors_at_cosine(base[[0] * size], 0.999, rng)]
        )
        get_actual_and_expected_pairs(spark, vectors, PivotOptions(block_rows=100))
    assert tile_row_counts[1] < 6 * tile_row_counts[0]


@pytest.mark.parametrize("dimensions", [2, 3, 64, 1024])
@pytest.mark.parametrize("spike", [0, 300])
def test_quantisation_never_prunes_pairs_at_threshold(dimensions, spike):
    rng = np.random.default_rng(dimensions)
    base = normalise_rows(
        rng.normal(size=(300, dimensions)) + spike * np.eye(1, dimensions)
    )
    for pair in np.stack(
        [base, 1e200 * make_vectors_at_cosine(base, 0.95, rng)], axis=1
    ):
        codes = np.array(
            [
                np.frombuffer(code, np.int8)
                for code in quantise_vectors(pa.array(list(pair))).to_pylist()
            ]
        )
        assert np.dot(*normalise_rows(codes)) >= relax_threshold(0.95, codes) > 0.8


def test_full_vectors_are_shuffled_only_for_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_tile_links = embeddings._tile_links

    def spy_tile_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(embeddings, "_tile_links", spy_tile_links)
    base = normalise_rows(rng.normal(size=(1000, 64)))
    actual, adjacency = get_actual_and_expected_pairs(
        spark, np.concatenate([base, make_vectors_at_cosine(base[:20], 0.99, rng)])
    )
    assert actual["n_links"] == adjacency.sum(axis=1).tolist()
    # A pair located at a pivot is linked without a comparison, so its full vectors need not be shuffled either.
    assert 0 < tile_row_counts[0] <= 40


def test_transitive_links_form_one_component(spark):
    angles = np.radians(np.arange(0, 180, 12))
    actual, _ = get_actual_and_expected_pairs(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    )
    assert actual["n_links"] == [1, *[2] * 13, 1] and set(actual["component_id"]) == {0}


def test_zero_and_invalid_vectors_have_no_links(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [2.0, 2.0])]
    vectors_df = frame(
        "vec_id long, embedding array<double>, key string",
        *[(*row, "mine") for row in rows],
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df),
        *[(vec_id, 0, vec_id, 1) for vec_id in [*range(12), 22]],
        *[(vec_id, 2, 20, 3) for vec_id in (20, 21, None)],
        *[(23, 1, 23, 2)] * 2,
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("below", "expected"), [(None, [[2, 1], [0, 0]]), (5, [[1, 0], [0, 0]])]
)
def test_counts_shared_pivots(below, expected):
    assert (
        count_shared_pivots(
            np.array([[1, 5, 9], [2, 3, 4]]), np.array([[5, 1, 7], [9, 8, 7]]), below
        ).tolist()
        == expected
    )


def test_job_keeps_smallest_id_per_group(spark, frame, tmp_path):
    vectors_df = frame(
        "vec_id long, embedding array<float>",
        (4, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (3, [0.0, 1.0]),
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows(
        group_similar_embeddings(spark, str(tmp_path)),
        (4, 1, 2, False),
        (2, 1, 2, True),
        (3, 0, 3, True),
    )
