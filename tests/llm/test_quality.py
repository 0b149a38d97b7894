"""Tests for text statistics and positive-unlabelled (PU) learning."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import make_random_text
from tests.support import assert_rows
from zonewright.llm.jobs import read_table, score_document_quality
from zonewright.llm.quality import fit_quality_model, minimise_risk, score_quality
from zonewright.llm.text_statistics import STATISTICS, compute_statistics


def make_mixture_samples(num_rows, prior):
    """Generate feature rows with positives first, followed by negatives shifted in the first two features."""
    features = np.random.default_rng(0).normal(0, 0.1, (num_rows, len(STATISTICS)))
    features[round(prior * num_rows) :, :2] += 0.5
    features[:, STATISTICS.index("is_blank")] = 0
    return features


def test_computes_statistics_for_short_text():
    actual = dict(zip(STATISTICS, compute_statistics([b"Go go go go\n| 12345."])[0]))
    byte_counts = {
        "capitals": 1,
        "digits": 5,
        "line_breaks": 1,
        "sentence_marks": 1,
        "symbols": 1,
    }
    word_counts = {
        "repeated_1_grams": 2,
        "repeated_2_grams": 1,
        "single_characters": 1,
        "short_words": 4,
    }
    ratios = {name: n / 20 for name, n in byte_counts.items()} | {
        name: n / 6 for name, n in word_counts.items()
    }
    assert actual == pytest.approx(dict.fromkeys(STATISTICS, 0) | ratios)


@pytest.mark.parametrize(("words", "copies"), [(128, 2), (300, 10), (400_000, 2)])
def test_detects_repeated_passages_regardless_of_length(words, copies):
    passage = make_random_text(1, words).encode()
    baseline, repeated = compute_statistics([passage, b" ".join([passage] * copies)])[
        :, STATISTICS.index("repeated_passages")
    ]
    assert baseline == 0 and repeated == pytest.approx(1 - 1 / copies, abs=4 / words)


def test_texts_with_long_repeated_passages_score_low(corpus):
    docs = corpus(
        *[
            " ".join([make_random_text(seed, 256)] * (1 if seed < 1600 else 5))
            for seed in range(2000)
        ]
    )
    scores = dict(score_quality(docs, docs.filter("doc_id < 800")).collect())
    assert (
        np.mean([(score >= 0.5) == (doc_id < 1600) for doc_id, score in scores.items()])
        > 0.97
    )
    assert max(scores[doc_id] for doc_id in range(1600, 2000)) < 0.3


def test_statistics_are_independent_of_batching():
    texts = [make_random_text(seed, 50 * seed).encode() for seed in range(8)]
    assert compute_statistics(texts) == pytest.approx(
        np.concatenate([compute_statistics([text]) for text in texts])
    )


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_learns_prior_and_decision_boundary_without_negative_labels(spark, prior):
    features = make_mixture_samples(6000, prior)
    row_ids = np.arange(6000)
    is_positive = row_ids < prior * 6000
    columns = {
        "id": row_ids,
        "statistics": features.tolist(),
        "trusted": is_positive & (row_ids % 3 == 0),
    }
    model = fit_quality_model(spark.createDataFrame(pa.table(columns)), max_rows=3000)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((features @ model.weights + model.bias > 0) == is_positive) > 0.97


def test_negative_class_risk_stays_non_negative():
    unlabelled = make_mixture_samples(400, 0.9)
    model = minimise_risk(unlabelled[:6], unlabelled, 0.9, penalty=0)
    losses = np.logaddexp(0, unlabelled @ model.weights + model.bias)
    assert losses.mean() - 0.9 * losses[:6].mean() > -0.02


def test_classifies_held_out_documents_accurately(spark, small_data):
    scored_df = score_document_quality(spark, small_data).join(
        read_table(spark, small_data, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_scores_edge_case_rows(odd_docs, malformed_docs):
    rows = score_quality(odd_docs, odd_docs.filter("doc_id IN (4, 5, 8)")).collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (0, 1, 2)} == {0}
    assert len({row.score for row in rows if row.doc_id == 5}) == 1
    assert_rows(score_quality(malformed_docs, malformed_docs.limit(0)), (0, 0.5))
    assert score_quality(odd_docs.limit(0), odd_docs).isEmpty()
