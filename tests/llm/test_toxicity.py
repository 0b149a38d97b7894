"""Tests for the subword toxicity classifier. The toxic examples are synthetic."""

import os
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.texts import make_random_text
from tests.support import assert_rows, bag, get_physical_plan
from zonewright.llm.jobs import read_table, score_document_toxicity
from zonewright.llm.subwords import build_ngram_bags
from zonewright.llm.toxicity import ToxicityOptions, drop_toxic, fit_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "nincompoop", "dunderhead"]


def make_toxic_text(seed, insults):
    return f"{make_random_text(seed, 40)} {' '.join(insults)} {make_random_text(-seed, 40)}"


@pytest.fixture(scope="module")
def training(corpus, frame):
    texts = [
        make_toxic_text(
            seed, [INSULTS[seed % 3]] * (seed % 4 == 0) * (1 + seed % 8 // 4)
        )
        for seed in range(1, 300)
    ]
    return corpus(None, *texts), frame(
        LABEL_SCHEMA, *[(n, int(n % 4 == 0)) for n in range(300)], (None, 1), (1, None)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_ngram_bags_count_character_ngrams_within_words():
    texts = ["Ünï ünï, a", "", "aaaaaaaa b-c"]
    text_indices, _, counts = build_ngram_bags([text.encode() for text in texts])
    for text_index, text in enumerate(texts):
        words = [
            f" {word} "
            for word in text.lower().replace(",", " ").replace("-", " ").split()
        ]
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in range(3, 7)
            for i in range(len(word) - n + 1)
        )
        assert sorted(counts[text_indices == text_index]) == sorted(ngrams.values())


def test_scores_match_softmax_of_mean_embedding(model):
    text = make_toxic_text(1000, ["blockhe"]).encode()
    _, buckets, counts = build_ngram_bags([text])
    row_by_bucket = {bucket: row for row, bucket in enumerate(model.buckets, 1)}
    mean_embedding = np.average(
        model.embeddings[[row_by_bucket.get(bucket, 0) for bucket in buckets]],
        axis=0,
        weights=counts,
    )
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    assert model.probabilities([text])[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspelt = [
        make_toxic_text(1000, [word] * 2).encode()
        for word in ("BLOCKHEEAD", "nincompooop", "dunderhed", "bl0ckhead")
    ]
    assert model.probabilities(misspelt).min() > 0.5
    assert (
        model.probabilities(
            [make_random_text(seed, seed % 90).encode() for seed in range(1000, 1200)]
        ).max()
        < 0.3
    )


def test_flags_rare_insults_in_large_vocabulary(corpus, frame):
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(105)]
    common, rare = words[:100], words[100:]
    insults_per_doc = (
        [common[n % 10 :: 10] for n in range(100)]
        + [[word] * 2 for word in rare * 6]
        + [[]] * 400
    )
    docs = corpus(
        *[
            make_toxic_text(seed, insults)
            for seed, insults in enumerate(insults_per_doc)
        ]
    )
    model = fit_toxicity_model(
        docs,
        frame(
            LABEL_SCHEMA,
            *[(n, int(bool(insults))) for n, insults in enumerate(insults_per_doc)],
        ),
    )
    assert (
        model.probabilities(
            [make_toxic_text(1000, [word] * 2).encode() for word in rare]
        ).min()
        > 0.5
    )
    assert (
        model.probabilities(
            [make_toxic_text(seed, []).encode() for seed in range(1000, 1100)]
        ).max()
        < 0.3
    )


def test_scoring_does_not_truncate_long_text(model):
    assert (
        model.probabilities(
            [(make_random_text(7, 50_000) + " blockhead" * 1500).encode()]
        )[0]
        > 0.5
    )


def test_training_is_independent_of_partitioning(training, model):
    retrained = fit_toxicity_model(*[df.repartition(5) for df in training])
    assert retrained.embeddings == pytest.approx(model.embeddings)


@pytest.mark.parametrize("most", [50, 1000])
def test_uninformative_text_scores_class_prior_at_any_sample_size(corpus, frame, most):
    docs = corpus(*["same words" + "." * n for n in range(500)])
    labels = frame(LABEL_SCHEMA, *[(n, int(n % 10 == 0)) for n in range(500)])
    model = fit_toxicity_model(docs, labels, ToxicityOptions(max_rows_per_class=most))
    assert model.probabilities([b"same words"])[0] == pytest.approx(0.1, abs=0.01)


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = score_document_toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored.filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.95
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_drop_toxic_handles_edge_cases_without_shuffle(
    odd_docs, malformed_docs, corpus, model
):
    non_toxic = drop_toxic(odd_docs, model)
    assert bag(non_toxic) == bag(odd_docs) and "Exchange" not in get_physical_plan(
        non_toxic
    )
    assert_rows(corpus(None, "", "?!").select(model.score("text")), *[(0.0,)] * 3)
    assert (
        drop_toxic(corpus("blockhead"), model).isEmpty()
        and drop_toxic(corpus(), model).isEmpty()
    )
    assert drop_toxic(malformed_docs, model).count() == 1


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_model_trained_with_missing_class_flags_nothing(corpus, frame, labels):
    docs = corpus("kind words", "blockhead")
    assert (
        drop_toxic(docs, fit_toxicity_model(docs, frame(LABEL_SCHEMA, *labels))).count()
        == 2
    )
