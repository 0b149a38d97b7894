"""Tests for segmentation lattices and language identification."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows, bag, get_physical_plan
from zonewright.llm.jobs import identify_document_languages, read_table
from zonewright.llm.language import fit_language_model, filter_by_language
from zonewright.llm.lattice import MAX_WORD_BYTES, UnigramModels, Vocabulary

VOCABULARY = Vocabulary([b"ab", b"aba", b"ba", b" a", b"bab\xff", "я".encode()])
WORDS = [b"a", b" abab", b"abababa", b"bab\xffb", "яя".encode(), b"\x00?"]
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        ("abab aba baba", "ab"),
        ("я яя яяя", "ya"),
        ("zzz", None),
        (None, "none"),
        ("qqq", "und"),
    ]
    return fit_language_model(frame(LABELLED_SCHEMA, *rows), VOCABULARY)


def test_forward_algorithm_matches_brute_force(probabilities):
    expected = [
        sum(probabilities[path].prod(axis=0) for path in enumerate_segmentations(word))
        for word in WORDS
    ]
    actual = UnigramModels(VOCABULARY, probabilities).log_likelihoods(
        pa.array(WORDS, pa.large_binary())
    )
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_match_brute_force(probabilities):
    counts = np.arange(12.0).reshape(6, 2)
    expected = np.zeros_like(probabilities)
    for word, count in zip(WORDS, counts):
        weighted_paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(word)
        ]
        for path, weight in weighted_paths:
            np.add.at(
                expected,
                path,
                count * weight / sum(path_weight for _, path_weight in weighted_paths),
            )
    actual = UnigramModels(VOCABULARY, probabilities).expected_counts(
        pa.array(WORDS, pa.large_binary()), counts
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("probability", [0.0, 1.0])
def test_log_likelihood_is_finite_for_max_length_word(probability):
    models = UnigramModels(
        VOCABULARY, np.full((len(VOCABULARY.pieces), 1), probability)
    )
    assert math.isfinite(
        models.log_likelihoods(
            pa.array([b" " + b"q" * MAX_WORD_BYTES], pa.large_binary())
        )[0, 0]
    )


def test_predicts_language_of_held_out_documents(spark, small_data):
    predictions_df = identify_document_languages(spark, small_data)
    rows = (
        predictions_df.join(read_table(spark, small_data, "documents"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.98 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(corpus, model):
    docs = corpus(
        "ABA!", "ЯЯ", "abab " * 3000 + "яя " * 30_000, None, "", "12 ... 🙂 ½"
    )
    predictions_df = docs.select(
        "doc_id", model.identify("text").alias("found")
    ).selectExpr("doc_id", "found.*")
    assert model.languages == ["ab", "ya"]
    assert_rows(
        predictions_df.filter("score > 0.5").drop("score"),
        (0, "ab"),
        (1, "ya"),
        (2, "ya"),
    )
    assert_rows(
        predictions_df.filter("doc_id > 2"),
        *[(doc_id, "und", 0.0) for doc_id in (3, 4, 5)],
    )


def test_duplicates_increase_prior_without_changing_training_sample(frame):
    rows = [("ab" * n, "ab") for n in range(1, 11)] + [("яя", "ya")]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            frame(LABELLED_SCHEMA, *rows, *[rows[0]] * copies),
            VOCABULARY,
            rows_per_language=10,
        )
        for copies in (0, 989)
    )
    assert model_with_duplicates.probabilities == pytest.approx(
        baseline_model.probabilities
    )
    assert model_with_duplicates.priors == pytest.approx([0.999, 0.001])


def test_ties_resolve_to_first_language(frame):
    docs = frame(LABELLED_SCHEMA, ("abab", "second"), ("abab", "first"))
    assert docs.select(fit_language_model(docs, VOCABULARY).identify("text")).first()[
        0
    ] == ("first", 0.5)


def test_filter_preserves_columns_and_scores_each_row_once(
    odd_docs, malformed_docs, corpus, model
):
    filtered_df = filter_by_language(odd_docs, model)
    assert bag(filtered_df) == bag(odd_docs.filter("text RLIKE '[a-zA-Z]'"))
    assert get_physical_plan(filtered_df).count("likeliest_language(") == 1
    assert_rows(filter_by_language(corpus("aba", "яя"), model, ["ya"]), (1, "яя"))
    assert (
        filter_by_language(corpus(), model).isEmpty()
        and filter_by_language(malformed_docs, model).count() == 1
    )


def test_model_without_labels_predicts_undetermined(frame, corpus):
    model = fit_language_model(frame(LABELLED_SCHEMA), VOCABULARY)
    assert corpus("aba").select(model.identify("text")).first()[0] == ("und", 0.0)
