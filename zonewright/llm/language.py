"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own distribution over the same subword pieces. A text's likelihood under a language is summed
over all segmentations with the forward algorithm, so no particular tokenization biases the result towards a language.
The probabilities are fitted by expectation maximisation (Kudo, "Subword Regularization", 2018).

Text is lowercased, and each run of ASCII digits, punctuation and whitespace is collapsed to one space. Pieces never
cross word boundaries, so the likelihood factorises over words and is computed once per distinct word in a batch.
Words longer than 48 bytes are split into several words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.lattice import MAX_WORD_BYTES, UnigramModels, Vocabulary
from zonewright.llm.optimiser import softmax
from zonewright.llm.sampling import is_sampled
from zonewright.llm.words import (
    ASCII_NON_LETTERS,
    Words,
    fold_case,
    sum_over_chunks,
    batch_texts,
)
from zonewright.sources.scratch import materialized

UNDETERMINED = "und"

# Total pseudocount added to each language, spread by the pooled distribution, so no piece has zero probability.
_SMOOTHING_PSEUDOCOUNT = 100.0


def _pretokenize(
    texts: Sequence[bytes],
) -> tuple[Words, pa.LargeBinaryArray, np.ndarray]:
    """Return the words of the texts, the distinct words prefixed with a space, and each word's index into those."""
    words = Words.of(list(map(fold_case, texts)), ASCII_NON_LETTERS, MAX_WORD_BYTES)
    distinct_words, word_ids = words.distinct()
    return words, pc.binary_replace_slice(distinct_words, 0, 0, " "), word_ids


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a class prior and a column of piece probabilities for each language."""

    languages: Sequence[str]
    priors: np.ndarray
    vocabulary: Vocabulary
    probabilities: np.ndarray

    def posteriors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the posterior probabilities, with shape (texts, languages)."""
        return softmax(
            sum_over_chunks(texts, self._log_likelihoods) + np.log(self.priors)
        )

    def _log_likelihoods(self, texts: Sequence[bytes]) -> np.ndarray:
        words, distinct_words, word_ids = _pretokenize(texts)
        word_log_likelihoods = UnigramModels(
            self.vocabulary, self.probabilities
        ).log_likelihoods(distinct_words)
        return np.column_stack(
            [words.totals(column[word_ids]) for column in word_log_likelihoods.T]
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``language`` and its probability ``score``.

        Ties go to the first language by name. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
            )

        @F.arrow_udf("language string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            labels = pa.array([UNDETERMINED, *self.languages])
            predictions = []
            for batch in batch_texts(texts):
                has_letter = np.array(
                    [
                        any(map(str.isalpha, doc.decode(errors="replace")))
                        for doc in batch
                    ],
                    bool,
                )
                posteriors = self.posteriors(batch)
                fields = (
                    labels.take((posteriors.argmax(axis=1) + 1) * has_letter),
                    posteriors.max(axis=1) * has_letter,
                )
                predictions.append(
                    pa.StructArray.from_arrays(fields, ["language", "score"])
                )
            return pa.concat_arrays(predictions)

        return predict_language(text)


def _count_words(sample_df: DataFrame, num_languages: int) -> DataFrame:
    """Count occurrences by ``word`` and ``language``, where ``language`` is an integer id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for texts in batch_texts(batch["text"]):
                words, distinct_words, word_ids = _pretokenize(texts)
                keys, counts = np.unique(
                    word_ids * num_languages + language_ids[words.owners],
                    return_counts=True,
                )
                word_values = distinct_words.take(keys // num_languages).cast(
                    pa.binary()
                )
                yield pa.record_batch(
                    {"word": word_values, "language": keys % num_languages, "n": counts}
                )
                language_ids = language_ids[len(texts) :]

    partial_counts_df = sample_df.mapInArrow(
        count_partition, "word binary, language long, n long"
    )
    return partial_counts_df.groupBy("word", "language").agg(F.sum("n").alias("n"))


def _run_em_step(
    counts_df: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. Executors compute expected piece counts, and only their sums reach the driver."""
    models = UnigramModels(vocabulary, probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros_like(probabilities)
        for batch in batches:
            word_counts = (
                np.eye(partial_counts.shape[1])[batch["language"].to_numpy()]
                * batch["n"].to_numpy()[:, None]
            )
            partial_counts += models.expected_counts(
                batch["word"].cast(pa.large_binary()), word_counts
            )
        nonzero_cells = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "used": partial_counts.ravel()[nonzero_cells]}
        )

    sums = (
        counts_df.mapInArrow(run_e_step, "cell long, used double")
        .groupBy("cell")
        .sum("used")
        .toArrow()
    )
    expected_counts = np.zeros_like(probabilities)
    expected_counts.flat[sums["cell"].to_numpy()] = sums["sum(used)"].to_numpy()
    pooled_counts = expected_counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_PSEUDOCOUNT / len(expected_counts)
    expected_counts += _SMOOTHING_PSEUDOCOUNT * pooled_counts / pooled_counts.sum()
    return expected_counts / expected_counts.sum(axis=0)


def fit_language_model(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    rows_per_language: int = 2000,
    iterations: int = 3,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model covering every labelled language, sampling about ``rows_per_language`` full texts of each.

    Rows with a null text, a null label or the label ``und`` are dropped, and the sample is deduplicated.
    Priors are computed from all remaining rows. The model's size is the vocabulary size times the language count.
    """
    labelled_df = docs_df.select(
        F.col(language_column).cast("string").alias("label"),
        F.col(text_column).alias("text"),
    )
    labelled_df = labelled_df.dropna().filter(F.col("label") != UNDETERMINED)
    label_stats = sorted(
        labelled_df.groupBy("label")
        .agg(F.count("*"), F.count_distinct(F.xxhash64("text")))
        .collect()
    )
    label_counts = {label: row_count for label, row_count, _ in label_stats}
    priors = np.array(list(label_counts.values())) / max(1, sum(label_counts.values()))
    probabilities = np.full(
        (len(vocabulary.lengths), len(label_counts)), 1 / len(vocabulary.lengths)
    )
    if label_counts:
        indexed_df = labelled_df.select(
            (F.array_position(F.lit(list(label_counts)), F.col("label")) - 1).alias(
                "language"
            ),
            "text",
        )
        fraction = F.lit(
            [rows_per_language / num_texts for _, _, num_texts in label_stats]
        )[F.col("language").cast("int")]
        with materialized(
            _count_words(
                indexed_df.filter(is_sampled("text", fraction)).distinct(),
                len(label_counts),
            )
        ) as counts_df:
            for _ in range(iterations):
                probabilities = _run_em_step(counts_df, vocabulary, probabilities)
    return LanguageModel(list(label_counts), priors, vocabulary, probabilities)


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Columns are unchanged. Null texts and texts without
    letters are dropped.
    """
    prediction = model.identify(text_column)
    allowed_languages = model.languages if languages is None else languages
    return docs_df.filter(
        prediction["language"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )
