"""Toxicity classifier: a linear softmax over the mean of a text's character n-gram embeddings.

The embeddings and softmax are trained jointly (Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient
Text Classification", 2017). Out-of-vocabulary words are scored by the n-grams they share with known words.

Abuse is typically a few words in a long text, so millions of trainable embeddings would overfit the training set.
Spark therefore runs feature selection first, correlating each n-gram's frequency with the label. N-grams that predict
toxicity get a dedicated embedding, with a learning rate scaled by their chi-squared score. All others share one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from zonewright.llm.optimiser import Adam, softmax
from zonewright.llm.sampling import bounded_sample
from zonewright.llm.subwords import (
    BAG_BATCH_BYTES,
    BUCKETS,
    build_ngram_bags,
    split_words,
    iter_char_ngrams,
)
from zonewright.llm.words import sum_over_chunks, batch_texts
from zonewright.operators.mapping import union_sources
from zonewright.sources.scratch import materialized

# Minimum chi-squared statistic and toxic-to-clean frequency ratio for a bucket to get a dedicated embedding.
_LEAST_EVIDENCE, _LEAST_RATIO = 8.0, 2.0
# Cap on an n-gram's per-text frequency during feature selection, so that one repetitive text cannot dominate.
_MAX_BUCKET_FREQUENCY = 0.002
# Embeddings are scaled during training so that one n-gram has unit weight in a text with this many n-grams.
_TYPICAL_NGRAM_COUNT = 1000.0


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options. At most ``max_rows_per_class`` labelled texts are read per class, without truncation."""

    max_rows_per_class: int = 10_000
    dimensions: int = 8
    steps: int = 600
    batch_rows: int = 512
    rate: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Row 0 of ``embeddings`` is shared, and row ``i + 1`` belongs to ``buckets[i]``."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        logit_sums, ngram_counts = sum_over_chunks(texts, self._odds_and_grams).T
        return softmax(
            self.bias + np.outer(logit_sums / np.maximum(ngram_counts, 1), [0, 1])
        )[:, 1] * (ngram_counts > 0)

    def _odds_and_grams(self, texts: Sequence[bytes]) -> np.ndarray:
        words = split_words(texts)
        vocab, vocab_indices = words.distinct()
        # The logits are linear in the mean embedding, so each embedding is reduced to its log odds before averaging.
        embedding_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bucket_logits = np.full(BUCKETS, embedding_logits[0], np.float32)
        bucket_logits[self.buckets] = embedding_logits[1:]
        logit_sums, ngram_counts = np.zeros((2, len(vocab)))
        for word_indices, buckets in iter_char_ngrams(vocab):
            logit_sums += np.bincount(word_indices, bucket_logits[buckets], len(vocab))
            ngram_counts += np.bincount(word_indices, minlength=len(vocab))
        return np.column_stack(
            [
                words.totals(logit_sums[vocab_indices]),
                words.totals(ngram_counts[vocab_indices]),
            ]
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the toxicity probability of the full text. Null texts and texts with no words score 0."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.probabilities(batch) for batch in batch_texts(texts)]
                )
            )

        return toxicity(text)


def _sum_bucket_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, sum each bucket's levels over ``all`` and ``toxic`` texts, along with its ``squared`` levels.

    A level is the bucket's frequency in a text, quantised to an integer up to 100. Integer sums are independent of
    order, so the model does not depend on the partitioning.
    """
    for batch in batches:
        labels = batch["label"].to_numpy().astype(np.uint32)
        sums = {
            name: np.zeros(BUCKETS, np.uint32) for name in ("all", "toxic", "squared")
        }
        for texts in batch_texts(batch["text"], BAG_BATCH_BYTES):
            text_indices, buckets, counts = build_ngram_bags(texts)
            frequencies = counts / (
                np.bincount(text_indices, counts)[text_indices] + _TYPICAL_NGRAM_COUNT
            )
            levels = np.ceil(
                np.minimum(frequencies / _MAX_BUCKET_FREQUENCY, 1) * 100
            ).astype(np.uint32)
            for total, values in zip(
                sums.values(), (levels, levels * labels[text_indices], levels**2)
            ):
                np.add.at(total, buckets, values)
            labels = labels[len(texts) :]
        seen = np.flatnonzero(sums["all"])
        yield pa.record_batch(
            {
                "bucket": seen,
                **{name: total[seen].astype(np.int64) for name, total in sums.items()},
            }
        )


def _select_predictive_buckets(
    sample: DataFrame, n_clean: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly more frequent in toxic texts, in ascending order, and their scores.

    The score is the number of texts times the squared correlation between frequency and label, which follows a
    chi-squared distribution if the two are independent.
    """
    n_texts = n_clean + n_toxic
    mean = F.sum("all") / (n_clean + n_toxic)
    covariance = (F.sum("toxic") - n_toxic * mean) / n_texts
    variance = F.sum("squared") / n_texts - mean**2
    chi2 = F.try_divide(
        n_texts * covariance * F.abs(covariance),
        variance * (n_clean * n_toxic / n_texts**2),
    )
    grouped = sample.mapInArrow(
        _sum_bucket_levels, "bucket long, all long, toxic long, squared long"
    ).groupBy("bucket")
    meets_min_ratio = (
        F.sum("toxic") / n_toxic
        >= _LEAST_RATIO * (F.sum("all") - F.sum("toxic")) / n_clean
    )
    scored = grouped.agg(F.when(meets_min_ratio, chi2).alias("evidence"))
    selected = (
        scored.filter(F.col("evidence") >= min(_LEAST_EVIDENCE, n_texts / 4))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["evidence"].to_numpy()


def _build_training_bags(sample: DataFrame, selected_buckets: np.ndarray) -> pa.Table:
    """Collect each text's ``label``, dedicated embedding ids (``vectors``) and their frequencies (``shares``)."""

    @F.arrow_udf("vectors array<int>, shares array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        embedding_ids = np.zeros(BUCKETS, np.int32)
        bags = []
        embedding_ids[selected_buckets] = np.arange(1, len(selected_buckets) + 1)
        for batch in batch_texts(texts, BAG_BATCH_BYTES):
            text_indices, buckets, counts = build_ngram_bags(batch)
            selected = np.flatnonzero(embedding_ids[buckets])
            freqs = (
                counts[selected]
                / np.bincount(text_indices, counts)[text_indices[selected]]
            ).astype(np.float32)
            offsets = np.searchsorted(
                text_indices[selected], np.arange(len(batch) + 1)
            ).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (embedding_ids[buckets[selected]], freqs)
            ]
            bags.append(pa.StructArray.from_arrays(lists, ["vectors", "shares"]))
        return pa.concat_arrays(bags)

    features = sample.select(
        "label",
        F.xxhash64("text", "label").alias("order"),
        extract_features("text").alias("bag"),
    )
    return features.select("order", "label", "bag.*").toArrow().sort_by("order")


def _train(
    bags: pa.Table,
    buckets: np.ndarray,
    chi2_scores: np.ndarray,
    options: ToxicityOptions,
) -> ToxicityModel:
    """Train the embeddings and softmax jointly, minimising cross-entropy with mini-batch Adam."""
    (embedding_ids, lengths), (frequencies, _) = unpack_list_array(
        bags["vectors"]
    ), unpack_list_array(bags["shares"])
    targets = np.eye(2)[bags["label"].to_numpy()]
    offsets = lengths_to_offsets(lengths)
    rng = np.random.default_rng(0)
    # Dedicated embeddings are stored as deltas from the shared one, which is therefore added once to every mean.
    embeddings = np.zeros((len(buckets) + 1, options.dimensions))
    output = rng.normal(0, 0.1, (options.dimensions, 2))
    bias = np.log(targets.mean(axis=0))
    lr_scales = np.append(
        1 / _TYPICAL_NGRAM_COUNT, chi2_scores / chi2_scores.max(initial=1)
    )[:, None]
    optimiser = Adam(
        [embeddings, output, bias],
        [options.rate * lr_scales, options.rate / 10, options.rate],
    )
    for step in range(options.steps):
        batch = rng.choice(
            len(targets), min(options.batch_rows, len(targets)), replace=False
        )
        entries = concat_ranges(offsets[batch], lengths[batch])
        text_indices = lengths_to_parent_indices(lengths[batch])
        input_ids = np.append(embedding_ids[entries], np.zeros(len(batch), int))
        text_indices = np.append(text_indices, np.arange(len(batch)))
        weights = (
            _TYPICAL_NGRAM_COUNT
            * np.append(frequencies[entries], np.ones(len(batch)))[:, None]
        )
        means = _sum_by_group(text_indices, embeddings[input_ids] * weights, len(batch))
        logit_grads = (softmax(means @ output + bias) - targets[batch]) / len(batch)
        embedding_grads = _sum_by_group(
            input_ids, (logit_grads @ output.T)[text_indices] * weights, len(embeddings)
        )
        optimiser.step(
            [embedding_grads, means.T @ logit_grads, logit_grads.sum(axis=0)],
            1 - step / options.steps,
        )
    embeddings[1:] += embeddings[0]
    return ToxicityModel(buckets, _TYPICAL_NGRAM_COUNT * embeddings, output, bias)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def _count_by_class(labels: DataFrame) -> np.ndarray:
    """Count the distinct ids in each class, as ``[clean, toxic]``."""
    counts = dict(
        labels.filter("label IN (0, 1)")
        .groupBy("label")
        .agg(F.count_distinct("id"))
        .collect()
    )
    return np.array([counts[0], counts[1]])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    options: ToxicityOptions = ToxicityOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``. Only the sampled labels are broadcast.

    Null texts, ids and labels are dropped, and (text, label) pairs are deduplicated. If either class has no texts,
    the returned model scores every text 0.

    Each class is sampled at its own rate. The bias is corrected so that scores match the class prior of all labels.
    """
    all_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sampled_labels = union_sources(
        bounded_sample(
            all_labels.filter(F.col("label") == label), "id", options.max_rows_per_class
        )
        for label in (0, 1)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).dropna()
    with materialized(
        texts.join(F.broadcast(sampled_labels), "id").drop("id").distinct()
    ) as sample:
        class_counts = dict(sample.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(
                np.empty(0, np.int64),
                np.zeros((1, 1)),
                np.zeros((1, 2)),
                np.array([0.0, -np.inf]),
            )
        buckets, chi2_scores = _select_predictive_buckets(
            sample, class_counts[0], class_counts[1]
        )
        model = _train(
            _build_training_bags(sample, buckets), buckets, chi2_scores, options
        )
    return replace(
        model,
        bias=model.bias
        + np.log(_count_by_class(all_labels) / _count_by_class(sampled_labels)),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns. Null and empty texts are kept."""
    return docs.filter(model.score(text_column) < threshold)
