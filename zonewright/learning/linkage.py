"""Supervised and unsupervised record linkage for person records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewright.learning.classifier import Classifier
from zonewright.learning.comparison import (
    FIELDS,
    AGREEMENT_LEVELS,
    candidate_pairs,
    compare_pairs,
    profile_hash,
)
from zonewright.operators.clusters import assign_entities
from zonewright.operators.joins import lookup_join
from zonewright.sources.scratch import materialize

_EM_ITERATIONS = 100


def find_best_matches(
    left: DataFrame,
    right: DataFrame,
    label: str,
    known: DataFrame,
    min_score: float = 0.2,
) -> DataFrame:
    """Find the best right match for each left record, using a classifier trained on ``known`` matches.

    Both inputs must be normalized. ``known`` has two columns: a left label and its true right label.
    The result has ``label_a``, ``label_b`` and ``match_score``. Matches scoring below ``min_score`` are dropped,
    and ties are broken by the smallest right label.
    """
    compared = materialize(
        compare_pairs(candidate_pairs(left, right), left, right, label)
    )
    training_pairs = compared.join(
        known.toDF("label_a", "truth"), "label_a"
    ).selectExpr("*", "label_b = truth AS is_match")
    model = Classifier.fit(training_pairs, FIELDS, "is_match", labels=["false", "true"])
    matches = model.probability_of(compared, "true", "score").filter(
        F.col("score") >= min_score
    )
    return matches.groupBy("label_a").agg(
        F.min_by("label_b", F.struct(-F.col("score"), "label_b")).alias("label_b"),
        F.max("score").alias("match_score"),
    )


def _count_agreement_patterns(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the agreement patterns, one-hot encoded by field and level, and their counts (at most 4^6 patterns)."""
    rows = compared.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()
    one_hot = np.array(
        [
            [[row[field] == level for level in AGREEMENT_LEVELS] for field in FIELDS]
            for row in rows
        ],
        float,
    )
    return one_hot.reshape(-1, len(FIELDS), len(AGREEMENT_LEVELS)), np.array(
        [row["count"] for row in rows], float
    )


def _estimate_level_probabilities(
    patterns: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each field's agreement level probabilities, with additive smoothing to avoid zeros."""
    counts = np.tensordot(weights, patterns, axes=1) + 0.5
    return counts / counts.sum(axis=1, keepdims=True)


def _sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Sample pseudo-random pairs, assumed to be non-matches, by bucketing records on their profile hash."""
    hash_col = profile_hash()
    buckets = records.groupBy(F.pmod(hash_col, F.lit(max(1, record_count // 2))))
    return buckets.agg(
        F.min(hash_col).alias("number_a"), F.max(hash_col).alias("number_b")
    ).filter("number_a < number_b")


def _candidates(records: DataFrame) -> DataFrame:
    """Return distinct unordered candidate pairs, keeping self-pairs only for profiles shared by multiple records."""
    sorted_pair = F.greatest("number_a", "number_b").alias("number_a"), F.least(
        "number_a", "number_b"
    ).alias("number_b")
    duplicate_profiles = materialize(
        records.groupBy(profile_hash().alias("number_a")).count().filter("count > 1")
    )
    pairs = lookup_join(
        candidate_pairs(records, records).select(*sorted_pair).distinct(),
        duplicate_profiles,
        "number_a",
    )
    return pairs.filter("number_a <> number_b OR count > 1").drop("count")


def estimate_match_weights(
    candidates: DataFrame, random_pairs: DataFrame, record_count: int
) -> tuple[float, np.ndarray]:
    """Estimate the prior log odds of a match and the log-odds weight of each field's agreement levels.

    Uses the Fellegi-Sunter (1969) model. The u probabilities (agreement among non-matches) are estimated from random
    pairs, and the m probabilities (agreement among matches) are fitted to the candidates by expectation maximization.
    """
    patterns, counts = _count_agreement_patterns(candidates)
    u_probabilities = _estimate_level_probabilities(
        *_count_agreement_patterns(random_pairs)
    )
    total_pairs = record_count * (record_count - 1) / 2
    expected_matches = counts / 2
    for _ in range(_EM_ITERATIONS):
        prior = np.log(
            (expected_matches.sum() + 1) / (total_pairs - expected_matches.sum() + 1)
        )
        weights = np.log(
            _estimate_level_probabilities(patterns, expected_matches) / u_probabilities
        )
        expected_matches = counts / (
            1 + np.exp(-prior - np.tensordot(patterns, weights, axes=2))
        )
    return float(prior), weights


def link_records(
    records: DataFrame, label: str, min_probability: float = 0.9
) -> DataFrame:
    """Cluster normalized records into person entities without labeled matches.

    Adds ``entity_id``, ``entity_size`` and ``match_probability``, which is the highest probability among the
    record's links, or null if it has none.
    """
    records = materialize(records)
    record_count = records.count()
    # Compare candidate and random pairs in one pass, so the records are shuffled once for both.
    pairs = _candidates(records).withColumn("by_chance", F.lit(False))
    pairs = pairs.union(
        _sample_random_pairs(records, record_count).select(
            "number_a", "number_b", F.lit(True)
        )
    )
    compared = materialize(compare_pairs(pairs, records, records, label, ["by_chance"]))
    candidates = compared.filter("NOT by_chance AND label_a <> label_b")
    random_pairs = compared.filter("by_chance")
    prior, weights = estimate_match_weights(candidates, random_pairs, record_count)

    log_odds = F.lit(prior)
    for field, level_weights in zip(FIELDS, weights.tolist()):
        log_odds += F.coalesce(
            F.map_from_arrays(F.lit(list(AGREEMENT_LEVELS)), F.lit(level_weights))[
                F.col(field)
            ],
            F.lit(0.0),
        )
    scored = candidates.withColumn("p", 1 / (1 + F.exp(-log_odds))).selectExpr(
        "label_a AS a", "label_b AS b", "p"
    )
    links = scored.filter(F.col("p") >= min_probability)
    endpoints = links.select(F.explode(F.array("a", "b")).alias(label), "p")
    max_probabilities = endpoints.groupBy(label).agg(
        F.max("p").alias("match_probability")
    )
    return assign_entities(records, label, links).join(max_probabilities, label, "left")
