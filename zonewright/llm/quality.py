"""A text quality classifier trained with positive-unlabelled (PU) learning, using trusted texts as positives.

Unlabelled text is a mixture of positives and negatives. Given the class prior, the negative-class risk is the loss
on the unlabelled data minus the prior-weighted loss on the positives. Training minimises this unbiased risk and
switches to gradient ascent whenever the estimate is negative, which indicates overfitting (Kiryo, Niu, du Plessis
and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.llm.arrays import lists_to_matrix
from zonewright.llm.optimiser import Adam
from zonewright.llm.sampling import bounded_sample
from zonewright.llm.text_statistics import STATISTICS, text_statistics
from zonewright.operators.joins import lookup_join
from zonewright.sources.scratch import materialize

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
# Quantiles of the trusted texts' scores, used as candidate thresholds when estimating the class prior.
_QUANTILES = np.linspace(0.0, 0.5, 26)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over ``STATISTICS``, with the class prior used to fit it."""

    weights: Sequence[float]
    bias: float
    prior: float

    def logit(self, statistics: Column) -> Column:
        """Return the log odds that a text is high quality, given its :func:`text_statistics`."""
        return sum(
            (statistics[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, given its :func:`text_statistics`, or 0 if blank."""
        probability = 1 / (1 + F.exp(-self.logit(statistics)))
        return F.when(statistics[STATISTICS.index("is_blank")] > 0, 0.0).otherwise(
            probability
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Estimate the negative-class risk as ``[risk, *gradient]``. Features must end with an intercept column."""

    def mean_loss_and_gradient(features: np.ndarray) -> np.ndarray:
        logits = features @ weights
        return np.append(
            np.logaddexp(0, logits).sum(), _sigmoid(logits) @ features
        ) / len(features)

    return mean_loss_and_gradient(unlabelled) - prior * mean_loss_and_gradient(
        positives
    )


def compute_corpus_risk(model: QualityModel, features_df: DataFrame) -> np.ndarray:
    """Estimate the model's negative-class risk over all rows of ``features_df``, as ``[risk, *gradient]``."""
    logit = F.col("logit")
    features = [*[F.col("statistics")[i] for i in range(len(STATISTICS))], F.lit(1)]
    loss = F.greatest(logit, F.lit(0)) + F.log1p(F.exp(-F.abs(logit)))
    terms = [loss, *[feature / (1 + F.exp(-logit)) for feature in features]]
    means = [
        F.avg(term) - model.prior * F.avg(F.when(F.col("trusted"), term))
        for term in terms
    ]
    return np.array(
        features_df.withColumn("logit", model.logit(F.col("statistics")))
        .agg(*means)
        .first()
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float = 1e-3,
    anchor: tuple[QualityModel, np.ndarray] | None = None,
) -> QualityModel:
    """Fit a logistic regression model by minimising the non-negative PU risk for the given class prior.

    ``anchor`` is a nearby model and its :func:`compute_corpus_risk` result. The sampling error measured at that
    model corrects the risk and gradient at every step, so training minimises corpus risk rather than sample risk.
    """
    x_positive = _add_intercept(positives)
    x_unlabelled = _add_intercept(unlabelled)
    anchor_weights = np.zeros(x_positive.shape[1])
    correction = np.zeros(x_positive.shape[1] + 1)
    if anchor:
        anchor_weights = np.append(anchor[0].weights, anchor[0].bias)
        # Round away floating-point noise from Spark's non-deterministic summation order.
        correction = np.round(
            anchor[1] - _negative_risk(x_positive, x_unlabelled, prior, anchor_weights),
            8,
        )
    # Optimise over standardised (centred and scaled) features.
    scaling = np.diag(np.append(1 / (unlabelled.std(axis=0) + 0.01), 1))
    scaling[-1, :-1] = -positives.mean(axis=0) * scaling.diagonal()[:-1]
    scaled_weights = np.zeros(x_positive.shape[1])
    optimiser = Adam([scaled_weights], [_LEARNING_RATE])
    for step in range(_TRAINING_STEPS):
        weights = scaling @ scaled_weights
        negative_risk = (
            _negative_risk(x_positive, x_unlabelled, prior, weights) + correction
        )
        if negative_risk[0] + correction[1:] @ (weights - anchor_weights) >= 0:
            gradient = negative_risk[1:] - prior * _sigmoid(
                -(x_positive @ weights)
            ) @ x_positive / len(x_positive)
        else:
            gradient = -negative_risk[1:]
        optimiser.step(
            [gradient @ scaling + penalty * np.append(scaled_weights[:-1], 0)],
            1 - step / _TRAINING_STEPS,
        )
    *coefficients, bias = (scaling @ scaled_weights).tolist()
    return QualityModel(coefficients, bias, prior)


def estimate_prior(
    model: QualityModel, positives: np.ndarray, features_df: DataFrame
) -> float:
    """Estimate the positive class prior from the ``statistics`` and ``trusted`` columns of ``features_df``.

    Above a high enough score threshold all texts are positive, so the prior is the overall pass rate divided by
    the trusted pass rate. Uses the threshold with the lowest upper confidence bound on that ratio (Garg, Wu,
    Smola, Balakrishnan and Lipton, "Mixture Proportion Estimation and PU Learning", 2021).
    """
    thresholds = np.quantile(positives @ model.weights + model.bias, _QUANTILES) - 1e-6
    scored_df = features_df.select(
        "trusted", model.logit(F.col("statistics")).alias("logit")
    )
    thresholds_passed = sum(
        (F.col("logit") >= threshold).cast("int") for threshold in thresholds.tolist()
    )
    counts = np.zeros((2, len(thresholds) + 1))
    for trusted, num_passed, count in (
        scored_df.groupBy("trusted", thresholds_passed).count().collect()
    ):
        counts[: 1 + trusted, : num_passed + 1] += count
    overall, trusted = counts[:, 1:] / counts[:, :1]
    error_margin = np.sqrt(1 / counts[:, 0]).sum()
    best_index = np.argmin((overall + error_margin) / trusted)
    return float(np.clip(overall[best_index] / trusted[best_index], 0.01, 0.999))


def fit_quality_model(features_df: DataFrame, max_rows: int = 50_000) -> QualityModel:
    """Fit a model on ``id``, ``statistics`` and ``trusted`` columns. The unlabelled set includes the trusted rows.

    The prior and risk are computed over all rows. Between those passes, gradient steps use at most ``max_rows``
    trusted rows and ``max_rows`` unlabelled rows. Trusted rows must be representative of the positive class; if
    there are none, every non-blank text scores 0.5.
    """
    positives, unlabelled = [
        lists_to_matrix(
            bounded_sample(df, "id", max_rows).toArrow()["statistics"], len(STATISTICS)
        ).astype(float)
        for df in (features_df.filter("trusted"), features_df)
    ]
    if not len(positives) or not len(unlabelled):
        return QualityModel([0.0] * len(STATISTICS), 0.0, 0.5)
    # A wrong prior shifts the decision boundary but barely affects the ranking, so use the ranking to refine it.
    model = minimise_risk(positives, unlabelled, 0.5)
    for _ in range(2):
        model = minimise_risk(
            positives, unlabelled, estimate_prior(model, positives, features_df)
        )
    for _ in range(2):
        model = minimise_risk(
            positives,
            unlabelled,
            model.prior,
            anchor=(model, compute_corpus_risk(model, features_df)),
        )
    return model


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_rows: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``score``, the probability that its quality matches the documents in ``trusted``.

    Texts are read once, in full, and never shuffled; see :func:`fit_quality_model` for training details. Null or
    blank text scores 0. Duplicate rows get the same score, null ids are never trusted, and other columns are not read.
    """
    stats_df = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            text_statistics(text_column).alias("statistics"),
        )
    )
    trusted_ids = trusted.select(
        F.col(id_column).alias("id"), F.lit(True).alias("trusted")
    ).distinct()
    labelled_df = materialize(
        lookup_join(stats_df, trusted_ids, "id").fillna({"trusted": False})
    )
    score = fit_quality_model(labelled_df, max_rows).score(F.col("statistics"))
    return stats_df.select(F.col("id").alias(id_column), score.alias("score"))
