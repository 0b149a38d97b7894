"""Logistic regression over a small set of low-cardinality features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.errors import LoadError
from zonewright.session import create_small_dataframe
from zonewright.sources.scratch import materialize

MAX_LABELS = 1_000

_NUM_HASHED_FEATURES = 1 << 14
# Strength of the L2 prior on the coefficients, measured in rows. Regularization weakens as the training set grows.
_PRIOR_ROWS = 1.0


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. String features are categorical; null and unseen categories are ignored."""

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_column: str,
        labels: Sequence[str] = (),
        max_labels: int = MAX_LABELS,
    ) -> Classifier:
        """Fit on rows with a non-null label, cast to string. ``labels`` lists any classes known in advance.

        The model stores coefficients for each class, so more than ``max_labels`` classes raises ``LoadError``.
        """
        labelled = df.select(
            *features, F.col(label_column).cast("string").alias("_label")
        ).filter("_label IS NOT NULL")
        pattern_counts = materialize(
            labelled.groupBy(*features, "_label").agg(
                F.count("*").cast("double").alias("_rows")
            )
        )
        label_counts = dict(
            pattern_counts.groupBy("_label")
            .sum("_rows")
            .limit(max_labels + 1)
            .collect()
        )
        labels = sorted({*labels, *label_counts})
        if not 0 < len(labels) <= max_labels:
            raise LoadError(
                f"{label_column} must have from 1 to {max_labels} values in the training rows"
            )

        # Add a small pseudocount per label so the fit is well defined even if the data contains only one class.
        pseudocounts = create_small_dataframe(
            df.sparkSession,
            [(label, 0.01) for label in labels],
            "_label string, _rows double",
        )
        training = pattern_counts.unionByName(
            pseudocounts.coalesce(1), allowMissingColumns=True
        )
        training = training.withColumn(
            "label", F.array_position(F.lit(labels), F.col("_label")) - 1
        )
        reg_param = _PRIOR_ROWS / (1 + sum(label_counts.values()))
        stages = [
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="_rows",
                regParam=reg_param,
                standardization=False,
                maxIter=60,
                tol=1e-4,
            ),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
        return cls(Pipeline(stages=stages).fit(training))

    @classmethod
    def load(cls, path: str) -> Classifier:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable label as ``predicted`` and its probability as ``confidence``."""
        return self._scored(
            df,
            F.col("predicted"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )

    def probability_of(
        self, df: DataFrame, label: str, output_column: str
    ) -> DataFrame:
        """Add the predicted probability of ``label`` as ``output_column``."""
        label_index = self.model.stages[-1].getLabels().index(label)
        return self._scored(
            df, vector_to_array("probability")[label_index].alias(output_column)
        )

    def _scored(self, df: DataFrame, *outputs: Column) -> DataFrame:
        return self.model.transform(df).select(*df.columns, *outputs)
