"""Lead predictions from models trained on historical leads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.functions.times import timestamp_ntz_literal
from zonewright.jobs.raw import VERSION_ORDER, RawTables
from zonewright.jobs.schedule import APRIL
from zonewright.learning.classifier import MAX_LABELS, Classifier
from zonewright.run import Run
from zonewright.sources.scratch import materialize
from zonewright.sources.warehouse import DEV, Environment

CONVERSION_CATEGORIES = (
    "leadsource",
    "rating",
    "jobtitlelevel__c",
    "industry",
    "region__c",
)
SEGMENT_CATEGORIES = ("industry", "region__c", "leadsource")

# Employee counts commonly used as boundaries between company size bands.
SIZE_THRESHOLDS = (5, 10, 20, 50, 100, 250, 500, 1000, 5000)


def _size_trend_features() -> dict[str, Column]:
    """Build log-scale features for effects that grow with company size. Employee counts below 1 mean unknown."""
    employees = F.col("numberofemployees")
    log2_employees = F.when(employees >= 1, F.floor(F.log2(employees)))
    return {
        "size_is_known": log2_employees.isNotNull(),
        "size_doublings": log2_employees,
    }


def _size_threshold_features() -> dict[str, Column]:
    """Build one indicator feature per company size threshold to capture step effects."""
    employees = F.col("numberofemployees")
    return {
        f"size_from_{threshold}": F.when(employees >= 1, employees >= threshold)
        for threshold in SIZE_THRESHOLDS
    }


def lead_conversion_score(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    learn_before: datetime = APRIL,
) -> DataFrame:
    """Train and save a model on earlier leads, then score each newer lead's conversion probability.

    Features come from a lead's first landed version to avoid target leakage from later versions.
    """
    version_order = F.struct(*VERSION_ORDER)
    size_features = _size_trend_features()
    first_and_last = (
        RawTables(spark, data_dir)
        .history("lead")
        .keyed.groupBy("id")
        .agg(
            F.min_by(
                F.struct(*CONVERSION_CATEGORIES, "numberofemployees"), version_order
            ).alias("first"),
            F.max_by(
                F.struct(F.col("isconverted").alias("converted"), "createddate"),
                version_order,
            ).alias("last"),
        )
    )
    leads = materialize(first_and_last.select("id", "first.*", "last.*")).withColumns(
        size_features
    )
    is_training = F.col("createddate") < timestamp_ntz_literal(learn_before)

    model_path = (
        environment.open(spark).path("{Environment}_models.lead_conversion")
        + f"/{Run().batch_id}"
    )
    Classifier.fit(
        leads.filter(is_training),
        [*CONVERSION_CATEGORIES, *size_features],
        "converted",
        ["false", "true"],
    ).save(model_path)
    scored = Classifier.load(model_path).probability_of(
        leads.filter(~is_training), "true", "conversion_score"
    )
    return scored.select("id", "converted", "conversion_score")


def impute_lead_segment(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = APRIL,
    max_segments: int = MAX_LABELS,
) -> DataFrame:
    """Train on earlier leads with a known business segment and predict the segment of all other leads.

    The job fails if the training set has more than ``max_segments`` distinct segments, which suggests free text.
    """
    size_features = _size_threshold_features()
    is_training = (F.col("createddate") < timestamp_ntz_literal(learn_before)) & F.col(
        "leadersegment__c"
    ).isNotNull()
    leads = (
        RawTables(spark, data_dir)
        .latest("lead")
        .select(
            "id",
            F.col("leadersegment__c").alias("known_segment"),
            is_training.eqNullSafe(True).alias("teaches"),
            "numberofemployees",
            *SEGMENT_CATEGORIES,
        )
    )
    leads = materialize(leads).withColumns(size_features)
    model = Classifier.fit(
        leads.filter("teaches"),
        [*SEGMENT_CATEGORIES, *size_features],
        "known_segment",
        (),
        max_segments,
    )
    predictions = model.predict(leads.filter("NOT teaches"))
    return predictions.selectExpr(
        "id", "known_segment", "predicted AS predicted_segment", "confidence"
    )
