"""Firm models, defined by the YAML specs in this package.

Each job returns the batch that a load would write, so that it can be inspected before it is persisted.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from zonewright.jobs.raw import RawTables
from zonewright.jobs.schedule import SINGLE_LOAD, QUARTERLY, Load
from zonewright.operators.changes import CHANGE_TYPE, Source
from zonewright.plans.models import build_model
from zonewright.plans.spec import ModelSpec
from zonewright.plans.spec_files import read_spec_file
from zonewright.sources.scratch import materialize


def _read_model_spec(model_name: str) -> ModelSpec:
    return read_spec_file(resources.files(__package__) / f"{model_name}.yaml")


def _get_staging_sources(spec: ModelSpec, raw: RawTables) -> dict[str, Source]:
    return {
        name: raw.staging_source(name.rpartition(".")[2]) for name in spec.table_names
    }


def sanitized_firm_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Q2 batch of firms from accounts and legacy leads, with change types relative to Q1.

    Each source system is loaded incrementally from its own high-water mark.
    """
    raw = RawTables(spark, data_dir)
    spec = _read_model_spec("all_firms")

    def build_batch(load: Load, target: DataFrame | None) -> DataFrame:
        return build_model(
            spec, _get_staging_sources(spec, raw.narrowed(load.seen)), target, load.run
        )

    q1_load, q2_load = QUARTERLY
    return build_batch(
        q2_load, materialize(build_batch(q1_load, None).drop(CHANGE_TYPE))
    )


def golden_firm_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Q2 batch of golden firm records, preserving the firm names selected in Q1."""
    raw = RawTables(spark, data_dir)
    upstream_spec = _read_model_spec("all_firms")
    spec = _read_model_spec("golden_firm")

    def build_batch(load: Load, target: DataFrame | None) -> DataFrame:
        firms = build_model(
            upstream_spec,
            _get_staging_sources(upstream_spec, raw.narrowed(load.seen)),
            None,
            load.run,
        )
        return build_model(spec, {upstream_spec.name: firms}, target, load.run)

    q1_load, q2_load = QUARTERLY
    return build_batch(
        q2_load, materialize(build_batch(q1_load, None).drop(CHANGE_TYPE))
    )


def firm_conversion_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch of lead conversions per known account, using a natural key over a derived relation."""
    spec = _read_model_spec("firm_conversions")
    return build_model(
        spec,
        _get_staging_sources(spec, RawTables(spark, data_dir)),
        None,
        SINGLE_LOAD[0].run,
    )
