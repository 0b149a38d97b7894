"""Dry runs that let analysts validate mapping spec changes against the data without writing a model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonewright.errors import MissingTableError
from zonewright.jobs.modelling.spec_models import read_mapping_specs
from zonewright.jobs.raw import RawTables
from zonewright.operators.changes import CHANGE_TYPE, CHANGED_COLUMNS, diff_snapshots
from zonewright.operators.mapping import union_sources
from zonewright.plans.runner import dry_run
from zonewright.plans.spec_reports import (
    COLUMN_REPORT_SCHEMA,
    JOIN_REPORT_SCHEMA,
    column_reports,
    join_reports,
)
from zonewright.session import create_small_dataframe
from zonewright.sources.warehouse import DEV, Environment, Warehouse

DIFFERENCE_SCHEMA = f"row_key string, {CHANGE_TYPE} string, {CHANGED_COLUMNS} string"


def _union_model_reports(
    raw: RawTables,
    environment: Environment,
    spec_tables: str,
    build_reports: Callable[..., list[DataFrame]],
    schema: str,
) -> DataFrame:
    models = dry_run(
        raw.attach_to(environment.open(raw.spark)), read_mapping_specs(raw, spec_tables)
    )
    reports = [
        report
        for spec, relations in models
        for report in build_reports(spec, relations)
    ]
    return union_sources([create_small_dataframe(raw.spark, [], schema), *reports])


def spec_join_report(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    spec_tables: str = "spec",
) -> DataFrame:
    """Report how many rows each join in the spec drops, null-fills or fans out, which happens silently in a load."""
    return _union_model_reports(
        RawTables(spark, data_dir),
        environment,
        spec_tables,
        join_reports,
        JOIN_REPORT_SCHEMA,
    )


def spec_column_report(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    spec_tables: str = "spec",
) -> DataFrame:
    """Report completeness and cast failure counts for each column of the spec, by source branch."""
    return _union_model_reports(
        RawTables(spark, data_dir),
        environment,
        spec_tables,
        column_reports,
        COLUMN_REPORT_SCHEMA,
    )


def compare_environments(
    spark: SparkSession,
    data_dir: str,
    model: str = "lead_touch",
    old: str = "dev",
    new: str = "prod",
) -> DataFrame:
    """Return the rows that would be inserted, updated or deleted by building a model for another environment.

    If the model cannot be built, its errors are logged and the diff is empty.
    """
    raw = RawTables(spark, data_dir)
    specs, snapshots = read_mapping_specs(raw), []
    for environment in (old, new):
        warehouse = raw.attach_to(Warehouse.scratch(spark, environment))
        dry_run(warehouse, specs, model)
        try:
            snapshots.append(warehouse.read(model))
        except MissingTableError:
            return create_small_dataframe(spark, [], DIFFERENCE_SCHEMA)
    spec = next(spec for spec in specs if spec.name.lower() == model.lower())
    audit_columns = [column.name for column in spec.audit.contract]
    differences = diff_snapshots(
        *[snapshot.drop(*audit_columns) for snapshot in snapshots], spec.key
    )
    return differences.selectExpr(
        f"string({spec.key}) AS row_key", CHANGE_TYPE, CHANGED_COLUMNS
    )
