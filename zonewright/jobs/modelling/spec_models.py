"""Jobs that run the models in the mapping spec, which analysts maintain in three tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zonewright.errors import LoadError, SpecError
from zonewright.jobs.raw import RawTables
from zonewright.jobs.schedule import SINGLE_LOAD, QUARTERLY, TWO_MONTHLY, Load
from zonewright.plans.runner import (
    BUILT,
    FAILED,
    BUILD_RESULT_SCHEMA,
    run_models,
    run_with_upstream,
)
from zonewright.plans.spec import ModelSpec
from zonewright.plans.spec_files import read_spec_folder
from zonewright.plans.spec_tables import MAX_SHEET_ROWS, read_specs
from zonewright.run import Run
from zonewright.session import create_small_dataframe
from zonewright.sources.warehouse import DEV, PROD, Environment

log = logging.getLogger(__name__)

MAX_SHEET_ROWS_SETTING = "spark.zonewright.maxSheetRows"


def read_mapping_specs(raw: RawTables, table_prefix: str = "spec") -> list[ModelSpec]:
    """Read the specs from ``<table_prefix>_models``, ``<table_prefix>_sources`` and ``<table_prefix>_columns``."""
    sheets = [
        raw.as_delivered(f"{table_prefix}_{sheet}")
        for sheet in ("models", "sources", "columns")
    ]
    return read_specs(
        *sheets, int(raw.spark.conf.get(MAX_SHEET_ROWS_SETTING, str(MAX_SHEET_ROWS)))
    )


def run_spec_model(
    raw: RawTables,
    specs: Sequence[ModelSpec],
    model_name: str,
    environment: Environment,
    loads: Sequence[Load],
) -> DataFrame:
    """Run a model and its upstream dependencies for each load, then read it by name as a downstream job would.

    An invalid spec raises :class:`SpecError` if the environment is strict. Otherwise the errors are logged and an
    empty DataFrame with the declared schema is returned. A missing table always raises.
    """
    warehouse = environment.open(raw.spark)
    try:
        for load in loads:
            run_with_upstream(
                raw.narrowed(load.seen).attach_to(warehouse),
                specs,
                model_name,
                load.run,
            )
    except SpecError as error:
        if environment.strict:
            raise
        log.error("%s was not built: %s", model_name, error)
        spec = next(spec for spec in specs if spec.name.lower() == model_name.lower())
        return create_small_dataframe(raw.spark, [], spec.declared_schema())
    return raw.attach_to(warehouse.reopened()).read(model_name)


def _run_mapping_model(
    raw: RawTables, model_name: str, environment: Environment, loads: Sequence[Load]
) -> DataFrame:
    return run_spec_model(raw, read_mapping_specs(raw), model_name, environment, loads)


def run_sanitized_model(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = QUARTERLY,
) -> DataFrame:
    """Load leads from three source systems into one table with key and audit columns.

    Runs the ``all_leads`` model. Every load upserts all of its input rows and deletes none, so the version
    increments on every write, even if the row is unchanged.
    """
    return _run_mapping_model(
        RawTables(spark, data_dir), "all_leads", environment, loads
    )


def run_conformed_model(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = SINGLE_LOAD,
) -> DataFrame:
    """Merge the sanitized leads into a table with one golden contact per email address.

    Runs the ``golden_contact`` model after ``all_leads``. The spec's survivorship rules apply per column, so one
    contact may combine values from several source systems.
    """
    return _run_mapping_model(
        RawTables(spark, data_dir), "golden_contact", environment, loads
    )


def run_plain_model(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = PROD,
    loads: Sequence[Load] = SINGLE_LOAD,
) -> DataFrame:
    """Write each lead's numbered touchpoints. Outside ``dev``, the spec's filter excludes deleted leads.

    Runs the ``lead_touch`` model, which has a natural key, does not merge records and is fully overwritten.
    """
    return _run_mapping_model(
        RawTables(spark, data_dir), "lead_touch", environment, loads
    )


def sanitized_accounts(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = SINGLE_LOAD,
) -> DataFrame:
    """Run the ``all_accounts`` model and read it by name, as a downstream model would."""
    return _run_mapping_model(
        RawTables(spark, data_dir), "all_accounts", environment, loads
    )


def spec_to_curated_view(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    loads: Sequence[Load] = TWO_MONTHLY,
    spec_folder: str | None = None,
) -> DataFrame:
    """Load the firm spec's firm records and golden firms, and return the persistent view over both.

    Each source system has its own watermark, and existing golden values take precedence over incoming ones. The spec
    is read from the ``firm_spec`` tables, or from the files in ``spec_folder`` if given. Unreadable files are logged.
    """
    raw = RawTables(spark, data_dir)
    specs = (
        read_spec_folder(Path(spec_folder))
        if spec_folder
        else read_mapping_specs(raw, "firm_spec")
    )
    for spec in specs:
        if spec.unreadable:
            log.error("%s %s: %s", spec.name, FAILED, spec.unreadable)
    return run_spec_model(raw, specs, "firm_v", environment, loads)


def run_all_models(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Run every model in the spec, continuing after failures, and return each model's build status.

    The status is ``built``, ``failed`` with the reason in ``message``, or ``skipped`` if an upstream model was
    not built. Only built models write output, so one invalid spec cell does not block the whole warehouse.
    """
    raw = RawTables(spark, data_dir)
    results = run_models(
        raw.attach_to(environment.open(spark)), read_mapping_specs(raw), Run()
    )
    unbuilt_models = [result.model_name for result in results if result.status != BUILT]
    if environment.strict and unbuilt_models:
        raise LoadError(
            f"the other models were built, but not {', '.join(unbuilt_models)}"
        )
    return create_small_dataframe(spark, results, BUILD_RESULT_SCHEMA)
