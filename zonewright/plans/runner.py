"""Run mapping specs against a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame

from zonewright.errors import LoadError, MissingTableError, SpecError
from zonewright.operators.changes import CHANGE_TYPE
from zonewright.plans.loads import write_changes
from zonewright.plans.models import build_audited_batch, build_model_rows
from zonewright.plans.relations import build_model_relations
from zonewright.plans.spec import INCREMENTAL, VIEW, ModelSpec
from zonewright.run import Run
from zonewright.sources.warehouse import VIEW_READERS, Warehouse

log = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"


class BuildResult(NamedTuple):
    """The result of building one model. ``row_count`` is the table's row count if the build succeeded."""

    model_name: str
    table_zone: str
    status: str
    row_count: int | None = None
    message: str | None = None


BUILD_RESULT_SCHEMA = "model_name string, table_zone string, status string, row_count long, message string"


def run_model(
    warehouse: Warehouse, spec: ModelSpec, run: Run, full_refresh: bool = False
) -> DataFrame:
    """Build one model from its input tables, store it under the model name, and return its rows.

    A ``table`` is overwritten, and an ``incremental`` model is upserted by its key, which must be unique. A
    ``view`` stores only its spec and is computed on read. ``full_refresh`` ignores and overwrites the stored rows.
    Before anything is written, an invalid spec or SQL that Spark cannot resolve raises :class:`SpecError`, and a
    missing table raises :class:`MissingTableError`.
    """
    if spec.stored_as == VIEW:
        _, df = _compile_model(warehouse, spec, None)
        warehouse.store_view(spec.name, "model", asdict(spec))
        return df
    spec.validate()
    table = warehouse.table(spec.name)
    if table.has_taken(run):
        log.info("%s has already taken run %s", spec.name, run.batch_id)
        return table.read()
    target = None if full_refresh else table.read_if_exists()
    is_incremental = spec.stored_as == INCREMENTAL
    _, df = _compile_model(warehouse, spec, target)
    if is_incremental and not full_refresh:
        write_changes(
            table,
            build_audited_batch(spec, df, table.read_for(df, spec.key), run),
            spec.key,
            run,
        )
    else:
        table.replace(
            build_audited_batch(spec, df, target, run).drop(CHANGE_TYPE),
            run,
            spec.key if is_incremental else (),
        )
    return table.read()


def _read_view(warehouse: Warehouse, definition: Mapping[str, Any]) -> DataFrame:
    return _compile_model(warehouse, ModelSpec.from_dict(definition), None)[1]


VIEW_READERS["model"] = _read_view


def run_with_upstream(
    warehouse: Warehouse,
    specs: Sequence[ModelSpec],
    model: str,
    run: Run,
    full_refresh: bool = False,
) -> DataFrame:
    """Run the upstream dependencies of ``model``, then the model itself. The first error stops the run."""
    ordered_specs = _sort_by_dependencies(specs, [model])
    for spec in ordered_specs:
        spec.validate()
    for spec in ordered_specs[:-1]:
        run_model(warehouse, spec, run, full_refresh)
    return run_model(warehouse, ordered_specs[-1], run, full_refresh)


def run_models(
    warehouse: Warehouse,
    specs: Sequence[ModelSpec],
    run: Run,
    full_refresh: bool = False,
) -> list[BuildResult]:
    """Run all models in dependency order, continuing after failures.

    A failed model leaves its table unchanged, and its downstream models are skipped. Retrying with the same
    run builds the remaining models.
    """
    unbuilt = {spec.name.lower() for spec in specs}
    results = []
    for spec in _sort_by_dependencies(specs, [spec.name for spec in specs]):
        missing_upstream = sorted(
            unbuilt.intersection(map(str.lower, spec.table_names))
        )
        if missing_upstream:
            result = BuildResult(
                spec.name,
                spec.zone,
                SKIPPED,
                message=f"{', '.join(missing_upstream)} was not built",
            )
        else:
            result = _try_build_model(warehouse, spec, run, full_refresh)
        if result.status == BUILT:
            unbuilt.remove(spec.name.lower())
        else:
            log.warning("%s %s: %s", spec.name, result.status, result.message)
        results.append(result)
    return results


def dry_run(
    warehouse: Warehouse, specs: Sequence[ModelSpec], model: str | None = None
) -> list[tuple[ModelSpec, dict[str, DataFrame]]]:
    """Register all models, or one model and its dependencies, as views on the warehouse object. Nothing is stored.

    Returns each buildable model with its relations. Errors in the other models are logged.
    """
    buildable = []
    for spec in _sort_by_dependencies(
        specs, [model] if model else [spec.name for spec in specs]
    ):
        try:
            relations, df = _compile_model(warehouse, spec, None)
        except LoadError as error:
            log.warning("%s is left out: %s", spec.name, error)
            continue
        batch = (
            df if spec.stored_as == VIEW else build_audited_batch(spec, df, None, Run())
        )
        warehouse.define(spec.name, partial(batch.drop, CHANGE_TYPE))
        buildable.append((spec, relations))
    return buildable


def _compile_model(
    warehouse: Warehouse, spec: ModelSpec, target: DataFrame | None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """A model's relations and rows. SQL that cannot be resolved is a fault of the spec; an unreadable table is not."""
    spec.validate()
    tables = {name: warehouse.source(name) for name in spec.table_names}
    try:
        relations = build_model_relations(spec, tables, target, warehouse.environment)
        return relations, build_model_rows(spec, relations)
    except AnalysisException as error:
        raise SpecError(spec.name, [_summary(error)]) from error


def _try_build_model(
    warehouse: Warehouse, spec: ModelSpec, run: Run, full_refresh: bool
) -> BuildResult:
    try:
        row_count = run_model(warehouse, spec, run, full_refresh).count()
    except (LoadError, PySparkException, Py4JJavaError) as error:
        return BuildResult(spec.name, spec.zone, FAILED, message=_summary(error))
    return BuildResult(
        spec.name, spec.zone, BUILT, row_count, f"stored as {spec.stored_as}"
    )


def _sort_by_dependencies(
    specs: Sequence[ModelSpec], model_names: Sequence[str]
) -> list[ModelSpec]:
    """Return the named models and their upstream dependencies in topological order, as far as cycles allow."""
    unvisited = {spec.name.lower(): spec for spec in specs}
    if unknown := [name for name in model_names if name.lower() not in unvisited]:
        raise MissingTableError(
            f"the mapping spec has no model called {', '.join(unknown)}"
        )

    def visit(names: Sequence[str]) -> Iterator[ModelSpec]:
        for name in names:
            if spec := unvisited.pop(name.lower(), None):
                yield from visit(spec.table_names)
                yield spec

    return list(visit(model_names))


def _summary(error: Exception) -> str:
    """Return the first line of an error message, without the query plan or stack trace that Spark appends."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0]
