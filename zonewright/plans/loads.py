"""Load strategies for applying a batch to a stored table.

Every function can be retried with the same run and batch after a failure at any point. Tables that have
already committed the run skip it, and multi-table loads order their writes so that a retry produces the same
result for the remaining tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.errors import CastError
from zonewright.functions.casts import parse_spark_type
from zonewright.functions.names import ColumnNames, as_list
from zonewright.operators.audit import Audit
from zonewright.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    STORED,
    UPDATE,
    ChangeCounts,
    ReplaceRule,
    Source,
    above_mark,
    filter_upsert_rows,
    replace_if_newer,
    tag_inserts_and_updates,
)
from zonewright.operators.mapping import (
    TargetColumn,
    cast_to_contract,
    select_by_ordinal,
    union_sources,
)
from zonewright.operators.merging import SYSTEM
from zonewright.operators.quality import (
    CAST_REPORT_COLUMNS,
    FAILED_COLUMNS,
    cast_with_failures,
)
from zonewright.operators.staging import get_latest_per_key
from zonewright.run import Run
from zonewright.session import create_small_dataframe
from zonewright.sources.scratch import materialized
from zonewright.sources.table import StagedLoad, Table

log = logging.getLogger(__name__)


def write_changes(
    table: Table, changes: DataFrame, key: ColumnNames, run: Run
) -> ChangeCounts:
    """Upsert tagged rows and log the change counts. Null or duplicate keys fail without modifying the table."""
    if table.has_taken(run):
        log.info("%s has already taken run %s", table.path, run.batch_id)
        return ChangeCounts()
    return _commit(table, table.prepare_upsert(changes, key), run)


def _commit(table: Table, staged: StagedLoad, run: Run) -> ChangeCounts:
    table.commit(staged, run)
    log.info("run %s on %s: %s", run.batch_id, table.path, staged.counts)
    return staged.counts


def plan_changes(
    table: Table,
    batch: DataFrame,
    key: ColumnNames,
    run: Run,
    audit: Audit | None = None,
    replace: ReplaceRule | None = None,
) -> DataFrame:
    """Return the rows to upsert, with change type and any audit columns, using a single lookup in the table."""
    changes = filter_upsert_rows(
        batch, table.read_for(batch, key), key, replace, audit.carried if audit else ()
    )
    return (changes.withColumns(audit.columns(run)) if audit else changes).drop(STORED)


def upsert_batch(
    table: Table,
    batch: DataFrame,
    key: ColumnNames,
    run: Run,
    audit: Audit | None = None,
    replace: ReplaceRule | None = None,
) -> ChangeCounts:
    """Insert new keys and overwrite matching rows in full, subject to the ``replace`` rule if one is given."""
    return write_changes(
        table, plan_changes(table, batch, key, run, audit, replace), key, run
    )


@dataclass(frozen=True)
class IncrementalSpec:
    """Configuration for a typed table that is loaded incrementally, with ``mark`` as its watermark column."""

    key: str
    mark: str
    contract: Sequence[TargetColumn]


def cast_source_rows(source: DataFrame, spec: IncrementalSpec) -> DataFrame:
    """Select and cast the contract's columns, then append the two columns that report cast failures."""
    source_types = dict(source.dtypes)
    typed_columns = [column for column in spec.contract if column.data_type]
    columns_to_parse = [
        column
        for column in typed_columns
        if source_types[column.name]
        == "string"
        != parse_spark_type(column.data_type).simpleString()
    ]
    return cast_to_contract(
        cast_with_failures(select_by_ordinal(source, spec.contract), columns_to_parse),
        typed_columns,
    )


def _log_cast_failures(df: DataFrame, key: str, error_table: Table, run: Run) -> None:
    failures = df.filter(F.col(FAILED_COLUMNS).isNotNull())
    error_table.append(
        failures.select(
            F.lit(run.batch_id).alias("batch_id"), key, *CAST_REPORT_COLUMNS
        ),
        run,
    )


def load_incremental_model(
    source: Source | Callable[[Any], DataFrame],
    table: Table,
    error_table: Table,
    spec: IncrementalSpec,
    run: Run,
) -> ChangeCounts:
    """Cast, tag and upsert the source rows above the table's watermark.

    ``source`` may be a function that takes the watermark, so it can filter out old rows early. The watermark is
    None on the first run. Strings that fail to cast are stored as null and logged in ``error_table``.
    """
    if table.has_taken(run):
        return ChangeCounts()
    watermark = table.mark(spec.mark)
    batch = cast_source_rows(
        above_mark(
            source(watermark) if callable(source) else source, spec.mark, watermark
        ),
        spec,
    )
    changes = tag_inserts_and_updates(batch, table.read_for(batch, spec.key), spec.key)
    staged = table.prepare_upsert(
        changes, spec.key, notes=CAST_REPORT_COLUMNS
    ).with_mark(spec.mark)
    _log_cast_failures(staged.batch(), spec.key, error_table, run)
    return _commit(table, staged, run)


def full_refresh(
    source: DataFrame, table: Table, error_table: Table, spec: IncrementalSpec, run: Run
) -> None:
    """Rebuild an incremental model from its full source, including rows that the watermark filter skipped."""
    if table.has_taken(run):
        return
    staged = table.prepare_replace(
        cast_source_rows(source, spec), spec.key, notes=CAST_REPORT_COLUMNS
    ).with_mark(spec.mark)
    _log_cast_failures(staged.batch(), spec.key, error_table, run)
    table.commit(staged, run)


def load_typed(
    df: DataFrame,
    contract: Sequence[TargetColumn],
    valid_table: Table,
    rejected_table: Table,
    strict: bool = False,
) -> None:
    """Cast string columns and write valid and rejected rows separately. Rejected rows keep their raw values.

    If ``strict`` is set, any cast failure aborts the load before either table is written.
    """
    with materialized(cast_with_failures(df, contract)) as typed_df:
        failures = typed_df.filter(F.col(FAILED_COLUMNS).isNotNull())
        if strict and (example := failures.select(FAILED_COLUMNS).first()):
            raise CastError(
                f"{failures.count()} rows have unreadable values, for example in {example[0]}"
            )
        rejected_table.replace(failures)
        valid_table.replace(
            typed_df.filter(F.col(FAILED_COLUMNS).isNull()).drop(*CAST_REPORT_COLUMNS)
        )


def load_by_source_watermarks(
    table: Table,
    run_log: Table,
    versions: Mapping[str, DataFrame],
    key: ColumnNames,
    order: ColumnNames,
    run: Run,
) -> None:
    """Load several source systems into one table, each with its own watermark, and log metrics per system.

    For each system, ``versions`` is deduplicated to the latest row per key by ``order``, which must start with
    the watermark column. The table is keyed by ``source_system_name`` and ``key``.
    """
    if table.has_taken(run):
        return
    key, watermark_column = [SYSTEM, *as_list(key)], as_list(order)[0]
    sources = {
        system: df.withColumn(SYSTEM, F.lit(system)).dropna(subset=key)
        for system, df in versions.items()
    }
    target = table.read() if table.exists else next(iter(sources.values())).limit(0)
    per_system = target.filter(F.col(SYSTEM).isin(list(sources))).groupBy(SYSTEM)
    target_stats = per_system.agg(
        F.max(watermark_column).alias("mark_before"), F.count("*").alias("rows_before")
    )
    baseline = {system: (system, None, 0) for system in sources} | {
        row[SYSTEM]: row for row in target_stats.collect()
    }

    # The watermark column is the first sort key, so filtering before deduplicating gives the same result.
    new_rows = union_sources(
        above_mark(sources[system], watermark_column, watermark)
        for system, watermark, _ in baseline.values()
    )
    staged = table.prepare_upsert(
        tag_inserts_and_updates(get_latest_per_key(new_rows, key, order), target, key),
        key,
    )
    source_keys = union_sources(sources.values()).select(key).distinct()
    baseline_df = create_small_dataframe(
        table.spark, list(baseline.values()), target_stats.schema
    )
    metrics = _compute_run_metrics(
        baseline_df, source_keys, staged.batch(), watermark_column
    )
    run_log.append(metrics.select(F.lit(run.batch_id).alias("batch_id"), "*"), run)
    _commit(table, staged, run)


def _compute_run_metrics(
    baseline_df: DataFrame,
    source_keys: DataFrame,
    changes: DataFrame,
    watermark_column: str,
) -> DataFrame:
    """Compute each source system's watermark before and after a run, and its row counts by outcome."""
    metric_inputs = [
        baseline_df,
        source_keys.selectExpr(SYSTEM, "true AS is_offered"),
        changes.select(
            SYSTEM, CHANGE_TYPE, F.col(watermark_column).alias("loaded_mark")
        ),
    ]
    insert_count = F.count_if(F.col(CHANGE_TYPE) == INSERT)
    return (
        union_sources(metric_inputs, fill_missing=True)
        .groupBy(SYSTEM)
        .agg(
            F.max("mark_before").alias("mark_before"),
            F.max(F.greatest("mark_before", "loaded_mark")).alias("mark_after"),
            F.count("is_offered").alias("offered"),
            insert_count.alias("inserted"),
            F.count_if(F.col(CHANGE_TYPE) == UPDATE).alias("updated"),
            (F.count("is_offered") - F.count(CHANGE_TYPE)).alias("skipped"),
            (F.max("rows_before") + insert_count).alias("stored_rows"),
        )
    )


def load_with_deletes(
    table: Table,
    tombstones: Table,
    batch: DataFrame,
    key: str,
    order: Sequence[str],
    is_deleted: Column,
    run: Run,
) -> None:
    """Apply upserts and deletes so that ``table`` holds exactly the keys whose latest version is not a delete.

    ``tombstones`` stores each key's latest delete, so a late-arriving older version cannot reinsert the key.
    Rows in ``table`` include ``inserted_batch_id`` and ``times_inserted``.
    """
    if table.has_taken(run):
        return
    # A retried run sees its own tombstones, so accept versions that equal the tombstone's version.
    not_older = ReplaceRule(order, lambda incoming, tombstone: incoming >= tombstone)
    candidates = filter_upsert_rows(
        batch, tombstones.read_for(batch, key), key, not_older, ["times_inserted"]
    )
    candidates = candidates.withColumnRenamed(STORED, "_deletion").drop(CHANGE_TYPE)
    carried_columns = ["inserted_batch_id", "times_inserted"]
    newer_rows = filter_upsert_rows(
        candidates,
        table.read_for(batch, key),
        key,
        replace_if_newer(order),
        carried_columns,
    )

    change_type = F.when(is_deleted, DELETE).otherwise(F.col(CHANGE_TYPE))
    prior_insert_count = F.coalesce(
        F.col(STORED)["times_inserted"], F.col("_deletion")["times_inserted"], F.lit(0)
    )
    changes = newer_rows.select(
        *batch.columns,
        F.coalesce(F.col(STORED)["inserted_batch_id"], F.lit(run.batch_id)).alias(
            "inserted_batch_id"
        ),
        (prior_insert_count + (change_type == INSERT).cast("int")).alias(
            "times_inserted"
        ),
        change_type.alias(CHANGE_TYPE),
    )
    staged = table.prepare_upsert(changes, key)
    deleted = staged.batch().filter(F.col(CHANGE_TYPE) == DELETE)
    upsert_batch(tombstones, deleted.select(key, *order, "times_inserted"), key, run)
    _commit(table, staged, run)
