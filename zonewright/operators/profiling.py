"""Exact profiling statistics for wide tables.

Expressions repeated across hundreds of columns are built as SQL strings, so they are sent to Spark in one call.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewright.functions.names import quoted, sql_string_literal
from zonewright.operators.cuts import position
from zonewright.operators.joins import lookup_join
from zonewright.operators.mapping import union_sources
from zonewright.operators.timeline import Timeline
from zonewright.sources.scratch import materialize

COLUMNS_PER_SCAN = 13
# Target number of values (rows times columns) per task when sorting wide rows.
VALUES_PER_TASK = 5_000_000

_BITMAP_WORDS = 1 << 18


def scan_in_column_batches(
    df: DataFrame, scan: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Apply ``scan`` to batches of a stored table's columns, sorted by data type, and union the results.

    A columnar file is still read only once, and each scan stays narrow enough for Spark's code generation,
    which cannot handle hundreds of expressions at once.
    """
    columns = sorted(df.columns, key=dict(df.dtypes).get)
    return union_sources(
        scan(columns[i : i + COLUMNS_PER_SCAN])
        for i in range(0, len(columns), COLUMNS_PER_SCAN)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's fill rate and whether it is constant, plus blanks, padding and max length for strings."""
    dtypes = dict(df.dtypes)

    def build_metrics_sql(name: str) -> str:
        value = quoted(name)
        # Min and max over hashes avoid the sort-based aggregation that strings require.
        hashed = f"nvl2({value}, xxhash64({value}), NULL)"
        base_metrics = f"count({value}) AS filled, coalesce(min({hashed}) = max({hashed}), false) AS is_constant"
        if dtypes[name] != "string":
            return f"{base_metrics}, bigint(NULL) AS blank_count, bigint(NULL) AS padded_count, int(NULL) AS max_length"
        return f"""{base_metrics},
            count_if(trim({value}) = '') AS blank_count,
            count_if(trim({value}) NOT IN ('', {value})) AS padded_count,
            max(length({value})) AS max_length"""

    def profile_batch(names: Sequence[str]) -> DataFrame:
        structs = [
            f"struct({sql_string_literal(name)} AS column_name, count(*) AS row_count, {build_metrics_sql(name)})"
            for name in names
        ]
        return df.selectExpr(f"array({', '.join(structs)}) AS rows").selectExpr(
            "inline(rows)"
        )

    return scan_in_column_batches(df, profile_batch).selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "try_divide(filled, row_count) AS fill_rate",
        "is_constant",
        "blank_count",
        "padded_count",
        "max_length",
    )


def _prefilter_by_bitmap(
    rows: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``rows`` by a fixed-size bitmap of ``lookup_df`` without shuffling them. May keep false positives."""
    word_index = F.expr(f"pmod(xxhash64({column}), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash({column}), 64))")
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def _join_old_and_new(
    staged: DataFrame,
    batch: DataFrame,
    versions: DataFrame,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Pair each superseded staged row with its update, as ``old`` and ``new`` structs of the ``versions`` columns.

    Spark sizes tasks by compressed bytes, but wide, sparse rows are many times larger in memory. The rows are
    therefore selected without a sort, then repartitioned according to their total value count before pairing.
    """
    version = F.struct(*map(quoted, [key, *order]))
    old, new = (
        df.select(key, version.alias(name))
        for df, name in ((staged, "_old"), (batch, "_new"))
    )
    updates = materialize(old.join(new, key).filter("_new > _old").drop(key))
    num_values = 2 * updates.count() * len(versions.columns)
    num_partitions = max(
        versions.sparkSession.sparkContext.defaultParallelism,
        ceil(num_values / VALUES_PER_TASK),
    )

    version_keys = updates.selectExpr(
        "stack(2, _old, false, _new, true) AS (_version, _is_new)"
    )
    prefiltered = _prefilter_by_bitmap(
        versions.withColumn("_version", version), version_keys, "_version"
    )
    matched = prefiltered.join(version_keys.hint("shuffle_hash"), "_version")
    rows = matched.select(
        key, "_is_new", F.struct(*map(quoted, versions.columns)).alias("new")
    )
    # A version may have been ingested twice, but only the first copy of the new version follows an old row.
    old_row = F.lag(F.when(~F.col("_is_new"), F.col("new"))).over(
        Window.partitionBy(key).orderBy("_is_new")
    )
    return (
        rows.repartition(num_partitions, key)
        .withColumn("old", old_row)
        .filter("_is_new AND old IS NOT NULL")
    )


def count_column_changes(
    staged: DataFrame,
    batch: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    versions: DataFrame | None = None,
) -> DataFrame:
    """Count per-column changes between staged rows and the batch rows that supersede them by ``order``.

    Both inputs must be unique on ``key``. The batch may be a later full build or, at much lower cost, just the
    latest versions of the rows ingested since. If ``versions``, the history behind both inputs, is provided, they
    need only the ``key`` and ``order`` columns, which avoids ranking wide rows.
    """
    required = [quoted(name) for name in dict.fromkeys([key, *order, *columns])]
    versions = (
        staged.select(required).union(batch.select(required))
        if versions is None
        else versions.select(required)
    )
    version_pairs = _join_old_and_new(staged, batch, versions, key, order)

    def build_change_sql(name: str) -> str:
        before = f"old.{quoted(name)}"
        after = f"new.{quoted(name)}"
        return f"""CASE WHEN {before} <=> {after} THEN NULL
            WHEN {after} IS NULL THEN {sql_string_literal('became_null ' + name)}
            WHEN {before} IS NULL THEN {sql_string_literal('became_filled ' + name)}
            ELSE {sql_string_literal('value_changed ' + name)} END"""

    changes = version_pairs.selectExpr(
        f"explode(array({', '.join(map(build_change_sql, columns))}))"
    )
    labels = changes.union(staged.select(F.lit("compared")))
    counts = labels.toDF("finding").dropna().groupBy("finding").count()
    count_map = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("finding", "count"))).alias("tally")
    )
    change_types = ("became_null", "became_filled", "value_changed")
    column_counts = count_map.select(
        "tally", F.explode(F.lit(list(columns))).alias("column_name")
    ).selectExpr(
        "column_name",
        "coalesce(tally['compared'], 0) AS compared",
        *[
            f"coalesce(tally['{change_type} ' || column_name], 0) AS {change_type}"
            for change_type in change_types
        ],
    )
    return column_counts.selectExpr(
        "column_name",
        f"compared - {' - '.join(change_types)} AS unchanged",
        *change_types,
    )


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``row_count``, ``mean`` and named percentiles, using linear interpolation.

    Spark's built-in ``percentile`` holds a whole group in one task's memory. This counts the rows per distinct
    value first, then uses a cumulative count over a :class:`Timeline` to find the values at the required ranks.
    """
    non_null_df = df.filter(F.col(value).isNotNull())
    counts = materialize(non_null_df.groupBy(*groups, value).count()).withColumn(
        "_group", position(*groups)
    )
    ranked = Timeline(counts, groups, value).with_running_sum(
        counts, "_through", F.col("count")
    )
    group_sizes = counts.groupBy("_group").agg(F.sum("count").alias("row_count"))
    numeric_value = F.col(value).cast("double")

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("_through") - F.col("count"), F.col("_through") - 1),
                numeric_value,
            )
        )

    def interpolate_percentile(quantile: float) -> Column:
        rank = quantile * (F.col("row_count") - 1)
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        lookup_join(ranked, group_sizes, "_group")
        .groupBy(*groups, "row_count")
        .agg(
            (F.sum(numeric_value * F.col("count")) / F.col("row_count")).alias("mean"),
            *[
                interpolate_percentile(quantile).alias(name)
                for name, quantile in percentiles.items()
            ],
        )
    )
