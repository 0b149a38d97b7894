"""Window functions that stay parallel on skewed keys.

A window partitioned by a key sorts all of that key's rows in one task. A :class:`Timeline` splits skewed
keys into slices, evaluates the window within each slice, and combines the result with one summary value
from the preceding or following slices. The results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonewright.functions.names import ColumnNames, as_list, quoted
from zonewright.operators.cuts import SplitPoints, position
from zonewright.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.zonewright.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

_SLICE = "_slice"


class Timeline:
    """A skew-tolerant window partitioned by ``key`` and sorted by ``order`` ascending, nulls first.

    ``rows`` is only sampled to choose the split points. The methods accept any DataFrame with the key and
    order columns, provided the order is unique within each key. They leave a helper column in the output so
    that chained calls share one shuffle; end the chain with a ``select`` to drop it.
    """

    def __init__(self, rows: DataFrame, key: ColumnNames, order: ColumnNames):
        self._key = as_list(key)
        self._order = as_list(order)
        rows_per_slice = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        key_hash = F.xxhash64(*self._key)
        self._position = position(key_hash, *self._order)
        # A key with fewer than two split points is small enough for one task.
        self._cuts = SplitPoints.sample(
            rows, self._position, rows_per_slice
        ).with_repeated_head()
        self._is_long = key_hash.isin(sorted(set(self._cuts.heads)))

    def with_previous(
        self, df: DataFrame, name: str, columns: ColumnNames
    ) -> DataFrame:
        """Add the previous row's ``columns`` as a struct, which is null for a key's first row."""
        row = F.struct(*as_list(columns))
        last_row = F.max_by(row, F.struct(*self._order))
        return self._across_slices(
            df, name, lambda rows: F.lag(row).over(rows), last_row, _last_before
        )

    def with_next(self, df: DataFrame, name: str, columns: ColumnNames) -> DataFrame:
        """Add the next row's ``columns`` as a struct, which is null for a key's last row."""
        row = F.struct(*as_list(columns))
        first_row = F.min_by(row, F.struct(*self._order))
        return self._across_slices(
            df, name, lambda rows: F.lead(row).over(rows), first_row, _first_after
        )

    def with_last_known(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a forward-filled column holding the last non-null value up to and including each row."""

        def forward_fill(rows: WindowSpec) -> Column:
            return F.last(value, ignorenulls=True).over(
                rows.rowsBetween(Window.unboundedPreceding, 0)
            )

        last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))
        return self._across_slices(df, name, forward_fill, last_value, _last_before)

    def with_running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of a non-null value, including the current row. A value of 1 gives row numbers."""

        def compute_running_sum(rows: WindowSpec) -> Column:
            return F.sum(value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

        return self._across_slices(
            df,
            name,
            compute_running_sum,
            F.sum(value),
            _sum_before,
            lambda local, offset: local + F.coalesce(offset, F.lit(0)),
        )

    def _across_slices(
        self,
        df: DataFrame,
        name: str,
        window_fn: Callable[[WindowSpec], Column],
        summary: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column] = F.coalesce,
    ) -> DataFrame:
        """Apply ``window_fn`` per slice and combine the result with ``carry_fn`` over the other slices' summaries."""
        key = self._key
        if not self._cuts.points:
            return df.withColumn(
                name, window_fn(Window.partitionBy(*key).orderBy(*self._order))
            )
        if _SLICE not in df.columns:
            df = df.withColumn(
                _SLICE,
                F.when(self._is_long, self._cuts.stretch_of(self._position)).otherwise(
                    0
                ),
            )

        # Skewed keys have at most two slices per split point, so MAX_SPLIT_POINTS bounds the broadcast size.
        summaries = (
            df.filter(self._is_long)
            .groupBy(*key, _SLICE)
            .agg(summary.alias("_summary"))
        )
        carry_values = summaries.select(
            position(*key, _SLICE).alias("_into"),
            carry_fn(F.col("_summary"), Window.partitionBy(*key).orderBy(_SLICE)).alias(
                "_carried"
            ),
        )
        return (
            df.withColumn(
                "_own",
                window_fn(Window.partitionBy(*key, _SLICE).orderBy(*self._order)),
            )
            .join(
                F.broadcast(carry_values),
                position(*key, _SLICE) == F.col("_into"),
                "left",
            )
            .withColumn(name, combine_fn(F.col("_own"), F.col("_carried")))
            .drop("_own", "_into", "_carried")
        )


def number_rows(
    df: DataFrame, key: ColumnNames, order: str | Sequence[Column | str], name: str
) -> DataFrame:
    """Add a skew-tolerant ``row_number()`` per key, for any sort order.

    Rows are range-partitioned, which splits skewed keys, then sorted and numbered within each partition. Only a
    partition's first key can continue from earlier partitions, so one offset per partition gives the final numbers.
    """
    keyed = df.select("*", position(*as_list(key)).alias("_key"))
    order = as_list(order)
    partitioned = keyed.repartitionByRange("_key", *order).sortWithinPartitions(
        "_key", *order
    )
    index_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(index_columns))
    bounds = indexed.groupBy("_range").agg(
        F.array_distinct(F.array(F.min("_key"), F.max("_key"))).alias("keys")
    )
    boundary_rows = indexed.join(
        F.broadcast(bounds.select("_range", F.explode("keys").alias("_key"))),
        ["_range", "_key"],
    )
    offset = _sum_before(F.col("count"), Window.partitionBy("_key").orderBy("_range"))
    offsets = (
        boundary_rows.groupBy("_range", "_key")
        .count()
        .select("_range", "_key", offset.alias("_earlier"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", "_key").orderBy("_place")
    )
    numbered = indexed.withColumn("_within", local_row_number).join(
        F.broadcast(offsets), ["_range", "_key"], "left"
    )
    return numbered.select(
        *map(quoted, df.columns),
        F.expr("int(_within + coalesce(_earlier, 0))").alias(name),
    )


def _last_before(summary: Column, slices: WindowSpec) -> Column:
    return F.last(summary, ignorenulls=True).over(
        slices.rowsBetween(Window.unboundedPreceding, -1)
    )


def _first_after(summary: Column, slices: WindowSpec) -> Column:
    return F.lead(summary).over(slices)


def _sum_before(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))
