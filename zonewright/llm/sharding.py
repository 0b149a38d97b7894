"""Deterministic shuffling into evenly sized shards, using only built-in Spark functions.

Rows are numbered 0 to n - 1 and permuted by a keyed Feistel network. A row's shard and slot are the remainder and
quotient of its new position divided by the shard count, so they can be computed from its row number and vice versa.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewright.functions.names import ColumnNames, as_list, quoted
from zonewright.llm.expressions import nested_literal


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of 0 to ``size - 1``, determined by ``seed``.

    The network permutes the smallest near-square grid with at least ``size`` cells (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002). Out-of-range results are mapped back by cycle walking.
    The walk is bounded by the number of spare cells, so it needs no arbitrary iteration limit.
    """

    size: int
    seed: int = 0
    double_rounds: int = 4

    def position_of(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""
        return self._walk(index, backwards=False)

    def number_at(self, position: Column) -> Column:
        """Return the original index at ``position`` by inverting the permutation."""
        return self._walk(position, backwards=True)

    @property
    def _grid(self) -> tuple[int, int]:
        width = math.isqrt(max(0, self.size - 1)) + 1
        return max(1, -(-self.size // width)), width

    def _network(self, cell: Column, backwards: bool) -> Column:
        height, width = self._grid

        def mix(
            value: Column, modulus: int, other_half: Column, step: Column
        ) -> Column:
            shift = F.pmod(
                F.xxhash64(other_half, step, F.lit(self.seed).cast("long")),
                F.lit(modulus),
            )
            return F.pmod(value - shift if backwards else value + shift, F.lit(modulus))

        def apply_round(acc: Column, step: Column) -> Column:
            row = F.when(
                step % 2 == 0, mix(acc["row"], height, acc["column"], step)
            ).otherwise(acc["row"])
            column = F.when(
                step % 2 == 1, mix(acc["column"], width, acc["row"], step)
            ).otherwise(acc["column"])
            return F.struct(row.alias("row"), column.alias("column"))

        steps = sorted(range(2 * self.double_rounds), reverse=backwards)
        start = F.struct(
            _integer_divide(cell, width).alias("row"), (cell % width).alias("column")
        )
        return F.aggregate(
            F.lit(steps),
            start,
            apply_round,
            lambda acc: acc["row"] * width + acc["column"],
        )

    def _walk(self, start: Column, backwards: bool) -> Column:
        walk_steps = F.sequence(F.lit(0), F.lit(math.prod(self._grid) - self.size))

        def advance(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                self._network(cell, backwards)
            )

        def cycle_walk(cell: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(walk_steps, cell, advance)
            )

        return F.transform(
            F.array(self._network(start.cast("long"), backwards)), cycle_walk
        )[0]


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))


def _number_rows_by_hash(
    df: DataFrame, key_columns: list[str], range_bits: int
) -> tuple[DataFrame, int]:
    """Number rows in key-hash order, returning a DataFrame of ``row`` (struct) and ``number``, and the row count.

    Rows are ranked within hash ranges, and only one count per range is collected to the driver. Rows with a
    null key are distributed by a hash of all columns, which also breaks ties between equal keys.
    """

    def get_range(hash_value: Column) -> Column:
        return (
            (F.shiftright(hash_value, 64 - range_bits) + (1 << range_bits - 1)).cast(
                "int"
            )
        ).alias("range")

    key_hash = F.xxhash64(*key_columns)
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    has_key = reduce(and_, [F.col(column).isNotNull() for column in key_columns])
    # Count rows with non-null keys separately so that their scan is pruned to the key columns.
    ranges_df = (
        df.filter(has_key)
        .select(get_range(key_hash))
        .union(df.filter(~has_key).select(get_range(row_hash)))
    )
    counts = dict(ranges_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (counts.get(range_id, 0) for range_id in range(1 << range_bits)), initial=0
        )
    )

    sort_hash = F.when(has_key, key_hash).otherwise(row_hash)
    hashed_df = df.select(
        F.struct("*").alias("row"), sort_hash.alias("hash"), row_hash.alias("tie")
    )
    offset = nested_literal(offsets, "array<long>")[F.col("range")]
    row_number = (
        offset
        + F.row_number().over(Window.partitionBy("range").orderBy("hash", "tie"))
        - 1
    )
    return (
        hashed_df.select("*", get_range(F.col("hash"))).select(
            "row", row_number.alias("number")
        ),
        offsets[-1],
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: ColumnNames = "doc_id",
    range_bits: int = 13,
) -> DataFrame:
    """Add ``row_number`` and the shuffled ``shard`` and ``slot``, replacing existing columns with those names.

    Shard sizes differ by at most one row, and slots within a shard are consecutive from 0. The result depends
    on the rows and ``seed`` but not on partitioning, and the shuffled order is the same for any ``num_shards``.
    ``key`` should be unique, but duplicate rows and rows with a null key still get distinct slots.

    Row numbering runs in up to ``2 ** range_bits`` tasks; this does not affect the result. The keys are read
    twice, so ``df`` must be deterministic.
    """
    numbered_df, row_count = _number_rows_by_hash(df, as_list(key), range_bits)
    position = FeistelPermutation(row_count, seed).position_of(F.col("number"))
    passthrough_columns = [
        name
        for name in df.columns
        if name.lower() not in ("row_number", "shard", "slot")
    ]
    return numbered_df.withColumn("position", position).select(
        *[F.col(f"row.{quoted(name)}") for name in passthrough_columns],
        F.col("number").alias("row_number"),
        (F.col("position") % num_shards).cast("int").alias("shard"),
        _integer_divide(F.col("position"), num_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
