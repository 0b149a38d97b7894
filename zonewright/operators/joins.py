"""Joins between a large table and its lookup tables.

None of these force a broadcast of unknown size. Spark broadcasts a lookup if its measured size is small,
and otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.names import ColumnNames, as_list, quoted
from zonewright.functions.times import timestamp_ntz_literal, whole_seconds_between
from zonewright.operators.conditions import JoinCondition, RangePredicate
from zonewright.operators.cuts import SplitPoints, position

Side = Literal["existing", "incoming"]

# Broadcast threshold for joins that compare every pair of rows. Larger lookups are shuffled.
MAX_BROADCAST_BYTES = 16 << 20

_MAX_PARTITIONS = 1 << 24


@dataclass(frozen=True)
class LookupRole:
    """One role of a role-playing lookup: its alias, SQL join condition and join type."""

    alias: str
    on: str
    how: str = "left"


@dataclass(frozen=True)
class JoinInterval:
    """A time window from ``start`` to ``start + length`` that matches events by ``key`` and event time ``at``."""

    key: str
    start: str
    at: str
    length: timedelta


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Hide a join input's or output's partitioning from the planner, without shuffling or merging partitions.

    AQE splits a skewed join key only if both sides come directly from a shuffle and the next operator does not
    rely on that partitioning. Without this, grouping the lookup by the key just before the join, or grouping
    the result by it just after, would keep the hot key in a single task.
    """
    return df.coalesce(_MAX_PARTITIONS)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table with at most ``max_rows`` rows. Larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: ColumnNames | Column, how: str = "left"
) -> DataFrame:
    """Equi-join a lookup, tolerating any amount of key skew in ``df``.

    Pass the result through :func:`allow_skew_split` before grouping it by the same key.
    """
    return df.join(
        allow_skew_split(lookup), on if isinstance(on, Column) else as_list(on), how
    )


def nullable_lookup_join(
    df: DataFrame, lookup: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Perform a left :func:`lookup_join` on a join key that is often null.

    Null keys never match, so they are salted with a hash of ``spread_by`` to avoid sending them all to one task.
    """
    is_null_key = F.col(on).isNull()
    salted = df.withColumn(
        "_spread", F.when(is_null_key, F.hash(spread_by)).otherwise(0)
    )
    return lookup_join(
        salted, lookup.withColumn("_spread", is_null_key.cast("int")), [on, "_spread"]
    ).drop("_spread")


def theta_join(
    df: DataFrame,
    lookup: DataFrame,
    alias: str,
    on: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
    spread_by: str | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Join a lookup of any size, aliased as ``alias``, on an arbitrary SQL condition. Each match produces a row.

    Equality and range predicates are planned as equi-joins. For any other condition, each row is compared
    with the whole lookup, which is broadcast up to ``max_bytes``. A larger lookup is replicated to each shuffle
    partition of ``df``, where it can spill to disk.

    Two arguments tune the plan for equality predicates without affecting results. In a left join, null keys are
    salted with a hash of ``spread_by`` to avoid sending them all to one task. With ``hot_keys=False``, skewed keys
    are not split, and a side that is already partitioned by the join key is not reshuffled.
    """
    parsed = JoinCondition(on, alias, df.columns, lookup.columns)
    condition = F.expr(on)
    aliased_lookup = allow_skew_split(lookup).alias(alias)
    if parsed.has_equality():
        if not hot_keys:
            return df.join(lookup.alias(alias), condition, how)
        if how == "left" and spread_by and parsed.references():
            condition &= _null_salt_condition(parsed.references(), spread_by)
        return allow_skew_split(df.join(aliased_lookup, condition, how))
    if range_predicate := parsed.range():
        row_bin, lookup_bins = _build_range_bins(df, aliased_lookup, range_predicate)
    elif lookup.agg(F.sum(F.octet_length(_row_as_string())) > max_bytes).first()[0]:
        num_bins = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        row_bin = F.pmod(F.hash(_row_as_string()), F.lit(num_bins))
        lookup_bins = F.sequence(F.lit(0), F.lit(num_bins - 1))
    else:
        return df.join(F.broadcast(aliased_lookup), condition, how)
    left = df.select("*", row_bin.alias("_cell"))
    right = aliased_lookup.select("*", F.explode(lookup_bins).alias("_listed_in"))
    return allow_skew_split(
        left.join(right, F.expr("_cell = _listed_in") & condition, how).drop(
            "_cell", "_listed_in"
        )
    )


def _null_salt_condition(
    key_pairs: Sequence[tuple[str, str]], spread_by: str
) -> Column:
    """Build an extra equi-join predicate that salts null keys without changing which rows match."""
    has_null_key = reduce(or_, [F.expr(row_key).isNull() for row_key, _ in key_pairs])
    # Spark only treats the salt as a join key if the other side references the lookup, so a literal 0 won't work.
    lookup_salt = F.expr(key_pairs[0][1]).isNull().cast("int")
    return (
        F.when(has_null_key, F.hash(F.col(spread_by).cast("string"))).otherwise(0)
        == lookup_salt
    )


def _row_as_string() -> Column:
    return F.struct("*").cast("string")


def inner_join(df: DataFrame, lookup: DataFrame, alias: str, on: str) -> DataFrame:
    """Inner join a lookup, dropping unmatched rows."""
    return theta_join(df, lookup, alias, on, "inner")


def left_join(
    df: DataFrame, lookup: DataFrame, alias: str, on: str, spread_by: str | None = None
) -> DataFrame:
    """Left join a lookup, leaving its columns null for unmatched rows."""
    return theta_join(df, lookup, alias, on, "left", spread_by=spread_by)


def role_playing_join(
    df: DataFrame,
    lookup: DataFrame,
    roles: Sequence[LookupRole],
    spread_by: str | None = None,
) -> DataFrame:
    """Join the same lookup once per role. A role's condition may reference earlier roles."""
    for role in roles:
        df = theta_join(df, lookup, role.alias, role.on, role.how, spread_by=spread_by)
    return df


def _build_range_bins(
    df: DataFrame, ranges: DataFrame, predicate: RangePredicate
) -> tuple[Column, Column]:
    """Build bins from the ranges' lower bounds, returning each value's bin and the bins each range overlaps."""
    value, lower, upper = map(F.expr, predicate)
    common_type = (
        df.select(value)
        .union(ranges.select(lower))
        .union(ranges.select(upper))
        .schema[0]
        .dataType
    )
    split_points = SplitPoints.sample(
        ranges, position(lower.cast(common_type)), rows_between=1
    )

    def get_bin(point: Column) -> Column:
        return split_points.stretch_of(position(point.cast(common_type)))

    last_bin = F.when(upper.isNull(), len(split_points.points)).otherwise(
        get_bin(upper)
    )
    return get_bin(value), F.when(
        upper.isNull() | (lower <= upper), F.sequence(get_bin(lower), last_bin)
    )


def range_join(
    df: DataFrame,
    ranges: DataFrame,
    value: str,
    lower: str,
    upper: str,
    keys: ColumnNames = (),
    how: str = "left",
) -> DataFrame:
    """Join each row to the ranges with ``lower <= value < upper`` and equal ``keys``. A null ``upper`` is unbounded.

    Values are binned using the ranges' lower bounds. Each value falls in one bin and each range is exploded
    into every bin it overlaps, which makes this an equi-join for any number of ranges.
    """
    value_bin, range_bins = _build_range_bins(
        df, ranges, RangePredicate(value, lower, upper)
    )
    key_aliases = {key: f"_range_{key}" for key in as_list(keys)}
    binned_ranges = ranges.withColumn(
        "_range_cell", F.explode(range_bins)
    ).withColumnsRenamed(key_aliases)
    condition = (F.col("_cell") == F.col("_range_cell")) & (
        F.col(value) >= F.col(lower)
    )
    condition &= F.col(upper).isNull() | (F.col(value) < F.col(upper))
    for key, range_key in key_aliases.items():
        condition &= F.col(key) == F.col(range_key)
    joined = lookup_join(
        df.withColumn("_cell", value_bin), binned_ranges, condition, how
    )
    return joined.drop("_cell", "_range_cell", *key_aliases.values())


def interval_join(
    starts: DataFrame, events: DataFrame, interval: JoinInterval
) -> DataFrame:
    """Join each start row to the events within its interval, inclusive of both bounds.

    Timestamps are binned by the interval length, and each start row is exploded into its own bin and the next.
    This splits hot keys and limits comparisons to nearby events.
    """

    def get_bin(time_col: str) -> Column:
        return F.floor(
            whole_seconds_between(timestamp_ntz_literal(date.min), time_col)
            / interval.length.total_seconds()
        )

    windows = starts.dropna(subset=interval.start)
    windows = windows.withColumn(
        "_cell",
        F.explode(F.array(get_bin(interval.start), get_bin(interval.start) + 1)),
    )
    pairs = windows.join(
        events.withColumn("_cell", get_bin(interval.at)), [interval.key, "_cell"]
    )
    return pairs.filter(
        F.col(interval.at).between(
            F.col(interval.start), F.col(interval.start) + interval.length
        )
    ).drop("_cell")


def cross_join_dimension(
    df: DataFrame, dimension: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Cross join ``df`` with a dimension, for example to build a dense reporting grid.

    The dimension is broadcast up to ``max_bytes``, and shuffled beyond that.
    """
    return theta_join(df, dimension, "dimension", "true", max_bytes=max_bytes)


def overlay_existing(
    df: DataFrame,
    existing: DataFrame,
    key: ColumnNames,
    columns: Sequence[str],
    prefer: Side | Mapping[str, Side] = "existing",
) -> DataFrame:
    """Coalesce incoming and existing values by key, using the preferred side's value unless it is null.

    Columns are coalesced independently, so an incoming value can be paired with the existing row's source system.
    ``prefer`` may specify a side per column. Duplicate keys in ``existing`` produce multiple output rows.
    """
    key = as_list(key)
    lookup = existing.select(
        F.struct(*map(quoted, key)).alias("_existing_key"),
        F.struct(*map(quoted, columns)).alias("_existing"),
    )

    def coalesce_column(name: str) -> Column:
        sides = {"existing": F.col("_existing")[name], "incoming": F.col(quoted(name))}
        preferred = sides.pop(prefer if isinstance(prefer, str) else prefer[name])
        return F.coalesce(preferred, *sides.values())

    join_conditions = [
        F.col(quoted(name)) == F.col("_existing_key")[name] for name in key
    ]
    joined = allow_skew_split(
        df.join(allow_skew_split(lookup), join_conditions, "left")
    )
    return joined.withColumns({name: coalesce_column(name) for name in columns}).drop(
        *lookup.columns
    )
