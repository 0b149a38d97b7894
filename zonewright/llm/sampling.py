"""Deterministic, size-bounded sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def is_sampled(key: Column | str, fraction: Column | float) -> Column:
    """Return a predicate that selects about ``fraction`` of the ``key`` values, based only on their hash."""
    return F.pmod(
        F.xxhash64(key, F.lit("sample")), F.lit(_HASH_RANGE)
    ) < fraction * float(_HASH_RANGE)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows, deduplicated on ``key`` and ordered by its hash.

    Rows are filtered map-side, so only about ``max_rows`` are shuffled. Pass ``row_count`` if the size of
    ``df`` is already known, to avoid counting it.
    """
    fraction = max_rows / max(1, df.count() if row_count is None else row_count)
    return (
        df.filter(is_sampled(key, fraction))
        .dropDuplicates([key])
        .orderBy(F.xxhash64(key))
        .limit(max_rows)
    )
