"""Deterministic surrogate keys and row hashes, computed only from a row's own values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewright.functions.names import as_column, quoted

# Spark truncates JSON timestamps to milliseconds by default.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def hash_key(
    *columns: Column | str, separator: str = "-", null_token: str = "_null_"
) -> Column:
    """Build a surrogate key: the hex MD5 of the columns, cast to strings and joined by ``separator``.

    Nulls become ``null_token`` because ``concat_ws`` would skip them. Values containing the separator
    can collide, e.g. ``('a-b', 'c')`` and ``('a', 'b-c')``; use a different separator for such columns.
    """
    string_columns = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_token))
        for column in columns
    ]
    return F.md5(F.concat_ws(separator, *string_columns))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, so wide rows can be compared without shuffling them."""
    row_struct = F.expr(f"struct({', '.join(map(quoted, columns))})")
    return F.unhex(F.sha2(F.to_json(row_struct, LOSSLESS_JSON_OPTIONS), 256))
