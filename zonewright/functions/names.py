"""Helpers for normalizing user-supplied column names and quoting them for SQL."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Convert a single column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning existing expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_name(name: str) -> str:
    """Lowercase a name and replace each run of non-word characters with one underscore, without trimming."""
    return re.sub(r"\W+", "_", name.lower())


def clean_header(name: Column) -> Column:
    """Normalize names stored as column values, such as CSV header fields, like :func:`clean_name`."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}_]+", "_")


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names that occur more than once, in sorted order."""
    return sorted(name for name, count in Counter(names).items() if count > 1)
