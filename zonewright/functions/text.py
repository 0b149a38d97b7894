"""String normalization for comparing values that are formatted differently across source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewright.functions.names import as_column

MIN_PHONE_DIGITS = 7


def null_if_empty(value: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(value, F.lit(""))


def is_not_blank(value: Column | str) -> Column:
    """Return false for null, empty or space-only strings and true otherwise. The result is never null."""
    return F.coalesce(F.trim(value) != "", F.lit(False))


def lower_trim(value: Column | str) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return F.lower(F.trim(value))


def match_key(value: Column | str) -> Column:
    """Apply :func:`lower_trim` and replace empty strings with null, so blanks never match each other."""
    return null_if_empty(lower_trim(value))


def phone_key(value: Column | str) -> Column:
    """Extract the digits of a phone number. Return null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def words_only(value: Column | str) -> Column:
    """Normalize a string to lowercase alphanumeric words separated by single spaces, preserving accents."""
    return F.trim(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]+", " "))


def trigrams(value: Column | str) -> Column:
    """Return the distinct character trigrams, or null for strings shorter than three code points."""
    text = as_column(value)
    start_positions = F.sequence(F.lit(1), F.length(text) - 2)
    ngrams = F.transform(start_positions, lambda start: text.substr(start, F.lit(3)))
    return F.when(F.length(text) >= 3, F.array_distinct(ngrams))
