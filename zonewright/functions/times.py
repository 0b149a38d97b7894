"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewright.functions.names import as_column


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal. Using ``F.lit`` directly would apply the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the floor of :func:`seconds_between`."""
    return F.floor(seconds_between(start, end)).cast("long")


def day_of(timestamp: Column | str) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")
