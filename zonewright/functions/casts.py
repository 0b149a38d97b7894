"""Warehouse type parsing and string casts with explicitly defined input formats."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from zonewright.errors import SchemaError
from zonewright.functions.names import as_column
from zonewright.functions.text import lower_trim

MAX_DECIMAL_PRECISION = 38

# Accepted string formats for booleans, numbers and timestamps.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")
NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,9})?)?\z"

# Warehouse type names that Spark does not support or interprets differently. Any length suffix is ignored.
_WAREHOUSE_TYPES = {
    **dict.fromkeys(["VARCHAR", "CHAR", "TEXT"], StringType()),
    **dict.fromkeys(["FLOAT", "REAL", "DOUBLE PRECISION"], DoubleType()),
    **dict.fromkeys(["TIMESTAMP", "TIMESTAMP_NTZ", "DATETIME"], TimestampNTZType()),
    **dict.fromkeys(["TIMESTAMP_LTZ", "TIMESTAMP_TZ"], TimestampType()),
}
_TYPE_NAME_PATTERN = re.compile(
    r"(\w+(?: \w+)?)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?"
)


def parse_spark_type(declared_type: str) -> DataType:
    """The Spark type of a declared one: ``VARCHAR``, ``NUMBER(p,s)``, ``TIMESTAMP_NTZ(9)`` or Spark's own."""
    match = _TYPE_NAME_PATTERN.fullmatch(declared_type.strip().upper())
    name, precision, scale = match.groups() if match else (None, None, None)
    if name in ("NUMBER", "NUMERIC", "DECIMAL"):
        return DecimalType(int(precision or MAX_DECIMAL_PRECISION), int(scale or 0))
    if name in _WAREHOUSE_TYPES:
        return _WAREHOUSE_TYPES[name]
    try:
        return DataType.fromDDL(f"value {declared_type}")["value"].dataType
    except ParseException as error:
        raise SchemaError(f"unknown data type {declared_type!r}") from error


def read_number(
    text: Column | str, digits: int = MAX_DECIMAL_PRECISION, scale: int = 0
) -> Column:
    """Parse signed decimal or scientific notation with HALF_UP rounding. Return null if invalid or on overflow."""
    trimmed = F.trim(text)
    decimal_type = DecimalType(digits, scale)
    # Short-circuit tiny values: Spark would expand 1e-999999999 digit by digit before rounding it to 0.
    rounds_to_zero = F.abs(trimmed.try_cast("double")) < 10.0 ** (-scale - 1)
    number = F.when(rounds_to_zero, F.lit(0).cast(decimal_type)).otherwise(
        trimmed.try_cast(decimal_type)
    )
    return F.when(trimmed.rlike(NUMBER_PATTERN), number)


def read_flag(text: Column | str) -> Column:
    """Parse a boolean string case-insensitively. Return null for unrecognized values."""
    normalized = lower_trim(text)
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def read_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time, truncated to microseconds. Return null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def try_cast_string(text: Column | str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null where the cast fails."""
    if isinstance(data_type, DecimalType):
        return read_number(text, data_type.precision, data_type.scale)
    if isinstance(data_type, BooleanType):
        return read_flag(text)
    if isinstance(data_type, TimestampNTZType):
        return read_timestamp(text)
    return as_column(text).try_cast(data_type)
