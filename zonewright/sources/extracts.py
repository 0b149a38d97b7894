"""Ingest CSV extracts into landing tables and quarantine malformed lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from zonewright.errors import SchemaError
from zonewright.functions.csv_lines import csv_fields
from zonewright.functions.names import clean_header
from zonewright.functions.times import day_of
from zonewright.operators.joins import lookup_join
from zonewright.run import Run
from zonewright.sources.scratch import materialize, materialized
from zonewright.sources.table import Table

# Schema of a raw line. Line 1 is the file header; rows with the same file name and line number are duplicates.
LINE_SCHEMA = "file_name string, line_no int, arrived_at timestamp_ntz, body string"
LINE_KEY = ["file_name", "line_no"]
LOAD_DATE_COLUMNS = ["partition_year", "partition_month", "partition_day"]
MAX_HEADER_COLUMNS = 5_000

# Required format of raw values, by data type.
_TYPE_PATTERNS = {
    DecimalType: r"\A\d{1,38}\z",
    BooleanType: r"(?i)\A(true|false)\z",
    TimestampNTZType: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}


def _derive_load_date_columns(arrived_at: str) -> dict[str, Column]:
    date_part_fns = (F.year, F.month, F.day)
    return {
        name: fn(day_of(arrived_at)).cast("decimal(38,0)")
        for name, fn in zip(LOAD_DATE_COLUMNS, date_part_fns)
    }


def _cast_field(raw_value: Column, field: StructField) -> Column:
    cast_value = raw_value.try_cast(field.dataType)
    has_scale = isinstance(field.dataType, DecimalType) and field.dataType.scale > 0
    pattern = None if has_scale else _TYPE_PATTERNS.get(type(field.dataType))
    return F.when(raw_value.rlike(pattern), cast_value) if pattern else cast_value


def _parse_error_reason() -> Column:
    return F.when(F.col("body").isNull(), "null_body").when(
        F.col("fields").isNull(), "broken_quoting"
    )


def parse_by_position(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line's leading fields into a typed ``record``, and set ``reason`` on rejected lines."""
    raw_values = {
        field.name: F.get("fields", index) for index, field in enumerate(schema)
    }
    record = F.struct(
        *[
            _cast_field(raw_values[field.name], field).alias(field.name)
            for field in schema
        ]
    )
    reason = _parse_error_reason().when(
        F.size("fields") < len(schema), "too_few_fields"
    )
    for name, raw_value in raw_values.items():
        reason = reason.when(
            raw_value.isNotNull() & F.col("record")[name].isNull(), f"malformed_{name}"
        )
    tokenized_df = lines_df.filter("line_no <> 1").withColumn(
        "fields", csv_fields("body")
    )
    return (
        tokenized_df.withColumn("record", record)
        .withColumn("reason", reason)
        .drop("fields")
    )


@dataclass(frozen=True)
class ExtractLanding:
    """A typed landing table and its quarantine table, partitioned by ``LOAD_DATE_COLUMNS``.

    Each data line is written exactly once, to one of the two tables.
    """

    declared: StructType
    landed: Table
    rejected: Table

    def land(self, lines_df: DataFrame, run: Run | None = None) -> None:
        """Ingest the lines that have not been loaded yet."""
        with materialized(self.new_lines(lines_df)) as parsed_df:
            self.store(parsed_df, run)

    def new_lines(self, lines_df: DataFrame) -> DataFrame:
        """Deduplicate and parse the data lines that are not already in either table.

        Duplicate lines share an arrival time, so only the partitions for this batch's load dates are scanned.
        """
        lines_df = lines_df.distinct()
        file_columns = ((self.landed, "input_file_name"), (self.rejected, "file_name"))
        existing_tables = [
            (table, column) for table, column in file_columns if table.exists
        ]
        if existing_tables:
            load_dates = [
                row[0]
                for row in lines_df.select(day_of("arrived_at")).distinct().collect()
            ]
            partition_filter = F.make_date(
                *[F.col(name).cast("int") for name in LOAD_DATE_COLUMNS]
            ).isin(load_dates)
            for table, file_column in existing_tables:
                existing_keys_df = (
                    table.read()
                    .filter(partition_filter)
                    .select(file_column, "line_no")
                    .toDF(*LINE_KEY)
                )
                lines_df = lines_df.join(existing_keys_df, LINE_KEY, "left_anti")
        return parse_by_position(lines_df, self.declared)

    def store(self, parsed_df: DataFrame, run: Run | None = None) -> None:
        """Append the output of :meth:`new_lines` to the landing and quarantine tables, reading it once per table."""
        dated_df = parsed_df.withColumns(_derive_load_date_columns("arrived_at"))
        self.rejected.append(dated_df.filter("reason IS NOT NULL").drop("record"), run)
        valid_df = dated_df.filter("reason IS NULL").selectExpr(
            "file_name AS input_file_name",
            "line_no",
            "record.*",
            "arrived_at AS load_datetime",
            *LOAD_DATE_COLUMNS,
        )
        self.landed.append(valid_df, run)


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each readable header into normalized ``names``, with a ``collide`` flag for duplicate names."""
    names = F.transform(
        csv_fields("body"), lambda name: clean_header(F.coalesce(name, F.lit("")))
    )
    headers_df = (
        lines_df.filter("line_no = 1")
        .select("file_name", names.alias("names"))
        .filter("names IS NOT NULL")
    )
    return materialize(
        headers_df.withColumn(
            "collide", F.size(F.array_distinct("names")) < F.size("names")
        )
    )


def _collect_header_columns(headers_df: DataFrame, max_columns: int) -> list[str]:
    """Collect the distinct column names from valid headers, ordered by their earliest position."""
    names_df = (
        headers_df.filter("NOT collide")
        .select(F.posexplode("names").alias("place", "name"))
        .filter("name <> ''")
    )
    rows = (
        names_df.groupBy("name")
        .min("place")
        .orderBy("min(place)", "name")
        .limit(max_columns + 1)
        .collect()
    )
    if len(rows) > max_columns:
        raise SchemaError(
            f"the headers name more than {max_columns} columns; do some files lack a header?"
        )
    return [row["name"] for row in rows]


def land_by_header(
    lines_df: DataFrame,
    target: Table,
    quarantine: Table,
    max_columns: int = MAX_HEADER_COLUMNS,
) -> None:
    """Overwrite ``target`` from files with schema drift, loading string columns matched by normalized header name.

    The table contains the union of the columns in all valid headers. Source fields named ``file_name`` or
    ``line_no`` are stored as ``field-file_name`` or ``field-line_no``, which cannot collide with a normalized name.
    Exceeding ``max_columns`` distinct names fails the load, since it suggests that some files have no header.
    """
    lines_df = lines_df.distinct()
    headers_df = _parse_headers(lines_df)
    reason = F.coalesce(
        F.when(F.col("names").isNull(), "no_readable_header").when(
            F.col("collide"), "colliding_header_names"
        ),
        _parse_error_reason().when(
            F.size("fields") != F.size("names"), "wrong_field_count"
        ),
    )
    tokenized_df = lookup_join(lines_df, headers_df, "file_name").withColumn(
        "fields", csv_fields("body")
    )
    validated_df = tokenized_df.withColumn("reason", reason)
    record = F.when(F.col("reason").isNull(), F.map_from_arrays("names", "fields"))
    names = _collect_header_columns(headers_df, max_columns)
    columns = [
        F.col("record")[name].alias(f"field-{name}" if name in LINE_KEY else name)
        for name in names
    ]
    with materialized(
        validated_df.select(*lines_df.columns, "reason", record.alias("record"))
    ) as parsed_df:
        quarantine.replace(parsed_df.filter("reason IS NOT NULL").drop("record"))
        target.replace(
            parsed_df.filter("reason IS NULL AND line_no <> 1").select(
                *LINE_KEY, *columns
            )
        )
