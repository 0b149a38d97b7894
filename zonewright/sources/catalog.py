"""Register stored tables in the Spark catalog so that SQL queries and views can reference them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from zonewright.functions.names import quoted, sql_string_literal
from zonewright.operators.changes import CHANGE_TYPE, DELETE
from zonewright.sources.table import Table, parse_partition_values


def _build_select(schema: StructType, source: str, exprs: Mapping[str, str]) -> str:
    """Build a SELECT for ``schema`` from SQL expressions keyed by lowercase name. Missing columns are null."""
    columns = [
        f"CAST({exprs.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return f"SELECT {', '.join(columns)} FROM {source}"


def _build_same_schema_select(
    table: Table, schema: StructType, folders: Sequence[str]
) -> str:
    """Build a SELECT over folders from a single write, whose files share a schema."""
    pattern = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
    source = f"parquet.{quoted(f'{table.data_path}/{pattern}')} WITH (basePath {sql_string_literal(table.data_path)})"
    exprs = {
        name.lower(): quoted(name)
        for name in table.spark.sql(f"SELECT * FROM {source}").columns
    }
    if len(folders) == 1:
        for name, partition_value in zip(
            table.layout.partition_by, parse_partition_values(folders[0])
        ):
            exprs[name.lower()] = (
                "NULL"
                if partition_value is None
                else sql_string_literal(partition_value)
            )
    return _build_select(schema, source, exprs)


def _build_folder_query(
    table: Table, schema: StructType, folders: Sequence[str]
) -> str:
    # Partition type inference would read "007" as a number, so string partitions are selected individually.
    has_string_partition = any(
        isinstance(schema[name].dataType, StringType)
        for name in table.layout.partition_by
    )
    groups = groupby(
        sorted(folders),
        key=lambda folder: folder if has_string_partition else folder.partition("/")[0],
    )
    selects = [
        _build_same_schema_select(table, schema, list(group)) for _, group in groups
    ]
    return " UNION ALL ".join(selects) or _build_select(schema, "range(0)", {})


def build_table_query(table: Table) -> str:
    """Build a SQL query that reads the table's current version."""
    version = table.version
    base_query = _build_folder_query(table, table.schema, version.folders)
    if not version.recent:
        return base_query
    changes_query = _build_folder_query(
        table, table.schema.add(CHANGE_TYPE, "string"), [version.recent]
    )
    columns = ", ".join(map(quoted, table.schema.names))
    return f"""
        WITH stored AS ({base_query}), recent AS ({changes_query})
        SELECT {columns} FROM stored ANTI JOIN recent USING ({", ".join(map(quoted, version.key))})
        UNION ALL
        SELECT {columns} FROM recent WHERE {CHANGE_TYPE} <> {sql_string_literal(DELETE)}
    """


def replace_view(spark: SparkSession, name: str, query: str, root: str) -> None:
    """Create or replace the view ``database.view``, creating the database under ``root`` if needed."""
    database = name.partition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(f'{root}/_catalog/{database}')}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
