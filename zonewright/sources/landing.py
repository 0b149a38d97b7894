"""Landing tables that store raw data and enforce a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from zonewright.errors import SchemaError
from zonewright.functions.names import ColumnNames, quoted
from zonewright.functions.times import day_of
from zonewright.operators.quality import split_by_rules
from zonewright.run import Run
from zonewright.session import create_small_dataframe
from zonewright.sources.table import Table
from zonewright.sources.warehouse import Warehouse

MAX_LENGTH = "max_length"

# The load timestamp column, and the derived date column that can be used to partition a landing table.
LOADED_AT = "load_datetime"
ARRIVAL_DAY = "load_day"


def _to_storage_field(field: StructField) -> StructField:
    """Convert a field for storage. Parquet has no VARCHAR type, so the length limit is kept in column metadata."""
    if isinstance(field.dataType, VarcharType):
        return StructField(
            field.name, StringType(), metadata={MAX_LENGTH: field.dataType.length}
        )
    return StructField(field.name, field.dataType)


def to_storage_schema(declared_schema: StructType) -> StructType:
    """Convert a declared schema for storage, making all columns nullable and replacing VARCHAR with STRING."""
    return StructType([_to_storage_field(field) for field in declared_schema])


def check_schema(actual_schema: StructType, declared_schema: StructType) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_type}"
        for field in to_storage_schema(declared_schema)
        if (actual_type := actual_types.get(field.name.lower(), "missing"))
        != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def _prepare_delivery(
    df: DataFrame, declared_schema: StructType, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Conform a batch to the storage schema and split it into valid rows and ``VARCHAR(n)`` violations."""
    check_schema(df.schema, declared_schema)
    schema = to_storage_schema(declared_schema)
    declared_names = {name.lower() for name in declared_schema.names}
    length_rules = {
        f"{field.name}_too_long": F.length(quoted(field.name))
        > field.metadata[MAX_LENGTH]
        for field in schema
        if MAX_LENGTH in field.metadata
    }
    extra_fields = [
        field for field in df.schema if field.name.lower() not in declared_names
    ]
    valid_df, rejected_df = split_by_rules(
        df.to(StructType(schema.fields + extra_fields)), length_rules
    )
    if ARRIVAL_DAY in table.layout.partition_by:
        valid_df = valid_df.withColumn(ARRIVAL_DAY, day_of(LOADED_AT))
    # isEmpty() reads only the VARCHAR columns and usually avoids a second scan of the remaining columns.
    return valid_df, rejected_df.limit(0) if rejected_df.isEmpty() else rejected_df


def create_landing_table(
    warehouse: Warehouse,
    name: str,
    declared_schema: StructType,
    df: DataFrame | None = None,
    partition_by: ColumnNames = (),
) -> Table:
    """Create or replace a landing table with the declared columns, all nullable, and load ``df`` into it.

    Missing columns or type mismatches raise :class:`SchemaError`. Extra columns follow the declared ones. Rows are
    stored unchanged, except that those exceeding a ``VARCHAR(n)`` limit are quarantined in ``<name>_rejected``.
    """
    table = warehouse.table(name, partition_by)
    if df is None:
        df = create_small_dataframe(
            warehouse.spark, [], to_storage_schema(declared_schema)
        )
    valid_df, rejected_df = _prepare_delivery(df, declared_schema, table)
    warehouse.table(f"{name}_rejected").replace(rejected_df)
    table.replace(valid_df)
    return table


def land_delivery(
    warehouse: Warehouse,
    name: str,
    declared_schema: StructType,
    df: DataFrame,
    run: Run,
) -> None:
    """Idempotently append a batch to a landing table partitioned by load date. See :func:`create_landing_table`."""
    table = warehouse.table(name, ARRIVAL_DAY)
    if not table.has_taken(run):
        valid_df, rejected_df = _prepare_delivery(df, declared_schema, table)
        pending_write = table.prepare_append(valid_df)
        warehouse.table(f"{name}_rejected").append(rejected_df, run)
        table.commit(pending_write, run)
