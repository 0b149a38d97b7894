"""Ingest lead CSV extracts into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewright.jobs.raw import RawTables
from zonewright.operators.mapping import TargetColumn, fill_unmapped
from zonewright.sources.extracts import (
    LINE_KEY,
    LOAD_DATE_COLUMNS,
    MAX_HEADER_COLUMNS,
    ExtractLanding,
    land_by_header,
)
from zonewright.sources.warehouse import DEV, Environment, Warehouse

# Schema of the leading fields in every line of a lead extract.
EXTRACT_FIELDS = """
    id string, company string, status string, country string, annualrevenue string,
    numberofemployees decimal(38,0), isconverted boolean, lastmodifieddate timestamp_ntz"""

REPORTED_HEADERS = (
    "id",
    "company",
    "lead_status",
    "revenue_",
    "rating",
    "sales_region",
)


def lead_extract_landing(warehouse: Warehouse) -> ExtractLanding:
    """Return the lead extract landing and quarantine tables.

    The landing table is partitioned by load day, and the much smaller quarantine table by month.
    """
    return ExtractLanding(
        StructType.fromDDL(EXTRACT_FIELDS),
        landed=warehouse.table("{Environment}_landing.lead_extract", LOAD_DATE_COLUMNS),
        rejected=warehouse.table(
            "{Environment}_landing.lead_extract_rejected", LOAD_DATE_COLUMNS[:2]
        ),
    )


def land_lead_extracts(
    spark: SparkSession, data_dir: str, environment: Environment = DEV
) -> DataFrame:
    """Ingest the extracts into a typed table partitioned by load day, and return that table.

    Malformed lines are quarantined with their raw text and a reason. Previously ingested lines are skipped.
    """
    landing = lead_extract_landing(environment.open(spark))
    landing.land(RawTables(spark, data_dir).table("extract_lines"))
    return landing.landed.read()


def land_drifting_extracts(
    spark: SparkSession,
    data_dir: str,
    environment: Environment = DEV,
    max_columns: int = MAX_HEADER_COLUMNS,
) -> DataFrame:
    """Ingest the extracts as strings using each file's header, allowing drift in column names, order and count.

    Returns the main fields of every accepted line. Fields missing from a file are null. ``max_columns`` guards
    against headerless files, whose first-row values would each become a column.
    """
    warehouse = environment.open(spark)
    landing_table = warehouse.table("{Environment}_landing.lead_text")
    rejected_table = warehouse.table("{Environment}_landing.lead_text_rejected")
    land_by_header(
        RawTables(spark, data_dir).table("extract_lines"),
        landing_table,
        rejected_table,
        max_columns,
    )
    output_columns = [TargetColumn(name, "VARCHAR") for name in REPORTED_HEADERS]
    return fill_unmapped(landing_table.read(), output_columns).select(
        *LINE_KEY, *REPORTED_HEADERS
    )
