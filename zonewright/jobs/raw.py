"""Raw table readers and conventions shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.errors import MissingTableError
from zonewright.functions.names import ColumnNames, as_list
from zonewright.jobs.schemas import ENTITIES, declared_schema, working_schema
from zonewright.operators.changes import LatestVersions
from zonewright.operators.history import History
from zonewright.operators.mapping import union_sources
from zonewright.operators.staging import get_latest_per_key, select_staging_columns
from zonewright.plans.models import StagingSpec, staging_model
from zonewright.sources.folders import Folder
from zonewright.sources.landing import (
    ARRIVAL_DAY,
    LOADED_AT,
    check_schema,
    to_storage_schema,
)
from zonewright.sources.warehouse import Warehouse
from zonewright.streaming.feeds import read_file_stream

RowFilter = Callable[[DataFrame], DataFrame]

UPDATED_AT = "sfk_record_update_dt"
# Columns that order the landed versions of a record. Nulls sort lowest.
VERSION_ORDER = (UPDATED_AT, LOADED_AT, "row_seq")

# Entity -> (source system, source table name).
ENTITY_SOURCES = {
    "lead": ("sfdc", "salesforce_lead"),
    "legacy_lead": ("legacy", "legacy_lead"),
    "prospect": ("marketing", "marketing_prospect"),
    "account": ("sfdc", "salesforce_account"),
    "activity": ("sfdc", "salesforce_activity"),
    "user": ("sfdc", "salesforce_user"),
}

# Small lookup tables that models read directly, without staging.
REFERENCE_TABLES = ("currency_rates", "size_bands")

# Funnel milestones in their expected order, each mapped to its date column on the lead.
MILESTONES = {
    "created": "createddate",
    "mal": "maldate__c",
    "mql": "mqldate__c",
    "sal": "saldate__c",
    "converted": "converteddate",
}


def latest(landing: DataFrame) -> DataFrame:
    """Deduplicate landed rows to the latest version of each record, dropping rows with a null id."""
    return get_latest_per_key(landing.filter("id IS NOT NULL"), "id", VERSION_ORDER)


def landing_name(entity: str) -> str:
    """Return the name of an entity's landing table in the warehouse."""
    return f"{{Environment}}_landing.{entity}"


def staging_name(entity: str) -> str:
    """Return the name of the staging model that exposes an entity's current records."""
    return f"{{Environment}}_staging.{entity}"


def is_live() -> Column:
    """Return a predicate that excludes soft-deleted records. Apply it to latest versions only."""
    return F.expr("isdeleted IS NOT TRUE")


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables in a folder. A landing table in ``warehouse`` takes precedence over the raw files."""

    spark: SparkSession
    folder: str
    filters: Sequence[tuple[str, RowFilter]] = ()
    warehouse: Warehouse | None = None

    def narrowed(
        self, row_filter: RowFilter, entities: ColumnNames = ENTITIES
    ) -> RawTables:
        """Return a copy that filters the landed rows of ``entities``, e.g. to those available as of a given load."""
        return replace(
            self,
            filters=[
                *self.filters,
                *[(entity, row_filter) for entity in as_list(entities)],
            ],
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its working schema: the declared columns that jobs reference by name."""
        return self.spark.read.schema(to_storage_schema(working_schema(name))).parquet(
            self.located(name)
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table with the merged schema of all its files."""
        return self.spark.read.option("mergeSchema", True).parquet(self.located(name))

    def located(self, name: str) -> str:
        """Return a table's path, raising :class:`MissingTableError` if it does not exist."""
        if not Folder(self.spark, self.folder).holds(f"{name}.parquet"):
            raise MissingTableError(f"{self.folder} has no table {name}")
        return self._path(name)

    def landing(self, entity: str, all_columns: bool = False) -> DataFrame:
        """Read an entity's landed rows with the working schema, or with all columns after schema validation."""
        name = f"{entity}_landing"
        stored_table = self.warehouse and self.warehouse.table(landing_name(entity))
        if stored_table and stored_table.exists:
            columns = [*working_schema(name).names, *stored_table.layout.partition_by]
            df = (
                stored_table.read()
                if all_columns
                else select_staging_columns(stored_table.read(), columns)
            )
        else:
            df = self.as_delivered(name) if all_columns else self.table(name)
        if all_columns:
            check_schema(df.schema, declared_schema(name))
        for filter_entity, row_filter in self.filters:
            if filter_entity == entity:
                df = row_filter(df)
        return df

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with the same columns as :meth:`table`."""
        return read_file_stream(
            self.spark, self._path(name), to_storage_schema(working_schema(name))
        )

    def landing_stream(self, entity: str) -> DataFrame:
        """Read an entity's landed rows as a stream."""
        return self.stream(f"{entity}_landing")

    def latest(self, entity: str) -> DataFrame:
        """Return the latest version of each of an entity's records, including soft-deleted ones."""
        return latest(self.landing(entity))

    def history(self, entity: str, all_columns: bool = False) -> History:
        """Return the full version history of an entity's records."""
        return History(self.landing(entity, all_columns), "id", VERSION_ORDER)

    def staged(self, entity: str, all_columns: bool = False) -> DataFrame:
        """Return an entity's staging model: the latest versions with lineage columns."""
        return self.staging_source(entity, all_columns).rows

    def staging_source(self, entity: str, all_columns: bool = False) -> LatestVersions:
        """Return :meth:`staged` as a source that an incremental load can filter by watermark."""
        stage = partial(
            staging_model,
            spec=StagingSpec(*ENTITY_SOURCES[entity], "id", VERSION_ORDER),
        )
        return LatestVersions(
            self.landing(entity, all_columns).drop(ARRIVAL_DAY), stage, UPDATED_AT
        )

    def deliveries(self) -> DataFrame:
        """Union all landing tables, selecting ``table_name``, the id as a string and the ``VERSION_ORDER`` columns."""
        return union_sources(
            self.landing(entity).selectExpr(
                f"'{entity}_landing' AS table_name", "string(id) AS id", *VERSION_ORDER
            )
            for entity in ENTITIES
        )

    def attach_to(self, warehouse: Warehouse, all_columns: bool = True) -> Warehouse:
        """Register each entity as ``{Environment}_landing.<entity>`` and ``{Environment}_staging.<entity>``.

        Both read the environment's landing table if it exists, and otherwise the raw files. The file listing is
        cached when a name is first read, so all models in a run see the same batches.
        """
        raw = replace(self, warehouse=warehouse)
        for entity in ENTITIES:
            warehouse.define(
                landing_name(entity), cache(partial(raw.landing, entity, all_columns))
            )
            warehouse.define(
                staging_name(entity),
                cache(partial(raw.staging_source, entity, all_columns)),
            )
        for name in REFERENCE_TABLES:
            warehouse.define(name, partial(raw.table, name))
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
