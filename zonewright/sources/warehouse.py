"""Name resolution for the tables, models and views of a warehouse environment."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonewright.errors import ConcurrentLoadError, MissingTableError
from zonewright.functions.names import ColumnNames, quoted
from zonewright.operators.changes import Source, read_full_source
from zonewright.operators.mapping import select_curated_columns
from zonewright.run import substitute_environment
from zonewright.sources.catalog import replace_view, build_table_query
from zonewright.sources.folders import Folder
from zonewright.sources.scratch import get_shared_folder
from zonewright.sources.table import Table

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


def _read_projection(warehouse: Warehouse, view: Mapping[str, Any]) -> DataFrame:
    return select_curated_columns(
        warehouse.read(view["table"]), view["columns"], view["renames"]
    )


# Readers that evaluate a stored view definition, by view kind. The module that runs models registers its own.
VIEW_READERS = {"projection": _read_projection}


class Warehouse:
    """A single environment of the warehouse stored under ``root``.

    Names are case-insensitive, take the form ``schema.table``, and may contain an ``{Environment}`` placeholder.
    Unqualified names, such as model names, resolve to the schema named after the environment.
    ``catalog_prefix`` namespaces this warehouse's views when several warehouses share the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        catalog_prefix: str = "",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.environment = environment
        self._catalog_prefix = catalog_prefix
        self._definitions: dict[str, Callable[[], Source]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, environment: str = "dev") -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        name = f"zonewright_{uuid.uuid4().hex[:12]}"
        return cls(
            spark,
            f"{get_shared_folder(spark)}/{name}",
            environment,
            catalog_prefix=f"{name}_",
        )

    def reopened(self, environment: str | None = None) -> Warehouse:
        """Reopen the warehouse with only its persisted state, optionally in another environment."""
        return Warehouse(
            self.spark, self.root, environment or self.environment, self._catalog_prefix
        )

    def fork(self) -> Warehouse:
        """Return a copy that shares storage, in which models can be redefined without affecting this instance."""
        forked = self.reopened()
        forked._definitions.update(self._definitions)
        return forked

    def resolve(self, name: str) -> str:
        """Return the fully qualified, lowercase name for this environment."""
        qualified_name = substitute_environment(name.strip(), self.environment)
        if "." not in qualified_name:
            qualified_name = f"{self.environment}.{qualified_name}"
        if not _TABLE_NAME_PATTERN.fullmatch(qualified_name):
            raise MissingTableError(f"{qualified_name!r} is not a table name")
        return qualified_name.lower()

    def path(self, name: str) -> str:
        """Return the storage path for a name."""
        return f"{self.root}/{self.resolve(name).replace('.', '/')}"

    def catalog_name(self, name: str) -> str:
        """Return the Spark catalog identifier of a published table or view."""
        schema_name, _, table_name = self.resolve(name).rpartition(".")
        return f"{self._catalog_prefix}{schema_name.replace('.', '_')}.{table_name}"

    def table(self, name: str, partition_by: ColumnNames = ()) -> Table:
        """Open the named table, which need not exist yet."""

        def refresh_catalog_view(table: Table) -> None:
            if self.spark.catalog.tableExists(self.catalog_name(name)):
                self._publish(name, build_table_query(table))

        return Table(
            self.spark, self.path(name), partition_by, on_commit=refresh_catalog_view
        )

    def define(self, name: str, build_fn: Callable[[], Source]) -> None:
        """Register a model without materializing it. Each reader computes only the columns that it uses."""
        self._definitions[self.resolve(name)] = build_fn

    def read(self, name: str) -> DataFrame:
        """Read by name, checking registered models, then stored views and tables, then the Spark catalog."""
        return read_full_source(self.source(name))

    def source(self, name: str) -> Source:
        """Like :meth:`read`, but return a source that an incremental load can filter by high-water mark."""
        qualified_name = self.resolve(name)
        if qualified_name in self._definitions:
            return self._definitions[qualified_name]()
        table, (_, view) = self.table(name), self._stored_view(name)
        if view and view["after_version"] == _get_version_number(table):
            return VIEW_READERS[view["kind"]](self, view["definition"])
        if table.exists:
            return table.read()
        for candidate in (
            self.catalog_name(name),
            substitute_environment(name, self.environment),
        ):
            if self.spark.catalog.tableExists(candidate):
                return self.spark.table(candidate)
        raise MissingTableError(
            f"there is no table, model or view called {qualified_name}"
        )

    def publish(self, table_name: str) -> None:
        """Register a stored table in the Spark catalog as a view that is refreshed on every commit."""
        self._publish(table_name, build_table_query(self.table(table_name)))

    def publish_view(
        self,
        name: str,
        table_name: str,
        columns: Sequence[str],
        renames: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace a view of a stored table, in both the warehouse and the Spark catalog.

        The view is not materialized, so it reflects later loads.
        """
        view = {"table": table_name, "columns": columns, "renames": dict(renames or {})}
        if self.store_view(
            name, "projection", view
        ) or not self.spark.catalog.tableExists(self.catalog_name(name)):
            select_exprs = [
                f"{quoted(column)} AS {quoted(view['renames'].get(column, column))}"
                for column in columns
            ]
            self.publish(table_name)
            self._publish(
                name,
                f"SELECT {', '.join(select_exprs)} FROM {self.catalog_name(table_name)}",
            )

    def store_view(self, name: str, kind: str, definition: Mapping[str, Any]) -> bool:
        """Persist a view definition whose ``kind`` is in ``VIEW_READERS``. Return False if it is unchanged.

        The view shadows a stored table of the same name until that table's next commit.
        """
        latest_number, existing_view = self._stored_view(name)
        payload = json.dumps(
            {
                "kind": kind,
                "definition": definition,
                "after_version": _get_version_number(self.table(name)),
            }
        )
        if json.loads(payload) == existing_view:
            return False
        if not self._view_folder(name).publish_text(
            f"{latest_number + 1}.json", payload
        ):
            raise ConcurrentLoadError(
                f"another job has changed the view {name}; run this one again"
            )
        return True

    def _view_folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path(name)}/views")

    def _stored_view(self, name: str) -> tuple[int, dict | None]:
        folder = self._view_folder(name)
        latest_number = folder.last_number(".json")
        return latest_number, (
            json.loads(folder.read_text(f"{latest_number}.json"))
            if latest_number
            else None
        )

    def _publish(self, name: str, query: str) -> None:
        replace_view(self.spark, self.catalog_name(name), query, self.root)


def _get_version_number(table: Table) -> int:
    return table.version.number if table.exists else 0


@dataclass(frozen=True)
class Environment:
    """A job's target environment: the value of the ``{Environment}`` placeholder and the warehouse root path.

    Without a ``root``, the job is a trial run against a new scratch warehouse in the cluster's shared folder.
    If ``strict``, an invalid mapping spec fails the job; otherwise the job logs the errors and returns no rows.
    """

    name: str = "dev"
    root: str | None = None
    strict: bool = False

    def open(self, spark: SparkSession) -> Warehouse:
        """Open the warehouse for this environment."""
        return (
            Warehouse(spark, self.root, self.name)
            if self.root
            else Warehouse.scratch(spark, self.name)
        )


DEV = Environment("dev")
PROD = Environment("prod")
