"""Read mapping specs from the three sheets maintained by analysts.

``models`` has one row per model, ``sources`` one per join (or per branch without joins), and ``columns`` one
per target column, with an additional expression column for each source system.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from zonewright.errors import LoadError
from zonewright.functions.names import clean_name
from zonewright.plans.spec import (
    THIS,
    Branch,
    ColumnMapping,
    Input,
    Join,
    HighWaterMark,
    ModelSpec,
)

MAX_SHEET_ROWS = 1_000_000

_JOIN_COLUMNS = (
    "joined_table_name",
    "common_table_alias",
    "joined_table_alias",
    "join_type",
    "join_condition",
)

SheetRow = dict[str, Any]


def read_specs(
    models: DataFrame,
    sources: DataFrame,
    columns: DataFrame,
    max_rows: int = MAX_SHEET_ROWS,
) -> list[ModelSpec]:
    """Read all specs, including invalid ones. Raise :class:`LoadError` if a sheet exceeds ``max_rows``."""
    sources_by_model = _group_rows_by(
        sorted(_rows(sources, max_rows), key=lambda row: row["setup_row"]), "model_name"
    )
    columns_by_model = _group_rows_by(
        sorted(_rows(columns, max_rows), key=lambda row: row["mapping_row"]),
        "model_name",
    )
    model_rows = {row["model_name"].lower(): row for row in _rows(models, max_rows)}
    return [
        spec_from_rows(row, sources_by_model[name], columns_by_model[name])
        for name, row in model_rows.items()
    ]


def sheet_row(cells: Mapping[str, Any]) -> SheetRow:
    """Normalize a row's column names, trim its strings, and default null or missing cells to empty strings."""

    def normalize_cell(value: Any) -> Any:
        return (
            "" if pd.isna(value) else value.strip() if isinstance(value, str) else value
        )

    return defaultdict(
        str,
        {
            clean_name(name.strip()): normalize_cell(value)
            for name, value in cells.items()
        },
    )


def _rows(sheet_df: DataFrame, max_rows: int) -> list[SheetRow]:
    rows = sheet_df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LoadError(f"a spec sheet may have {max_rows} rows at most")
    return [sheet_row(row.asDict()) for row in rows]


def _group_rows_by(rows: list[SheetRow], column: str) -> dict[str, list[SheetRow]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column].lower()].append(row)
    return groups


def spec_from_rows(
    model_row: SheetRow, source_rows: list[SheetRow], column_rows: list[SheetRow]
) -> ModelSpec:
    """Build a model's spec from its rows in the three sheets. Rows must be in sheet order."""
    branches = [
        _parse_branch(rows)
        for rows in _group_rows_by(source_rows, "source_system_alias").values()
    ]
    mappings = [
        ColumnMapping(
            row["target_column"],
            int(row["ordinal_position"]),
            row["data_type"],
            {
                branch.system: sql
                for branch in branches
                if (sql := row[clean_name(branch.system)])
            },
            row["merge_rule"] or None,
        )
        for row in column_rows
    ]
    return ModelSpec(
        name=model_row["model_name"],
        zone=model_row["table_zone"],
        primary_key=model_row["primary_key_name"],
        materialization=model_row["materialization"],
        inputs=_parse_inputs(source_rows)
        + _parse_existing_inputs(source_rows, model_row["model_name"]),
        derived=list(
            dict.fromkeys(
                row["latest_code"] for row in source_rows if row["latest_code"]
            )
        ),
        branches=branches,
        columns=mappings,
    )


def _get_common_alias(row: SheetRow) -> str:
    return row["common_table_alias"] or row["joined_table_alias"]


def _parse_join(row: SheetRow) -> Join:
    relation = _get_common_alias(row)
    return Join(
        relation,
        row["joined_table_alias"] or relation,
        row["join_condition"],
        row["join_type"],
    )


def _parse_branch(rows: list[SheetRow]) -> Branch:
    first = rows[0]
    joins = [
        _parse_join(row) for row in rows if any(row[column] for column in _JOIN_COLUMNS)
    ]
    relation = first["primary_table_override"] or first["primary_table_alias"]
    mark = HighWaterMark(
        first["mark_source_column"],
        first["mark_target_column"],
        first["mark_filter"] or None,
    )
    mark = mark if mark.column or mark.stored_as else None
    return Branch(
        first["source_system_alias"],
        first["source_system"],
        relation,
        joins,
        mark,
        _get_existing_alias(first),
    )


def _get_existing_alias(row: SheetRow) -> str | None:
    return (
        f"existing_for_{clean_name(row['source_system_alias'])}"
        if row["existing_table_name"]
        else None
    )


def _parse_existing_inputs(rows: list[SheetRow], model_name: str) -> list[Input]:
    """Parse the inputs for the branches' ``existing`` relations. A self-reference resolves to ``this``."""
    first_rows = [
        branch_rows[0]
        for branch_rows in _group_rows_by(rows, "source_system_alias").values()
    ]
    tables = {
        _get_existing_alias(row): row["existing_table_name"]
        for row in first_rows
        if row["existing_table_name"]
    }
    return [
        Input(alias, THIS if table.lower() == model_name.lower() else table)
        for alias, table in tables.items()
    ]


def _parse_inputs(rows: list[SheetRow]) -> list[Input]:
    """Parse and deduplicate the inputs. An input used in several rows only needs its filter specified once."""

    def iter_inputs() -> Iterator[Input]:
        for row in rows:
            if row["primary_table_name"]:
                yield Input(
                    row["primary_table_alias"],
                    row["primary_table_name"],
                    row["filter_specification"] or None,
                )
            if row["joined_table_name"]:
                yield Input(
                    _get_common_alias(row),
                    row["joined_table_name"],
                    row["filter_specification2"] or None,
                )

    inputs = list(dict.fromkeys(iter_inputs()))
    inputs_with_filter = {
        (source.alias, source.table) for source in inputs if source.filter
    }
    return [
        source
        for source in inputs
        if source.filter or (source.alias, source.table) not in inputs_with_filter
    ]
