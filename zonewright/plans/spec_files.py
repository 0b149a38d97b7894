"""Read mapping specs from YAML, JSON or Excel files, with one model per file."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from zipfile import BadZipFile

import pandas as pd
import yaml

from zonewright.errors import SpecError
from zonewright.plans.spec import ModelSpec
from zonewright.plans.spec_tables import SheetRow, sheet_row, spec_from_rows

SPEC_SUFFIXES = (".yaml", ".yml", ".json", ".xlsx")

# Required workbook sheets, and aliases for headers that differ from the spec table column names.
SHEETS = ("Model", "Table Setup", "Column Mappings")
HEADER_ALIASES = {
    "Model Primary Key Name": "primary_key_name",
    "Materialized": "materialization",
}

_READ_ERRORS = (
    SpecError,
    yaml.YAMLError,
    BadZipFile,
    ImportError,
    OSError,
    ValueError,
    TypeError,
    AttributeError,
)


def spec_from_workbook(
    sheets: Mapping[str, pd.DataFrame], name: str = "workbook"
) -> ModelSpec:
    """Build a spec from a workbook's three sheets, normalizing their headers to the spec table column names."""
    if missing_sheets := [
        sheet for sheet in SHEETS if sheet not in sheets or sheets[sheet].empty
    ]:
        raise SpecError(
            name, [f"sheet {sheet} is missing or empty" for sheet in missing_sheets]
        )

    def read_rows(sheet: str) -> list[SheetRow]:
        records = sheets[sheet].rename(columns=HEADER_ALIASES).to_dict("records")
        return [row for row in map(sheet_row, records) if any(row.values())]

    model_rows, source_rows, column_rows = map(read_rows, SHEETS)
    return spec_from_rows(model_rows[0], source_rows, column_rows)


def read_spec_file(path: Path) -> ModelSpec:
    """Read a spec file. YAML and JSON use the fields of :class:`ModelSpec`; workbooks require ``openpyxl``."""
    if path.name.endswith(".xlsx"):
        return spec_from_workbook(
            pd.read_excel(path, sheet_name=None, dtype=str, keep_default_na=False),
            path.name,
        )
    raw_spec = yaml.safe_load(path.read_text(encoding="utf-8"))
    if not isinstance(raw_spec, Mapping):
        raise SpecError(path.stem, ["the file holds no fields"])
    return ModelSpec.from_dict(raw_spec)


def _try_read_spec_file(path: Path) -> ModelSpec:
    try:
        spec = read_spec_file(path)
        # Type errors, such as a numeric name, only surface during validation.
        spec.faults()
    except _READ_ERRORS as error:
        return ModelSpec(
            path.stem,
            "",
            "",
            [],
            [],
            [],
            unreadable=f"{path.name}: {' '.join(str(error).split())}",
        )
    return spec


def read_spec_folder(folder: Path) -> list[ModelSpec]:
    """Read all specs in a folder recursively. An unreadable file produces an invalid spec named after the file."""
    return [
        _try_read_spec_file(path)
        for path in sorted(folder.rglob("*"))
        if path.suffix in SPEC_SUFFIXES
    ]
