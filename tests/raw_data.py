"""Helpers that write variants of the raw tables with synthetic blanks, duplicates and hot keys."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zonewright.jobs.schemas import ENTITIES

LANDING_TABLES = [f"{entity}_landing" for entity in ENTITIES]
SCALABLE_TABLES = [*LANDING_TABLES, "extract_lines"]
SPEC_TABLES = [
    f"{spec}_{sheet}"
    for spec in ("spec", "firm_spec")
    for sheet in ("models", "sources", "columns")
]
FIXED_TABLES = ["currency_rates", "size_bands", *SPEC_TABLES]

HOT_LEAD_ID = "the looping lead"

# Each value is assigned to about a third of the table's rows to simulate skew.
HOT_VALUES = {
    "lead_landing": {
        "id": HOT_LEAD_ID,
        "email": " Same@Hot.example",
        "masterrecordid": HOT_LEAD_ID,
    },
    "prospect_landing": {"email": "same@hot.example", "crm_lead_id": HOT_LEAD_ID},
    "activity_landing": {"whoid": HOT_LEAD_ID},
}


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_tables(source_dir, target_dir, transform):
    """Copy the raw tables, applying ``transform(name, rows)`` to those in ``SCALABLE_TABLES``."""
    for name in SCALABLE_TABLES + FIXED_TABLES:
        table = read_table(source_dir, name)
        if name in SCALABLE_TABLES:
            table = pa.Table.from_pylist(
                transform(name, table.to_pylist()), table.schema
            )
        pq.write_table(table, Path(target_dir, f"{name}.parquet"))
    return str(target_dir)


def write_landing_rows(source_dir, target_dir, rows_by_entity):
    """Write landing tables containing only the given rows, numbered by ``row_seq``. Omitted columns are null.

    ``at`` is an alias for the update timestamp and ``loaded`` for the load timestamp.
    """
    aliases = {"at": "sfk_record_update_dt", "loaded": "load_datetime"}

    def build_rows(table_name, _):
        rows = enumerate(rows_by_entity.get(table_name.removesuffix("_landing"), []))
        return [
            {"row_seq": n}
            | {aliases.get(column, column): row[column] for column in row}
            for n, row in rows
        ]

    return write_tables(source_dir, target_dir, build_rows)


def write_edge_case_tables(source_dir, target_dir):
    """Copy the raw tables, injecting hot keys, duplicate rows, and nulls or blanks in every nullable column."""
    rng = random.Random(0)

    def corrupt_row(name, row):
        hot_values = {
            column: value
            for column, value in HOT_VALUES.get(name, {}).items()
            if rng.random() < 1 / 3
        }
        nullable_columns = (
            ["body"]
            if name == "extract_lines"
            else [column for column in row if column != "row_seq"]
        )
        columns_to_blank = [
            column for column in nullable_columns if rng.random() < 0.04
        ]
        blanks = {
            column: (
                rng.choice([None, "", " "]) if isinstance(row[column], str) else None
            )
            for column in columns_to_blank
        }
        return row | hot_values | blanks

    def inject_edge_cases(name, rows):
        corrupted = [
            corrupt_row(name, row) for row in {repr(row): row for row in rows}.values()
        ]
        with_duplicates = (
            corrupted + rng.sample(corrupted, len(corrupted) // 10) + corrupted[:1] * 40
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    return write_tables(source_dir, target_dir, inject_edge_cases)


def deliveries(source_dir, target_dir, num_batches):
    """Write the raw tables in incremental batches of randomly ordered rows, yielding the index after each batch."""
    rng = random.Random(num_batches)
    pq.write_table(
        read_table(source_dir, "user_landing"), Path(target_dir, "user_landing.parquet")
    )
    tables = {
        name: read_table(source_dir, name)
        for name in SCALABLE_TABLES
        if name != "user_landing"
    }
    permutations = {
        name: rng.sample(range(len(table)), len(table))
        for name, table in tables.items()
    }
    for batch_index in range(num_batches):
        for name, table in tables.items():
            table_dir = Path(target_dir, f"{name}.parquet")
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(permutations[name][batch_index::num_batches]),
                table_dir / f"delivery-{batch_index}.parquet",
            )
        yield batch_index
