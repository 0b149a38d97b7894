"""Test helpers for comparing results, inspecting query plans and simulating crashes during loads."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from zonewright.sources.folders import Folder


def day(number):
    """Return the given day of January 2024 as a datetime, or None if ``number`` is None."""
    return number and datetime(2024, 1, number)


def bag(df):
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, *expected):
    assert bag(df) == Counter(expected)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def _sort_rows(table):
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_equals_sql(actual, sql, data_dir):
    """Assert that an Arrow table matches a DuckDB query's columns, types and rows (relative float tolerance 1e-9)."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash during a load."""


@contextmanager
def stopping_at_commit(number):
    """Allow ``number - 1`` table commits, then raise ``SimulatedCrash`` just before the next one."""
    original_publish = Folder.publish_text
    allowed_commits = iter(range(1, number))

    def publish_or_crash(folder, *args):
        if next(allowed_commits, None) is None:
            raise SimulatedCrash
        return original_publish(folder, *args)

    with mock.patch.object(Folder, "publish_text", publish_or_crash):
        yield
