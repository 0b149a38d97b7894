"""Shared fixtures for the test suite."""

import os

import pytest

from tests.raw_data import write_landing_rows, write_edge_case_tables
from zonewright import Warehouse, build_session
from zonewright.session import create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Generated code runs only once in tests, so the optimizing JIT compiler would just add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tiny_data, tmp_path_factory):
    return write_edge_case_tables(tiny_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def landed(tiny_data, tmp_path_factory):
    """Return a factory that writes a landing directory of raw tables from the given rows per entity."""
    return lambda **rows: write_landing_rows(
        tiny_data, tmp_path_factory.mktemp("landed"), rows
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
