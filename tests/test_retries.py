"""Tests for correctness when tasks fail partway through and are retried, e.g. after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_rows
from zonewright import Run
from zonewright.operators.audit import Audit
from zonewright.operators.changes import ChangeCounts
from zonewright.operators.clusters import assign_entities
from zonewright.operators.timeline import number_rows
from zonewright.plans.loads import upsert_batch

NUM_ROWS = 400


@pytest.fixture
def flaky(spark, configure):
    """Return a DataFrame of ``NUM_ROWS`` ids whose tasks each emit some rows and then fail on their first attempt."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this failure is made up for the test")

    return spark.range(NUM_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_upsert_writes_and_counts_each_row_exactly_once(warehouse, flaky):
    table = warehouse.table("t")
    upsert_batch(table, flaky.filter("id < 100"), "id", Run(), Audit())
    assert upsert_batch(table, flaky, "id", Run(), Audit()) == ChangeCounts(
        inserted=NUM_ROWS - 100, updated=100
    )
    assert_rows(
        table.read().select("id", "record_version"),
        *[(n, 2 if n < 100 else 1) for n in range(NUM_ROWS)]
    )


def test_row_numbers_are_contiguous_across_range_partitions(flaky, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(flaky.withColumn("k", F.lit("hot")), "k", "id", "n")
    assert_rows(numbered_df.select("id", "n"), *[(n, n + 1) for n in range(NUM_ROWS)])


def test_chained_edges_resolve_to_single_cluster(spark, flaky):
    resolved_df = assign_entities(
        spark.range(NUM_ROWS + 1), "id", flaky.selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows(resolved_df, *[(n, 0, NUM_ROWS + 1) for n in range(NUM_ROWS + 1)])
