"""Tests for corpus operators when tasks fail midway and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext

from tests.support import assert_rows
from zonewright.llm.simhash import find_near_duplicate_groups
from zonewright.llm.warc import build_page_chunks, read_records
from zonewright.llm.warc_chunks import write_chunks

NUM_ROWS = 300


@pytest.fixture
def flaky(configure):
    """Return a wrapper that makes a DataFrame's tasks fail on their first attempt after emitting some rows."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            yield batch
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this failure is made up for the test")

    return lambda df: df.mapInArrow(fail_on_first_attempt, df.schema)


def test_archives_contain_each_record_exactly_once_after_retry(spark, flaky, tmp_path):
    pages = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('x', int(id)) AS html"
    )
    records = read_records(
        write_chunks(flaky(build_page_chunks(pages, chunk_bytes=100)), str(tmp_path))
    )
    assert_rows(
        records.select("page_id", "payload_bytes"),
        *[(str(i), i) for i in range(NUM_ROWS)]
    )


def test_duplicates_are_grouped_together_after_retry(spark, flaky):
    docs = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS doc_id", "string(id % 3) AS text"
    )
    groups = find_near_duplicate_groups(flaky(docs)).drop("fingerprint")
    assert_rows(
        groups, *[(doc_id, doc_id % 3, NUM_ROWS // 3) for doc_id in range(NUM_ROWS)]
    )
