"""Tests for streaming feeds with out-of-order data and restarts."""

from datetime import datetime, timedelta
from unittest import mock

import pytest

from tests.raw_data import deliveries
from tests.support import assert_rows, bag, connect_duckdb
from zonewright import Environment
from zonewright.jobs.streams import monitors, table_feeds
from zonewright.operators.joins import JoinInterval
from zonewright.operators.sessions import aggregate_activity_bins, sessionize_bins
from zonewright.streaming.feeds import MAX_BATCH_BYTES_SETTING, Feed, read_file_stream
from zonewright.streaming.operators import append_interval_join, upsert_aggregates

# Maps each table-writing feed to the number of tables it commits to per micro-batch.
TABLE_FEEDS = {
    table_feeds.stream_land_extracts: 3,
    table_feeds.stream_sanitize_sources: 1,
    table_feeds.stream_golden_records: 2,
    monitors.stream_load_monitor: 1,
    monitors.stream_early_activities: 2,
    monitors.stream_update_bursts: 1,
}


@pytest.fixture
def environment(tmp_path):
    return Environment("test", str(tmp_path / "warehouse"))


def drop_last_checkpoint_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    (commits_dir,) = tmp_path.glob("warehouse/test_feeds/*/progress/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc", f"{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_audited_upsert_keeps_latest_leads_and_replay_is_idempotent(
    spark, configure, odd_data, tmp_path, environment
):
    configure({MAX_BATCH_BYTES_SETTING: "1"})
    list(deliveries(odd_data, tmp_path, 3))
    current_df = table_feeds.stream_audited_upsert(spark, str(tmp_path), environment)
    drop_last_checkpoint_commit(tmp_path)
    assert bag(
        table_feeds.stream_audited_upsert(spark, str(tmp_path), environment)
    ) == bag(current_df)

    landing_summary = connect_duckdb(odd_data).sql(
        """SELECT id, first(row_seq ORDER BY sfk_record_update_dt DESC, load_datetime DESC, row_seq DESC),
            count(DISTINCT row_seq), count(*), md5('sfdc-' || id)
        FROM lead_landing GROUP BY id"""
    )
    expected = {lead_id: values for lead_id, *values in landing_summary.fetchall()}
    assert (
        environment.open(spark).read(table_feeds.KEYLESS_LEAD).count()
        == expected.pop(None)[2]
    )
    rows = current_df.collect()
    assert sorted(row.id for row in rows) == sorted(expected)
    for row in rows:
        latest_row_seq, version_count, _, surrogate_key = expected[row.id]
        assert (row.row_seq, row.sales_lead_row_id) == (latest_row_seq, surrogate_key)
        assert 1 <= row.record_version <= version_count
        assert (row.record_version == 1) == (
            row.created_batch_id == row.updated_batch_id
        )
    assert len({row.updated_batch_id for row in rows}) == 3


def test_interval_join_matches_in_either_arrival_order_across_months(
    spark, warehouse, frame, tmp_path
):
    month_end = datetime(2024, 1, 31, 23)
    epsilon = timedelta(microseconds=1)
    one_day = timedelta(days=1)
    schema = "k string, is_start boolean, t timestamp_ntz"
    batches = [
        [
            ("a", True, month_end),
            ("b", False, month_end + one_day),
            ("b", False, month_end + one_day + epsilon),
        ],
        [("b", True, month_end), ("a", True, month_end)],
        [("a", False, month_end + one_day), ("A", False, month_end + one_day)],
        [
            ("a", False, month_end),
            ("a", False, month_end - epsilon),
            ("a", False, None),
        ],
    ]
    for rows in batches:
        batch_df = frame(schema, *rows)
        batch_df.write.mode("append").parquet(str(tmp_path))
        stream_df = read_file_stream(spark, str(tmp_path), batch_df.schema)
        starts_df = stream_df.filter("is_start").selectExpr("k", "t AS since")
        events_df = stream_df.filter("NOT is_start").select("k", "t")
        interval = JoinInterval("k", "since", "t", one_day)
        append_interval_join(
            Feed(warehouse, "pairs"), starts_df, events_df, interval, "pairs"
        ).awaitTermination()
    interval_end = month_end + one_day
    assert_rows(
        warehouse.read("pairs"),
        ("a", month_end, month_end),
        ("a", month_end, interval_end),
        ("b", month_end, interval_end),
    )


def test_feed_with_trigger_interval_keeps_ingesting_new_files(
    spark, warehouse, tmp_path
):
    df = spark.range(3)
    counts_df = read_file_stream(spark, str(tmp_path), df.schema).groupBy("id").count()
    query = upsert_aggregates(
        Feed(warehouse, "counts", "1 second"), counts_df, "counts", "id"
    )
    try:
        for file_count in (1, 2):
            df.coalesce(1).write.mode("append").parquet(str(tmp_path))
            # Wait twice: the first call can return early if a trigger listed the directory just before the write.
            for _ in range(2):
                query.processAllAvailable()
            assert_rows(
                warehouse.read("counts"), *[(key, file_count) for key in range(3)]
            )
    finally:
        query.stop()


def test_state_partitions_follow_config_not_initial_core_count(
    spark, warehouse, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    mock_stream, partition_counts = mock.Mock(), []
    writer = mock_stream.writeStream.format().option()
    writer.trigger().option().start = lambda: partition_counts.append(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    Feed(warehouse, "chosen").append_output(mock_stream)
    spark.conf.unset("spark.sql.shuffle.partitions")
    Feed(warehouse, "default").append_output(mock_stream)
    assert partition_counts == ["3", "200"]


def test_inactivity_equal_to_gap_starts_new_session(frame):
    start = datetime(1969, 12, 31, 20)
    gap = timedelta(hours=6)
    epsilon = timedelta(microseconds=1)
    event_times = [
        start,
        start + gap - epsilon,
        start + 2 * gap - epsilon,
        start + 2 * gap,
        None,
    ]
    events_df = frame(
        "k int, at timestamp_ntz",
        *[(1, event_time) for event_time in event_times],
        (None, start),
    )
    sessions_df = sessionize_bins(
        aggregate_activity_bins(events_df, "k", "at", gap), "k", gap
    )
    assert_rows(
        sessions_df,
        (1, event_times[0], event_times[1], 2),
        (1, event_times[2], event_times[3], 2),
    )
