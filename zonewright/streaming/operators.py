"""Stateful operators and sinks for streams."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonewright.functions.names import ColumnNames
from zonewright.functions.times import month_of
from zonewright.operators.joins import JoinInterval, interval_join
from zonewright.plans.loads import upsert_batch
from zonewright.run import Run
from zonewright.sources.scratch import materialized
from zonewright.sources.table import Table
from zonewright.streaming.feeds import Feed


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, no matter how late a duplicate arrives. Nulls compare as equal.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task. To limit skew, each Arrow batch
    is deduplicated locally first, so a heavily duplicated row is shuffled only once per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def _is_batch_committed(batch_df: DataFrame, table: Table, run: Run) -> bool:
    """Return whether the batch is already committed. If so, consume it anyway so that Spark commits its state."""
    if table.has_taken(run):
        batch_df.write.format("noop").mode("append").save()
    return table.has_taken(run)


def upsert_aggregates(
    feed: Feed, aggregates_df: DataFrame, table_name: str, key: ColumnNames
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        target_table = feed.warehouse.table(table_name)
        if not _is_batch_committed(batch_df, target_table, run):
            # Materialize first: the upsert may evaluate the batch repeatedly, updating the state store each time.
            with materialized(batch_df) as materialized_df:
                upsert_batch(target_table, materialized_df, key, run)

    return feed.each_batch(aggregates_df, process_batch, output_mode="update")


def append_interval_join(
    feed: Feed,
    starts_df: DataFrame,
    events_df: DataFrame,
    interval: JoinInterval,
    table_name: str,
) -> StreamingQuery:
    """Interval-join the deduplicated start and event streams, appending each match to a table exactly once.

    Either stream may lag by any amount, so rows can never be evicted. They are therefore stored in
    ``<table_name>_seen`` instead of join state, and each micro-batch reads only the month partitions it can match.
    """
    event_time = F.coalesce(interval.start, interval.at)

    def join_starts_to_events(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return interval_join(
            left_df.select(starts_df.columns),
            right_df.select(events_df.columns),
            interval,
        )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        history_table = feed.warehouse.table(f"{table_name}_seen", partition_by="month")
        if _is_batch_committed(batch_df, history_table, run):
            return
        staged_load = history_table.prepare_append(
            batch_df.withColumn("month", month_of(event_time))
        )
        new_df = staged_load.batch()
        if history_table.exists:
            month_range = F.sequence(
                month_of(event_time - interval.length),
                month_of(event_time + interval.length),
                F.expr("INTERVAL 1 MONTH"),
            )
            months = [
                row[0]
                for row in new_df.select(F.explode(month_range)).distinct().collect()
            ]
            history_df = history_table.read().filter(F.col("month").isin(months))
            joined_df = join_starts_to_events(
                new_df, history_df.unionByName(new_df)
            ).unionByName(join_starts_to_events(history_df, new_df))
        else:
            joined_df = join_starts_to_events(new_df, new_df)
        feed.warehouse.table(table_name).append(joined_df, run)
        history_table.commit(staged_load, run)

    combined_df = starts_df.unionByName(events_df, allowMissingColumns=True).filter(
        event_time.isNotNull()
    )
    return feed.each_batch(deduplicate_stream(combined_df), process_batch)
