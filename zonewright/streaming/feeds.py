"""File stream sources and checkpointed streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from zonewright.run import Run
from zonewright.session import default_settings
from zonewright.sources.warehouse import Warehouse

MAX_BATCH_BYTES_SETTING = "spark.zonewright.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 64 << 30

# State is never evicted without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file, or all existing and future files in a folder, using the given schema.

    A backlog is processed in micro-batches limited by ``spark.zonewright.maxBatchBytes``.
    """
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES))
    # The file source accepts only directories and globs, so use a glob to support single files too.
    parent, sep, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(f"{parent}{sep}{{{name}}}")
    )


@dataclass(frozen=True)
class Feed:
    """A named streaming job that checkpoints to the warehouse and resumes on restart.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes the available
    data and terminates. The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first
    run, regardless of the executor count, so set it for the state size you eventually expect.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None

    def each_batch(
        self,
        stream_df: DataFrame,
        load_fn: Callable[[DataFrame, Run], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``load_fn`` for every micro-batch. A replayed batch gets the same batch ID, so tables skip it.

        Spark does not prune columns across ``foreachBatch``, so select only those that ``load_fn`` needs.
        """

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            load_fn(batch_df, Run(f"{self.name}-{epoch_id}", stream=self.name))

        return self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def append_output(self, stream_df: DataFrame) -> StreamingQuery:
        """Append the stream to this feed's output folder using Spark's exactly-once file sink."""
        return self._start(
            stream_df.writeStream.format("parquet").option(
                "path", f"{self._path}/output"
            )
        )

    def output(self) -> DataFrame:
        """Read the batches committed by :meth:`append_output`."""
        return self.warehouse.spark.read.parquet(f"{self._path}/output")

    @property
    def _path(self) -> str:
        return self.warehouse.path(f"{{Environment}}_feeds.{self.name}")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(self.warehouse.spark, _STATE_SETTINGS):
            return writer.option("checkpointLocation", f"{self._path}/progress").start()
