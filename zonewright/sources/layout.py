"""Parquet storage layouts: unpartitioned, partitioned by column, or bucketed by key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewright.functions.names import quoted, sql_string_literal
from zonewright.operators.mapping import union_sources
from zonewright.session import WRITE_SETTINGS, default_settings, create_small_dataframe

BUCKETS_SETTING = "spark.zonewright.buckets"

# Opening files dominates the cost of writing small partitions, so limit coalescing to keep the write parallel.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. Partitioning enables pruning; bucketing avoids shuffling the table in joins."""

    partition_by: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 0

    @classmethod
    def for_key(
        cls, spark: SparkSession, key: Sequence[str], current_buckets: int = 0
    ) -> Layout:
        """Return the layout for a keyed table, using the session's bucket count if set, else ``current_buckets``."""
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(current_buckets)))
        return cls(bucket_by=list(key), buckets=num_buckets) if num_buckets else cls()

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a path that must not exist yet. Small partitions get one file each; skewed ones are split."""
        spark = df.sparkSession
        with default_settings(
            spark,
            WRITE_SETTINGS | (_SMALL_PARTITION_SETTINGS if self.partition_by else {}),
        ):
            if self.buckets:
                writer = df.repartition(self.buckets, *self.bucket_by).write.bucketBy(
                    self.buckets, self.bucket_by
                )
                with _temporary_catalog_table(spark) as name:
                    writer.saveAsTable(name, format="parquet", path=path)
            elif self.partition_by:
                df.hint("rebalance", *self.partition_by).write.partitionBy(
                    *self.partition_by
                ).parquet(path)
            else:
                df.write.parquet(path)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        folders: Sequence[str],
    ) -> DataFrame:
        """Read the given folders under ``base_path``. Columns missing from a folder's files are read as null."""
        paths = [f"{base_path}/{folder}" for folder in folders]
        if not paths:
            return create_small_dataframe(spark, [], schema)
        if self.buckets:
            return union_sources(
                self._read_buckets(spark, schema, path) for path in paths
            )
        # Use one file listing task per core instead of one per folder.
        parallelism = str(spark.sparkContext.defaultParallelism)
        with default_settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names))

    def _read_buckets(
        self, spark: SparkSession, schema: StructType, path: str
    ) -> DataFrame:
        bucket_spec = f"CLUSTERED BY ({', '.join(map(quoted, self.bucket_by))}) INTO {self.buckets} BUCKETS"
        ddl = schema.toNullable().toDDL()
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({ddl}) USING parquet {bucket_spec} LOCATION {sql_string_literal(path)}"
            )
            df = spark.table(name)
        # A union preserves bucketing only if each side projects the key. Adding metadata forces that projection.
        for column in self.bucket_by:
            df = df.withMetadata(column, {"buckets": self.buckets})
        return df


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires the catalog. Dropping it keeps the files."""
    name = f"zonewright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
