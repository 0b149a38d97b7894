"""Tests for shuffling and sharding with a Feistel permutation."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import bag, get_physical_plan
from zonewright.llm.jobs import shard_documents
from zonewright.llm.sharding import FeistelPermutation, assign_shards, write_shards


def count_slots_by_shard(sharded_df):
    slots_by_shard = defaultdict(list)
    for row in sharded_df.orderBy("slot").select("shard", "slot").collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 100, 101, 4097])
def test_feistel_network_is_invertible_permutation(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.number_at(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_trillion_row_permutation_is_uncorrelated_and_invertible(spark):
    permutation = FeistelPermutation(10**12 + 7)
    permuted_df = spark.range(5000).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    assert abs(permuted_df.corr("id", "position")) < 0.05
    assert permuted_df.where(
        permutation.number_at(F.col("position")) != F.col("id")
    ).isEmpty()


def test_shards_sample_corpus_evenly_without_python_udfs_or_single_partition(
    spark, small_data
):
    sharded_df = shard_documents(spark, small_data)
    sizes = count_slots_by_shard(sharded_df)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition", "RDD")
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs = spark.range(500).toDF("doc_id")
    assert bag(assign_shards(docs, 7)) == bag(
        assign_shards(docs.repartition(13), 7, range_bits=2)
    )
    assert len(bag(assign_shards(docs, 7)) & bag(assign_shards(docs, 7, seed=1))) < 10


def test_assigns_unique_slots_to_edge_case_rows(odd_docs):
    sharded_df = assign_shards(odd_docs, 4)
    assert Counter(count_slots_by_shard(sharded_df).values()) == {3: 3, 4: 1}
    assert bag(sharded_df.drop("row_number", "shard", "slot")) == bag(
        odd_docs.drop("shard")
    )
    assert assign_shards(odd_docs.limit(0), 4).isEmpty()


def test_written_shards_are_sorted_by_slot(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(100))
