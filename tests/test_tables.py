"""Tests for warehouse tables, table name resolution and views."""

import random
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows, bag, get_physical_plan
from zonewright import Run, Warehouse
from zonewright.errors import (
    BatchKeyError,
    ConcurrentLoadError,
    LoadError,
    MissingTableError,
    SchemaError,
)
from zonewright.operators.audit import Audit
from zonewright.operators.changes import ChangeCounts
from zonewright.plans.loads import plan_changes, upsert_batch
from zonewright.sources.folders import Folder
from zonewright.sources.landing import create_landing_table
from zonewright.sources.layout import BUCKETS_SETTING, Layout
from zonewright.sources.scratch import materialized, get_shared_folder

CHANGE_SCHEMA = "k long, v string, change_type string"


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame("k long, v string", (1, "a"), (2, "b")), Run("first"))
    return table


@pytest.fixture
def large_table(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(100).selectExpr("id AS k", "'old' AS v"))
    return table


def test_upsert_applies_inserts_updates_and_deletes(warehouse, table, frame):
    before_df = table.read()
    counts = table.upsert(
        frame(
            CHANGE_SCHEMA, (1, None, "delete"), (2, None, "update"), (3, "c", "insert")
        ),
        "k",
    )
    assert counts == ChangeCounts(inserted=1, updated=1, deleted=1)
    assert_rows(warehouse.read("t"), (2, None), (3, "c"))
    assert_rows(before_df, (1, "a"), (2, "b"))


@pytest.mark.parametrize(
    "rows", [[(None, "x")], [(3, "x"), (3, "y")]], ids=["null", "repeated"]
)
def test_upsert_rejects_null_or_duplicate_keys_before_writing(
    warehouse, table, frame, rows
):
    with pytest.raises(BatchKeyError):
        upsert_batch(table, frame("k long, v string", *rows), "k", Run())
    assert_rows(warehouse.read("t"), (1, "a"), (2, "b"))
    assert table.unused_folders() == []


def test_schema_evolution_appends_new_columns_and_keeps_existing_ones(table, frame):
    upsert_batch(table, frame("n int, K long", (7, 2)), "k", Run())
    assert table.read().columns == ["k", "v", "n"]
    assert_rows(table.read(), (1, "a", None), (2, None, 7))


def test_upsert_rejects_column_type_change(warehouse, table, frame):
    with pytest.raises(SchemaError, match="v from string to int"):
        upsert_batch(table, frame("k long, v int", (1, 1)), "k", Run())
    assert_rows(warehouse.read("t"), (1, "a"), (2, "b"))


def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("id AS k", "string(assert_true(id < 8)) AS v")
        )
    assert_rows(warehouse.read("t"), (1, "a"), (2, "b"))


def test_reopened_table_skips_committed_batches(spark, warehouse, table, frame):
    table.append(frame("k long, v string", (3, "c")), Run("second"))
    reopened = Warehouse(spark, warehouse.root).table("t")
    for batch_id in ("first", "second"):
        reopened.append(frame("k long, v string", (4, "d")), Run(batch_id))
    assert reopened.batch_ids == ["first", "second"]
    assert reopened.read().count() == 3


def test_load_fails_after_concurrent_commit(warehouse, table, frame):
    warehouse.table("t").append(frame("k long, v string", (3, "c")))
    with pytest.raises(ConcurrentLoadError):
        table.append(frame("k long, v string", (4, "d")))
    assert_rows(warehouse.read("t"), (1, "a"), (2, "b"), (3, "c"))


def test_small_upserts_keep_base_files_until_compaction_threshold(
    warehouse, large_table, frame
):
    base_files = set(large_table.read().inputFiles())
    expected = dict.fromkeys(range(100), "old")
    rng = random.Random(1)
    base_files_retained = []
    for batch in range(6):
        deleted, *updated = rng.sample(range(90, 104), 4)
        large_table.upsert(
            frame(
                CHANGE_SCHEMA,
                (deleted, None, "delete"),
                *[(k, str(batch), "update") for k in updated],
            ),
            "k",
        )
        expected.pop(deleted, None)
        expected.update(dict.fromkeys(updated, str(batch)))
        assert_rows(warehouse.read("t"), *expected.items())
        base_files_retained.append(base_files <= set(large_table.read().inputFiles()))
    assert base_files_retained[:2] == [True, True]
    assert not base_files_retained[-1]


def test_append_and_compaction_preserve_uncompacted_changes(large_table, frame):
    large_table.upsert(
        frame(CHANGE_SCHEMA, (1, "new", "update"), (2, None, "delete")), "k"
    )
    large_table.append(frame("k long, v string", (2, "back")))
    assert_rows(
        large_table.read().filter("k < 4"),
        (0, "old"),
        (1, "new"),
        (2, "back"),
        (3, "old"),
    )
    rows_before = bag(large_table.read())
    large_table.compact()
    assert bag(large_table.read()) == rows_before


def test_bucketed_table_is_not_shuffled_on_load_or_read(
    spark, warehouse, frame, configure
):
    configure({BUCKETS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables_before = spark.catalog.listTables()
    for start, end in [(0, 100), (50, 150), (149, 152)]:
        upsert_batch(
            warehouse.table("t"), spark.range(start, end).toDF("k"), "k", Run(), Audit()
        )
    table = warehouse.table("t")
    assert table.version.recent and len(table.version.folders) == 2
    assert "Exchange" not in get_physical_plan(table.read())
    assert (
        get_physical_plan(
            plan_changes(table, frame("k long", (1,)), "k", Run(), Audit())
        ).count("Exchange")
        == 1
    )
    expected_versions = [(k, 2 if 50 <= k < 100 or k == 149 else 1) for k in range(152)]
    assert_rows(table.read().select("k", "record_version"), *expected_versions)
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    ("partition_by", "buckets"),
    [((), 0), ("v", 0), ((), 4)],
    ids=["plain", "by_v", "bucketed"],
)
def test_random_upserts_of_varying_size_match_reference_dict(
    spark, warehouse, frame, configure, partition_by, buckets
):
    configure(
        {BUCKETS_SETTING: str(buckets), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rng, expected, keys = random.Random(2), {}, range(300)
    for size, op_codes in [
        (0, "u"),
        (200, "uud"),
        (90, "u"),
        (5, "u"),
        (0, "u"),
        (5, "ud"),
        (150, "ud"),
    ]:
        change_types = [{"u": "update", "d": "delete"}[op_code] for op_code in op_codes]
        rows = [
            (k, rng.choice(["a", "b", None]), rng.choice(change_types))
            for k in rng.sample(keys, size)
        ]
        warehouse.table("t", partition_by).upsert(frame(CHANGE_SCHEMA, *rows), "k")
        expected |= {k: v for k, v, _ in rows}
        expected = {k: v for k, v in expected.items() if (k, v, "delete") not in rows}
        joined_df = warehouse.read("t").join(
            spark.range(len(keys)).toDF("k"), "k", "left"
        )
        assert_rows(joined_df, *expected.items())


def test_partitioned_upsert_moves_rows_and_rewrites_only_affected_partitions(
    warehouse, frame
):
    table = warehouse.table("t", partition_by="v")
    table.replace(
        frame("k long, v string", (1, "a/b=c"), (2, None), (3, "still"), (4, "x {y}*"))
    )

    def list_unaffected_partition_files():
        return [file for file in table.read().inputFiles() if "v=still" in file]

    files_before = list_unaffected_partition_files()
    table.upsert(
        frame(CHANGE_SCHEMA, (1, "x {y}*", "update"), (2, "007", "update")), "k"
    )
    assert_rows(table.read(), (1, "x {y}*"), (2, "007"), (3, "still"), (4, "x {y}*"))
    assert files_before == list_unaffected_partition_files() != []


def test_replace_partitions_drops_empty_partitions_and_is_idempotent(warehouse, frame):
    jan_1, jan_2, jan_3 = [date(2024, 1, day) for day in (1, 2, 3)]
    table = warehouse.table("t", partition_by="day")
    table.replace(
        frame(
            "v string, day date",
            ("old", None),
            ("old", jan_1),
            ("old", jan_2),
            ("old", jan_3),
        )
    )
    for _ in range(2):
        table.replace_partitions(
            frame("v string, day date", ("new", jan_1), ("new", jan_3)),
            F.col("day") < jan_3,
        )
        assert_rows(table.read(), ("old", None), ("new", jan_1), ("old", jan_3))


@pytest.mark.parametrize("partition_by", [(), "v"])
def test_empty_table_keeps_schema_and_can_be_published(warehouse, frame, partition_by):
    warehouse.table("t", partition_by).replace(frame("k long, v string"))
    warehouse.publish_view("shown", "t", ["v", "k"])
    assert warehouse.read("shown").dtypes == [("v", "string"), ("k", "bigint")]
    assert_rows(warehouse.read("shown"))


def test_view_is_not_materialized_and_reflects_later_loads(
    spark, warehouse, large_table, frame
):
    warehouse.publish_view(
        "{Environment}_curated.shown", "t", ["k", "v"], {"v": "value"}
    )
    view_name = warehouse.catalog_name("dev_curated.shown")
    large_table.upsert(
        frame(
            f"{CHANGE_SCHEMA}, added int",
            (0, None, "delete", 1),
            (1, "new", "update", 1),
        ),
        "k",
    )
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert_rows(
        spark.sql(f"SELECT k, value FROM {view_name} WHERE k < 3"),
        (1, "new"),
        (2, "old"),
    )


def test_published_table_preserves_special_partition_values(spark, warehouse, frame):
    table = warehouse.table("t", partition_by="v")
    initial_rows = [(1, "007"), (2, "08"), (3, None)]
    table.replace(frame("k long, v string", *initial_rows))
    warehouse.publish("t")
    appended_rows = [(4, "a,b"), (5, "x {y}*")]
    table.append(frame("k long, v string", *appended_rows))
    assert_rows(spark.table(warehouse.catalog_name("t")), *initial_rows, *appended_rows)


def test_environments_do_not_share_tables(spark, warehouse, table):
    assert warehouse.read("DEV.T").count() == 2
    with pytest.raises(MissingTableError, match=r"prod\.t"):
        Warehouse(spark, warehouse.root, "prod").read("t")


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("../elsewhere")


def test_landing_table_quarantines_overlong_values_and_overwrites_existing_rows(
    warehouse, frame
):
    schema = StructType.fromDDL("id long, flag varchar(1)")
    name = "{Environment}_landing.t"
    create_landing_table(
        warehouse,
        name,
        schema,
        frame("flag string, id long", ("é", 1), (None, None), ("Y ", 2)),
    )
    assert_rows(warehouse.read("dev_landing.t"), (1, "é"), (None, None))
    assert_rows(
        warehouse.read("dev_landing.t_rejected").selectExpr("id", "broken_rules[0]"),
        (2, "flag_too_long"),
    )
    with pytest.raises(
        SchemaError,
        match="id should be bigint but is string; flag should be string but is missing",
    ):
        create_landing_table(warehouse, name, schema, frame("id string"))
    assert_rows(create_landing_table(warehouse, name, schema).read())


def test_small_batch_does_not_shuffle_large_table(spark, warehouse, frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.table("t")
    upsert_batch(table, spark.range(60_000).toDF("k"), "k", Run(), Audit())
    changes_df = plan_changes(table, frame("k long", (1,), (-1,)), "k", Run(), Audit())
    below_last_shuffle = (
        get_physical_plan(changes_df)
        .partition("FileScan")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert (
        "BroadcastHashJoin" in below_last_shuffle and "LeftSemi" in below_last_shuffle
    )
    assert_rows(changes_df.select("k", "record_version"), (1, 2), (-1, 1))


def test_large_batch_lookup_does_not_use_broadcast_join(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(60_000).toDF("k"), key="k")
    changes_df = plan_changes(table, spark.range(50_000, 80_000).toDF("k"), "k", Run())
    counts_df = changes_df.groupBy("change_type").count()
    assert_rows(counts_df, ("update", 10_000), ("insert", 20_000))
    assert "Broadcast" not in get_physical_plan(counts_df)


@pytest.mark.parametrize(("change", "rows"), [("update", 90_000), ("delete", 30_000)])
def test_large_upsert_does_not_broadcast_batch_keys(spark, warehouse, change, rows):
    table = warehouse.table("t")
    table.replace(spark.range(90_000).toDF("k"), key="k")
    with mock.patch.object(
        Layout, "write", autospec=True, side_effect=Layout.write
    ) as write_spy:
        table.upsert(
            spark.range(60_000).selectExpr("id AS k", f"'{change}' AS change_type"), "k"
        )
    rewrite_plan = get_physical_plan(write_spy.call_args.args[1])
    assert "LeftAnti" in rewrite_plan and "Broadcast" not in rewrite_plan
    assert_rows(table.read().agg(F.count("k"), F.count_distinct("k")), (rows, rows))


def test_watermark_and_row_count_are_read_from_metadata_until_invalidated(
    warehouse, frame
):
    table = warehouse.table("t")
    table.commit(
        table.prepare_upsert(
            frame(CHANGE_SCHEMA, (5, "a", "insert"), (7, "b", "insert")), "k"
        ).with_mark("k")
    )
    with mock.patch.object(Layout, "read", side_effect=AssertionError):
        assert (warehouse.table("t").mark("k"), warehouse.table("t").version.rows) == (
            7,
            2,
        )
    table.upsert(frame(CHANGE_SCHEMA, (7, None, "delete")), "k")
    assert table.mark("k") == 5


def test_materialized_cleans_up_and_unmanaged_folders_cannot_be_removed(
    spark, tmp_path
):
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    (tmp_path / "given").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).remove("given")
    assert (tmp_path / "given").exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf = {}
    with pytest.raises(LoadError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_spark)
    cluster_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert get_shared_folder(cluster_spark) == "hdfs:///shared"
