"""Tests that corpus jobs match their reference SQL and that held-out labels do not leak into training."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_equals_sql
from zonewright.llm import jobs
from zonewright.llm.plain_sql import get_job_sql


def copy_corpus_with_changes(source_dir, target_dir, transforms):
    """Copy the corpus tables to ``target_dir``, apply the per-table row transforms and return the path."""
    for name in ("documents", "labels", "benchmark", "pages"):
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    for name, transform in transforms.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def inject_nulls_and_duplicates(column):
    def transform(rows):
        return [
            row | {column: [None, "", rows[9][column], row[column]][min(i % 7, 3)]}
            for i, row in enumerate(rows)
        ]

    return transform


@pytest.mark.parametrize("job", [jobs.archive_pages, jobs.measure_benchmark_overlap])
def test_job_matches_reference_sql(spark, tiny_data, tmp_path, job):
    transforms = {
        "documents": inject_nulls_and_duplicates("text"),
        "pages": inject_nulls_and_duplicates("html"),
    }
    transforms["benchmark"] = lambda rows: [
        *rows,
        {"item_id": 100, "text": "Of the"},
        {"item_id": 101, "text": None},
    ]
    data_dir = copy_corpus_with_changes(tiny_data, tmp_path, transforms)
    assert_equals_sql(job(spark, data_dir).toArrow(), get_job_sql(job), data_dir)


def test_shard_entries_include_size_and_checksum(spark, corpus, tmp_path):
    corpus(None, "né").write.parquet(str(tmp_path / "documents.parquet"))
    entries = (
        jobs.shard_documents(spark, str(tmp_path))
        .drop("shard")
        .orderBy("doc_id")
        .collect()
    )
    assert entries == [
        (0, 8, 0, "rows", 0, None),
        (1, 11, zlib.crc32("né".encode()), "rows", 0, None),
    ]


@pytest.mark.parametrize(
    ("job", "table", "wrong", "fold", "folds"),
    [
        (jobs.score_document_quality, "labels", {"quality": 0}, 0, 5),
        (jobs.score_document_toxicity, "labels", {"toxic": 1}, 2, 4),
        (jobs.identify_document_languages, "documents", {"lang": "xx"}, 2, 4),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tiny_data, tmp_path, job, table, wrong, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    transforms = {
        table: lambda rows: [
            row | wrong if is_held_out(row["doc_id"]) else row for row in rows
        ]
    }
    data_dirs = tiny_data, copy_corpus_with_changes(tiny_data, tmp_path, transforms)
    before, after = (
        job(spark, data_dir).toArrow().sort_by("doc_id").to_pydict()
        for data_dir in data_dirs
    )
    assert after["score"] == pytest.approx(before["score"])
    assert after["held_out"] == list(map(is_held_out, after["doc_id"]))
