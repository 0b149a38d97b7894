"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.support import SimulatedCrash, bag, stopping_at_commit
from zonewright.llm.jobs import read_table
from zonewright.sources.scratch import materialize


def test_resumed_run_drops_bad_documents_and_fully_packs_clean_ones(
    spark, small_data, frame, tmp_path
):
    docs, labels, benchmark = (
        read_table(spark, small_data, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_rows = (
        docs.join(labels, "doc_id")
        .filter("toxic = 0 AND quality = 1 AND lang = 'en'")
        .orderBy("n_chars")
        .collect()
    )
    # Synthetic documents, one for each rejection reason.
    bad_texts = [
        clean_rows[50].text + " idiot moron stupid loser" * 5,
        "12345 67890",
        None,
        clean_rows[-1].text,
        clean_rows[-2].text + " end",
        benchmark.first().text,
    ]
    bad_df = frame("doc_id long, text string", *enumerate(bad_texts, 10_000))
    tables = {
        "documents": docs.unionByName(bad_df, allowMissingColumns=True),
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    output_dir = tmp_path / "results"
    with pytest.raises(SimulatedCrash), stopping_at_commit(4):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    segments = corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).collect()
    token_counts = Counter()
    assert len(list(output_dir.glob("toxicity-*"))) == 1
    for segment in segments:
        token_counts[segment.doc_id] += len(segment.ids) // 4
    assert token_counts == {segment.doc_id: segment.doc_tokens for segment in segments}
    assert max(token_counts) < 10_000
    assert sum(doc.doc_id in token_counts for doc in clean_rows) > 0.8 * len(clean_rows)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_filter_stage_preserves_schema_and_returns_subset_of_input(
    spark, small_data, odd_docs, stage
):
    filtered_df = stage(spark, odd_docs, small_data)
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and bag(filtered_df)
        and not bag(filtered_df) - bag(odd_docs)
    )


def test_empty_input_produces_no_segments(spark, tiny_data):
    docs = read_table(spark, tiny_data, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tiny_data))
    assert docs.isEmpty() and "sequence_id" in docs.columns
