"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the output of the previous stage. ``sf_dir`` is the directory of corpus tables, which provides
the classifiers' training data and the benchmark. Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from zonewright import build_session
from zonewright.llm import jobs
from zonewright.llm.decontamination import drop_contaminated
from zonewright.llm.language import filter_by_language
from zonewright.llm.simhash import drop_near_duplicates
from zonewright.llm.toxicity import drop_toxic
from zonewright.session import WRITE_SETTINGS, default_settings
from zonewright.sources.folders import Folder
from zonewright.sources.scratch import create_temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or a low-confidence language prediction."""
    return filter_by_language(docs, jobs.train_language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash group. All texts without words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where benchmark passages cover at least 5% of the words. Other documents are unchanged."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return segments with their token IDs. Null text counts as empty."""
    return jobs.build_packed_segments(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet under ``output_dir``.

    The marker file ``<output_dir>/<stage>.done`` names the subdirectory holding a stage's output. Rerunning with the
    same directory resumes after the last completed stage. If ``output_dir`` is omitted, results go to a temporary
    directory that exists for the lifetime of the application.
    """
    checkpoints = Folder(spark, output_dir or create_temporary_folder(spark))
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.holds(f"{name}.done"):
            attempt_dir = checkpoints.new_name(f"{name}-")
            with default_settings(spark, WRITE_SETTINGS):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{checkpoints.path}/{attempt_dir}"
                )
            checkpoints.publish_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(
            f"{checkpoints.path}/{checkpoints.read_text(f'{name}.done')}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("tables", help="the folder of the corpus tables")
    parser.add_argument(
        "output", help="the folder for the stages' results; give it again to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
