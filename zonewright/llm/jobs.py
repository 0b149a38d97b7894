"""Jobs that run each corpus operator on a full table with its production parameters.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewright.llm.decontamination import find_contamination
from zonewright.llm.embeddings import find_near_duplicate_vectors
from zonewright.llm.language import LanguageModel, fit_language_model
from zonewright.llm.lattice import Vocabulary
from zonewright.llm.licence_templates import BASE_PHRASES
from zonewright.llm.licences import scan_licences
from zonewright.llm.packing import pack_documents, explode_segments
from zonewright.llm.quality import score_quality
from zonewright.llm.sharding import assign_shards
from zonewright.llm.simhash import find_near_duplicate_groups
from zonewright.llm.tokens import TokenizerSpec, get_tokenizer_path
from zonewright.llm.toxicity import ToxicityModel, fit_toxicity_model
from zonewright.llm.warc import read_records, write_warc
from zonewright.sources.scratch import create_temporary_folder

# Scores at or above this threshold are classified as label 1.
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 24
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Flag the documents in the given fold, which is held out from training for evaluation."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels of a 75% training split."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_in_fold(2, 4))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on a 75% training split."""
    vocabulary = Vocabulary.read_ranks(get_tokenizer_path(LANGUAGE_VOCABULARY))
    return fit_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_in_fold(2, 4)), vocabulary
    )


def build_packed_segments(docs_df: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position, token ids and checksum."""
    sequences_df = pack_documents(
        docs_df,
        TokenizerSpec.read(get_tokenizer_path(PACKING_TOKENIZER)),
        END_OF_DOCUMENT,
    )
    return explode_segments(sequences_df).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every page as a WARC record, then read the archives back and return each record's metadata.

    If ``folder`` is omitted, the archives go to a temporary folder that lasts for the lifetime of the application.
    """
    warc_files = write_warc(
        read_table(spark, data_dir, "pages"), folder or create_temporary_folder(spark)
    )
    return read_records(warc_files).select(
        F.col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to_page").cast("long").alias("refers_to"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document of its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each segment."""
    return build_packed_segments(read_table(spark, data_dir, "documents")).drop("ids")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the documents labelled high quality outside a 20% holdout."""
    is_held_out = _is_in_fold(0, 5)
    trusted_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & (F.col("quality") == 1)
    )
    scored_df = score_quality(read_table(spark, data_dir, "documents"), trusted_df)
    return _with_prediction(scored_df.select("doc_id", is_held_out, "score"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    score = train_toxicity_model(spark, data_dir).score("text").alias("score")
    return _with_prediction(
        read_table(spark, data_dir, "documents").select(
            "doc_id", _is_in_fold(2, 4), score
        )
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count and return their shard, slot, stored size and checksum.

    The size includes 8 bytes for the id. Assignments change with the number of shards, so ``grown_shard`` is null.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    entries_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(entries_df, NUM_SHARDS).select(
        *entries_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a holdout flag."""
    prediction = train_language_model(spark, data_dir).identify("text")
    predictions_df = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("found")
    )
    return predictions_df.select(
        "doc_id",
        _is_in_fold(2, 4),
        F.col("found.language").alias("lang_pred"),
        "found.score",
    )


def measure_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched item ids and a contamination flag."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity 0.95, its component and whether deduplication keeps it."""
    groups_df = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups_df.select(
        "vec_id",
        "n_links",
        "component_id",
        F.expr("vec_id <=> component_id").alias("kept"),
    )


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base licence phrase positions, all its licence labels and its best match score."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(f"{matches_column}.label")), ","
        )

    scanned_df = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )
