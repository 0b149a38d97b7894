"""Harmonic bin packing of tokenised documents into training sequences.

A segment with a length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a sequence of
that class holds exactly ``k`` segments (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). Sequences
are independent, so each task packs its own partition in a single pass, without a shuffle.

Size classes alone could leave up to half of a sequence empty. To limit padding, a segment that would waste too
much of its slot is split to fill a slot of the next class exactly, and the remainder is packed separately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewright.llm.tokens import TokenizerSpec

_ID_TYPE = np.dtype("<u4")
_TOKENS_PER_BATCH = 1 << 20


class Segment(NamedTuple):
    """A contiguous slice of token ids, beginning at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: Any
    start: int
    doc_tokens: int
    ids: np.ndarray


def iter_segment_lengths(
    num_tokens: int, capacity: int, max_padding: float
) -> Iterator[int]:
    """Yield segment lengths such that the last slot's padding is at most ``max_padding`` times the document length.

    The length used for this limit is capped at ``capacity``, so long documents are not allowed extra padding.
    """
    padding_limit = max_padding * min(num_tokens, capacity)
    while num_tokens:
        slots = capacity // num_tokens
        fits = slots and capacity // slots - num_tokens <= padding_limit
        length = num_tokens if fits else capacity // (slots + 1)
        yield length
        num_tokens -= length


def pack_harmonic_bins(
    segments: Iterable[Segment], capacity: int
) -> Iterator[list[Segment]]:
    """Pack segments using one open bin per size class, then repack incomplete bins with first-fit decreasing."""
    open_bins = defaultdict(list)
    for segment in segments:
        slots = capacity // len(segment.ids)
        open_bins[slots].append(segment)
        if len(open_bins[slots]) == slots:
            yield open_bins.pop(slots)
    mixed_bins, free_space = [], []
    for segment in sorted(
        (seg for open_bin in open_bins.values() for seg in open_bin),
        key=lambda seg: -len(seg.ids),
    ):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= len(segment.ids)),
            len(free_space),
        )
        if bin_index == len(free_space):
            mixed_bins.append([])
            free_space.append(capacity)
        mixed_bins[bin_index].append(segment)
        free_space[bin_index] -= len(segment.ids)
    yield from mixed_bins


def _build_sequence(sequence_id: int, segments: list[Segment]) -> dict:
    spans, offset = [], 0
    for segment in segments:
        spans.append(
            (
                segment.doc_id,
                segment.start,
                len(segment.ids),
                segment.doc_tokens,
                offset,
            )
        )
        offset += len(segment.ids)
    return {
        "sequence_id": sequence_id,
        "tokens": offset,
        "ids": b"".join(s.ids for s in segments),
        "pieces": spans,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerSpec,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``tokens`` (the token count), ``ids`` (unpadded little-endian
    uint32) and ``pieces``, the ordered segments with their ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` and ``offset`` in the sequence. Every token belongs to exactly one segment. A larger
    ``max_padding`` means fewer splits; at 1, only documents longer than ``capacity`` are split.

    Null or empty text produces only ``end_id``, and malformed UTF-8 is decoded as U+FFFD. Duplicate rows and rows
    with a null id are packed normally, and other columns are not read. Sequence ids are unique but not consecutive.
    They depend on the input partitioning; each partition is sorted by document id so task retries are deterministic.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    segment_type = f"struct<doc_id {id_type}, start long, length long, doc_tokens long, offset long>"
    schema = StructType.fromDDL(
        f"sequence_id long, tokens long, ids binary, pieces array<{segment_type}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        encode, eos = None, np.array([end_id], _ID_TYPE)
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = np.concatenate(
                    [encode((text.as_py() or b"").decode(errors="replace")), eos]
                )
                start = 0
                for length in iter_segment_lengths(len(ids), capacity, max_padding):
                    yield Segment(
                        doc_id,
                        start,
                        len(ids),
                        ids[start : start + length].astype(_ID_TYPE),
                    )
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = enumerate(
            pack_harmonic_bins(iter_segments(batches), capacity),
            TaskContext.get().partitionId() << 32,
        )
        while rows := [
            _build_sequence(*entry)
            for entry in islice(bins, max(1, _TOKENS_PER_BATCH // capacity))
        ]:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return texts_df.sortWithinPartitions("id", "text").mapInArrow(
        pack_partition, schema
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``sequence_id``, metadata and slice of ``ids``."""
    segments_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_start = F.col("offset") * _ID_TYPE.itemsize + 1
    byte_length = F.col("length") * _ID_TYPE.itemsize
    return segments_df.withColumn(
        "ids", F.substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    )
