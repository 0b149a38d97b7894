"""Detect and remove benchmark contamination in training texts.

Every word n-gram in the benchmark is hashed, and the sorted hashes are broadcast. Tasks hash the n-grams in their
texts, look them up, and verify each match word by word, so hash collisions cost time but never cause false
positives. The corpus is not shuffled, and long texts are scanned in overlapping chunks.

A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z is lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.names import quoted
from zonewright.llm.arrays import unpack_binary_array, lengths_to_offsets, concat_ranges
from zonewright.llm.expressions import bind_once
from zonewright.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    BATCH_BYTES,
    Words,
    chunk_text,
    batch_texts,
)
from zonewright.operators.joins import lookup_join
from zonewright.operators.mapping import union_sources
from zonewright.sources.scratch import materialize

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_FILTER_BITS = 24
_HITS_PER_BATCH = 1 << 16
_SEPARATORS = re.escape(ASCII_NON_ALPHANUMERIC)
_END_OF_WORD = re.compile(b"(?<=[^%s])[%s]" % (_SEPARATORS, _SEPARATORS))

_SPAN_FIELDS = ["first_word", "end_word", "first_byte", "end_byte"]
_HITS_TYPE = f"n_words long, spans array<struct<{' long, '.join(_SPAN_FIELDS)} long>>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for n-gram contamination detection.

    A word is a hit if it is part of a sequence matching ``window`` consecutive words of a benchmark item, or the
    entire item if it is shorter. A text is contaminated if at least one in ``words_per_hit`` of its words is a hit.
    A benchmark larger than ``max_broadcast_bytes`` is broadcast in shards of about that size, at the cost of one
    corpus scan per shard.
    """

    window: int = 13
    words_per_hit: int = 20
    max_broadcast_bytes: int = 16 << 20


def _tokenize_normalised(texts: Sequence[bytes]) -> Words:
    return Words.of([text.lower() for text in texts], ASCII_NON_ALPHANUMERIC)


def _iter_overlapping_chunks(
    texts: Sequence[bytes], overlap: int, chunk_bytes: int
) -> Iterator[tuple[int, int, int, Words]]:
    """Tokenize all short texts as one batch, then each long text in chunks that overlap by ``overlap`` words.

    Yields ``(text_index, word_offset, byte_offset, words)``, with offsets into the first text of the batch or chunk.
    """
    yield 0, 0, 0, _tokenize_normalised(
        [text if len(text) <= chunk_bytes else b"" for text in texts]
    )
    for text_index, text in enumerate(texts):
        word_offset = start = end = 0
        for chunk in (
            chunk_text(text, chunk_bytes, _END_OF_WORD)
            if len(text) > chunk_bytes
            else ()
        ):
            end += len(chunk)
            words = _tokenize_normalised([text[start:end]])
            yield text_index, word_offset, start, words
            stride = max(0, len(words.starts) - overlap)
            word_offset = word_offset + stride
            start = start + words.starts[stride] if stride < len(words.starts) else end


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> np.ndarray:
    """Return one row per maximal run of matched words: the text index followed by the ``_SPAN_FIELDS`` values."""
    hit_indices = np.flatnonzero(is_hit)
    # Adding the text index leaves a gap between texts, so spans never cross a text boundary.
    positions = hit_indices + words.owners[hit_indices]
    first = hit_indices[np.diff(positions, prepend=-2) != 1]
    last = hit_indices[np.diff(positions, append=-2) != 1]
    text_offsets = lengths_to_offsets(words.counts)[words.owners[first]]
    end_bytes = words.starts[last] + words.lengths[last]
    return np.column_stack(
        [
            words.owners[first],
            first - text_offsets,
            last + 1 - text_offsets,
            words.starts[first],
            end_bytes,
        ]
    )


def _merge_chunk_spans(spans: np.ndarray) -> list[np.ndarray]:
    """Sort :func:`_find_hit_spans` rows, merge adjacent or overlapping spans per text, and return the columns."""
    text_indices, first_words, end_words, first_bytes, end_bytes = spans[
        np.lexsort((spans[:, 1], spans[:, 0]))
    ].T
    running_max_end = np.maximum.accumulate(
        np.append(-1, text_indices << 32 | end_words)
    )
    group_starts = np.flatnonzero(
        (text_indices << 32 | first_words) > running_max_end[:-1]
    )
    end_words, end_bytes = (
        np.maximum.reduceat(ends, group_starts) for ends in (end_words, end_bytes)
    )
    return [
        text_indices[group_starts],
        first_words[group_starts],
        end_words,
        first_bytes[group_starts],
        end_bytes,
    ]


def _window_hashes(
    words: Words, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with its n-gram hashes by start position, using each word's length and first 8 bytes."""
    data, offsets = unpack_binary_array(words.values)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(data), "<u8", padded, strides=1)[offsets[:-1]]
    prefixes <<= (64 - 8 * np.minimum(words.lengths, 8)).astype(np.uint64)
    word_hashes = (prefixes ^ (prefixes >> np.uint64(29))) * np.uint64(
        _HASH_MULTIPLIER
    ) + words.lengths.astype(np.uint64)
    word_hashes ^= word_hashes >> np.uint64(32)
    hashes = np.zeros(len(word_hashes), np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = hashes[: len(word_hashes[width - 1 :])]
        hashes += word_hashes[width - 1 :]
        hashes *= np.uint64(_HASH_MULTIPLIER)
        if width in widths:
            yield width, hashes


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class BenchmarkIndex:
    """N-gram index of benchmark items, storing the sorted hashes and their start positions for each width."""

    def __init__(self, item_ids: Sequence[str], texts: Sequence[bytes], window: int):
        words = _tokenize_normalised(texts)
        self._item_ids = pa.array(item_ids, pa.string())
        self._words = words.values
        self._items = words.owners
        self._windows = {}
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        widths = np.minimum(words.counts, window)
        for width, hashes in _window_hashes(words, np.unique(widths).tolist()):
            has_width = widths == width
            starts = concat_ranges(
                lengths_to_offsets(words.counts)[:-1][has_width],
                words.counts[has_width] - width + 1,
            )
            starts = starts[np.argsort(hashes[starts])]
            self._windows[width] = hashes[starts], starts
            bitmap[_filter_slots(hashes[starts])] = True
        self._filter = np.packbits(bitmap, bitorder="little")

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of verified n-gram matches as (width, start positions, benchmark item indices)."""
        for width, hashes in _window_hashes(words, list(self._windows)):
            index_hashes, index_starts = self._windows[width]
            slots = _filter_slots(hashes)
            starts = np.flatnonzero(
                (self._filter[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            )
            starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
            lower_bounds = np.searchsorted(index_hashes, hashes[starts])
            match_counts = (
                np.searchsorted(index_hashes, hashes[starts], "right") - lower_bounds
            )
            split_points = (
                np.flatnonzero(np.diff(match_counts.cumsum() // _HITS_PER_BATCH)) + 1
            )
            for batch in np.split(np.arange(len(starts)), split_points):
                text_starts = starts[batch].repeat(match_counts[batch])
                item_starts = index_starts[
                    concat_ranges(lower_bounds[batch], match_counts[batch])
                ]
                text_words = words.values.take(
                    (text_starts[:, None] + np.arange(width)).ravel()
                )
                item_words = self._words.take(
                    (item_starts[:, None] + np.arange(width)).ravel()
                )
                is_match = (
                    pc.equal(text_words, item_words)
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, width)
                    .all(axis=1)
                )
                yield width, text_starts[is_match], self._items[item_starts[is_match]]

    def scan(
        self, texts: Sequence[bytes], stretch_bytes: int = BATCH_BYTES
    ) -> pa.StructArray:
        """Return the word count, maximal matched spans and matching benchmark item IDs for each text."""
        item_count = max(1, len(self._item_ids))
        overlap = max(self._windows, default=1) - 1
        n_words = np.zeros(len(texts), np.int64)
        chunk_spans = []
        text_item_keys = np.empty(0, np.int64)
        for text_index, word_offset, byte_offset, words in _iter_overlapping_chunks(
            texts, overlap, stretch_bytes
        ):
            n_words[text_index : text_index + len(words.counts)] = (
                word_offset + words.counts
            )
            is_hit = np.zeros(len(words.owners), bool)
            for width, starts, item_indices in self._occurrences(words):
                is_hit[starts[:, None] + np.arange(width)] = True
                text_item_keys = np.union1d(
                    text_item_keys,
                    (text_index + words.owners[starts]) * item_count + item_indices,
                )
            chunk_spans.append(
                _find_hit_spans(words, is_hit)
                + [text_index, word_offset, word_offset, byte_offset, byte_offset]
            )
        span_text_indices, *bounds = _merge_chunk_spans(np.concatenate(chunk_spans))

        def group_by_text(text_indices: np.ndarray, values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
                    np.int32
                ),
                values,
            )

        spans = group_by_text(
            span_text_indices, pa.StructArray.from_arrays(bounds, _SPAN_FIELDS)
        )
        item_ids = group_by_text(
            text_item_keys // item_count,
            self._item_ids.take(text_item_keys % item_count),
        )
        return pa.StructArray.from_arrays(
            [pa.array(n_words), spans, item_ids], ["n_words", "spans", "item_ids"]
        )


def _scan(items: DataFrame, window: int, text: Column) -> Column:
    """Match a text column against benchmark items. Spark broadcasts the index as part of the UDF closure."""
    item_data = items.toArrow().to_pydict()
    index = BenchmarkIndex(item_data["item_id"], item_data["text"], window)

    @F.arrow_udf(_HITS_TYPE)
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([index.scan(batch) for batch in batch_texts(texts)])

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return benchmark_hits.asNondeterministic()(text)


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField(
            "end_byte", F.greatest(last["end_byte"], span["end_byte"])
        )
        updated_spans = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], updated_spans).otherwise(
            F.array_append(merged, span)
        )

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), merge_or_append)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, text_column: str
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with ``n_words``, ``spans`` and ``item_ids``."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), F.col("text").cast("binary")
    ).dropna()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.octet_length("item_id") + 8)).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // rule.max_broadcast_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    shards = [items.filter(shard_id == i).distinct() for i in range(num_shards)]
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_column]
    scans = (
        rows.withColumn("hits", _scan(shard, rule.window, text)).select("row", "hits.*")
        for shard in shards
    )
    first_scan = next(scans)
    if num_shards == 1:
        return first_scan

    digest = F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest")
    array_columns = ("spans", "item_ids")
    other_scans = [
        materialize(
            scan.filter(F.size("spans") > 0).select(digest, *array_columns).distinct()
        )
        for scan in scans
    ]
    agg_exprs = [
        F.flatten(F.collect_list(column)).alias(f"more_{column}")
        for column in array_columns
    ]
    other_hits = union_sources(other_scans).groupBy("digest").agg(*agg_exprs)
    joined = lookup_join(first_scan.select("*", digest), other_hits, "digest")
    spans, item_ids = [
        F.coalesce(F.concat(column, f"more_{column}"), column)
        for column in array_columns
    ]
    return joined.select(
        "row", "n_words", _merge_spans(spans).alias("spans"), item_ids.alias("item_ids")
    )


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, text_column: str
) -> DataFrame:
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    with_counts = _with_hits(docs, benchmark, rule, text_column).withColumn(
        "n_hit", n_hit
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        F.col("n_hit") * rule.words_per_hit >= F.col("n_words")
    )
    return with_counts.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct("item_ids")),
            "contaminated": is_contaminated,
        }
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID with ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Spans are maximal runs of matched words, given as
    zero-based ranges ``[first_word, end_word)`` and ``[first_byte, end_byte)``. Matching item IDs are deduplicated
    and sorted as strings; a null ID becomes an empty string.

    Null and empty texts have no words and never match, in either input. Each row is evaluated independently,
    regardless of its ID or any duplicates. Other columns are not read.
    """
    flagged = _flag_contamination(
        docs.select(id_column, text_column), benchmark, rule, text_column
    )
    return flagged.select(
        f"row.{quoted(id_column)}",
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving all columns unchanged."""
    return (
        _flag_contamination(docs, benchmark, rule, text_column)
        .filter("NOT contaminated")
        .select("row.*")
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text_column: str = "text",
) -> DataFrame:
    """Remove every matched span from the text, keeping all rows and columns. Null texts stay null."""

    def remove_spans(text_bytes: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end_byte").cast("array<int>"), 0)
        ends = F.array_append(
            F.col("spans.first_byte").cast("array<int>"), F.length(text_bytes)
        )
        clean_segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        return F.when(
            text_bytes.isNotNull(),
            F.array_join(clean_segments.cast("array<string>"), ""),
        )

    clean_text = bind_once(F.col("row")[text_column].cast("binary"), remove_spans)
    rows = _with_hits(docs, benchmark, rule, text_column)
    return rows.select(
        F.col("row").withField(quoted(text_column), clean_text).alias("row")
    ).select("row.*")
