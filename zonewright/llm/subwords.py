"""Hashed character n-gram features. These tolerate misspellings, which leave most of a word's n-grams intact."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from zonewright.llm.arrays import lengths_to_offsets, concat_ranges
from zonewright.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    fold_case,
    iter_chunk_batches,
)

BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

_SHORTEST, _LONGEST = 3, 6
_MAX_WORD_LENGTH = 256
_WORDS_PER_BATCH = 1 << 13

# Extracting n-grams uses about 100 times the text's size in memory.
BAG_BATCH_BYTES = 1 << 18


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts into lowercase words, dropping ASCII punctuation."""
    return Words.of(
        list(map(fold_case, texts)), ASCII_NON_ALPHANUMERIC, _MAX_WORD_LENGTH
    )


def iter_char_ngrams(
    words: pa.LargeBinaryArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word index, bucket) batches for all n-grams of 3 to 6 characters. Word boundaries count as characters."""
    for start in range(0, len(words), _WORDS_PER_BATCH):
        joined = b" ".join(
            [b"", *words.slice(start, _WORDS_PER_BATCH).to_pylist(), b""]
        ).decode(errors="replace")
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        word_indices = (code_points == ord(" ")).cumsum() + start - 1
        hashes = np.zeros(len(code_points), np.uint64)
        for n in range(1, min(_LONGEST, len(code_points)) + 1):
            hashes = (
                hashes[: len(code_points) - n + 1] ^ code_points[n - 1 :]
            ) * np.uint64(0x9E3779B97F4A7C15)
            if n >= _SHORTEST:
                valid_starts = np.flatnonzero(
                    word_indices[: len(hashes)] == word_indices[n - 2 : -1]
                )
                yield word_indices[valid_starts], (
                    hashes[valid_starts] >> np.uint64(64 - BUCKET_BITS)
                ).view(np.int64)


def _ngram_occurrences(
    texts: Sequence[bytes], text_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (text index, bucket) key and the word frequency for each n-gram of a text's distinct words."""
    words = split_words(texts)
    vocab, vocab_indices = words.distinct()
    keys = [
        word_indices << BUCKET_BITS | buckets
        for word_indices, buckets in iter_char_ngrams(vocab)
    ]
    sorted_keys = np.sort(np.concatenate([np.empty(0, np.int64), *keys]))
    sizes = np.bincount(sorted_keys >> BUCKET_BITS, minlength=len(vocab))
    word_ids, counts = np.unique(
        words.owners * len(vocab) + vocab_indices, return_counts=True
    )
    text_ids, word_ids = np.divmod(word_ids, max(1, len(vocab)))
    buckets = (
        sorted_keys[concat_ranges(lengths_to_offsets(sizes)[word_ids], sizes[word_ids])]
        % BUCKETS
    )
    return (text_offset + text_ids).repeat(
        sizes[word_ids]
    ) << BUCKET_BITS | buckets, counts.repeat(sizes[word_ids])


def build_ngram_bags(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram counts as (text index, bucket, count) arrays, sorted by text and bucket."""
    unique_keys = np.empty(0, np.int64)
    counts = np.empty(0)
    for text_offset, batch in iter_chunk_batches(texts, BAG_BATCH_BYTES):
        batch_keys, batch_counts = _ngram_occurrences(batch, text_offset)
        unique_keys, inverse = np.unique(
            np.append(unique_keys, batch_keys), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch_counts))
    return unique_keys >> BUCKET_BITS, unique_keys % BUCKETS, counts
