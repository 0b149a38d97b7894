"""Text quality features that apply to any language with whitespace-delimited words."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewright.llm.words import (
    WHITESPACE,
    Words,
    iter_chunk_batches,
    sum_over_chunks,
    batch_texts,
)

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(code) in members for members in _BYTE_CLASSES.values()]
        for code in range(256)
    ],
    float,
)

# Count repeated short n-grams within fixed-size windows so that the repetition ratio does not grow with text length.
_REPEAT_WINDOW_WORDS = 128
_NGRAM_SIZES = (1, 2, 4)
# Passages of this length rarely repeat by chance, so their repeats are counted over the whole text.
_PASSAGE_WORDS = 8

STATISTICS = (
    *_BYTE_CLASSES,
    *[f"repeated_{n}_grams" for n in _NGRAM_SIZES],
    "single_characters",
    "short_words",
    "long_words",
    "repeated_passages",
    "is_blank",
)


def _count_repeated_ngrams(words: Words) -> list[np.ndarray]:
    """Count the n-grams that repeat an earlier one in the same window, per n-gram size and text."""
    word_ids = words.distinct()[1].astype(np.uint64) + np.uint64(1)
    positions = (
        np.arange(len(word_ids)) - (words.counts.cumsum() - words.counts)[words.owners]
    )
    is_start = positions % _REPEAT_WINDOW_WORDS == 0
    window_keys = (is_start.cumsum() - 1).astype(np.uint64) << np.uint64(32)
    window_to_text = words.owners[is_start]
    hashes = np.zeros(len(word_ids), np.uint64)
    counts = []
    for n in range(1, max(_NGRAM_SIZES) + 1):
        hashes = (hashes + np.roll(word_ids, n - 1)) * np.uint64(0x9E3779B97F4A7C15)
        if n in _NGRAM_SIZES:
            keys = np.sort((window_keys | hashes >> np.uint64(32))[positions >= n - 1])
            repeat_windows = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).view(
                np.int64
            )
            counts.append(
                np.bincount(window_to_text[repeat_windows], minlength=len(words.counts))
            )
    return counts


def _hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return an array of word hashes for each text, preserving word order."""
    hashes_by_text = [[] for _ in texts]
    for text_offset, chunks in iter_chunk_batches(texts):
        words = Words.of(chunks, WHITESPACE)
        vocab, vocab_indices = words.distinct()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocab.to_pylist()), np.uint64)[
            vocab_indices
        ]
        for text_hashes, part in zip(
            hashes_by_text[text_offset:], np.split(hashes, words.counts.cumsum()[:-1])
        ):
            text_hashes.append(part)
    return list(map(np.concatenate, hashes_by_text))


def _count_repeated_passages(hashes: np.ndarray) -> int:
    """Count the passages of ``_PASSAGE_WORDS`` words that repeat an earlier one anywhere in the text."""
    passage_hashes = np.zeros(max(0, len(hashes) - _PASSAGE_WORDS + 1), np.uint64)
    for offset in range(_PASSAGE_WORDS):
        passage_hashes *= np.uint64(0x9E3779B97F4A7C15)
        passage_hashes += hashes[offset : offset + len(passage_hashes)]
    passage_hashes.sort()
    return np.count_nonzero(passage_hashes[1:] == passage_hashes[:-1])


def _count_features(texts: Sequence[bytes]) -> np.ndarray:
    """Count each text's words, bytes per class, repeated n-grams and words per length category."""
    words = Words.of(texts, WHITESPACE)
    byte_counts = np.zeros((len(texts), len(_BYTE_CLASSES)))
    for row, text in enumerate(texts):
        byte_counts[row] = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
        )
    length_masks = (
        words.lengths == 1,
        (words.lengths > 1) & (words.lengths <= 3),
        words.lengths > 24,
    )
    return np.column_stack(
        [
            words.counts,
            byte_counts,
            *_count_repeated_ngrams(words),
            *map(words.totals, length_masks),
        ]
    )


def compute_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, with counts normalised by the text's length in bytes or words."""
    num_words, byte_stats, word_stats = np.split(
        sum_over_chunks(texts, _count_features), [1, 1 + len(_BYTE_CLASSES)], axis=1
    )
    word_stats = np.column_stack(
        [word_stats, list(map(_count_repeated_passages, _hash_words(texts)))]
    )
    sizes = np.array([len(text) for text in texts])[:, None]
    return np.column_stack(
        [
            byte_stats / np.maximum(sizes, 1),
            word_stats / np.maximum(num_words, 1),
            num_words == 0,
        ]
    )


def text_statistics(text: Column | str) -> Column:
    """Return the full text's ``STATISTICS`` as an array. For null or blank text, all are 0 except ``is_blank``."""

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [compute_statistics(batch) for batch in batch_texts(texts)]
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(
            features.ravel(), len(STATISTICS)
        ).cast(pa.list_(pa.float32()))

    return statistics(text)
