"""Splitting many texts into words at once, inside a task.

Texts are handled as UTF-8 bytes, so malformed ones do no harm. A null text is an empty one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from zonewright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# A task works on about this much text at a time, and needs some twenty times that in memory.
BATCH_BYTES = 2 << 20

# The bytes that separate words.
WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_WHITESPACE = re.compile(rb"\s")


def batch_texts(
    texts: pa.Array, slice_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """All texts in order, in lists of about ``slice_bytes``. There is always at least one list."""
    held, size = [], 0
    for scalar in texts.cast(pa.large_binary()):
        if size >= slice_bytes:
            yield held
            held, size = [], 0
        held.append(scalar.as_py() or b"")
        size += len(held[-1])
    yield held


def chunk_text(
    text: bytes, size: int = BATCH_BYTES, separator: re.Pattern[bytes] = _WHITESPACE
) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes that end where words do."""
    start = 0
    while gap := separator.search(text, start + size):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def iter_chunk_batches(
    texts: Sequence[bytes], size: int = BATCH_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """The first stretches of all texts, and then each further one alone, with the number of the list's first text."""
    parts = [chunk_text(text, size) for text in texts]
    yield 0, list(map(next, parts))
    yield from (
        (number, [stretch]) for number, rest in enumerate(parts) for stretch in rest
    )


def sum_over_chunks(
    texts: Sequence[bytes], measure: Callable[[Sequence[bytes]], np.ndarray]
) -> np.ndarray:
    """For each text a row of sums over its words, which ``measure`` makes for one stretch of a long text at a time."""
    lists = iter_chunk_batches(texts)
    totals = measure(next(lists)[1])
    for number, stretch in lists:
        totals[number] += measure(stretch)[0]
    return totals


def fold_case(text: bytes) -> bytes:
    """A text with the letters of every script in lower case."""
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").lower().encode()
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order.

    ``values`` holds the words, ``starts`` the byte at which each begins in its text, and ``owners`` the number
    of that text. ``counts`` holds each text's number of words.
    """

    values: pa.LargeBinaryArray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], separators: bytes, longest: int | None = None
    ) -> Words:
        """Split at runs of ``separators``. A word of more than ``longest`` bytes becomes several."""
        gap = separators[:1]
        joined = gap.join([b"", *texts, b""])
        in_word = np.frombuffer(
            joined.translate(bytes(code not in separators for code in range(256))), bool
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        if longest and lengths.max(initial=0) > longest:
            parts = -(-lengths // longest)
            skipped = concat_ranges(np.zeros_like(parts), parts) * longest
            starts = starts.repeat(parts) + skipped
            lengths = np.minimum(lengths.repeat(parts) - skipped, longest)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(starts, text_starts))
        values = to_binary_array(
            joined.translate(None, separators), lengths_to_offsets(lengths)
        )
        return cls(
            values,
            starts - text_starts[:-1].repeat(counts),
            lengths,
            lengths_to_parent_indices(counts),
            counts,
        )

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The different words, and each word's place among them. Costly work is done once for each of these."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of one value for each of its words."""
        return np.bincount(self.owners, values, len(self.counts)).astype(float)
