"""Vectorized forward-backward algorithm over word segmentation lattices for unigram language models."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zonewright.llm.arrays import unpack_binary_array

# These limits and the per-byte probability scaling prevent float64 underflow and overflow in the lattice sums.
MAX_WORD_BYTES = 48
MIN_PROBABILITY = 1e-10
_BYTE_SCALE = 65536.0

_CELLS_PER_BATCH = 1 << 20


class Vocabulary:
    """Subword vocabulary stored as a byte trie. Includes every single byte, so any text can be segmented.

    Nodes are numbered breadth-first, so a node's children have consecutive IDs and a bitmask records which exist.
    """

    def __init__(self, pieces: Sequence[bytes]):
        valid_pieces = {
            piece for piece in pieces if 0 < len(piece) <= MAX_WORD_BYTES + 1
        }
        self.pieces = sorted(
            valid_pieces | {bytes([byte_value]) for byte_value in range(256)}
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        transitions = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._masks = np.zeros(4 * len(node_ids), np.uint64)
        np.bitwise_or.at(
            self._masks,
            transitions >> 6,
            np.uint64(1) << (transitions & 63).astype(np.uint64),
        )
        child_counts = np.bitwise_count(self._masks)
        self._earlier_children = child_counts.cumsum(dtype=np.int32) - child_counts

    @classmethod
    def read_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a ``.tiktoken`` file, where each line starts with a Base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Prefix-match slices of ``data`` against the trie, yielding (length, slice indices, piece IDs) per length."""
        rows = np.arange(len(starts))
        node_ids = np.zeros(len(starts), np.int64)
        length = 0
        while len(rows):
            byte_values = data[starts[rows] + length]
            slots = 4 * node_ids + (byte_values >> 6)
            rank_masks = self._masks[slots] << (63 - (byte_values & 63))
            hits = np.flatnonzero(rank_masks.view(np.int64) < 0)
            rows, length = rows[hits], length + 1
            node_ids = (
                self._earlier_children[slots[hits]] + np.bitwise_count(rank_masks[hits])
            ).astype(np.int64)
            piece_ids = self._piece_at[node_ids]
            terminal = np.flatnonzero(piece_ids >= 0)
            yield length, rows[terminal], piece_ids[terminal]
            active = np.flatnonzero(starts[rows] + length < ends[rows])
            rows, node_ids = rows[active], node_ids[active]


class LatticeEdges(NamedTuple):
    """Word indices and piece IDs for the lattice edges spanning byte offsets ``start`` to ``end``."""

    start: int
    end: int
    rows: np.ndarray
    pieces: np.ndarray


class UnigramModels:
    """Unigram language models with a shared vocabulary, one per column of ``probabilities``."""

    def __init__(self, vocabulary: Vocabulary, probabilities: np.ndarray):
        self._vocabulary = vocabulary
        self._weights = (
            np.maximum(probabilities, MIN_PROBABILITY)
            * (_BYTE_SCALE**vocabulary.lengths)[:, None]
        )

    def _lattices(
        self, words: pa.LargeBinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[LatticeEdges]]]:
        """Batch words of similar length and yield their indices, lengths and edges ordered by start offset."""
        data, offsets = unpack_binary_array(words)
        all_lengths = np.diff(offsets)
        pending = np.argsort(-all_lengths, kind="stable")
        while len(pending):
            batch_size = max(
                256,
                _CELLS_PER_BATCH
                // (self._weights.shape[1] * (all_lengths[pending[0]] + 1)),
            )
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            lengths, edges = all_lengths[batch], []
            for start in range(lengths[0]):
                active = batch[: np.count_nonzero(lengths > start)]
                matches = self._vocabulary.matches(
                    data, offsets[active] + start, offsets[active + 1]
                )
                edges += [
                    LatticeEdges(start, start + length, rows, ids)
                    for length, rows, ids in matches
                    if len(rows)
                ]
            yield batch, lengths, edges

    def _forward(self, lengths: np.ndarray, edges: list[LatticeEdges]) -> np.ndarray:
        """Run the forward pass, returning each prefix's total segmentation weight indexed by (offset, word, model)."""
        alpha = np.zeros((lengths[0] + 1, len(lengths), self._weights.shape[1]))
        alpha[0] = 1
        for start, end, rows, piece_ids in edges:
            contribution = alpha[start].take(rows, axis=0) * self._weights.take(
                piece_ids, axis=0
            )
            alpha[end][rows] = alpha[end].take(rows, axis=0) + contribution
        return alpha

    def log_likelihoods(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Return log-likelihoods marginalized over all segmentations, indexed by (word, model)."""
        result = np.zeros((len(words), self._weights.shape[1]))
        for batch, lengths, edges in self._lattices(words):
            totals = self._forward(lengths, edges)[lengths, np.arange(len(batch))]
            result[batch] = np.log(totals) - lengths[:, None] * np.log(_BYTE_SCALE)
        return result

    def expected_counts(
        self, words: pa.LargeBinaryArray, counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts indexed by (piece, model), given each word's count for each model."""
        expected = np.zeros_like(self._weights)
        for batch, lengths, edges in self._lattices(words):
            alpha = self._forward(lengths, edges)
            word_ends = (lengths, np.arange(len(batch)))
            beta = np.zeros_like(alpha)
            beta[word_ends] = counts[batch] / alpha[word_ends]
            for start, end, rows, piece_ids in reversed(edges):
                contribution = self._weights[piece_ids] * beta[end, rows]
                beta[start, rows] += contribution
                np.add.at(expected, piece_ids, alpha[start, rows] * contribution)
        return expected
