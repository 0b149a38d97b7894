"""Pivot permutation indexing: represent vectors by their nearest pivots and compare those in the same inverted list.

Similar vectors rank the pivots in nearly the same order (Chávez, Figueroa and Navarro, "Effective
Proximity Retrieval by Ordering Permutations", 2008).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from zonewright.llm.arrays import to_binary_array, unpack_list_array, lengths_to_offsets

_SCORES_PER_BATCH = 1 << 22
# Above this candidate density, a full matrix multiplication is faster than gathering the candidate vectors.
_DENSITY_THRESHOLD = 0.02
# A sampled vector is redundant as a pivot if its cosine similarity to an earlier one exceeds this value.
_REDUNDANT_COSINE = 0.9


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Finite vectors at length 1 in double precision, however large or small they were. Zero vectors stay."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def quantise_vectors(vectors: pa.Array) -> pa.BinaryArray:
    """Quantise finite, non-zero vectors to int8, scaling each by its maximum absolute value."""
    values, lengths = unpack_list_array(vectors)
    offsets = lengths_to_offsets(lengths)
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1]).astype(np.float64)
    return to_binary_array(
        np.rint(values / max_abs.repeat(lengths) * 127).astype(np.int8), offsets
    ).cast(pa.binary())


def relax_threshold(threshold: float, codes: np.ndarray) -> float:
    """Return a lower bound on the cosine similarity of quantised ``codes`` whose original vectors meet ``threshold``.

    Rounding changes each component by at most 0.5, which bounds the angle between a vector and its code.
    """
    min_norm = np.linalg.norm(codes.astype(np.float64), axis=1).min()
    max_angle_error = math.asin(min(1, math.sqrt(codes.shape[1]) / 2 / min_norm))
    return (
        math.cos(min(math.pi, math.acos(min(1, threshold)) + 2 * max_angle_error))
        - 1e-9
    )


def select_pivots(sample: np.ndarray) -> np.ndarray:
    """Normalise the sampled vectors and drop near-duplicates of earlier ones."""
    normalised = normalise_rows(sample)
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(sample)))
    is_pivot = np.ones(len(normalised), bool)
    for start in range(0, len(normalised), batch_size):
        is_similar = (
            normalised[start : start + batch_size] @ normalised[: start + batch_size].T
            > _REDUNDANT_COSINE
        )
        is_pivot[start : start + batch_size] = ~np.tril(is_similar, start - 1).any(
            axis=1
        )
    return normalised[is_pivot]


def find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest pivots for each unit vector, nearest first."""
    nearest = np.empty((len(unit_vectors), k), np.int32)
    step = max(1, _SCORES_PER_BATCH // len(pivots))
    negated_pivots = -pivots.astype(np.float32).T
    for start in range(0, len(unit_vectors), step):
        dist = unit_vectors[start : start + step].astype(np.float32) @ negated_pivots
        top_k = np.argpartition(dist, k - 1, axis=1)[:, :k]
        nearest[start : start + step] = np.take_along_axis(
            top_k, np.take_along_axis(dist, top_k, 1).argsort(axis=1), 1
        )
    return nearest


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Count the pivots shared by each left/right pair of permutations, optionally only indices less than ``below``.

    Builds an inverted index of the right side by pivot, then sums the entries for each left row's pivots.
    """
    pivots, pivot_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[pivot_indices[len(left) :], np.arange(len(right))[:, None]] = 1
    if below is not None:
        inverted_index[pivots >= below] = 0
    shared_counts = np.zeros((len(left), len(right)), np.uint8)
    for column in pivot_indices[: len(left)].T:
        shared_counts += inverted_index[column]
    return shared_counts


def verify_candidates(
    candidates: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices of candidate unit-vector pairs with a cosine similarity of at least ``threshold``."""
    if np.count_nonzero(candidates) > _DENSITY_THRESHOLD * candidates.size:
        return np.nonzero(candidates & (left @ right.T >= threshold))
    left_indices, right_indices = np.nonzero(candidates)
    is_match = (
        np.einsum("ij,ij->i", left[left_indices], right[right_indices]) >= threshold
    )
    return left_indices[is_match], right_indices[is_match]
