"""Vantage-point trees over 64-bit fingerprints, for finding every pair within a Hamming radius.

Each node partitions fingerprints by their distance from a vantage point. By the triangle inequality, two
fingerprints within ``radius`` of each other differ by at most ``radius`` in that distance. Extending the inner
branch ``radius`` beyond the boundary therefore guarantees that every matching pair shares a branch, so no
cross-branch comparisons are needed.

Distances between random 64-bit values concentrate around 32, so the branches would overlap by 29% at every level
for a radius of 3. However, a matching pair differs by at most half the radius in one of its 32-bit halves.
Building one tree per half finds all pairs with an overlap of only 14%.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
HALF_MASKS = (ALL_BITS >> 32, ALL_BITS >> 32 << 32)

_NUM_CANDIDATES = 4
# Maximum fraction of a node's points in its larger branch: to partition the work, and to also reduce comparisons.
_DIVIDES, _SAVES = 0.85, 0.72
_LEAF_SIZE = 256
_COMPARISONS_PER_BATCH = 1 << 21


def hamming_distances(
    points: np.ndarray, others: np.ndarray | int, bit_mask: np.ndarray | int
) -> np.ndarray:
    """Compute Hamming distances over the bits set in ``bit_mask``."""
    return np.bitwise_count((points ^ np.uint64(others)) & np.uint64(bit_mask))


class Split(NamedTuple):
    """A node's split rule: the vantage point, the bit mask for distances, and the branches' distance thresholds.

    Each field may also be an array, to apply a different split to each point.
    """

    vantage: int
    bits: int
    boundary: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks selecting the points in the inner and outer branches."""
        distances = hamming_distances(points, self.vantage, self.bits)
        return distances <= self.boundary + self.overlap, distances > self.boundary


def choose_split(
    points: np.ndarray,
    half_mask: int,
    radius: int,
    max_fraction: float,
    rng: np.random.Generator,
) -> Split | None:
    """Return the most balanced candidate split, or None if all put over ``max_fraction`` of the points in one branch.

    Falls back to all 64 bits when the points are nearly identical under ``half_mask``.
    """
    vantages = [
        *rng.choice(points, _NUM_CANDIDATES),
        *rng.integers(0, 1 << 64, _NUM_CANDIDATES, np.uint64),
    ]
    for bit_mask, overlap in ((half_mask, radius // 2), (ALL_BITS, radius)):
        candidates = []
        for vantage in map(int, vantages):
            cum_counts = np.bincount(
                hamming_distances(points, vantage, bit_mask), minlength=65 + overlap
            ).cumsum()
            max_branch_sizes = np.maximum(
                cum_counts[overlap:], len(points) - cum_counts[:65]
            )
            candidates.append(
                (max_branch_sizes.min(), vantage, int(max_branch_sizes.argmin()))
            )
        branch_size, vantage, boundary = min(candidates)
        if branch_size <= max_fraction * len(points):
            return Split(vantage, bit_mask, boundary, overlap)
    return None


@dataclass(frozen=True)
class VantageTree:
    """A tree stored as each node's split and inner child index (0 for a leaf). The outer child is at ``inner + 1``."""

    splits: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, half_mask: int, radius: int, leaf_size: int
    ) -> VantageTree:
        """Build a tree, splitting until each leaf has at most ``leaf_size`` points or cannot be split."""
        rng = np.random.default_rng(0)
        splits = []
        inner = []
        queue = deque([points])
        while queue:
            subset = queue.popleft()
            split = (
                choose_split(subset, half_mask, radius, _DIVIDES, rng)
                if len(subset) > leaf_size
                else None
            )
            splits.append(split or Split(0, 0, 0, 0))
            inner.append(len(splits) + len(queue) if split else 0)
            queue += (
                [subset[in_branch] for in_branch in split.branches(subset)]
                if split
                else []
            )
        return cls(np.array(splits, np.uint64), np.array(inner))

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of leaf and row indices, with one entry for every leaf that each point reaches."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        assignments = []
        while len(rows) or not assignments:
            is_leaf = self.inner[nodes] == 0
            assignments.append((nodes[is_leaf], rows[is_leaf]))
            nodes, rows = nodes[~is_leaf], rows[~is_leaf]
            child_offsets, indices = np.nonzero(
                Split(*self.splits[nodes].T).branches(points[rows])
            )
            nodes = self.inner[nodes[indices]] + child_offsets
            rows = rows[indices]
        return tuple(map(np.concatenate, zip(*assignments)))


def iter_leaves(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield each leaf's row indices, splitting while that reduces comparisons. Only one path is kept in memory."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) > _LEAF_SIZE and (
            split := choose_split(points[rows], half_mask, radius, _SAVES, rng)
        ):
            stack += [rows[in_branch] for in_branch in split.branches(points[rows])]
        elif len(rows):
            yield rows


def find_pairs_within_radius(
    points: np.ndarray, half_mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs ``left < right`` within ``radius``. Run with both half masks to find all pairs.

    Pairs near a split boundary may be yielded more than once.
    """
    for rows in iter_leaves(points, half_mask, radius):
        leaf = points[rows]
        batch_size = max(1, _COMPARISONS_PER_BATCH // len(rows))
        for start in range(0, len(rows), batch_size):
            left, right = np.nonzero(
                np.bitwise_count(leaf[start : start + batch_size, None] ^ leaf[start:])
                <= radius
            )
            is_ordered = left < right
            yield rows[start + left[is_ordered]], rows[start + right[is_ordered]]
