"""Helpers for ragged arrays stored as flat NumPy arrays: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def unpack_binary_array(array: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of an Arrow binary array's data and offsets."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(
        offsets, np.int64, len(array) + 1, 8 * array.offset
    )


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list column. Null lists are treated as empty."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.flatten().to_numpy(zero_copy_only=False),
        combined.value_lengths().fill_null(0).to_numpy(),
    )


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an Arrow list column to matrix rows, truncated or zero-padded to ``width`` (default: the longest list)."""
    values, lengths = unpack_list_array(lists)
    max_length = int(lengths.max(initial=0))
    width = max_length if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), max(width, max_length)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
