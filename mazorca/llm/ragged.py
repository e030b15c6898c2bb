"""Ragged arrays: many short sequences stored as one flat NumPy array plus offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments."""
    return np.diff(sizes_to_offsets(values)[offsets])


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices, each within ``budget`` excluding its last item."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[:-1] // budget)
        )
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)
