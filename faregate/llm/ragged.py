"""Helpers for ragged arrays stored in one flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and bounds of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
