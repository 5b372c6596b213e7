"""Ragged arrays: variable-length lists stored as one flat array plus offsets (``bounds``).

List ``i`` is ``flat[bounds[i]:bounds[i + 1]]``. Arrow uses this layout for strings and lists, so
tasks can vectorize over many documents without allocating a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = np.flatnonzero(np.diff(bounds))
    totals = np.zeros(len(bounds) - 1, dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate ``(left, right)`` pairs of integers in ``[0, 2^31)``."""
    keys = np.sort(left.astype(np.int64) << 32 | right)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is within ``limit``."""
    starts = np.flatnonzero(np.diff(lengths_to_bounds(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``size`` bytes of ``column`` to bound memory. Rows are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        ):
            yield batch[row_slice]
        # Otherwise Arrow retains freed memory for the lifetime of the worker, even while it is idle.
        pa.default_memory_pool().release_unused()


def from_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to a flat ``dtype`` array and its bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(
    values: pa.Array | np.ndarray, list_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group ``values`` into ``n_lists`` Arrow lists. The input must be sorted by ``list_indices``."""
    bounds = np.searchsorted(list_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
