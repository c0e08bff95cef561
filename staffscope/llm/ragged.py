"""Ragged arrays, stored as a flat array plus row offsets (`bounds`): row i is `flat[bounds[i]:bounds[i + 1]]`."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_rows(
    flat: np.ndarray, bounds: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row of integers with `operation` (sum by default). Empty rows yield 0."""
    result = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    result[non_empty] = operation.reduceat(flat, bounds[:-1][non_empty], dtype=np.int64)
    return result


def sort_rows(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each row in place, and return a mask of the first occurrence of each value within its row."""
    for start, end in pairwise(bounds.tolist()):
        flat[start:end].sort()
    is_first = np.ones(len(flat) + 1, bool)
    is_first[1:-1] = flat[1:] != flat[:-1]
    is_first[bounds] = True
    return is_first[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and bounds of each run of consecutive equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return values[bounds[:-1]], bounds


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or `default` if it is missing. `keys` must be sorted ascending."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is at most `max_size`."""
    _, bounds = find_runs(lengths_to_bounds(sizes)[:-1] // max_size)
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]


def from_binary(
    array: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow string or binary array as a ragged array of `dtype`. The input must not contain nulls."""
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    large_array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_array.buffers()
    bounds = np.frombuffer(
        offsets_buffer, np.int64, len(large_array) + 1, large_array.offset * 8
    )
    flat = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow array of numeric lists to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(array).fill_null(0).to_numpy()
    return array.flatten().to_numpy(), lengths_to_bounds(lengths)


def to_lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), flat)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
