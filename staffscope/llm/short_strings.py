"""Vectorized NumPy hash tables for short strings.

Each string is keyed by its Arrow binary view: 16 bytes that hold its length and, for short strings, the data inline.
Comparing inline keys is therefore exact, and a whole batch can be looked up with a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from staffscope.llm.words import GOLDEN_RATIO_64

_INLINE_BYTES = 12
_CACHE_BITS = 22


def factorize_strings(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings and each input's index into them, like `dictionary_encode` but faster on big batches.

    Each hash slot keeps one representative string. Only long strings and hash collisions fall back to Arrow.
    """
    (keys, _), table_bits = _to_binary_views(strings), len(strings).bit_length()
    slots = _slots(keys, table_bits)
    indices = np.arange(len(strings), dtype=np.int32)
    table = np.empty(1 << table_bits, np.int32)
    table[slots] = indices
    representatives = table.take(slots)
    fallback_indices = np.flatnonzero(
        _views_differ(keys, keys.take(representatives, axis=0)) | ~_is_inline(keys)
    )
    codes = strings.take(fallback_indices).dictionary_encode().indices.to_numpy()
    table[codes] = fallback_indices
    representatives[fallback_indices] = table[codes]

    distinct_indices = np.flatnonzero(representatives == indices)
    table[distinct_indices] = np.arange(len(distinct_indices))
    return strings.take(distinct_indices), table.take(representatives)


class StringCache:
    """A fixed-size, direct-mapped cache from short strings to short binary values. A collision evicts the old entry.

    The empty string always maps to the empty value.
    """

    def __init__(self) -> None:
        self._entries = np.zeros((1 << _CACHE_BITS, 2, 2), np.uint64)

    def look_up(
        self, strings: pa.Array, compute_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each string, calling `compute_fn` on the distinct cache misses."""
        keys, _ = _to_binary_views(strings)
        slots = _slots(keys, _CACHE_BITS)
        data_buffers = []
        entries = self._entries.take(slots, axis=0)
        if len(miss_indices := np.flatnonzero(_views_differ(keys, entries[:, 0]))):
            encoded_misses = strings.take(miss_indices).dictionary_encode()
            values, data_buffers = _to_binary_views(
                compute_fn(encoded_misses.dictionary)
            )
            entries[miss_indices] = new_entries = np.stack(
                [
                    keys.take(miss_indices, axis=0),
                    values.take(encoded_misses.indices, axis=0),
                ],
                axis=1,
            )
            is_cacheable = _is_inline(new_entries).all(axis=1)
            self._entries[slots[miss_indices[is_cacheable]]] = new_entries[is_cacheable]
        buffers = [
            None,
            pa.py_buffer(entries.view("V16")[:, 1].tobytes()),
            *data_buffers,
        ]
        return pa.Array.from_buffers(pa.binary_view(), len(strings), buffers).cast(
            pa.binary()
        )


def _to_binary_views(values: pa.Array) -> tuple[np.ndarray, list[pa.Buffer]]:
    """Return each value's binary view as two integers, and the data buffers that non-inline views point into."""
    _, views, *data_buffers = values.cast(pa.binary_view()).buffers()
    return np.frombuffer(views, np.uint64, 2 * len(values)).reshape(-1, 2), list(
        filter(None, data_buffers)
    )


def _slots(keys: np.ndarray, table_bits: int) -> np.ndarray:
    return (
        (keys[:, 0] + keys[:, 1] * GOLDEN_RATIO_64) * GOLDEN_RATIO_64
        >> (64 - table_bits)
    ).view(np.int64)


def _views_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, 0] != right[:, 0]) | (left[:, 1] != right[:, 1])


def _is_inline(views: np.ndarray) -> np.ndarray:
    return views.view(np.uint32)[..., 0] <= _INLINE_BYTES
