"""Exact dot products of count vectors and signed integer vectors using bit-sliced arithmetic (O'Neil and Quass, 1997).

A vector is stored as bit planes: plane j holds bit j of every component, packed into 64-bit words. The dot product of
two vectors is the sum, over all pairs of planes, of the popcount of their bitwise AND times both place values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from staffscope.llm.ragged import element_row_indices, find_runs

_WORD_BITS = 64

# Number of count-plane words processed per block, sized to fit in the CPU cache.
_BLOCK_WORDS = 1 << 16


@dataclass(frozen=True)
class SignedBitPlanes:
    """A bit-sliced two's complement vector. `planes[j]` has weight `place_values[j]`, and the last weight is negative."""

    planes: np.ndarray
    place_values: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> SignedBitPlanes:
        """Encode a vector using the minimum number of bit planes that can represent every component."""
        num_planes = int(np.maximum(values, ~values).max()).bit_length() + 1
        num_words = -(-len(values) // _WORD_BITS)
        plane_indices, col_indices = np.nonzero(
            (values >> np.arange(num_planes)[:, None]) & 1
        )
        place_values = 1 << np.arange(num_planes)
        place_values[-1] *= -1
        return cls(
            _pack_bit_planes(plane_indices, col_indices, num_planes, num_words),
            place_values,
        )

    def weighted_counts(
        self, row_indices: np.ndarray, col_indices: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Count the occurrences of each (row, column) pair and return the dot product of each row's counts with the vector.

        All-zero count planes are skipped per row, so a very long row adds no overhead for other rows.
        """
        num_cols = self.planes.shape[1] * _WORD_BITS
        flat_indices, run_offsets = find_runs(
            np.sort(row_indices * num_cols + col_indices)
        )
        counts = np.diff(run_offsets)
        totals = np.zeros(row_count, np.int64)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            plane_rows, plane_cols = np.divmod(
                flat_indices[(counts >> bit) & 1 == 1], num_cols
            )
            unique_rows, row_offsets = find_runs(plane_rows)
            totals[unique_rows] += self._sums_under(plane_cols, row_offsets) << bit
        return totals

    def _sums_under(
        self, col_indices: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Pack each row's sorted column indices into a bitmask and sum the vector components it selects."""
        num_words = self.planes.shape[1]
        sums = np.zeros(len(row_offsets) - 1, np.int64)
        block_rows = max(_BLOCK_WORDS // num_words, 1)
        for start in range(0, len(sums), block_rows):
            offsets = row_offsets[start : start + block_rows + 1]
            masks = _pack_bit_planes(
                element_row_indices(offsets),
                col_indices[offsets[0] : offsets[-1]],
                len(offsets) - 1,
                num_words,
            )
            for plane, place_value in zip(self.planes, self.place_values):
                sums[start : start + block_rows] += (
                    np.bitwise_count(masks & plane).sum(1, np.int64) * place_value
                )
        return sums


def _pack_bit_planes(
    plane_indices: np.ndarray, bit_indices: np.ndarray, num_planes: int, num_words: int
) -> np.ndarray:
    """Build a (num_planes, num_words) array with the given bits set. The (plane, bit) pairs must be sorted ascending."""
    word_indices, offsets = find_runs(
        plane_indices * num_words + bit_indices // _WORD_BITS
    )
    packed = np.zeros(num_planes * num_words, np.uint64)
    packed[word_indices] = np.bitwise_or.reduceat(
        np.uint64(1) << (bit_indices % _WORD_BITS).astype(np.uint64), offsets[:-1]
    )
    return packed.reshape(num_planes, num_words)
