"""Canonical, length-limited Huffman coding for rows of token ids, using independently decodable blocks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    ranges,
    find_runs,
    to_binary,
    to_lists,
)

# A code can start at any bit offset within a byte and must still fit in a 32-bit window.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the code lengths that minimize encoded size, limited to `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Each level merges the ids with the packages
    (pairs) from the level below, sorted by weight. The 2n - 2 lowest-weight items of the top level are selected, and
    an id's code length is the number of times it appears in them.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and enough for {len(used_ids)} ids, not {max_bits}."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_frequency], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codes are assigned by length, then id, and written MSB first.

    Each row's payload is zero-padded to a byte boundary. Its checkpoints are the starting bit offsets of each block of
    `block_tokens` ids, excluding the first block.
    """

    lengths: np.ndarray
    block_tokens: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The used ids in canonical order, and the number of `_width`-bit patterns prefixed by each id's code."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids, pattern_counts = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_bounds(pattern_counts)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern to `id << 5 | code_length` for the code it starts with."""
        ids, pattern_counts = self._in_code_order
        return np.resize(
            np.repeat(ids << 5 | self.lengths[ids], pattern_counts).astype(np.uint32),
            1 << self._width,
        )

    def _blocks(self, token_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's row index and its token offset within that row."""
        n_blocks = -(-token_counts // self.block_tokens)
        return (
            np.repeat(np.arange(len(token_counts)), n_blocks),
            ranges(np.zeros_like(n_blocks), n_blocks) * self.block_tokens,
        )

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Encode the token ids and return each row's payload and checkpoints."""
        lengths = self.lengths.take(ids)
        token_counts = np.diff(bounds)
        if not lengths.all():
            raise ValueError(f"The id {ids[lengths == 0][0]} has no code.")
        unpadded_offsets = lengths_to_bounds(lengths)
        byte_bounds = lengths_to_bounds((np.diff(unpadded_offsets[bounds]) + 7) >> 3)
        bit_offsets = (
            unpadded_offsets[:-1]
            + np.repeat(
                byte_bounds[:-1] * 8 - unpadded_offsets[bounds[:-1]], token_counts
            )
        ).view(np.uint64)

        word_indices, run_bounds = find_runs(bit_offsets >> 5)
        word_pairs = np.bitwise_or.reduceat(
            self._codes.take(ids) >> (bit_offsets & 31), run_bounds[:-1]
        )
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        words[word_indices] = word_pairs >> 32
        words[word_indices + 1] |= word_pairs.astype(np.uint32)

        block_rows, token_offsets = self._blocks(token_counts)
        block_rows = block_rows[token_offsets > 0]
        token_offsets = token_offsets[token_offsets > 0]
        checkpoints = (
            unpadded_offsets[bounds[block_rows] + token_offsets]
            - unpadded_offsets[bounds[block_rows]]
        )
        payloads = to_binary(words.astype(">u4").view(np.uint8), byte_bounds)
        return payloads, to_lists(
            checkpoints, np.searchsorted(block_rows, np.arange(len(bounds)))
        )

    def decode(
        self, payloads: pa.Array, checkpoints: pa.Array, token_counts: np.ndarray
    ) -> np.ndarray:
        """Decode all rows into a flat array of ids. Blocks are decoded in lockstep, with one table lookup per id."""
        data, byte_bounds = from_binary(payloads)
        block_rows, token_offsets = self._blocks(token_counts)
        block_sizes = np.minimum(
            token_counts[block_rows] - token_offsets, self.block_tokens
        )
        bit_offsets = byte_bounds[block_rows] * 8
        bit_offsets[token_offsets > 0] += from_lists(checkpoints)[0]

        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((block_sizes.max(initial=0), len(block_sizes)), np.uint32)
        for step_entries in entries:
            aligned = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            step_entries[:] = self._table.take(aligned >> (32 - self._width))
            bit_offsets += step_entries & 31
        return entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> 5
