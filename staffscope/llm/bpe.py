"""Byte-level BPE encoding and decoding from a rank file, producing the same output as tiktoken.

Texts are pre-tokenized into pieces. Each batch's pieces are deduplicated and bucketed by length into padded matrices
of token ids. On each iteration, every row merges its leftmost lowest-rank pair and shifts the remaining tokens left;
fully merged rows are removed from the matrix. Pair ranks are looked up in a hash table keyed by the two token ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import map_texts
from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    ranges,
    find_runs,
    to_binary,
    to_lists,
    to_structs,
)
from staffscope.llm.words import GOLDEN_RATIO_64

# GPT-2's pre-tokenization pattern, shared by most byte-level vocabularies of a similar size.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_MAX_MATRIX_WIDTH = 512


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace the `token_ids` column. Null or empty text produces an empty array."""
    return docs.withColumn(
        "token_ids", map_texts("text", tokenizer.encode, "array<int>")
    )


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null arrays give empty bytes; null or unknown ids raise."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def compute_round_trip_digests(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode each text within one task, adding digests that audits can compare instead of the full output.

    Adds or replaces `n_tokens` and the hex digests `ids_sha256` (of the comma-separated decimal ids) and
    `decoded_sha256`. Null text is treated as empty, giving zero tokens and the digests of empty bytes. Each row is
    encoded independently and in full, which takes tens of times its size in memory. Empty input returns no rows.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        return to_structs(
            n_tokens=pc.list_value_length(token_ids).cast(pa.int64()),
            ids_sha256=_sha256(
                pc.binary_join(token_ids.cast(pa.list_(pa.string())), ",")
            ),
            decoded_sha256=_sha256(tokenizer.decode(token_ids)),
        )

    digests = map_texts(
        "text",
        compute_digests,
        "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>",
    )
    return docs.withColumns(
        {name: digests[name] for name in ("n_tokens", "ids_sha256", "decoded_sha256")}
    )


def _sha256(values: pa.Array) -> pa.Array:
    data, bounds = from_binary(values)
    return pa.array(
        [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in pairwise(bounds.tolist())
        ]
    )


class ByteBpe:
    """Byte-level BPE tokenizer whose token ids are also merge ranks. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"The vocabulary lacks the single bytes {missing}.")
        self._ranks = dict(ranks)
        self._pairs = _PairRankTable(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _unsupported_unicode_pattern()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces_by_text = [self._split(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(chain.from_iterable(pieces_by_text)), pa.string()
        ).dictionary_encode()
        packed_ids = to_binary(
            *self._encode_pieces(pieces.dictionary.cast(pa.binary()))
        )
        ids, piece_bounds = from_binary(packed_ids.take(pieces.indices), np.int32)
        return to_lists(
            ids,
            piece_bounds[
                lengths_to_bounds([len(text_pieces) for text_pieces in pieces_by_text])
            ],
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, bounds = from_lists(token_ids)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        data, token_bounds = from_binary(tokens)
        return to_binary(data, token_bounds[bounds])

    def _split(self, text: str) -> list[str]:
        if self._pattern.groups or (not text.isascii() and self._too_new.search(text)):
            masked = self._too_new.sub("\N{REPLACEMENT CHARACTER}", text)
            return [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            ]
        return self._pattern.findall(text)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-piece bounds. Merged ids overwrite each piece's byte ids in place."""
        data, bounds = from_binary(pieces)
        ids = self._byte_ids[data]
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        piece_ids = np.array(
            [
                self._ranks.get(piece, -1)
                for piece in pieces.to_numpy(zero_copy_only=False)
            ],
            np.int32,
        )
        is_token = (piece_ids >= 0) & (lengths > 0)
        ids[starts[is_token]], lengths[is_token] = piece_ids[is_token], 1

        widths = np.where(
            lengths > 1, 1 << np.frexp(lengths - 1)[1].astype(np.int64), 0
        )
        for width in np.unique(widths[(widths > 0) & (widths <= _MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = ids.take(starts[bucket, None] + np.arange(width), mode="clip")
            matrix[np.arange(width) >= lengths[bucket, None]] = _NO_RANK
            merged = self._merge_matrix(matrix)
            lengths[bucket] = np.count_nonzero(merged != _NO_RANK, axis=1)
            ids[ranges(starts[bucket], lengths[bucket])] = merged[merged != _NO_RANK]
        for idx in np.flatnonzero(widths > _MAX_MATRIX_WIDTH):
            merged = self._merge_long_piece(pieces[idx].as_py())
            ids[starts[idx] : starts[idx] + len(merged)], lengths[idx] = merged, len(
                merged
            )
        return ids[ranges(starts, lengths)], lengths_to_bounds(lengths)

    def _merge_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all merges to every row. `ranks[row, col]` is the rank of the pair starting at `matrix[row, col]`."""
        merged, active = np.full_like(matrix, _NO_RANK), np.arange(len(matrix))
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while len(active):
            cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active)), cols]
            can_merge = min_ranks != _NO_RANK
            merged[active[~can_merge], : matrix.shape[1] - 2] = matrix[~can_merge, 1:-1]
            matrix, ranks, active, cols, min_ranks = (
                array[can_merge] for array in (matrix, ranks, active, cols, min_ranks)
            )

            in_prefix = np.arange(ranks.shape[1]) <= cols[:, None]
            matrix = np.where(in_prefix, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(active))
            matrix[rows, cols] = min_ranks
            ranks[rows, cols - 1] = self._pairs.ranks(matrix[rows, cols - 1], min_ranks)
            ranks[rows, cols] = self._pairs.ranks(min_ranks, matrix[rows, cols + 1])
        return merged

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merge sequence as `_merge_matrix` using a heap, avoiding its quadratic cost on long pieces."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))

        def iter_mergeable_pairs(*starts: int) -> Iterator[tuple[int, int, int]]:
            for start in starts:
                if start >= 0 and ends[start] < len(piece):
                    if (
                        rank := self._ranks.get(piece[start : ends[ends[start]]])
                    ) is not None:
                        yield rank, start, ends[ends[start]]

        heap = sorted(iter_mergeable_pairs(*range(len(piece))))
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if start < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                for pair in iter_mergeable_pairs(prev_starts[start], start):
                    heapq.heappush(heap, pair)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _PairRankTable:
    """Open-addressing hash table mapping a pair of token ids to the rank of their concatenated bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = len(merges).bit_length() + 2
        self._keys, self._values = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_RANK` if the pair does not form a token."""
        keys, slots = self._locate(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._values[slots].reshape(left.shape)


def _unsupported_unicode_pattern() -> re.Pattern:
    """Build a pattern matching letters and digits that `regex` recognizes but Arrow's Unicode tables do not yet.

    `regex` adopts new Unicode versions earlier than tokenizer libraries, which still treat these characters as symbols.
    """
    all_chars = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = np.array(
        [
            ord(char)
            for char in alnum_chars.filter(
                pc.invert(pc.utf8_is_alnum(alnum_chars))
            ).to_pylist()
        ]
    )
    _, bounds = find_runs(code_points - np.arange(len(code_points)))
    char_ranges = "".join(
        f"{chr(code_points[start])}-{chr(code_points[end - 1])}"
        for start, end in pairwise(bounds)
    )
    return re.compile(f"[{char_ranges}\N{REPLACEMENT CHARACTER}]")
