"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from staffscope.llm.ragged import from_binary, to_binary

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())

# Spark regex equivalent of tokenizing on `WHITESPACE_BYTES`.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD_PATTERN = WORD_CHARACTER + "+"

# An odd multiplier (2^64 divided by the golden ratio), and the two SplitMix64 finalizer multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words of a batch, in input order. Text i contains words `bounds[i]:bounds[i + 1]`.

    Word j is `vocabulary[codes[j]]` and spans byte offsets `starts[j]:ends[j]` in the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower_ascii: bool = True
) -> TokenizedBatch:
    """Tokenize texts into words, defined as maximal runs of non-separator bytes."""
    content, text_offsets = from_binary(texts)
    raw = content.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    offsets = np.append(np.column_stack([starts, ends]), len(raw))
    words_and_separators = to_binary(
        np.frombuffer(raw.lower() if lower_ascii else raw, np.uint8), offsets
    )
    encoded = words_and_separators.take(
        np.arange(0, 2 * len(starts), 2)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.string())
    codes = encoded.indices.to_numpy()
    return TokenizedBatch(
        vocabulary, codes, starts, ends, np.searchsorted(starts, text_offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHasher:
    """Polynomial rolling hash over a sequence of word hashes. Hashes any contiguous span in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size, GOLDEN_RATIO_64, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(size, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )
