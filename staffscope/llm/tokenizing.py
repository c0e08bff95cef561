"""Batch tokenization of texts using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staffscope.llm.ragged import from_binary, to_binary
from staffscope.llm.short_strings import StringCache

# The pipeline of a tokenizer that lowercases, drops whitespace, and passes each run of letters to its model separately.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level models map each byte to its Latin-1 character, and space and non-printable bytes to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_CHARACTERS = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}

# Latin (except the dotted capital I), Cyrillic, kana, unified ideographs and Hangul syllables. Their letters are
# unchanged by NFC and have one-to-one lowercase mappings.
_SIMPLE_SCRIPTS = (
    "^[A-\u012f\u0131-\u024f\u0400-\u04ff\u1e00-\u1eff\u3040-\u9fff\uac00-\ud7a3]+$"
)


class TextTokenizer:
    """Encodes whole texts with a tokenizer file, appending `end_id` to each and adding no other special tokens.

    If the tokenizer pipeline handles words independently, each distinct word is encoded once and cached. The resulting
    token ids are the same.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id
        self.id_count = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.dtype = np.min_scalar_type(self.id_count - 1)
        self.is_wordwise = _is_wordwise(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as `dtype` into a binary value."""
        packed = (
            self._word_by_word(texts)
            if self.is_wordwise
            else self._through_all_steps(texts)
        )
        return pc.binary_join_element_wise(
            packed, self.dtype.type(self._end_id).tobytes(), b""
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> StringCache:
        return StringCache()

    def _through_all_steps(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._library.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _through_the_model(self, words: pa.Array) -> pa.Array:
        tokenize = self._library.model.tokenize
        ids = []
        bounds = [0]
        for word in words.to_numpy(zero_copy_only=False):
            byte_level_word = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            )
            ids += [token.id for token in tokenize(byte_level_word)]
            bounds.append(len(ids))
        return to_binary(np.array(ids, self.dtype), np.array(bounds))

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids, word_bounds = from_binary(
            self._cache.look_up(words.values, self._encode_words)
        )
        return to_binary(ids, word_bounds[words.offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, with a fast path for the common case of letters followed by optional punctuation.

        The letters go directly to the model, skipping the expensive normalization and pre-tokenization steps.
        """
        stripped = pc.ascii_rtrim(words, string.punctuation)
        lowercased = pc.utf8_lower(stripped)
        is_simple = pc.and_(
            pc.utf8_is_alpha(lowercased),
            pc.match_substring_regex(stripped, _SIMPLE_SCRIPTS),
        )
        content, bounds = from_binary(words)
        split_offsets = (
            bounds[:-1]
            + pc.if_else(is_simple, pc.binary_length(stripped), 0).to_numpy()
        )
        remainders = to_binary(
            content, np.column_stack([split_offsets, bounds[1:]]).ravel()
        ).take(np.arange(0, 2 * len(words), 2))
        return pc.binary_join_element_wise(
            self._cache.look_up(
                pc.if_else(is_simple, lowercased, ""), self._through_the_model
            ),
            self._cache.look_up(remainders.view(pa.string()), self._through_all_steps),
            b"",
        )


def _is_wordwise(definition: dict) -> bool:
    """Check whether the tokenizer can encode each word independently.

    Added tokens must not contain whitespace or look like a plain word; `<|endoftext|>`, for example, is allowed.
    """
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _WORDWISE_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORDWISE_SPLITTERS}
        and all(
            re.fullmatch(r"<\S*[a-z]\S*", token["content"])
            for token in definition["added_tokens"]
        )
    )
