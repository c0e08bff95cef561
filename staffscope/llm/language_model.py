"""A hidden Markov model (HMM) language model over the full corpus vocabulary, trained with Baum-Welch.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. HMM states emit symbols. Each
frequent token has a dedicated symbol; the rest are hashed into buckets (`pools`), within which a token's probability
is proportional to its smoothed count. This keeps the matrices sent to tasks at a fixed size, while the token counts,
which grow with the corpus, stay in a DataFrame that is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import (
    column_to_array,
    map_texts,
    chunk_texts,
    sanitize_text,
)
from staffscope.llm.hmm import HiddenMarkovModel
from staffscope.llm.ragged import (
    from_binary,
    element_row_indices,
    chunk_by_size,
    reduce_rows,
    to_binary,
)
from staffscope.llm.shards import Shards, text_size
from staffscope.llm.short_strings import factorize_strings
from staffscope.llm.words import mix64
from staffscope.operators.array_sums import sum_over_partitions
from staffscope.workspace import materialize, scratch

# Words never contain whitespace, so this cannot collide with a real token.
END_TOKEN = "\n"
SMOOTHING = 0.1

_MAX_FREQUENT_TOKEN_LENGTH = 64
_TOKENS_PER_CHUNK = 1 << 18
_CHUNK_BYTES = 8 << 20
_SHARD_BYTES = 16 << 20
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Alphabet:
    """Maps tokens to symbol IDs: one per `frequent` token, followed by `pools` hash buckets for all other tokens.

    Buckets are assigned by hashing a token's first two bytes and its last byte.
    """

    frequent: pa.Array
    pools: int

    def __len__(self) -> int:
        return len(self.frequent) + self.pools

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a symbol ID."""
        return np.min_scalar_type(len(self))

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol ID of each token."""
        data, offsets = from_binary(tokens)
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        first, second, last = data[
            np.stack([first_idx, np.minimum(first_idx + 1, last_idx), last_idx])
        ].astype(np.uint64)
        bucket_ids = len(self.frequent) + (
            mix64(first << 16 | second << 8 | last) % self.pools
        ).astype(np.int64)
        frequent_ids = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        return np.where(frequent_ids >= 0, frequent_ids, bucket_ids).astype(self.dtype)


@dataclass(frozen=True)
class Lexicon:
    """An alphabet with the total and distinct training token counts for each symbol."""

    alphabet: Alphabet
    tokens: np.ndarray
    distinct: np.ndarray

    def log10_unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return log10 P(token) with additive smoothing. Out-of-vocabulary tokens share one extra vocabulary entry."""
        return np.log10(
            (counts + SMOOTHING)
            / (self.tokens.sum() + SMOOTHING * (self.distinct.sum() + 1))
        )

    def log10_within_symbol(
        self, counts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(token | symbol), applying the same smoothing within each hash bucket."""
        bucket_log_probs = np.log10(
            (counts + SMOOTHING)
            / (self.tokens + SMOOTHING * (self.distinct + 1))[symbols]
        )
        return np.where(symbols < len(self.alphabet.frequent), 0.0, bucket_log_probs)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the vocabulary DataFrame (`token`, `count`) plus the fixed-size lexicon and HMM."""

    vocabulary: DataFrame
    lexicon: Lexicon
    chain: HiddenMarkovModel

    @property
    def training_tokens(self) -> int:
        """The total number of training tokens, including end tokens."""
        return int(self.lexicon.tokens.sum())


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 6,
    frequent_tokens: int = 4096,
    pools: int = 1024,
    window: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train the HMM with `iterations` rounds of Baum-Welch over the full corpus.

    Each text is one sequence, regardless of length. `window` is the number of tokens processed sequentially at a time
    and only affects performance. A null or empty text consists of just the end token, and duplicate rows are counted
    separately. Empty input produces a uniform model.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    with scratch(docs.sparkSession) as persist:
        # Counts are already aggregated per batch, so a partial aggregation before the shuffle would gain little.
        partial_counts = texts.mapInArrow(
            _count_tokens, "token string, count bigint"
        ).repartition("token")
        vocabulary = persist(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        lexicon = _build_lexicon(vocabulary, frequent_tokens, pools)
        encoded = map_texts(
            "text",
            partial(_encode_symbols, alphabet=lexicon.alphabet),
            "binary",
            _CHUNK_BYTES,
        )
        sequences = materialize(docs.select(encoded.alias("symbols")))
        chain = HiddenMarkovModel.starting_point(lexicon.tokens, states, seed)
        for _ in range(iterations):
            e_step = partial(
                _expected_counts,
                chain=chain,
                dtype=lexicon.alphabet.dtype,
                window=window,
            )
            chain = HiddenMarkovModel.from_counts(
                sum_over_partitions(sequences, e_step, chain.counts_shape)
            )
    return LanguageModel(vocabulary, lexicon, chain)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document, returning one row per input row even if its ID is null or duplicated.

    The output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 probability
    under the smoothed unigram model) and `score` (the model's exact log10 probability of the full text).

    Only `doc_id` and `text` are read, and null text is treated as empty. Each text is scored in a single task, which
    needs tens of times the text's size in memory. Empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    shards = Shards.deal_with_copies(
        texts, F.xxhash64("doc_id", "text"), text_size(), _SHARD_BYTES
    )
    shard_tokens = shards.visit(
        _distinct_tokens, "shard bigint, place int, token string"
    )
    counts = shard_tokens.join(model.vocabulary, "token").drop("token")
    return shards.visit_with(
        counts,
        partial(_score_shard, lexicon=model.lexicon, chain=model.chain),
        _SCORES_SCHEMA,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the flattened texts as indices into those tokens, and the per-text offsets."""
    # With trailing but no leading whitespace, a text splits into its words plus one empty string for the end token.
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    split = pc.ascii_split_whitespace(pc.ascii_lower(padded))
    tokens, codes = factorize_strings(split.values)
    return (
        pc.if_else(pc.equal(tokens, ""), END_TOKEN, tokens),
        codes,
        split.offsets.to_numpy().astype(np.int64),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = (
            _tokenize(batch["text"][chunk])
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
        )
        counts = [
            pa.table({"token": tokens, "count": np.bincount(codes)})
            for tokens, codes, _ in tokenized
        ]
        totals = (
            pa.concat_tables(counts)
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["token", "count_sum"]).rename_columns(
            ["token", "count"]
        ).to_batches()


def _build_lexicon(vocabulary: DataFrame, frequent_tokens: int, pools: int) -> Lexicon:
    """Assign dedicated symbols to the most frequent tokens and compute per-symbol counts.

    Tokens seen only once always stay in the hash buckets, where they act as a proxy for out-of-vocabulary tokens.
    """
    eligible = vocabulary.filter(
        f"count > 1 AND octet_length(token) <= {_MAX_FREQUENT_TOKEN_LENGTH}"
    )
    candidates = eligible.filter(
        F.col("count") >= _count_at_rank(eligible, frequent_tokens)
    )
    top_rows = candidates.orderBy(F.desc("count"), "token").take(frequent_tokens)
    alphabet = Alphabet(pa.array([row.token for row in top_rows], pa.string()), pools)

    def count_by_symbol(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        symbols = alphabet.symbols(batch["token"])
        yield np.stack(
            [
                np.bincount(symbols, weights, len(alphabet))
                for weights in (batch["count"].to_numpy(), None)
            ]
        )

    return Lexicon(
        alphabet,
        *np.rint(sum_over_partitions(vocabulary, count_by_symbol, (2, len(alphabet)))),
    )


def _count_at_rank(vocabulary: DataFrame, rank: int) -> int:
    """Return the count of the token at `rank`, or 0 if the vocabulary has fewer tokens.

    Filtering on this cutoff first avoids having every task send its local top-k tokens to be merged.
    """
    for count, num_tokens in (
        vocabulary.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(rank)
    ):
        if (rank := rank - num_tokens) <= 0:
            return count
    return 0


def _encode_symbols(texts: pa.Array, alphabet: Alphabet) -> pa.Array:
    tokens, codes, offsets = _tokenize(texts)
    return to_binary(alphabet.symbols(tokens)[codes], offsets)


def _expected_counts(
    batch: pa.RecordBatch, chain: HiddenMarkovModel, dtype: np.dtype, window: int
) -> Iterator[np.ndarray]:
    symbols, offsets = from_binary(batch["symbols"], dtype)
    for chunk in chunk_by_size(np.diff(offsets), _TOKENS_PER_CHUNK):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        yield chain.expected_counts(
            symbols[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
            window,
        )


def _distinct_tokens(shard: pa.Table) -> pa.Table:
    """Return the shard's distinct tokens with their indices (`place`).

    Both this pass and `_score_shard` sort by text, so the indices match and the join result can omit the token strings.
    """
    tokens, _, _ = _tokenize(column_to_array(shard, "text").sort())
    indices = np.arange(len(tokens), dtype=np.int32)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(tokens)),
            "place": indices,
            "token": tokens,
        }
    )


def _score_shard(
    shard: pa.Table, known: pa.Table, lexicon: Lexicon, chain: HiddenMarkovModel
) -> pa.Table:
    shard = shard.sort_by("text")
    tokens, codes, offsets = _tokenize(column_to_array(shard, "text"))
    counts = np.bincount(
        known["place"].to_numpy(), known["count"].to_numpy(), len(tokens)
    )
    symbols = lexicon.alphabet.symbols(tokens)
    row_indices = element_row_indices(offsets)
    within_symbol_scores = np.bincount(
        row_indices, lexicon.log10_within_symbol(counts, symbols)[codes]
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": reduce_rows((counts > 0)[codes], offsets),
            "base_score": np.bincount(
                row_indices, lexicon.log10_unigram(counts)[codes]
            ),
            "score": chain.log10_likelihoods(symbols[codes], offsets)
            + within_symbol_scores,
        }
    )
