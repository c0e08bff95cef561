"""Sample documents that resemble a target corpus, using importance resampling over hashed n-gram features.

Implements Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling" (2023).
Features are hashed into buckets, and a bucket's gain is the log ratio of its smoothed frequency in the target to that
in the corpus. A document's weight is the sum of its features' gains. Adding Gumbel noise and taking the top-k scores
samples without replacement, in proportion to the exponential of the weight. Logarithms are stored as fixed-point
integers (thousandths), so sums are exact and the sample does not depend on summation order.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or empty text has no
features and a weight of 0. Texts are never truncated, and each needs tens of times its size in task memory. Every row
is treated as a document: rows with the same id get the same noise, and a null id is hashed as an empty string and
sorts last in ties. An empty target favours rare buckets, and an empty corpus returns no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.batches import map_texts, chunk_texts, sanitize_text
from staffscope.llm.bit_slices import SignedBitPlanes
from staffscope.llm.ragged import (
    lengths_to_bounds,
    element_row_indices,
    ranges,
    to_structs,
)
from staffscope.llm.words import NON_ALPHANUMERIC_BYTES, TokenizedBatch, split_words
from staffscope.operators.array_sums import sum_over_partitions
from staffscope.operators.ranking import add_row_numbers
from staffscope.operators.tables import evaluate_once
from staffscope.session import in_parallel
from staffscope.workspace import materialize, scratch

LOG_SCALE = 1000

# Extra fraction of documents to sort beyond the sample size: ten times the rank error of the quantile sketch.
_OVERSAMPLE_FRACTION = 0.01

_WEIGHT_SCHEMA = "struct<n_words: bigint, n_features: bigint, weight: bigint>"


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of `shortest` to `longest` words, hashed into buckets by CRC-32 modulo `buckets`."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise ValueError(
                "Features need at least one word and one bucket, and the shortest can't be the longer."
            )

    def of(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every n-gram, including duplicates."""
        text_indices, buckets = [], []
        for n in range(self.shortest, self.longest + 1):
            ngram_counts = np.maximum(words.counts - n + 1, 0)
            ngrams, codes = _distinct_ngrams(
                words, ranges(words.bounds[:-1], ngram_counts), n
            )
            hashes = np.fromiter(
                map(zlib.crc32, ngrams.cast(pa.binary()).to_numpy(False)), np.int64
            )
            text_indices.append(element_row_indices(lengths_to_bounds(ngram_counts)))
            buckets.append((hashes % self.buckets)[codes])
        return np.concatenate(text_indices), np.concatenate(buckets)


def _count_features_by_bucket(docs: DataFrame, features: Features) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task returns a single array of partial counts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in chunk_texts(batch["text"]):
            _, buckets = features.of(
                split_words(batch["text"][chunk], NON_ALPHANUMERIC_BYTES)
            )
            yield np.bincount(buckets, minlength=features.buckets)

    texts = docs.select(sanitize_text("text").alias("text"))
    return np.rint(sum_over_partitions(texts, count_batch, (features.buckets,))).astype(
        np.int64
    )


def _distinct_ngrams(
    words: TokenizedBatch, starts: np.ndarray, n: int
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the n-grams beginning at `starts`, returning the distinct values and their indices."""
    if n == 1:
        return words.vocabulary, words.codes
    ngrams = pc.binary_join_element_wise(
        *[words.vocabulary.take(words.codes[starts + i]) for i in range(n)], " "
    )
    encoded = ngrams.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket gains (natural log ratios scaled by `LOG_SCALE`). A fitted model can be applied to any corpus."""

    features: Features
    gains: np.ndarray

    def weigh(self, text: Column | str = "text") -> Column:
        """Return a struct column with the text's `n_words`, `n_features` and `weight`."""
        return map_texts(
            text,
            partial(_compute_weights, self.features, SignedBitPlanes.of(self.gains)),
            _WEIGHT_SCHEMA,
        )


def _compute_weights(
    features: Features, gains: SignedBitPlanes, texts: pa.Array
) -> pa.Array:
    words = split_words(texts, NON_ALPHANUMERIC_BYTES)
    rows, buckets = features.of(words)
    weights = gains.weighted_counts(rows, buckets, len(texts))
    return to_structs(
        n_words=words.counts,
        n_features=np.bincount(rows, minlength=len(texts)),
        weight=weights,
    )


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit the log ratio of bucket frequencies in `target` to those in `docs`, using all texts and add-one smoothing."""
    corpus_counts, target_counts = _smoothed_counts(features, docs, target)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def compute_kl_divergences(
    target: DataFrame, *corpora: DataFrame, features: Features = Features()
) -> list[float]:
    """Return KL(target || corpus) in nats for each corpus, computed over smoothed bucket frequencies.

    Pass a corpus and a sample of it to measure the KL reduction, which the paper finds predicts the performance of a
    model trained on the sample. Each DataFrame is scanned once, and an empty one has a uniform distribution.
    """
    target_probs, *corpus_probs = (
        counts / counts.sum() for counts in _smoothed_counts(features, target, *corpora)
    )
    return [
        float(target_probs @ np.log(target_probs / probs)) for probs in corpus_probs
    ]


def _smoothed_counts(features: Features, *corpora: DataFrame) -> list[np.ndarray]:
    jobs = [partial(_count_features_by_bucket, corpus, features) for corpus in corpora]
    return [counts + 1.0 for counts in in_parallel(corpora[0].sparkSession, *jobs)]


@dataclass(frozen=True)
class SamplingConfig:
    """Sample `percent` of the documents with at least `min_words` words, rounded down. `seed` determines the noise."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("The percentage to draw must be from 0 to 100.")

    def noise(self, doc_id: Column) -> Column:
        """Return Gumbel noise scaled by `LOG_SCALE`, derived from a hash of the id so retries are deterministic."""
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), doc_id.cast("string")), 256
        )
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2.0**32
        return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))


def score_and_sample(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` per document, ignoring other columns.

    Sampled documents are ranked from 1 by descending score, with ties broken by ascending id. Others have a null rank.
    """
    with scratch(docs.sparkSession) as persist:
        scores, is_candidate, sample_size = _score_with_cutoff(docs, model, config)
        ranked = _rank_candidates(scores.filter(is_candidate), sample_size).unionByName(
            scores.filter(~is_candidate), allowMissingColumns=True
        )
        return persist(
            ranked.select("doc_id", "n_words", "n_features", "weight", "score", "rank")
        )


def resample(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the sampled rows with all input columns plus `rank`, which overwrites any existing column of that name.

    The corpus is scored a second time instead of being joined to its scores, so only candidate texts are shuffled.
    """
    with scratch(docs.sparkSession) as persist:
        _, is_candidate, sample_size = _score_with_cutoff(docs, model, config)
        sampled = _rank_candidates(
            materialize(_score_documents(docs, model, config).filter(is_candidate)),
            sample_size,
        ).filter("rank IS NOT NULL")
        return persist(
            sampled.select(
                F.col("doc").withField("rank", F.col("rank")).alias("doc")
            ).select("doc.*")
        )


def _score_documents(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig
) -> DataFrame:
    """Return each row as a `doc` struct with its score and a `place` sort key that is unique even for duplicates."""
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        F.struct("*").alias("doc"),
    )
    weighted = evaluate_once(rows, {"found": model.weigh()}).select("*", "found.*")
    scored = weighted.withColumn(
        "score", F.col("weight") + config.noise(F.col("doc_id"))
    )
    return scored.selectExpr(
        "* EXCEPT (text, found)",
        f"n_words >= {config.min_words} AS eligible",
        "struct(-score, doc_id IS NULL, doc_id, xxhash64(text), monotonically_increasing_id()) AS place",
    )


def _score_with_cutoff(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig
) -> tuple[DataFrame, Column, int]:
    """Return all scores, a predicate that selects a slight superset of the sample, and the sample size."""
    scores = materialize(_score_documents(docs, model, config).drop("doc"))
    quantile = max(1 - config.percent / 100 - _OVERSAMPLE_FRACTION, 0.0)
    n_eligible, cutoff = (
        scores.filter("eligible")
        .agg(F.count("*"), F.percentile_approx("score", quantile, 1000))
        .first()
    )
    return (
        scores,
        F.col("eligible") & (F.col("score") >= (cutoff or 0)),
        n_eligible * config.percent // 100,
    )


def _rank_candidates(candidates: DataFrame, sample_size: int) -> DataFrame:
    ranked = add_row_numbers(candidates, ["eligible"], "place", "rank")
    return ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
