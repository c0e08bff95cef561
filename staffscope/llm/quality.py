"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to a fixed-size linear
problem whose normal equations can be summed across partitions. The equations are accumulated per cross-validation fold,
so each labeled document also gets an out-of-fold score. Isotonic regression on those scores provides the calibration.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import column
from staffscope.llm.batches import map_texts
from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    ranges,
    reduce_rows,
    sort_rows,
    to_lists,
)
from staffscope.llm.words import RollingHasher, mix64, split_words
from staffscope.operators.array_sums import sum_over_partitions
from staffscope.operators.joins import join_lookup
from staffscope.workspace import materialize_with_metrics, scratch

# Each class yields one statistic: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "words_without_letters",
    "stuttered_words",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
)

DEFAULT_QUALITY_THRESHOLD = 0.7

_NUM_FOLDS = 4
_CALIBRATION_BINS = 1000


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Those without a `log_` prefix are ratios; all are 0 for empty text."""
    data, text_offsets = from_binary(texts)
    raw_bytes = data.tobytes()
    words = split_words(texts)
    byte_counts = np.maximum(np.diff(text_offsets), 1)
    word_counts = np.maximum(words.counts, 1)

    def count_bytes(chars: str) -> np.ndarray:
        table = bytes(chr(code) in chars for code in range(256))
        return np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(raw_bytes.translate(table), bool)),
                text_offsets,
            )
        )

    has_no_letters = ~pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    repeats_previous = np.zeros(len(words.codes) + 1, bool)
    repeats_previous[1:-1] = words.codes[1:] == words.codes[:-1]
    repeats_previous[words.bounds] = False

    is_new_word = sort_rows(words.codes.copy(), words.bounds)
    distinct_counts = reduce_rows(is_new_word, words.bounds)
    repeat_counts = np.diff(np.flatnonzero(np.append(is_new_word, True))) - 1

    trigram_counts = np.maximum(words.counts - 2, 0)
    trigrams = RollingHasher(mix64(words.codes.astype(np.uint64) + 1))(
        ranges(words.bounds[:-1], trigram_counts), 3
    )
    is_new_trigram = sort_rows(trigrams, lengths_to_bounds(trigram_counts))

    values = {
        **{
            name: count_bytes(chars) / byte_counts
            for name, chars in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            reduce_rows(words.ends - words.starts, words.bounds) / word_counts
        ),
        "log_words_per_line": np.log1p(words.counts / (count_bytes("\n") + 1)),
        "words_without_letters": reduce_rows(has_no_letters[words.codes], words.bounds)
        / word_counts,
        "stuttered_words": reduce_rows(repeats_previous[:-1], words.bounds)
        / word_counts,
        "distinct_words": distinct_counts / word_counts,
        "commonest_word": reduce_rows(
            repeat_counts, lengths_to_bounds(distinct_counts), np.maximum
        )
        / word_counts,
        "repeated_triples": reduce_rows(
            ~is_new_trigram, lengths_to_bounds(trigram_counts)
        )
        / word_counts,
    }
    return np.column_stack([values[name] for name in STATISTICS])


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel.

    Statistics are first clipped to the training range, because the approximation is only noise outside it.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = np.clip(statistics, self.lowest, self.highest) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, plus a monotonic calibration curve from raw score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated probability that each text has label 1."""
        raw_scores = self.features(compute_text_statistics(texts)) @ self.weights
        return pa.array(
            np.interp(raw_scores, self.raw_scores, self.probabilities).round(9)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return `probability` as a column expression. Null text is treated as empty."""
        return map_texts(text, self.probability, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    frequencies: int = 128,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with a 0 or 1 label in `labels`, joined on `doc_id`. Features use only the text.

    `bandwidth` is the kernel width, measured as a root mean square distance over the standardized statistics.
    Null IDs and other label values are ignored, multiple labels for one ID are averaged, and duplicate documents are
    counted separately. With a single class, every text scores as that class; with no labels, every text scores 1.
    """
    valid_labels = labels.filter(column(label).cast("double").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(
        F.avg(column(label).cast("double")).alias("target")
    )
    doc_stats = docs.select(
        "doc_id",
        map_texts("text", _compute_statistics_lists, "array<double>").alias(
            "statistics"
        ),
    )
    labeled_docs = join_lookup(doc_stats, targets, ["doc_id"])
    with scratch(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            labeled_docs.selectExpr(
                "statistics",
                "target",
                f"pmod(xxhash64(statistics), {_NUM_FOLDS}) AS fold",
            ),
            prior=F.avg("target"),
            **{
                name: _aggregate_statistics(name)
                for name in ("min", "max", "stddev_pop")
            },
        )
        stddevs = np.array(metrics["stddev_pop"])
        scales = (
            np.where(stddevs > 1e-9, stddevs, np.inf)
            * bandwidth
            * np.sqrt(len(STATISTICS))
        )
        samples = np.random.default_rng(seed).standard_normal(
            (len(STATISTICS), frequencies)
        )
        features = FourierFeatures(
            np.array(metrics["min"]),
            np.array(metrics["max"]),
            samples / scales[:, None],
        )
        if metrics["prior"] is None:
            return QualityModel(
                features, np.zeros(2 * frequencies), np.zeros(1), np.ones(1)
            )

        equations = _normal_equations(examples, features, metrics["prior"])
        out_of_fold_weights = np.stack(
            [_solve(equations.sum(axis=0) - held_out, ridge) for held_out in equations]
        )
        calibration_curve = _fit_isotonic_regression(
            _score_histogram(examples, features, out_of_fold_weights)
        )
    return QualityModel(
        features, _solve(equations.sum(axis=0), ridge), *calibration_curve
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`, else 0) columns, replacing any with the same name.

    Each text is scored independently and in full, using tens of times its size in memory. Empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_statistics_lists(texts: pa.Array) -> pa.Array:
    return to_lists(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )


def _aggregate_statistics(agg_func: str) -> Column:
    indices = range(len(STATISTICS))
    return F.expr(
        f"array({', '.join(f'coalesce({agg_func}(statistics[{i}]), 0D)' for i in indices)})"
    )


def _unpack_examples(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics, _ = from_lists(batch["statistics"])
    return (
        features(statistics.reshape(-1, len(STATISTICS))),
        batch["target"].to_numpy(),
        batch["fold"].to_numpy(),
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z is the design matrix and y the centered target."""

    def compute_batch_equations(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        design, targets, folds = _unpack_examples(batch, features)
        augmented = np.column_stack([design, targets - prior])
        yield np.stack(
            [
                design[folds == fold].T @ augmented[folds == fold]
                for fold in range(_NUM_FOLDS)
            ]
        )

    num_features = 2 * features.frequencies.shape[1]
    return sum_over_partitions(
        examples, compute_batch_equations, (_NUM_FOLDS, num_features, num_features + 1)
    )


def _solve(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    """Bin the out-of-fold scores and return the example count, score sum and target sum for each bin."""

    def compute_batch_histogram(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        design, targets, folds = _unpack_examples(batch, features)
        scores = np.einsum("ij,ij->i", design, out_of_fold_weights[folds])
        bins = np.digitize(scores, np.linspace(-1.25, 1.25, _CALIBRATION_BINS - 1))
        yield np.column_stack(
            [
                np.bincount(bins, weights, _CALIBRATION_BINS)
                for weights in (None, scores, targets)
            ]
        )

    return sum_over_partitions(
        examples, compute_batch_histogram, (_CALIBRATION_BINS, 3)
    )


def _fit_isotonic_regression(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm; return each non-empty bin's mean score and its pool's mean target."""
    counts, score_sums, target_sums = histogram[histogram[:, 0] > 0].T
    pools: list[np.ndarray] = []
    for count, target_sum in zip(counts, target_sums):
        pool = np.array([1, count, target_sum])
        while pools and pools[-1][2] / pools[-1][1] > pool[2] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    bins_per_pool, pooled_counts, pooled_targets = np.array(pools).T
    return score_sums / counts, np.repeat(
        np.clip(pooled_targets / pooled_counts, 0, 1), bins_per_pool.astype(int)
    )
