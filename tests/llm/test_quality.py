"""Tests for the quality classifier: text statistics, kernel approximation, calibration and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from staffscope.llm import quality, queries
from staffscope.llm.quality import (
    STATISTICS,
    FourierFeatures,
    classify_quality,
    fit_quality_model,
    compute_text_statistics,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "Go go go go!\n42 $, go go go"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            **{
                "upper_case": 1 / 27,
                "digits": 2 / 27,
                "stops": 1 / 27,
                "exclamations": 1 / 27,
                "symbols": 1 / 27,
            },
            **{
                "log_words": np.log(10),
                "log_word_length": np.log1p(19 / 9),
                "log_words_per_line": np.log(5.5),
            },
            **{
                "words_without_letters": 2 / 9,
                "stuttered_words": 4 / 9,
                "distinct_words": 4 / 9,
            },
            **{"commonest_word": 5 / 9, "repeated_triples": 1 / 9},
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        points.min(axis=0), points.max(axis=0), rng.normal(size=(3, 20_000))
    )(points)
    exact_kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - exact_kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators():
    histogram = np.array(
        [[2, -2.0, 0], [1, 0.0, 1], [0, 0.0, 0], [3, 1.5, 1], [1, 1.0, 1]]
    )
    scores, probabilities = quality._fit_isotonic_regression(histogram)
    assert scores.tolist() == [-1, 0, 0.5, 1] and probabilities.tolist() == [
        0,
        0.5,
        0.5,
        1,
    ]


def test_aggregated_normal_equations_match_full_ridge_fit(spark):
    texts = [
        prose(seed, 30 + seed).upper() if seed % 3 else prose(seed, 30 + seed)
        for seed in range(60)
    ]
    targets = np.array([seed % 3 == 0 for seed in range(60)], int)
    model = fit_quality_model(
        create_documents_df(spark, texts),
        spark.createDataFrame(enumerate(targets.tolist()), LABEL_SCHEMA),
    )
    design_matrix = model.features(compute_text_statistics(pa.array(texts)))
    dual_coef = np.linalg.solve(
        design_matrix @ design_matrix.T + 0.1 * np.eye(60), targets - targets.mean()
    )
    assert model.weights == pytest.approx(design_matrix.T @ dual_coef, abs=1e-8)


def test_calibrated_scores_match_kernel_ridge_with_brute_force_calibration(spark):
    rng = np.random.default_rng(0)
    noise = rng.integers(0, 30, 48)
    texts = [
        prose(seed, 40).replace(" ", "!! ", count)
        for seed, count in enumerate(noise.tolist())
    ]
    targets = (noise + rng.normal(0, 6, 48) < 15).astype(int)
    model = fit_quality_model(
        create_documents_df(spark, texts),
        spark.createDataFrame(enumerate(targets.tolist()), LABEL_SCHEMA),
    )

    statistics = compute_text_statistics(pa.array(texts))
    folds_df = spark.createDataFrame(
        zip(statistics.tolist()), "own array<double>"
    ).selectExpr("pmod(xxhash64(own), 4)")
    folds = np.array(folds_df.collect()).ravel()
    kernel = model.features(statistics) @ model.features(statistics).T

    def compute_ridge_scores(train_mask):
        gram = kernel[train_mask][:, train_mask] + 0.1 * np.eye(train_mask.sum())
        return kernel[:, train_mask] @ np.linalg.solve(
            gram, (targets - targets.mean())[train_mask]
        )

    out_of_fold_scores = np.array(
        [compute_ridge_scores(folds != fold)[row] for row, fold in enumerate(folds)]
    )
    _, bins = np.unique(
        np.digitize(out_of_fold_scores, np.linspace(-1.25, 1.25, 999)),
        return_inverse=True,
    )
    bin_ids = range(bins.max() + 1)
    # Max-min formula: the isotonic fit at bin i is the max over a <= i of the min over b >= i of the mean on [a, b].
    isotonic_fit = [
        max(
            min(targets[(bins >= a) & (bins <= b)].mean() for b in bin_ids[i:])
            for a in bin_ids[: i + 1]
        )
        for i in bin_ids
    ]
    expected = np.interp(
        compute_ridge_scores(folds >= 0),
        [out_of_fold_scores[bins == i].mean() for i in bin_ids],
        isotonic_fit,
    )
    assert len(set(isotonic_fit)) > 3
    scores_df = classify_quality(create_documents_df(spark, texts), model).select(
        "doc_id", "score"
    )
    assert_same_rows(scores_df, enumerate(expected.tolist()), 1e-6)


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    flipped_dir = write_tables(
        tmp_path, documents=docs_df.select("doc_id", "text"), labels=flipped_labels_df
    )
    assert_same_rows(queries.quality_scores(spark, flipped_dir), rows, 1e-6)


def test_scores_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
        *(prose(seed, 50) + "!!" * 40 * (seed % 2) for seed in range(20)),
    ]
    docs_df = spark.createDataFrame(
        [*enumerate(texts), (None, "no id"), (11, texts[11])], DOCUMENT_SCHEMA
    )
    labels = [(11 + seed, 1 - seed % 2) for seed in range(20)] + [
        (None, 0),
        (0, None),
        (1, 7),
        (3, 0),
        (3, 1),
        (99, 1),
    ]
    model = fit_quality_model(
        with_conflicting_columns(docs_df), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    rows = classify_quality(with_conflicting_columns(docs_df), model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) + 2 and all(0 <= row.score <= 1 for row in rows)
    assert scores[0] == scores[1] and scores[11] > 0.7 > scores[12]


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, ["a text", "ANOTHER!", None])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in classify_quality(docs_df, model).collect()] == [
        score
    ] * 3
    assert classify_quality(create_documents_df(spark, []), model).collect() == []
