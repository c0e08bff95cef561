"""Test importance resampling against a reference that sums per-feature log ratios and sorts all documents."""

import hashlib
import math
import random
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from staffscope.llm import queries
from staffscope.llm.bit_slices import SignedBitPlanes
from staffscope.llm.importance import (
    SamplingConfig,
    Features,
    ImportanceModel,
    compute_kl_divergences,
    fit_importance_model,
    resample,
    score_and_sample,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    tokenize_words,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hash_ngrams(text, features):
    words = tokenize_words(text, WORD_PATTERN)
    lengths = range(features.shortest, features.longest + 1)
    ngrams = [
        " ".join(words[start : start + n])
        for n in lengths
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]


def noise(doc_id, seed):
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(
        -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296))
    )


def sample_by_brute_force(
    docs, target_texts, features=Features(), config=SamplingConfig()
):
    """Return the expected (doc_id, n_words, n_features, weight, score, rank) rows."""
    source_counts = Counter(
        bucket for _, text in docs for bucket in hash_ngrams(text, features)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, features)
    )
    source_total, target_total = (
        float(counts.total() + features.buckets)
        for counts in (source_counts, target_counts)
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in docs:
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_ngrams(text, features)]
        rows.append(
            [
                doc_id,
                len(tokenize_words(text, WORD_PATTERN)),
                len(doc_log_ratios),
                sum(doc_log_ratios),
                sum(doc_log_ratios) + noise(doc_id, config.seed),
                None,
            ]
        )
    eligible = [row for row in rows if row[1] >= config.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible[: len(eligible) * config.percent // 100], start=1
    ):
        row[5] = rank
    return rows


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**20), 2**20), min_size=1, max_size=200),
    st.integers(0, 2**32),
    st.integers(0, 3000),
)
def test_bit_planes_compute_exact_inner_product(log_ratios, seed, size):
    rng, log_ratios = np.random.default_rng(seed), np.array(log_ratios)
    rows = rng.integers(0, 5, size)
    buckets = rng.zipf(1.5, size) % len(log_ratios)
    expected = [log_ratios[buckets[rows == row]].sum() for row in range(6)]
    assert (
        SignedBitPlanes.of(log_ratios).weighted_counts(rows, buckets, 6).tolist()
        == expected
    )


def test_weighted_counts_handles_multiple_row_blocks():
    rng = np.random.default_rng(0)
    log_ratios = rng.integers(-9000, 9000, 10_000)
    buckets = rng.integers(0, 10_000, (3000, 7))
    weights = SignedBitPlanes.of(log_ratios).weighted_counts(
        np.repeat(np.arange(3000), 7), buckets.ravel(), 3000
    )
    assert (weights == log_ratios[buckets].sum(axis=1)).all()


@pytest.mark.parametrize(
    "features, draw",
    [(Features(), SamplingConfig()), (Features(1, 3, 97), SamplingConfig(100, 0, 7))],
    ids=str,
)
def test_scores_and_ranks_match_brute_force_on_edge_case_rows(spark, features, draw):
    lengths = random.Random(0).choices([3, 19, 20, 80, 400], k=300)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(300), lengths),
        "Word_word-WORD " * 70_000,
    ]
    docs = [
        *enumerate(texts),
        *[(7, prose(1, 30, 50))] * 3,
        (None, prose(2, 30, 50)),
        (-(2**63), prose(3, 30, 50)),
    ]
    target_texts = [None, "", *[prose(seed, 200, 50) for seed in range(20)]]
    docs_df = with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    model = fit_importance_model(
        docs_df,
        with_conflicting_columns(create_documents_df(spark, target_texts)),
        features,
    )
    expected = sample_by_brute_force(docs, target_texts, features, draw)
    assert_same_rows(score_and_sample(docs_df, model, draw), expected)

    sampled_df = resample(docs_df, model, draw)
    assert sampled_df.columns == docs_df.columns
    expected_sample = [(*doc, row[5]) for doc, row in zip(docs, expected) if row[5]]
    assert_same_rows(sampled_df.select("doc_id", "text", "rank"), expected_sample)


def test_breaks_score_ties_by_lowest_doc_id(spark):
    ids = range(3000)
    docs_df = create_documents_df(spark, ["the same"] * len(ids))
    ranked_df = score_and_sample(
        docs_df,
        ImportanceModel(Features(), np.zeros(10_000, np.int64)),
        SamplingConfig(50, 2),
    )
    expected_ids = sorted(ids, key=lambda doc_id: (-noise(doc_id, 2024), doc_id))[:1500]
    assert len({noise(doc_id, 2024) for doc_id in expected_ids}) < 1400
    assert_same_rows(
        ranked_df.filter("rank IS NOT NULL").select("rank", "doc_id"),
        enumerate(expected_ids, start=1),
    )


def test_sample_follows_target_distribution(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 10 = 0, 'rare', 'common') AS text"
    )
    model = fit_importance_model(
        docs_df,
        create_documents_df(spark, ["rare common " * 5000]),
        Features(buckets=64),
    )
    rare_fraction = (
        resample(docs_df, model, SamplingConfig(2, 1))
        .selectExpr("avg(int(text = 'rare'))")
        .first()[0]
    )
    assert rare_fraction == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize(
    "texts", [[], [None, "short"], [prose(seed, 25) for seed in range(10)]], ids=len
)
def test_handles_empty_target_and_too_few_documents(spark, tmp_path, texts):
    corpus_dir = write_tables(
        tmp_path,
        documents=create_documents_df(spark, texts),
        benchmark=create_documents_df(spark, []),
    )
    expected = [
        (row[0], *row[2:]) for row in sample_by_brute_force(list(enumerate(texts)), [])
    ]
    assert_same_rows(queries.importance_sample(spark, corpus_dir), expected)


def test_executor_payload_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['staffscope'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps((Features(), SignedBitPlanes.of(np.arange(3))))
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_rejects_invalid_config():
    for create_config in (
        lambda: Features(2, 1),
        lambda: Features(buckets=0),
        lambda: SamplingConfig(101),
    ):
        with pytest.raises(ValueError):
            create_config()


def test_query_matches_brute_force(spark, data_dir):
    docs = collect_rows(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    target_texts = [
        row.text
        for row in queries.read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    result_df = queries.importance_sample(spark, data_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(
        result_df,
        [(row[0], *row[2:]) for row in sample_by_brute_force(docs, target_texts)],
    )


def test_resampling_reduces_kl_divergence_from_target(spark):
    def compute_bucket_probs(texts):
        counts = Counter(
            bucket for text in texts for bucket in hash_ngrams(text, features)
        )
        return [
            (counts[bucket] + 1) / (counts.total() + features.buckets)
            for bucket in range(features.buckets)
        ]

    features = Features(buckets=200)
    target_texts = [prose(seed, 200, 30) for seed in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(seed, 100, 5000 if seed % 5 else 30) for seed in range(10, 110)],
    ]
    docs_df = create_documents_df(spark, texts)
    target_df = create_documents_df(spark, target_texts)
    sampled_df = resample(docs_df, fit_importance_model(docs_df, target_df, features))
    divergences = compute_kl_divergences(
        target_df,
        docs_df,
        sampled_df,
        target_df,
        create_documents_df(spark, []),
        features=features,
    )
    corpora = [texts, [row.text for row in sampled_df.collect()], target_texts, []]
    expected = [
        sum(
            p * math.log(p / q)
            for p, q in zip(
                compute_bucket_probs(target_texts), compute_bucket_probs(corpus)
            )
        )
        for corpus in corpora
    ]
    assert (
        divergences == pytest.approx(expected) and divergences[1] < divergences[0] / 10
    )
