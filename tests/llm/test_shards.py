"""Tests that shard sizes stay bounded under heavy skew and that direct and relayed count aggregation agree."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffscope.llm import queries
from staffscope.llm.shards import Shards, text_size
from tests.support import assert_same_rows, collect_rows

RELAY_THRESHOLD_PATCH_TARGET = "staffscope.llm.shards.RELAY_FROM_SHARDS"


def test_duplicate_rows_are_spread_across_overflow_shards(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "repeat('x', 68) AS text"
    )
    shard_key = F.xxhash64("doc_id", "text")
    shards = Shards.deal_with_copies(df, shard_key, text_size(), shard_bytes=10_000)
    assert_same_rows(shards.rows.drop("shard"), df.collect())

    shard_sizes = dict(shards.rows.groupBy("shard").agg(F.sum(text_size())).collect())
    assert max(shard_sizes.values()) <= 10_000 and max(shard_sizes) < shards.count
    regular_shards = Shards.deal(df.distinct(), shard_key, 300_000, 10_000)
    assert_same_rows(
        shards.rows.filter(F.col("shard") < regular_shards.count),
        regular_shards.rows.collect(),
    )


def count_hashes_by_shard(df, shard_count):
    """Return each non-null `hash` with the corpus-wide count that its shard receives for it."""

    def extract_hashes(shard):
        return shard["hash"].drop_null().to_numpy().view(np.uint64)

    def attach_counts(shard, corpus_counts):
        return pa.table(
            {
                "hash": shard["hash"].drop_null(),
                "total": corpus_counts(extract_hashes(shard)).astype(np.int64),
            }
        )

    shards = Shards.deal(df, F.xxhash64("id"), shard_count, shard_bytes=1)
    return shards.visit_with_counts(
        extract_hashes, attach_counts, "hash bigint, total bigint"
    )


@pytest.mark.parametrize("shard_count", [9, 40, 300])
def test_counts_match_brute_force_with_and_without_relays(
    spark, monkeypatch, shard_count
):
    monkeypatch.setattr(RELAY_THRESHOLD_PATCH_TARGET, 32)
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 3000 ELSE id END"
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "id", f"xxhash64('word', {skewed_key_expr}) AS hash"
    )
    expected = Counter(row.hash for row in df.collect())
    assert set(expected.values()) == {1, 2, 2000}
    actual = collect_rows(count_hashes_by_shard(df, shard_count))
    assert sorted(actual) == sorted(
        (value, expected[value]) for value in expected.elements()
    )


@pytest.mark.parametrize(
    ("size", "formula", "ones"),
    [(0, "id", 0), (50, "bigint(NULL)", 0), (50, "xxhash64(id)", 50)],
)
def test_relays_handle_empty_input_null_hashes_and_unique_hashes(
    spark, monkeypatch, size, formula, ones
):
    monkeypatch.setattr(RELAY_THRESHOLD_PATCH_TARGET, 1)
    counts_df = count_hashes_by_shard(
        spark.range(size).selectExpr("id", f"{formula} AS hash"), 64
    )
    assert [row.total for row in counts_df.collect()] == [1] * ones


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.near_duplicates])
def test_relays_do_not_change_query_results(spark, tiny_dir, monkeypatch, query):
    direct_rows = query(spark, tiny_dir).collect()
    monkeypatch.setattr(RELAY_THRESHOLD_PATCH_TARGET, 1)
    assert_same_rows(query(spark, tiny_dir), direct_rows)
