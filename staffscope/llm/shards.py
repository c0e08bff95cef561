"""Join corpus-wide statistics to each text without exploding to one row per word or broadcasting.

Texts are hash-partitioned into shards of a few megabytes. Each shard requests only its distinct keys, so even a hot
key found in a third of the corpus produces one request per shard. The responses are then cogrouped with the shard.
All passes over the shards within a job reuse the same shuffle, so the texts are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope.llm.batches import column_to_array
from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    look_up,
    element_row_indices,
    reduce_rows,
    find_runs,
    to_binary,
)
from staffscope.operators.joins import join_lookup
from staffscope.workspace import materialize

SHARD_BYTES = 4 << 20
# Use two-level aggregation from this shard count up: per-bucket payloads get so small that row overhead would dominate.
RELAY_FROM_SHARDS = 1 << 15
_FINGERPRINT_BITS = 32
_ROW_OVERHEAD_BYTES = 32
_MAX_COUNT = (1 << 31) - 1
_PACKED_COUNTS_SCHEMA = "shard bigint, bucket bigint, prints binary, counts binary"

CorpusCounts = Callable[[np.ndarray], np.ndarray]


def text_size(text_col: str = "text") -> Column:
    """Estimate the size in bytes of a row's text in a shard, including per-row overhead."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
        + _ROW_OVERHEAD_BYTES
    )


def measure(df: DataFrame, key: Column, size: Column) -> tuple[int, int]:
    """Return the total `size` of all rows and the largest size contributed by the duplicates of a single `key`."""
    key_sizes_df = df.groupBy(key).agg(
        F.sum(size).alias("total"), _duplicate_size(size)
    )
    total_size, max_duplicate_size = key_sizes_df.agg(
        F.sum("total"), F.max("repeats")
    ).first()
    return total_size or 0, max_duplicate_size or 0


def _duplicate_size(size: Column) -> Column:
    return (F.sum(size) - F.max(size)).alias("repeats")


def compute_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed to hold `total_size`, but at least the number of shuffle partitions."""
    return max(
        -(-total_size // group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class Shards:
    """A DataFrame partitioned by its `shard` column, whose values are in `[0, count)`."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        key: Column,
        total_bytes: int,
        shard_bytes: int = SHARD_BYTES,
    ) -> Shards:
        """Shard rows by a 64-bit hash key. Each shard covers one hash range, so shard IDs preserve hash order."""
        num_shards = compute_group_count(df.sparkSession, total_bytes, shard_bytes)
        return cls(
            df.withColumn("shard", _hash_range_partition(key, num_shards)).repartition(
                "shard"
            ),
            num_shards,
        )

    @classmethod
    def deal_with_copies(
        cls, df: DataFrame, key: Column, size: Column, shard_bytes: int = SHARD_BYTES
    ) -> Shards:
        """Shard rows by hash key, handling skew from any number of identical rows that share a hash.

        If a row's duplicates would overflow its shard, one copy stays there and the rest are salted across overflow
        shards, numbered after the regular ones. Duplicates differ only by position, so their row IDs are materialized
        to keep shard assignment deterministic across task retries.
        """
        total_bytes, max_duplicate_bytes = measure(df, key, size)
        if max_duplicate_bytes <= shard_bytes:
            return cls.deal(df, key, total_bytes, shard_bytes)
        num_shards = compute_group_count(df.sparkSession, total_bytes, shard_bytes)
        indexed_df = materialize(
            df.withColumns({"_key": key, "_serial": F.monotonically_increasing_id()})
        )
        key_stats_df = indexed_df.groupBy("_key").agg(
            F.min("_serial").alias("_first"), _duplicate_size(size)
        )
        skewed_keys_df = materialize(
            key_stats_df.filter(F.col("repeats") > shard_bytes).drop("repeats")
        )
        overflow_shard = num_shards + F.pmod(F.xxhash64("_serial"), F.lit(num_shards))
        shard_id = F.when(F.col("_serial") > F.col("_first"), overflow_shard).otherwise(
            _hash_range_partition(F.col("_key"), num_shards)
        )
        sharded_df = join_lookup(
            indexed_df, skewed_keys_df, ["_key"], "left"
        ).withColumn("shard", shard_id)
        return cls(
            sharded_df.drop("_key", "_serial", "_first").repartition("shard"),
            2 * num_shards,
        )

    def visit(self, kernel: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a kernel to each shard."""
        return self.rows.groupBy("shard").applyInArrow(
            lambda shard: kernel(shard), schema
        )

    def visit_with(
        self,
        responses_df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the shards with `responses_df` on the `shard` column, and apply a kernel to each pair of groups."""
        cogrouped = self.rows.groupBy("shard").cogroup(responses_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, responses: kernel(shard, responses), schema
        )

    def visit_with_counts(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        kernel: Callable[[pa.Table, CorpusCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count `hash_fn` hashes across all shards, and pass the kernel a count lookup for its own shard's hashes.

        Hashes are shuffled as packed fingerprints: a bucket ID plus 32 bits within the bucket. The number of buckets
        scales with the shards, so at any size fingerprint collisions inflate fewer than 0.1% of the counts. Counts are
        never underestimated, and all shards see the same count for a hash. With very many shards, requests go through
        two-level aggregation, which changes how fingerprints are routed but not their counts.
        """
        bucket_bits = self.count.bit_length() - 1
        dropped_bits = 64 - _FINGERPRINT_BITS - bucket_bits
        sub_bucket_bits = bucket_bits // 2 if self.count >= RELAY_FROM_SHARDS else 0
        bit_width = _FINGERPRINT_BITS + sub_bucket_bits

        def build_requests(shard: pa.Table) -> pa.Table:
            fingerprints, run_bounds = find_runs(
                np.sort(hash_fn(shard) >> dropped_bits)
            )
            return _pack_counts(
                shard["shard"][0].as_py(), fingerprints, np.diff(run_bounds), bit_width
            )

        def apply_kernel(shard: pa.Table, responses: pa.Table) -> pa.Table:
            fingerprints, counts = _unpack_counts(
                responses.sort_by("bucket"), bit_width
            )
            return kernel(
                shard,
                lambda hashes: look_up(fingerprints, counts, hashes >> dropped_bits, 1),
            )

        requests_df = self.visit(build_requests, _PACKED_COUNTS_SCHEMA)
        cohort_bits = bucket_bits - sub_bucket_bits
        responses_df = (
            _aggregate_counts_two_level(requests_df, bit_width, cohort_bits)
            if sub_bucket_bits
            else _aggregate_counts(requests_df)
        )
        return self.visit_with(responses_df, apply_kernel, schema)


def _hash_range_partition(key: Column, num_shards: int) -> Column:
    return F.shiftright((F.shiftright(key, 32) + (1 << 31)) * num_shards, 32)


def _aggregate_counts(requests_df: DataFrame) -> DataFrame:
    return requests_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket, _PACKED_COUNTS_SCHEMA
    )


def _aggregate_counts_two_level(
    requests_df: DataFrame, bit_width: int, cohort_bits: int
) -> DataFrame:
    """Aggregate counts in two levels, so that each sender emits about sqrt(number of buckets) rows.

    Requests are packed into wide buckets of `bit_width` bits. Each intermediate group (relay) receives one wide bucket
    from a cohort of as many shards as there are wide buckets, so it holds about as much data as one shard sends. It
    pre-aggregates its requests, queries its sub-buckets as a shard would, and forwards their responses to the shards.
    """

    def pre_aggregate(relay_requests: pa.Table) -> pa.Table:
        fingerprints, counts = _unpack_counts(relay_requests, bit_width)
        order = np.argsort(fingerprints)
        distinct, run_bounds = find_runs(fingerprints[order])
        return _pack_counts(
            relay_requests["cohort"][0].as_py(),
            distinct,
            _sum_counts_capped(counts[order], run_bounds),
            _FINGERPRINT_BITS,
        )

    def forward_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        repeated_fingerprints, totals = _unpack_counts(
            responses.sort_by("bucket"), _FINGERPRINT_BITS
        )
        fingerprints, bounds = from_binary(
            column_to_array(relay_requests, "prints"), np.uint64
        )
        return _build_responses(
            relay_requests,
            fingerprints,
            bounds,
            look_up(repeated_fingerprints, totals, fingerprints, 1).astype(np.uint32),
        )

    partitioned_df = requests_df.withColumn(
        "cohort", F.shiftright("shard", cohort_bits)
    ).repartition("cohort", "bucket")
    relay_groups = partitioned_df.groupBy("cohort", "bucket")
    responses_df = _aggregate_counts(
        relay_groups.applyInArrow(pre_aggregate, _PACKED_COUNTS_SCHEMA)
    )
    keyed_responses_df = responses_df.withColumn(
        "wide_bucket", F.shiftright("bucket", bit_width - _FINGERPRINT_BITS)
    )
    return relay_groups.cogroup(
        keyed_responses_df.groupBy("shard", "wide_bucket")
    ).applyInArrow(forward_responses, _PACKED_COUNTS_SCHEMA)


def _fingerprint_dtype(bit_width: int) -> type[np.unsignedinteger]:
    """Return the storage dtype: regular buckets store only the low 32 bits, wide buckets store full fingerprints."""
    return np.uint32 if bit_width == _FINGERPRINT_BITS else np.uint64


def _pack_counts(
    sender_id: int, fingerprints: np.ndarray, counts: np.ndarray, bit_width: int
) -> pa.Table:
    """Pack fingerprints and their counts into one row per bucket. Fingerprints must be distinct and ascending."""
    buckets, bounds = find_runs(fingerprints >> bit_width)
    return pa.table(
        {
            "shard": np.full(len(buckets), sender_id),
            "bucket": buckets.astype(np.int64),
            "prints": to_binary(
                fingerprints.astype(_fingerprint_dtype(bit_width)), bounds
            ),
            "counts": to_binary(counts.astype(np.uint32), bounds),
        }
    )


def _unpack_counts(packed: pa.Table, bit_width: int) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, bounds = from_binary(
        column_to_array(packed, "prints"), _fingerprint_dtype(bit_width)
    )
    counts, _ = from_binary(column_to_array(packed, "counts"), np.uint32)
    buckets = packed["bucket"].to_numpy().astype(np.uint64)
    return buckets[element_row_indices(bounds)] << bit_width | fingerprints, counts


def _sum_counts_capped(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.minimum(reduce_rows(counts, bounds), _MAX_COUNT)


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    """Sum the counts per fingerprint across one bucket's requests, and build the responses."""
    fingerprints, bounds = from_binary(column_to_array(bucket, "prints"), np.uint32)
    counts, _ = from_binary(column_to_array(bucket, "counts"), np.uint32)
    sorted_with_index = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order, (_, run_bounds) = sorted_with_index.astype(np.uint32), find_runs(
        sorted_with_index >> 32
    )
    totals = np.empty(len(fingerprints), np.uint32)
    totals[order] = np.repeat(
        _sum_counts_capped(counts[order], run_bounds), np.diff(run_bounds)
    )
    return _build_responses(bucket, fingerprints, bounds, totals)


def _build_responses(
    requests: pa.Table, fingerprints: np.ndarray, bounds: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Return the total counts for each request, keeping only fingerprints that occur more than once."""
    is_repeated = totals > 1
    response_bounds = lengths_to_bounds(reduce_rows(is_repeated, bounds))
    payload = {
        "prints": to_binary(fingerprints[is_repeated], response_bounds),
        "counts": to_binary(totals[is_repeated], response_bounds),
    }
    return pa.table(
        {"shard": requests["shard"], "bucket": requests["bucket"], **payload}
    ).filter(np.diff(response_bounds) > 0)
