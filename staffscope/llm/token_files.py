"""Write and read a corpus as Huffman-coded token ids sorted by `doc_id`.

A token folder contains:

- `documents/part-*.parquet`: one row per document, sorted within and across files. `payload` holds the encoded token
  ids, `checkpoints` the bit offsets of its blocks, and `offset` the number of preceding tokens in its `part`.
- `codebook.json`: the code length of every token id, the block size, and the starting token offset of each part. It is
  written last, so a folder without it is incomplete.

Parquet is only the container format: it gives Spark atomic commits, splittable files and data skipping on `doc_id`.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.llm.batches import chunk_texts, sanitize_text
from staffscope.llm.huffman import HuffmanCode, compute_code_lengths
from staffscope.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    chunk_by_size,
    to_lists,
)
from staffscope.llm.tokenizing import TextTokenizer
from staffscope.operators.array_sums import sum_over_partitions
from staffscope.sources import files
from staffscope.workspace import materialize, scratch

_STORAGE_SCHEMA = "doc_id bigint, part int, offset bigint, n_tokens bigint, checkpoints array<bigint>, payload binary"
_TOKENS_PER_CHUNK = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TextTokenizer,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize all texts, build a corpus-wide Huffman code limited to `max_bits`, and write a token folder.

    A null or empty text is encoded as just the end-of-text id. Every row is written: a null `doc_id` sorts last, and
    rows with the same `doc_id` are ordered by a hash of their token ids. Empty input gives a folder with no documents.
    Other columns are ignored, and existing output is never overwritten. Long texts are not split, and processing one
    takes tens of times its size in a single task's memory.
    """
    spark = docs.sparkSession
    with scratch(spark):
        tokens, counts = _tokenize_and_count(docs, tokenizer)
        code = HuffmanCode(compute_code_lengths(counts, max_bits), block_tokens)
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("ids")]
        # Salt the range key with the source task so that many identical rows can be split across partitions.
        sorted_tokens = (
            tokens.repartitionByRange(*sort_keys, "task")
            .sortWithinPartitions(*sort_keys)
            .drop("task")
        )
        encoded = sorted_tokens.withColumn("part", F.spark_partition_id()).mapInArrow(
            partial(_encode_part, code, tokenizer.dtype), _STORAGE_SCHEMA
        )
        encoded.write.parquet(f"{folder}/documents", compression="none")

    tokens_per_part = dict(
        _read_stored_documents(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = lengths_to_bounds(
        [
            tokens_per_part.get(part, 0)
            for part in range(max(tokens_per_part, default=0))
        ]
    )
    codebook = {
        "lengths": code.lengths.tolist(),
        "block_tokens": block_tokens,
        "part_starts": part_starts.tolist(),
    }
    files.write_text(spark, f"{folder}/codebook.json", json.dumps(codebook))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder into one row per document.

    The columns are `doc_id`, `start` (the number of tokens in all preceding documents), `n_tokens`, `token_ids`, and
    `ids_crc32`, the checksum of the decoded ids as little-endian 32-bit integers. Only selected columns are computed,
    and filters on `doc_id` are pushed down to the Parquet scan.
    """
    if not files.exists(spark, f"{folder}/codebook.json"):
        raise InputError(f"{folder} is not a finished token folder")
    codebook = json.loads(files.read_text(spark, f"{folder}/codebook.json"))
    code = HuffmanCode(
        np.array(codebook["lengths"], np.uint8), codebook["block_tokens"]
    )
    part_starts = F.from_json(
        F.lit(json.dumps(codebook["part_starts"])), "array<bigint>"
    )

    def build_decoded_column(
        convert: Callable[[np.ndarray, np.ndarray], pa.Array], result_type: str
    ) -> Column:
        def decode(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for payloads, checkpoints, n_tokens in batches:
                counts = n_tokens.to_numpy()
                for rows in chunk_by_size(
                    counts + code.block_tokens, _TOKENS_PER_CHUNK
                ):
                    yield convert(
                        code.decode(payloads[rows], checkpoints[rows], counts[rows]),
                        lengths_to_bounds(counts[rows]),
                    )

        return F.arrow_udf(decode, result_type)("payload", "checkpoints", "n_tokens")

    return _read_stored_documents(spark, folder).select(
        "doc_id",
        (part_starts[F.col("part")] + F.col("offset")).alias("start"),
        "n_tokens",
        build_decoded_column(
            lambda ids, bounds: to_lists(ids.view(np.int32), bounds), "array<int>"
        ).alias("token_ids"),
        build_decoded_column(_compute_checksums, "bigint").alias("ids_crc32"),
    )


def _read_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STORAGE_SCHEMA).parquet(f"{folder}/documents")


def _tokenize_and_count(
    docs: DataFrame, tokenizer: TextTokenizer
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's packed `ids` and source `task`, and the frequency of every token id.

    Each task emits its partial counts as its last row.
    """
    # Python workers reuse broadcast values across tasks, so this caches the loaded model and its word cache per worker.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.binary(), "counts": pa.binary()}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_tokenizer = worker_cache.value.setdefault("tokenizer", tokenizer)
        counts = np.zeros(tokenizer.id_count, np.int64)
        for batch in batches:
            for rows in chunk_texts(batch["text"]):
                ids = cached_tokenizer.encode(batch["text"][rows])
                np.add.at(counts, from_binary(ids, cached_tokenizer.dtype)[0], 1)
                yield pa.record_batch(
                    [batch["doc_id"][rows], ids, pa.nulls(len(ids), pa.binary())],
                    schema=schema,
                )
        yield pa.record_batch([[None], [None], [counts.tobytes()]], schema=schema)

    def unpack_counts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(counts.as_py(), np.int64) for counts in batch["counts"])

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    tokenized = texts.mapInArrow(tokenize, "doc_id bigint, ids binary, counts binary")
    materialized = materialize(
        tokenized.withColumn("task", F.spark_partition_id()), compression="snappy"
    )
    total_counts = sum_over_partitions(
        materialized.select("counts").dropna(), unpack_counts, (tokenizer.id_count,)
    )
    return materialized.filter("ids IS NOT NULL").drop("counts"), np.rint(
        total_counts
    ).astype(np.int64)


def _encode_part(
    code: HuffmanCode, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        for rows in chunk_texts(batch["ids"], 1 << 19):
            ids, bounds = from_binary(batch["ids"][rows], dtype)
            payloads, checkpoints = code.encode(ids, bounds)
            position_columns = {
                "doc_id": batch["doc_id"][rows],
                "part": batch["part"][rows],
                "offset": token_offset + bounds[:-1],
            }
            data_columns = {
                "n_tokens": np.diff(bounds),
                "checkpoints": checkpoints,
                "payload": payloads,
            }
            yield pa.record_batch(position_columns | data_columns)
            token_offset += len(ids)


def _compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    little_endian = ids.astype("<u4", copy=False)
    return pa.array(
        [
            zlib.crc32(little_endian[start:end])
            for start, end in pairwise(bounds.tolist())
        ],
        pa.int64(),
    )
