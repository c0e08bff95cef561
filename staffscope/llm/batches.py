"""Helpers for running NumPy kernels over Arrow batches in size-limited chunks within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.llm.ragged import chunk_by_size

CHUNK_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits for comparing texts. Null hashes the same as the empty string."""
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of roughly `chunk_bytes` bytes each. A single text is never split, even if it exceeds that size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to a sanitized text column in chunks, using an Arrow UDF."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts, chunk_bytes):
                yield kernel(texts[chunk])

    return F.arrow_udf(apply_kernel, result_type)(sanitize_text(text))


def column_to_array(table: pa.Table, name: str) -> pa.Array:
    """Return a table column as a single contiguous Arrow array."""
    return table[name].combine_chunks()
