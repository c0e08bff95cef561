"""Strict CSV scanner that validates and parses in a single pass and reads even multiline files in parallel.

Spark's CSV reader silently repairs malformed quoting and drops extra fields, and assigns a whole file to one task in
multiline mode. Files are therefore read as lines with Spark's text reader, and `csv_records` parses the lines into
records within each partition. Lines are never shuffled.

A scan makes one pass over the files. A lightweight pre-pass runs only when a task needs information from other
splits: for multiline files larger than one split, and for all files when header alignment is enabled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staffscope.errors import InputError
from staffscope.functions.csv_lines import split_fields
from staffscope.functions.names import quote_identifier
from staffscope.sources import csv_records, files
from staffscope.sources.csv_records import (
    CsvOptions,
    FileOrder,
    MalformedCsv,
    RecordReader,
    SplitEntries,
)
from staffscope.workspace import materialize

MAX_HEADERS = 10_000

_HEADER_SAMPLE_LINES = 16
_UNSPLITTABLE_FILE_PATTERN = "[.](gz|gzip|zst|zstd|lz4|snappy|deflate)$"


def scan_csv(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    order_column: str | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob pattern as string columns, converting missing-value tokens to null.

    Short records are padded and blank lines are skipped. Malformed quoting, extra fields or a mismatched header fail
    the job that consumes the result; run it inside `refusing_malformed_csv` to get a concise `InputError`.
    `order_column` adds a 64-bit sort key that orders rows by file name and then by position within the file.
    """
    source = _Source.of(spark, path, options)
    boundaries_df = _resolve_split_boundaries(source, options)
    headers = (
        _collect_distinct_headers(boundaries_df)
        if options.align_headers
        else _find_reference_header(source, options)
    )
    if not headers:
        raise InputError(f"CSV input has no header: {path}")
    column_names: dict[str, str] = {}
    for name in (
        name for _, header in headers for name in csv_records.column_names(header)
    ):
        column_names.setdefault(name.lower(), name)

    boundary_index = (
        _entries(boundaries_df, [header for _, header in headers])
        if source.split_bytes
        else None
    )
    reader = RecordReader(
        options,
        source.order,
        list(column_names.values()),
        headers[0][0],
        boundary_index,
    )
    df = source.lines().mapInArrow(reader.read_splits, from_arrow_schema(reader.schema))
    if (
        boundary_index
        and (
            boundary_index.table[:, boundary_index.COLUMNS.index("state")]
            == csv_records.INSIDE
        ).any()
    ):
        df = df.union(
            boundaries_df.where("straddler IS NOT NULL").mapInArrow(
                reader.read_straddlers, df.schema
            )
        )
    exprs = [
        f"make_valid_utf8(string({col})) AS {quote_identifier(name)}"
        for col, name in zip(df.columns[1:], reader.names)
    ]
    return df.selectExpr(
        *exprs,
        *([f"place AS {quote_identifier(order_column)}"] if order_column else []),
    )


def list_file_headers(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Return one row per non-empty `file` with its `size` and raw `header` (null if it has no valid header).

    Headers are read on the executors, so this scales to any number of files. Group by `header` to see the distinct
    layouts in a directory.
    """
    headers_df = _read_first_records(_Source.of(spark, path, options), options)
    header_line = F.regexp_replace(
        F.make_valid_utf8(F.col("header").cast("string")), r"\r\z", ""
    )
    return headers_df.select("file", "size", split_fields(header_line).alias("header"))


@contextmanager
def refusing_malformed_csv() -> Iterator[None]:
    """Re-raise a `MalformedCsv` from a Spark task as an `InputError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(rf"\b{MalformedCsv.__name__}: (.*)", str(error)):
            raise InputError(match[1]) from None
        raise


@dataclass(frozen=True)
class _Source:
    """The input files read as text. If `split_bytes` is set, every job uses identical splits of that size."""

    text: DataFrame
    order: FileOrder
    pinned: DataFrame | None = None
    split_bytes: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, path: str, options: CsvOptions) -> _Source:
        if not files.has_match(spark, path):
            raise InputError(f"CSV input not found: {path}")
        # Fields may contain line breaks in multiline mode, so carriage returns must be preserved.
        line_sep = "\n" if options.multiline else None
        text_df = spark.read.text(path, lineSep=line_sep)
        file_order = FileOrder.of(text_df.inputFiles())
        if not (options.multiline or options.align_headers):
            return cls(text_df, file_order)
        split_bytes = _compute_default_split_bytes(text_df, len(file_order.ranks))
        pinned_df = _create_session_with_split_size(spark, split_bytes).read.text(
            path, lineSep=line_sep
        )
        return cls(text_df, file_order, pinned_df, split_bytes)

    def lines(self, predicate: str = "true") -> DataFrame:
        """Return the lines of the files or splits whose `_metadata` matches `predicate`, with their split metadata."""
        columns = (
            "input_file_name() AS file",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS length",
            "_metadata.file_size AS size",
            "binary(value) AS line",
        )
        lines_df = self.text.where(predicate).selectExpr(*columns)
        # A union inherits the session of its left side, so jobs over these lines run in the original session.
        return (
            lines_df
            if self.pinned is None
            else lines_df.limit(0).union(
                self.pinned.where(predicate).selectExpr(*columns)
            )
        )


def _compute_default_split_bytes(text_df: DataFrame, file_count: int) -> int:
    """Compute the split size Spark would currently choose, small enough to spread the input across all cores."""
    spark = text_df.sparkSession
    max_partition_bytes, open_cost_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(f"spark.sql.files.{name}")
        )
        for name in ("maxPartitionBytes", "openCostInBytes")
    )
    total_bytes = (
        int(text_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        + file_count * open_cost_bytes
    )
    return min(
        max_partition_bytes,
        max(open_cost_bytes, total_bytes // spark.sparkContext.defaultParallelism, 1),
    )


def _create_session_with_split_size(
    spark: SparkSession, split_bytes: int
) -> SparkSession:
    """Create an isolated session with a fixed split size.

    Splits depend on the session config and the executor count, either of which can change between jobs. A scan uses
    the config of the session that created it, so creating it in an isolated session keeps its splits stable.
    """
    session = spark.newSession()
    overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }
    for name, value in (
        dict(spark.conf.getAll.items() - session.conf.getAll.items()) | overrides
    ).items():
        session.conf.set(name, value)
    return session


def _summarize_splits(lines_df: DataFrame, options: CsvOptions) -> DataFrame:
    return lines_df.mapInArrow(
        partial(csv_records.scout, options),
        from_arrow_schema(csv_records.SPLIT_SUMMARY_SCHEMA),
    )


def _resolve_split_boundaries(source: _Source, options: CsvOptions) -> DataFrame | None:
    """Resolve each split's starting state for files where it isn't known up front. Shuffles only one row per split."""
    if options.align_headers:
        lines_df = source.lines()
    elif options.multiline:
        is_split = f"_metadata.file_size > {source.split_bytes} AND NOT _metadata.file_name RLIKE '{_UNSPLITTABLE_FILE_PATTERN}'"
        if (lines_df := source.lines(is_split)).isEmpty():
            return None
    else:
        return None
    summaries_df = (
        _summarize_splits(lines_df, options)
        .repartition("file")
        .sortWithinPartitions("file", "start")
    )
    resolve_boundaries = partial(csv_records.chain, options, source.order)
    with refusing_malformed_csv():
        return materialize(
            summaries_df.mapInArrow(
                resolve_boundaries, from_arrow_schema(csv_records.SPLIT_BOUNDARY_SCHEMA)
            )
        )


def _entries(boundaries_df: DataFrame | None, headers: list[bytes]) -> SplitEntries:
    table = np.zeros((0, len(SplitEntries.COLUMNS)), np.int64)
    if boundaries_df is not None:
        later_splits = (
            boundaries_df.where("start > 0")
            .select(*SplitEntries.COLUMNS)
            .toArrow()
            .sort_by("place")
        )
        table = np.stack([values.to_numpy() for values in later_splits.columns]).T
    return SplitEntries(
        table, {csv_records.digest(header): header for header in headers}
    )


def _read_first_records(source: _Source, options: CsvOptions) -> DataFrame:
    first_splits_df = _summarize_splits(
        source.lines("_metadata.file_block_start = 0"), options
    )
    return first_splits_df.selectExpr("file", "size", "outcomes[0].first AS header")


def _find_reference_header(
    source: _Source, options: CsvOptions
) -> list[tuple[str, bytes]]:
    """Find a (file, header) pair to validate other files against. Sampling the first lines almost always finds one."""
    sample = pa.RecordBatch.from_pylist(
        [
            row.asDict()
            for row in source.lines().take(_HEADER_SAMPLE_LINES)
            if not row.start
        ]
    )
    for (split,) in (
        batch.to_pylist() for batch in csv_records.scout(options, [sample])
    ):
        if header := split["outcomes"][0]["first"]:
            return [(split["file"], header)]
    return _collect_distinct_headers(_read_first_records(source, options))[:1]


def _collect_distinct_headers(headers_df: DataFrame) -> list[tuple[str, bytes]]:
    """Return a (first file, header) pair for each distinct header, sorted by file."""
    distinct_headers = (
        headers_df.where("header IS NOT NULL")
        .groupBy("header")
        .agg(F.min("file"))
        .take(MAX_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise InputError(
            f"The files have over {MAX_HEADERS} different headers; do they have headers at all?"
        )
    return sorted((file, bytes(header)) for header, file in distinct_headers)
