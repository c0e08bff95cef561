"""Parse delivered CSV files, stored as one row per file with the text in `body`. Schemas may differ between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.csv_lines import (
    extract_header_line,
    split_fields,
    split_lines,
)
from staffscope.functions.names import quote_identifiers
from staffscope.functions.numbers import CELL_TYPES, cell_type_rank
from staffscope.functions.text import null_if_missing
from staffscope.operators.tables import evaluate_once

LINES_PER_CHUNK = 5000


def count_chunks(body: Column) -> Column:
    """Return the number of chunks that `split_into_chunks` produces for a file with a valid header."""
    newline_count = F.octet_length(body) - F.octet_length(F.replace(body, F.lit("\n")))
    return F.floor(newline_count / LINES_PER_CHUNK).cast("int") + 1


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file with a valid header into chunks of lines, each with the `header` and a zero-based `chunk_no`.

    The header is extracted before the file is split, so attaching it needs no join or window. Chunks are
    repartitioned by `file_id` and `chunk_no`, so large files are parsed in parallel and a later join on those two
    columns doesn't shuffle the text again.
    """
    passthrough_cols = quote_identifiers(
        name for name in files.columns if name != "body"
    )
    body = F.col("body")
    with_lines = files.select(
        *passthrough_cols,
        split_lines(body).alias("_lines"),
        extract_header_line(body).alias("_header_line"),
    )
    with_header = with_lines.withColumns(
        {
            "header": split_fields(F.col("_header_line")),
            "_header_no": F.expr("array_position(_lines, _header_line)"),
        }
    )
    indices = f"IF(header IS NULL, NULL, sequence(0, int((size(_lines) - 1) div {LINES_PER_CHUNK})))"
    slices = f"transform({indices}, n -> struct(n, slice(_lines, n * {LINES_PER_CHUNK} + 1, {LINES_PER_CHUNK})))"
    chunks = with_header.selectExpr(
        *passthrough_cols,
        "header",
        "_header_no",
        f"inline({slices}) AS (chunk_no, _chunk)",
    )
    return chunks.repartition("file_id", "chunk_no")


def _explode_non_empty_lines(chunks: DataFrame) -> DataFrame:
    """Explode the output of `split_into_chunks` into one row per non-empty line, with its parsed `fields`."""
    line_no = f"bigint(chunk_no) * {LINES_PER_CHUNK} + _place + 1"
    lines = chunks.selectExpr("*", "posexplode(_chunk) AS (_place, _line)").filter(
        "_line != ''"
    )
    numbered_lines = lines.selectExpr(
        "* EXCEPT (_header_no, chunk_no, _chunk, _place, _line)",
        f"{line_no} AS line_no",
        f"{line_no} <=> _header_no AS is_header",
        "_line AS raw_text",
    )
    return evaluate_once(numbered_lines, {"fields": split_fields(F.col("raw_text"))})


def _with_cells(lines: DataFrame) -> DataFrame:
    validated = lines.selectExpr(
        "*", "fields IS NOT NULL AND size(fields) <= size(header) AS accepted"
    )
    cells = F.zip_with("header", "fields", lambda _, field: null_if_missing(field))
    return validated.withColumn("cells", F.when(F.col("accepted"), cells)).drop(
        "fields"
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per data line, with `line_no`, `raw_text`, `accepted`, `cells` and the file's other columns.

    A line is rejected if its quoting is malformed or it has more fields than the header. An accepted line has one
    cell per header field: short lines are padded, and missing-value tokens become null.
    """
    return parse_chunks(split_into_chunks(files))


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Run the parsing step of `parse_deliveries`, for callers that join the `split_into_chunks` output first."""
    return _with_cells(_explode_non_empty_lines(chunks).filter("NOT is_header")).drop(
        "header", "is_header"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_deliveries` rejected, with their raw text and the `reason`."""
    reason = F.when(
        split_fields(F.col("raw_text")).isNull(), "broken_quoting"
    ).otherwise("too_many_fields")
    return (
        lines.filter("NOT accepted")
        .withColumn("reason", reason)
        .drop("accepted", "cells")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count missing values and infer the narrowest type that fits the rest, per `file_id` and header field.

    The header row is kept so that a file with no records still lists its columns. It doesn't affect counts or types.
    """
    lines = _with_cells(
        _explode_non_empty_lines(split_into_chunks(files.select("file_id", "body")))
    )
    cells = lines.selectExpr(
        "file_id", "header", "is_header", "posexplode_outer(cells) AS (place, cell)"
    )
    is_record = ~F.col("is_header")
    column_stats = (
        cells.filter("place IS NOT NULL")
        .groupBy(
            "file_id",
            F.expr("place + 1 AS field_no"),
            F.expr("header[place] AS header"),
        )
        .agg(
            F.count_if(is_record & F.col("cell").isNull()).alias("missing_count"),
            F.max(cell_type_rank(F.when(is_record, F.col("cell")))).alias("widest"),
        )
    )
    return column_stats.withColumn(
        "inferred_type", F.lit(list(CELL_TYPES))[F.col("widest")]
    ).drop("widest")
