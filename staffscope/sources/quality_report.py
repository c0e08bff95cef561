"""Data quality report I/O. A report is a JSON Lines directory with one {"quality_summary": [record]} per dataset."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staffscope.sources import files

_DOCUMENT_SCHEMA = """
    quality_summary array<struct<
        entry_id: bigint,
        dataset: string,
        rows_before: bigint,
        rows_after: bigint,
        dropped_rows: bigint,
        columns_after: array<string>,
        missing_values_before: map<string, bigint>,
        missing_values_after: map<string, bigint>
    >>
"""


def create_quality_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a small list of per-dataset quality records, numbering `entry_id` from 1."""
    document = {
        "quality_summary": [
            {"entry_id": entry_id, **record}
            for entry_id, record in enumerate(records, start=1)
        ]
    }
    summary_array = F.from_json(F.lit(json.dumps(document)), _DOCUMENT_SCHEMA)[
        "quality_summary"
    ]
    return spark.range(1, numPartitions=1).select(F.inline(summary_array))


def write_quality_json(records: DataFrame, path: str) -> None:
    """Overwrite the report, using the same layout at any size. Empty input produces one line with an empty list."""
    observation = Observation()
    lines_df = records.selectExpr("array(struct(*)) AS quality_summary").observe(
        observation, F.count("*").alias("lines")
    )
    files.create_overwrite_writer(lines_df, path).json(path)
    if not observation.get["lines"]:
        files.create_overwrite_writer(
            records.sparkSession.sql("SELECT array() AS quality_summary"), path
        ).json(path)


def read_quality_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as one row per dataset. A missing or empty list yields no rows; malformed JSON is an error.

    `path` may be a report directory, its part files, or a file with a single JSON document listing all datasets.
    """
    is_json_lines = path.rsplit("/", 1)[-1].startswith("part-") or files.has_match(
        spark, f"{path}/part-*"
    )
    documents_df = spark.read.schema(_DOCUMENT_SCHEMA).json(
        path, multiLine=not is_json_lines, mode="FAILFAST"
    )
    return documents_df.select(F.inline("quality_summary"))
