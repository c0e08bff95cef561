"""Queries over landed CSV files and the manifest table that lists them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.layout import PANEL_COLUMNS
from staffscope.operators import datasets, deliveries
from staffscope.plans.clean import QUALITY_REPORT
from staffscope.plans.consolidate import (
    ReleaseArchive,
    consolidate_manifest,
    forecast_deliveries,
)
from staffscope.plans.intake import REJECTED_LINES, clean_manifest_table
from staffscope.plans.model import FORECAST
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.quality_report import read_quality_json
from staffscope.sources.tables import read_table
from staffscope.workspace import materialize


def _read_manifest_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "manifest_entries"), read_table(
        spark, data_dir, "landed_files"
    )


def _load_dataset_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.resolve_dataset_layouts(
        datasets.resolve_entries(*_read_manifest_and_files(spark, data_dir))
    )


def read_landed_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each landed file's records into cells. Malformed lines are also quarantined with their raw text."""
    parsed = deliveries.parse_deliveries(
        read_table(spark, data_dir, "landed_files").select("file_id", "body")
    )
    lines = materialize(
        parsed.withColumn("raw_text", F.expr("IF(accepted, NULL, raw_text)"))
    )
    OutputFolder.at(spark, output, "parquet").write(
        REJECTED_LINES, deliveries.get_rejected_lines(lines)
    )
    return lines.select("file_id", "line_no", "accepted", "cells")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each landed file, to detect numeric columns that arrive as strings."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "landed_files"))


def check_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest entry's source and latest file, or the reason it cannot be loaded.

    Raises an error if the manifest is empty.
    """
    entries, files = _read_manifest_and_files(spark, data_dir)
    datasets.require_non_empty_manifest(entries)
    return datasets.resolve_entries(entries, files).select(
        "entry_id", "dataset", "status", "file_id"
    )


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header to its final column name, and flag name collisions within a dataset."""
    return datasets.explode_header_fields(_load_dataset_layouts(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required model input and panel columns that each dataset is missing."""
    return datasets.check_required_columns(_load_dataset_layouts(spark, data_dir))


def clean_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and write every CSV dataset in the manifest, and return all records in the canonical schema."""
    cleaned = clean_manifest_table(
        *_read_manifest_and_files(spark, data_dir), OutputFolder.at(spark, output).root
    )
    return cleaned.select("entry_id", "line_no", *PANEL_COLUMNS)


def manifest_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the manifest's datasets and return their JSON quality report, with missing value counts in column order."""
    output_folder = OutputFolder.at(spark, output)
    clean_manifest_table(
        *_read_manifest_and_files(spark, data_dir),
        output_folder.root,
        output_folder.path(QUALITY_REPORT),
    )
    missing_count_exprs = [
        f"transform(columns_after, name -> missing_values_{stage}[name]) AS missing_{stage}"
        for stage in ("before", "after")
    ]
    report = read_quality_json(spark, output_folder.path(QUALITY_REPORT))
    return report.selectExpr(
        "* EXCEPT (missing_values_before, missing_values_after)", *missing_count_exprs
    )


def consolidate_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate measures across datasets and write one value per key, with its source entry and line number."""
    return consolidate_manifest(
        *_read_manifest_and_files(spark, data_dir),
        OutputFolder.at(spark, output, "parquet"),
    )


def forecast_from_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, consolidate, integrate and model the landed files, and return the forecast even if validation fails."""
    output_folder = OutputFolder.at(spark, output)
    forecast_deliveries(*_read_manifest_and_files(spark, data_dir), output_folder)
    return output_folder.read(FORECAST)


def backfill_weekly_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the weekly release archive from all deliveries, and return each release's inserts, updates and deletes."""
    archive = ReleaseArchive(OutputFolder.at(spark, output, "parquet"))
    archive.rebuild(*_read_manifest_and_files(spark, data_dir))
    return archive.changes()
