"""Cleaning job for a large number of small delivered files listed in a manifest table.

Writing a folder per dataset would create millions of small files. Instead, all cleaned records go into one Parquet
table clustered by entry, with a catalogue that maps each dataset name to its entry and columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.layout import PANEL_COLUMNS
from staffscope.operators import datasets
from staffscope.operators.deliveries import get_rejected_lines
from staffscope.plans.clean import QUALITY_REPORT
from staffscope.session import in_parallel
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.quality_report import write_quality_json
from staffscope.workspace import materialize, materialize_with_metrics, scratch

log = logging.getLogger(__name__)

CATALOGUE = "catalogue"
RECORDS = "cleaned_records"
SKIPPED_ENTRIES = "quarantine/skipped_entries"
REJECTED_LINES = "quarantine/rejected_lines"


def clean_manifest_table(
    entries: DataFrame, files: DataFrame, folder: str, report_path: str | None = None
) -> DataFrame:
    """Clean every CSV dataset in a manifest table, overwrite the folder's outputs, and return the cleaned records.

    Invalid entries and lines are quarantined with a reason and don't fail the job. Fails on an empty manifest.
    """
    datasets.require_non_empty_manifest(entries)
    with scratch(entries.sparkSession):
        return _clean_entries(
            entries,
            files,
            OutputFolder(entries.sparkSession, folder, "parquet"),
            report_path,
        )


def _clean_entries(
    entries: DataFrame, files: DataFrame, out: OutputFolder, report_path: str | None
) -> DataFrame:
    layouts, metrics = materialize_with_metrics(
        datasets.resolve_dataset_layouts(datasets.resolve_entries(entries, files)).drop(
            "header", "snake_names"
        ),
        entries=F.count("*"),
        skipped=F.count("skip_reason"),
    )
    lines = materialize(datasets.parse_dataset_lines(layouts, files))
    records = datasets.filter_accepted_records(lines)
    rejected = get_rejected_lines(lines).select(
        "entry_id", "file_id", "line_no", "raw_text", "reason"
    )

    def clean_and_report() -> DataFrame:
        cleaned = out.write(
            RECORDS,
            datasets.clean_datasets(records).sortWithinPartitions(
                "entry_id", "line_no"
            ),
        )
        quality = datasets.profile_datasets(layouts, records, cleaned)
        write_quality_json(quality, report_path or out.path(QUALITY_REPORT))
        return cleaned

    valid = layouts.filter("skip_reason IS NULL")
    skipped = layouts.filter("skip_reason IS NOT NULL")
    cleaned, *_ = in_parallel(
        out.spark,
        clean_and_report,
        lambda: out.write(
            CATALOGUE,
            valid.selectExpr(
                "entry_id", "dataset", "file_id", "final_names AS columns"
            ),
        ),
        lambda: out.write(
            SKIPPED_ENTRIES,
            skipped.selectExpr("entry_id", "dataset", "skip_reason AS reason"),
        ),
        lambda: out.write(REJECTED_LINES, rejected),
    )
    log.info(
        "Cleaned %d of %d datasets into %s",
        metrics["entries"] - metrics["skipped"],
        metrics["entries"],
        out.root,
    )
    return cleaned


def read_cleaned_dataset(
    spark: SparkSession, folder: str, name: str, entry_id: int | None = None
) -> DataFrame:
    """Read one cleaned dataset with its columns in file order. `entry_id` disambiguates datasets that share a name."""
    out = OutputFolder(spark, folder, "parquet")
    candidates = out.read(CATALOGUE).filter(F.col("dataset") == name)
    matches = (
        candidates
        if entry_id is None
        else candidates.filter(F.col("entry_id") == entry_id)
    ).take(2)
    if len(matches) != 1:
        raise InputError(
            f"{'Several' if matches else 'No'} cleaned datasets are named {name!r}"
        )
    columns = [
        (F.col(column) if column in PANEL_COLUMNS else F.col("extras")[column]).alias(
            column
        )
        for column in matches[0]["columns"]
    ]
    return (
        out.read(RECORDS)
        .filter(F.col("entry_id") == matches[0]["entry_id"])
        .select(*columns)
    )
