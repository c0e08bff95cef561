"""Cleaning job for a few datasets of any size. Writes one table per dataset and a combined quality report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from staffscope.layout import STANDARD_RENAMES
from staffscope.operators.quality import clean_and_profile
from staffscope.plans import prepare
from staffscope.plans.draft import StagedOutput
from staffscope.session import in_parallel
from staffscope.sources.csv_scan import refusing_malformed_csv
from staffscope.sources.manifest import DatasetSpec, read_manifest
from staffscope.sources.outputs import OutputFolder, write_order_key
from staffscope.sources.quality_report import create_quality_df, write_quality_json
from staffscope.workspace import materialize, scratch

log = logging.getLogger(__name__)

QUALITY_REPORT = "reports/data_quality"

_ROW_ORDER_COLUMN = "delivered_row_order"


@dataclass(frozen=True)
class _Dataset:
    name: str
    rows: DataFrame
    column_map: Mapping[str, str]
    may_have_gaps: bool = True

    def clean(
        self, write: Callable[[DataFrame], DataFrame] = materialize
    ) -> tuple[DataFrame, dict]:
        return clean_and_profile(
            self.rows,
            _ROW_ORDER_COLUMN,
            self.name,
            self.column_map,
            self.may_have_gaps,
            write,
        )


def cleaned_table(name: str) -> str:
    """Return the name of a dataset's cleaned table in the output folder."""
    return f"cleaned/{name}_clean"


def clean_manifest_file(
    manifest_path: str, out: OutputFolder, report_path: str | None = None
) -> None:
    """Clean every dataset in a JSON manifest. An invalid entry or file fails the job before anything is written.

    Each input is validated, parsed and profiled for the quality report in a single pass.
    """

    def load_dataset(spec: DatasetSpec) -> _Dataset:
        return _Dataset(
            spec.name, spec.scan(out.spark, _ROW_ORDER_COLUMN), spec.column_map
        )

    with scratch(out.spark), refusing_malformed_csv():
        specs = read_manifest(out.spark, manifest_path)
        _stage_cleaned_datasets(
            in_parallel(out.spark, *[partial(load_dataset, spec) for spec in specs]),
            out,
            report_path,
        ).publish()


def clean_prepared(out: OutputFolder, report_path: str | None = None) -> None:
    """Clean the three tables that the preparation job wrote to the same folder."""
    with scratch(out.spark):
        draft_cleaned(out, report_path=report_path).publish()


def draft_cleaned(
    out: OutputFolder,
    prepared: StagedOutput | None = None,
    report_path: str | None = None,
    hand_over: bool = True,
) -> StagedOutput:
    """Stage cleaned versions of the `prepared` tables, or of the published ones if none are given.

    The inputs are aggregated sums, so they have no missing values to impute. Set `hand_over` to False when there is
    no downstream stage: the staged output then holds no tables, and each dataset is cleaned as it is published.
    """

    def load_with_row_order(table_name: str) -> DataFrame:
        if prepared:
            return prepared.tables[table_name].withColumnRenamed(
                "spelling", _ROW_ORDER_COLUMN
            )
        return out.read(table_name).withColumn(_ROW_ORDER_COLUMN, write_order_key())

    tables = {
        "workforce": prepare.WORKFORCE,
        "population": prepare.POPULATION,
        "demand": prepare.DEMAND,
    }
    datasets = [
        _Dataset(
            name,
            load_with_row_order(tables[name]),
            STANDARD_RENAMES,
            may_have_gaps=False,
        )
        for name in tables
    ]
    if hand_over:
        return _stage_cleaned_datasets(datasets, out, report_path)
    return StagedOutput(partial(_clean_and_publish, datasets, out, report_path))


def _clean_and_publish(
    datasets: Sequence[_Dataset], out: OutputFolder, report_path: str | None
) -> None:
    """Clean and publish datasets that need no imputation in a single pass, without an intermediate table."""
    tasks = [
        partial(dataset.clean, partial(out.write, cleaned_table(dataset.name)))
        for dataset in datasets
    ]
    _, quality_records = zip(*in_parallel(out.spark, *tasks))
    write_quality_json(
        create_quality_df(out.spark, quality_records),
        report_path or out.path(QUALITY_REPORT),
    )
    log.info(
        "Cleaned %s into %s", ", ".join(dataset.name for dataset in datasets), out.root
    )


def _stage_cleaned_datasets(
    datasets: Sequence[_Dataset], out: OutputFolder, report_path: str | None
) -> StagedOutput:
    tables, quality_records = zip(
        *in_parallel(out.spark, *[dataset.clean for dataset in datasets])
    )
    cleaned = {
        cleaned_table(dataset.name): table for dataset, table in zip(datasets, tables)
    }
    write_tasks = [partial(out.write, name, table) for name, table in cleaned.items()]
    write_report = partial(
        write_quality_json,
        create_quality_df(out.spark, quality_records),
        report_path or out.path(QUALITY_REPORT),
    )

    def publish() -> None:
        in_parallel(out.spark, write_report, *write_tasks)
        log.info(
            "Cleaned %s into %s",
            ", ".join(dataset.name for dataset in datasets),
            out.root,
        )

    return StagedOutput(publish, cleaned)
