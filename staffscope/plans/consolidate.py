"""Jobs that consolidate all delivered files listed in a manifest table into one set of figures."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.layout import MEASURE_COLUMNS
from staffscope.operators import datasets, figures
from staffscope.operators.forecasting.series import DEFAULT_HORIZON, validate_horizon
from staffscope.operators.joins import join_lookup
from staffscope.plans import intake, integrate, model
from staffscope.plans.gate import FolderGate
from staffscope.plans.validate import ValidationResult
from staffscope.session import in_parallel
from staffscope.sources.outputs import OutputFolder
from staffscope.workspace import materialize, scratch

FIGURES = "consolidated_figures"
VALIDATION_REPORT = "reports/validation.txt"
RELEASE_WEEKS = "releases/weeks"
FIGURE_HISTORY = "releases/history"
CHANGE_LOG = "releases/changes"


def consolidate_manifest(
    entries: DataFrame, files: DataFrame, out: OutputFolder
) -> DataFrame:
    """Clean each dataset, reconcile overlaps, then overwrite and return `FIGURES`. Fails on an empty manifest."""
    datasets.require_non_empty_manifest(entries)
    with scratch(out.spark):
        unique_entries = materialize(figures.deduplicate_manifest_entries(entries))
        reported = _reports(
            unique_entries,
            files,
            unique_entries.selectExpr("entry_id", "entry_id AS listed_id", "datasets"),
        )
        return out.write(FIGURES, figures.consolidate_figures(reported))


def forecast_deliveries(
    entries: DataFrame,
    files: DataFrame,
    out: OutputFolder,
    horizon: int = DEFAULT_HORIZON,
) -> ValidationResult:
    """Run the end-to-end forecast pipeline on delivered files: clean, consolidate, integrate, model and validate.

    Writes the outputs of `clean_manifest_table`, `FIGURES`, the panel, the model reports and `VALIDATION_REPORT`.
    Outputs are kept even if validation fails. An empty manifest or a horizon below 1 fails before anything is written.
    """
    validate_horizon(horizon)
    datasets.require_non_empty_manifest(entries)
    out.write_note(VALIDATION_REPORT, "running")
    with scratch(out.spark):
        records = intake.clean_manifest_table(entries, files, out.root)
        catalogue = out.spark.read.parquet(out.path(intake.CATALOGUE))
        sources = catalogue.selectExpr(
            "entry_id", "entry_id AS listed_id", "file_id", "1L AS datasets"
        )
        consolidated = materialize(
            figures.consolidate_figures(
                figures.extract_reported_figures(records, sources)
            )
        )
        staged_panel = integrate.stage_joined_panel(
            out,
            *[
                figures.get_measure_table(consolidated, name)
                for name in MEASURE_COLUMNS
            ],
        )
        in_parallel(
            out.spark,
            lambda: model.run_models(
                staged_panel.tables[integrate.PANEL], out, horizon
            ),
            lambda: out.write(FIGURES, consolidated),
            staged_panel.publish,
        )
    result = FolderGate(out).verdict()
    out.write_note(
        VALIDATION_REPORT,
        "passed" if result.passed else "\n".join(["failed", *result.problems]),
    )
    return result


@dataclass(frozen=True)
class ReleaseArchive:
    """Archive of weekly releases, each consolidating the files that had landed by the end of that week.

    A figure is stored once per validity interval (SCD Type 2) rather than once per release.
    """

    out: OutputFolder

    def rebuild(self, entries: DataFrame, files: DataFrame) -> None:
        """Rebuild the archive from the delivered files. An empty manifest fails before anything is written.

        All weeks are computed together, so each file version is cleaned once, however long it was current.
        """
        datasets.require_non_empty_manifest(entries)
        with scratch(self.out.spark):
            history = figures.build_figure_history(
                _extract_versioned_figures(entries, files)
            )
            stored_history = self.out.write(
                FIGURE_HISTORY, history.sortWithinPartitions("valid_from")
            )
            weeks = files.select(
                figures.truncate_to_week(F.col("landed_at")).alias("week_start")
            ).distinct()
            in_parallel(
                self.out.spark,
                lambda: self.out.write(
                    CHANGE_LOG, figures.build_change_log(stored_history)
                ),
                lambda: self.out.write(RELEASE_WEEKS, weeks),
            )

    def weeks(self) -> DataFrame:
        """Return the `week_start` of every release. There is one release for each week in which a file landed."""
        return self.out.read(RELEASE_WEEKS)

    def release(self, day: date) -> DataFrame:
        """Return the figures released for the week containing `day`, falling back to the latest earlier release."""
        return figures.get_release_as_of(self.out.read(FIGURE_HISTORY), F.lit(day))

    def changes(self) -> DataFrame:
        """Return the change log of figures added, changed or removed in each release."""
        return self.out.read(CHANGE_LOG)


def _reports(
    entries: DataFrame, files: DataFrame, entry_metadata: DataFrame
) -> DataFrame:
    """Extract the reported figures from each entry's latest file and attach `entry_metadata`. Drops extra columns."""
    resolved = datasets.resolve_dataset_layouts(
        datasets.resolve_entries(entries, files)
    )
    layouts = materialize(resolved.drop("header", "snake_names"))
    records = datasets.clean_datasets(
        datasets.filter_accepted_records(
            datasets.parse_dataset_lines(layouts, files)
        ).drop("extras")
    )
    return figures.extract_reported_figures(
        records, layouts.select("entry_id", "file_id").join(entry_metadata, "entry_id")
    )


def _extract_versioned_figures(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Extract figures from every file version, treating each as a separate dataset with a new ID and unique path."""
    version_path = F.col("file_id").cast("string")
    entry_versions = join_lookup(
        figures.deduplicate_manifest_entries(entries),
        figures.build_file_versions(files),
        ["file_path"],
    )
    key_columns = {
        "listed_id": F.col("entry_id"),
        "entry_id": F.monotonically_increasing_id(),
        "file_path": version_path,
    }
    versions = materialize(entry_versions.withColumns(key_columns).drop("file_id"))
    entry_metadata = versions.select(
        "entry_id", "listed_id", "datasets", "valid_from", "valid_to"
    )
    return _reports(
        versions, files.withColumn("file_path", version_path), entry_metadata
    )
