"""Queries that clean and join the returns submitted by health authorities, and audit the results."""

from __future__ import annotations

from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS, STANDARD_RENAMES
from staffscope.operators import cleaning, integration, quality
from staffscope.operators.dashboard import pivot_supply_by_region
from staffscope.operators.headers import canonicalize_headers
from staffscope.operators.imputation import trace_imputation
from staffscope.operators.tables import preview, union_by_name
from staffscope.plans.clean import cleaned_table
from staffscope.plans.integrate import PANEL, stage_joined_panel, integrate_by_sql_file
from staffscope.session import in_parallel
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.sql import run_sql
from staffscope.sources.tables import read_table
from staffscope.workspace import scratch

DATASETS = ("workforce", "population", "demand")
DEFAULT_PIVOT_REGIONS = (
    "Aldermere",
    "Brennock Coast",
    "Corvane/Dunlow",
    "Elswyth",
    "O'Tarrin Uplands",
)

_WORKFORCE_COLUMNS = ("line_no", *KEY_COLUMNS, "workforce_supply")


def _returns(
    spark: SparkSession, data_dir: str, dataset: str, with_remarks: bool = False
) -> DataFrame:
    """Read a returns table with canonical column names. The long remarks are dropped by default to reduce shuffle size."""
    table = canonicalize_headers(
        read_table(spark, data_dir, f"{dataset}_returns"), STANDARD_RENAMES
    )
    return table if with_remarks else table.drop("remark")


def _clean_dataset(
    spark: SparkSession, data_dir: str, dataset: str, with_remarks: bool = False
) -> DataFrame:
    return cleaning.clean_table(
        _returns(spark, data_dir, dataset, with_remarks), "line_no"
    )


def _clean_all_datasets(
    spark: SparkSession, data_dir: str, with_remarks: bool = False
) -> dict[str, DataFrame]:
    jobs = [
        partial(_clean_dataset, spark, data_dir, name, with_remarks)
        for name in DATASETS
    ]
    return dict(zip(DATASETS, in_parallel(spark, *jobs)))


def _trace_workforce_imputation(
    spark: SparkSession, data_dir: str, approximate: bool
) -> DataFrame:
    deduplicated = cleaning.deduplicate_submissions(
        parse_workforce_cells(spark, data_dir), "line_no"
    )
    return trace_imputation(
        deduplicated, LABEL_COLUMNS, "workforce_supply", approximate
    )


def parse_workforce_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every workforce row, converting invalid values to null."""
    return cleaning.parse_cells(_returns(spark, data_dir, "workforce")).select(
        *_WORKFORCE_COLUMNS
    )


def clean_workforce(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the workforce returns, keeping the first submission per key, imputing nulls and title-casing labels."""
    out = OutputFolder.at(spark, output)
    with scratch(spark):
        cleaned = cleaning.clean_table(
            _returns(spark, data_dir, "workforce", with_remarks=True), "line_no"
        )
        return out.write(
            cleaned_table("workforce"), cleaned.select(*_WORKFORCE_COLUMNS, "remark")
        )


def clean_covariates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cleaned population and demand returns, and return their union in long format."""
    out = OutputFolder.at(spark, output)

    def publish_dataset(dataset: str, value_column: str) -> DataFrame:
        published = out.write(
            cleaned_table(dataset), _clean_dataset(spark, data_dir, dataset)
        )
        return published.selectExpr(
            f"'{dataset}' AS dataset",
            "line_no",
            "year",
            "region",
            f"{value_column} AS value",
        )

    jobs = [
        partial(publish_dataset, "population", "population"),
        partial(publish_dataset, "demand", "demand_indicator"),
    ]
    with scratch(spark):
        return union_by_name(in_parallel(spark, *jobs))


def clean_workforce_fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the workforce returns, matching labels case-insensitively so that no key is counted twice."""
    cleaned = cleaning.clean_table(
        _returns(spark, data_dir, "workforce"), "line_no", fold_case=True
    )
    return cleaned.select(*_WORKFORCE_COLUMNS)


def preview_clean_workforce(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Return the first rows of the cleaned workforce table. Imputation medians are computed over the full table."""
    return preview(
        _clean_dataset(spark, data_dir, "workforce").select(*_WORKFORCE_COLUMNS),
        ["line_no"],
        rows,
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source nulls, parse failures and nulls remaining after cleaning, per dataset and column."""
    return union_by_name(
        quality.profile_missing_values(_returns(spark, data_dir, name), cleaned, name)
        for name, cleaned in _clean_all_datasets(spark, data_dir).items()
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workforce rows dropped by deduplication. Those with conflicting values may be lost corrections."""
    duplicates = cleaning.find_duplicate_submissions(
        parse_workforce_cells(spark, data_dir), "line_no", "workforce_supply"
    )
    return duplicates.toDF(
        "line_no", "kept_line_no", "dropped_supply", "kept_supply", "conflicting"
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputed workforce value with its imputation method and the number of values used for the median."""
    imputed = _trace_workforce_imputation(spark, data_dir, approximate=False).filter(
        "fill_method != 'observed'"
    )
    return imputed.selectExpr(
        "line_no", "fill_method", "workforce_supply AS filled_value", "donor_count"
    )


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the workforce returns, approximating the global median with a single-pass quantile sketch."""
    imputed = _trace_workforce_imputation(spark, data_dir, approximate=True)
    return cleaning.title_case_labels(imputed).select(
        *_WORKFORCE_COLUMNS, "fill_method"
    )


def integrate_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the analytical panel: cleaned workforce rows joined to their region's population and demand."""
    out = OutputFolder.at(spark, output)
    with scratch(spark):
        stage_joined_panel(out, **_clean_all_datasets(spark, data_dir)).publish()
    return out.read(PANEL)


def panel_from_user_sql(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql_path: str | None = None,
) -> DataFrame:
    """Run a SQL file against `workforce_clean`, `population_clean` and `demand_clean`, and publish the result as the panel.

    Defaults to the bundled `one_row_per_key.sql`, which deduplicates by taking the maximum value per key.
    """
    out = OutputFolder.at(spark, output)
    with scratch(spark), resources.as_file(
        resources.files(__package__) / "one_row_per_key.sql"
    ) as default_sql_path:
        cleaned_tables = _clean_all_datasets(
            spark, data_dir, with_remarks=sql_path is not None
        )
        integrate_by_sql_file(
            cleaned_tables, sql_path or f"file:{default_sql_path}", out
        )
    return out.read(PANEL)


def join_coverage(
    spark: SparkSession, data_dir: str, sql: str = integration.COVERAGE_CHECK_SQL
) -> DataFrame:
    """Run a SQL check against `panel`, `workforce_clean`, `population_clean` and `demand_clean`.

    The default query counts, per year, all records and those missing population or demand after the join.
    """
    cleaned_tables = _clean_all_datasets(spark, data_dir)
    views = {f"{name}_clean": table for name, table in cleaned_tables.items()}
    return run_sql(
        spark, sql, {**views, "panel": integration.integrate_panel(**cleaned_tables)}
    )


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's duplicate keys, with per-input row counts that show which input causes the join fan-out."""
    cleaned_tables = _clean_all_datasets(spark, data_dir)
    return integration.find_fanout_keys(cleaned_tables.pop("workforce"), cleaned_tables)


def supply_pivot(
    spark: SparkSession, data_dir: str, regions: tuple[str, ...] = DEFAULT_PIVOT_REGIONS
) -> DataFrame:
    """Pivot cleaned supply to one row per year and one column per selected region, summing the rest into one column."""
    return pivot_supply_by_region(_clean_dataset(spark, data_dir, "workforce"), regions)
