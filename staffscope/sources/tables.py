"""Input table schemas and readers. Each table is stored in the data directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "authorities": "authority_code bigint, authority_name string",
    "demographics": "year int, region_type string, region_name string, gender string, total double",
    "practitioner_snapshot": (
        "lha string, hdsa string, ha string, fiscal_year string, population string, services string, "
        "payments string, gp_doctors string, spec_doctors string, supp_doctors string"
    ),
    "case_reports": (
        "case_id bigint, reported_date string, ha string, sex string, age_group string, "
        "received_at timestamp_ntz, note string"
    ),
    "workforce_returns": (
        "line_no bigint, health_authority string, profession_name string, year string, count string, remark string"
    ),
    "population_returns": "line_no bigint, year string, health_authority string, population_total string",
    "demand_returns": "line_no bigint, year string, health_authority string, demand_index string",
    "landed_files": "file_id bigint, file_path string, landed_at timestamp_ntz, body string",
    "manifest_entries": (
        "entry_id bigint, dataset_name string, source_kind string, file_path string, database_path string, "
        "sql_text string, column_map array<struct<header: string, target: string>>"
    ),
    "staffing_panel": (
        "line_no bigint, year int, region string, profession string, workforce_supply double, "
        "population double, demand_indicator double"
    ),
    "panel_revisions": (
        "revision_id bigint, issued_at timestamp_ntz, year int, region string, profession string, "
        "workforce_supply double, withdrawn boolean"
    ),
    "submitted_forecasts": (
        "line_no bigint, issue_year int, region string, profession string, year int, predicted_supply string, "
        "lower string, upper string, selected_model string, model_warning_count string, calibration_addon string, "
        "calibration_source string, interval_target string, uncertainty_width string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the schema declared for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names of the authorities to include in reports."""
    return read_table(spark, data_dir, "authorities").select("authority_name")
