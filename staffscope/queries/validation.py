"""Queries that validate the staffing panel and the submitted forecasts before a release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.errors import InputError
from staffscope.operators import validation
from staffscope.plans.validate import validate_release
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import read_table, table_path

QUARANTINE_TABLE = "quarantine/forecast_lines"


def validate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count per row-level rule. Raises `InputError` if a table or required column is missing."""
    result = validate_release(
        spark,
        table_path(data_dir, "staffing_panel"),
        table_path(data_dir, "submitted_forecasts"),
    )
    if result.rules is None:
        raise InputError("; ".join(result.problems))
    return result.rules


def check_forecast_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine forecast rows that violate a publication rule, and return one row per violation."""
    flagged_df = validation.flag_rule_violations(
        read_table(spark, data_dir, "submitted_forecasts")
    )
    quarantined_df = OutputFolder.at(spark, output, "parquet").write(
        QUARANTINE_TABLE, flagged_df.filter("size(broken_rules) > 0")
    )
    return quarantined_df.selectExpr("line_no", "explode(broken_rules) AS rule")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the panel and forecast sizes for the run log."""
    panel_df = read_table(spark, data_dir, "staffing_panel").drop("line_no")
    return validation.build_run_summary(
        panel_df, read_table(spark, data_dir, "submitted_forecasts")
    )
