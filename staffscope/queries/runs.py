"""End-to-end jobs that run on a data directory and return their published output or a summary of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators.tables import union_by_name
from staffscope.plans import integrate, model, prepare
from staffscope.plans.clean import cleaned_table
from staffscope.plans.refresh import RefreshStopped, refresh
from staffscope.plans.revise import ForecastStore, SupplyStore
from staffscope.session import in_parallel
from staffscope.sources.outputs import OutputFolder, read_any
from staffscope.sources.tables import read_table, table_path


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all outputs from the raw sources and return the validated workforce forecast."""
    out = OutputFolder.at(spark, output)
    refresh(prepare.RawSources.in_folder(spark, data_dir), out)
    return out.read(model.FORECAST)


def refresh_without_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the analytical panel from the raw sources, skipping the model stage."""
    out = OutputFolder.at(spark, output)
    refresh(prepare.RawSources.in_folder(spark, data_dir), out, skip_model=True)
    return out.read(integrate.PANEL)


def refresh_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a refresh after the clean stage, restart it, and return each output's row count."""
    out = OutputFolder.at(spark, output)
    sources = prepare.RawSources.in_folder(spark, data_dir)
    try:
        refresh(sources, out, stop_after="clean")
    except RefreshStopped:
        refresh(sources, out)
    prepared_tables = {
        "population": prepare.POPULATION,
        "workforce": prepare.WORKFORCE,
        "demand": prepare.DEMAND,
    }
    tables = {
        **prepared_tables,
        **{f"{name}_clean": cleaned_table(name) for name in prepared_tables},
        "panel": integrate.PANEL,
        "regression_predictions": model.PREDICTIONS,
        "forecast": model.FORECAST,
    }
    return _summarize_outputs(out, tables).select("output_name", "row_count")


def model_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the staffing panel's regression, forecast, diagnostics and chart data, and summarize the outputs."""
    out = OutputFolder.at(spark, output)
    model.run_models(read_any(spark, table_path(data_dir, "staffing_panel")), out)
    tables = {
        "regression_coefficients": model.COEFFICIENTS,
        "regression_predictions": model.PREDICTIONS,
        "auto_forecast": model.FORECAST,
        "model_diagnostics": model.DIAGNOSTICS,
        "supply_vs_population": model.SUPPLY_VS_POPULATION,
        "supply_trend": model.SUPPLY_TREND,
    }
    return _summarize_outputs(out, tables)


def merge_panel_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the panel's supply into the store, merge the weekly revisions, and return the current snapshot."""
    supply_store = SupplyStore(spark, OutputFolder.at(spark, output).root)
    supply_store.load(read_table(spark, data_dir, "staffing_panel"))
    supply_store.apply(read_table(spark, data_dir, "panel_revisions"))
    return supply_store.current()


def incremental_reforecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the forecast, merge the revisions, and refit only the affected series."""
    output_dir = OutputFolder.at(spark, output).root
    forecast_store = ForecastStore(spark, output_dir)
    _, merged_df = in_parallel(
        spark,
        lambda: forecast_store.publish(read_table(spark, data_dir, "staffing_panel")),
        lambda: merge_panel_revisions(spark, data_dir, output_dir),
    )
    forecast_store.update(merged_df, read_table(spark, data_dir, "panel_revisions"))
    return forecast_store.current()


def _summarize_outputs(out: OutputFolder, tables: dict[str, str]) -> DataFrame:
    """Return one row per output table with its row count and, if it has a year column, its year range."""

    def summarize_table(output_name: str, df: DataFrame) -> DataFrame:
        year_expr = "year" if "year" in df.columns else "int(NULL)"
        return df.selectExpr(
            f"'{output_name}' AS output_name",
            "count(*) AS row_count",
            f"min({year_expr}) AS first_year",
            f"max({year_expr}) AS last_year",
        )

    return union_by_name(
        summarize_table(output_name, out.read(table))
        for output_name, table in tables.items()
    )
