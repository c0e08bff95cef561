"""Dashboard queries over the staffing panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.layout import KEY_COLUMNS
from staffscope.operators import dashboard, submissions
from staffscope.operators.dashboard import Selection
from staffscope.operators.forecasting.selection import auto_forecast
from staffscope.operators.tables import drop_null_rows, union_by_name
from staffscope.plans.dashboard import Dashboard
from staffscope.plans.export import export_selection
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import read_table, table_path
from staffscope.workspace import scratch

DEFAULT_SELECTION = Selection()
CORE_PROFESSIONS = Selection(
    professions=("Physiotherapists", "Pharmacists", "Dietitians"), years=(2010, 2024)
)


def _read_filtered_panel(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    return dashboard.filter_panel(
        read_table(spark, data_dir, "staffing_panel"), selection
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region, profession and year-range filter options, numbered in display order."""
    return dashboard.get_filter_options(_read_filtered_panel(spark, data_dir))


def dashboard_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = CORE_PROFESSIONS
) -> DataFrame:
    """Compute the KPIs for the default view (all filter options selected) and for the user's selection."""
    panel = _read_filtered_panel(spark, data_dir)
    views = {
        "default": drop_null_rows(panel, KEY_COLUMNS),
        "selection": dashboard.filter_panel(panel, selection),
    }
    return union_by_name(
        dashboard.compute_panel_kpis(df).selectExpr(f"'{name}' AS view_name", "*")
        for name, df in views.items()
    )


def supply_trend_by_region(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the selection's total supply by year and region, for the trend chart."""
    return dashboard.compute_trend_totals(
        _read_filtered_panel(spark, data_dir, selection)
    )


def supply_vs_demand(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly supply and demand, summing the demand indicator over all selected rows."""
    return dashboard.supply_vs_demand(_read_filtered_panel(spark, data_dir, selection))


def supply_vs_regional_demand(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return yearly supply and demand, counting demand once per region to avoid double counting across professions."""
    return dashboard.supply_vs_demand(
        dashboard.aggregate_by_region_year(
            _read_filtered_panel(spark, data_dir, selection)
        )
    )


def supply_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly supply and population (a proxy for demand) in long format, for a two-line chart."""
    return dashboard.supply_vs_population(_read_filtered_panel(spark, data_dir))


def supply_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply per 100,000 residents and demand per worker, by region and year."""
    return dashboard.supply_per_capita(_read_filtered_panel(spark, data_dir))


def history_with_forecast(
    spark: SparkSession, data_dir: str, series: tuple[str, str] | None = None
) -> DataFrame:
    """Return the history and latest submitted forecast interval for each series, or for one (region, profession)."""
    forecasts = dashboard.filter_series(
        read_table(spark, data_dir, "submitted_forecasts"), series
    )
    return dashboard.combine_history_and_forecast(
        _read_filtered_panel(spark, data_dir),
        submissions.get_latest_issue(forecasts),
        series,
    )


def history_with_auto_forecast(
    spark: SparkSession, data_dir: str, series: tuple[str, str] | None = None
) -> DataFrame:
    """Return the history and automatic forecast interval for each series, or for one (region, profession)."""
    panel = dashboard.filter_series(_read_filtered_panel(spark, data_dir), series)
    return dashboard.combine_history_and_forecast(panel, auto_forecast(panel))


def export_filtered_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: Selection = CORE_PROFESSIONS,
) -> DataFrame:
    """Export the selected rows to CSV and return them as written to the file."""
    return export_selection(
        _read_filtered_panel(spark, data_dir), selection, OutputFolder.at(spark, output)
    )


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: Selection = CORE_PROFESSIONS,
    region: str | None = None,
    profession: str | None = "Physiotherapists",
) -> DataFrame:
    """Build a full page: the selection's charts, the available series, and one series' history and submitted forecast.

    Also publishes the selection's KPIs and export. If `region` is not given, it defaults to the first region
    that has the profession.
    """
    panel_path = table_path(data_dir, "staffing_panel")
    forecast_path = table_path(data_dir, "submitted_forecasts")
    out = OutputFolder.at(spark, output)
    with scratch(spark):
        return (
            Dashboard.open(spark, panel_path, forecast_path)
            .publish(out, selection, region, profession)
            .sections
        )
