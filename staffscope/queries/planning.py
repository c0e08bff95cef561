"""Planning queries: staffing gaps, demand forecasts and the accuracy of past forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators import demand, planning, submissions
from staffscope.operators.preparation import prepare_service_area_population
from staffscope.sources.tables import read_allow_list, read_table


def supply_gap_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast supply with the staff needed to maintain current per capita staffing as population changes."""
    population = prepare_service_area_population(
        read_table(spark, data_dir, "demographics")
    )
    return planning.forecast_supply_gaps(
        read_table(spark, data_dir, "staffing_panel"), population
    )


def largest_shortfalls(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` regions by projected staffing shortfall for each profession and year."""
    return planning.rank_largest_shortfalls(
        supply_gap_projection(spark, data_dir), count
    )


def monthly_demand_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Forecast monthly case report counts for each health authority."""
    reports = read_table(spark, data_dir, "case_reports")
    return demand.forecast_monthly_demand(
        reports, read_allow_list(spark, data_dir), horizon
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases per year and overall, so that duplicate deliveries do not inflate demand."""
    return demand.estimate_distinct_cases(
        read_table(spark, data_dir, "case_reports"), read_allow_list(spark, data_dir)
    )


def submitted_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submitted forecasts against actuals, by profession and lead time in years."""
    submitted_forecasts = read_table(spark, data_dir, "submitted_forecasts")
    return submissions.compute_forecast_accuracy(
        submitted_forecasts, read_table(spark, data_dir, "staffing_panel")
    )


def forecast_issue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in the forecast between consecutive issues for each series and target year."""
    return submissions.compute_issue_drift(
        read_table(spark, data_dir, "submitted_forecasts")
    )
