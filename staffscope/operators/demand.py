"""Demand metrics at a finer grain than the yearly index: monthly counts, forecasts and distinct case estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.dates import event_date, event_year, month_number, month_start
from staffscope.operators.forecasting.selection import (
    TREND_MODELS,
    forecast_selected,
    select_models,
)
from staffscope.operators.forecasting.series import SeriesSpec, collect_series_points
from staffscope.operators.preparation import (
    AllowList,
    count_reports,
    filter_allowed_authorities,
)
from staffscope.operators.tables import drop_null_rows, evaluate_once, union_by_name

MONTHLY_REPORTS = SeriesSpec(
    ("health_authority",), "month", "reports", "predicted_reports"
)

# Earlier report dates are placeholders for "unknown", and would pad a series with a century of empty months.
MIN_VALID_DATE = "2000-01-01"

# Log2 of the number of hashes a sketch retains. Counts are exact up to that many values, and within about 1% beyond.
_HLL_LG_CONFIG_K = 14


def count_monthly_reports(case_reports: DataFrame, authorities: AllowList) -> DataFrame:
    """Count reports per authority and month, zero-filling gaps between each authority's first and last month."""
    with_date = evaluate_once(case_reports, {"day": event_date(F.col("reported_date"))})
    valid_reports = with_date.filter(F.col("day") >= MIN_VALID_DATE).withColumn(
        "month", month_number(F.col("day"))
    )
    next_month = F.lead("month").over(
        Window.partitionBy("health_authority").orderBy("month")
    )
    return (
        count_reports(valid_reports, authorities, "month", "reports")
        .withColumn("following", next_month)
        .selectExpr(
            "*", "explode(sequence(month, coalesce(following - 1, month))) AS filled"
        )
        .selectExpr(
            "health_authority",
            "filled AS month",
            "IF(filled = month, reports, 0) AS reports",
        )
    )


def forecast_monthly_demand(
    case_reports: DataFrame, authorities: AllowList, horizon: int = 12
) -> DataFrame:
    """Forecast each authority's reports `horizon` months ahead, using the better of a linear and a quadratic trend."""
    series = collect_series_points(
        count_monthly_reports(case_reports, authorities), MONTHLY_REPORTS
    )
    forecast = forecast_selected(
        select_models(series, TREND_MODELS), MONTHLY_REPORTS, horizon, TREND_MODELS
    )
    first_day = month_start(F.col("month")).alias("month_start")
    return forecast.select(
        "health_authority",
        first_day,
        "selected_model",
        "predicted_reports",
        "lower",
        "upper",
    )


def estimate_distinct_cases(
    case_reports: DataFrame, authorities: AllowList
) -> DataFrame:
    """Count reports and estimate distinct cases and authorities, per year and for 'all' years.

    Cases are pre-aggregated into sketches per year and raw authority name, so the reports are scanned once and only
    aggregated rows are joined.
    """
    with_year = evaluate_once(
        case_reports, {"year": event_year(F.col("reported_date"))}
    )
    sketches = (
        drop_null_rows(with_year, ["year", "ha"])
        .groupBy("year", "ha")
        .agg(
            F.count("*").alias("reports"),
            F.theta_sketch_agg("case_id", _HLL_LG_CONFIG_K).alias("cases"),
        )
    )
    period_sketches = filter_allowed_authorities(
        sketches, "ha", authorities
    ).selectExpr(
        "explode(array(string(year), 'all')) AS period",
        "reports",
        "cases",
        "xxhash64(health_authority) AS authority",
    )
    default_total_row = case_reports.sparkSession.sql(
        "SELECT 'all' AS period, 0L AS reports"
    )
    return (
        union_by_name([period_sketches, default_total_row])
        .groupBy("period")
        .agg(
            F.sum("reports").alias("report_count"),
            F.theta_sketch_estimate(F.theta_union_agg("cases", _HLL_LG_CONFIG_K)).alias(
                "case_estimate"
            ),
            F.theta_sketch_estimate(
                F.theta_sketch_agg("authority", _HLL_LG_CONFIG_K)
            ).alias("authority_estimate"),
        )
    )
