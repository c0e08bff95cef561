"""Planner-submitted forecasts: the latest prediction intervals for charts, accuracy, and drift between issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.aggregates import mean_error, rmse
from staffscope.functions.formulas import literal
from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS
from staffscope.operators.cleaning import number_column
from staffscope.operators.forecasting.series import aggregate_series_points
from staffscope.operators.ranking import dedupe_first
from staffscope.operators.tables import drop_null_rows

# Observations within this tolerance of a bound count as inside the interval, since bounds arrive as rounded text.
BOUND_TOLERANCE = 1e-6

_DEDUP_KEY = ("issue_year", *KEY_COLUMNS)
_NUMERIC_COLUMNS = ("predicted_supply", "lower", "upper")


def _deduplicate_lines(submissions_df: DataFrame, *columns: str) -> DataFrame:
    """Keep the first line per issue, series and year, with `columns`. The year range then bounds rows per series."""
    lines_df = drop_null_rows(submissions_df, _DEDUP_KEY).select(
        *_DEDUP_KEY, "line_no", *columns
    )
    parsed_df = lines_df.withColumns(
        {
            name: number_column(lines_df, name)
            for name in columns
            if name in _NUMERIC_COLUMNS
        }
    )
    return dedupe_first(parsed_df, _DEDUP_KEY, "line_no")


def get_latest_issue(submissions_df: DataFrame) -> DataFrame:
    """Return the most recently issued forecast for each series, with invalid numbers set to null."""
    recency_rank = F.rank().over(
        Window.partitionBy(*LABEL_COLUMNS).orderBy(F.desc("issue_year"))
    )
    ranked_df = _deduplicate_lines(submissions_df, *_NUMERIC_COLUMNS).withColumn(
        "recency", recency_rank
    )
    return ranked_df.filter("recency = 1").select(*KEY_COLUMNS, *_NUMERIC_COLUMNS)


def compute_forecast_accuracy(submissions_df: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute forecast error and interval coverage against actuals, per profession and lead time."""
    actuals_df = aggregate_series_points(panel).withColumnRenamed(
        "workforce_supply", "actual"
    )
    actual = F.col("actual")
    predicted = F.col("predicted_supply")
    is_within_bounds = f"lower - {literal(BOUND_TOLERANCE)} <= actual AND actual <= upper + {literal(BOUND_TOLERANCE)}"
    return (
        _deduplicate_lines(submissions_df, *_NUMERIC_COLUMNS)
        .join(actuals_df, [*LABEL_COLUMNS, "year"], "left")
        .groupBy("profession", F.expr("try_subtract(year, issue_year) AS lead_years"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(actual, predicted_supply) AS scored_count"),
            rmse(actual, predicted).alias("rmse"),
            mean_error(actual, predicted).alias("mean_error"),
            F.expr(
                f"try_divide(count_if({is_within_bounds}), count(lower, actual, upper)) AS coverage"
            ),
        )
    )


def compute_issue_drift(submissions_df: DataFrame) -> DataFrame:
    """Compare each prediction with the one from the most recent earlier issue for the same series and year."""
    issue_window = Window.partitionBy(*KEY_COLUMNS).orderBy("issue_year")
    previous_issue = F.lag(
        F.struct("issue_year", "predicted_supply", "selected_model")
    ).over(issue_window)
    lines_df = drop_null_rows(
        _deduplicate_lines(submissions_df, "predicted_supply", "selected_model"),
        ["predicted_supply"],
    )
    return drop_null_rows(
        lines_df.withColumn("previous", previous_issue), ["previous"]
    ).selectExpr(
        *LABEL_COLUMNS,
        "year",
        "issue_year",
        "previous.issue_year AS previous_issue_year",
        "predicted_supply",
        "previous.predicted_supply AS previous_supply",
        "predicted_supply - previous.predicted_supply AS drift",
        "NOT selected_model <=> previous.selected_model AS model_changed",
    )
