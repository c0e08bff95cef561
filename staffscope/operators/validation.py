"""Validation rules that a panel and a forecast must pass before release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staffscope.functions.text import null_if_missing
from staffscope.operators.cleaning import number_column
from staffscope.operators.tables import evaluate_once, combine_summaries

# Forecast columns that must be numeric and non-null in every row.
NUMERIC_COLUMNS = (
    "predicted_supply",
    "lower",
    "upper",
    "uncertainty_width",
    "model_warning_count",
    "calibration_addon",
    "interval_target",
)

# Rule name -> SQL predicate that matches violations. Comparisons with non-numeric values never match.
PANEL_RULES = {
    "panel_null_year": "year IS NULL",
    "panel_negative_supply": "workforce_supply < 0",
}
FORECAST_RULES = {
    **{f"not_numeric_{name}": f"cell.{name} IS NULL" for name in NUMERIC_COLUMNS},
    "upper_below_lower": "cell.upper < cell.lower",
    "prediction_outside_bounds": "cell.predicted_supply < cell.lower OR cell.predicted_supply > cell.upper",
    "negative_width": "cell.uncertainty_width < 0",
    "negative_warning_count": "cell.model_warning_count < 0",
    "negative_addon": "cell.calibration_addon < 0",
    "target_out_of_range": "cell.interval_target <= 0 OR cell.interval_target >= 1",
    "missing_model": "cell.selected_model IS NULL",
    "missing_calibration_source": "cell.calibration_source IS NULL",
}


def _with_parsed_cells(forecast: DataFrame) -> DataFrame:
    numeric_cols = [
        number_column(forecast, name).alias(name) for name in NUMERIC_COLUMNS
    ]
    string_cols = [
        null_if_missing(F.col(name).cast("string")).alias(name)
        for name in ("selected_model", "calibration_source")
    ]
    return forecast.withColumn("cell", F.struct(*numeric_cols, *string_cols))


def _count_violations(
    df: DataFrame, empty_rule: str, rules: Mapping[str, str]
) -> DataFrame:
    """Count violations in a single pass and return one row per rule."""
    count_exprs = [
        f"count_if({predicate}) AS {rule}" for rule, predicate in rules.items()
    ]
    counts_df = df.selectExpr(f"bigint(count(*) = 0) AS {empty_rule}", *count_exprs)
    return counts_df.unpivot([], None, "rule", "violations").selectExpr(
        "*", "violations = 0 AS passed"
    )


def check_panel(panel: DataFrame) -> DataFrame:
    """Return (rule, violations, passed) for each panel rule. Null or non-numeric supply values pass."""
    if not isinstance(panel.schema["workforce_supply"].dataType, NumericType):
        panel = panel.withColumn(
            "workforce_supply", number_column(panel, "workforce_supply")
        )
    return _count_violations(panel, "panel_empty", PANEL_RULES)


def check_forecast(forecast: DataFrame) -> DataFrame:
    """Return (rule, violations, passed) for each forecast rule. A row counts toward every rule it violates."""
    return _count_violations(
        _with_parsed_cells(forecast), "forecast_empty", FORECAST_RULES
    )


def flag_rule_violations(forecast: DataFrame) -> DataFrame:
    """Add a `broken_rules` array listing the rules each row violates; it is empty for publishable rows."""
    rule_exprs = ", ".join(
        f"IF({predicate}, '{rule}', '')" for rule, predicate in FORECAST_RULES.items()
    )
    broken_rules = F.expr(f"array_remove(array({rule_exprs}), '')")
    return evaluate_once(
        _with_parsed_cells(forecast), {"broken_rules": broken_rules}
    ).drop("cell")


def build_run_summary(panel: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a single-row summary for the run log with the panel size, forecast size and forecast year range."""
    summaries = {
        "panel": panel.selectExpr("count(*) AS rows"),
        "forecast": forecast.selectExpr(
            "count(*) AS rows", "min(year) AS first_year", "max(year) AS last_year"
        ),
    }
    return combine_summaries(summaries).selectExpr(
        "panel.rows AS panel_rows",
        f"{len(panel.columns)} AS panel_columns",
        "forecast.rows AS forecast_rows",
        "forecast.first_year AS first_forecast_year",
        "forecast.last_year AS last_forecast_year",
    )
