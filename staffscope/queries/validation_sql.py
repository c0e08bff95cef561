"""DuckDB reference SQL for the validation queries."""

from staffscope.queries.cells_sql import MISSING_TOKENS, number

_ROW_RULE_RESULTS = f"""
    WITH lines AS (
        SELECT line_no, selected_model, calibration_source, {number("predicted_supply")} AS guess,
               {number("lower")} AS low, {number("upper")} AS high, {number("uncertainty_width")} AS width,
               {number("model_warning_count")} AS warnings, {number("calibration_addon")} AS addon,
               {number("interval_target")} AS target
        FROM submitted_forecasts
    ), verdicts AS (
        SELECT line_no,
               guess IS NULL AS not_numeric_predicted_supply,
               low IS NULL AS not_numeric_lower,
               high IS NULL AS not_numeric_upper,
               width IS NULL AS not_numeric_uncertainty_width,
               warnings IS NULL AS not_numeric_model_warning_count,
               addon IS NULL AS not_numeric_calibration_addon,
               target IS NULL AS not_numeric_interval_target,
               high < low AS upper_below_lower,
               guess NOT BETWEEN low AND high AS prediction_outside_bounds,
               width < 0 AS negative_width,
               warnings < 0 AS negative_warning_count,
               addon < 0 AS negative_addon,
               NOT (target > 0 AND target < 1) AS target_out_of_range,
               coalesce(selected_model, '') IN {MISSING_TOKENS} AS missing_model,
               coalesce(calibration_source, '') IN {MISSING_TOKENS} AS missing_calibration_source
        FROM lines
    )
    SELECT * FROM verdicts UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (line_no))))
"""

ROW_VIOLATIONS = f"SELECT line_no, rule FROM ({_ROW_RULE_RESULTS}) WHERE broken"

RULE_VIOLATIONS = f"""
    SELECT rule, violations, violations = 0 AS passed FROM (
        SELECT rule, count(*) FILTER (broken) AS violations FROM ({_ROW_RULE_RESULTS}) GROUP BY rule
        UNION ALL SELECT 'forecast_empty', (count(*) = 0)::BIGINT FROM submitted_forecasts
        UNION ALL SELECT 'panel_empty', (count(*) = 0)::BIGINT FROM staffing_panel
        UNION ALL SELECT 'panel_null_year', count(*) FROM staffing_panel WHERE year IS NULL
        UNION ALL SELECT 'panel_negative_supply', count(*) FROM staffing_panel WHERE workforce_supply < 0
    )
"""

RUN_SUMMARY = """
    SELECT (SELECT count(*) FROM staffing_panel) AS panel_rows,
           (SELECT count(*)::INTEGER FROM (DESCRIBE staffing_panel) WHERE column_name <> 'line_no') AS panel_columns,
           count(*) AS forecast_rows, min(year) AS first_forecast_year, max(year) AS last_forecast_year
    FROM submitted_forecasts
"""
