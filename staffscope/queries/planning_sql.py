"""DuckDB reference SQL for the planning queries."""

from staffscope.queries.cells_sql import number
from staffscope.queries.forecasting_sql import (
    BEST_TREND_FORECAST,
    SUPPLY_POINTS,
    build_best_trend_forecast_sql,
)
from staffscope.queries.preparation_sql import VALID_CASE_REPORTS

SUPPLY_GAPS = f"""
    WITH residents AS (
        SELECT region_name AS region, year, max(total) AS people FROM demographics
        WHERE region_type = 'Service Area' AND gender = 'Total' AND isfinite(total) GROUP BY ALL
    ), last_points AS (
        SELECT region, profession, max(year) AS year, arg_max(y, year) AS y
        FROM ({SUPPLY_POINTS}) GROUP BY region, profession
    ), staffing AS (
        SELECT region, profession, y / people AS per_resident FROM last_points JOIN residents USING (region, year)
        WHERE people > 0
    )
    SELECT region, profession, year, predicted_supply, per_resident * people AS needed_supply,
           needed_supply - predicted_supply AS shortfall
    FROM ({BEST_TREND_FORECAST}) JOIN staffing USING (region, profession) JOIN residents USING (region, year)
"""

LARGEST_SHORTFALLS = f"""
    SELECT profession, year, (row_number() OVER largest_first)::INTEGER AS rank_no, region, shortfall
    FROM ({SUPPLY_GAPS}) WHERE round(shortfall, 4) > 0
    WINDOW largest_first AS (PARTITION BY profession, year ORDER BY round(shortfall, 4) DESC, region)
    QUALIFY rank_no <= 10
"""

_MONTHLY_POINTS = f"""
    WITH monthly AS (
        SELECT health_authority AS region, date_diff('month', DATE '2000-01-01', reported_on) AS year,
               count(*) AS reports
        FROM ({VALID_CASE_REPORTS}) WHERE year(reported_on) >= 2000 GROUP BY ALL
    )
    SELECT region, '' AS profession, year, coalesce(reports, 0)::DOUBLE AS y
    FROM (SELECT region, unnest(range(min(year), max(year) + 1)) AS year FROM monthly GROUP BY region)
    LEFT JOIN monthly USING (region, year)
"""

MONTHLY_DEMAND_FORECAST = f"""
    SELECT region AS health_authority, (DATE '2000-01-01' + to_months(year))::DATE AS month_start, selected_model,
           predicted_supply AS predicted_reports, lower, upper
    FROM ({build_best_trend_forecast_sql(_MONTHLY_POINTS, 12)})
"""

DEDUPLICATED_SUBMISSIONS = f"""
    SELECT issue_year, region, profession, year, selected_model, {number("predicted_supply")} AS guess,
           {number("lower")} AS low, {number("upper")} AS high
    FROM submitted_forecasts
    WHERE issue_year IS NOT NULL AND region IS NOT NULL AND profession IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issue_year, region, profession, year ORDER BY line_no) = 1
"""

SUBMITTED_ACCURACY = f"""
    SELECT profession, year - issue_year AS lead_years, count(*) AS line_count, count(y - guess) AS scored_count,
           sqrt(avg((y - guess) ** 2)) AS rmse, avg(y - guess) AS mean_error,
           avg((y BETWEEN low - 1e-6 AND high + 1e-6)::INTEGER) FILTER (low + y + high IS NOT NULL) AS coverage
    FROM ({DEDUPLICATED_SUBMISSIONS}) LEFT JOIN ({SUPPLY_POINTS}) USING (region, profession, year) GROUP BY ALL
"""

ISSUE_DRIFT = f"""
    SELECT region, profession, year, issue_year, lag(issue_year) OVER issues AS previous_issue_year,
           guess AS predicted_supply, lag(guess) OVER issues AS previous_supply, guess - previous_supply AS drift,
           selected_model IS DISTINCT FROM lag(selected_model) OVER issues AS model_changed
    FROM ({DEDUPLICATED_SUBMISSIONS}) WHERE guess IS NOT NULL
    WINDOW issues AS (PARTITION BY region, profession, year ORDER BY issue_year)
    QUALIFY previous_issue_year IS NOT NULL
"""
