"""DuckDB reference SQL for the forecasting queries that do not require a smoothing weight search."""

_HOLDOUT_SIZE_EXPR = "CASE WHEN n >= 12 THEN 4 WHEN n >= 8 THEN 3 WHEN n >= 6 THEN 2 WHEN n = 5 THEN 1 ELSE 0 END"

SUPPLY_POINTS = """
    SELECT region, profession, year, sum(workforce_supply) AS y
    FROM staffing_panel
    WHERE year IS NOT NULL AND region IS NOT NULL AND profession IS NOT NULL AND isfinite(workforce_supply)
    GROUP BY ALL
"""


def _split(points_sql: str) -> str:
    """Build the `split` CTE: each point with its row number and its series' length, holdout size and last year."""
    return f"""split AS MATERIALIZED (
        SELECT *, {_HOLDOUT_SIZE_EXPR} AS held FROM (
            SELECT *, row_number() OVER (series ORDER BY year)::INTEGER AS point_no, count(*) OVER series AS n,
                   max(year) OVER series AS last_year
            FROM ({points_sql}) WINDOW series AS (PARTITION BY region, profession)
        ) WHERE n >= 4
    )"""


def _build_trend_fit_ctes(train_sizes_expr: str) -> str:
    """Build the CTEs up to `curves`: linear and quadratic fits for each training size, evaluated at every point."""
    return f"""origins AS (
        SELECT DISTINCT region, profession, unnest({train_sizes_expr}) AS k FROM split WHERE point_no = 1
    ), moments AS (
        SELECT region, profession, k, avg(u) AS mu, avg(u * u) AS mw, avg(y) AS my, var_pop(u) AS uu,
               covar_pop(u, u * u) AS uw, var_pop(u * u) AS ww, covar_pop(u, y) AS uy, covar_pop(u * u, y) AS wy
        FROM (SELECT *, (year - last_year)::DOUBLE AS u FROM split) JOIN origins USING (region, profession)
        WHERE point_no <= k GROUP BY region, profession, k
    ), inverses AS (
        SELECT *, 'linear' AS model, k - 2 AS df, 1 / uu AS iuu, 0::DOUBLE AS iuw, 0::DOUBLE AS iww FROM moments
        UNION ALL
        SELECT *, 'quadratic', k - 3, ww / (uu * ww - uw * uw), -uw / (uu * ww - uw * uw), uu / (uu * ww - uw * uw)
        FROM moments WHERE k >= 5
    ), fits AS MATERIALIZED (
        SELECT *, iuu * uy + iuw * wy AS bu, iuw * uy + iww * wy AS bw FROM inverses
    ), curves AS MATERIALIZED (
        SELECT region, profession, model, k, point_no, n, held,
               y - my - bu * (year - last_year - mu) - bw * ((year - last_year) ** 2 - mw) AS error
        FROM split JOIN fits USING (region, profession)
    )"""


# Compute Student's t critical values by bisection on the angle in the CDF's finite trigonometric series.
_CRITICAL_VALUES_CTES = """bisection(df, angle, width) AS (
        SELECT DISTINCT df, pi() / 4, pi() / 8 FROM fits
        UNION ALL
        SELECT df, angle + width * sign(0.95 - (df % 2) * 2 * angle / pi() - coalesce(list_sum(list_transform(
                   range(df % 2, df - 1, 2),
                   lambda m: exp(lgamma((m + 1) / 2) - lgamma(m / 2 + 1)) / sqrt(pi()) * sin(angle) * cos(angle) ** m
               )), 0)), width / 2
        FROM bisection WHERE width > 1e-17
    ), critical AS (
        SELECT df, sqrt(df) * tan(arg_min(angle, width)) AS t FROM bisection GROUP BY df
    )"""


def _build_projection_ctes(points_sql: str, horizon: int) -> str:
    """Build the CTEs up to `ahead`: yearly forecasts and interval margins for both trends, fitted on all points."""
    return f"""WITH RECURSIVE {_split(points_sql)}, {_build_trend_fit_ctes("[n, n - held]")}, {_CRITICAL_VALUES_CTES}, futures AS (
        SELECT region, profession, n AS k, last_year, unnest(range(1, {horizon} + 1)) AS step
        FROM split WHERE point_no = 1
    ), ahead AS (
        SELECT region, profession, model, (last_year + step)::INTEGER AS year, step - mu AS du, step * step - mw AS dw,
               my + bu * du + bw * dw AS expected,
               t * sqrt(sse / df * (1 + (1 + iuu * du * du + 2 * iuw * du * dw + iww * dw * dw) / k)) AS margin
        FROM futures JOIN fits USING (region, profession, k) JOIN critical USING (df)
        JOIN (SELECT region, profession, model, sum(error * error) AS sse FROM curves WHERE k = n GROUP BY ALL)
            USING (region, profession, model)
    )"""


def build_best_trend_forecast_sql(points_sql: str, horizon: int) -> str:
    """Build the SQL for the best trend model's calibrated forecast; `points_sql` must match the `SUPPLY_POINTS` schema."""
    return f"""{_build_projection_ctes(points_sql, horizon)}, scores AS (
        SELECT region, profession, model, held, sqrt(avg(error * error)) AS rmse,
               greatest(quantile_cont(abs(error), 0.9::DOUBLE), 1e-6) AS addon
        FROM curves WHERE k = n - held AND (held = 0 OR point_no > k) GROUP BY region, profession, model, held
    ), winners AS (
        SELECT * FROM scores
        QUALIFY row_number() OVER (
            PARTITION BY region, profession ORDER BY rmse + CASE model WHEN 'linear' THEN 0 ELSE 1e-7 END, model
        ) = 1
    )
    SELECT region, profession, year, greatest(expected, 0) AS predicted_supply,
           greatest(expected - margin - addon, 0) AS lower, greatest(expected + margin + addon, 0) AS upper,
           model AS selected_model, CASE WHEN held > 0 THEN rmse END AS holdout_rmse, held AS holdout_points,
           0 AS model_warning_count, addon AS calibration_addon,
           CASE WHEN held > 0 THEN 'holdout_abs_error_q90' ELSE 'residual_abs_error_q90' END AS calibration_source,
           0.95::DOUBLE AS interval_target, upper - lower AS uncertainty_width
    FROM ahead JOIN winners USING (region, profession, model)
    """


_SMOOTHING_CTE = """smoothed(region, profession, point_no, y, level, trend, residual) AS (
        SELECT b.region, b.profession, b.point_no, b.y, b.y, b.y - a.y, NULL::DOUBLE
        FROM split a JOIN split b USING (region, profession) WHERE a.point_no = 1 AND b.point_no = 2
        UNION ALL
        SELECT p.region, p.profession, p.point_no, p.y, 0.3 * p.y + 0.7 * (level + trend),
               0.1 * (0.3 * p.y + 0.7 * (level + trend) - level) + 0.9 * trend, s.y - (level + trend)
        FROM smoothed s JOIN split p
            ON p.region = s.region AND p.profession = s.profession AND p.point_no = s.point_no + 1
    )"""

_FORECAST_PROJECTION = "region, profession, year, expected AS predicted_supply, expected - margin AS lower, expected + margin AS upper"

SERIES_LENGTHS = f"""
    SELECT region, profession, n::INTEGER AS points, first_year, last_year,
           coalesce(last_year - first_year + 1 - n, 0) AS missing_years, {_HOLDOUT_SIZE_EXPR} AS holdout_points,
           CASE WHEN n < 4 THEN 0 WHEN n < 7 THEN 1 ELSE 3 END AS candidate_count
    FROM (
        SELECT region, profession, count(year) AS n, min(year) AS first_year, max(year) AS last_year
        FROM (SELECT DISTINCT region, profession FROM staffing_panel)
        LEFT JOIN ({SUPPLY_POINTS}) USING (region, profession)
        WHERE region IS NOT NULL AND profession IS NOT NULL GROUP BY ALL
    )
"""

HOLDOUT_SPLIT = f"""
    WITH {_split(SUPPLY_POINTS)}
    SELECT region, profession, year, y AS workforce_supply, point_no, held AS holdout_points,
           CASE WHEN point_no > n - held THEN 'test' ELSE 'train' END AS split
    FROM split
"""

LINEAR_FORECAST = f"{_build_projection_ctes(SUPPLY_POINTS, 5)} SELECT {_FORECAST_PROJECTION} FROM ahead WHERE model = 'linear'"

QUADRATIC_FORECAST = f"{_build_projection_ctes(SUPPLY_POINTS, 5)} SELECT {_FORECAST_PROJECTION} FROM ahead WHERE model = 'quadratic'"

BEST_TREND_FORECAST = build_best_trend_forecast_sql(SUPPLY_POINTS, 5)

FIXED_SMOOTHING_FORECAST = f"""
    WITH RECURSIVE {_split(SUPPLY_POINTS)}, {_SMOOTHING_CTE}, finals AS (
        SELECT region, profession, max(year) AS last_year, arg_max(level, point_no) AS level,
               arg_max(trend, point_no) AS trend, unnest([1, 2, 3, 4, 5]) AS step,
               CASE WHEN stddev_samp(residual) < 1e-9 THEN greatest(stddev_samp(split.y), 1e-6)
                    ELSE stddev_samp(residual) END AS sigma
        FROM split LEFT JOIN smoothed USING (region, profession, point_no) WHERE n >= 5 GROUP BY region, profession
    )
    SELECT {_FORECAST_PROJECTION}, step, sigma FROM (
        SELECT *, last_year + step AS year, level + step * trend AS expected,
               1.959963984540054 * sigma * sqrt(step) AS margin
        FROM finals
    )
"""

ROLLING_ORIGIN_ERRORS = f"""
    WITH RECURSIVE {_split(SUPPLY_POINTS)}, {_build_trend_fit_ctes("range(5, n)")}, {_SMOOTHING_CTE}, errors AS (
        SELECT region, profession, model, point_no - k AS step, error FROM curves
        UNION ALL
        SELECT region, profession, 'holt_fixed', p.point_no - s.point_no,
               p.y - level - (p.point_no - s.point_no) * trend
        FROM smoothed s JOIN split p USING (region, profession) WHERE s.point_no >= 5
    )
    SELECT region, profession, model, step::INTEGER AS step, count(*)::INTEGER AS forecast_count,
           sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
    FROM errors WHERE step BETWEEN 1 AND 5 GROUP BY region, profession, model, step
"""
