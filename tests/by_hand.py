"""Naive reference implementations of the models, computed one series or design matrix at a time."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from staffscope.sources.tables import table_path

WEIGHT_GRID = np.array(
    [(alpha / 20, beta / 20) for alpha in range(21) for beta in range(21)]
).T


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def is_finite_number(value):
    return value is not None and math.isfinite(value)


def is_modelled(row):
    return None not in (row["year"], row["region"]) and is_finite_number(
        row["workforce_supply"]
    )


def two_sided_t_pvalue(t, df):
    """Compute the two-sided p-value by integrating the t density over the angle atan(t / sqrt(df))."""
    nodes, weights = _get_quadrature_rule()

    def integrate_tail(start):
        half_width = (min(math.pi / 2, start + 12 / math.sqrt(df)) - start) / 2
        return (
            half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (df - 1)
        )

    return float(integrate_tail(math.atan(abs(t) / math.sqrt(df))) / integrate_tail(0))


@cache
def _get_quadrature_rule():
    return np.polynomial.legendre.leggauss(200)


@cache
def t_critical(df):
    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if two_sided_t_pvalue(mid, df) > 0.05 else (low, mid)
    return low


def group_into_series(rows, min_points=4):
    """Return the sorted years and yearly supply totals for each region and profession."""
    yearly_totals = defaultdict(lambda: defaultdict(float))
    for row in rows:
        if is_modelled(row) and row["profession"] is not None:
            yearly_totals[row["region"], row["profession"]][row["year"]] += row[
                "workforce_supply"
            ]
    return {
        key: (
            np.array(sorted(points)),
            np.array([points[year] for year in sorted(points)]),
        )
        for key, points in yearly_totals.items()
        if len(points) >= min_points
    }


def training_length(num_points):
    return num_points - sum(num_points >= threshold for threshold in (5, 6, 8, 12))


def forecast_polynomial(years, values, degree, forecast_years):
    """Fit a polynomial trend and return predictions for `forecast_years`, their 95% margins, and the residuals."""
    design, forecast_design = (
        np.vander((np.asarray(x) - years[-1]).astype(float), degree + 1)
        for x in (years, forecast_years)
    )
    design_pinv = np.linalg.pinv(design)
    residuals = values - design @ design_pinv @ values
    df = len(values) - degree - 1
    variance = (
        residuals
        @ residuals
        / df
        * (1 + ((forecast_design @ design_pinv) ** 2).sum(axis=1))
    )
    return (
        forecast_design @ design_pinv @ values,
        t_critical(df) * np.sqrt(variance),
        residuals,
    )


def fit_holt(values, alpha, beta):
    """Return the final level and trend, fitted values and sum of squared errors. `alpha` and `beta` may be arrays."""
    level = values[1]
    trend = values[1] - values[0]
    fitted = []
    sse = 0.0
    for value in values[2:]:
        fitted.append(level + trend)
        sse = sse + (value - fitted[-1]) ** 2
        previous_level = level
        level = alpha * value + (1 - alpha) * (level + trend)
        trend = beta * (level - previous_level) + (1 - beta) * trend
    return level, trend, fitted, sse


def forecast_smoothing(values, alpha, beta, horizon):
    """Return Holt predictions over `horizon`, their 95% margins, and residuals against the previous observation."""
    level, trend, fitted, _ = fit_holt(values, alpha, beta)
    residuals = values[1:-1] - np.array(fitted)
    sigma = residuals.std(ddof=1)
    sigma = max(values.std(ddof=1), 1e-6) if sigma < 1e-9 else sigma
    steps = np.arange(1, horizon + 1)
    return level + steps * trend, 1.959963984540054 * sigma * np.sqrt(steps), residuals


def assert_optimal_weights(values, alpha, beta):
    """Assert that no (alpha, beta) pair in `WEIGHT_GRID` has a lower sum of squared errors."""
    assert 0 <= alpha <= 1 and 0 <= beta <= 1
    assert (
        fit_holt(values, alpha, beta)[3]
        <= 1e-9 + (1 + 1e-8) * fit_holt(values, *WEIGHT_GRID)[3].min()
    )


def _root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def compute_diagnostics(years, values, training_weights):
    """Return (holdout RMSE, in-sample RMSE, calibration add-on) for each candidate model.

    `training_weights` are the (alpha, beta) smoothing weights for the training split.
    """
    n_train = training_length(len(values))
    candidates = {
        "linear": forecast_polynomial(
            years[:n_train], values[:n_train], 1, years[n_train:]
        )
    }
    if n_train >= 5:
        candidates["quadratic"] = forecast_polynomial(
            years[:n_train], values[:n_train], 2, years[n_train:]
        )
        candidates["holt_winters"] = forecast_smoothing(
            values[:n_train], *training_weights, len(values) - n_train
        )
    scores = {}
    for model, (predicted, _, residuals) in candidates.items():
        errors = values[n_train:] - predicted
        addon = max(
            float(np.quantile(np.abs(errors if len(errors) else residuals), 0.9)), 1e-6
        )
        scores[model] = (
            _root_mean_square(errors) if len(errors) else None,
            _root_mean_square(residuals),
            addon,
        )
    return scores


def select_best_model(scores):
    rmse_by_model = {
        model: insample if holdout is None else holdout
        for model, (holdout, insample, _) in scores.items()
    }
    return next(
        model
        for model, rmse in rmse_by_model.items()
        if rmse <= min(rmse_by_model.values()) + 1e-7
    )


def forecast(key, years, values, training_weights, final_weights, horizon=5):
    """Return the forecast rows for one series, using automatic model selection."""
    scores = compute_diagnostics(years, values, training_weights)
    model = select_best_model(scores)
    holdout_rmse, _, addon = scores[model]
    forecast_years = years[-1] + np.arange(1, horizon + 1)
    if model == "holt_winters":
        predicted, margins, _ = forecast_smoothing(values, *final_weights, horizon)
    else:
        predicted, margins, _ = forecast_polynomial(
            years, values, 1 if model == "linear" else 2, forecast_years
        )
    n_holdout = len(values) - training_length(len(values))
    metadata = (
        model,
        holdout_rmse,
        n_holdout,
        0,
        addon,
        "holdout_abs_error_q90" if n_holdout else "residual_abs_error_q90",
        0.95,
    )
    intervals = np.maximum(
        [predicted, predicted - margins - addon, predicted + margins + addon], 0
    ).T.tolist()
    return [
        (*key, year, prediction, lower, upper, *metadata, upper - lower)
        for year, (prediction, lower, upper) in zip(forecast_years.tolist(), intervals)
    ]


class ReferenceRegression:
    """Ordinary least squares with explicit dummy variables. `rows` is empty if there are too few rows to fit."""

    def __init__(self, rows, covariates=("population", "demand_indicator")):
        valid_rows = list(filter(is_modelled, rows))
        self.used = [
            "year",
            *[
                name
                for name in covariates
                if any(is_finite_number(row[name]) for row in valid_rows)
            ],
        ]
        complete_rows = [
            row
            for row in valid_rows
            if all(is_finite_number(row[name]) for name in self.used)
        ]
        self.rows = complete_rows if len(complete_rows) >= 10 else []
        self.regions = sorted({row["region"] for row in self.rows})
        self.slopes = []
        if self.rows:
            self._choose_slopes()
            self._solve()

    def _indicators(self, rows):
        return np.array(
            [
                [1.0, *[row["region"] == region for region in self.regions[1:]]]
                for row in rows
            ]
        )

    def design(self, rows):
        return np.column_stack(
            [
                self._indicators(rows),
                *[[row[name] for row in rows] for name in self.slopes],
            ]
        )

    def _choose_slopes(self):
        def compute_rss(design, column):
            q = np.linalg.qr(design)[0]
            return np.sum((column - q @ (q.T @ column)) ** 2)

        for name in self.used:
            column = np.array([float(row[name]) for row in self.rows])
            varies_within_region = len(
                {(row["region"], row[name]) for row in self.rows}
            ) > len(self.regions)
            within_region_rss = compute_rss(self._indicators(self.rows), column)
            if (
                varies_within_region
                and compute_rss(self.design(self.rows), column)
                > 1e-9 * within_region_rss
            ):
                self.slopes.append(name)

    def _solve(self):
        self.actual = np.array([row["workforce_supply"] for row in self.rows])
        q, r = np.linalg.qr(self.design(self.rows))
        self.root = np.linalg.inv(r)
        self.estimates = self.root @ (q.T @ self.actual)
        self.residuals = self.actual - q @ (q.T @ self.actual)
        self.df = len(self.rows) - len(self.estimates)
        self.sigma = (
            math.sqrt(self.residuals @ self.residuals / self.df) if self.df else None
        )

    def terms(self):
        """Return the coefficient estimate and standard error for each term."""
        names = [
            "intercept",
            *[f"region:{region}" for region in self.regions[1:]],
            *self.slopes,
        ]
        std_errors = [
            self.sigma and self.sigma * row_norm
            for row_norm in np.linalg.norm(self.root, axis=1).tolist()
        ]
        return dict.fromkeys(self.used, (None, None)) | dict(
            zip(names, zip(self.estimates.tolist(), std_errors))
        )

    def can_score(self, row):
        return row["region"] in self.regions and all(
            is_finite_number(row[name]) for name in self.used
        )

    def predict(self, rows):
        """Return the fitted value and 95% confidence bounds for each row."""
        if not rows:
            return []
        design = self.design(rows)
        fitted = (design @ self.estimates).tolist()
        if not self.df:
            return [(value, None, None) for value in fitted]
        margins = (
            t_critical(self.df)
            * self.sigma
            * np.linalg.norm(design @ self.root, axis=1)
        ).tolist()
        return [
            (value, value - margin, value + margin)
            for value, margin in zip(fitted, margins)
        ]
