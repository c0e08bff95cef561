"""Per-series model selection by backtesting, and forecasting with calibrated prediction intervals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.distributions import INTERVAL_LEVEL
from staffscope.functions.formulas import (
    finite,
    interpolated_quantile,
    literal,
    root_mean_square,
)
from staffscope.functions.names import quote_identifier
from staffscope.operators.forecasting.holt import HOLT
from staffscope.operators.forecasting.model import ForecastModel
from staffscope.operators.forecasting.series import (
    DEFAULT_HORIZON,
    SUPPLY_SPEC,
    SeriesSpec,
    build_series,
    explode_future_periods,
    split_holdout,
)
from staffscope.operators.forecasting.trend import LINEAR, QUADRATIC
from staffscope.operators.tables import evaluate_once

# Candidates are ordered from simplest to most flexible; ties go to the earlier model.
ALL_MODELS = (LINEAR, QUADRATIC, HOLT)
TREND_MODELS = (LINEAR, QUADRATIC)
SCORE_TIE_TOLERANCE = 1e-7

# Added to the score of a fit with warnings, so that it is selected only if no other candidate is usable.
WARNING_PENALTY = 1e6

# Intervals are widened by this quantile of the selected model's absolute errors, and by at least the minimum add-on.
CALIBRATION_QUANTILE = 0.9
MIN_CALIBRATION_ADDON = 1e-6
FROM_HOLDOUT = "holdout_abs_error_q90"
FROM_RESIDUALS = "residual_abs_error_q90"
FROM_MINIMUM = "epsilon_fallback"


def training_fit(model: ForecastModel) -> str:
    """Return the name of the column where `fit_candidates` stores the model's training fit."""
    return f"{model.family}_fit"


def _refit_column_name(model: ForecastModel) -> str:
    return f"{model.family}_refit"


def _with_fits(
    series: DataFrame,
    models: Sequence[ForecastModel],
    points: str,
    condition_fn: Callable[[ForecastModel], str],
    output_col_fn: Callable[[ForecastModel], str],
) -> DataFrame:
    """Fit each model family once, only on rows where the `condition_fn` predicate holds for one of its models."""
    for family in dict.fromkeys(model.family for model in models):
        family_models = [model for model in models if model.family == family]
        condition = " OR ".join(map(condition_fn, family_models))
        series = family_models[0].with_fit(
            series, f"IF({condition}, {points}, NULL)", output_col_fn(family_models[0])
        )
    return series


def _dispatch_by_model_sql(
    name_expr: str,
    models: Sequence[ForecastModel],
    expr_fn: Callable[[ForecastModel], str],
) -> str:
    """Build a CASE expression that evaluates the `expr_fn` SQL of the model named by `name_expr`."""
    return (
        f"CASE {name_expr} "
        + " ".join(f"WHEN '{model.name}' THEN {expr_fn(model)}" for model in models)
        + " END"
    )


def _is_eligible_sql(model: ForecastModel) -> str:
    return f"size(train) >= {model.min_points}"


def fit_candidates(
    series: DataFrame, models: Sequence[ForecastModel] = ALL_MODELS
) -> DataFrame:
    """Split each series into train and test sets, and fit every eligible model on the training set only."""
    return _with_fits(
        split_holdout(series), models, "train", _is_eligible_sql, training_fit
    )


def _candidate_errors_sql(model: ForecastModel) -> str:
    """Return SQL for a model's holdout errors, or its residuals if there is no holdout; null if it is ineligible."""
    fit = training_fit(model)
    test_errors = f"transform(test, (p, place) -> p.value - {model.prediction(fit, 'p.period', '(place + 1)')})"
    return f"""IF({_is_eligible_sql(model)}, named_struct(
        'model', '{model.name}',
        'errors', IF(holdout_points > 0, {test_errors}, {model.residuals(fit, "train")}),
        'warnings', {model.warnings(fit)}), NULL)"""


def score_candidates(
    fitted_df: DataFrame, models: Sequence[ForecastModel] = ALL_MODELS
) -> DataFrame:
    """Add `candidates`, an array of each model's errors and score. Failed fits are excluded."""
    trials_df = fitted_df.selectExpr(
        "*", f"array({', '.join(map(_candidate_errors_sql, models))}) AS _trials"
    )
    metrics_df = trials_df.selectExpr(
        "*",
        f"transform(_trials, trial -> {root_mean_square('trial.errors')}) AS _rmse",
        f"transform(_trials, trial -> IF(size(trial.warnings) > 0, {literal(WARNING_PENALTY)}, 0D)) AS _penalty",
    )
    scored_candidates = """transform(_trials, (trial, i) -> named_struct(
        'model', trial.model,
        'errors', trial.errors,
        'warnings', trial.warnings,
        'holdout_rmse', IF(holdout_points > 0, _rmse[i], NULL),
        'penalty', _penalty[i],
        'score', _rmse[i] + _penalty[i]))"""
    valid_candidates = (
        f"filter({scored_candidates}, candidate -> {finite('candidate.score')})"
    )
    return metrics_df.selectExpr(
        "* EXCEPT (_trials, _rmse, _penalty)", f"{valid_candidates} AS candidates"
    )


def select_best_model(scored_df: DataFrame) -> DataFrame:
    """Add `winner`, the first candidate within tolerance of the lowest score, so near-ties favour the simpler model."""
    tied_candidates = f"filter(candidates, c -> c.score - array_min(candidates.score) <= {literal(SCORE_TIE_TOLERANCE)})"
    return evaluate_once(scored_df, {"winner": F.expr(f"get({tied_candidates}, 0)")})


def calibrate_intervals(selection_df: DataFrame) -> DataFrame:
    """Add `calibration_addon` and `calibration_source`, based on the errors used to score the selected model."""
    abs_errors = f"transform(filter(winner.errors, e -> {finite('e')}), e -> abs(e))"
    quantile_df = selection_df.selectExpr(
        "*", f"{interpolated_quantile(abs_errors, CALIBRATION_QUANTILE)} AS _error_size"
    )
    return quantile_df.selectExpr(
        "* EXCEPT (_error_size)",
        f"greatest(_error_size, {literal(MIN_CALIBRATION_ADDON)}) AS calibration_addon",
        f"""CASE WHEN _error_size IS NULL THEN '{FROM_MINIMUM}'
                 WHEN holdout_points > 0 THEN '{FROM_HOLDOUT}'
                 ELSE '{FROM_RESIDUALS}' END AS calibration_source""",
    )


def select_models(
    series: DataFrame, models: Sequence[ForecastModel] = ALL_MODELS
) -> DataFrame:
    """Backtest, score, select and calibrate models, returning one row per series for forecasting and diagnostics."""
    return calibrate_intervals(
        select_best_model(score_candidates(fit_candidates(series, models), models))
    )


def refit_selected(
    selection_df: DataFrame, models: Sequence[ForecastModel], horizon: int
) -> DataFrame:
    """Refit each selected model on the full series and compute `expected` and the 95% `margin` per future period."""

    def selected_model_sql(expr_fn: Callable[[ForecastModel, str], str]) -> str:
        return _dispatch_by_model_sql(
            "winner.model",
            models,
            lambda model: expr_fn(model, _refit_column_name(model)),
        )

    refitted_df = _with_fits(
        selection_df,
        models,
        "points",
        lambda model: f"winner.model = '{model.name}'",
        _refit_column_name,
    )
    sigma = selected_model_sql(lambda model, fit: model.spread(fit, "points"))
    critical = selected_model_sql(lambda model, fit: model.critical_value(fit))
    future_df = explode_future_periods(
        refitted_df.selectExpr("*", f"{sigma} AS sigma", f"{critical} AS critical"),
        horizon,
    )

    expected = selected_model_sql(
        lambda model, fit: model.prediction(fit, "period", "step")
    )
    growth = selected_model_sql(
        lambda model, fit: model.spread_growth(fit, "period", "step")
    )
    forecast_df = evaluate_once(
        future_df,
        {
            "expected": F.expr(expected),
            "margin": F.expr(f"critical * sigma * {growth}"),
        },
    )
    return forecast_df.filter(f"period IS NOT NULL AND {finite('expected + margin')}")


def widen_interval(forecast_df: DataFrame) -> DataFrame:
    """Add symmetric `lower` and `upper` bounds, using the model's margin plus the calibration add-on."""
    return forecast_df.selectExpr(
        "*",
        "expected - (margin + calibration_addon) AS lower",
        "expected + (margin + calibration_addon) AS upper",
    )


def clamp_forecast(forecast_df: DataFrame) -> DataFrame:
    """Floor the forecast and its bounds at zero, which preserves lower <= expected <= upper."""
    return forecast_df.withColumns(
        {
            name: F.expr(f"greatest({name}, 0D)")
            for name in ("expected", "lower", "upper")
        }
    )


def forecast_selected(
    selection_df: DataFrame,
    spec: SeriesSpec = SUPPLY_SPEC,
    horizon: int = DEFAULT_HORIZON,
    models: Sequence[ForecastModel] = ALL_MODELS,
    details: tuple[str, ...] = (),
) -> DataFrame:
    """Build the published forecast rows from the output of `select_models`.

    The same holdout is used for selection and calibration, so `interval_target` is nominal, not measured, coverage.
    `details` adds expressions over `step`, `last_point` or other columns passed through from the series rows.
    """
    return clamp_forecast(
        widen_interval(refit_selected(selection_df, models, horizon))
    ).selectExpr(
        *spec.key_columns,
        f"period AS {quote_identifier(spec.time)}",
        f"expected AS {quote_identifier(spec.prediction)}",
        "lower",
        "upper",
        "winner.model AS selected_model",
        "winner.holdout_rmse",
        "holdout_points",
        "size(winner.warnings) AS model_warning_count",
        "calibration_addon",
        "calibration_source",
        f"{literal(INTERVAL_LEVEL)} AS interval_target",
        "upper - lower AS uncertainty_width",
        *details,
    )


def model_diagnostics(
    selection_df: DataFrame,
    spec: SeriesSpec = SUPPLY_SPEC,
    models: Sequence[ForecastModel] = ALL_MODELS,
) -> DataFrame:
    """Return scores per series and candidate from `select_models`. Calibration is set only for the selected model."""
    residuals = _dispatch_by_model_sql(
        "c.model", models, lambda model: model.residuals(training_fit(model), "train")
    )
    diagnostics_struct = f"""named_struct(
        'candidate', c,
        'insample_rmse', {root_mean_square(residuals)},
        'selected', c.model = winner.model)"""
    return selection_df.selectExpr(
        "*", f"inline(transform(candidates, c -> {diagnostics_struct}))"
    ).selectExpr(
        *spec.key_columns,
        "candidate.model",
        "holdout_points",
        "candidate.holdout_rmse",
        "insample_rmse",
        "size(candidate.warnings) AS warning_count",
        "candidate.penalty AS warning_penalty",
        "array_join(array_distinct(candidate.warnings), ' | ') AS warning_text",
        "candidate.score AS selection_score",
        "selected",
        "IF(selected, calibration_addon, NULL) AS calibration_addon",
        "IF(selected, calibration_source, NULL) AS calibration_source",
    )


def auto_forecast(
    panel: DataFrame,
    spec: SeriesSpec = SUPPLY_SPEC,
    horizon: int = DEFAULT_HORIZON,
    models: Sequence[ForecastModel] = ALL_MODELS,
) -> DataFrame:
    """Forecast every series of a panel with its best backtested model and a calibrated, non-negative interval."""
    return forecast_selected(
        select_models(build_series(panel, spec), models), spec, horizon, models
    )
