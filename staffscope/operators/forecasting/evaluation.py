"""Forecast model evaluation: eligibility, backtests, interval coverage, selection summaries and fit warnings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.aggregates import mean_error, rmse
from staffscope.functions.distributions import INTERVAL_LEVEL
from staffscope.functions.formulas import finite, sum_of_squares
from staffscope.functions.names import quote_identifiers, quote_identifier
from staffscope.operators.forecasting.holt import HOLT, HOLT_FIXED
from staffscope.operators.forecasting.model import ForecastModel
from staffscope.operators.forecasting.selection import (
    ALL_MODELS,
    fit_candidates,
    forecast_selected,
    select_models,
    training_fit,
)
from staffscope.operators.forecasting.series import (
    DEFAULT_HORIZON,
    MIN_POINTS,
    SUPPLY_SPEC,
    SeriesSpec,
    holdout_size_sql,
    validate_horizon,
)
from staffscope.operators.forecasting.trend import LINEAR, QUADRATIC
from staffscope.operators.joins import join_lookup
from staffscope.operators.quantiles import approximate_quantiles, exact_quantiles
from staffscope.operators.tables import drop_null_rows
from staffscope.workspace import materialize_with_metrics

# Candidate models, keyed by the label used in output column names.
CANDIDATE_LABELS = {"linear": LINEAR, "quadratic": QUADRATIC, "holt": HOLT}


def _candidate_count_sql(training_points: str) -> str:
    return " + ".join(
        f"int({training_points} >= {model.min_points})" for model in ALL_MODELS
    )


def check_series_eligibility(
    panel: DataFrame, spec: SeriesSpec = SUPPLY_SPEC
) -> DataFrame:
    """Return each series' length, time range, gaps and eligible model count. Series with no model are not forecast."""
    time_col = spec.time
    periods_df = drop_null_rows(panel, spec.keys).selectExpr(
        *spec.key_columns,
        f"IF({finite(quote_identifier(spec.value))}, {quote_identifier(time_col)}, NULL) AS period",
    )
    stats_df = (
        periods_df.distinct()
        .groupBy(*spec.key_columns)
        .agg(
            F.expr("int(count(period)) AS points"),
            F.expr("min(period) AS first"),
            F.expr("max(period) AS last"),
        )
        .selectExpr("*", f"{holdout_size_sql('points')} AS holdout_points")
    )
    return stats_df.selectExpr(
        *spec.key_columns,
        "points",
        f"first AS {quote_identifier(f'first_{time_col}')}",
        f"last AS {quote_identifier(f'last_{time_col}')}",
        f"coalesce(bigint(last) - first + 1 - points, 0) AS {quote_identifier(f'missing_{time_col}s')}",
        "holdout_points",
        f"{_candidate_count_sql('points - holdout_points')} AS candidate_count",
    )


def predict_holdout(
    series: DataFrame,
    models: Mapping[str, ForecastModel],
    spec: SeriesSpec = SUPPLY_SPEC,
    details: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per holdout point with its `actual` value and each model's out-of-sample `<label>_prediction`."""
    holdout_df = fit_candidates(series, list(models.values())).selectExpr(
        "*", "size(train) AS training_points", "posexplode(test) AS (place, point)"
    )
    prediction_exprs = []
    for label, model in models.items():
        prediction = model.prediction(
            training_fit(model), "point.period", "(place + 1)"
        )
        prediction_exprs.append(
            f"IF(training_points >= {model.min_points}, {prediction}, NULL) AS {label}_prediction"
        )
    return holdout_df.selectExpr(
        *spec.key_columns,
        f"point.period AS {quote_identifier(spec.time)}",
        "place + 1 AS step",
        "point.value AS actual",
        *prediction_exprs,
        *details,
    )


def backtest_candidates(series: DataFrame, spec: SeriesSpec = SUPPLY_SPEC) -> DataFrame:
    """Return every candidate's holdout predictions, with the smoothing weights fitted on the training set."""
    weight_cols = tuple(
        f"{training_fit(HOLT)}.{weight}" for weight in ("alpha", "beta")
    )
    return predict_holdout(series, CANDIDATE_LABELS, spec, weight_cols)


def compute_holdout_error_quantiles(
    series: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    model: ForecastModel = LINEAR,
    spec: SeriesSpec = SUPPLY_SPEC,
) -> DataFrame:
    """Compute approximate quantiles of a model's absolute holdout errors, pooled over the series in each group."""
    predictions_df = predict_holdout(series, {"model": model}, spec)
    errors_df = predictions_df.selectExpr(
        "*", "abs(actual - model_prediction) AS error"
    )
    return approximate_quantiles(errors_df, by, "error", quantiles).withColumnRenamed(
        "value_count", "error_count"
    )


def rolling_origin_backtest(
    series: DataFrame,
    spec: SeriesSpec = SUPPLY_SPEC,
    horizon: int = DEFAULT_HORIZON,
    models: Sequence[ForecastModel] = (LINEAR, QUADRATIC, HOLT_FIXED),
) -> DataFrame:
    """Compute error metrics per series, model and forecast step, over every origin where all models can be fitted.

    Fits are computed incrementally from running sums and states, so the cost per origin is independent of history length.
    """
    validate_horizon(horizon)
    min_train_size = max(model.min_points for model in models)
    fit_exprs = {
        training_fit(model): model.running_fits("points", min_train_size)
        for model in models
    }
    origins_df = (
        series.filter(f"size(points) > {min_train_size}")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in fit_exprs.items()])
        .selectExpr(
            *spec.key_columns,
            "points",
            f"posexplode(arrays_zip({', '.join(fit_exprs)})) AS (origin, fits)",
        )
    )
    next_points = f"slice(points, origin + {min_train_size + 1}, {horizon})"
    targets_df = origins_df.selectExpr(
        "*", f"posexplode({next_points}) AS (place, target)"
    )
    stack_args = ", ".join(
        f"'{model.name}', {model.prediction(f'fits.{training_fit(model)}', 'target.period', '(place + 1)')}"
        for model in models
    )
    actual = F.col("target.value")
    predicted = F.col("predicted")
    return (
        targets_df.selectExpr(
            "*", f"stack({len(models)}, {stack_args}) AS (model, predicted)"
        )
        .groupBy(*spec.key_columns, "model", F.expr("place + 1 AS step"))
        .agg(
            F.expr("int(count(*)) AS forecast_count"),
            rmse(actual, predicted).alias("rmse"),
            mean_error(actual, predicted).alias("mean_error"),
        )
    )


def evaluate_interval_coverage(
    series: DataFrame,
    cutoff: int,
    spec: SeriesSpec = SUPPLY_SPEC,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast from the points up to `cutoff` and flag whether each later observation is `covered` by its interval.

    Later observations are kept in a separate column that the models do not read, which avoids a join.
    """
    split_df = series.filter(
        f"try_element_at(points, {MIN_POINTS}).period <= {cutoff} AND element_at(points, -1).period > {cutoff}"
    ).selectExpr(
        *spec.key_columns,
        f"filter(points, p -> p.period <= {cutoff}) AS points",
        f"map_from_entries(filter(points, p -> p.period > {cutoff})) AS observed",
    )
    details = ("step", "try_element_at(observed, period) AS actual")
    forecast_df = forecast_selected(
        select_models(split_df), spec, horizon, details=details
    ).filter("actual IS NOT NULL")
    return forecast_df.selectExpr(
        *quote_identifiers([*spec.keys, spec.time, spec.prediction]),
        "lower",
        "upper",
        "step",
        "actual",
        "selected_model",
        "lower <= actual AND actual <= upper AS covered",
    )


def summarize_coverage_by_step(coverage_df: DataFrame) -> DataFrame:
    """Aggregate the output of `evaluate_interval_coverage` into empirical and target coverage per forecast step."""
    return coverage_df.groupBy("step").agg(
        F.expr("count(*) AS observations"),
        F.expr("avg(double(covered)) AS covered_share"),
        F.lit(INTERVAL_LEVEL).alias("interval_target"),
    )


def summarize_model_selection(selection_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize `select_models` output per group: selection counts by model and the selected models' median holdout RMSE."""
    group_cols = quote_identifiers(by)
    contested_expr = f"{_candidate_count_sql('size(train)')} > 1 AS contested"
    selected_df, metrics = materialize_with_metrics(
        selection_df.selectExpr(
            *group_cols, "winner.model", "winner.holdout_rmse", contested_expr
        ),
        rows=F.count("*"),
    )
    counts_df = (
        selected_df.filter("model IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS series_count"),
            F.expr("count_if(contested) AS contested_count"),
            *[
                F.expr(f"count_if(model = '{model.name}') AS {label}_wins")
                for label, model in CANDIDATE_LABELS.items()
            ],
        )
    )
    medians_df = exact_quantiles(
        selected_df, by, "holdout_rmse", {"median_holdout_rmse": 0.5}, metrics["rows"]
    )
    return join_lookup(counts_df, medians_df.drop("value_count"), by, "left")


def get_fit_warnings(
    series: DataFrame, spec: SeriesSpec = SUPPLY_SPEC, model: ForecastModel = HOLT
) -> DataFrame:
    """Return the fits that failed or produced warnings or notes, on either the training set or the full series.

    A 'failed' fit has non-finite errors and is excluded from model selection. A 'warned' fit is penalised during
    selection, while a 'noted' fit is not. `warning_text` contains the distinct warnings and notes.
    """
    eligible_df = series.filter(f"size(points) >= {model.min_points}")
    fitted_df = model.with_fit(fit_candidates(eligible_df, [model]), "points", "fit")
    fit_structs = ", ".join(
        f"""named_struct(
            'fitted_on', '{stage}',
            'point_count', size({points}),
            'failed', NOT {finite(sum_of_squares(model.residuals(fit, points)))},
            'warnings', {model.warnings(fit)},
            'messages', concat({model.warnings(fit)}, {model.notes(fit)}))"""
        for stage, points, fit in [
            ("training_points", "train", training_fit(model)),
            ("all_points", "points", "fit"),
        ]
    )
    flagged_df = fitted_df.selectExpr(
        *spec.key_columns, f"inline(array({fit_structs}))"
    ).filter("failed OR size(messages) > 0")
    return flagged_df.selectExpr(
        *spec.key_columns,
        "fitted_on",
        "point_count",
        "CASE WHEN failed THEN 'failed' WHEN size(warnings) > 0 THEN 'warned' ELSE 'noted' END AS status",
        "size(warnings) AS warning_count",
        "array_join(array_distinct(messages), ' | ') AS warning_text",
    )
