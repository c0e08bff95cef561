"""Queries that forecast the staffing panel's time series and evaluate model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.layout import MODEL_INPUT_REQUIRED_COLUMNS
from staffscope.operators.forecasting import evaluation, holt, selection
from staffscope.operators.forecasting.model import forecast_with_model
from staffscope.operators.forecasting.series import (
    DEFAULT_HORIZON,
    build_series,
    explode_points_with_split,
    prepare_model_input,
)
from staffscope.operators.forecasting.trend import LINEAR, QUADRATIC
from staffscope.operators.forecasting.weight_search import (
    DEFAULT_ALPHA,
    DEFAULT_BETA,
    find_pooled_weights,
)
from staffscope.plans.model import DIAGNOSTICS, FORECAST
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import read_table
from staffscope.workspace import materialize

COVERAGE_REPORT = "reports/interval_coverage"
COVERAGE_CUTOFF = 2020


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staffing_panel")


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_series(_read_panel(spark, data_dir))


def auto_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Write each series' forecast from its best backtested model, with calibrated, non-negative intervals."""
    forecast = selection.auto_forecast(_read_panel(spark, data_dir), horizon=horizon)
    return OutputFolder.at(spark, output).write(FORECAST, forecast)


def auto_forecast_trends_only(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Run the automatic forecast with only the linear and quadratic models.

    These models are easier to explain and run entirely in the JVM.
    """
    return selection.auto_forecast(
        _read_panel(spark, data_dir), horizon=horizon, models=selection.TREND_MODELS
    )


def forecast_without_profession(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Run the automatic forecast on each region's total workforce, labeled with the default profession."""
    return selection.auto_forecast(
        prepare_model_input(
            _read_panel(spark, data_dir).select(*MODEL_INPUT_REQUIRED_COLUMNS)
        ),
        horizon=horizon,
    )


def model_diagnostics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the score of every candidate model for each series, to explain the model selection."""
    diagnostics = selection.model_diagnostics(
        selection.select_models(_load_series(spark, data_dir))
    )
    return OutputFolder.at(spark, output).write(DIAGNOSTICS, diagnostics)


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and gaps of each series, including series that are too short to forecast."""
    return evaluation.check_series_eligibility(_read_panel(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly points of each eligible series, with the latest points labeled as the test set."""
    return explode_points_with_split(_load_series(spark, data_dir))


def backtest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each candidate model on the training set and return its predictions for the test set."""
    return evaluation.backtest_candidates(_load_series(spark, data_dir))


def forecast_linear(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each series with a linear trend and 95% prediction intervals."""
    return forecast_with_model(_load_series(spark, data_dir), LINEAR, horizon=horizon)


def forecast_quadratic(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each series with a quadratic trend and 95% prediction intervals."""
    return forecast_with_model(
        _load_series(spark, data_dir), QUADRATIC, horizon=horizon
    )


def holt_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fitting Holt level and trend smoothing weights for each series."""
    return holt.fit_holt_parameters(_load_series(spark, data_dir))


def pooled_holt_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pair of Holt smoothing weights per profession, pooling its series because each one is short."""
    return find_pooled_weights(
        build_series(_read_panel(spark, data_dir), min_points=holt.HOLT.min_points),
        ["profession"],
    )


def forecast_holt(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast each series with Holt's linear method, using smoothing weights fitted per series."""
    detail_columns = ("step", "sigma", "fit.alpha", "fit.beta")
    return forecast_with_model(
        _load_series(spark, data_dir),
        holt.HOLT,
        horizon=horizon,
        details=detail_columns,
    )


def forecast_holt_fixed(
    spark: SparkSession,
    data_dir: str,
    alpha: float = DEFAULT_ALPHA,
    beta: float = DEFAULT_BETA,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast each series with Holt's linear method, using the given smoothing weights."""
    model = holt.Holt(weights=(alpha, beta))
    return forecast_with_model(
        _load_series(spark, data_dir), model, horizon=horizon, details=("step", "sigma")
    )


def fit_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Holt fits that raised a warning or failed, with their messages."""
    return evaluation.get_fit_warnings(_load_series(spark, data_dir))


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return model errors by forecast step across all origins, a more robust comparison than a single holdout."""
    return evaluation.rolling_origin_backtest(
        _load_series(spark, data_dir), horizon=horizon
    )


def interval_coverage_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: int = COVERAGE_CUTOFF,
) -> DataFrame:
    """Check whether later observations fall within the intervals forecast at `cutoff`, and write coverage per step."""
    coverage = materialize(
        evaluation.evaluate_interval_coverage(_load_series(spark, data_dir), cutoff)
    )
    OutputFolder.at(spark, output).write(
        COVERAGE_REPORT, evaluation.summarize_coverage_by_step(coverage)
    )
    return coverage


def interval_coverage_by_step(
    spark: SparkSession, data_dir: str, cutoff: int = COVERAGE_CUTOFF
) -> DataFrame:
    """Return the empirical interval coverage for each forecast step, alongside the 95% target."""
    return evaluation.summarize_coverage_by_step(
        evaluation.evaluate_interval_coverage(_load_series(spark, data_dir), cutoff)
    )


def model_selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per profession, how often each model is selected and its typical holdout error when selected."""
    return evaluation.summarize_model_selection(
        selection.select_models(_load_series(spark, data_dir)), ["profession"]
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the linear model's holdout errors per profession.

    Pooling gives a more stable margin than the few errors available for a single series.
    """
    quantiles = {"error_p50": 0.5, "error_p90": 0.9, "error_p99": 0.99}
    return evaluation.compute_holdout_error_quantiles(
        _load_series(spark, data_dir), ["profession"], quantiles
    )
