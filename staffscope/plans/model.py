"""Modelling job that builds a regression, a forecast with diagnostics, and chart data from a panel."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from staffscope.operators import dashboard
from staffscope.operators.forecasting.selection import (
    forecast_selected,
    model_diagnostics,
    select_models,
)
from staffscope.operators.forecasting.series import (
    DEFAULT_HORIZON,
    build_series,
    prepare_model_input,
    validate_horizon,
)
from staffscope.operators.regression.one_way import RegressionFit, fit_regression
from staffscope.operators.tables import select_columns
from staffscope.plans.draft import StagedOutput
from staffscope.session import in_parallel
from staffscope.sources.outputs import OutputFolder
from staffscope.workspace import materialize, scratch

COEFFICIENTS = "reports/regression_coefficients"
FIT_STATISTICS = "reports/regression_fit_statistics"
PREDICTIONS = "reports/regression_predictions"
FORECAST = "reports/forecast"
DIAGNOSTICS = "reports/model_diagnostics"
SUPPLY_TREND = "charts/supply_trend"
SUPPLY_VS_POPULATION = "charts/supply_vs_population"
OUTPUT_TABLES = (
    COEFFICIENTS,
    FIT_STATISTICS,
    PREDICTIONS,
    FORECAST,
    DIAGNOSTICS,
    SUPPLY_TREND,
    SUPPLY_VS_POPULATION,
)

REGRESSION_NOTICE = "reports/regression_notice.txt"
RUN_STATUS = "reports/model_status.txt"

_PREDICTION_COLUMNS = (
    "line_no",
    "workforce_supply",
    "year",
    "region",
    "population",
    "demand_indicator",
    "predicted_supply",
    "lwr",
    "upr",
)


def run_models(
    panel: DataFrame, out: OutputFolder, horizon: int = DEFAULT_HORIZON
) -> None:
    """Fit the models on a panel and overwrite all `OUTPUT_TABLES`. Empty tables are written with their schema only.

    The status file is set to 'completed' only after all other outputs are written. The panel is scanned several
    times, a few columns at a time, so materialize it first if it comes from CSV.
    """
    with scratch(out.spark):
        stage_models(panel, out, horizon).publish()


def stage_models(
    panel: DataFrame, out: OutputFolder, horizon: int = DEFAULT_HORIZON
) -> StagedOutput:
    """Fit the regression, select a model for each series, and stage the outputs described in `run_models`."""
    validate_horizon(horizon)
    panel = prepare_model_input(panel)
    fit, forecasts, charts = in_parallel(
        out.spark,
        partial(fit_regression, panel),
        partial(_build_forecast_tables, panel, horizon),
        partial(_build_chart_tables, panel),
    )

    def publish() -> None:
        out.write_note(RUN_STATUS, "running")
        in_parallel(
            out.spark,
            *[
                partial(out.write, name, table)
                for name, table in (forecasts | charts).items()
            ],
            lambda: _publish_fitted_rows(panel, fit, out),
            lambda: out.write(COEFFICIENTS, fit.coefficients()),
        )
        out.write_note(RUN_STATUS, "completed")

    return StagedOutput(publish)


def _build_forecast_tables(panel: DataFrame, horizon: int) -> dict[str, DataFrame]:
    selected_models = materialize(select_models(build_series(panel)).drop("test"))
    return {
        FORECAST: forecast_selected(selected_models, horizon=horizon),
        DIAGNOSTICS: model_diagnostics(selected_models),
    }


def _build_chart_tables(panel: DataFrame) -> dict[str, DataFrame]:
    trend = dashboard.compute_trend_totals(dashboard.filter_modelled_rows(panel))
    return {
        SUPPLY_TREND: trend,
        SUPPLY_VS_POPULATION: dashboard.supply_vs_population(panel),
    }


def publish_predictions(out: OutputFolder, fitted_rows: DataFrame) -> DataFrame:
    """Write the fitted rows with their confidence bounds, including `line_no` if the panel has it."""
    return out.write(
        PREDICTIONS, select_columns(fitted_rows, _PREDICTION_COLUMNS, missing_ok=True)
    )


def _publish_fitted_rows(
    panel: DataFrame, fit: RegressionFit, out: OutputFolder
) -> None:
    fitted_rows = materialize(fit.fitted_rows(panel))
    in_parallel(
        out.spark,
        lambda: out.write(FIT_STATISTICS, fit.fit_statistics(fitted_rows)),
        lambda: publish_predictions(out, fitted_rows),
    )
    insufficient_rows_message = (
        f"Not enough rows: the regression needs {fit.spec.min_rows} complete ones."
    )
    out.write_note(
        REGRESSION_NOTICE,
        "The regression was fitted." if fit.model_count else insufficient_rows_message,
    )
