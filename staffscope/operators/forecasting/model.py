"""The forecast model interface and single-model forecasting."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from staffscope.functions.names import quote_identifier
from staffscope.operators.forecasting.series import (
    DEFAULT_HORIZON,
    SUPPLY_SPEC,
    SeriesSpec,
    explode_future_periods,
)


class ForecastModel(ABC):
    """Base class for forecast models, implemented as Spark SQL expressions over one row per series.

    Arguments are SQL expression strings: `points` is an array of (period, value) pairs, and `fit` is the struct that
    `with_fit` computed from those points.
    """

    name: str
    min_points: int
    # Models in the same family share a fit, so it is computed only once.
    family: str

    @abstractmethod
    def with_fit(self, series: DataFrame, points: str, output_col: str) -> DataFrame:
        """Add the fit struct as `output_col`, which is null where `points` is null."""

    @abstractmethod
    def running_fits(self, points: str, min_train_size: int) -> str:
        """Return SQL for the array of expanding-window fits from `min_train_size` points up, as input to `prediction`."""

    @abstractmethod
    def prediction(self, fit: str, period: str, step: str) -> str:
        """Return SQL for the point forecast at `period`, which is `step` steps after the last fitted point."""

    @abstractmethod
    def residuals(self, fit: str, points: str) -> str:
        """Return SQL for the array of in-sample residuals."""

    @abstractmethod
    def spread(self, fit: str, points: str) -> str:
        """Return SQL for the estimated standard deviation of the model's error term."""

    @abstractmethod
    def critical_value(self, fit: str) -> str:
        """Return SQL for the critical value of a two-sided 95% interval."""

    @abstractmethod
    def spread_growth(self, fit: str, period: str, step: str) -> str:
        """Return SQL for the factor that scales `spread` to the forecast standard error at `period` and `step`."""

    def warnings(self, fit: str) -> str:
        """Return SQL for the array of warnings raised during fitting."""
        return "CAST(array() AS array<string>)"

    def notes(self, fit: str) -> str:
        """Return SQL for the array of informational messages. Unlike warnings, they incur no selection penalty."""
        return "CAST(array() AS array<string>)"


def forecast_with_model(
    series: DataFrame,
    model: ForecastModel,
    spec: SeriesSpec = SUPPLY_SPEC,
    horizon: int = DEFAULT_HORIZON,
    details: tuple[str, ...] = (),
) -> DataFrame:
    """Fit one model to all points of each eligible series and forecast with its unclamped 95% prediction interval.

    `details` selects extra columns: `step`, `sigma`, or a field of the fit such as `fit.alpha`.
    """
    fitted_df = model.with_fit(
        series.filter(f"size(points) >= {model.min_points}"), "points", "fit"
    )
    with_sigma_df = fitted_df.selectExpr(
        "*",
        f"{model.spread('fit', 'points')} AS sigma",
        f"{model.critical_value('fit')} AS critical",
    )
    forecast_df = explode_future_periods(with_sigma_df, horizon).selectExpr(
        "*",
        f"{model.prediction('fit', 'period', 'step')} AS expected",
        f"critical * sigma * {model.spread_growth('fit', 'period', 'step')} AS margin",
    )
    return forecast_df.selectExpr(
        *spec.key_columns,
        f"period AS {quote_identifier(spec.time)}",
        f"expected AS {quote_identifier(spec.prediction)}",
        "expected - margin AS lower",
        "expected + margin AS upper",
        *details,
    )
