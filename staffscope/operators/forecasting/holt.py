"""Level-and-trend exponential smoothing (Holt 1957), without seasonality.

Points are treated as consecutive, ignoring gaps between periods. Smoothing starts at the second point,
with its value as the initial level and the first difference as the initial trend.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.functions.distributions import NORMAL_CRITICAL
from staffscope.functions.formulas import (
    bind,
    literal,
    scan_array,
    sample_stddev,
    sum_of_squares,
)
from staffscope.operators.forecasting.model import ForecastModel
from staffscope.operators.forecasting.series import SUPPLY_SPEC, SeriesSpec
from staffscope.operators.forecasting.weight_search import (
    DEFAULT_ALPHA,
    DEFAULT_BETA,
    find_best_weights,
)

# A residual stddev below NEGLIGIBLE_SPREAD cannot estimate uncertainty; MIN_SPREAD prevents zero-width intervals.
NEGLIGIBLE_SPREAD = 1e-9
MIN_SPREAD = 1e-6

OVERFLOW_WARNING = "the squared error overflows for some weights"
EXACT_FIT_NOTE = "the series is exactly straight, so any weights fit"


@dataclass(frozen=True)
class Holt(ForecastModel):
    """Holt's linear trend model, with fixed (alpha, beta) `weights` or, if omitted, weights optimised per series.

    By default, residuals compare each fitted value with the previous observation, because the published intervals
    depend on that convention. Set `aligned_residuals` to use standard one-step-ahead errors instead.
    """

    name: str = "holt_winters"
    weights: tuple[float, float] | None = None
    aligned_residuals: bool = False
    min_points = 5

    def __post_init__(self) -> None:
        if self.weights and not all(0 <= weight <= 1 for weight in self.weights):
            raise InputError(
                f"Smoothing weights must lie between 0 and 1, not {self.weights}"
            )

    @property
    def family(self) -> str:
        return self.name

    def _given_weights(self) -> str:
        alpha, beta = map(literal, self.weights)
        return f"named_struct('alpha', {alpha}, 'beta', {beta}, 'undetermined', false, 'overflowed', false)"

    @staticmethod
    def _states(points: str, weights: str) -> str:
        """Return SQL for the array of (level, trend) states, one per point from the second onwards."""
        next_state = f"""named_struct(
            'level', state.level + state.trend + {weights}.alpha * error,
            'trend', state.trend + {weights}.alpha * {weights}.beta * error)"""
        update_expr = bind("error", "item - (state.level + state.trend)", next_state)
        initial_state = "named_struct('level', ys[1], 'trend', ys[1] - ys[0])"
        return bind(
            "ys",
            f"({points}).value",
            scan_array("slice(ys, 3, size(ys))", initial_state, update_expr),
        )

    def with_fit(self, series: DataFrame, points: str, output_col: str) -> DataFrame:
        weights = (
            F.expr(self._given_weights())
            if self.weights
            else find_best_weights(F.expr(f"({points}).value"))
        )
        fit = f"""IF(history IS NULL, NULL, named_struct(
            'alpha', _weights.alpha,
            'beta', _weights.beta,
            'level', element_at(history, -1).level,
            'trend', element_at(history, -1).trend,
            'fitted', transform(slice(history, 1, size(history) - 1), past -> past.level + past.trend),
            'warnings', IF(_weights.overflowed, array('{OVERFLOW_WARNING}'), array()),
            'notes', IF(_weights.undetermined, array('{EXACT_FIT_NOTE}'), array())))"""
        fitted_df = series.withColumn("_weights", weights).selectExpr(
            "*",
            f"{bind('history', self._states(points, '_weights'), fit)} AS {output_col}",
        )
        return fitted_df.drop("_weights")

    def running_fits(self, points: str, min_train_size: int) -> str:
        if not self.weights:
            raise InputError(
                "Smoothing from every origin in one pass needs fixed weights"
            )
        return f"slice({self._states(points, self._given_weights())}, {min_train_size - 1}, size({points}))"

    def prediction(self, fit: str, period: str, step: str) -> str:
        return f"({fit}.level + {step} * {fit}.trend)"

    def residuals(self, fit: str, points: str) -> str:
        observed = f"{points}[place + {2 if self.aligned_residuals else 1}].value"
        return f"transform({fit}.fitted, (expected, place) -> {observed} - expected)"

    def spread(self, fit: str, points: str) -> str:
        fallback = (
            f"greatest({sample_stddev(f'{points}.value')}, {literal(MIN_SPREAD)})"
        )
        residual_stddev = sample_stddev(self.residuals(fit, points))
        return bind(
            "measured",
            residual_stddev,
            f"IF(measured < {literal(NEGLIGIBLE_SPREAD)}, {fallback}, measured)",
        )

    def critical_value(self, fit: str) -> str:
        return f"{literal(NORMAL_CRITICAL)}"

    def spread_growth(self, fit: str, period: str, step: str) -> str:
        return f"sqrt({step})"

    def warnings(self, fit: str) -> str:
        return f"{fit}.warnings"

    def notes(self, fit: str) -> str:
        return f"{fit}.notes"


HOLT = Holt()
HOLT_FIXED = Holt("holt_fixed", weights=(DEFAULT_ALPHA, DEFAULT_BETA))


def fit_holt_parameters(series: DataFrame, spec: SeriesSpec = SUPPLY_SPEC) -> DataFrame:
    """Return each series' optimal smoothing weights, with the resulting SSE and final level and trend."""
    model = Holt(aligned_residuals=True)
    return model.with_fit(
        series.filter(f"size(points) >= {model.min_points}"), "points", "fit"
    ).selectExpr(
        *spec.key_columns,
        "size(points) AS points",
        "fit.alpha",
        "fit.beta",
        f"{sum_of_squares(model.residuals('fit', 'points'))} AS sse",
        "fit.level",
        "fit.trend",
    )
