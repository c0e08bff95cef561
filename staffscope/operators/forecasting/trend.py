"""Least-squares linear and quadratic trend models with classical prediction intervals.

Powers of a year near 2000 are nearly collinear, so the fit uses an orthogonal basis instead: the centred period d,
and the quadratic term d * (d - skew) - mean(d^2). The quadratic model is then the linear model plus one term, so
a single pass over the points fits both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staffscope.functions.distributions import t_critical
from staffscope.functions.formulas import bind, scan_array, sum_of_squares
from staffscope.operators.forecasting.model import ForecastModel

# The fit needs only the sums of powers of u (the offset from the first period) and their products with the value y.
_OFFSET_POINTS_SQL = "transform(fitted, p -> named_struct('u', double(p.period) - fitted[0].period, 'y', p.value))"
_INITIAL_SUMS_SQL = "named_struct('n', 0D, 'u', 0D, 'u2', 0D, 'u3', 0D, 'u4', 0D, 'y', 0D, 'uy', 0D, 'u2y', 0D)"
_UPDATE_SUMS_SQL = """named_struct(
    'n', state.n + 1,
    'u', state.u + item.u,
    'u2', state.u2 + item.u * item.u,
    'u3', state.u3 + item.u * item.u * item.u,
    'u4', state.u4 + item.u * item.u * item.u * item.u,
    'y', state.y + item.y,
    'uy', state.uy + item.u * item.y,
    'u2y', state.u2y + item.u * item.u * item.y)"""

# Centred sums of squares and cross products for u, w = u^2 and y.
_CENTRED_SUMS_SQL = """named_struct(
    'uu', s.u2 - s.u * s.u / s.n,
    'uw', s.u3 - s.u * s.u2 / s.n,
    'ww', s.u4 - s.u2 * s.u2 / s.n,
    'uy', s.uy - s.u * s.y / s.n,
    'wy', s.u2y - s.u2 * s.y / s.n)"""

_COEFFICIENTS_SQL = """named_struct(
    'n', s.n,
    'centre', fitted[0].period + s.u / s.n,
    'skew', try_divide(c.uw, c.uu) - 2 * s.u / s.n,
    'distance_squares', c.uu,
    'bend_squares', c.ww - try_divide(c.uw * c.uw, c.uu),
    'mean', s.y / s.n,
    'slope', try_divide(c.uy, c.uu),
    'curvature', try_divide(c.wy * c.uu - c.uw * c.uy, c.ww * c.uu - c.uw * c.uw))"""

_SOLVE_SQL = f"s -> {bind('c', _CENTRED_SUMS_SQL, _COEFFICIENTS_SQL)}"


@dataclass(frozen=True)
class PolynomialTrend(ForecastModel):
    """A polynomial trend of degree 1 or 2. It regresses on the period, so it accounts for gaps in a series."""

    name: str
    degree: int
    min_points: int
    family = "trend"

    def with_fit(self, series: DataFrame, points: str, output_col: str) -> DataFrame:
        fit = f"aggregate({_OFFSET_POINTS_SQL}, {_INITIAL_SUMS_SQL}, (state, item) -> {_UPDATE_SUMS_SQL}, {_SOLVE_SQL})"
        return series.selectExpr("*", f"{bind('fitted', points, fit)} AS {output_col}")

    def running_fits(self, points: str, min_train_size: int) -> str:
        running_sums = scan_array(
            _OFFSET_POINTS_SQL, _INITIAL_SUMS_SQL, _UPDATE_SUMS_SQL
        )
        return bind(
            "fitted",
            points,
            f"transform(slice({running_sums}, {min_train_size + 1}, size(fitted)), {_SOLVE_SQL})",
        )

    def _basis(self, fit: str, period: str) -> list[tuple[str, str, str]]:
        """Return SQL for each basis term as (value at `period`, coefficient, sum of squares)."""
        linear_basis = f"({period} - {fit}.centre)"
        quadratic_basis = f"({linear_basis} * ({linear_basis} - {fit}.skew) - {fit}.distance_squares / {fit}.n)"
        linear_term = (linear_basis, f"{fit}.slope", f"{fit}.distance_squares")
        quadratic_term = (quadratic_basis, f"{fit}.curvature", f"{fit}.bend_squares")
        return [linear_term, quadratic_term][: self.degree]

    def _degrees_of_freedom(self, fit: str) -> str:
        return f"({fit}.n - {self.degree + 1})"

    def prediction(self, fit: str, period: str, step: str) -> str:
        terms = [
            f"{coefficient} * {value}"
            for value, coefficient, _ in self._basis(fit, period)
        ]
        return f"({fit}.mean + {' + '.join(terms)})"

    def residuals(self, fit: str, points: str) -> str:
        return f"transform({points}, p -> p.value - {self.prediction(fit, 'p.period', '0')})"

    def spread(self, fit: str, points: str) -> str:
        return f"sqrt(try_divide({sum_of_squares(self.residuals(fit, points))}, {self._degrees_of_freedom(fit)}))"

    def critical_value(self, fit: str) -> str:
        return t_critical(self._degrees_of_freedom(fit))

    def spread_growth(self, fit: str, period: str, step: str) -> str:
        leverages = [
            f"try_divide(pow({value}, 2), {sum_sq})"
            for value, _, sum_sq in self._basis(fit, period)
        ]
        return f"sqrt(1 + 1 / {fit}.n + {' + '.join(leverages)})"


LINEAR = PolynomialTrend("linear", degree=1, min_points=4)
QUADRATIC = PolynomialTrend("quadratic", degree=2, min_points=5)
