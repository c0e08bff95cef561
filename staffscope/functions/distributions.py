"""Student's t and F distribution functions, which Spark SQL does not provide."""

from __future__ import annotations

import math
import sys
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.functions.formulas import literal

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERVAL_LEVEL = 0.95
NORMAL_CRITICAL = 1.959963984540054
MIN_P_VALUE = 2e-16

_MAX_TABULATED_DF = 120


def _stirling_remainder(z: np.ndarray) -> np.ndarray:
    """Compute the error term of Stirling's approximation to log-gamma."""
    z_capped = np.minimum(z, 15.0)
    direct = (
        np.vectorize(math.lgamma, otypes=[float])(z_capped)
        - (z_capped - 0.5) * np.log(z_capped)
        + z_capped
    )
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return np.where(z < 15, direct - 0.5 * math.log(2 * math.pi), series)


def _beta_weight(f: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute x^a (1 - x)^b / B(a, b) at x = a / (a + b f). Numerically stable even for a and b in the billions."""
    n = a + b
    remainder = _stirling_remainder(n) - _stirling_remainder(a) - _stirling_remainder(b)
    return np.sqrt(a * b / (2 * math.pi * n)) * np.exp(
        b * np.log(f) - n * np.log1p(b * (f - 1) / n) + remainder
    )


def _beta_continued_fraction(f: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta function's continued fraction (DiDonato and Morris 1992) for f >= 1."""
    x = a / (a + b * f)
    lambda_ = b * x * (f - 1)
    value = a * (lambda_ + 1) / (a + 1)
    lentz_c, lentz_d = value, np.zeros_like(value)
    converged = np.zeros(value.shape, dtype=bool)
    for m in count(1):
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        denominator = (
            m + common_term + (a + m) * (lambda_ + 1 + m * (2 - x)) / (a + 2 * m + 1)
        )
        lentz_c = denominator + numerator / lentz_c
        lentz_d = 1 / (denominator + numerator * lentz_d)
        value = np.where(converged, value, value * lentz_c * lentz_d)
        converged |= ~(np.abs(lentz_c * lentz_d - 1) > 1e-15)
        if converged.all():
            return value


def f_upper_tail(
    f: np.ndarray, model_df: np.ndarray, residual_df: np.ndarray
) -> np.ndarray:
    """Compute the F distribution's survival function, P(F > f). NaN inputs propagate to the result."""
    f = np.clip(f, 1e-200, 1e200)
    use_complement = f < 1
    f = np.where(use_complement, 1 / f, f)
    a = np.where(use_complement, model_df, residual_df) / 2
    b = np.where(use_complement, residual_df, model_df) / 2
    with np.errstate(invalid="ignore"):
        tail = _beta_weight(f, a, b) / _beta_continued_fraction(f, a, b)
    return np.where(use_complement, 1 - tail, tail)


def _p_values(f: pa.Array, model_df: pa.Array, residual_df: pa.Array) -> pa.Array:
    tail = f_upper_tail(
        *[
            argument.to_numpy(zero_copy_only=False)
            for argument in (f, model_df, residual_df)
        ]
    )
    return pa.array(np.where(tail < MIN_P_VALUE, 0.0, tail), mask=np.isnan(tail))


def f_p_value(f: Column, model_df: Column, residual_df: Column) -> Column:
    """Return the upper-tail p-value of an F statistic. Values below `MIN_P_VALUE` are reported as 0."""
    degrees_of_freedom = [
        F.when(dof > 0, dof.cast("double")) for dof in (model_df, residual_df)
    ]
    return F.arrow_udf(_p_values, "double")(f, *degrees_of_freedom)


def t_p_value(t: Column, residual_df: Column) -> Column:
    """Return the two-sided p-value of a t statistic, using the fact that its square is F-distributed."""
    return f_p_value(t * t, F.lit(1), residual_df)


def _expansion_coefficients() -> list[float]:
    """Return the coefficients of the critical t value's expansion in powers of 1 / dof (Abramowitz and Stegun 26.7.5)."""
    z = NORMAL_CRITICAL
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _tabulated_critical_values() -> tuple[float, ...]:
    """Compute critical t values for small degrees of freedom, where the expansion needs refining by Newton's method."""
    dof = np.arange(1.0, _MAX_TABULATED_DF + 1)
    ones = np.ones_like(dof)
    t = np.polynomial.polynomial.polyval(1 / dof, _expansion_coefficients())
    for _ in range(6):
        density = _beta_weight(t * t, dof / 2, ones / 2) / t
        t = t + (f_upper_tail(t * t, ones, dof) - (1 - INTERVAL_LEVEL)) / (2 * density)
    return tuple(t.tolist())


def t_critical(dof: str) -> str:
    """Build a SQL expression for the two-sided 95% critical t value, which is null if `dof` is less than 1."""
    table = ", ".join(map(literal, _tabulated_critical_values()))
    expansion = " + ".join(
        f"{literal(coef)} / pow({dof}, {power})"
        for power, coef in enumerate(_expansion_coefficients())
    )
    return f"IF({dof} > {_MAX_TABULATED_DF}, {expansion}, get(array({table}), int({dof}) - 1))"
