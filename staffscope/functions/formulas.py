"""Spark SQL expression builders for numbers and for short numeric arrays that each hold one time series.

These functions take and return SQL strings. The forecasting expressions are deeply nested, and Spark parses a single
string much faster than it builds the same expression tree from hundreds of `Column` calls.
"""

from __future__ import annotations

import math


def literal(number: float) -> str:
    """Format a number as a SQL double literal. Spark would parse an unsuffixed literal as a decimal."""
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def bind(name: str, value: str, body: str) -> str:
    """Build a let binding that evaluates `value` once and exposes it to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def finite(number: str) -> str:
    """Build a finiteness check that is false for NaN and infinite values, and null for null input."""
    return f"abs({number}) < double('inf')"


def scan_array(values: str, initial: str, step: str) -> str:
    """Return all states of a fold, starting with `initial`. `step` computes the next state from `state` and `item`."""
    next_state = bind("state", "element_at(states, -1)", step)
    return f"aggregate({values}, array({initial}), (states, item) -> array_append(states, {next_state}))"


def sum_of_squares(values: str) -> str:
    """Sum the squared array elements."""
    return f"aggregate({values}, 0D, (squares, x) -> squares + x * x)"


def root_mean_square(values: str) -> str:
    """Compute the root mean square of an array, or null if it is empty."""
    return bind("xs", values, f"sqrt(try_divide({sum_of_squares('xs')}, size(xs)))")


def sample_stddev(values: str) -> str:
    """Compute the sample standard deviation in two passes, so that a constant array gives zero, not rounding error."""
    mean = "try_divide(aggregate(xs, 0D, (summed, x) -> summed + x), size(xs))"
    sum_sq_deviations = bind(
        "mean",
        mean,
        "aggregate(xs, 0D, (squares, x) -> squares + (x - mean) * (x - mean))",
    )
    return bind("xs", values, f"sqrt(try_divide({sum_sq_deviations}, size(xs) - 1))")


def interpolated_quantile(values: str, quantile: float) -> str:
    """Compute a quantile of an array using linear interpolation, or null if the array is empty."""
    lower = "get(xs, int(floor(place)))"
    upper = "get(xs, int(ceil(place)))"
    interpolated = f"{lower} + (place - floor(place)) * ({upper} - {lower})"
    return bind(
        "xs",
        f"sort_array({values})",
        bind("place", f"{literal(quantile)} * (size(xs) - 1)", interpolated),
    )
