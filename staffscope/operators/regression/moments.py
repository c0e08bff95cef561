"""Sufficient statistics for regression, and a slope solver built from column expressions.

Variables are indexed as columns `x0`, `x1`, and so on, with the predictors first and the target last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.formulas import literal
from staffscope.functions.names import quote_identifiers

# A predictor is dropped as collinear when earlier predictors leave at most this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RegressionSpec:
    """Specification for regressing `target` on `time`, `covariates` and fixed effects for `effect`, per `by` group."""

    target: str = "workforce_supply"
    time: str = "year"
    covariates: tuple[str, ...] = ("population", "demand_indicator")
    effect: str = "region"
    by: tuple[str, ...] = ()
    min_rows: int = 10
    prediction: str = "predicted_supply"

    @property
    def slopes(self) -> tuple[str, ...]:
        return (self.time, *self.covariates)

    @property
    def variables(self) -> tuple[str, ...]:
        return (*self.slopes, self.target)


POOLED_SPEC = RegressionSpec()


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the upper-triangle indices, including the diagonal, of a `size` by `size` matrix."""
    return list(combinations_with_replacement(range(size), 2))


def matrix_entry_name(i: int, j: int, prefix: str = "product") -> str:
    """Return the column name for entry (i, j) of a symmetric matrix."""
    return f"{prefix}{min(i, j)}_{max(i, j)}"


def compute_group_moments(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Compute each group's row count `n`, variable means `mean<i>` and centred cross-products.

    A variable that is constant within a group gets cross-products of exactly zero rather than rounding error.
    """
    summary_df = df.groupBy(*quote_identifiers(keys)).agg(
        F.expr("count(*) AS n"),
        *[F.expr(f"avg(x{i}) AS mean{i}") for i in range(size)],
        *[F.expr(f"max(x{i}) > min(x{i}) AS varies{i}") for i in range(size)],
        *[
            F.expr(f"covar_pop(x{i}, x{j}) AS {matrix_entry_name(i, j)}")
            for i, j in upper_triangle_indices(size)
        ],
    )
    product_exprs = [
        f"IF(varies{i} AND varies{j}, n * {matrix_entry_name(i, j)}, 0D) AS {matrix_entry_name(i, j)}"
        for i, j in upper_triangle_indices(size)
    ]
    return summary_df.selectExpr(
        *quote_identifiers(keys),
        "n",
        *[f"mean{i}" for i in range(size)],
        *product_exprs,
    )


def solve_slopes(moments_df: DataFrame, num_slopes: int) -> DataFrame:
    """Solve each row's normal equations with the sweep operator (Goodnight 1979).

    Each input row holds the cross-products and `scale<i>`, each predictor's variance for the collinearity check.
    The cross-products are replaced by `slope<i>`, `kept<i>` and the `inverse` matrix.
    A dropped slope has `kept<i>` false and is set to zero, as are its row and column of the inverse.
    """
    matrix_entries = {
        matrix_entry_name(i, j): (i, j)
        for i, j in upper_triangle_indices(num_slopes + 1)
    }
    passthrough_cols = [
        name for name in moments_df.columns if name not in matrix_entries
    ]
    swept_df = moments_df
    for k in range(num_slopes):
        is_valid_pivot = f"{matrix_entry_name(k, k)} > {literal(COLLINEARITY_TOLERANCE)} * scale{k} AND scale{k} > 0"
        reciprocal = f"IF({is_valid_pivot}, 1 / {matrix_entry_name(k, k)}, 0D)"
        sweep_exprs = [
            f"{_swept_entry_sql(i, j, k, reciprocal)} AS {name}"
            for name, (i, j) in matrix_entries.items()
        ]
        swept_df = swept_df.selectExpr(
            *quote_identifiers(passthrough_cols),
            f"{is_valid_pivot} AS kept{k}",
            *sweep_exprs,
        )
        passthrough_cols.append(f"kept{k}")
    return swept_df.selectExpr(
        *quote_identifiers(passthrough_cols),
        *[f"{matrix_entry_name(i, num_slopes)} AS slope{i}" for i in range(num_slopes)],
        *[
            f"-{matrix_entry_name(i, j)} AS {matrix_entry_name(i, j, 'inverse')}"
            for i, j in upper_triangle_indices(num_slopes)
        ],
    )


def _swept_entry_sql(i: int, j: int, pivot: int, reciprocal: str) -> str:
    if i == j == pivot:
        return f"-{reciprocal}"
    if pivot in (i, j):
        return f"{matrix_entry_name(i, j)} * {reciprocal}"
    return f"{matrix_entry_name(i, j)} - {matrix_entry_name(i, pivot)} * {matrix_entry_name(pivot, j)} * {reciprocal}"


def weighted_sum_sql(offsets: Sequence[str]) -> str:
    """Build SQL for the dot product of the slopes and `offsets`."""
    return (
        "("
        + " + ".join(f"slope{i} * ({offset})" for i, offset in enumerate(offsets))
        + ")"
    )


def slope_variance_sql(offsets: Sequence[str]) -> str:
    """Build SQL for the variance of `weighted_sum_sql`, in units of the residual variance."""
    terms = [
        f"{1 if i == j else 2} * {matrix_entry_name(i, j, 'inverse')} * ({offsets[i]}) * ({offsets[j]})"
        for i, j in upper_triangle_indices(len(offsets))
    ]
    return "(" + " + ".join(terms) + ")"
