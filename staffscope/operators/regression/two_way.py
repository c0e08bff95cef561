"""Two-way fixed effects regression, whose residuals show staffing that is unusual for both region and profession."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError
from staffscope.functions.formulas import literal
from staffscope.functions.names import quote_identifiers, quote_identifier
from staffscope.operators.joins import join_lookup
from staffscope.operators.regression.moments import (
    POOLED_SPEC,
    RegressionSpec,
    matrix_entry_name,
    compute_group_moments,
    upper_triangle_indices,
    solve_slopes,
)
from staffscope.operators.regression.one_way import prepare_regression_input
from staffscope.operators.regression.second_effect import solve_level_effects
from staffscope.operators.tables import drop_null_rows
from staffscope.workspace import materialize, materialize_with_metrics


def compute_two_way_residuals(
    panel: DataFrame,
    second_effect: str = "profession",
    spec: RegressionSpec = POOLED_SPEC,
) -> DataFrame:
    """Return complete cases with their least-squares prediction and `residual`; empty if fewer than `spec.min_rows`.

    Region effects are absorbed by centring. The second effect is then solved for each variable and partialled
    out of the cross-products, leaving the usual small system of normal equations for the slopes.
    """
    if spec.by:
        raise InputError(
            "A regression with two sets of effects can't be fitted by group"
        )
    size = len(spec.variables)
    complete_df = drop_null_rows(
        prepare_regression_input(panel, spec), [second_effect, *spec.covariates]
    ).selectExpr(
        "*",
        f"{quote_identifier(spec.effect)} AS unit",
        f"{quote_identifier(second_effect)} AS level",
        *[
            f"double({quote_identifier(name)}) AS x{i}"
            for i, name in enumerate(spec.variables)
        ],
    )
    product_sums = {
        matrix_entry_name(i, j): F.sum(matrix_entry_name(i, j))
        for i, j in upper_triangle_indices(size)
    }
    units_df, within_moments = materialize_with_metrics(
        compute_group_moments(complete_df, ["unit"], size),
        rows=F.sum("n"),
        **product_sums,
    )
    if (within_moments["rows"] or 0) < spec.min_rows:
        return _with_predictions(
            complete_df.filter("false"), panel.columns, spec, "double(NULL)"
        )

    cells_df = materialize(_aggregate_cells(complete_df, units_df, size))
    levels_df = cells_df.groupBy("level").agg(
        F.expr("sum(n) AS level_n"),
        *[
            F.expr(f"sum(n * (cell_mean{i} - mean{i})) AS total{i}")
            for i in range(size)
        ],
    )
    effects_df = solve_level_effects(
        cells_df,
        levels_df,
        [within_moments[matrix_entry_name(i, i)] for i in range(size)],
    )
    slopes = _solve_within_slopes(within_moments, effects_df, size)

    level_terms_df = effects_df.selectExpr(
        "level", f"{_net_of_slopes_sql('effect', slopes)} AS level_term"
    )
    unit_terms_df = (
        join_lookup(cells_df, level_terms_df, ["level"])
        .groupBy("unit")
        .agg(
            F.expr(
                f"sum(n * ({_net_of_slopes_sql('cell_mean', slopes)} - level_term)) / sum(n) AS unit_term"
            )
        )
    )
    joined_df = join_lookup(
        join_lookup(complete_df, level_terms_df, ["level"]), unit_terms_df, ["unit"]
    )
    return _with_predictions(
        joined_df,
        panel.columns,
        spec,
        f"{_net_of_slopes_sql('x', slopes)} - level_term - unit_term",
    )


def _aggregate_cells(df: DataFrame, units_df: DataFrame, size: int) -> DataFrame:
    """Aggregate to one row per unit and level, with the row counts and means of both the cell and its unit."""
    unit_means_df = units_df.selectExpr(
        "unit", "n AS unit_n", *[f"mean{i}" for i in range(size)]
    )
    cell_means_df = df.groupBy("unit", "level").agg(
        F.expr("count(*) AS n"),
        *[F.expr(f"avg(x{i}) AS cell_mean{i}") for i in range(size)],
    )
    return join_lookup(cell_means_df, unit_means_df, ["unit"])


def _solve_within_slopes(
    within_moments: Mapping[str, float], effects_df: DataFrame, size: int
) -> list[float]:
    """Solve for the slopes after partialling the level effects out of the within-unit cross-products."""
    adjusted_moments_df = effects_df.selectExpr(
        *[
            f"{literal(within_moments[matrix_entry_name(i, j)])} - sum(total{i} * effect{j}) AS {matrix_entry_name(i, j)}"
            for i, j in upper_triangle_indices(size)
        ],
        *[
            f"{literal(within_moments[matrix_entry_name(i, i)])} AS scale{i}"
            for i in range(size)
        ],
    )
    return list(
        solve_slopes(adjusted_moments_df, size - 1)
        .select(*[f"slope{i}" for i in range(size - 1)])
        .first()
    )


def _net_of_slopes_sql(prefix: str, slopes: Sequence[float]) -> str:
    """Build SQL for the target minus the slope-weighted sum of the predictors, using the `<prefix><i>` columns."""
    explained_sql = " + ".join(
        f"{literal(slope)} * {prefix}{i}" for i, slope in enumerate(slopes)
    )
    return f"({prefix}{len(slopes)} - ({explained_sql}))"


def _with_predictions(
    df: DataFrame, columns: list[str], spec: RegressionSpec, residual_sql: str
) -> DataFrame:
    return df.selectExpr(
        *quote_identifiers(columns),
        f"{quote_identifier(spec.target)} - ({residual_sql}) AS {quote_identifier(spec.prediction)}",
        f"{residual_sql} AS residual",
    )
