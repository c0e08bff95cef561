"""Pooled regression of supply on time, covariates and region fixed effects: fitting, inference and prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.aggregates import mean_error, rmse
from staffscope.functions.distributions import f_p_value, t_critical, t_p_value
from staffscope.functions.formulas import finite
from staffscope.functions.names import quote_identifiers, column, quote_identifier
from staffscope.operators.joins import join_group_summary, join_lookup
from staffscope.operators.quantiles import exact_quantiles
from staffscope.operators.regression.factors import (
    compute_group_factors,
    solve_from_factors,
)
from staffscope.operators.regression.moments import (
    POOLED_SPEC,
    RegressionSpec,
    matrix_entry_name,
    slope_variance_sql,
    weighted_sum_sql,
)
from staffscope.operators.tables import drop_null_rows
from staffscope.workspace import materialize, materialize_with_metrics

_MAX_BROADCAST_MODELS = 10_000
_QUARTILES = {"residual_q1": 0.25, "residual_median": 0.5, "residual_q3": 0.75}


def prepare_regression_input(
    panel: DataFrame, spec: RegressionSpec = POOLED_SPEC
) -> DataFrame:
    """Keep rows with a non-null group, time and region and a finite target, and set non-finite covariates to null."""
    finite_covariates = {
        name: F.expr(
            f"IF({finite(quote_identifier(name))}, {quote_identifier(name)}, NULL)"
        )
        for name in spec.covariates
    }
    valid_keys_df = drop_null_rows(panel, [*spec.by, spec.time, spec.effect])
    return valid_keys_df.filter(finite(quote_identifier(spec.target))).withColumns(
        finite_covariates
    )


def _is_slope_used_sql(slope_index: int) -> str:
    return f"bit_get(used_slopes, {slope_index}) = 1"


def fit_regression(
    panel: DataFrame, spec: RegressionSpec = POOLED_SPEC
) -> RegressionFit:
    """Fit one model per group on its complete cases, ignoring covariates that are entirely null in that group.

    The input is scanned once: rows are aggregated by their bitmask of non-null covariates, and the complete cases are
    those with every covariate present in the group. Groups with fewer than `spec.min_rows` complete cases are skipped.
    """
    variables_df = _select_indexed_variables(panel, spec)
    regions_df = materialize(
        compute_group_factors(
            variables_df, [*spec.by, "used_slopes"], spec.effect, len(spec.variables)
        )
    )
    solution = solve_from_factors(
        F.col("factors"), F.col("mean_squares"), len(spec.slopes)
    )
    solved_df = (
        _aggregate_complete_cases(regions_df, spec)
        .withColumn("fit", solution)
        .select("*", "fit.*")
    )
    models_df, metrics = materialize_with_metrics(
        _with_error_terms(solved_df.drop("fit", "factors", "mean_squares"), spec),
        models=F.count("*"),
        rows=F.sum("row_count"),
        used=F.bit_and("used_slopes"),
    )
    return RegressionFit(
        spec,
        models_df,
        regions_df.drop("factor"),
        model_count=metrics["models"],
        row_count=metrics["rows"] or 0,
        always_used=[
            name
            for i, name in enumerate(spec.slopes)
            if (metrics["used"] or 0) & (1 << i)
        ],
    )


def _select_indexed_variables(panel: DataFrame, spec: RegressionSpec) -> DataFrame:
    """Select the group, region, variables and `used_slopes`, a bitmask with bit i set if predictor i is non-null."""
    mask_sql = " + ".join(
        f"IF({quote_identifier(name)} IS NULL, 0, {1 << i})"
        for i, name in enumerate(spec.slopes)
    )
    return prepare_regression_input(panel, spec).selectExpr(
        *quote_identifiers([*spec.by, spec.effect]),
        f"{mask_sql} AS used_slopes",
        *[
            f"coalesce(double({quote_identifier(name)}), 0D) AS x{i}"
            for i, name in enumerate(spec.variables)
        ],
    )


def _aggregate_complete_cases(regions_df: DataFrame, spec: RegressionSpec) -> DataFrame:
    """For each group with enough complete cases, stack their `factors` and take the first region as the `baseline`."""
    group_cols = quote_identifiers(spec.by)
    size = len(spec.variables)
    means_sql = ", ".join(f"mean{i}" for i in range(size))
    by_mask_df = regions_df.groupBy(*group_cols, "used_slopes").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("count(*) AS region_count"),
        F.expr(
            f"min(struct({quote_identifier(spec.effect)} AS name, n, {means_sql})) AS baseline"
        ),
        F.expr("flatten(sort_array(collect_list(factor))) AS factors"),
        F.array(*[F.expr(f"sum(n * mean{i} * mean{i})") for i in range(size)]).alias(
            "mean_squares"
        ),
    )
    summary_cols = [name for name in by_mask_df.columns if name not in spec.by]
    by_group_df = by_mask_df.groupBy(*group_cols).agg(
        F.expr(f"max_by(struct({', '.join(summary_cols)}), used_slopes) AS fullest"),
        F.expr("bit_or(used_slopes) AS offered"),
    )
    eligible_df = by_group_df.filter(
        f"fullest.used_slopes = offered AND fullest.row_count >= {spec.min_rows}"
    )
    return eligible_df.select(*group_cols, "fullest.*")


def _with_error_terms(solved_df: DataFrame, spec: RegressionSpec) -> DataFrame:
    """Add the degrees of freedom, the residual `variance` and the critical t value."""
    num_slopes = len(spec.slopes)
    param_count_sql = "region_count + " + " + ".join(
        f"int(kept{i})" for i in range(num_slopes)
    )
    with_dof_df = solved_df.selectExpr(
        "*",
        f"{param_count_sql} - 1 AS model_df",
        f"row_count - ({param_count_sql}) AS residual_df",
    )
    return with_dof_df.selectExpr(
        "*",
        f"{t_critical('residual_df')} AS t_critical",
        "try_divide(sse, residual_df) AS variance",
    )


@dataclass(frozen=True)
class RegressionFit:
    """A fitted regression, stored as two DataFrames: `models` per group, and `regions` per group and region."""

    spec: RegressionSpec
    models: DataFrame
    regions: DataFrame
    model_count: int
    row_count: int
    # Predictors used by every group; rows with nulls in these can be filtered out before any join.
    always_used: Sequence[str]

    def _with_models(self, df: DataFrame, how: str = "inner") -> DataFrame:
        models_df = (
            F.broadcast(self.models)
            if self.model_count <= _MAX_BROADCAST_MODELS
            else self.models
        )
        return join_lookup(df, models_df, [*self.spec.by, "used_slopes"], how)

    def _slope_terms(self) -> str:
        """Build SQL for an array of (term, estimate, std_error) per slope in use, with null values if collinear."""
        terms_sql = ", ".join(
            f"""IF({_is_slope_used_sql(i)}, named_struct(
                'term', {name!r},
                'estimate', IF(kept{i}, slope{i}, NULL),
                'std_error', IF(kept{i}, sqrt(variance * {matrix_entry_name(i, i, "inverse")}), NULL)), NULL)"""
            for i, name in enumerate(self.spec.slopes)
        )
        return f"array_compact(array({terms_sql}))"

    def slopes(self) -> DataFrame:
        """Return one row per group and slope in use, with the group's row and region counts."""
        terms_df = self.models.selectExpr("*", f"inline({self._slope_terms()})")
        return terms_df.select(
            *quote_identifiers(self.spec.by),
            "term",
            "row_count",
            "region_count",
            "estimate",
            "std_error",
        )

    def coefficients(self) -> DataFrame:
        """Return each term with its t-test. The first region is the intercept; other regions are contrasts with it."""
        spec = self.spec
        effect_col = quote_identifier(self.spec.effect)
        target_index = len(spec.slopes)
        is_baseline = f"{effect_col} = baseline.name"
        contrasts_df = self._with_models(self.regions).selectExpr(
            "*",
            *[
                f"mean{i} - IF({is_baseline}, 0, baseline.mean{i}) AS gap{i}"
                for i in range(target_index + 1)
            ],
            f"1 / n + IF({is_baseline}, 0, 1 / baseline.n) AS mean_variance",
        )
        offsets = [f"gap{i}" for i in range(target_index)]
        region_term_sql = f"""named_struct(
            'term', IF({is_baseline}, 'intercept', concat({spec.effect + ":"!r}, {effect_col})),
            'estimate', gap{target_index} - {weighted_sum_sql(offsets)},
            'std_error', sqrt(variance * (mean_variance + {slope_variance_sql(offsets)})))"""
        slope_terms_sql = f"IF({is_baseline}, {self._slope_terms()}, array())"
        terms_df = contrasts_df.selectExpr(
            "*", f"inline(array_prepend({slope_terms_sql}, {region_term_sql}))"
        )
        t_value = F.expr("try_divide(estimate, std_error)")
        return terms_df.select(
            *quote_identifiers(spec.by),
            "term",
            "estimate",
            "std_error",
            t_value.alias("t_value"),
            t_p_value(t_value, F.col("residual_df")).alias("p_value"),
        )

    def predict(self, df: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add the prediction and `lwr` and `upr`, the 95% confidence bounds for the mean response.

        A row is scored if its region was fitted and the model's covariates are non-null. Other rows are dropped, or
        get nulls if `keep_unscored`. If `df` lacks the group columns, each row is scored once by every group's model.
        """
        spec = self.spec
        fitted_regions_df = self._with_models(self.regions, "left_semi")
        how = "left" if keep_unscored else "inner"
        join_keys = [name for name in (*spec.by, spec.effect) if name in df.columns]
        joined_df = self._with_models(
            join_lookup(df, fitted_regions_df, join_keys, how), how
        )
        offsets = [f"offset{i}" for i in range(len(spec.slopes))]
        centred_df = joined_df.selectExpr(
            "*",
            *[
                f"IF({_is_slope_used_sql(i)}, {quote_identifier(name)} - mean{i}, 0D) AS offset{i}"
                for i, name in enumerate(spec.slopes)
            ],
        )
        if not keep_unscored:
            centred_df = drop_null_rows(centred_df, offsets)
        scored_df = centred_df.selectExpr(
            *quote_identifiers(dict.fromkeys([*df.columns, *spec.by])),
            f"mean{len(offsets)} + {weighted_sum_sql(offsets)} AS _fitted",
            f"t_critical * sqrt(variance * (1 / n + {slope_variance_sql(offsets)})) AS _margin",
        )
        return scored_df.selectExpr(
            "* EXCEPT (_fitted, _margin)",
            f"_fitted AS {quote_identifier(spec.prediction)}",
            "_fitted - _margin AS lwr",
            "_fitted + _margin AS upr",
        )

    def fitted_rows(self, panel: DataFrame) -> DataFrame:
        """Return the rows of `panel` that the regression was fitted on, with their predictions."""
        return self.predict(
            drop_null_rows(prepare_regression_input(panel, self.spec), self.always_used)
        )

    def fit_statistics(self, fitted_df: DataFrame) -> DataFrame:
        """Compute each group's residual quantiles, residual standard error, R squared and F-test against the mean.

        `fitted_df` is the output of `fitted_rows`. It is read several times, so it should be materialized.
        """
        spec = self.spec
        group_cols = quote_identifiers(self.spec.by)
        target_col = quote_identifier(spec.target)
        residual_sql = f"{target_col} - {quote_identifier(spec.prediction)}"
        residuals_df = fitted_df.selectExpr(
            *group_cols, f"{target_col} AS actual", f"{residual_sql} AS residual"
        )
        summary_df = residuals_df.groupBy(*group_cols).agg(
            F.expr("min(residual) AS residual_min"),
            F.expr("max(residual) AS residual_max"),
            F.expr(
                "IF(max(actual) > min(actual), var_pop(actual) * count(*), 0D) AS total_squares"
            ),
        )
        quartiles_df = exact_quantiles(
            residuals_df, spec.by, "residual", _QUARTILES, self.row_count
        )
        statistics_df = join_group_summary(
            join_group_summary(self.models, summary_df, spec.by), quartiles_df, spec.by
        ).selectExpr(
            *group_cols,
            "row_count",
            "region_count",
            "model_df",
            "residual_df",
            "residual_min",
            *_QUARTILES,
            "residual_max",
            "sqrt(variance) AS residual_se",
            "1 - try_divide(sse, total_squares) AS r_squared",
            "1 - try_divide(variance * (row_count - 1), total_squares) AS adj_r_squared",
            "try_divide(greatest(total_squares - sse, 0D), model_df * variance) AS f_statistic",
        )
        return statistics_df.withColumn(
            "f_p_value",
            f_p_value(*map(F.col, ("f_statistic", "model_df", "residual_df"))),
        )


def evaluate_holdout(
    panel: DataFrame, last_training_period: int, spec: RegressionSpec = POOLED_SPEC
) -> DataFrame:
    """Fit through `last_training_period` and return the error in each later period, or no rows if nothing is fitted."""
    time_col = quote_identifier(spec.time)
    fit = fit_regression(panel.filter(f"{time_col} <= {last_training_period}"), spec)
    holdout_df = (
        prepare_regression_input(panel, spec)
        .filter(f"{time_col} > {last_training_period}")
        .filter(F.lit(fit.model_count > 0))
    )
    actual = column(spec.target)
    predicted = column(spec.prediction)
    return (
        fit.predict(holdout_df, keep_unscored=True)
        .groupBy(*quote_identifiers(spec.by), time_col)
        .agg(
            F.count(predicted).alias("scored_rows"),
            F.count_if(predicted.isNull()).alias("unscored_rows"),
            rmse(actual, predicted).alias("rmse"),
            mean_error(actual, predicted).alias("mean_error"),
        )
    )
