"""Regression queries that model workforce supply in the staffing panel against time, population and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators.planning import project_supply
from staffscope.operators.preparation import prepare_service_area_population
from staffscope.operators.regression.moments import RegressionSpec
from staffscope.operators.regression.one_way import fit_regression, evaluate_holdout
from staffscope.operators.regression.two_way import compute_two_way_residuals
from staffscope.plans.model import publish_predictions
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import read_table
from staffscope.workspace import materialize, scratch


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staffing_panel")


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and t-tests of the pooled regression on year, population, demand and region."""
    return fit_regression(_read_panel(spark, data_dir)).coefficients()


def regression_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the pooled regression: residuals, R-squared and F-test."""
    panel_df = _read_panel(spark, data_dir)
    fit = fit_regression(panel_df)
    return fit.fit_statistics(
        materialize(
            fit.fitted_rows(panel_df).select("workforce_supply", "predicted_supply")
        )
    )


def regression_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the fitted supply and its 95% confidence interval for every row used in the regression."""
    panel_df = _read_panel(spark, data_dir)
    with scratch(spark):
        return publish_predictions(
            OutputFolder.at(spark, output),
            fit_regression(panel_df).fitted_rows(panel_df),
        )


def regression_by_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression per profession and return the slopes, for comparing supply drivers."""
    return fit_regression(
        _read_panel(spark, data_dir), RegressionSpec(by=("profession",))
    ).slopes()


def regression_holdout_score(
    spark: SparkSession, data_dir: str, last_training_year: int = 2022
) -> DataFrame:
    """Return the pooled regression's holdout error for each year after `last_training_year`."""
    return evaluate_holdout(_read_panel(spark, data_dir), last_training_year)


def regression_projection(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2026, 2030)
) -> DataFrame:
    """Project supply per region and profession from the population projections."""
    population_df = prepare_service_area_population(
        read_table(spark, data_dir, "demographics")
    )
    return project_supply(_read_panel(spark, data_dir), population_df, years)


def two_way_effects_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's predicted supply and residual from a two-way model with region and profession effects."""
    return compute_two_way_residuals(_read_panel(spark, data_dir)).select(
        "line_no", "predicted_supply", "residual"
    )
