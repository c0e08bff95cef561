"""Workforce planning: forecast supply and staffing gaps from population projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.operators.forecasting.model import ForecastModel
from staffscope.operators.forecasting.selection import (
    TREND_MODELS,
    forecast_selected,
    select_models,
)
from staffscope.operators.forecasting.series import DEFAULT_HORIZON, build_series
from staffscope.operators.joins import join_lookup
from staffscope.operators.ranking import top_n_per_group
from staffscope.operators.regression.moments import RegressionSpec
from staffscope.operators.regression.one_way import fit_regression


def forecast_supply_gaps(
    panel: DataFrame,
    population: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    models: Sequence[ForecastModel] = TREND_MODELS,
) -> DataFrame:
    """Forecast supply and its shortfall against the staff needed to maintain each series' latest per-capita ratio.

    `population` has one row per region and year. It is joined to each series as a year-to-population map, so a
    single join covers both the base year and the forecast years before the series are exploded into rows.
    """
    population_map_df = population.groupBy("region").agg(
        F.expr("map_from_entries(collect_list(struct(year, population))) AS residents")
    )
    series_df = join_lookup(
        build_series(panel), population_map_df, ["region"]
    ).selectExpr(
        "*",
        "try_element_at(residents, element_at(points, -1).period) AS last_residents",
    )
    needed_supply_sql = "last_point.value * try_element_at(residents, period) / last_residents AS needed_supply"
    selection = select_models(series_df.filter("last_residents > 0"), models)
    forecast_df = forecast_selected(
        selection, horizon=horizon, models=models, details=(needed_supply_sql,)
    )
    return forecast_df.filter("needed_supply IS NOT NULL").selectExpr(
        "region",
        "profession",
        "year",
        "predicted_supply",
        "needed_supply",
        "needed_supply - predicted_supply AS shortfall",
    )


def rank_largest_shortfalls(gaps_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` regions by shortfall per profession and year, comparing values rounded to four decimals."""
    rounded_shortfall = F.round("shortfall", 4)
    sort_order = [rounded_shortfall.desc(), F.col("region")]
    ranked_df = top_n_per_group(
        gaps_df.filter(rounded_shortfall > 0),
        ["profession", "year"],
        sort_order,
        n,
        "rank_no",
    )
    return ranked_df.select("profession", "year", "rank_no", "region", "shortfall")


def project_supply(
    panel: DataFrame, population: DataFrame, year_range: tuple[int, int]
) -> DataFrame:
    """Predict supply over `year_range` using a per-profession regression on year, population and region."""
    fit = fit_regression(
        panel, RegressionSpec(covariates=("population",), by=("profession",))
    )
    return fit.predict(
        population.filter(F.col("year").between(*year_range))
    ).selectExpr(
        "region",
        "profession",
        "year",
        "population",
        "greatest(predicted_supply, 0D) AS predicted_supply",
    )
