"""Dashboard queries: filters, KPIs and chart data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.functions.aggregates import total
from staffscope.functions.names import column, to_snake_case
from staffscope.functions.numbers import finite_or_null, is_finite, ratio
from staffscope.layout import COVARIATE_COLUMNS, KEY_COLUMNS, LABEL_COLUMNS
from staffscope.operators.joins import (
    join_group_summary,
    filter_by_allow_list,
    join_lookup,
)
from staffscope.operators.ranking import add_row_numbers
from staffscope.operators.tables import (
    drop_null_rows,
    filter_equals,
    pivot_wide,
    union_by_name,
    sum_measures,
    unpivot_long,
)
from staffscope.workspace import materialize


@dataclass(frozen=True)
class Selection:
    """User-selected filter values. An empty collection or a missing year range disables that filter."""

    regions: Collection[str] = ()
    professions: Collection[str] = ()
    years: tuple[int, int] | None = None


def filter_panel(panel: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows matching `selection`. Labels must match exactly and the year range is inclusive."""
    for name, allowed_values in (
        ("region", selection.regions),
        ("profession", selection.professions),
    ):
        if allowed_values:
            panel = filter_by_allow_list(panel, name, allowed_values)
    return (
        panel.filter(F.col("year").between(*selection.years))
        if selection.years
        else panel
    )


def get_filter_options(
    panel: DataFrame, dimensions: Sequence[str] = LABEL_COLUMNS, time_col: str = "year"
) -> DataFrame:
    """Return filter options as (dimension, member, sort_no): each distinct label, plus the first and last period."""
    labels = unpivot_long(
        panel, [], {name: name for name in dimensions}, "dimension", "member"
    )
    members = add_row_numbers(
        drop_null_rows(labels, ["member"]).distinct(),
        ["dimension"],
        "member",
        "sort_no",
    )
    bounds = panel.agg(
        F.min(column(time_col)).cast("string").alias(f"first_{time_col}"),
        F.max(column(time_col)).cast("string").alias(f"last_{time_col}"),
    )
    periods = drop_null_rows(
        bounds.unpivot([], None, "dimension", "member"), ["member"]
    )
    return members.unionByName(periods.selectExpr("*", "1L AS sort_no"))


def compute_panel_kpis(panel: DataFrame) -> DataFrame:
    """Return a single row with the row, region and profession counts, and the first and last year."""
    series_stats = panel.groupBy(*LABEL_COLUMNS).agg(
        F.expr("count(*) AS rows"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
    )
    return series_stats.selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "count(DISTINCT region) AS region_count",
        "count(DISTINCT profession) AS profession_count",
        "min(first_year) AS first_year",
        "max(last_year) AS last_year",
    )


def filter_modelled_rows(panel: DataFrame) -> DataFrame:
    """Return the rows charted by the modelling stage: those with a year, a region and a finite supply."""
    return drop_null_rows(panel, ["year", "region"]).filter(
        is_finite(F.col("workforce_supply"))
    )


def compute_trend_totals(
    panel: DataFrame,
    keys: Sequence[str] = ("year", "region"),
    measure: str = "workforce_supply",
) -> DataFrame:
    """Sum a measure by `keys`, which default to year and region."""
    return sum_measures(panel, keys, {measure: column(measure)})


def aggregate_by_region_year(panel: DataFrame) -> DataFrame:
    """Sum supply per year and region. Covariates repeat for every profession, so take their max instead."""
    covariates = [
        F.max(finite_or_null(F.col(name))).alias(name) for name in COVARIATE_COLUMNS
    ]
    supply = total(F.col("workforce_supply")).alias("workforce_supply")
    return (
        drop_null_rows(panel, ["year", "region"])
        .groupBy("year", "region")
        .agg(supply, *covariates)
    )


def supply_vs_demand(panel: DataFrame) -> DataFrame:
    """Return total `supply` and `demand` per year.

    The demand indicator is summed over all rows; pass the output of `aggregate_by_region_year` to count it once per
    region.
    """
    return sum_measures(
        panel,
        ["year"],
        {"supply": F.col("workforce_supply"), "demand": F.col("demand_indicator")},
    )


def supply_vs_population(panel: DataFrame) -> DataFrame:
    """Return yearly 'supply' and 'demand_proxy' (population) as (year, series, value).

    The result is empty if there is no population data. Population is summed over all rows; pass the output of
    `aggregate_by_region_year` to count it once per region.
    """
    population = F.col("population")
    yearly = materialize(
        filter_modelled_rows(panel)
        .groupBy("year")
        .agg(
            F.sum("workforce_supply").alias("supply"),
            F.sum(finite_or_null(population)).alias("demand_proxy"),
        )
    )
    flagged = join_group_summary(
        yearly, yearly.selectExpr("count(demand_proxy) > 0 AS has_population"), []
    )
    chart_data = flagged.filter("has_population").fillna(0, ["demand_proxy"])
    return unpivot_long(
        chart_data,
        ["year"],
        {"supply": "supply", "demand_proxy": "demand_proxy"},
        "series",
        "value",
    )


def supply_per_capita(panel: DataFrame) -> DataFrame:
    """Compute supply per 100,000 residents and demand per worker for each year and region."""
    supply = F.col("workforce_supply")
    return aggregate_by_region_year(panel).select(
        "year",
        "region",
        supply.alias("supply"),
        *COVARIATE_COLUMNS,
        ratio(supply * 100_000, F.col("population")).alias("supply_per_100k"),
        ratio(F.col("demand_indicator"), supply).alias("demand_per_worker"),
    )


def filter_series(df: DataFrame, series: tuple[str, str] | None) -> DataFrame:
    """Filter to one (region, profession) series, or return all rows if `series` is None."""
    return filter_equals(df, dict(zip(LABEL_COLUMNS, series))) if series else df


def combine_history_and_forecast(
    panel: DataFrame, forecast: DataFrame, series: tuple[str, str] | None = None
) -> DataFrame:
    """Union each forecast series' yearly history with its forecast and bounds, labelling the rows by `kind`.

    `series` filters both inputs to one region and profession; `get_filter_options(forecast)` lists the options.
    """
    panel = filter_series(panel, series)
    forecast = filter_series(forecast, series)
    yearly = sum_measures(panel, KEY_COLUMNS, {"supply": F.col("workforce_supply")})
    forecast_exprs = [
        "'forecast' AS kind",
        "year",
        "predicted_supply AS supply",
        "lower",
        "upper",
    ]
    forecast_rows = materialize(forecast.selectExpr(*LABEL_COLUMNS, *forecast_exprs))
    history = join_lookup(
        yearly, forecast_rows.select(*LABEL_COLUMNS), LABEL_COLUMNS, "left_semi"
    )
    return union_by_name([forecast_rows, history.selectExpr("*", "'history' AS kind")])


def resolve_series_selection(
    panel: DataFrame,
    forecast: DataFrame,
    region: str | None = None,
    profession: str | None = None,
) -> tuple[str, str] | None:
    """Complete a partial selection with the first matching series (code point order) with history and a forecast."""
    if region is not None and profession is not None:
        return region, profession
    filters = {
        name: label
        for name, label in zip(LABEL_COLUMNS, (region, profession))
        if label is not None
    }
    observed = (
        filter_equals(drop_null_rows(panel, KEY_COLUMNS), filters)
        .select(*LABEL_COLUMNS)
        .distinct()
    )
    candidates = join_lookup(
        observed,
        filter_equals(forecast, filters).select(*LABEL_COLUMNS),
        LABEL_COLUMNS,
        "left_semi",
    )
    first_series = candidates.agg(F.min(F.struct(*LABEL_COLUMNS))).first()[0]
    return tuple(first_series) if first_series else None


def build_page_sections(
    panel: DataFrame,
    forecast: DataFrame,
    selection: Selection,
    series: tuple[str, str] | None,
) -> DataFrame:
    """Union a page's chart data and filter options into one table. Columns unused by a `section` are null.

    'trend' (supply per year and region) and 'comparison' (supply and demand per year) are filtered by `selection`.
    The other sections ignore it: 'region_choice' and 'profession_choice' list the forecast's labels, and 'history' and
    'forecast' hold the chart data for `series`, if given.
    """
    filtered = filter_panel(panel, selection)
    chart_forecast = forecast if series else forecast.limit(0)
    sections = [
        compute_trend_totals(filtered).selectExpr(
            "'trend' AS section", "region", "year", "workforce_supply AS supply"
        ),
        supply_vs_demand(filtered).selectExpr("'comparison' AS section", "*"),
        *[
            forecast.selectExpr(f"'{name}_choice' AS section", name).distinct()
            for name in LABEL_COLUMNS
        ],
        combine_history_and_forecast(panel, chart_forecast, series).withColumnRenamed(
            "kind", "section"
        ),
    ]
    return union_by_name(sections).select(
        "section", *LABEL_COLUMNS, "year", "supply", "demand", "lower", "upper"
    )


def pivot_supply_by_region(
    workforce: DataFrame, regions: Sequence[str], other_col: str = "other_regions"
) -> DataFrame:
    """Pivot total supply to one row per year and one column per listed region, summing the rest in `other_col`."""
    columns = {region: to_snake_case(region) for region in regions}
    cases = [
        F.when(F.col("region") == region, name) for region, name in columns.items()
    ]
    labelled = drop_null_rows(workforce, ["region"]).withColumn(
        "heading", F.coalesce(*cases, F.lit(other_col))
    )
    return pivot_wide(
        labelled, "year", "heading", "workforce_supply", [*columns.values(), other_col]
    )
