"""Reshaping long-format panel data into one row per series, and splitting series into train and test sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.errors import InputError, require_columns
from staffscope.functions.formulas import finite
from staffscope.functions.names import quote_identifiers, quote_identifier
from staffscope.layout import (
    COVARIATE_COLUMNS,
    DEFAULT_PROFESSION,
    MODEL_INPUT_REQUIRED_COLUMNS,
)
from staffscope.operators.cleaning import parse_numbers
from staffscope.operators.tables import drop_null_rows, with_default_columns

MIN_POINTS = 4
DEFAULT_HORIZON = 5

# Maps minimum series length to the number of most recent points held out for testing.
HOLDOUT_SIZE_BY_MIN_LENGTH = {12: 4, 8: 3, 6: 2, 5: 1}


@dataclass(frozen=True)
class SeriesSpec:
    """Column names for a time series: its keys, time period, observed value and output prediction."""

    keys: tuple[str, ...] = ("region", "profession")
    time: str = "year"
    value: str = "workforce_supply"
    prediction: str = "predicted_supply"

    @property
    def key_columns(self) -> list[str]:
        """The key column names, quoted for use in SQL expressions."""
        return quote_identifiers(self.keys)


SUPPLY_SPEC = SeriesSpec()


def prepare_model_input(panel: DataFrame) -> DataFrame:
    """Validate required columns, parse numeric columns, and add defaults for missing optional columns."""
    require_columns(panel.columns, MODEL_INPUT_REQUIRED_COLUMNS, "The model input")
    covariate_defaults = {
        name: F.lit(None).cast("double") for name in COVARIATE_COLUMNS
    }
    return with_default_columns(
        parse_numbers(panel),
        {"profession": F.lit(DEFAULT_PROFESSION), **covariate_defaults},
    )


def filter_valid_rows(panel: DataFrame, spec: SeriesSpec = SUPPLY_SPEC) -> DataFrame:
    """Keep rows with non-null keys, a non-null period and a finite value."""
    return drop_null_rows(panel, [*spec.keys, spec.time]).filter(
        finite(quote_identifier(spec.value))
    )


def aggregate_series_points(
    panel: DataFrame, spec: SeriesSpec = SUPPLY_SPEC
) -> DataFrame:
    """Sum the finite values per series and period. Rows with a null key or period are dropped."""
    value = quote_identifier(spec.value)
    valid_df = filter_valid_rows(panel, spec)
    return valid_df.groupBy(*spec.key_columns, quote_identifier(spec.time)).agg(
        F.expr(f"sum(double({value})) AS {value}")
    )


def collect_series_points(
    points_df: DataFrame, spec: SeriesSpec = SUPPLY_SPEC, min_points: int = MIN_POINTS
) -> DataFrame:
    """Collect each series with at least `min_points` into one row: its keys and time-ordered (period, value) `points`.

    The input has one row per series and period, so array size is bounded by the number of periods, not the raw row
    count. Repartitioning first avoids building single-element partial arrays before the shuffle.
    """
    point = f"named_struct('period', int({quote_identifier(spec.time)}), 'value', double({quote_identifier(spec.value)}))"
    series_df = (
        points_df.repartition(*spec.key_columns)
        .groupBy(*spec.key_columns)
        .agg(F.expr(f"sort_array(collect_list({point})) AS points"))
    )
    return series_df.filter(f"size(points) >= {min_points}")


def build_series(
    panel: DataFrame, spec: SeriesSpec = SUPPLY_SPEC, min_points: int = MIN_POINTS
) -> DataFrame:
    """Sum a panel per series and period, then collect each series into one row. Missing periods are not filled."""
    return collect_series_points(aggregate_series_points(panel, spec), spec, min_points)


def holdout_size_sql(length: str) -> str:
    """Return SQL for the holdout size of a series with `length` points."""
    branches = " ".join(
        f"WHEN {length} >= {min_length} THEN {size}"
        for min_length, size in HOLDOUT_SIZE_BY_MIN_LENGTH.items()
    )
    return f"CASE {branches} ELSE 0 END"


def split_holdout(series: DataFrame) -> DataFrame:
    """Add `holdout_points` and split `points` into `train` and `test`, holding out the most recent points."""
    return series.selectExpr(
        "*", f"{holdout_size_sql('size(points)')} AS holdout_points"
    ).selectExpr(
        "*",
        "slice(points, 1, size(points) - holdout_points) AS train",
        "slice(points, size(points) - holdout_points + 1, holdout_points) AS test",
    )


def explode_points_with_split(
    series: DataFrame, spec: SeriesSpec = SUPPLY_SPEC
) -> DataFrame:
    """Explode series into one row per point, with a 1-based `point_no` and a `split` label of 'train' or 'test'."""
    points_df = split_holdout(series).selectExpr(
        "*", "size(train) AS training_points", "posexplode(points) AS (place, point)"
    )
    return points_df.selectExpr(
        *spec.key_columns,
        f"point.period AS {quote_identifier(spec.time)}",
        f"point.value AS {quote_identifier(spec.value)}",
        "place + 1 AS point_no",
        "holdout_points",
        "IF(place < training_points, 'train', 'test') AS split",
    )


def validate_horizon(horizon: int) -> None:
    """Raise `InputError` if the forecast horizon is less than 1."""
    if horizon < 1:
        raise InputError(f"The horizon must be at least 1, not {horizon}")


def explode_future_periods(series: DataFrame, horizon: int) -> DataFrame:
    """Explode each series into one row per `step` from 1 to `horizon`, with `period` offset from its `last_point`."""
    validate_horizon(horizon)
    return (
        series.selectExpr("*", "element_at(points, -1) AS last_point")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS step")
        .selectExpr("*", "try_add(last_point.period, step) AS period")
    )
