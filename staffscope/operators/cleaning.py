"""Cleaning rules for a single table. Rules apply only to the canonical columns present; others pass through."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType

from staffscope.functions.names import column, quote_identifier
from staffscope.functions.numbers import (
    finite_or_null,
    to_number,
    to_period,
    to_exact_int,
)
from staffscope.functions.text import clean_text, title_case
from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS, MEASURE_COLUMNS
from staffscope.operators.headers import canonicalize_headers
from staffscope.operators.imputation import impute_global_median, impute_group_median
from staffscope.operators.joins import join_lookup
from staffscope.operators.ranking import dedupe_first
from staffscope.operators.tables import drop_null_rows, evaluate_once
from staffscope.workspace import materialize


def get_existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the subset of `names` that are columns of `df`."""
    return [name for name in names if name in df.columns]


def number_column(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to finite doubles."""
    if isinstance(df.schema[name].dataType, NumericType):
        return finite_or_null(column(name).cast("double"))
    return to_number(column(name).cast("string"))


def period_column(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to integer periods."""
    dtype = df.schema[name].dataType
    if dtype == IntegerType():
        return column(name)
    return (
        to_exact_int(column(name))
        if isinstance(dtype, NumericType)
        else to_period(column(name).cast("string"))
    )


def _build_numeric_casts(df: DataFrame) -> dict[str, Column]:
    year_casts = {
        name: period_column(df, name) for name in get_existing_columns(df, ["year"])
    }
    return year_casts | {
        name: number_column(df, name)
        for name in get_existing_columns(df, MEASURE_COLUMNS)
    }


def parse_numbers(df: DataFrame) -> DataFrame:
    """Cast the year to an integer and the measures to finite doubles. Unparseable values become null."""
    return df.withColumns(_build_numeric_casts(df))


def parse_cells(df: DataFrame) -> DataFrame:
    """Parse the year and measures, and trim the labels. Invalid values never drop a row or fail the job."""
    label_exprs = {
        name: clean_text(column(name))
        for name in get_existing_columns(df, LABEL_COLUMNS)
    }
    return evaluate_once(df, _build_numeric_casts(df) | label_exprs)


def title_case_labels(df: DataFrame) -> DataFrame:
    """Title-case region and profession."""
    return evaluate_once(
        df,
        {
            name: title_case(column(name))
            for name in get_existing_columns(df, LABEL_COLUMNS)
        },
    )


def deduplicate_submissions(
    df: DataFrame, order_by: str, count_as: str | None = None
) -> DataFrame:
    """Keep the first row per year, region and profession, even if its measures are null. Drop null years."""
    with_year = drop_null_rows(df, get_existing_columns(df, ["year"]))
    return dedupe_first(
        with_year, get_existing_columns(df, KEY_COLUMNS), order_by, count_as
    )


def clean_table(
    df: DataFrame,
    order_by: str,
    column_map: Mapping[str, str] | None = None,
    *,
    fold_case: bool = False,
    impute_missing: bool = True,
    approximate: bool = False,
) -> DataFrame:
    """Canonicalize headers, parse values, deduplicate, impute nulls with medians, and title-case the labels.

    `order_by` names the column that orders rows for deduplication; it must already be in snake case.
    Labels are title-cased last, so "north" and "NORTH" are both kept and produce a duplicate key. `fold_case`
    title-cases first instead, so they are deduplicated as one key. `approximate` estimates the global median from a
    sketch. Disable `impute_missing` to avoid a shuffle when the table is known to have no missing values.
    """
    parsed = parse_cells(canonicalize_headers(df, column_map))
    deduplicated = deduplicate_submissions(
        title_case_labels(parsed) if fold_case else parsed, order_by
    )
    measures = (
        get_existing_columns(deduplicated, MEASURE_COLUMNS) if impute_missing else []
    )
    group_imputed = impute_group_median(
        deduplicated, get_existing_columns(deduplicated, LABEL_COLUMNS), measures
    )
    imputed = impute_global_median(group_imputed, measures, approximate=approximate)
    return imputed if fold_case else title_case_labels(imputed)


def find_duplicate_submissions(df: DataFrame, order_by: str, measure: str) -> DataFrame:
    """Return the duplicates that `deduplicate_submissions` drops, each paired with the row that was kept.

    Columns: `order_by`, `kept_line`, `dropped_value`, `kept_value` and `conflicting` (whether the values differ).
    """
    keys = get_existing_columns(df, KEY_COLUMNS)
    line = quote_identifier(order_by)
    value = quote_identifier(measure)
    submissions = drop_null_rows(df, get_existing_columns(df, ["year"])).select(
        *keys, line, value
    )
    duplicate_keys = materialize(
        submissions.groupBy(*keys)
        .agg(
            F.min(line).alias("kept_line"),
            F.min_by(value, line).alias("kept_value"),
            F.count("*").alias("_lines"),
        )
        .filter("_lines > 1")
    )
    return (
        join_lookup(submissions, duplicate_keys, keys, match_nulls=True)
        .filter(f"{line} != kept_line")
        .selectExpr(
            line,
            "kept_line",
            f"{value} AS dropped_value",
            "kept_value",
            f"NOT {value} <=> kept_value AS conflicting",
        )
    )
