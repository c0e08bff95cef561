"""Select, filter, sort and reshape helpers with null handling shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.aggregates import total
from staffscope.functions.names import quote_identifiers, column, quote_identifier


def select_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, str], missing_ok: bool = False
) -> DataFrame:
    """Select columns in the given order; a mapping also renames them. `missing_ok` skips missing columns."""
    renames = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    selected = [name for name in renames if not missing_ok or name in df.columns]
    return df.selectExpr(
        *[
            f"{quote_identifier(name)} AS {quote_identifier(renames[name])}"
            for name in selected
        ]
    )


def with_default_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any missing optional columns with their default values."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def evaluate_once(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines a column's expression into pushed-down filters and into the Python UDF calls that it merges.
    It can't inline through a generator, so a single-row generator is used as an optimization barrier.
    """
    if not expressions:
        return df
    computed = df.withColumns(dict(expressions))
    names = ", ".join(quote_identifiers(expressions))
    other_columns = [
        quote_identifier(name) for name in computed.columns if name not in expressions
    ]
    return computed.selectExpr(
        *other_columns, f"stack(1, {names}) AS ({names})"
    ).selectExpr(*quote_identifiers(computed.columns))


def equals_all(conditions: Mapping[str, Any]) -> Column:
    """Build a predicate that is true when every named column equals its given value."""
    return reduce(
        Column.__and__,
        [column(name) == value for name, value in conditions.items()],
        F.lit(True),
    )


def filter_equals(df: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Keep the rows in which every named column equals its given value."""
    return df.filter(equals_all(conditions))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the columns, using a predicate that can be pushed down to the scan."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each named measure per key. Rows with a null key are excluded; missing values count as 0."""
    totals = [total(measure).alias(name) for name, measure in measures.items()]
    return drop_null_rows(df, keys).groupBy(*quote_identifiers(keys)).agg(*totals)


def count_events(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key into `output_col`. Rows with a null key are excluded."""
    return (
        drop_null_rows(df, keys)
        .groupBy(*quote_identifiers(keys))
        .agg(F.count("*").alias(output_col))
    )


def pivot_wide(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str] | None = None,
) -> DataFrame:
    """Sum `value_col` into one row per `index_col` and one column per value of `pivot_col`; empty cells are null.

    Without `pivot_values`, Spark first collects the distinct values and fails above `spark.sql.pivotMaxValues`.
    """
    grouped = drop_null_rows(df, [index_col, pivot_col]).groupBy(
        quote_identifier(index_col)
    )
    return grouped.pivot(
        quote_identifier(pivot_col),
        None if pivot_values is None else list(pivot_values),
    ).agg(F.sum(column(value_col)))


def unpivot_long(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the columns in `labels` into rows tagged with the mapped label; null values are kept."""
    return df.unpivot(
        quote_identifiers(id_cols),
        [column(name).alias(label) for name, label in labels.items()],
        label_col,
        value_col,
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Combine single-row summaries into one row with a struct column for each, without a join."""
    unioned = union_by_name(
        summary.selectExpr(f"struct(*) AS {name}")
        for name, summary in summaries.items()
    )
    return unioned.selectExpr(*[f"first({name}, true) AS {name}" for name in summaries])


def sort_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last, using a range-partitioned sort that keeps the data distributed."""
    return df.orderBy(*[column(name).asc_nulls_last() for name in by])


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows in the given order."""
    return sort_rows(df, order_by).limit(num_rows)
