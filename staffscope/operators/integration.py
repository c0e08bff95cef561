"""Join the cleaned workforce table with its covariates to build the analytical panel, and validate the join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from staffscope.errors import require_columns
from staffscope.functions.names import column
from staffscope.functions.text import strip
from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS
from staffscope.operators.cleaning import parse_numbers, get_existing_columns
from staffscope.operators.joins import join_lookup
from staffscope.operators.tables import count_events, drop_null_rows, select_columns

COVARIATE_JOIN_KEYS = ("year", "region")

# Default check for a new panel: record and missing-covariate counts per year. Users can override this SQL.
COVERAGE_CHECK_SQL = """
    WITH yearly AS (
        SELECT year, count(*) AS records, count(population) AS with_population, count(demand_indicator) AS with_demand
        FROM panel
        GROUP BY year
    )
    SELECT year, records, records - with_population AS missing_population, records - with_demand AS missing_demand
    FROM yearly
"""


def cast_canonical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given canonical columns, casting year to integer, labels to trimmed strings and measures to double."""
    require_columns(df.columns, columns, "A cleaned table")
    parsed_df = parse_numbers(select_columns(df, columns))
    return parsed_df.withColumns(
        {
            name: strip(column(name).cast("string"))
            for name in get_existing_columns(parsed_df, LABEL_COLUMNS)
        }
    )


def join_covariates(
    fact_df: DataFrame,
    covariates: Sequence[DataFrame],
    on: Sequence[str] = COVARIATE_JOIN_KEYS,
) -> DataFrame:
    """Left-join all covariate tables to the fact table. Duplicate covariate keys fan out the matching rows.

    The covariates are combined first, so the much larger fact table is joined only once.
    """
    covariate_dfs = [drop_null_rows(covariate_df, on) for covariate_df in covariates]
    return join_lookup(
        fact_df,
        reduce(lambda left, right: left.join(right, list(on), "full"), covariate_dfs),
        on,
        "left",
    )


def integrate_panel(
    workforce: DataFrame, population: DataFrame, demand: DataFrame
) -> DataFrame:
    """Left-join population and demand to the workforce rows with non-null keys. Unmatched covariates are null."""
    fact_df = drop_null_rows(
        cast_canonical_columns(workforce, [*KEY_COLUMNS, "workforce_supply"]),
        KEY_COLUMNS,
    )
    covariates = [
        cast_canonical_columns(population, [*COVARIATE_JOIN_KEYS, "population"]),
        cast_canonical_columns(demand, [*COVARIATE_JOIN_KEYS, "demand_indicator"]),
    ]
    return join_covariates(fact_df, covariates)


def find_fanout_keys(
    workforce: DataFrame, covariates: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys that would be duplicated in the panel, with their row counts in each input.

    Multiplying per-key counts keeps the check cheap even when the row-level join would explode.
    """
    key_counts = {
        f"{name}_rows": count_events(df, COVARIATE_JOIN_KEYS, f"{name}_rows")
        for name, df in covariates.items()
    }
    joined_df = join_covariates(
        count_events(workforce, KEY_COLUMNS, "workforce_rows"),
        list(key_counts.values()),
    )
    fanout_sql = " * ".join(
        ["workforce_rows", *[f"greatest({count_col}, 1)" for count_col in key_counts]]
    )
    return (
        joined_df.fillna(0, list(key_counts))
        .selectExpr("*", f"{fanout_sql} AS panel_rows")
        .filter("panel_rows > 1")
    )
