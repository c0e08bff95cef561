"""Data quality profiling: dropped rows, and null counts before and after cleaning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.names import quote_identifiers, quote_identifier
from staffscope.layout import KEY_COLUMNS, LABEL_COLUMNS, MEASURE_COLUMNS, PANEL_COLUMNS
from staffscope.operators.cleaning import (
    parse_cells,
    get_existing_columns,
    title_case_labels,
)
from staffscope.operators.headers import apply_column_map, canonicalize_headers
from staffscope.operators.imputation import fill_nulls_with_medians, impute_group_median
from staffscope.operators.ranking import dedupe_first
from staffscope.operators.tables import combine_summaries
from staffscope.workspace import materialize, write_with_metrics


def clean_and_profile(
    raw_df: DataFrame,
    order_by: str,
    dataset_name: str,
    column_map: Mapping[str, str] | None = None,
    fill_gaps: bool = True,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the `clean_table` output, minus `order_by`, and the `build_quality_profile` record in a single pass.

    Metrics collected in the scan stage would double count a task retried after executor loss. Instead, deduplication
    sums each key's counts onto its first row, and they are aggregated once in the final stage. For the same reason,
    rows without a year are carried through with their measures nulled and are only filtered out at the end.

    The pass persists its rows with `write`. They are the final result unless global median imputation is still needed.
    """
    renamed_df = canonicalize_headers(raw_df, column_map)
    columns = [column for column in renamed_df.columns if column != order_by]
    measures = get_existing_columns(renamed_df, MEASURE_COLUMNS)
    has_year = "year IS NOT NULL" if "year" in columns else "true"
    raw_null_flags = {
        f"_nulls_{i}": f"bigint({column} IS NULL)"
        for i, column in enumerate(quote_identifiers(columns))
    }
    flagged_df = renamed_df.selectExpr(
        "*",
        "1L AS _lines",
        *[f"{flag} AS {alias}" for alias, flag in raw_null_flags.items()],
    )

    deduped_df = dedupe_first(
        parse_cells(flagged_df),
        get_existing_columns(renamed_df, KEY_COLUMNS),
        order_by,
        summed=["_lines", *raw_null_flags],
    )
    if fill_gaps:
        masked_measures = {
            measure: F.expr(f"IF({has_year}, {measure}, NULL)") for measure in measures
        }
        deduped_df = impute_group_median(
            deduped_df.withColumns(masked_measures),
            get_existing_columns(renamed_df, LABEL_COLUMNS),
            measures,
        )
    clean_null_flags = {
        f"_gaps_{i}": f"{has_year} AND {column} IS NULL"
        for i, column in enumerate(quote_identifiers(columns))
    }
    written_df, metrics = write_with_metrics(
        title_case_labels(deduped_df.drop(order_by)),
        lambda observed_df: write(
            observed_df.filter(has_year).select(*quote_identifiers(columns))
        ),
        lines=F.expr("coalesce(sum(_lines), 0)"),
        rows=F.expr(f"count_if({has_year})"),
        **{alias: F.expr(f"coalesce(sum({alias}), 0)") for alias in raw_null_flags},
        **{
            alias: F.expr(f"count_if({flag})")
            for alias, flag in clean_null_flags.items()
        },
    )

    nulls_before = dict(
        zip(
            apply_column_map(raw_df.drop(order_by), column_map or {}).columns,
            map(metrics.get, raw_null_flags),
        )
    )
    nulls_after = dict(zip(columns, map(metrics.get, clean_null_flags)))
    measures_to_impute = [
        measure
        for measure in measures
        if fill_gaps and 0 < nulls_after[measure] < metrics["rows"]
    ]
    profile = {
        "dataset": dataset_name,
        "rows_before": metrics["lines"],
        "rows_after": metrics["rows"],
        "dropped_rows": metrics["lines"] - metrics["rows"],
        "columns_after": columns,
        "missing_values_before": nulls_before,
        "missing_values_after": nulls_after | dict.fromkeys(measures_to_impute, 0),
    }
    return (
        fill_nulls_with_medians(written_df, measures_to_impute, metrics["rows"]),
        profile,
    )


def _count_nulls(df: DataFrame, **column_sets: Sequence[str]) -> DataFrame:
    """Return a single row with the row count (`rows`) and an array of null counts for each column set."""
    count_exprs = [
        f"array({', '.join(f'count_if({quote_identifier(name)} IS NULL)' for name in columns)}) AS {alias}"
        for alias, columns in column_sets.items()
    ]
    return df.selectExpr("count(*) AS rows", *count_exprs)


def _to_count_map(columns: Sequence[str], counts_col: str) -> Column:
    return F.map_from_arrays(F.lit(list(columns)), counts_col)


def build_quality_profile(
    raw_df: DataFrame, clean_df: DataFrame, dataset_name: str
) -> DataFrame:
    """Build a dataset's quality profile: final columns, plus row and null counts before and after cleaning."""
    counts_df = combine_summaries(
        {
            "before": _count_nulls(raw_df, nulls=raw_df.columns),
            "after": _count_nulls(clean_df, nulls=clean_df.columns),
        }
    )
    return counts_df.select(
        F.lit(dataset_name).alias("dataset"),
        F.expr("before.rows AS rows_before"),
        F.expr("after.rows AS rows_after"),
        F.expr("before.rows - after.rows AS dropped_rows"),
        F.lit(clean_df.columns).alias("columns_after"),
        _to_count_map(raw_df.columns, "before.nulls").alias("missing_values_before"),
        _to_count_map(clean_df.columns, "after.nulls").alias("missing_values_after"),
    )


def profile_missing_values(
    raw_df: DataFrame, clean_df: DataFrame, dataset_name: str
) -> DataFrame:
    """Return one row per canonical column, counting source nulls and parse failures separately.

    `raw_df` is the unparsed table with canonical column names.
    """
    columns = get_existing_columns(raw_df, PANEL_COLUMNS)
    raw_copies = {f"_raw_{name}": F.col(name) for name in columns}
    before_df = _count_nulls(
        parse_cells(raw_df.withColumns(raw_copies)),
        raw=list(raw_copies),
        parsed=columns,
    )
    return (
        combine_summaries(
            {"before": before_df, "after": _count_nulls(clean_df, nulls=columns)}
        )
        .select(
            "*",
            F.lit(dataset_name).alias("dataset"),
            F.posexplode(F.lit(columns)).alias("place", "column_name"),
        )
        .selectExpr(
            "dataset",
            "column_name",
            "before.rows AS rows_before",
            "after.rows AS rows_after",
            "before.rows - after.rows AS dropped_rows",
            "before.raw[place] AS missing_before",
            "before.parsed[place] - before.raw[place] AS unparsed",
            "after.nulls[place] AS missing_after",
        )
    )
