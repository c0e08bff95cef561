"""Median imputation for missing measures: use the series median first, then fall back to the global median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.names import quote_identifiers, column, quote_identifier
from staffscope.operators.joins import join_group_summary, join_lookup
from staffscope.operators.quantiles import approximate_quantiles, exact_quantiles
from staffscope.workspace import materialize_with_metrics


def _has_non_null_keys(group_keys: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in group_keys)
    )


def impute_group_median(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    eligible: Column | None = None,
) -> DataFrame:
    """Fill nulls with the exact median of the row's group. By default, rows with a null group key are not imputed.

    Intended for deduplicated series, where each group has at most one row per period. For groups of unbounded
    size, use `impute_global_median` with `by`.
    """
    if not group_keys or not measures:
        return df
    eligible = _has_non_null_keys(group_keys) if eligible is None else eligible
    window = Window.partitionBy(*quote_identifiers(group_keys))
    return df.withColumns(
        {
            name: F.coalesce(
                column(name), F.when(eligible, F.median(column(name)).over(window))
            )
            for name in measures
        }
    )


def impute_global_median(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Fill nulls with the column median, computed globally or per dataset identified by the `by` columns.

    The input is materialized because it is read both to compute the medians and to fill the nulls. That pass also
    finds which measures contain nulls. Medians are skipped for measures and datasets that have none.
    """
    if not measures:
        return df
    materialized_df, counts = materialize_with_metrics(
        df, _rows=F.count("*"), **{name: F.count(column(name)) for name in measures}
    )
    measures_to_impute = [
        name for name in measures if 0 < counts[name] < counts["_rows"]
    ]
    return fill_nulls_with_medians(
        materialized_df, measures_to_impute, counts["_rows"], by, approximate
    )


def fill_nulls_with_medians(
    df: DataFrame,
    measures: Sequence[str],
    row_count: int,
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Run the fill step of `impute_global_median`, given a materialized `df`, its size and the measures with nulls."""
    if not measures:
        return df
    unpivot_sql = f"posexplode(array({', '.join(quote_identifiers(measures))})) AS (_measure, _cell)"
    long_df = df.selectExpr(*quote_identifiers(by), unpivot_sql)
    if by:
        groups_with_nulls_df = long_df.filter("_cell IS NULL").drop("_cell").distinct()
        long_df = join_lookup(
            long_df,
            groups_with_nulls_df,
            [*by, "_measure"],
            "left_semi",
            match_nulls=True,
        )
    medians_df = _compute_medians(
        long_df, [*by, "_measure"], "_cell", row_count, approximate
    )
    median_cols = [f"_median{i}" for i in range(len(measures))]
    pivoted_df = medians_df.groupBy(*quote_identifiers(by)).agg(
        *[
            F.expr(f"max(IF(_measure = {i}, median, NULL)) AS {median_col}")
            for i, median_col in enumerate(median_cols)
        ]
    )
    fill_exprs = {
        name: F.coalesce(column(name), median_col)
        for name, median_col in zip(measures, median_cols)
    }
    return (
        join_group_summary(df, pivoted_df, by)
        .withColumns(fill_exprs)
        .drop(*median_cols)
    )


def trace_imputation(
    df: DataFrame, group_keys: Sequence[str], measure: str, approximate: bool = False
) -> DataFrame:
    """Impute one measure with group medians, then the global median, and record the source of each value.

    `fill_method` is 'observed', 'group_median', 'global_median', or 'none' if the column is entirely null.
    `donor_count` is the number of values used to compute an imputed row's median.
    """
    flagged_df = df.withColumns(
        {
            "_observed": column(measure).isNotNull(),
            "_group_donors": F.count(column(measure)).over(
                Window.partitionBy(*quote_identifiers(group_keys))
            ),
        }
    )
    imputed_df, counts = materialize_with_metrics(
        impute_group_median(flagged_df, group_keys, [measure]), rows=F.count("*")
    )
    global_median_df = _compute_medians(
        imputed_df, [], measure, counts["rows"], approximate
    ).toDF("_global_donors", "_global_median")
    has_value = f"{quote_identifier(measure)} IS NOT NULL"
    traced_df = join_group_summary(imputed_df, global_median_df, []).withColumns(
        {
            measure: F.coalesce(column(measure), "_global_median"),
            "fill_method": F.expr(
                f"CASE WHEN _observed THEN 'observed' WHEN {has_value} THEN 'group_median' "
                "WHEN _global_donors > 0 THEN 'global_median' ELSE 'none' END"
            ),
            "donor_count": F.expr(
                f"CASE WHEN _observed THEN NULL WHEN {has_value} THEN _group_donors ELSE _global_donors END"
            ),
        }
    )
    return traced_df.drop(
        "_observed", "_group_donors", "_global_donors", "_global_median"
    )


def _compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_count: int,
    approximate: bool,
) -> DataFrame:
    if approximate:
        return approximate_quantiles(df, keys, value_col, {"median": 0.5})
    return exact_quantiles(df, keys, value_col, {"median": 0.5}, row_count)
