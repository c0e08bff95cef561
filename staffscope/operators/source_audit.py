"""Audits of raw source preparation: label normalization and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.dates import event_date
from staffscope.functions.text import normalize_label
from staffscope.operators.joins import join_lookup
from staffscope.operators.preparation import AUTHORITY_TOTALS_FILTER
from staffscope.operators.tables import (
    count_events,
    equals_all,
    filter_equals,
    union_by_name,
)


def _select_source_labels(
    source_df: DataFrame, source_name: str, label_col: str, **flags: Column
) -> DataFrame:
    flag_cols = [flag.alias(flag_name) for flag_name, flag in flags.items()]
    return source_df.select(
        F.lit(source_name).alias("source_table"),
        F.col(label_col).alias("raw_label"),
        *flag_cols,
    )


def _flag_allowed_labels(labels_df: DataFrame, authorities_df: DataFrame) -> DataFrame:
    allowlist_df = (
        authorities_df.toDF("normalized").distinct().withColumn("listed", F.lit(True))
    )
    normalized_df = labels_df.withColumn(
        "normalized", normalize_label(F.col("raw_label"))
    )
    return join_lookup(normalized_df, allowlist_df, ["normalized"], "left").fillna(
        {"listed": False}
    )


def audit_authority_labels(
    demographics_df: DataFrame,
    snapshot_df: DataFrame,
    case_reports_df: DataFrame,
    authorities_df: DataFrame,
) -> DataFrame:
    """Return each raw authority label per source, with its normalized form, allowlist status and row count."""
    authority_rows_df = filter_equals(
        demographics_df, {"region_type": AUTHORITY_TOTALS_FILTER["region_type"]}
    )
    labels_df = union_by_name(
        [
            _select_source_labels(authority_rows_df, "demographics", "region_name"),
            _select_source_labels(snapshot_df, "practitioner_snapshot", "ha"),
            _select_source_labels(case_reports_df, "case_reports", "ha"),
        ]
    )
    counts_df = count_events(labels_df, ["source_table", "raw_label"], "row_count")
    return _flag_allowed_labels(counts_df, authorities_df).select(
        "source_table", "raw_label", "normalized", "listed", "row_count"
    )


def reconcile_row_counts(
    demographics_df: DataFrame,
    snapshot_df: DataFrame,
    case_reports_df: DataFrame,
    authorities_df: DataFrame,
) -> DataFrame:
    """Count rows per source and outcome. Each row gets its first matching outcome, so counts sum to source totals."""
    always_true = F.lit(True)
    has_date = event_date(F.col("reported_date")).isNotNull()
    has_year = F.col("year").isNotNull()
    labels_df = union_by_name(
        [
            _select_source_labels(
                demographics_df,
                "demographics",
                "region_name",
                wanted=equals_all(AUTHORITY_TOTALS_FILTER),
                dated=has_year,
            ),
            _select_source_labels(
                snapshot_df,
                "practitioner_snapshot",
                "ha",
                wanted=always_true,
                dated=always_true,
            ),
            _select_source_labels(
                case_reports_df,
                "case_reports",
                "ha",
                wanted=always_true,
                dated=has_date,
            ),
        ]
    )
    outcome = F.expr(
        "CASE WHEN wanted IS NOT TRUE THEN 'other_level' WHEN NOT listed THEN 'unlisted_region' "
        "WHEN NOT dated THEN 'bad_time' ELSE 'kept' END AS outcome"
    )
    counts_df = _flag_allowed_labels(
        labels_df.groupBy(*labels_df.columns).count(), authorities_df
    )
    return counts_df.groupBy("source_table", outcome).agg(
        F.sum("count").alias("row_count")
    )
