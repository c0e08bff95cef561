"""Consolidate overlapping deliveries into one value per figure, as a current snapshot and as a weekly history.

A figure is one measure for a year and region and, for supply, a profession. Conflicts between datasets are resolved
by latest file, then by manifest order, then by earliest line. Values are never summed, and each measure is resolved
independently, so a newer file that lacks a measure doesn't overwrite it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.formulas import bind, literal
from staffscope.layout import COVARIATE_COLUMNS, KEY_COLUMNS, MEASURE_COLUMNS
from staffscope.operators.cleaning import get_existing_columns
from staffscope.operators.joins import join_lookup
from staffscope.operators.ranking import dedupe_first
from staffscope.operators.tables import drop_null_rows

FIGURE_KEY = ("measure", *KEY_COLUMNS)
FIGURE_COLUMNS = (*FIGURE_KEY, "value", "entry_id", "line_no", "dataset_count")

# Differences within this tolerance are treated as a resubmission of the same value, not a change.
CHANGE_TOLERANCE = 1e-6

# The maximum struct takes precedence. Bitwise NOT (`~`) reverses the id order and, unlike negation, can't overflow.
_CLAIM_STRUCT_SQL = "struct(file_id, ~listed_id AS precedence, line_no, value)"

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def deduplicate_manifest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries with the same source and settings, keeping the first and counting them in `datasets`.

    Such entries report identical values, so a file is cleaned only once even if much of the manifest references it.
    """
    by_source = entries.groupBy(
        *[name for name in entries.columns if name not in ("entry_id", "dataset_name")]
    )
    return by_source.agg(
        F.min("entry_id").alias("entry_id"),
        F.min_by("dataset_name", "entry_id").alias("dataset_name"),
        F.count("*").alias("datasets"),
    )


def extract_reported_figures(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each cleaned dataset's first value per figure as a `claim`, with the number of `datasets` it represents.

    `sources` maps each `entry_id` to its manifest `listed_id`, `file_id`, `datasets` count and optional validity
    interval. It is joined first, while the records are still partitioned by entry from imputation.

    The records are then shuffled once, by year, region and `lane`. `lane` is a salt derived from `entry_id`, which
    avoids skew when many files report the same figure. Deduplication and the downstream aggregation share one sort.
    """
    source_cols = [
        *get_existing_columns(sources, _VALIDITY_COLUMNS),
        "entry_id",
        "listed_id",
        "file_id",
    ]
    source_counts = sources.groupBy(*source_cols).agg(
        F.sum("datasets").alias("datasets")
    )
    joined = join_lookup(
        drop_null_rows(records, ["year", "region"]), source_counts, ["entry_id"]
    )
    num_salts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = joined.withColumn(
        "lane", F.pmod(F.hash("entry_id"), F.lit(num_salts))
    ).repartition("year", "region", "lane")

    stack_args = ", ".join(
        f"'{name}', {'string(NULL)' if name in COVARIATE_COLUMNS else 'profession'}, {name}"
        for name in MEASURE_COLUMNS
    )
    stack_expr = (
        f"stack({len(MEASURE_COLUMNS)}, {stack_args}) AS (measure, profession, value)"
    )
    unpivoted = salted.selectExpr(
        "lane", *source_cols, "datasets", "line_no", "year", "region", stack_expr
    )
    valid_rows = unpivoted.filter(
        f"value IS NOT NULL AND (profession IS NOT NULL OR measure IN {COVARIATE_COLUMNS!r})"
    )
    candidates = valid_rows.withColumn("claim", F.expr(_CLAIM_STRUCT_SQL)).drop("value")
    return dedupe_first(candidates, [*FIGURE_KEY, "lane", *source_cols], "line_no")


def consolidate_figures(reported_figures: DataFrame) -> DataFrame:
    """Reduce the output of `extract_reported_figures` to one row of `FIGURE_COLUMNS` per figure."""
    return _resolve_claims(reported_figures).selectExpr(
        *FIGURE_KEY,
        "claim.value",
        "~claim.precedence AS entry_id",
        "claim.line_no",
        "datasets AS dataset_count",
    )


def _resolve_claims(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*FIGURE_KEY, *extra_keys).agg(
        F.max("claim").alias("claim"), F.sum("datasets").alias("datasets")
    )


def get_measure_table(figures: DataFrame, measure: str) -> DataFrame:
    """Return the figures for one measure, using the column names of a cleaned table."""
    return figures.filter(F.col("measure") == measure).select(
        *KEY_COLUMNS, F.col("value").alias(measure)
    )


def truncate_to_week(timestamp: Column) -> Column:
    """Truncate a date or timezone-naive timestamp to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def build_file_versions(files: DataFrame) -> DataFrame:
    """Return each file that was the latest for its path at the end of a week, with `valid_from` and `valid_to` weeks.

    `valid_to` is exclusive, and null for the current version. A late-arriving file with a lower `file_id` is ignored.
    Files are pre-aggregated to one row per path and week, so frequent redeliveries don't inflate the window partition.
    """
    weekly = drop_null_rows(files, ["file_path"]).groupBy(
        "file_path", truncate_to_week(F.col("landed_at")).alias("valid_from")
    )
    window = Window.partitionBy("file_path").orderBy("valid_from")
    latest = weekly.agg(F.max("file_id").alias("file_id")).withColumn(
        "so_far", F.max("file_id").over(window)
    )
    return (
        latest.filter("file_id = so_far")
        .drop("so_far")
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )


def build_figure_history(reported_figures: DataFrame) -> DataFrame:
    """Build each figure's SCD Type 2 history from `extract_reported_figures` output with `valid_from` and `valid_to`.

    Each row has the `FIGURE_COLUMNS` in effect from week `valid_from` until `valid_to`, and the previous value as
    `old_value`. Intervals in which no dataset reports the figure have a null `value`.

    Reports with the same validity interval are aggregated first, so the array collected per figure is bounded by the
    number of distinct intervals rather than datasets. This runs per `lane` (salt) on the existing partitioning, then
    one shuffle merges the partial results. A figure is evaluated only in weeks where one of its intervals starts or
    ends.
    """
    partial_aggs = _resolve_claims(reported_figures, "lane", *_VALIDITY_COLUMNS).drop(
        "lane"
    )
    by_figure = _resolve_claims(
        partial_aggs.repartition(*FIGURE_KEY), *_VALIDITY_COLUMNS
    ).groupBy(*FIGURE_KEY)
    intervals = by_figure.agg(
        F.expr("collect_list(struct(valid_from, valid_to, claim, datasets)) AS own")
    )
    boundary_weeks = (
        "sort_array(array_compact(array_union(own.valid_from, own.valid_to)))"
    )
    active_intervals = "filter(own, stretch -> stretch.valid_from <= week AND coalesce(week < stretch.valid_to, true))"
    state = "struct(week, array_max(live.claim) AS claim, aggregate(live.datasets, 0L, (a, b) -> a + b) AS datasets)"
    history_row = """struct(
        state.claim.value, ~state.claim.precedence AS entry_id, state.claim.line_no, state.datasets AS dataset_count,
        state.week AS valid_from, get(states, i + 1).week AS valid_to, get(states, i - 1).claim.value AS old_value)"""
    states = (
        f"transform({boundary_weeks}, week -> {bind('live', active_intervals, state)})"
    )
    history_rows = bind(
        "states", states, f"transform(states, (state, i) -> {history_row})"
    )
    return intervals.selectExpr(*FIGURE_KEY, f"inline({history_rows})")


def get_release_as_of(history: DataFrame, as_of_date: Column) -> DataFrame:
    """Return a snapshot of the figures at the end of the week containing `as_of_date`."""
    week = truncate_to_week(as_of_date)
    is_active = (F.col("valid_from") <= week) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > week)
    )
    return history.filter(is_active & F.col("value").isNotNull()).select(
        *FIGURE_COLUMNS
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row per week and figure that was 'added', 'changed' or 'removed' since the previous release."""
    change_kind = f"""CASE WHEN old_value IS NULL THEN 'added' WHEN value IS NULL THEN 'removed'
        WHEN abs(value - old_value) > {literal(CHANGE_TOLERANCE)} THEN 'changed' END"""
    changes = history.selectExpr(
        "valid_from AS week_start",
        *FIGURE_KEY,
        f"{change_kind} AS change_kind",
        "old_value",
        "value AS new_value",
    )
    return changes.filter("change_kind IS NOT NULL")
