"""Tests for query plan properties that affect scalability, using small datasets with one hot key."""

import re

import pytest

from staffscope.operators import datasets
from staffscope.operators.cleaning import (
    find_duplicate_submissions,
    deduplicate_submissions,
    parse_cells,
)
from staffscope.operators.dashboard import Selection
from staffscope.operators.deliveries import LINES_PER_CHUNK, parse_deliveries
from staffscope.operators.forecasting.selection import TREND_MODELS, auto_forecast
from staffscope.operators.headers import canonicalize_headers
from staffscope.operators.regression.one_way import fit_regression
from staffscope.queries import dashboard, forecasting, planning
from staffscope.session import settings
from staffscope.sources.tables import read_table
from staffscope.workspace import materialize
from tests.support import assert_same_rows

# Disable broadcast joins and lower the AQE thresholds so that a third of a few thousand rows counts as skew.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df):
    partition_sizes = (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def panel(spark, tiny_dir):
    return read_table(spark, tiny_dir, "staffing_panel")


@pytest.fixture
def lopsided(spark):
    """Return a skewed synthetic panel in which a third of the rows share one (year, region, profession) key."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id AS line_no",
        "int(IF(id % 3 = 0, 2020, 2000 + id % 11)) AS year",
        "IF(id % 3 = 0, 'Hot', concat('Area ', id % 1000)) AS region",
        "'Nurses' AS profession",
        "sin(id) AS workforce_supply",
        "cos(id) AS population",
        "sin(2 * id) AS demand_indicator",
    )


def test_forecast_uses_two_shuffles_and_no_joins(panel):
    plan = plan_of(auto_forecast(panel))
    assert (
        plan.count("Exchange"),
        plan.count("Join"),
        plan.count("ArrowEvalPython"),
    ) == (2, 0, 2)
    assert "partial_sum" in plan
    assert re.search(
        r"FileScan parquet \[year#\d+,region#\d+,profession#\d+,workforce_supply#\d+\]",
        plan,
    )


def test_only_smoothing_parameter_search_uses_python_udfs(spark, tiny_dir, panel):
    jvm_only_dfs = [auto_forecast(panel, models=TREND_MODELS)]
    jvm_only_dfs += [
        forecasting.forecast_holt_fixed(spark, tiny_dir),
        forecasting.rolling_origin_backtest(spark, tiny_dir),
    ]
    for plan in map(plan_of, jvm_only_dfs):
        assert "Python" not in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "chart", [dashboard.supply_trend_by_region, dashboard.supply_vs_demand]
)
def test_dashboard_filters_are_pushed_down(spark, tiny_dir, chart):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            chart(
                spark, tiny_dir, Selection(professions=["a", "b"], years=(2010, 2020))
            )
        )
    pushed_filters = plan.split("PushedFilters")[1]
    assert (
        "In(profession" in pushed_filters
        and "GreaterThanOrEqual(year,2010)" in pushed_filters
    )


@pytest.mark.parametrize(
    "chart", [dashboard.history_with_forecast, dashboard.history_with_auto_forecast]
)
def test_series_filter_is_pushed_down(spark, tiny_dir, chart):
    all_rows = chart(spark, tiny_dir).collect()
    series_key = all_rows[0][:2]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_df = chart(spark, tiny_dir, series_key)
        assert f"EqualTo(region,{series_key[0]})" in plan_of(filtered_df)
    assert_same_rows(filtered_df, [row for row in all_rows if row[:2] == series_key])


def test_file_contents_are_shuffled_once(spark, tiny_dir):
    entries_df, files_df = (
        read_table(spark, tiny_dir, name)
        for name in ("manifest_entries", "landed_files")
    )
    layouts_df = materialize(
        datasets.resolve_dataset_layouts(datasets.resolve_entries(entries_df, files_df))
    )
    with settings(spark, LARGE_SCALE_CONF):
        lines_df = datasets.parse_dataset_lines(layouts_df, files_df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            lines_df._jdf.queryExecution(), "formatted"
        )
    assert (
        len(re.findall(r"Exchange\nInput .*(body|_chunk|raw_text|cells)#", plan)) == 1
    )


def test_cells_are_parsed_once_and_deduplication_uses_partial_aggregation(
    spark, tiny_dir
):
    returns_df = read_table(spark, tiny_dir, "demand_returns")
    plan = plan_of(
        deduplicate_submissions(
            parse_cells(canonicalize_headers(returns_df)), "line_no"
        )
    )
    assert "partial_min_by" in plan and not re.search(
        "Filter.*RLIKE|SortAggregate", plan
    )


def test_top_n_region_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(planning.largest_shortfalls(spark, tiny_dir)),
    )


def test_joins_split_hot_key_across_partitions(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_max_partition_share(
                find_duplicate_submissions(lopsided, "line_no", "workforce_supply")
            )
            < 0.1
        )
        assert (
            get_max_partition_share(fit_regression(lopsided).fitted_rows(lopsided))
            < 0.1
        )


def test_large_file_is_fully_parsed_across_partitions(spark):
    line_numbers = range(2, 8 * LINES_PER_CHUNK + 2)
    file_df = spark.createDataFrame(
        [(1, "line\n" + "\n".join(map(str, line_numbers)))], "file_id int, body string"
    )
    with settings(spark, LARGE_SCALE_CONF):
        lines_df = parse_deliveries(file_df)
        assert get_max_partition_share(lines_df) < 0.3
        assert (
            lines_df.where("cells[0] = string(line_no)").distinct().count()
            == lines_df.count()
            == len(line_numbers)
        )
