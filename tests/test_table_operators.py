"""Tests for generic table operators, including distributed replacements for single-task sorts and medians."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffscope.operators import quantiles, tables
from staffscope.operators.joins import (
    join_group_summary,
    filter_by_allow_list,
    join_lookup,
)
from staffscope.operators.ranking import dedupe_first, add_row_numbers, top_n_per_group
from staffscope.session import settings
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def table(spark):
    rows = [
        (1, "a", 1.0),
        (2, "a", None),
        (3, "b", float("nan")),
        (4, None, 4.0),
        (5, None, 5.0),
    ]
    return spark.createDataFrame(rows, "id int, `area.name` string, value double")


def test_column_selection_and_defaults(table):
    assert tables.select_columns(
        table, {"area.name": "region", "absent": "x"}, missing_ok=True
    ).columns == ["region"]
    assert tables.with_default_columns(
        table, {"id": F.lit(0), "unit": F.lit("fte")}
    ).first() == (1, "a", 1.0, "fte")


def test_filters(spark, table):
    assert collect_rows(
        tables.filter_equals(table, {"area.name": "a", "value": 1.0}).select("id")
    ) == [(1,)]
    assert tables.drop_null_rows(table, ["area.name", "value"]).count() == 2
    duplicate_keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
    for allow_list in (["a"], duplicate_keys_df):
        assert_same_rows(
            filter_by_allow_list(table, "area.name", allow_list).select("id"),
            [(1,), (2,)],
        )


def test_aggregations_skip_null_keys_and_treat_missing_values_as_zero(table):
    assert_same_rows(
        tables.sum_measures(table, ["area.name"], {"sum": F.col("value")}),
        [("a", 1.0), ("b", 0.0)],
    )
    assert_same_rows(
        tables.count_events(table, ["area.name"], "rows"), [("a", 2), ("b", 1)]
    )


def test_pivot_and_unpivot(spark):
    long_df = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a", 2.0), (2, "b", 5.0)],
        "year int, region string, value double",
    )
    wide_df = tables.pivot_wide(long_df, "year", "region", "value")
    assert_same_rows(wide_df, [(1, 3.0, None), (2, None, 5.0)])
    assert_same_rows(
        tables.unpivot_long(wide_df, ["year"], {"a": "A!"}, "label", "value"),
        [(1, "A!", 3.0), (2, "A!", None)],
    )


def test_preview_sorts_nulls_last(table):
    assert [
        row.id
        for row in tables.preview(
            table.repartition(3), ["area.name", "id"], 4
        ).collect()
    ] == [1, 2, 3, 4]


def test_first_row_per_key(table):
    deduped_df = dedupe_first(
        table.orderBy(F.desc("id")), ["area.name"], "id", count_as="rows"
    )
    assert_same_rows(deduped_df.select("id", "rows"), [(1, 2), (3, 1), (4, 2)])
    assert dedupe_first(table, [], "id").count() == 5
    assert_same_rows(
        top_n_per_group(table, ["area.name"], [F.desc("id")], 1, "rank").select("id"),
        [(2,), (3,), (5,)],
    )


def test_null_safe_join_is_opt_in(spark, table):
    lookup_df = spark.createDataFrame(
        [("a", "x"), (None, "y")], "`area.name` string, fact string"
    )
    assert join_lookup(table, lookup_df, ["area.name"]).count() == 2
    assert join_lookup(table, lookup_df, ["area.name"], match_nulls=True).count() == 4
    assert {
        row.top
        for row in join_group_summary(
            table, table.agg(F.max("id").alias("top")), []
        ).collect()
    } == {5}


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = [
        (group, i * 7919 % 1009)
        for group, size in [("large", 1000), ("small", 3), (None, 40)]
        for i in range(size)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            spark.createDataFrame(rows, "kind string, member int"),
            ["kind"],
            "member",
            "rank",
        )
    expected = [
        (
            group,
            member,
            sum(
                other_group == group and other_member <= member
                for other_group, other_member in rows
            ),
        )
        for group, member in rows
    ]
    assert_same_rows(numbered_df, expected)


class TestExactQuantiles:
    LEVELS = {"least": 0.0, "lower": 0.25, "middle": 0.5, "top": 0.999, "greatest": 1.0}

    @pytest.fixture(scope="class")
    @staticmethod
    def samples():
        rng = random.Random(3)
        return {
            "spread": [rng.gauss(0, 1) for _ in range(20_000)],
            "heavy tails": [
                rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(3001)
            ],
            "two values": [1.0] * 1000 + [2.0] * 1000,
            "tied middle": [0.0] * 2000 + [rng.uniform(-1, 1) for _ in range(2000)],
            "gap at the middle": [rng.random() + 1e6 * (i % 2) for i in range(4000)],
            "single": [5.0],
            None: [float(i) for i in range(500)],
        }

    @pytest.fixture
    def values(self, spark, samples):
        rows = [
            (name, value)
            for name, sample in samples.items()
            for value in [*sample, None]
        ] + [("only nulls", None)]
        return spark.createDataFrame(rows, "name string, value double")

    @pytest.mark.parametrize("values_per_task", [10, 1000, 10**6])
    def test_matches_numpy_for_any_values_per_task(
        self, samples, values, values_per_task
    ):
        result_df = quantiles.exact_quantiles(
            values, ["name"], "value", self.LEVELS, values_per_task=values_per_task
        )
        levels = list(self.LEVELS.values())
        assert_same_rows(
            result_df,
            [
                (name, len(x), *np.quantile(x, levels).tolist())
                for name, x in samples.items()
            ],
            0,
        )

    def test_without_grouping_keys(self, samples, values):
        all_values = np.concatenate(list(samples.values()))
        result_df = quantiles.exact_quantiles(
            values, [], "value", {"lower": 0.25}, values_per_task=100
        )
        assert_same_rows(
            result_df, [(len(all_values), np.quantile(all_values, 0.25).item())], 0
        )

    def test_candidate_ranges_stay_within_values_per_task(self, samples, values):
        ranges_df = quantiles._find_large_group_ranges(
            values.toDF("name", "_value").dropna(), ["name"], [0.5], 1000
        )
        for row in ranges_df.collect():
            assert (
                sum(row["_low0"] < value < row["_high0"] for value in samples[row.name])
                <= 1000
            )
