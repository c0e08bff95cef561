"""Test header resolution, cleaning, preparation and integration on small examples of synthetic dirty data."""

from collections import defaultdict

import pytest

from staffscope.errors import InputError
from staffscope.operators import dashboard, preparation
from staffscope.operators.cleaning import clean_table, parse_cells
from staffscope.operators.demand import estimate_distinct_cases
from staffscope.operators.headers import canonicalize_headers, resolve_header_arrays
from staffscope.operators.imputation import trace_imputation
from staffscope.operators.integration import integrate_panel
from staffscope.operators.quality import build_quality_profile
from staffscope.queries import cleaning as queries
from staffscope.queries.planning import approx_distinct_cases
from staffscope.queries.preparation_sql import VALID_CASE_REPORTS
from staffscope.sources.tables import SCHEMAS, read_allow_list, read_table
from tests.support import assert_same_rows, run_duckdb_query, collect_rows


@pytest.fixture
def dirty(spark):
    rows = [
        (1, "2020", " north ", "10"),
        (2, "2020", "north", "99"),
        (3, "2021", "north", "junk"),
        (4, "2022", "north", "30"),
        (5, "2020", "NORTH", "100"),
        (6, "2009/2010", "north", "500"),
        (7, "2020", "south", None),
        (8, "2020", None, None),
    ]
    return spark.createDataFrame(rows[::-1], ["line", "Fiscal Year", "HA", "FTE"])


class TestHeaders:
    @pytest.mark.parametrize(
        "headers, column_map, expected",
        [
            (
                ["Fiscal Year", "HA", " FTE "],
                {},
                ["year", "region", "workforce_supply"],
            ),
            (
                ["YEAR", "Fiscal_Year", "FTE", "Supply"],
                {},
                ["year", "fiscal_year", "fte", "workforce_supply"],
            ),
            (
                ["Region.Name", "Métier"],
                {"region name": "Region", "MÉTIER": "role", "ward": "x"},
                ["region", "profession"],
            ),
            (["a", "b"], {"a": "b", "b": "c"}, ["b", "c"]),
        ],
    )
    def test_columns_and_header_arrays_resolve_to_same_names(
        self, spark, headers, column_map, expected
    ):
        assert (
            canonicalize_headers(
                spark.createDataFrame([headers], headers), column_map
            ).columns
            == expected
        )
        schema = "header array<string>, column_map array<struct<header: string, target: string>>"
        headers_df = spark.createDataFrame(
            [(headers, list(column_map.items()))], schema
        )
        assert resolve_header_arrays(headers_df).first().final_names == expected

    def test_header_collision_raises(self, spark):
        with pytest.raises(InputError, match="fte"):
            canonicalize_headers(spark.createDataFrame([(1, 2)], ["FTE", "fte "]))


class TestCleanTable:
    def test_applies_steps_in_order(self, dirty):
        expected = [
            (1, 2020, "North", 10.0),
            (3, 2021, "North", 20.0),
            (4, 2022, "North", 30.0),
            (5, 2020, "North", 100.0),
            (7, 2020, "South", 25.0),
            (8, 2020, None, 25.0),
        ]
        assert_same_rows(clean_table(dirty, "line"), expected)

    def test_fold_case_deduplicates_case_insensitively(self, dirty):
        assert sorted(
            row.line for row in clean_table(dirty, "line", fold_case=True).collect()
        ) == [1, 3, 4, 7, 8]

    def test_approximate_median_is_a_middle_value(self, dirty):
        assert clean_table(dirty, "line", approximate=True).filter(
            "line = 7"
        ).first().workforce_supply in (20, 30)

    def test_quality_profile(self, dirty):
        profile = build_quality_profile(
            dirty.drop("line"), clean_table(dirty, "line").drop("line"), "staff"
        ).first()
        assert profile[:5] == ("staff", 8, 6, 2, ["year", "region", "workforce_supply"])
        assert profile.missing_values_before == {"Fiscal Year": 0, "HA": 1, "FTE": 2}
        assert profile.missing_values_after == {
            "year": 0,
            "region": 1,
            "workforce_supply": 0,
        }

    def test_keeps_all_rows_without_key_columns(self, spark):
        df = spark.createDataFrame(
            [(1, 2, "x"), (2, 2, "x"), (3, None, " y ")],
            "line int, pop int, Note string",
        )
        assert_same_rows(
            clean_table(df, "line"), [(1, 2.0, "x"), (2, 2.0, "x"), (3, 2.0, " y ")]
        )

    def test_typed_columns_parse_like_strings(self, spark):
        df = spark.createDataFrame(
            [(2020.0, 7, 1), (2020.5, 8, 2)],
            "year double, region int, population bigint",
        )
        assert_same_rows(parse_cells(df), [(2020, "7", 1.0), (None, "8", 2.0)])

    def test_preserves_all_null_column_and_empty_table(self, dirty):
        assert [
            row.workforce_supply
            for row in clean_table(dirty.filter("line >= 7"), "line").collect()
        ] == [None] * 2
        traced_df = trace_imputation(
            parse_cells(canonicalize_headers(dirty.filter("line = 7"))),
            ["region"],
            "workforce_supply",
        )
        assert collect_rows(traced_df) == [(7, 2020, "south", None, "none", 0)]
        assert clean_table(dirty.filter("false"), "line").collect() == []


def test_approximate_median_imputation_is_within_rank_tolerance(spark, any_dir):
    result = {
        row.line_no: row
        for row in queries.approx_median_impute(spark, any_dir).collect()
    }
    exact_methods = {
        row.line_no: row.fill_method
        for row in queries.imputation_audit(spark, any_dir).collect()
    }
    assert_same_rows(
        [row[:4] for row in result.values()],
        queries.clean_workforce(spark, any_dir).drop("workforce_supply", "remark"),
    )
    assert all(
        row.fill_method == exact_methods.get(line_no, "observed")
        for line_no, row in result.items()
    )

    observed = defaultdict(list)
    imputed = defaultdict(set)
    for parsed_row in queries.parse_workforce_cells(spark, any_dir).collect():
        if row := result.get(parsed_row.line_no):
            group = (
                "column"
                if row.fill_method == "global_median"
                else (parsed_row.region, parsed_row.profession)
            )
            if row.fill_method == "observed":
                assert row.workforce_supply == parsed_row.workforce_supply
                observed[group].append(row.workforce_supply)
            else:
                imputed[group].add(row.workforce_supply)
            if group != "column":
                observed["column"].append(row.workforce_supply)
    assert "column" in imputed
    for group, (value,) in imputed.items():
        num_below = sum(x < value for x in observed[group])
        num_above = sum(x > value for x in observed[group])
        assert max(num_below, num_above) <= 0.502 * len(observed[group])


class TestDistinctCases:
    def test_estimates_are_close_to_exact_counts(self, spark, any_dir):
        count_exprs = (
            "count(*), count(DISTINCT case_id), count(DISTINCT health_authority)"
        )
        sql = f"SELECT year(reported_on) AS year, {count_exprs} FROM ({VALID_CASE_REPORTS}) GROUP BY ROLLUP (year)"
        exact = {
            str(year or "all"): counts
            for year, *counts in run_duckdb_query(sql, any_dir)[1]
        }
        estimates = {
            period: counts
            for period, *counts in approx_distinct_cases(spark, any_dir).collect()
        }
        assert estimates.keys() == exact.keys()
        for period, counts in estimates.items():
            assert counts[0] == exact[period][0] and counts == pytest.approx(
                exact[period], rel=0.03
            )

    def test_duplicate_rows_do_not_change_estimates(self, spark, data_dir):
        reports_df = read_table(spark, data_dir, "case_reports")
        authorities = read_allow_list(spark, data_dir)
        estimates_df = estimate_distinct_cases(
            reports_df.union(reports_df).repartition(5), authorities
        )
        assert_same_rows(
            estimates_df.drop("report_count"),
            estimate_distinct_cases(reports_df, authorities).drop("report_count"),
        )

    def test_empty_input_returns_grand_total_row(self, spark):
        empty_df = spark.createDataFrame([], SCHEMAS["case_reports"])
        assert collect_rows(estimate_distinct_cases(empty_df, ["North"])) == [
            ("all", 0, 0, 0)
        ]


class TestWorkforceEstimates:
    @pytest.fixture
    def snapshot(self, spark):
        rows = [
            ("1 - A", "10", "0", "0"),
            ("A", " ", "0", "0"),
            ("A Health Authority", "5", "0", "0"),
        ]
        return spark.createDataFrame(
            [*rows, ("B", "1", "1", "1"), ("C", "1", "1", "1")],
            ["ha", *preparation.PROFESSIONS],
        )

    @pytest.fixture
    def population(self, spark):
        totals = [
            (2011, "A", 300.0),
            (2012, "A", 310.0),
            (2011, "B", 0.0),
            (2012, "B", 9.0),
            (2012, "C", 9.0),
        ]
        rows = [
            (year, "Health Authority", name, "Total", total)
            for year, name, total in totals
        ]
        return preparation.prepare_population(
            spark.createDataFrame(rows, SCHEMAS["demographics"]), ["A", "B", "C"]
        )

    def test_headcounts_scale_with_population(self, snapshot, population):
        workforce_df = preparation.prepare_workforce(
            snapshot, population, ["A", "B", "C"]
        )
        gp_df = workforce_df.filter("profession_name = 'General Practitioners'").select(
            "health_authority", "year", "count"
        )
        assert_same_rows(gp_df, [("A", 2011, 15.0), ("A", 2012, 15.5)])
        assert workforce_df.count() == 6

    def test_raises_without_valid_base_year_population(self, snapshot, population):
        with pytest.raises(InputError, match="2011 population"):
            preparation.prepare_workforce(snapshot, population, ["B", "C"])


def test_duplicate_covariate_join_keys_fan_out_rows_at_full_precision(spark):
    workforce_df = spark.createDataFrame(
        [
            ("2020", " North", "Nurses", "16777217"),
            ("2021", "North", "Nurses", "2"),
            ("2020", None, "Nurses", "3"),
        ],
        ["year", "region", "profession", "workforce_supply"],
    )
    population_df = spark.createDataFrame(
        [(2020, "North", 1), (2020, "North", 2), (2020, None, 3)],
        ["year", "region", "population"],
    )
    demand_df = spark.createDataFrame(
        [(2020, "North", 5), (2020, "North", 6), (2022, "North", 7)],
        ["year", "region", "demand_indicator"],
    )
    matched = [
        (2020, "North", "Nurses", 16777217.0, pop, demand)
        for pop in (1.0, 2.0)
        for demand in (5.0, 6.0)
    ]
    assert_same_rows(
        integrate_panel(workforce_df, population_df, demand_df),
        [*matched, (2021, "North", "Nurses", 2.0, None, None)],
    )


def test_custom_sql_check_can_query_cleaned_tables(spark, tiny_dir):
    sql = """
        WITH keys AS (SELECT line_no FROM population_clean UNION ALL SELECT line_no FROM demand_clean)
        SELECT count(*), (SELECT count(*) FROM workforce_clean) FROM keys
    """
    expected = (
        queries.clean_covariates(spark, tiny_dir).count(),
        queries.clean_workforce(spark, tiny_dir).count(),
    )
    assert collect_rows(queries.join_coverage(spark, tiny_dir, sql)) == [expected]


def test_dashboard_tables_handle_missing_values_and_empty_selection(spark):
    panel_df = spark.createDataFrame(
        [(1, 2020, "North", None, 4.0, float("nan"), None)], SCHEMAS["staffing_panel"]
    )
    assert dashboard.supply_vs_population(panel_df).collect() == []
    assert dashboard.filter_panel(panel_df, dashboard.Selection()).count() == 1
    empty_df = dashboard.filter_panel(panel_df, dashboard.Selection(regions=["north"]))
    assert collect_rows(dashboard.compute_panel_kpis(empty_df)) == [
        (0, 0, 0, None, None)
    ]
    assert dashboard.get_filter_options(empty_df).collect() == []
