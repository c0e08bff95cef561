"""Tests that compare the regressions with least squares on explicit dummy variables and with Spark ML."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from staffscope.operators.regression.factors import compute_triangular_factors
from staffscope.operators.regression.moments import POOLED_SPEC, RegressionSpec
from staffscope.operators.regression.one_way import fit_regression, evaluate_holdout
from staffscope.operators.regression.two_way import compute_two_way_residuals
from staffscope.queries import regression as queries
from staffscope.session import settings
from staffscope.sources.tables import SCHEMAS
from tests import by_hand
from tests.support import assert_same_rows, bytes_read


def make_panel_rows(regions=3, years=6, **overrides):
    """Generate synthetic panel rows. Each override maps a column name to a function of region index and year."""
    rng = random.Random(5)
    rows = []
    for region in range(regions):
        for year in range(2015, 2015 + years):
            row = {
                "line_no": len(rows),
                "year": year,
                "region": f"area {region}",
                "profession": rng.choice(["nurses", "midwives", "porters"]),
                "workforce_supply": 20.0 * region + year - 2000 + rng.gauss(0, 3),
                "population": rng.uniform(1e5, 2e5),
                "demand_indicator": rng.uniform(10, 90),
            }
            rows.append(
                row
                | {name: value_fn(region, year) for name, value_fn in overrides.items()}
            )
    return rows


def make_panel(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["staffing_panel"])


def compute_fit_statistics(panel, spec=POOLED_SPEC):
    fit = fit_regression(panel, spec)
    return fit.fit_statistics(fit.fitted_rows(panel))


def expected_coefficients(fit):
    rows = []
    for term, (estimate, std_error) in fit.terms().items() if fit.rows else []:
        t_value = estimate / std_error if std_error else None
        p_value = by_hand.two_sided_t_pvalue(t_value, fit.df) if std_error else None
        rows.append(
            (
                term,
                estimate,
                std_error,
                t_value,
                0.0 if std_error and p_value < 2e-16 else p_value,
            )
        )
    return rows


def expected_predictions(fit):
    return [
        (row["line_no"], *prediction)
        for row, prediction in zip(fit.rows, fit.predict(fit.rows))
    ]


def expected_two_way_fit(rows):
    numeric_cols = ["year", "population", "demand_indicator", "workforce_supply"]
    rows = [
        r
        for r in rows
        if None not in (r["region"], r["profession"])
        and all(by_hand.is_finite_number(r[n]) for n in numeric_cols)
    ]
    *predictors, actual = np.array(
        [[row[name] for row in rows] for name in numeric_cols], dtype=float
    )
    indicators = [
        [row[name] == level for row in rows]
        for name in ("region", "profession")
        for level in {r[name] for r in rows}
    ]
    design = np.column_stack(
        [*[(x - x.mean()) / (x.std() or 1) for x in predictors], *indicators]
    )
    fitted = design @ np.linalg.lstsq(design, actual, rcond=1e-10)[0]
    return [
        (row["line_no"], value, row["workforce_supply"] - value)
        for row, value in zip(rows, fitted.tolist())
    ]


@pytest.fixture(scope="module")
def panel_rows(any_dir):
    return by_hand.read_rows(any_dir, "staffing_panel")


def group_by_profession(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["profession"]].append(row)
    return {
        profession: group_rows
        for profession, group_rows in groups.items()
        if profession is not None
    }


class TestOnTables:
    def test_coefficients(self, spark, any_dir, panel_rows):
        expected = expected_coefficients(by_hand.ReferenceRegression(panel_rows))
        assert_same_rows(
            queries.regression_coefficients(spark, any_dir), expected, 1e-8
        )

    def test_predictions(self, spark, any_dir, panel_rows):
        predictions = queries.regression_predictions(spark, any_dir).select(
            "line_no", "predicted_supply", "lwr", "upr"
        )
        assert_same_rows(
            predictions, expected_predictions(by_hand.ReferenceRegression(panel_rows))
        )

    def test_fit_statistics(self, spark, any_dir, panel_rows):
        fit = by_hand.ReferenceRegression(panel_rows)
        n_obs = len(fit.rows)
        model_dof = len(fit.estimates) - 1
        r_squared = float(1 - fit.residuals.var() / fit.actual.var())
        expected = (
            n_obs,
            len(fit.regions),
            model_dof,
            fit.df,
            *np.quantile(fit.residuals, [0, 0.25, 0.5, 0.75, 1]).tolist(),
        )
        expected += (fit.sigma, r_squared, 1 - (1 - r_squared) * (n_obs - 1) / fit.df)
        expected += (r_squared / model_dof / ((1 - r_squared) / fit.df),)
        assert_same_rows(
            queries.regression_fit_stats(spark, any_dir).drop("f_p_value"), [expected]
        )

    def test_by_profession(self, spark, any_dir, panel_rows):
        fits = {
            profession: by_hand.ReferenceRegression(rows)
            for profession, rows in group_by_profession(panel_rows).items()
        }
        expected = [
            (profession, term, len(fit.rows), len(fit.regions), *fit.terms()[term])
            for profession, fit in fits.items()
            if fit.rows
            for term in fit.used
        ]
        assert_same_rows(
            queries.regression_by_profession(spark, any_dir), expected, 1e-10
        )

    def test_holdout_score(self, spark, any_dir, panel_rows):
        valid_rows = list(filter(by_hand.is_modelled, panel_rows))
        fit = by_hand.ReferenceRegression(
            [row for row in valid_rows if row["year"] <= 2022]
        )
        expected = []
        for year in {row["year"] for row in valid_rows if row["year"] > 2022}:
            holdout_rows = [row for row in valid_rows if row["year"] == year]
            scored_rows = list(filter(fit.can_score, holdout_rows))
            errors = np.array(
                [
                    row["workforce_supply"] - prediction[0]
                    for row, prediction in zip(scored_rows, fit.predict(scored_rows))
                ]
            )
            expected.append(
                (
                    year,
                    len(scored_rows),
                    len(holdout_rows) - len(scored_rows),
                    (errors**2).mean().item() ** 0.5,
                    errors.mean().item(),
                )
            )
        assert_same_rows(queries.regression_holdout_score(spark, any_dir), expected)

    def test_projection(self, spark, any_dir, panel_rows):
        totals = defaultdict(list)
        for row in by_hand.read_rows(any_dir, "demographics"):
            is_service_area_total = (
                row["region_type"] == "Service Area" and row["gender"] == "Total"
            )
            if (
                is_service_area_total
                and by_hand.is_finite_number(row["total"])
                and row["year"] in range(2026, 2031)
            ):
                totals[row["region_name"], row["year"]].append(row["total"])
        projections = [
            {"region": region, "year": year, "population": max(values)}
            for (region, year), values in totals.items()
        ]
        expected = []
        for profession, rows in group_by_profession(panel_rows).items():
            fit = by_hand.ReferenceRegression(rows, ["population"])
            scored_rows = list(filter(fit.can_score, projections))
            for row, prediction in zip(scored_rows, fit.predict(scored_rows)):
                expected.append(
                    (
                        row["region"],
                        profession,
                        row["year"],
                        row["population"],
                        max(prediction[0], 0.0),
                    )
                )
        assert_same_rows(queries.regression_projection(spark, any_dir), expected)

    def test_two_way_effects(self, spark, any_dir, panel_rows):
        assert_same_rows(
            queries.two_way_effects_regression(spark, any_dir),
            expected_two_way_fit(panel_rows),
        )


DEGENERATE_PANELS = {
    "too few rows": make_panel_rows(regions=3, years=3),
    "one region": make_panel_rows(regions=1, years=12),
    "no demand at all": make_panel_rows(
        demand_indicator=lambda region, year: float("nan")
    ),
    "population constant within regions": make_panel_rows(
        population=lambda region, year: 0.1 + 1e5 * region
    ),
    "population follows the year": make_panel_rows(
        population=lambda region, year: 3.3 * year + 1e5 * region
    ),
    "one row per region": make_panel_rows(regions=12, years=1),
    "covariates never together": make_panel_rows(
        years=8,
        population=lambda region, year: 1.0 * year**2 if year % 2 else None,
        demand_indicator=lambda region, year: None if year % 2 else 1.0 * year**2,
    ),
}


@pytest.mark.parametrize("rows", DEGENERATE_PANELS.values(), ids=DEGENERATE_PANELS)
def test_degenerate_panels(spark, rows):
    panel = make_panel(spark, rows)
    expected = by_hand.ReferenceRegression(rows)
    fit = fit_regression(panel)
    assert_same_rows(fit.coefficients(), expected_coefficients(expected))
    fitted_df = fit.fitted_rows(panel)
    assert_same_rows(
        fitted_df.select("line_no", "predicted_supply", "lwr", "upr"),
        expected_predictions(expected),
    )
    assert [row.residual_df for row in fit.fit_statistics(fitted_df).collect()] == (
        [expected.df] if expected.rows else []
    )


def test_statistics_are_null_on_division_by_zero(spark):
    panel = make_panel(
        spark, make_panel_rows(workforce_supply=lambda region, year: 0.7)
    )
    row = compute_fit_statistics(panel).first()
    assert (
        row.residual_se,
        row.r_squared,
        row.adj_r_squared,
        row.f_statistic,
        row.f_p_value,
    ) == (0, *[None] * 4)


@pytest.mark.parametrize("slope", [1e4, 1e5])
def test_near_perfect_fit_preserves_residual_precision(spark, slope):
    rng = random.Random(1)
    rows = make_panel_rows(
        years=20,
        workforce_supply=lambda region, year: slope * (year - 2015)
        + rng.gauss(region, 0.01),
    )
    panel = make_panel(spark, rows)
    expected = by_hand.ReferenceRegression(rows)
    fit = fit_regression(panel)
    fitted_df = fit.fitted_rows(panel)
    assert fit.fit_statistics(fitted_df).first().residual_se == pytest.approx(
        expected.sigma, rel=1e-5
    )
    coefficients_df = fit.coefficients().select("term", "estimate", "std_error")
    assert_same_rows(
        coefficients_df, [row[:3] for row in expected_coefficients(expected)], 1e-6
    )
    assert_same_rows(
        fitted_df.select("line_no", "predicted_supply", "lwr", "upr"),
        expected_predictions(expected),
        1e-6,
    )


def test_qr_factors_merged_across_partitions_preserve_precision_in_single_scan(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    region = np.where(np.arange(60_000) % 3, rng.integers(1, 40, 60_000), 0)
    year = rng.integers(2000, 2026, 60_000)
    population = rng.uniform(1e8, 1.1e8, 60_000)
    supply = 1e5 * year + 0.5 * population + region + rng.normal(0, 0.001, 60_000)
    columns = {
        "region": region,
        "year": year,
        "population": population,
        "workforce_supply": supply,
    }
    spark.createDataFrame(pa.table(columns)).repartition(7).write.parquet(
        str(tmp_path / "panel")
    )
    panel = spark.read.parquet(str(tmp_path / "panel"))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ), bytes_read(spark) as get_bytes_read:
        fit = fit_regression(panel, RegressionSpec(covariates=("population",)))
    assert get_bytes_read() < 1.3 * sum(
        path.stat().st_size for path in tmp_path.glob("panel/*.parquet")
    )

    design = np.column_stack(
        [year - 2013, (population - 1e8) / 1e6, np.eye(40)[region]]
    )
    coefficients, (sse,), *_ = np.linalg.lstsq(
        design, supply - 1e5 * year - 0.5 * population
    )
    model = fit.models.first()
    assert model.sse == pytest.approx(sse, rel=1e-5) and model.slope0 == pytest.approx(
        1e5 + coefficients[0], abs=1e-8
    )


def test_qr_of_stacked_factors_matches_qr_of_full_matrix():
    matrix = np.random.default_rng(1).normal(size=(50, 4))
    block_factors = compute_triangular_factors(matrix, np.array([0, 1, 3, 20, 50]))
    (merged_factor,) = compute_triangular_factors(
        block_factors.reshape(-1, 4), np.array([0, 16])
    )
    assert np.abs(merged_factor) == pytest.approx(np.abs(np.linalg.qr(matrix, "r")))


def test_perfect_fit_has_zero_residual_error(spark):
    row = compute_fit_statistics(
        make_panel(
            spark,
            make_panel_rows(workforce_supply=lambda region, year: 0.3 * year + region),
        )
    ).first()
    assert (row.residual_se, row.r_squared, row.f_statistic) == (0, 1, None)


def test_f_test_matches_t_test_for_single_predictor(spark):
    panel = make_panel(spark, make_panel_rows(regions=1, years=12))
    fit = fit_regression(panel, RegressionSpec(covariates=()))
    year_term = fit.coefficients().filter("term = 'year'").first()
    statistics = fit.fit_statistics(fit.fitted_rows(panel)).first()
    assert (statistics.f_statistic, statistics.f_p_value) == pytest.approx(
        (year_term.t_value**2, year_term.p_value)
    )


def test_grouped_fit_statistics_match_standalone_fit(spark):
    panel = make_panel(spark, make_panel_rows(regions=4, years=15))
    grouped_stats_df = compute_fit_statistics(panel, RegressionSpec(by=("profession",)))
    nurses_df = panel.filter("profession = 'nurses'")
    assert_same_rows(
        grouped_stats_df.filter("profession = 'nurses'").drop("profession"),
        compute_fit_statistics(nurses_df),
    )


def test_holdout_is_empty_without_fitted_model(spark):
    assert evaluate_holdout(make_panel(spark, make_panel_rows()), 2016).collect() == []


def test_coefficients_match_spark_ml(spark):
    rows = make_panel_rows(regions=4, years=8)
    reference = by_hand.ReferenceRegression(rows)
    training_rows = [
        (row["workforce_supply"], Vectors.dense(x[1:]))
        for row, x in zip(rows, reference.design(rows))
    ]
    model = LinearRegression(solver="normal").fit(
        spark.createDataFrame(training_rows, ["label", "features"])
    )
    terms = [
        *[f"region:{region}" for region in reference.regions[1:]],
        *reference.slopes,
        "intercept",
    ]
    summary = model.summary
    estimates = [*model.coefficients.toArray().tolist(), model.intercept]
    expected = zip(
        terms,
        estimates,
        summary.coefficientStandardErrors,
        summary.tValues,
        summary.pValues,
    )
    assert_same_rows(
        fit_regression(make_panel(spark, rows)).coefficients(), expected, 1e-5
    )


TWO_WAY_PANELS = {
    "connected": make_panel_rows(regions=5, years=8),
    "professions that never meet": make_panel_rows(
        regions=4, years=8, profession=lambda region, year: f"{region % 2} {year % 3}"
    ),
    "profession decides the year": make_panel_rows(
        regions=4, years=4, profession=lambda region, year: f"class of {year}"
    ),
    "one profession per region": make_panel_rows(
        profession=lambda region, year: f"trade {region}"
    ),
    "population constant within regions": make_panel_rows(
        years=8, population=lambda region, year: 0.1 + 1e5 * region
    ),
}


@pytest.mark.parametrize("rows", TWO_WAY_PANELS.values(), ids=TWO_WAY_PANELS)
def test_two_way_effects(spark, rows):
    fitted_df = compute_two_way_residuals(make_panel(spark, rows))
    assert_same_rows(
        fitted_df.select("line_no", "predicted_supply", "residual"),
        expected_two_way_fit(rows),
    )


@pytest.mark.parametrize("professions", [24, 500, 501])
def test_two_way_effects_on_region_profession_cycle_graph(spark, professions):
    rows = make_panel_rows(
        regions=professions,
        profession=lambda region, year: f"trade {(region + year % 2) % professions}",
    )
    fitted_df = compute_two_way_residuals(make_panel(spark, rows))
    assert_same_rows(
        fitted_df.select("line_no", "predicted_supply", "residual"),
        expected_two_way_fit(rows),
        1e-6,
    )


def test_two_way_effects_require_at_least_ten_rows(spark):
    fitted_df = compute_two_way_residuals(make_panel(spark, make_panel_rows(years=3)))
    assert (
        fitted_df.columns[-2:] == ["predicted_supply", "residual"]
        and fitted_df.collect() == []
    )
