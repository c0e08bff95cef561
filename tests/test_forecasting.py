"""Tests for forecasting models and model selection, using worked examples and a per-series reference implementation."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from staffscope.errors import InputError
from staffscope.operators.forecasting import evaluation, selection
from staffscope.operators.forecasting.holt import HOLT, Holt, fit_holt_parameters
from staffscope.operators.forecasting.model import forecast_with_model
from staffscope.operators.forecasting.series import (
    SeriesSpec,
    build_series,
    holdout_size_sql,
    prepare_model_input,
)
from staffscope.operators.forecasting.trend import LINEAR, QUADRATIC
from staffscope.queries import forecasting as queries
from staffscope.queries.dashboard import history_with_auto_forecast
from tests import by_hand
from tests.support import (
    PANEL_SCHEMA,
    assert_same_rows,
    expected_forecast,
    fit_smoothing_weights,
)

NOISY_TREND_SERIES = [3, 8, 6, 11, 18, 17, 25, 24, 33, 41, 40, 52]


def make_panel(spark, *series, first_year=2001):
    rows = [
        (first_year + offset, f"area {series_id}", "nurses", float(value))
        for series_id, values in enumerate(series)
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def forecast_one_step(spark, model, values, details=()):
    return forecast_with_model(
        build_series(make_panel(spark, values)), model, horizon=1, details=details
    ).first()


@pytest.fixture(scope="module")
def panel_rows(any_dir):
    return by_hand.read_rows(any_dir, "staffing_panel")


@pytest.fixture(scope="module")
def found_weights(spark, panel_rows):
    return fit_smoothing_weights(spark, panel_rows)


@pytest.fixture(scope="module")
def forecast_by_hand(spark, panel_rows):
    return expected_forecast(spark, panel_rows)


class TestWorkedExamples:
    def test_holdout_sizes(self, spark):
        sizes = spark.range(3, 14).selectExpr(holdout_size_sql("id")).collect()
        assert [row[0] for row in sizes] == [0, 0, 1, 2, 2, 3, 3, 3, 3, 4, 4]

    @pytest.mark.parametrize(
        "model, values, expected, margin",
        [
            (LINEAR, [2, 4, 5, 4, 5], 5.8, 4.124922),
            (QUADRATIC, [1, 5, 9, 17, 25], 35.4, 6.884244),
        ],
    )
    def test_trend(self, spark, model, values, expected, margin):
        row = forecast_one_step(spark, model, values)
        assert row[2:] == pytest.approx(
            (2006, expected, expected - margin, expected + margin), abs=1e-6
        )

    def test_exact_fit_has_zero_width_interval(self, spark):
        row = forecast_one_step(
            spark, LINEAR, [90_000.1 + 1234.7 * step for step in range(30)]
        )
        assert row.upper - row.lower < 1e-8

    @pytest.mark.parametrize("aligned, sigma", [(False, 0.485466), (True, 1.431145)])
    def test_smoothing(self, spark, aligned, sigma):
        model = Holt(weights=(0.5, 0.5), aligned_residuals=aligned)
        row = forecast_one_step(
            spark, model, [10, 12, 13, 17, 18], ("sigma", "fit.fitted")
        )
        assert row.fitted == [14, 15.25, 18.3125]
        assert (row.predicted_supply, row.sigma) == pytest.approx(
            (20.265625, sigma), abs=1e-6
        )

    @pytest.mark.parametrize(
        "values, sigma", [([10, 12, 14, 16, 18], 3.162278), ([5] * 5, 1e-6)]
    )
    def test_smoothing_sigma_falls_back_when_residual_variance_is_zero(
        self, spark, values, sigma
    ):
        assert forecast_one_step(
            spark, HOLT, values, ("sigma",)
        ).sigma == pytest.approx(sigma, rel=1e-6)

    def test_selection_for_short_series(self, spark):
        panel_df = make_panel(
            spark, [1, 2, 3], [2, 4, 5, 4], [2, 4, 5, 4, 5], [40, 31, 19, 10]
        )
        forecast_df = selection.auto_forecast(panel_df, horizon=1)
        expected = [
            ("area 1", 5.5, 0.0, 13.665503, None, 0.87, "residual_abs_error_q90"),
            ("area 2", 5.8, 1.175078, 10.424922, 0.5, 0.5, "holdout_abs_error_q90"),
            ("area 3", 0.0, 0.0, 6.853979, None, 0.9, "residual_abs_error_q90"),
        ]
        columns = [
            "region",
            "predicted_supply",
            "lower",
            "upper",
            "holdout_rmse",
            "calibration_addon",
        ]
        assert_same_rows(
            forecast_df.select(*columns, "calibration_source"), expected, 1e-6
        )

    def test_calibration(self, spark):
        errors = [(([1.0, -2.0, 10.0, 4.0],), 4), (([0.0],), 1), (([float("nan")],), 1)]
        calibrated_df = selection.calibrate_intervals(
            spark.createDataFrame(
                errors, "winner struct<errors: array<double>>, holdout_points int"
            )
        )
        expected = [
            (8.2, "holdout_abs_error_q90"),
            (1e-6, "holdout_abs_error_q90"),
            (1e-6, "epsilon_fallback"),
        ]
        assert_same_rows(
            calibrated_df.select("calibration_addon", "calibration_source"),
            expected,
            1e-12,
        )


class TestSelectionRules:
    def test_tie_selects_simpler_model(self, spark):
        forecast_df = selection.auto_forecast(
            make_panel(spark, [0.1 * step for step in range(15)], [7.3] * 9)
        )
        assert {row.selected_model for row in forecast_df.collect()} == {"linear"}

    def test_keeps_default_weights_when_search_finds_no_improvement(self, spark):
        row = forecast_one_step(
            spark, HOLT, [1, 2, 3, 4, 9], ("fit.alpha", "fit.beta", "fit.warnings")
        )
        assert (row.alpha, row.beta, row.warnings) == (0.3, 0.1, [])

    def test_fit_warnings_penalize_selection_score(self, spark):
        class HoltWithWarnings(Holt):
            def warnings(self, fit):
                return "array('unsure', 'unsure', 'slow')"

        panel_df = make_panel(spark, [50, 10, 60, 5, 1, 2, 3, 4, 5, 6, 7, 8])
        baseline_models = (LINEAR, Holt(weights=(1, 1)))
        warning_models = (LINEAR, HoltWithWarnings(weights=(1, 1)))
        assert (
            selection.auto_forecast(panel_df, models=baseline_models)
            .first()
            .selected_model
            == "holt_winters"
        )

        diagnostics_df = selection.model_diagnostics(
            selection.select_models(build_series(panel_df), warning_models),
            models=warning_models,
        )
        row = diagnostics_df.filter("model = 'holt_winters'").first()
        assert (row.warning_count, row.warning_text, row.selection_score) == (
            3,
            "unsure | slow",
            1e6,
        )
        assert not row.selected and row.calibration_addon is None

    def test_exact_smoothing_fit_can_be_selected(self, spark):
        years = [2000, 2001, 2003, 2004, 2007, 2008, 2009, 2013, 2014]
        rows = [
            (year, "North", "Nurses", 10.0 + 2 * step)
            for step, year in enumerate(years)
        ]
        row = selection.auto_forecast(spark.createDataFrame(rows, PANEL_SCHEMA)).first()
        assert (row.selected_model, row.holdout_rmse, row.model_warning_count) == (
            "holt_winters",
            0,
            0,
        )

    def test_failed_fit_excludes_only_that_candidate(self, spark):
        class FailingHolt(Holt):
            def prediction(self, fit, period, step):
                return "double('nan')"

        models = (LINEAR, FailingHolt(weights=(0.5, 0.5)))
        selected_df = selection.select_models(
            build_series(make_panel(spark, NOISY_TREND_SERIES)), models
        )
        assert [
            (row.model, row.selected)
            for row in selection.model_diagnostics(selected_df, models=models).collect()
        ] == [("linear", True)]

    def test_overflow_does_not_affect_other_series(self, spark):
        panel_df = make_panel(
            spark,
            NOISY_TREND_SERIES,
            [(-1) ** step * 1e300 for step in range(12)],
            [4] * 9,
        )
        assert {row.region for row in selection.auto_forecast(panel_df).collect()} == {
            "area 0",
            "area 2",
        }
        warnings_df = evaluation.get_fit_warnings(build_series(panel_df)).select(
            "region", "fitted_on", "status", "warning_count"
        )
        assert_same_rows(
            warnings_df,
            [
                (region, stage, status, warning_count)
                for region, status, warning_count in [
                    ("area 1", "failed", 1),
                    ("area 2", "noted", 0),
                ]
                for stage in ("training_points", "all_points")
            ],
        )

    def test_forecast_values_are_invariant_to_year_offset(self, spark):
        baseline_df = selection.auto_forecast(
            make_panel(spark, NOISY_TREND_SERIES, first_year=0)
        )
        shifted_df = selection.auto_forecast(
            make_panel(spark, NOISY_TREND_SERIES, first_year=1_000_000).repartition(5)
        )
        assert_same_rows(
            shifted_df.withColumn("year", shifted_df.year - 1_000_000), baseline_df
        )

    def test_supports_custom_series_columns(self, spark):
        panel_df = make_panel(spark, NOISY_TREND_SERIES)
        renamed_df = panel_df.drop("profession").toDF("week no", "ward.name", "beds")
        spec = SeriesSpec(
            keys=("ward.name",),
            time="week no",
            value="beds",
            prediction="expected beds",
        )
        forecast_df = selection.auto_forecast(renamed_df, spec)
        assert forecast_df.columns[:3] == ["ward.name", "week no", "expected beds"]
        assert_same_rows(
            forecast_df, selection.auto_forecast(panel_df).drop("profession")
        )

    def test_rejects_invalid_arguments(self, spark):
        panel_df = make_panel(spark, NOISY_TREND_SERIES)
        with pytest.raises(InputError, match="horizon"):
            selection.auto_forecast(panel_df, horizon=0)
        with pytest.raises(InputError, match="between 0 and 1"):
            Holt(weights=(0.5, 1.5))
        with pytest.raises(InputError, match="year, workforce_supply"):
            prepare_model_input(panel_df.select("region"))


class TestAgainstSeriesBySeries:
    def test_auto_forecast(self, spark, any_dir, forecast_by_hand):
        forecast_rows = queries.auto_forecast(spark, any_dir).collect()
        assert {row.selected_model for row in forecast_rows} == {
            "linear",
            "quadratic",
            "holt_winters",
        }
        assert_same_rows(forecast_rows, forecast_by_hand)

    def test_history_with_auto_forecast(
        self, spark, any_dir, panel_rows, forecast_by_hand
    ):
        forecast_rows = [(*row[:2], "forecast", *row[2:6]) for row in forecast_by_hand]
        forecast_series = by_hand.group_into_series(panel_rows)
        history = defaultdict(float)
        for row in panel_rows:
            key, supply = (row["region"], row["profession"]), row["workforce_supply"]
            if key in forecast_series and row["year"] is not None:
                history[*key, "history", row["year"]] += (
                    supply if by_hand.is_finite_number(supply) else 0
                )
        expected = forecast_rows + [
            (*point, supply, None, None) for point, supply in history.items()
        ]
        assert_same_rows(history_with_auto_forecast(spark, any_dir), expected)

    def test_forecast_without_profession(self, spark, any_dir, panel_rows):
        pooled_rows = [row | {"profession": "Allied Health"} for row in panel_rows]
        assert_same_rows(
            queries.forecast_without_profession(spark, any_dir),
            expected_forecast(spark, pooled_rows),
        )

    def test_diagnostics_and_selection_summary(
        self, spark, any_dir, panel_rows, found_weights
    ):
        training_weights, _ = found_weights
        expected = []
        selections_by_profession = defaultdict(list)
        for key, (years, values) in by_hand.group_into_series(panel_rows).items():
            scores = by_hand.compute_diagnostics(
                years, values, training_weights.get(key)
            )
            best_model = by_hand.select_best_model(scores)
            selections_by_profession[key[1]].append(
                (best_model, scores[best_model][0], len(values))
            )
            for model, (holdout_rmse, insample_rmse, addon) in scores.items():
                expected.append(
                    (
                        *key,
                        model,
                        holdout_rmse,
                        insample_rmse,
                        model == best_model,
                        addon if model == best_model else None,
                    )
                )
        columns = [
            "region",
            "profession",
            "model",
            "holdout_rmse",
            "insample_rmse",
            "selected",
            "calibration_addon",
        ]
        assert_same_rows(
            queries.model_diagnostics(spark, any_dir).select(columns), expected
        )

        expected_summary = []
        for profession, selections in selections_by_profession.items():
            model_counts = Counter(model for model, _, _ in selections)
            errors = [error for _, error, _ in selections if error is not None]
            counts = (
                len(selections),
                sum(point_count >= 7 for _, _, point_count in selections),
            )
            counts += (
                model_counts["linear"],
                model_counts["quadratic"],
                model_counts["holt_winters"],
            )
            expected_summary.append(
                (profession, *counts, statistics.median(errors) if errors else None)
            )
        assert_same_rows(
            queries.model_selection_summary(spark, any_dir), expected_summary
        )

    def test_backtest_and_error_quantiles(
        self, spark, any_dir, panel_rows, found_weights
    ):
        training_weights, _ = found_weights
        expected, errors = [], defaultdict(list)
        for key, (years, values) in by_hand.group_into_series(panel_rows, 5).items():
            k = by_hand.training_length(len(values))
            linear = by_hand.forecast_polynomial(years[:k], values[:k], 1, years[k:])[0]
            quadratic = [None] * 4
            smoothed = [None] * 4
            if k >= 5:
                quadratic = by_hand.forecast_polynomial(
                    years[:k], values[:k], 2, years[k:]
                )[0].tolist()
                smoothed = by_hand.forecast_smoothing(
                    values[:k], *training_weights[key], 4
                )[0].tolist()
            points = zip(
                years[k:].tolist(),
                range(1, 5),
                values[k:].tolist(),
                linear.tolist(),
                quadratic,
                smoothed,
            )
            expected += [
                (*key, *point, *training_weights.get(key, (None, None)))
                for point in points
            ]
            errors[key[1]] += np.abs(values[k:] - linear).tolist()
        assert_same_rows(queries.backtest_candidates(spark, any_dir), expected)

        quantile_rows = queries.approx_error_quantiles(spark, any_dir).collect()
        assert {row.profession: row.error_count for row in quantile_rows} == {
            name: len(e) for name, e in errors.items()
        }
        for profession, count, *quantiles in quantile_rows:
            assert quantiles == sorted(quantiles)
            for level, value in zip((0.5, 0.9, 0.99), quantiles):
                assert (
                    sum(error < value - 1e-7 for error in errors[profession])
                    <= (level + 0.002) * count
                )
                assert (
                    sum(error > value + 1e-7 for error in errors[profession])
                    <= (1.002 - level) * count
                )

    def test_smoothing_weights_and_forecast(
        self, spark, any_dir, panel_rows, found_weights
    ):
        _, weights = found_weights
        expected_parameters = []
        expected_forecast_rows = []
        for key, (years, values) in by_hand.group_into_series(panel_rows, 5).items():
            level, trend, _, sse = by_hand.fit_holt(values.tolist(), *weights[key])
            expected_parameters.append(
                (*key, len(values), *weights[key], sse, level, trend)
            )
            predictions, margins, _ = (
                array.tolist()
                for array in by_hand.forecast_smoothing(values, *weights[key], 5)
            )
            sigma = margins[0] / 1.959963984540054
            for step, (prediction, margin) in enumerate(
                zip(predictions, margins), start=1
            ):
                prediction_with_bounds = (
                    prediction,
                    prediction - margin,
                    prediction + margin,
                )
                expected_forecast_rows.append(
                    (
                        *key,
                        int(years[-1]) + step,
                        *prediction_with_bounds,
                        step,
                        sigma,
                        *weights[key],
                    )
                )
        assert_same_rows(queries.holt_parameters(spark, any_dir), expected_parameters)
        assert_same_rows(queries.forecast_holt(spark, any_dir), expected_forecast_rows)

    def test_parameter_search_converges_between_grid_points(self, spark):
        fit = fit_holt_parameters(
            build_series(make_panel(spark, NOISY_TREND_SERIES))
        ).first()
        fine_grid = np.indices((401, 401)).reshape(2, -1) / 400
        assert fit.sse <= by_hand.fit_holt(NOISY_TREND_SERIES, *fine_grid)[3].min() * (
            1 + 1e-6
        )

    def test_pooled_weights(self, spark, any_dir, panel_rows):
        series_by_profession = defaultdict(list)
        for (_, profession), (_, values) in by_hand.group_into_series(
            panel_rows, 5
        ).items():
            series_by_profession[profession].append(values)
        actual = queries.pooled_holt_parameters(spark, any_dir).collect()
        assert {row.profession for row in actual} == set(series_by_profession)
        for row in actual:
            series = series_by_profession[row.profession]
            assert (row.series_count, row.point_count) == (
                len(series),
                sum(map(len, series)),
            )
            assert row.sse == pytest.approx(
                sum(
                    by_hand.fit_holt(values, row.alpha, row.beta)[3]
                    for values in series
                )
            )
            grid_sse = sum(
                by_hand.fit_holt(values, *by_hand.WEIGHT_GRID)[3] for values in series
            )
            assert row.sse == pytest.approx(grid_sse.min())

    def test_fit_warnings_report_exactly_linear_series(
        self, spark, any_dir, panel_rows
    ):
        expected = []
        for key, (_, values) in by_hand.group_into_series(panel_rows).items():
            lengths = {
                "training_points": by_hand.training_length(len(values)),
                "all_points": len(values),
            }
            for stage, length in lengths.items():
                grid_sse = by_hand.fit_holt(values[:length], *by_hand.WEIGHT_GRID)[3]
                if length >= 5 and grid_sse.max() <= 1e-15:
                    expected.append(
                        (
                            *key,
                            stage,
                            length,
                            "noted",
                            0,
                            "the series is exactly straight, so any weights fit",
                        )
                    )
        assert expected
        assert_same_rows(queries.fit_warnings(spark, any_dir), expected)

    def test_interval_coverage(self, spark, any_dir, panel_rows, tmp_path):
        observed = {
            key: dict(zip(*map(np.ndarray.tolist, points)))
            for key, points in by_hand.group_into_series(panel_rows).items()
        }
        training_rows = [
            row for row in panel_rows if row["year"] is not None and row["year"] <= 2020
        ]
        expected, covered_by_step = [], defaultdict(list)
        for index, row in enumerate(expected_forecast(spark, training_rows)):
            region, profession, year, prediction, lower, upper, model, *_ = row
            if (actual := observed[region, profession].get(year)) is not None:
                step, covered = index % 5 + 1, lower <= actual <= upper
                expected.append(
                    (
                        region,
                        profession,
                        year,
                        prediction,
                        lower,
                        upper,
                        step,
                        actual,
                        model,
                        covered,
                    )
                )
                covered_by_step[step].append(covered)
        assert_same_rows(
            queries.interval_coverage_backtest(spark, any_dir, str(tmp_path)), expected
        )

        expected_coverage = [
            (step, len(covered), sum(covered) / len(covered), 0.95)
            for step, covered in covered_by_step.items()
        ]
        assert_same_rows(
            queries.interval_coverage_by_step(spark, any_dir), expected_coverage
        )
        assert_same_rows(
            spark.read.csv(
                f"{tmp_path}/{queries.COVERAGE_REPORT}", header=True, inferSchema=True
            ),
            expected_coverage,
        )
