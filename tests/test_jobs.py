"""Tests for batch job outputs, input validation and failure recovery. Input rows are synthetic."""

import csv
import json
import logging
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from staffscope import workspace
from staffscope.errors import InputError
from staffscope.layout import FORECAST_REQUIRED_COLUMNS
from staffscope.operators.quality import clean_and_profile
from staffscope.operators.validation import (
    FORECAST_RULES,
    check_forecast,
    check_panel,
    flag_rule_violations,
)
from staffscope.plans import clean, intake, integrate, model, prepare
from staffscope.plans.draft import StagedOutput
from staffscope.plans.refresh import STAGE_NAMES, RefreshFailed, RefreshStatus, refresh
from staffscope.plans.revise import ForecastStore, SupplyStore
from staffscope.plans.validate import validate_release
from staffscope.queries import intake as intake_queries
from staffscope.queries import runs, runs_sql, streams_sql, validation
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.quality_report import read_quality_json
from staffscope.sources.tables import SCHEMAS, read_table
from tests import by_hand
from tests.awkward_tables import write_table
from tests.support import (
    PANEL_SCHEMA,
    assert_same_rows,
    fetch_duckdb_records,
    expected_forecast,
    intermediates_left,
    collect_rows,
    write_raw_sources,
)


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def sources(spark, tmp_path):
    return prepare.RawSources.in_folder(spark, write_raw_sources(tmp_path / "raw"))


def list_part_files(out, name):
    return sorted(Path(out.path(name)).glob("part-*"))


def read_csv_records(out, name):
    return [
        record
        for path in list_part_files(out, name)
        for record in csv.DictReader(path.read_text().splitlines())
    ]


class TestRefresh:
    def test_full_refresh_matches_reference_forecast(self, spark, any_dir, out, caplog):
        with caplog.at_level(logging.INFO, "staffscope"):
            forecast = runs.full_refresh(spark, any_dir, out.root)
        assert_same_rows(
            forecast,
            expected_forecast(
                spark, fetch_duckdb_records(runs_sql.SOURCES_PANEL, any_dir)
            ),
        )

        stage_logs = [
            message for message in caplog.messages if message.startswith("Stage")
        ]
        assert stage_logs == [
            f"Stage {name}: {event}"
            for name in STAGE_NAMES
            for event in ("started", "finished")
        ]
        keys = [
            (int(row["year"]), row["region"], row["profession"])
            for row in read_csv_records(out, integrate.PANEL)
        ]
        assert keys == sorted(keys)
        assert list(read_csv_records(out, prepare.WORKFORCE)[0]) == [
            "health_authority",
            "profession_name",
            "year",
            "count",
        ]
        lines = "".join(
            path.read_text() for path in list_part_files(out, clean.QUALITY_REPORT)
        ).splitlines()
        datasets = [
            record["dataset"]
            for line in lines
            for record in json.loads(line)["quality_summary"]
        ]
        assert datasets == ["workforce", "population", "demand"]

    def test_stages_do_not_reread_outputs_or_leak_intermediates(
        self, spark, sources, out
    ):
        class WriteOnlyOutputFolder(OutputFolder):
            def write(self, name, df):
                super().write(name, df)

            read = None

        with intermediates_left(spark) as leaked:
            assert (
                refresh(sources, WriteOnlyOutputFolder(spark, out.root)).state
                == "succeeded"
            )
        assert leaked == []

    def test_invalid_input_raises_before_writing(self, spark, tmp_path, sources, out):
        with pytest.raises(InputError, match="horizon"):
            refresh(sources, out, horizon=0)
        incomplete_sources = prepare.RawSources(
            {**sources.paths, "demographics": "nowhere", "case_reports": "nowhere"}
        )
        for job in (refresh, prepare.prepare_sources):
            with pytest.raises(InputError, match="demographics.*case_reports"):
                job(incomplete_sources, out)
        with pytest.raises(InputError, match="1990 population"):
            prepare.prepare_sources(
                prepare.RawSources(sources.paths, base_year=1990), out
            )
        with pytest.raises(
            InputError, match="case_reports lacks the columns: reported_date"
        ):
            prepare.prepare_sources(
                prepare.RawSources(
                    sources.paths, {"case_reports": {"Reported_Date": "day"}}
                ),
                out,
            )
        assert not Path(out.root).exists()

    def test_failed_run_resumes_from_first_incomplete_stage(
        self, spark, sources, out, monkeypatch
    ):
        def fail_after_partial_write():
            out.write(integrate.PANEL, spark.range(3))
            raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            RefreshFailed, match="integrate failed: lost the cluster"
        ):
            patch.setattr(
                integrate,
                "draft_panel",
                lambda *_, sql: StagedOutput(fail_after_partial_write),
            )
            refresh(sources, out)
        status = RefreshStatus.load(out)
        assert (status.state, status.finished) == ("failed", ["prepare", "clean"])
        assert not out.has(model.FORECAST)

        workforce_files = list_part_files(out, prepare.WORKFORCE)
        status = refresh(sources, out)
        assert (status.state, status.reused) == ("succeeded", ["prepare", "clean"])
        assert list_part_files(out, prepare.WORKFORCE) == workforce_files
        assert (
            out.read(integrate.PANEL).count(),
            out.read(model.FORECAST).count(),
        ) == (48, 30)

        forecast_files = list_part_files(out, model.FORECAST)
        assert refresh(sources, out, skip_model=True).reused == []
        assert list_part_files(out, model.FORECAST) == forecast_files
        assert out.read(integrate.PANEL).count() == 48

    def test_changed_sources_restart_run_and_invalid_panel_fails_validation(
        self, spark, tmp_path, sources
    ):
        out = OutputFolder(spark, str(tmp_path / "out"), "parquet")
        with pytest.raises(RefreshFailed, match="Stopped after stage prepare"):
            refresh(sources, out, stop_after="prepare")
        with open(sources.paths["practitioner_snapshot"], "a") as snapshot:
            snapshot.write("North,-999,0,0\n")
        with pytest.raises(
            RefreshFailed, match="validate failed: panel_negative_supply: 8"
        ):
            refresh(sources, out, skip_model=True)
        assert RefreshStatus.load(out).reused == []

    @pytest.mark.parametrize("file_format", ["csv", "parquet"])
    def test_stop_after_clean_writes_same_output_without_materializing_cleaned_data(
        self, spark, tmp_path, awkward_dir, monkeypatch, file_format
    ):
        sources = prepare.RawSources.in_folder(spark, awkward_dir)
        stopped_out, full_out = (
            OutputFolder(spark, str(tmp_path / name), file_format)
            for name in ("stopped", "whole")
        )
        refresh(sources, full_out, skip_model=True)
        stored_columns = []
        original_store = workspace._store
        monkeypatch.setattr(
            workspace,
            "_store",
            lambda df, *args: stored_columns.append(df.columns)
            or original_store(df, *args),
        )
        with pytest.raises(RefreshFailed, match="Stopped after stage clean"):
            refresh(sources, stopped_out, stop_after="clean")

        assert stored_columns and not any(
            "region" in columns for columns in stored_columns
        )
        for table in map(clean.cleaned_table, integrate.STANDARD_DATASETS):
            assert stopped_out.read(table).schema == full_out.read(table).schema
            assert_same_rows(stopped_out.read(table), full_out.read(table), 0)
        reports = [
            read_quality_json(spark, out.path(clean.QUALITY_REPORT)).collect()
            for out in (stopped_out, full_out)
        ]
        assert_same_rows(*reports)

    @pytest.mark.parametrize("size", [0, 5])
    def test_cleaning_with_direct_write_counts_dropped_rows(self, spark, out, size):
        rows = [
            (1, 2020, "north", 1.0),
            (1, 2020, "north", 1.0),
            (2, None, "north", 2.0),
            (3, 2020, None, None),
        ]
        rows.append((4, 2020, None, 4.0))
        raw_df = spark.createDataFrame(
            rows[:size], "line_no int, year int, region string, population double"
        )
        _, profile = clean_and_profile(
            raw_df,
            "line_no",
            "people",
            fill_gaps=False,
            write=partial(out.write, "people"),
        )
        assert_same_rows(
            out.read("people"), [(2020, "North", 1.0), (2020, None, None)][:size]
        )
        assert (profile["rows_before"], profile["rows_after"]) == (size, min(size, 2))
        assert profile["missing_values_before"]["year"] == min(size, 1)


class TestModelRun:
    def test_summary_reports_row_count_and_year_range_per_output(
        self, spark, any_dir, out
    ):
        rows = by_hand.read_rows(any_dir, "staffing_panel")
        fit = by_hand.ReferenceRegression(rows)
        series = by_hand.group_into_series(rows).values()
        chart_keys = {
            (row["year"], row["region"]) for row in rows if by_hand.is_modelled(row)
        }
        years_by_table = {
            "regression_predictions": [row["year"] for row in fit.rows],
            "auto_forecast": [
                int(observed_years[-1]) + step
                for observed_years, _ in series
                for step in range(1, 6)
            ],
            "supply_vs_population": list({year for year, _ in chart_keys}) * 2,
            "supply_trend": [year for year, _ in chart_keys],
        }
        expected = [
            (name, len(years), min(years), max(years))
            for name, years in years_by_table.items()
        ]
        expected.append(("regression_coefficients", len(fit.terms()), None, None))
        expected.append(
            (
                "model_diagnostics",
                sum(
                    3 if len(observed_years) >= 7 else 1 for observed_years, _ in series
                ),
                None,
                None,
            )
        )
        assert_same_rows(runs.model_run(spark, any_dir, out.root), expected)

    def test_insufficient_rows_write_headers_and_notice(self, spark, out):
        model.run_models(
            spark.createDataFrame(
                [("2020", "North", "3")], ["year", "region", "workforce_supply"]
            ),
            out,
        )
        row_counts = {
            name: len(read_csv_records(out, name)) for name in model.OUTPUT_TABLES
        }
        assert row_counts == dict.fromkeys(model.OUTPUT_TABLES, 0) | {
            model.SUPPLY_TREND: 1
        }
        assert (
            list_part_files(out, model.FORECAST)[0]
            .read_text()
            .startswith("region,profession,year,predicted_supply")
        )
        assert (
            Path(out.path(model.REGRESSION_NOTICE))
            .read_text()
            .startswith("Not enough rows")
        )
        assert Path(out.path(model.RUN_STATUS)).read_text() == "completed\n"

    def test_missing_column_raises_before_writing(self, spark, out):
        with pytest.raises(InputError, match="workforce_supply"):
            model.run_models(
                spark.createDataFrame([(2020, "North")], ["year", "region"]), out
            )
        assert not Path(out.root).exists()


class TestValidation:
    GOOD_LINE = dict(
        zip(
            FORECAST_REQUIRED_COLUMNS,
            "North Nurses 2030 5 5 5 linear 0 0 holdout 0.95 0".split(),
        )
    )
    FAULTS = [
        ({}, []),
        (
            {"lower": "6", "upper": "4"},
            ["upper_below_lower", "prediction_outside_bounds"],
        ),
        (
            {"lower": None, "upper": "4"},
            ["not_numeric_lower", "prediction_outside_bounds"],
        ),
        (
            {"predicted_supply": "#REF!", "upper": "inf"},
            ["not_numeric_predicted_supply", "not_numeric_upper"],
        ),
        (
            {"uncertainty_width": "-1", "model_warning_count": ""},
            ["not_numeric_model_warning_count", "negative_width"],
        ),
        (
            {"uncertainty_width": "x", "model_warning_count": "-1"},
            ["not_numeric_uncertainty_width", "negative_warning_count"],
        ),
        (
            {"calibration_addon": "-1", "interval_target": "NA"},
            ["not_numeric_interval_target", "negative_addon"],
        ),
        (
            {"calibration_addon": " ", "interval_target": "1"},
            ["not_numeric_calibration_addon", "target_out_of_range"],
        ),
        (
            {"selected_model": "NA", "calibration_source": None},
            ["missing_model", "missing_calibration_source"],
        ),
    ]

    def test_every_forecast_rule_flags_violations(self, spark):
        forecast_df = spark.createDataFrame(
            [self.GOOD_LINE | overrides for overrides, _ in self.FAULTS]
        )
        assert [
            row.broken_rules for row in flag_rule_violations(forecast_df).collect()
        ] == [rules for _, rules in self.FAULTS]
        assert {rule for _, rules in self.FAULTS for rule in rules} == set(
            FORECAST_RULES
        )
        assert collect_rows(
            check_forecast(forecast_df.filter("false")).filter("NOT passed")
        ) == [("forecast_empty", 1, False)]

    def test_panel_rules_handle_string_columns(self, spark):
        panel = spark.createDataFrame(
            [(None, "-1"), ("2020", "junk"), ("2020", "-2e0")],
            ["year", "workforce_supply"],
        )
        expected = [
            ("panel_empty", 0, True),
            ("panel_null_year", 1, False),
            ("panel_negative_supply", 2, False),
        ]
        assert_same_rows(check_panel(panel), expected)

    def test_validates_files_then_columns_then_rows(self, spark, tmp_path):
        panel_path = tmp_path / "panel.csv"
        forecast_path = tmp_path / "forecast.csv"

        def run_validation():
            return validate_release(spark, str(panel_path), str(forecast_path))

        panel_path.write_text("")
        assert (run_validation().problems, run_validation().rules) == (
            [f"{panel_path} is an empty file", f"{forecast_path} is missing"],
            None,
        )
        panel_path.write_text("year,region\n,North\n")
        forecast_path.write_text(
            ",".join(self.GOOD_LINE) + "\n" + ",".join(self.GOOD_LINE.values())
        )
        assert run_validation().problems == [
            f"{panel_path} lacks the columns: profession, workforce_supply"
        ]
        panel_path.write_text(
            "year,region,profession,workforce_supply\n2020,North,Nurses,1\n"
        )
        result = run_validation()
        assert result.passed and result.rules.count() == 19

    def test_invalid_rows_are_quarantined_unchanged(self, spark, awkward_dir, out):
        violations_df = validation.check_forecast_rows(spark, awkward_dir, out.root)
        invalid_df = read_table(spark, awkward_dir, "submitted_forecasts").join(
            violations_df, "line_no", "left_semi"
        )
        assert_same_rows(
            spark.read.parquet(out.path(validation.QUARANTINE_TABLE)).drop(
                "broken_rules"
            ),
            invalid_df,
        )


class TestManifestCleaning:
    STAFF = 'Fiscal Year,Ward,FTE,"Notes, if any"\n2020,north,1,a\n2020,north,9,b\n2021,north,NA,\n2022,north,3,"c,d"\n'
    CLEANED = [
        (2020, "North", 1.0, "a"),
        (2021, "North", 2.0, None),
        (2022, "North", 3.0, "c,d"),
    ]
    COLUMNS = ["year", "region", "workforce_supply", "notes_if_any"]

    def test_cleans_datasets_from_manifest_file(self, spark, tmp_path, out):
        (tmp_path / "config").mkdir()
        (tmp_path / "staff.csv").write_text(self.STAFF)
        entry = {"name": "staff", "path": "staff.csv", "column_map": {"ward": "Region"}}
        (tmp_path / "config" / "list.json").write_text(
            json.dumps({"datasets": [entry]})
        )
        clean.clean_manifest_file(
            str(tmp_path / "config" / "list.json"), out, str(tmp_path / "report")
        )

        cleaned_df = out.read(clean.cleaned_table("staff"))
        assert cleaned_df.columns == self.COLUMNS
        assert_same_rows(cleaned_df, self.CLEANED)
        profile = read_quality_json(spark, str(tmp_path / "report")).first()
        assert profile[:6] == (1, "staff", 4, 3, 1, self.COLUMNS)
        assert profile.missing_values_before == {
            "Fiscal Year": 0,
            "region": 0,
            "FTE": 1,
            "Notes, if any": 1,
        }

    def test_cleans_datasets_from_manifest_table(self, spark, out):
        landed_at = datetime(2026, 1, 5)
        file_rows = [
            (1, "a.csv", landed_at, self.STAFF + '"open\n1,2,3,4,5'),
            (2, "b.csv", landed_at, "x,X\n1,2"),
        ]
        files_df = spark.createDataFrame(file_rows, SCHEMAS["landed_files"])
        datasets = [
            ("staff", "a.csv"),
            ("twin", "a.csv"),
            ("twin", "a.csv"),
            ("clash", "b.csv"),
            ("lost", "c.csv"),
        ]
        entries_df = spark.createDataFrame(
            [
                (entry_id, name, None, path, None, None, [("ward", "region")])
                for entry_id, (name, path) in enumerate(datasets)
            ],
            SCHEMAS["manifest_entries"],
        )
        intake.clean_manifest_table(entries_df, files_df, out.root)

        cleaned_df = intake.read_cleaned_dataset(spark, out.root, "staff")
        assert cleaned_df.columns == self.COLUMNS
        assert_same_rows(cleaned_df, self.CLEANED)
        assert_same_rows(
            intake.read_cleaned_dataset(spark, out.root, "twin", entry_id=2),
            self.CLEANED,
        )
        with pytest.raises(InputError, match="Several"):
            intake.read_cleaned_dataset(spark, out.root, "twin")
        skipped_df, rejected_df = (
            spark.read.parquet(out.path(name))
            for name in (intake.SKIPPED_ENTRIES, intake.REJECTED_LINES)
        )
        assert_same_rows(
            skipped_df, [(3, "clash", "name_clash"), (4, "lost", "missing_file")]
        )
        malformed_lines = [
            (0, 1, 6, '"open', "broken_quoting"),
            (0, 1, 7, "1,2,3,4,5", "too_many_fields"),
        ]
        assert_same_rows(rejected_df.filter("entry_id = 0"), malformed_lines)

        assert (
            intake.clean_manifest_table(
                entries_df.filter("entry_id = 4"), files_df, out.root
            ).collect()
            == []
        )
        assert read_quality_json(spark, out.path(clean.QUALITY_REPORT)).collect() == []

    @pytest.mark.parametrize(
        "query", [intake_queries.check_manifest, intake_queries.clean_manifest]
    )
    def test_empty_manifest_table_raises(self, spark, tmp_path, query):
        for name in ("manifest_entries", "landed_files"):
            write_table(str(tmp_path), name, [])
        with pytest.raises(InputError, match="no datasets"):
            query(spark, str(tmp_path))

    def test_read_landed_csv_quarantines_malformed_lines(self, spark, awkward_dir, out):
        lines_df = intake_queries.read_landed_csv(spark, awkward_dir, out.root)
        quarantine_df = spark.read.parquet(out.path(intake.REJECTED_LINES))
        assert_same_rows(
            quarantine_df.select("file_id", "line_no"),
            lines_df.filter("NOT accepted").select("file_id", "line_no"),
        )
        assert {row.raw_text for row in quarantine_df.collect()} == {
            '2020,"open',
            '2021,"a"b,x,1',
            "1,2,3,4,5",
        }


class TestRevisions:
    def test_incremental_forecast_matches_full_recompute_on_merged_supply(
        self, spark, any_dir
    ):
        revised_keys = {
            (row["region"], row["profession"])
            for row in fetch_duckdb_records(streams_sql.LATEST_REVISIONS, any_dir)
        }
        expected = expected_forecast(
            spark, fetch_duckdb_records(runs_sql.MERGED_SUPPLY, any_dir)
        )
        assert_same_rows(
            runs.incremental_reforecast(spark, any_dir),
            [(*row, row[:2] in revised_keys) for row in expected],
        )

    def test_weekly_updates_are_idempotent_and_handle_out_of_order_batches(
        self, spark, out
    ):
        def make_revisions(*rows):
            rows = [
                (revision_id, datetime(2026, 1, day), year, region, "Nurses", *rest)
                for revision_id, day, year, region, *rest in rows
            ]
            return spark.createDataFrame(rows, SCHEMAS["panel_revisions"])

        series_lengths = {"Steady": 4, "Shrinking": 4, "Growing": 3}
        panel_rows = [
            (2020 + step, region, "Nurses", 1.0 + step)
            for region, length in series_lengths.items()
            for step in range(length)
        ]
        supply_store = SupplyStore(spark, out.root)
        forecast_store = ForecastStore(spark, out.root, horizon=1)
        supply_store.load(spark.createDataFrame(panel_rows, PANEL_SCHEMA))
        forecast_store.publish(supply_store.current())

        current_batch = make_revisions(
            (1, 12, 2023, "Shrinking", None, True),
            (2, 12, 2023, "Growing", 4.0, None),
            (3, 12, 2023, "Steady", None, False),
        )
        late_batch = make_revisions(
            (4, 5, 2023, "Shrinking", 9.0, False), (5, 5, 2024, "Growing", 5.0, False)
        )
        for batch in (current_batch, late_batch, current_batch):
            supply_store.apply(batch)
            forecast_store.update(supply_store.current(), batch)

        assert_same_rows(
            supply_store.current().groupBy("change_kind").count(),
            [("kept", 10), ("inserted", 2)],
        )
        assert collect_rows(
            supply_store.quarantine.read().select("revision_id", "reason")
        ) == [(3, "no_usable_supply")]
        published_df = forecast_store.current().select(
            "region", "year", "predicted_supply", "refitted"
        )
        assert_same_rows(
            published_df, [("Steady", 2024, 5.0, False), ("Growing", 2025, 6.0, True)]
        )

        supply_store.load(spark.createDataFrame(panel_rows, PANEL_SCHEMA))
        assert supply_store.quarantine.read().collect() == []
