"""Test the CLI in-process, using the shared test SparkSession."""

from pathlib import Path

import pytest

from staffscope import cli
from staffscope.plans import consolidate, export, intake, integrate, model
from staffscope.plans.revise import ForecastStore
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import read_table, table_path
from tests.support import assert_same_rows, write_raw_sources


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def run(spark, out):
    return lambda command, *args: cli.main(
        [command, "--output", out.root, *args], spark
    )


def test_running_stages_individually_matches_refresh(tmp_path, out, run):
    raw_dir = write_raw_sources(tmp_path / "raw", total_header="Total - Residents")
    source_args = [
        "--sources",
        raw_dir,
        "--rename",
        "demographics",
        "Total - Residents",
        "total",
    ]
    assert [
        run("validate"),
        run("integrate"),
        run("prepare", "--sources", raw_dir),
    ] == [1, 1, 1]

    assert [
        run("prepare", *source_args),
        run("clean"),
        run("integrate"),
        run("model", "--horizon", "2"),
    ] == [0] * 4
    assert run("validate") == 0
    stepwise_forecast = out.read(model.FORECAST).collect()
    assert {row.year for row in stepwise_forecast} == {2019, 2020}

    assert (
        run("refresh", *source_args, "--horizon", "2", "--stop-after", "integrate") == 1
    )
    assert run("refresh", *source_args, "--horizon", "2") == 0
    assert_same_rows(out.read(model.FORECAST), stepwise_forecast)

    assert run("export", "--regions", "North", "--years", "2012", "2013") == 0
    assert out.read(export.EXPORT).count() == 6

    sql_file = tmp_path / "panel.sql"
    sql_file.write_text(
        "SELECT * FROM workforce_clean JOIN demand_clean USING (year, region);"
    )
    assert run("integrate", "--sql", str(sql_file)) == 0
    assert out.read(integrate.PANEL).count() == 9
    sql_file.write_text("SELECT * FROM absent_clean")
    assert [run("integrate", "--sql", str(sql_file)), run("validate")] == [1, 0]
    sql_file.write_text("SELECT * FROM population_clean")
    assert [run("integrate", "--sql", str(sql_file)), run("validate")] == [0, 1]


def test_intake(spark, tiny_dir, out, run):
    entries_path, files_path = (
        table_path(tiny_dir, name) for name in ("manifest_entries", "landed_files")
    )
    assert run("intake", "--entries", entries_path, "--files", files_path) == 0
    assert spark.read.parquet(out.path(intake.RECORDS)).count() > 0


def test_latest_release_matches_consolidate_output(spark, tiny_dir, out, run):
    inputs = [
        "--entries",
        table_path(tiny_dir, "manifest_entries"),
        "--files",
        table_path(tiny_dir, "landed_files"),
    ]
    assert run("consolidate", *inputs) == 0
    consolidated = out.read(consolidate.FIGURES).collect()
    assert [
        run("backfill", *inputs),
        run("release", "2100-01-01", "--archive", out.root),
    ] == [0, 0]
    assert consolidated
    assert_same_rows(out.read(consolidate.FIGURES), consolidated)


def test_headers(spark, tmp_path, out, run):
    assert run("headers", write_raw_sources(tmp_path / "raw")) == 0
    assert spark.read.parquet(out.path("headers")).orderBy("file").first().header == [
        "authority_name"
    ]


def test_revise(spark, tiny_dir, out, run):
    panel_path, revisions_path = (
        table_path(tiny_dir, name) for name in ("staffing_panel", "panel_revisions")
    )
    assert run("revise", "--panel", panel_path, "--revisions", revisions_path) == 0
    assert {
        row.refitted for row in ForecastStore(spark, out.root).current().collect()
    } == {True, False}


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in cli.get_builtin_queries() if f"`{name}`" not in readme
    ] == []
