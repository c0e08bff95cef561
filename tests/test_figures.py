"""Tests for consolidating delivered files and building weekly releases and forecasts from them. All data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from staffscope.errors import InputError
from staffscope.layout import COVARIATE_COLUMNS
from staffscope.operators import figures
from staffscope.plans import clean, consolidate, intake, integrate, model
from staffscope.plans.consolidate import (
    ReleaseArchive,
    consolidate_manifest,
    forecast_deliveries,
)
from staffscope.queries import intake as queries
from staffscope.queries import intake_sql
from staffscope.session import settings
from staffscope.sources.outputs import OutputFolder
from staffscope.sources.tables import SCHEMAS
from staffscope.workspace import materialize
from tests.support import (
    PANEL_SCHEMA,
    assert_same_rows,
    fetch_duckdb_records,
    expected_forecast,
    intermediates_left,
)
from tests.test_jobs import read_csv_records
from tests.test_scaling import LARGE_SCALE_CONF, get_max_partition_share, plan_of

SUPPLY_KEY = ("workforce_supply", 2020, "North", "Nurses")
POPULATION_KEY = ("population", 2020, "North", None)

# Release weeks start on 5, 12, 19 and 26 January.
DELIVERIES = [
    (
        1,
        "a",
        datetime(2026, 1, 5),
        "year,ha,role,fte,pop\n2020,north,nurses,1,100\n2020,NORTH,nurses,2,2\n2020,,x,3",
    ),
    (2, "b", datetime(2026, 1, 12), "year,ha,role,fte\n2020,North,Nurses,999"),
    (
        4,
        "b",
        datetime(2026, 1, 18, 23, 59),
        "year,ha,role,fte\n2020,North,,8\n2020,North,Nurses,5",
    ),
    (3, "b", datetime(2026, 1, 19), "year,ha,role,fte\n2020,North,Nurses,777"),
    (
        5,
        "c",
        datetime(2026, 1, 20),
        "year,ha,people\n2020,North,100.0000001\n2021,North,7",
    ),
    (6, "b", datetime(2026, 1, 26), None),
    (7, "c", datetime(2026, 1, 27), "year,ha,people\n"),
]
MANIFEST_ENTRIES = [
    (30, "a", []),
    (20, "b", []),
    (10, "b", None),
    (21, "b", []),
    (40, "c", [("people", "pop")]),
    (50, "z", []),
]


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


def make_manifest_and_files(spark, entries=MANIFEST_ENTRIES, deliveries=DELIVERIES):
    manifest_rows = [
        (entry_id, None, None, path, None, None, renames)
        for entry_id, path, renames in entries
    ]
    tables = {"manifest_entries": manifest_rows, "landed_files": deliveries}
    return [
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).cache()
        for name, rows in tables.items()
    ]


def test_releases_use_latest_version_of_each_file(spark, tmp_path):
    archive = ReleaseArchive(OutputFolder(spark, str(tmp_path), "parquet"))
    archive.rebuild(*make_manifest_and_files(spark, deliveries=DELIVERIES[:2]))
    with intermediates_left(spark) as leaked:
        archive.rebuild(*make_manifest_and_files(spark))
    population_2021_key = ("population", 2021, "North", None)
    expected_changes = [
        (5, *SUPPLY_KEY, "added", None, 1.0),
        (5, *POPULATION_KEY, "added", None, 100.0),
        (12, *SUPPLY_KEY, "changed", 1.0, 5.0),
        (19, *population_2021_key, "added", None, 7.0),
        (26, *SUPPLY_KEY, "changed", 5.0, 1.0),
        (26, *population_2021_key, "removed", 7.0, None),
    ]
    assert_same_rows(
        archive.changes(),
        [(date(2026, 1, day), *rest) for day, *rest in expected_changes],
    )
    assert_same_rows(
        archive.weeks(), [(date(2026, 1, day),) for day in (5, 12, 19, 26)]
    )
    assert leaked == [] and archive.release(date(2026, 1, 4)).collect() == []

    third_week = [
        (*SUPPLY_KEY, 5.0, 10, 3, 4),
        (*POPULATION_KEY, 100.0000001, 40, 2, 2),
        (*population_2021_key, 7.0, 40, 3, 1),
    ]
    assert_same_rows(archive.release(date(2026, 1, 25)), third_week, 0)
    snapshot_df = consolidate_manifest(
        *make_manifest_and_files(spark, deliveries=DELIVERIES[:5]), archive.out
    )
    assert_same_rows(snapshot_df, third_week, 0)


def test_history_shuffles_twice_after_join_and_avoids_hot_key_skew(spark):
    records_df = spark.range(4000).selectExpr(
        "id div 2 AS entry_id",
        "id % 2 + 2 AS line_no",
        "2020 AS year",
        "'North' AS region",
        "'Nurses' AS profession",
        "double(id) AS workforce_supply",
        *[f"double(NULL) AS {name}" for name in COVARIATE_COLUMNS],
    )
    id_exprs = [f"id AS {name}" for name in ("entry_id", "listed_id", "file_id")]
    sources_df = spark.range(2000).selectExpr(
        *id_exprs,
        "1L AS datasets",
        "date'2026-01-05' valid_from",
        "date(NULL) valid_to",
    )
    with settings(spark, LARGE_SCALE_CONF):
        reported_df = figures.extract_reported_figures(
            materialize(records_df), materialize(sources_df)
        )
        history_df = figures.build_figure_history(reported_df)
        assert plan_of(history_df).partition("SortMergeJoin")[0].count("Exchange") == 2
        assert get_max_partition_share(reported_df.select("entry_id")) < 0.2
        assert_same_rows(
            history_df,
            [(*SUPPLY_KEY, 3998.0, 1999, 2, 2000, date(2026, 1, 5), None, None)],
        )


def test_duplicate_sources_count_twice_and_null_keys_are_dropped(spark):
    schema = f"entry_id bigint, line_no bigint, {PANEL_SCHEMA}, population double, demand_indicator double"
    rows = [
        (1, 2, 2020, "North", None, 7.0, 100.0, None),
        (1, 3, 2020, "North", "Nurses", 5.0, 200.0, None),
        (1, 3, 2020, "North", "Nurses", 5.0, 200.0, None),
        (1, 4, None, "North", "Nurses", 1.0, 1.0, 1.0),
        (1, 5, 2020, None, "Nurses", 1.0, 1.0, 1.0),
        (None, 2, 2020, "North", "Nurses", 1.0, 1.0, 1.0),
    ]
    records_df = spark.createDataFrame(rows, schema)
    sources_df = spark.createDataFrame(
        [(1, 1, 9, 3)] * 2, ["entry_id", "listed_id", "file_id", "datasets"]
    )
    consolidated_df = figures.consolidate_figures(
        figures.extract_reported_figures(records_df, sources_df)
    )
    assert_same_rows(
        consolidated_df,
        [(*SUPPLY_KEY, 5.0, 1, 3, 6), (*POPULATION_KEY, 100.0, 1, 2, 6)],
    )
    assert (
        figures.consolidate_figures(
            figures.extract_reported_figures(records_df.limit(0), sources_df)
        ).collect()
        == []
    )


def test_latest_release_matches_consolidated_table(spark, any_dir, tmp_path):
    queries.backfill_weekly_releases(spark, any_dir, str(tmp_path))
    latest_df = ReleaseArchive(OutputFolder(spark, str(tmp_path), "parquet")).release(
        date(2100, 1, 1)
    )
    assert_same_rows(
        latest_df,
        [
            row.values()
            for row in fetch_duckdb_records(intake_sql.CONSOLIDATED_MEASURES, any_dir)
        ],
    )


def test_forecast_uses_consolidated_figures(spark, any_dir, out):
    consolidated_rows = fetch_duckdb_records(intake_sql.CONSOLIDATED_MEASURES, any_dir)
    values = {
        (row["measure"], row["year"], row["region"], row["profession"]): row["value"]
        for row in consolidated_rows
    }
    expected_panel = sorted(
        (
            year,
            region,
            profession,
            value,
            *[values.get((name, year, region, None)) for name in COVARIATE_COLUMNS],
        )
        for (measure, year, region, profession), value in values.items()
        if measure == "workforce_supply"
    )
    forecast_df = queries.forecast_from_deliveries(spark, any_dir, out.root)
    columns = ("year", "region", "profession", "workforce_supply")
    assert_same_rows(
        forecast_df,
        expected_forecast(spark, [dict(zip(columns, row)) for row in expected_panel]),
    )
    assert_same_rows(out.read(integrate.PANEL), expected_panel)
    written_keys = [
        (int(row["year"]), row["region"], row["profession"])
        for row in read_csv_records(out, integrate.PANEL)
    ]
    assert written_keys == [row[:3] for row in expected_panel]
    reports = [
        intake.RECORDS,
        intake.SKIPPED_ENTRIES,
        intake.REJECTED_LINES,
        clean.QUALITY_REPORT,
        *model.OUTPUT_TABLES,
    ]
    assert all(map(out.has, reports))


def test_forecast_is_written_even_if_validation_fails(spark, out):
    contents = [
        "year,ha,role,fte\n2020,a,b,-1\n2021,a,b,0",
        "year,ha,role,fte\n2022,a,b,1\n2023,a,b,2",
    ]
    deliveries = [
        (file_id, str(file_id), datetime(2026, 1, 5), content)
        for file_id, content in enumerate(contents)
    ]
    result = forecast_deliveries(
        *make_manifest_and_files(spark, [(1, "0", None), (2, "1", None)], deliveries),
        out,
        1,
    )
    assert result.problems == ["panel_negative_supply: 1"]
    assert (
        Path(out.path(consolidate.VALIDATION_REPORT)).read_text()
        == "failed\npanel_negative_supply: 1\n"
    )
    assert_same_rows(
        out.read(model.FORECAST).select("region", "year", "predicted_supply"),
        [("A", 2024, 3.0)],
    )


def test_empty_manifest_or_zero_horizon_raises_before_writing(spark, out):
    empty_inputs = make_manifest_and_files(spark, entries=[])
    for job in (
        consolidate_manifest,
        forecast_deliveries,
        lambda *inputs: ReleaseArchive(out).rebuild(*inputs[:2]),
    ):
        with pytest.raises(InputError, match="no datasets"):
            job(*empty_inputs, out)
    with pytest.raises(InputError, match="horizon"):
        forecast_deliveries(*make_manifest_and_files(spark), out, horizon=0)
    assert not Path(out.root).exists()
