"""Test serving dashboard pages from published tables. All data is synthetic."""

import pytest

from staffscope import cli
from staffscope.errors import InputError
from staffscope.operators.dashboard import Selection, resolve_series_selection
from staffscope.plans.dashboard import SECTIONS, Dashboard
from staffscope.sources.outputs import OutputFolder
from tests.support import assert_same_rows, collect_rows

PANEL_CSV = """year,region,profession,workforce_supply,demand_indicator
2020,north,Nurses,1,10
2020,north,Nurses,2,inf
2021,North,Nurses,4,
2020,,Nurses,8,5
2019,Zed,Porters,16,1
2020,Abbey,Porters,32,1
,Able,Nurses,64,1
"""
FORECAST_CSV = """region,profession,year,predicted_supply,lower,upper
north,Nurses,2022,5,4,6
North,Nurses,2022,7,junk,8
Able,Nurses,2022,1,1,1
Zed,Porters,2020,17,16,18
"""


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "panel.csv").write_text(PANEL_CSV)
    (tmp_path / "forecast.csv").write_text(FORECAST_CSV)
    return str(tmp_path / "panel.csv"), str(tmp_path / "forecast.csv")


def test_filters_apply_to_charts_but_not_series_or_filter_options(
    spark, tmp_path, paths
):
    out = OutputFolder(spark, str(tmp_path / "out"))
    selection = Selection(professions=["Nurses"], years=(2020, 2020))
    page = Dashboard.open(spark, *paths).publish(out, selection, profession="Porters")
    expected_sections = [
        ("trend", "north", None, 2020, 3.0, None, None, None),
        ("comparison", None, None, 2020, 11.0, 15.0, None, None),
        *[
            ("region_choice", region, *[None] * 6)
            for region in ("Able", "North", "Zed", "north")
        ],
        *[
            ("profession_choice", None, profession, *[None] * 5)
            for profession in ("Nurses", "Porters")
        ],
        ("history", "Zed", "Porters", 2019, 16.0, None, None, None),
        ("forecast", "Zed", "Porters", 2020, 17.0, None, 16.0, 18.0),
    ]
    assert_same_rows(page.sections, expected_sections)
    assert collect_rows(page.headlines) == [(3, 1, 1, 2020, 2020)]
    assert_same_rows(page.export.select("workforce_supply"), [(1.0,), (2.0,), (8.0,)])


def test_partial_selection_defaults_to_first_series_with_history(spark, paths):
    dashboard = Dashboard.open(spark, *paths)
    assert resolve_series_selection(dashboard.panel, dashboard.band) == (
        "North",
        "Nurses",
    )
    assert resolve_series_selection(dashboard.panel, dashboard.band, region="Zed") == (
        "Zed",
        "Porters",
    )
    assert resolve_series_selection(
        dashboard.panel, dashboard.band, "Able", "Nurses"
    ) == ("Able", "Nurses")


def test_series_sections_are_empty_when_no_series_matches(spark, tmp_path, paths):
    args = [
        "--panel",
        paths[0],
        "--forecast",
        paths[1],
        "--series-profession",
        "Cooks",
        "--regions",
        "Zed",
    ]
    assert cli.main(["page", "--output", str(tmp_path / "out"), *args], spark) == 0
    sections = {
        row.section
        for row in OutputFolder(spark, str(tmp_path / "out")).read(SECTIONS).collect()
    }
    assert sections == {"trend", "comparison", "region_choice", "profession_choice"}


def test_error_identifies_missing_input_or_columns(spark, paths):
    with pytest.raises(InputError, match=r"without the panel \(nowhere\);"):
        Dashboard.open(spark, "nowhere", paths[1])
    with pytest.raises(InputError, match=r"without the forecast \(nowhere\);"):
        Dashboard.open(spark, paths[0], "nowhere")
    with pytest.raises(
        InputError,
        match="The forecast lacks the columns: predicted_supply, lower, upper",
    ):
        Dashboard.open(spark, paths[0], paths[0])
