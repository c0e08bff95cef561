"""Tests for building the panel from a user-supplied SQL file."""

from pathlib import Path

import pytest

from staffscope.errors import InputError
from staffscope.plans.integrate import PANEL, integrate_by_sql_file
from staffscope.sources.outputs import OutputFolder
from tests.test_jobs import read_csv_records


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def run(spark, tmp_path, out):
    def run_sql(sql, dataset="visits"):
        (tmp_path / "panel.sql").write_text(sql)
        return integrate_by_sql_file(
            {dataset: spark.range(2000).toDF("n")}, str(tmp_path / "panel.sql"), out
        )

    return run_sql


def test_query_determines_output_columns_rows_and_order(out, run):
    columns = "n div 2 AS half, 1 / 3D AS third, NULL AS nothing, array(';') AS list"
    assert run(
        f"-- any; result\nSELECT {columns} FROM visits_clean ORDER BY n DESC; /* ; */ -- done;"
    ) == (2000, 4)
    constant_fields = {"third": repr(1 / 3), "nothing": "", "list": '[";"]'}
    assert read_csv_records(out, PANEL) == [
        {"half": str(i // 2), **constant_fields} for i in reversed(range(2000))
    ]


@pytest.mark.parametrize(
    "sql, message",
    [
        ("SELEC 1", "Syntax error"),
        ("SELECT 1; SELECT 2", "Syntax error"),
        ("SELECT absent FROM visits_clean", "absent"),
        ("SELECT * FROM demand_clean", "demand_clean"),
        ("SELECT n, n AS N FROM visits_clean", "distinct names"),
    ],
)
def test_invalid_sql_fails_before_writing_output(out, run, sql, message):
    with pytest.raises(InputError, match=message):
        run(sql)
    assert not Path(out.root).exists()


def test_failure_preserves_previous_panel_and_views_do_not_leak_between_runs(out, run):
    assert run("SELECT max(n) AS n FROM earlier_clean", "earlier") == (1, 1)
    with pytest.raises(InputError, match="earlier_clean"):
        run("SELECT * FROM earlier_clean")
    with pytest.raises(Exception, match="too late"):
        run("SELECT IF(n < 1999, n, raise_error('too late')) AS n FROM visits_clean")
    with pytest.raises(InputError, match="not found"):
        integrate_by_sql_file({}, "absent.sql", out)
    assert read_csv_records(out, PANEL) == [{"n": "1999"}]
