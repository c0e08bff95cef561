"""Test helpers for comparing DataFrames with DuckDB queries and reference implementations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from staffscope.operators.forecasting import evaluation
from staffscope.operators.forecasting.holt import fit_holt_parameters
from staffscope.operators.forecasting.series import build_series
from staffscope.sources import files
from staffscope.workspace import get_shared_folder
from tests import by_hand

PANEL_SCHEMA = "year int, region string, profession string, workforce_supply double"


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_duckdb_records(sql, data_dir):
    columns, rows = run_duckdb_query(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def write_raw_sources(folder, total_header="Total"):
    """Write synthetic source CSVs for two health authorities over eight years and return the folder path."""
    population = [
        f"{year},Health Authority,{name},Total,{size + (year - 2011) ** 2 + year % 3}"
        for name, size in [("1 - North", 1000), ("South Health Authority", 3000)]
        for year in range(2011, 2019)
    ]
    lines_by_source = {
        "authorities": ["authority_name", "North", "South"],
        "demographics": [
            f"Year,Region.Type,Region.Name,Gender,{total_header}",
            *population,
        ],
        "practitioner_snapshot": [
            "HA,GP_DOCTORS,SPEC_DOCTORS,SUPP_DOCTORS",
            "North,100, ,30",
            "2 - South,200,50,70",
        ],
        "case_reports": [
            "Reported_Date,HA",
            "2015-03-01,North",
            "2016-03-01,North",
            "2015-03-01,South",
            "soon,South",
        ],
    }
    folder.mkdir()
    for name, lines in lines_by_source.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def _sort_key(row):
    """Sort by non-float fields first, so floating-point error can't misalign the rows being compared."""
    exact_fields = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_fields, [
        round(value, 5) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def collect_rows(table):
    """Convert a DataFrame or an iterable of rows to a list of plain tuples."""
    return [
        tuple(row) for row in (table.collect() if hasattr(table, "collect") else table)
    ]


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that both inputs have the same rows in any order, comparing floats within `tolerance`."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(got, want, strict=True)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)


def fit_smoothing_weights(spark, rows):
    """Return each series' (alpha, beta) weights, fitted on its training split and on its full history.

    The optimum may not be unique, so the weights are checked for optimality here and then reused by the
    reference implementation.
    """
    series_df = build_series(spark.createDataFrame(rows, PANEL_SCHEMA))
    points = by_hand.group_into_series(rows)
    training_weights, final_weights = (
        {
            (row.region, row.profession): (row.alpha, row.beta)
            for row in df.filter("alpha IS NOT NULL").collect()
        }
        for df in (
            evaluation.backtest_candidates(series_df),
            fit_holt_parameters(series_df),
        )
    )
    for key, weights in training_weights.items():
        values = points[key][1]
        by_hand.assert_optimal_weights(
            values[: by_hand.training_length(len(values))], *weights
        )
    for key, weights in final_weights.items():
        by_hand.assert_optimal_weights(points[key][1], *weights)
    return training_weights, final_weights


def expected_forecast(spark, rows):
    """Compute the reference automatic forecast for each series in `rows`, which are panel rows as dicts."""
    training_weights, final_weights = fit_smoothing_weights(spark, rows)
    return [
        row
        for key, (years, values) in by_hand.group_into_series(rows).items()
        for row in by_hand.forecast(
            key, years, values, training_weights.get(key), final_weights.get(key)
        )
    ]


@contextmanager
def intermediates_left(spark):
    """Yield a list that is filled on exit with the paths the block left in the application's shared folder."""
    pattern = f"{get_shared_folder(spark)}/*"
    leftover_paths = []
    existing_paths = set(files.glob_paths(spark, pattern))
    yield leftover_paths
    leftover_paths += set(files.glob_paths(spark, pattern)) - existing_paths


@contextmanager
def bytes_read(spark):
    """Yield a function that, after exit, returns the number of bytes Spark read from files during the block."""

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    byte_counts = [get_total_bytes_read()]
    yield lambda: byte_counts[1] - byte_counts[0]
    byte_counts.append(get_total_bytes_read())
