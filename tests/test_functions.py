"""Tests for column functions, using worked examples and Python's string and CSV handling as references."""

import csv
import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffscope.functions import csv_lines, distributions, formulas, numbers, text
from staffscope.functions.names import to_snake_case
from tests import by_hand

property_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(function(F.col("cell"))).collect()]


def test_finite_or_null_and_round_estimate(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.125, 0.135, -1e308]
    assert (
        apply_column_function(spark, numbers.finite_or_null, values, "double")
        == [None] * 4 + values[4:]
    )
    assert apply_column_function(
        spark, numbers.round_estimate, values[4:6], "double"
    ) == [0.12, 0.14]


@property_settings
@given(
    st.lists(
        st.text("aAzZéÉøØжЖ3 '/-_.\t\xa0\u3000", max_size=12),
        min_size=150,
        max_size=200,
    )
)
def test_text_functions_match_python(spark, labels):
    assert apply_column_function(spark, text.title_case, labels) == [
        label.title() for label in labels
    ]
    assert apply_column_function(spark, text.strip, labels) == [
        label.strip() for label in labels
    ]
    assert apply_column_function(spark, text.snake_case, labels) == [
        to_snake_case(label) for label in labels
    ]


def test_title_case_handles_multi_character_case_mappings(spark):
    assert apply_column_function(spark, text.title_case, ["ﬁeld", "ßeta"]) == [
        "Field",
        "Sseta",
    ]


def test_split_fields_matches_strict_csv_reader_on_short_lines(spark):
    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a ,"', repeat=length)
    ]
    assert apply_column_function(spark, csv_lines.split_fields, lines) == [
        parse_strict(line) for line in lines
    ]


def test_split_fields_handles_long_fields_and_many_fields(spark):
    long_field, many_fields = apply_column_function(
        spark, csv_lines.split_fields, ['"' + 'a"",' * 100_000 + '"', '"a",' * 50_000]
    )
    assert long_field == ['a",' * 100_000]
    assert many_fields == ["a"] * 50_000 + [""]


@property_settings
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6), min_size=2, max_size=9), min_size=20, max_size=30
    )
)
def test_array_formulas_match_numpy(spark, samples):
    stat_exprs = [
        formulas.root_mean_square("cell"),
        formulas.sample_stddev("cell"),
        formulas.interpolated_quantile("cell", 0.9),
    ]
    actual = apply_column_function(
        spark, lambda _: F.array(*map(F.expr, stat_exprs)), samples, "array<double>"
    )
    expected = [
        [np.sqrt(np.mean(np.square(x))), np.std(x, ddof=1), np.quantile(x, 0.9)]
        for x in samples
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_critical_values(spark):
    degrees_of_freedom = [1, 2, 3, 5, 10, 34, 52, 119, 120, 121, 122, 500, 20_000]
    actual = apply_column_function(
        spark,
        lambda _: F.expr(distributions.t_critical("cell")),
        [*degrees_of_freedom, 0, 10**12],
        "bigint",
    )
    assert actual[:2] == pytest.approx([12.706204736, 4.302652730], abs=1e-9)
    assert actual[:-2] == pytest.approx(
        [by_hand.t_critical(dof) for dof in degrees_of_freedom], abs=1e-10
    )
    assert actual[-2:] == [None, pytest.approx(1.95996398454, abs=1e-10)]


def test_p_values(spark):
    cases = list(product([0.0, 0.01, -0.9, 1.0, 2.5, 7.0], [1, 4, 30, 5000]))
    expected = {case: by_hand.two_sided_t_pvalue(*case) for case in cases}
    expected |= {(1.959963984540054, 10**12): 0.05, (40.0, 5000): 0.0}
    cases_df = spark.createDataFrame(
        [*expected, (None, 5), (1.0, 0)], "t double, df bigint"
    )
    actual = [
        row[0]
        for row in cases_df.select(
            distributions.t_p_value(cases_df.t, cases_df.df)
        ).collect()
    ]
    assert actual[:-2] == pytest.approx(list(expected.values()), rel=1e-9, abs=0)
    assert actual[-2:] == [None, None]


def test_f_upper_tail_matches_closed_forms():
    f = np.array([0.1, 0.9, 1.0, 3.0, 20.0])
    numerator_dof = np.full(5, 2.0)
    denominator_dof = np.full(5, 17.0)
    np.testing.assert_allclose(
        distributions.f_upper_tail(f, numerator_dof, denominator_dof),
        (1 + 2 * f / 17) ** -8.5,
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        distributions.f_upper_tail(f[2:3], np.array([1e9]), np.array([1e9])),
        0.5,
        rtol=1e-9,
    )
