"""Tests for parsing string cell values."""

import math

from pyspark.sql import functions as F

from cohortframe.functions.cells import (
    NULL_MARKERS,
    coerce_numeric,
    is_missing,
    is_not_whole,
    whole_number,
)
from tests.comparison import evaluate_column_function


def test_coerce_numeric_parses_all_supported_formats(spark):
    cases = {
        " 3 ": 3,
        "3.0": 3,
        "3.": 3,
        "+3": 3,
        "03": 3,
        "2.5": 2.5,
        ".5": 0.5,
        "1E0": 1,
        "-1e-2": -0.01,
    }
    cases |= {
        "inf": math.inf,
        " -Infinity": -math.inf,
        "+INF": math.inf,
        "1e999": math.inf,
    }
    assert evaluate_column_function(spark, coerce_numeric, cases) == list(
        cases.values()
    )


def test_coerce_numeric_is_stricter_than_plain_cast(spark):
    cells = [
        None,
        "",
        "abc",
        "n/a",
        "NaN",
        "3,5",
        "3d",
        "3f",
        "0x1p1",
        "1_0",
        "3\n",
        "\t3",
        "３",
        "1" * 100_000 + "x",
    ]
    assert evaluate_column_function(spark, coerce_numeric, cells) == [None] * len(cells)


def test_null_markers_require_exact_match(spark):
    assert all(evaluate_column_function(spark, is_missing, [None, *NULL_MARKERS]))
    assert not any(
        evaluate_column_function(spark, is_missing, [" ", "n/a ", "N/a", "none", "0"])
    )


def test_integer_parsing_never_rounds(spark):
    cases = {
        "025.0": 25,
        "-0": 0,
        "2e2": 200,
        "999999999999999": 10**15 - 1,
        "1e15": None,
        "2.5": None,
        "inf": None,
    }
    assert evaluate_column_function(spark, whole_number, cases) == list(cases.values())
    assert evaluate_column_function(
        spark, is_not_whole, ["2.5", "two", "2", "n/a", None]
    ) == [True, True, False, False, False]


def test_results_do_not_depend_on_ansi_mode(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    assert evaluate_column_function(
        non_ansi_session,
        lambda cell: F.array(coerce_numeric(cell), whole_number(cell)),
        ["1e30"],
    ) == [[1e30, None]]
