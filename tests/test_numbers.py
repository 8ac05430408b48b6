import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigwatch.functions import (
    lenient_count,
    lenient_date,
    lenient_double,
    nan_to_null,
    round2,
    rounded_mean_double,
    rounded_sum_double,
)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "value,expected",
    [(0.125, 0.12), (0.135, 0.14), (2.675, 2.68), (91.66666, 91.67), (-0.125, -0.12), (1.005, 1.0)],
)
def test_round2_is_half_even_on_the_scaled_double(spark, value, expected):
    assert _one(spark, round2, value, "double") == expected


def test_nan_is_missing(spark):
    assert _one(spark, nan_to_null, float("nan"), "double") is None
    assert _one(spark, nan_to_null, 1.5, "double") == 1.5


@pytest.mark.parametrize(
    "text,number,count",
    [
        ("12", 12.0, 12),
        (" -3.5 ", -3.5, -3),
        (".5", 0.5, 0),
        ("1e2", 100.0, 100),
        ("2.7", 2.7, 2),
        ("-2.7", -2.7, -2),
        ("NaN", None, 0),
        ("Infinity", None, 0),
        ("x", None, 0),
        ("n/a", None, 0),
        ("1,234.5", None, 0),
        ("-", None, 0),
        ("", None, 0),
        ("   ", None, 0),
        (None, None, 0),
    ],
)
def test_lenient_numbers_and_counts(spark, text, number, count):
    assert _one(spark, lenient_double, text, "string") == number
    assert _one(spark, lenient_count, text, "string") == count


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-01-15", dt.date(2026, 1, 15)),
        (" 2026-01-15 ", dt.date(2026, 1, 15)),
        ("2026-01-15T00:00:00", dt.date(2026, 1, 15)),
        ("2026-01-15 08:30:00", dt.date(2026, 1, 15)),
        ("2026/01/15", None),
        ("2026-02-30", None),
        ("15-01-2026", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_dates(spark, text, expected):
    assert _one(spark, lenient_date, text, "string") == expected


def test_rounded_mean_breaks_exact_half_cent_ties_to_even(spark):
    # Means of 0.01 and 0.02 (0.015) and of 0.03 and 0.04 (0.035): both exact ties.
    df = spark.createDataFrame([(1, 0.01), (1, 0.02), (2, 0.03), (2, 0.04)], "g int, v double")
    rows = dict(df.groupBy("g").agg(rounded_mean_double("v").alias("m")).collect())
    assert rows == {1: 0.02, 2: 0.04}


def test_rounded_aggregates_over_no_rows_are_zero(spark):
    df = spark.createDataFrame([], "v double")
    row = df.agg(rounded_sum_double("v").alias("s"), rounded_mean_double("v").alias("m")).first()
    assert (row["s"], row["m"]) == (0.0, 0.0)
