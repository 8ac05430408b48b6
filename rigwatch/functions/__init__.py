"""Scalar Column rules used throughout the jobs; all are built-in Spark expressions."""

from rigwatch.functions.numbers import (
    exact_mean_double,
    exact_sum_double,
    lenient_count,
    lenient_date,
    lenient_double,
    nan_to_null,
    round2,
    rounded_mean_double,
    rounded_sum_double,
)
from rigwatch.functions.records import json_record
from rigwatch.functions.time import epoch_seconds, parse_event_time, strip_whitespace, utc_date, within_dates

__all__ = [
    "epoch_seconds",
    "exact_mean_double",
    "exact_sum_double",
    "json_record",
    "lenient_count",
    "lenient_date",
    "lenient_double",
    "nan_to_null",
    "parse_event_time",
    "round2",
    "rounded_mean_double",
    "rounded_sum_double",
    "strip_whitespace",
    "utc_date",
    "within_dates",
]
