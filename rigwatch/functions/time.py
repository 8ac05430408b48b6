"""Reading-time rules.

Every timestamp in the project (reading times, work-order start and end, failure
times) is ISO-8601 text and is parsed by one rule, value by value, so the result
never depends on other rows.  All expressions here are independent of the session
time zone: the parsed text always carries an explicit offset and dates are taken
from epoch seconds, so a job gives the same answer under any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions.columns import as_column

# Accepted layout: date, 'T' or one space, time, optional 1-6 digit fraction, optional
# zone 'Z' or +hh:mm / -hh:mm.  ASCII digits only, so full-width digits never parse.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
# White space removed from both ends of text before it is judged: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

SECONDS_PER_DAY = 86400


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(as_column(col), F.lit(WHITESPACE))


def parse_event_time(col: Column | str) -> Column:
    """ISO-8601 text to a UTC instant; null for anything that is not a real date-time.

    One regular expression decides the layout; Spark's own ISO-8601 cast then reads
    the instant, rejecting dates and times that do not exist (February 30, hour 24,
    second 60, offsets beyond 18 hours).  Text without a zone gets ``Z`` appended, so
    no zone means UTC whatever the session time zone.  Two spellings of one instant
    give equal values.
    """
    text = strip_whitespace(col)
    has_zone = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    iso = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), iso.try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, fractions dropped toward the earlier second."""
    return F.unix_seconds(as_column(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value.date() if isinstance(value, dt.datetime) else value)


def within_dates(
    rows: DataFrame, day: Column, start_date: str | dt.date | None, end_date: str | dt.date | None
) -> DataFrame:
    """Rows whose day lies within the inclusive bounds; without bounds all rows, undated ones too."""
    if start_date is not None:
        rows = rows.where(day >= _date(start_date))
    if end_date is not None:
        rows = rows.where(day <= _date(end_date))
    return rows
