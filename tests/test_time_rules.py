import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigwatch.functions import epoch_seconds, parse_event_time, utc_date

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", parse_event_time("s").alias("ts")).orderBy("i").collect()
    return [r["ts"] for r in rows]


def _instant(*args):
    return dt.datetime(*args, tzinfo=UTC).astimezone(UTC).replace(tzinfo=None)


def test_offsets_and_zones_give_utc_instants(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _parse(
        spark,
        [
            "2026-02-15T23:30:00-02:00",
            "2026-02-16T01:30:00Z",
            "2026-02-16T01:30:00",
            "2026-02-16 01:30:00+00:00",
            "  2026-02-16T01:30:00.5Z\t",
            "2026-02-16T07:00:00.123456+05:30",
        ],
    )
    assert got[:4] == [_instant(2026, 2, 16, 1, 30)] * 4
    assert got[4] == _instant(2026, 2, 16, 1, 30, 0, 500000)
    assert got[5] == _instant(2026, 2, 16, 1, 30, 0, 123456)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "   ",
        "not-a-ts",
        "N/A",
        "12:30:00",
        "2026-02-15",
        "2026/01/15 08:00:00",
        "1767225600",
        "2026-02-30T00:00:00Z",
        "2026-13-01T00:00:00Z",
        "2026-02-15T24:00:00Z",
        "2026-02-15T10:00:00.1234567Z",
        "2026-02-15T10:00:00+0200",
        "２０２６-02-15T10:00:00Z",
    ],
)
def test_text_that_is_not_a_real_iso_instant_is_null(spark, text):
    assert _parse(spark, [text]) == [None]


def test_epoch_seconds_and_utc_date_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2026-02-15T23:30:00.999999-02:00",)], "s string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(
            epoch_seconds(parse_event_time("s")).alias("e"), utc_date(parse_event_time("s")).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["e"] == int(dt.datetime(2026, 2, 16, 1, 30, tzinfo=UTC).timestamp())
    assert row["d"] == dt.date(2026, 2, 16)


def test_epoch_seconds_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(epoch_seconds(parse_event_time(F.col("s"))).alias("e")).first()["e"] is None
