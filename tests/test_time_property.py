"""The reading-time rule against a plain-Python statement of it, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rigwatch.functions import parse_event_time

LAYOUT = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?", re.ASCII
)


def expected(text):
    if text is None:
        return None
    m = LAYOUT.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    offset = 0
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes > 59 or hours > 18 or (hours == 18 and minutes > 0):
            return None
        offset = (1 if zone[0] == "+" else -1) * (hours * 3600 + minutes * 60)
    return local - dt.timedelta(seconds=offset)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


candidates = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: f"{pad}{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}{pad}",
    st.integers(1900, 2100).map(str),
    two(0, 13),
    two(0, 32),
    st.sampled_from(["T", " ", "t", "  ", "/"]),
    two(0, 25),
    two(0, 61),
    two(0, 61),
    st.one_of(st.just(""), st.integers(0, 9999999).map(lambda v: f".{v}"), st.just(".")),
    st.one_of(st.sampled_from(["", "Z", "z", "+00:00", "-02:00", "+05:30", "+0200", "+18:00", "-18:30"]),
              st.builds(lambda sg, a, b: f"{sg}{a}:{b}", st.sampled_from("+-"), two(0, 23), two(0, 70))),
    st.sampled_from(["", " ", "\t", "\n"]),
)
texts = st.lists(st.one_of(candidates, st.text(max_size=30), st.none()), min_size=50, max_size=200)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_spark_parse_matches_the_rule(spark, batch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, s string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_event_time("s").alias("ts")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == expected(t), t
