"""How late telemetry arrives on the topic, to choose the stream silver watermark.

A record's lateness is its broker append time minus its reading time.  Records with
no readable asset or time are left out.  The watermark of stream silver drops records
later than its delay, so the share of records beyond each candidate delay is the
share that delay would discard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import parse_event_time
from rigwatch.sources.telemetry import decode_telemetry

HOUR = 3600
DAY = 24 * HOUR


def reading_lateness_profile(records: DataFrame) -> DataFrame:
    """Per asset: records, how many trail their reading time by over an hour, a day and two
    days, and the largest lateness in seconds (negative when readings are stamped ahead)."""
    decoded = decode_telemetry(records, keep=("kafka_ts",))
    lateness = F.unix_micros("kafka_ts") - F.unix_micros(parse_event_time("event_ts"))
    timed = decoded.select("asset_id", (lateness / F.lit(1_000_000)).alias("lateness_s")).where(
        F.col("asset_id").isNotNull() & F.col("lateness_s").isNotNull()
    )
    return timed.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_s") > HOUR).alias("later_than_1h"),
        F.count_if(F.col("lateness_s") > DAY).alias("later_than_1d"),
        F.count_if(F.col("lateness_s") > 2 * DAY).alias("later_than_2d"),
        F.max("lateness_s").alias("max_lateness_s"),
    )
