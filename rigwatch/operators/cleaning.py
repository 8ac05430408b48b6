"""Cleaning and dedup of telemetry readings (the silver rules).

Cleaning never drops or merges rows: it parses the reading time, treats NaN as
missing, fills a missing temperature with 0.0 and masks negative pressure.  It only
touches the columns it knows, so frames with extra or fewer columns pass through.
Applied to its own output it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions import nan_to_null, parse_event_time, utc_date, within_dates
from rigwatch.schemas import MEASURE_COLUMNS, READING_KEY


def clean_readings(df: DataFrame) -> DataFrame:
    """Parse ``event_ts``, NaN to null, missing temperature to 0.0, negative pressure to null."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    changes = {}
    if "event_ts" in fields and not isinstance(fields["event_ts"], T.TimestampType):
        changes["event_ts"] = parse_event_time("event_ts")
    for name in MEASURE_COLUMNS:
        if name in fields:
            changes[name] = nan_to_null(name)
    if "temperature_c" in fields:
        changes["temperature_c"] = F.coalesce(nan_to_null("temperature_c"), F.lit(0.0))
    if "pressure_kpa" in fields:
        pressure = nan_to_null("pressure_kpa")
        changes["pressure_kpa"] = F.when(pressure >= 0, pressure)
    return df.withColumns(changes)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep, for every key, the row with the lowest ``order_by``; null key parts equal each other.

    ``order_by`` must be unique (a line position) so the survivor is fixed.  Spark limits
    each key to one row on the map side before the shuffle, so a hot key (say all
    readings of one asset with an unreadable time) reaches its reducer as one row per
    map task, never as the whole group.

    Timestamp key parts partition on their epoch microseconds, which groups exactly the
    same rows.  A later filter on the parsed time (gold drops null times) then stays
    above the dedup instead of being pushed into the scan, where Spark would evaluate the
    parse a second time for every line.
    """
    types = dict(df.dtypes)
    parts = [F.unix_micros(F.col(k)) if types.get(k) == "timestamp" else F.col(k) for k in keys]
    rank = F.row_number().over(Window.partitionBy(*parts).orderBy(F.col(order_by).asc()))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def keep_any(df: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """One row per key, any of them; null key parts equal each other (stream silver's rule)."""
    return df.dropDuplicates(list(keys))


def build_batch_silver(
    lines: DataFrame, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None
) -> DataFrame:
    """Batch silver from telemetry lines: clean every line, then keep the first line per
    (asset_id, event_ts), compared after parsing, so two spellings of one instant collide.

    With bounds, only readings of those UTC days.  They are selected before the dedup, which
    can't change its result, as the time is part of the key."""
    return keep_first(within_dates(clean_readings(lines), utc_date("event_ts"), start_date, end_date), READING_KEY, "line_no")


def build_stream_silver(readings: DataFrame) -> DataFrame:
    """Stream silver from decoded readings: clean, then one row per (asset_id, event_ts)."""
    return keep_any(clean_readings(readings), READING_KEY)
