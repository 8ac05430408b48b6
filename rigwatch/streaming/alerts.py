"""Alerts for assets that report DOWN while no work order explains it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.operators.cleaning import clean_readings
from rigwatch.schemas import READING_KEY
from rigwatch.sources.telemetry import decode_telemetry

MICROS_PER_MINUTE = 60_000_000.0


def unplanned_down(records: DataFrame, work_orders: DataFrame) -> DataFrame:
    """One row (asset_id, event_ts) for each DOWN reading in topic records during which no order of its asset runs.

    An order runs from its start until before its end, or if that is missing for its stated
    downtime.  Works on a batch or a stream; a stream remembers the readings that it has seen.
    """
    readings = clean_readings(decode_telemetry(records, keep=()))
    down = readings.where("asset_id IS NOT NULL AND event_ts IS NOT NULL AND status = 'DOWN'").select(*READING_KEY)
    first = F.unix_micros("start_ts")
    end = F.when(F.col("end_ts").isNull(), first + F.col("downtime_minutes") * MICROS_PER_MINUTE).otherwise(F.unix_micros("end_ts"))
    running = work_orders.select(F.col("asset_id").alias("repaired"), first.alias("first"), end.alias("end")).where("first < end").distinct()
    at = F.unix_micros("event_ts")
    explained = (F.col("asset_id") == F.col("repaired")) & (at >= F.col("first")) & (at < F.col("end"))
    return down.dropDuplicates(READING_KEY).join(running, explained, "left_anti")


def run_down_alerts(records: DataFrame, work_orders: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> None:
    """Append alerts to a folder while the stream of topic records runs; a restart goes on from the checkpoint."""
    writer = unplanned_down(records, work_orders).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    writer.start(path).awaitTermination()
