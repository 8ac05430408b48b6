"""The current state of every asset, kept by a stream over the telemetry topic.

The streaming state holds one record per asset: its latest reading.  Each micro-batch adds the
new state of the assets it touched to the status folder, in a subfolder named by the batch, so
a repeated batch replaces its own output only.  Readers take the newest state of each asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.cleaning import clean_readings
from rigwatch.sources.telemetry import decode_telemetry

STATUS_COLUMNS = ["status", "temperature_c", "vibration_mm_s", "pressure_kpa", "production_rate_bbl_hr"]
# Of records with the same reading time, the one appended last counts.
RECORD_ORDER = ["event_ts", "kafka_ts", "kafka_partition", "msg_offset"]


def latest_readings(records: DataFrame) -> DataFrame:
    """Per asset the struct ``latest``: the order columns and values of its latest reading."""
    readings = clean_readings(decode_telemetry(records, keep=("kafka_ts", "kafka_partition", "msg_offset")))
    dated = readings.where("asset_id IS NOT NULL AND event_ts IS NOT NULL")
    return dated.groupBy("asset_id").agg(F.max(F.struct(*RECORD_ORDER, *STATUS_COLUMNS)).alias("latest"))


def run_asset_status(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep the status folder up to date from a stream of topic records; a restart goes on from the checkpoint."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = latest_readings(records).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    writer.start().awaitTermination()


def read_asset_status(spark: SparkSession, path: str) -> DataFrame:
    """One row per asset with its latest reading."""
    newest = spark.read.parquet(path).groupBy("asset_id").agg(F.max("latest").alias("latest"))
    return newest.select("asset_id", F.col("latest.event_ts").alias("last_event_ts"), *(f"latest.{c}" for c in STATUS_COLUMNS))
