"""Telemetry ingest: topic records into bronze and into cleaned, deduplicated stream silver.

Two independent streaming queries read the same source, each with its own
checkpoint.  Bronze appends every decoded record exactly once (the file sink's commit
log and the checkpointed offsets make replays idempotent).  Silver cleans each record
and keeps one row per (asset_id, event_ts) in a state store that survives restarts,
so a key first seen before a stop is still suppressed after it.

By default silver's dedup state is unbounded and a record is kept however late it
arrives, unless its key was already seen.  For a long-running job pass ``watermark``
(for example ``"2 days"``): state older than the watermark is dropped, which bounds it,
at the price of discarding records that arrive later than that.  Or pass ``key_lifetime``: no late
record is lost, but a copy that arrives after that time is kept again.

The number of state partitions is fixed by the first run of a checkpoint; pass
``state_partitions`` to choose it when the checkpoint is created.  Streaming dedup
shuffles every record of a micro-batch to the state partition of its key, with no
map-side step, so many copies of one reading land on one task; bound the micro-batch
with the source's ``maxOffsetsPerTrigger`` (Kafka) or ``maxFilesPerTrigger`` (files).
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rigwatch.operators.cleaning import clean_readings
from rigwatch.schemas import READING_COLUMNS, READING_KEY, SILVER_COLUMNS, TOPIC_RECORD_SCHEMA
from rigwatch.sources.layers import by_date
from rigwatch.sources.telemetry import decode_telemetry
from rigwatch.streaming.seen import drop_seen


def kafka_options(
    bootstrap_servers: str,
    topic: str = "telemetry",
    starting_at: dt.datetime | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> dict[str, str]:
    """The Kafka source's options for one subscription.

    It starts with the records appended from ``starting_at`` on, now by default.  The ``latest``
    offsets would be looked up by each query for itself, so that bronze and silver could start at
    different records; one instant means the same to both.  A checkpoint takes precedence.
    """
    start = starting_at or dt.datetime.now(dt.timezone.utc)
    found = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingTimestamp": str(int(start.timestamp() * 1000)),
        "startingOffsetsByTimestampStrategy": "latest",
    }
    if max_offsets_per_trigger:
        found["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return found | (options or {})


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "telemetry", **settings) -> DataFrame:
    """Subscribe to a Kafka topic as an unbounded stream, with the settings of :func:`kafka_options`.

    ``max_offsets_per_trigger`` bounds each micro-batch, and with it the records that
    meet in one dedup task.  Needs the Spark Kafka connector on the classpath.
    """
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **settings)).load()


def record_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as Parquet files (one row per record, the Kafka source's columns).

    A replay of the topic from files: each new file in ``path`` is a new portion of
    records.  ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def bronze_rows(records: DataFrame) -> DataFrame:
    """Decoded readings, uncleaned: one row per record, without partition and offset."""
    return decode_telemetry(records, keep=()).select(*READING_COLUMNS)


def stream_silver_rows(records: DataFrame, watermark: str | None = None, key_lifetime: dt.timedelta | None = None) -> DataFrame:
    """Cleaned readings, one per (asset_id, event_ts).

    The state is unbounded, or bounded by an event-time watermark or by a lifetime for each key
    (see :mod:`rigwatch.streaming.seen`).
    """
    cleaned = clean_readings(bronze_rows(records))
    if key_lifetime:
        return drop_seen(cleaned, key_lifetime).select(*SILVER_COLUMNS)
    if watermark:
        cleaned = cleaned.withWatermark("event_ts", watermark)
    return cleaned.dropDuplicates(READING_KEY).select(*SILVER_COLUMNS)


@dataclass(frozen=True)
class IngestPaths:
    bronze: str
    silver: str
    bronze_checkpoint: str
    silver_checkpoint: str


POLL_SECONDS = 2
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings while a query starts (it records them in its checkpoint), then restore."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_ingest(
    records: DataFrame,
    paths: IngestPaths,
    available_now: bool = False,
    processing_time: str | None = None,
    watermark: str | None = None,
    state_partitions: int | None = None,
    rocksdb_state: bool = True,
    partition_by_date: bool = False,
    key_lifetime: dt.timedelta | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the bronze and silver queries on one streaming source of topic records.

    ``partition_by_date`` gives each UTC day of silver files of its own.

    ``rocksdb_state`` keeps silver's dedup state in RocksDB (off the JVM heap), the
    choice for large key sets; like the partition count it is fixed per checkpoint.
    """

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        if processing_time:
            return writer.trigger(processingTime=processing_time)
        return writer

    spark = records.sparkSession
    bronze = trigger(
        bronze_rows(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.bronze)
        .option("checkpointLocation", paths.bronze_checkpoint)
    ).start()
    try:
        settings = {}
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        if rocksdb_state:
            settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        if key_lifetime:
            # With lifetimes, Spark would add empty micro-batches for ever, and a bounded run wouldn't end.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        rows = stream_silver_rows(records, watermark, key_lifetime)
        writer = by_date(rows).writeStream.partitionBy("event_date") if partition_by_date else rows.writeStream
        with _session_settings(spark, settings):
            silver = trigger(
                writer.format("parquet")
                .outputMode("append")
                .option("path", paths.silver)
                .option("checkpointLocation", paths.silver_checkpoint)
            ).start()
    except Exception:
        bronze.stop()
        raise
    return bronze, silver


def await_ingest(queries: tuple[StreamingQuery, ...], until_all_done: bool) -> None:
    """Wait on the queries and stop them all when one ends.

    With ``until_all_done`` (bounded ``availableNow`` runs) each query is allowed to
    drain its input; a failure of either still stops both.  Errors are re-raised.
    """
    try:
        if until_all_done:
            for q in queries:
                q.awaitTermination()
        else:
            # Wait on these queries only: the session-wide awaitAnyTermination also
            # returns for queries of earlier runs that ended long ago.
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(POLL_SECONDS)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {q.id} failed: {error}")


def run_ingest(
    records: DataFrame,
    paths: IngestPaths,
    available_now: bool = True,
    watermark: str | None = None,
    state_partitions: int | None = None,
    rocksdb_state: bool = True,
    partition_by_date: bool = False,
    key_lifetime: dt.timedelta | None = None,
) -> None:
    """Run both queries; with ``available_now`` process what the source holds, then stop."""
    queries = start_ingest(
        records,
        paths,
        available_now=available_now,
        watermark=watermark,
        state_partitions=state_partitions,
        rocksdb_state=rocksdb_state,
        partition_by_date=partition_by_date,
        key_lifetime=key_lifetime,
    )
    await_ingest(queries, until_all_done=available_now)


def silver_from_bronze(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Rebuild stream silver in batch from bronze (backfill or repair) and return it as written.

    Applies the stream's cleaning and dedup; replaces ``silver_path`` in full.  For
    the folder of the stream's own silver, stop the stream first, and restart it on a new
    silver checkpoint.
    """
    bronze = spark.read.parquet(bronze_path).select(*READING_COLUMNS)
    rebuilt = clean_readings(bronze).dropDuplicates(READING_KEY).select(*SILVER_COLUMNS)
    rebuilt.write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path)
