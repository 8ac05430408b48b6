import datetime as dt
import json
import os
import threading

import pytest

from rigwatch.operators.cleaning import build_stream_silver
from rigwatch.schemas import TOPIC_RECORD_SCHEMA
from rigwatch.sources.telemetry import decode_telemetry
from rigwatch.streaming.ingest import (
    IngestPaths,
    await_ingest,
    record_file_stream,
    run_ingest,
    silver_from_bronze,
    start_ingest,
)

T0 = dt.datetime(2026, 1, 10, 12, 0, tzinfo=dt.timezone.utc)


def payload(asset, ts, rate=10.0, **extra):
    body = {"asset_id": asset, "event_ts": ts, "temperature_c": None, "vibration_mm_s": 1.0,
            "pressure_kpa": -5.0, "production_rate_bbl_hr": rate, "status": "RUNNING",
            "unit_temperature": "C", "unit_pressure": "kPa", **extra}
    return json.dumps(body).encode()


def land(spark, folder, partition, first_offset, values):
    rows = [(partition, first_offset + i, T0.replace(tzinfo=None), "telemetry", v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def paths(root):
    return IngestPaths(f"{root}/bronze", f"{root}/silver", f"{root}/ck/bronze", f"{root}/ck/silver")


def keys(df):
    return sorted(((r["asset_id"], r["event_ts"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("rocksdb", [False, True])
def test_restart_resumes_from_checkpoints_and_keeps_dedup_state(spark, scratch, rocksdb):
    # Records made up for the test, including deliberately broken payloads.
    topic = os.path.join(scratch, "topic")
    first = [payload("A", "2026-01-10T10:00:00Z"), payload("A", "2026-01-10T10:00:00+00:00"), b"{bad",
             payload("B", "2026-01-10T11:00:00Z")]
    # After the stop: a redelivered record, a repeat of an old key days later, a late new key, more junk.
    second = [first[0], payload("B", "2026-01-10T11:00:00Z", rate=99.0), payload("C", "2026-01-01T00:00:00Z"), b"",
              None]
    land(spark, topic, 0, 0, first)
    run_ingest(record_file_stream(spark, topic), paths(scratch), available_now=True, state_partitions=4, rocksdb_state=rocksdb)
    land(spark, topic, 0, len(first), second)
    run_ingest(record_file_stream(spark, topic), paths(scratch), available_now=True, state_partitions=4, rocksdb_state=rocksdb)

    silver = spark.read.parquet(f"{scratch}/silver")
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert bronze.count() == len(first) + len(second)
    assert keys(silver) == sorted(
        [("A", dt.datetime(2026, 1, 10, 10)), ("B", dt.datetime(2026, 1, 10, 11)), ("C", dt.datetime(2026, 1, 1)),
         (None, None)],
        key=str,
    )
    assert silver.where("asset_id = 'A'").first()["temperature_c"] == 0.0
    assert silver.where("asset_id = 'A'").first()["pressure_kpa"] is None

    # One uninterrupted batch over every record gives the same key set.
    records = spark.read.parquet(topic)
    assert keys(build_stream_silver(decode_telemetry(records, keep=()))) == keys(silver)
    # A backfill from bronze rebuilds the same silver keys.
    assert keys(silver_from_bronze(spark, f"{scratch}/bronze", f"{scratch}/rebuilt")) == keys(silver)


def test_a_watermark_bounds_state_and_drops_records_later_than_it(spark, scratch):
    topic = os.path.join(scratch, "topic")
    land(spark, topic, 0, 0, [payload("A", "2026-01-10T10:00:00Z")])
    run_ingest(record_file_stream(spark, topic), paths(scratch), available_now=True, watermark="2 days")
    land(spark, topic, 0, 1, [payload("B", "2026-01-05T10:00:00Z"), payload("C", "2026-01-09T10:00:00Z")])
    run_ingest(record_file_stream(spark, topic), paths(scratch), available_now=True, watermark="2 days")
    got = {r["asset_id"] for r in spark.read.parquet(f"{scratch}/silver").collect()}
    assert got == {"A", "C"}


def test_without_a_watermark_late_records_are_kept(spark, scratch):
    topic = os.path.join(scratch, "topic")
    land(spark, topic, 0, 0, [payload("A", "2026-01-10T10:00:00Z")])
    run_ingest(record_file_stream(spark, topic), paths(scratch), available_now=True)
    land(spark, topic, 0, 1, [payload("B", "2025-01-05T10:00:00Z")])
    run_ingest(record_file_stream(spark, topic), paths(scratch), available_now=True)
    assert {r["asset_id"] for r in spark.read.parquet(f"{scratch}/silver").collect()} == {"A", "B"}


def test_both_queries_stop_when_one_ends(spark, scratch):
    topic = os.path.join(scratch, "topic")
    land(spark, topic, 0, 0, [payload("A", "2026-01-10T10:00:00Z")])
    bronze, silver = start_ingest(record_file_stream(spark, topic), paths(scratch), processing_time="1 second")
    stopper = threading.Timer(8, bronze.stop)
    stopper.start()
    try:
        await_ingest((bronze, silver), until_all_done=False)
    finally:
        stopper.cancel()
    assert not bronze.isActive and not silver.isActive
