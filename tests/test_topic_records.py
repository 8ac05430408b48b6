import datetime as dt
import json

from rigwatch.schemas import TOPIC_RECORD_SCHEMA
from rigwatch.sources.telemetry import unusable_records
from rigwatch.streaming.ingest import record_file_stream
from rigwatch.streaming.status import read_asset_status, run_asset_status

APPEND = dt.datetime(2026, 1, 10, 12, 0)


def _records(spark, values, first=0):
    return spark.createDataFrame([(0, first + i, APPEND, "telemetry", v) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA)


def _reading(**members):
    return json.dumps(members).encode()


def test_unusable_records_come_with_their_first_reason(spark):
    # Payloads made up for the test, some deliberately damaged.
    time = "2026-01-10T11:30:00Z"
    values = {
        None: "payload",
        b"": "payload",
        b"{}": "asset_id",
        b"[]": "payload",
        b"null": "payload",
        b'{"asset_id": "A"': "payload",
        b'{"asset_id": "A"} {}': "payload",
        _reading(asset_id=17, event_ts=time): "asset_id",
        _reading(asset_id="A", event_ts="soon"): "event_ts",
        _reading(asset_id="", event_ts=time): None,
        _reading(asset_id="a", event_ts=time, temperature_c="hot"): None,
    }
    got = {r.value and bytes(r.value) if r.value is not None else None: r.reason for r in unusable_records(_records(spark, values)).collect()}
    assert got == {value: reason for value, reason in values.items() if reason}


def test_status_is_the_latest_reading_across_restarts(spark, scratch):
    portions = [
        [_reading(asset_id="A", event_ts="2026-01-02T00:00:00Z", status="UP", vibration_mm_s=1.0)],
        [
            _reading(asset_id="A", event_ts="2026-01-01T00:00:00Z", status="DOWN"),  # late
            _reading(asset_id="B", event_ts="2026-01-01T00:00:00Z", status="UP"),
            _reading(asset_id="B", event_ts="2026-01-01T00:00:00+00:00", vibration_mm_s=2.0),  # same instant, appended later
            _reading(event_ts="2026-01-05T00:00:00Z"),
        ],
    ]
    for number, values in enumerate(portions):
        _records(spark, values, first=10 * number).write.mode("append").parquet(f"{scratch}/topic")
        run_asset_status(record_file_stream(spark, f"{scratch}/topic"), f"{scratch}/status", f"{scratch}/checkpoint")
    got = {r.asset_id: (r.last_event_ts.day, r.status, r.vibration_mm_s) for r in read_asset_status(spark, f"{scratch}/status").collect()}
    assert got == {"A": (2, "UP", 1.0), "B": (1, None, 2.0)}
