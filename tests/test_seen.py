import datetime as dt
import json
import time

import pyarrow as pa

from rigwatch.schemas import TOPIC_RECORD_SCHEMA
from rigwatch.streaming.ingest import IngestPaths, record_file_stream, run_ingest, stream_silver_rows
from rigwatch.streaming.seen import first_of_each


def reading(asset, at, rate=1.0):
    return json.dumps({"asset_id": asset, "event_ts": at, "production_rate_bbl_hr": rate}).encode()


def land(spark, folder, values):
    rows = [(0, i, dt.datetime(2026, 1, 10), "telemetry", value) for i, value in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).repartition(4).write.mode("append").parquet(f"{folder}/topic")


def ingest(spark, root, lifetime):
    paths = IngestPaths(f"{root}/bronze", f"{root}/silver", f"{root}/1", f"{root}/2")
    run_ingest(record_file_stream(spark, f"{root}/topic"), paths, state_partitions=3, key_lifetime=lifetime)
    return keys(spark.read.parquet(f"{root}/silver"))


def keys(silver):
    # As text, since Python has no times in some of these years.
    return sorted(map(tuple, silver.selectExpr("asset_id", "string(event_ts)").collect()), key=str)


def test_a_lifetime_keeps_every_key_once(spark, scratch):
    # Records made up for the test; most are deliberately damaged.
    portions = [
        [b"{bad"] * 400 + [reading("A", "2026-01-01T10:00:00Z"), reading("A", "2026-01-01T12:00:00+02:00"), reading("A", "soon"), reading(None, "2026-01-01T10:00:00Z")],
        [None, b"", reading("A", "2026-01-01T10:00:00Z", 9.0), reading("A", "2026-01-01T10:00:00.000001Z"), reading("B", "0001-01-01T00:00:00Z"), reading("A", "9999-01-01T00:00:00Z")],
    ]
    for portion in portions:
        land(spark, scratch, portion)
        found = ingest(spark, scratch, dt.timedelta(days=1))
    records = spark.read.parquet(f"{scratch}/topic")
    assert len(found) == 7 and found == keys(stream_silver_rows(records))


def test_an_expired_key_is_kept_again(spark, scratch):
    for count in (1, 2):
        land(spark, scratch, [reading("A", "2026-01-01T10:00:00Z")] * 3)
        assert len(ingest(spark, scratch, dt.timedelta(milliseconds=200))) == count
        time.sleep(1)


def test_copies_in_a_batch_are_not_shuffled():
    batch = pa.RecordBatch.from_pydict({"asset_id": [None, "A", None, "A", "A"], "at": [None, 1, None, 2, 1], "n": [0, 1, 2, 3, 4]})
    (found,) = first_of_each([batch])
    assert sorted(found["n"].to_pylist()) == [0, 1, 3]
