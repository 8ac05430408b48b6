import datetime as dt
import json

from rigwatch.operators.arrival import reading_lateness_profile
from rigwatch.schemas import TOPIC_RECORD_SCHEMA

APPEND = dt.datetime(2026, 1, 10, 12, 0)


def record(offset, asset, ts):
    return (0, offset, APPEND, "telemetry", json.dumps({"asset_id": asset, "event_ts": ts}).encode())


def test_lateness_counts_records_beyond_each_delay(spark):
    # Records made up for the test, one with a deliberately broken payload.
    rows = [
        record(0, "A", "2026-01-10T11:30:00Z"),  # 30 minutes
        record(1, "A", "2026-01-10T09:00:00Z"),  # 3 hours
        record(2, "A", "2026-01-09T06:00:00Z"),  # 30 hours
        record(3, "A", "2026-01-07T12:00:00Z"),  # 3 days
        record(4, "A", "2026-01-10T13:00:00+00:00"),  # an hour ahead
        record(5, "A", "junk"),
        record(6, None, "2026-01-01T00:00:00Z"),
        (0, 7, APPEND, "telemetry", b"{bad"),
    ]
    got = reading_lateness_profile(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("A", 5, 3, 2, 1, 3 * 86400.0)]
