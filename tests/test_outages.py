"""Outages, work-order checks and failure precursors against plain loops over the same rows."""

import datetime as dt
import os

import pytest

from rigwatch.operators.outages import observed_outages, work_order_outage_minutes
from rigwatch.plans import jobs
from rigwatch.plans.landing import Landing

DAY = dt.timedelta(hours=24)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return os.path.join(data_dir, request.param)


def _readings(spark, folder):
    found = {}
    for row in jobs.silver_batch(spark, folder).collect():
        if row.asset_id is not None and row.event_ts is not None:
            found.setdefault(row.asset_id, []).append(row)
    return {asset: sorted(rows, key=lambda r: r.event_ts) for asset, rows in found.items()}


def _outages(readings, max_gap):
    found = []
    for asset, rows in readings.items():
        run = []
        for row, after in zip(rows, [*rows[1:], None]):
            if row.status != "DOWN":
                continue
            run.append(row.event_ts)
            near = after is not None and after.event_ts - row.event_ts <= max_gap
            if near and after.status == "DOWN":
                continue
            end = after.event_ts if near else row.event_ts
            found.append((asset, run[0], end, len(run), pytest.approx((end - run[0]) / dt.timedelta(minutes=1))))
            run = []
    return sorted(found, key=lambda x: x[:2])


@pytest.mark.parametrize("max_gap", [DAY, dt.timedelta(hours=2)])
def test_outages_are_the_runs_of_down_readings(spark, folder, max_gap):
    got = sorted(map(tuple, jobs.observed_outages(spark, folder, max_gap).collect()), key=lambda x: x[:2])
    assert got == _outages(_readings(spark, folder), max_gap)


def test_work_orders_get_the_outage_time_within_them(spark, folder):
    outages = jobs.observed_outages(spark, folder).collect()
    got = jobs.verify_work_order_downtime(spark, folder).collect()
    assert len(got) == Landing(spark, folder).work_orders().count()
    for row in got:
        if row.asset_id is None or row.start_ts is None or row.end_ts is None or row.end_ts < row.start_ts:
            assert row.observed_minutes is None
            continue
        shared = [min(row.end_ts, o.ended_at) - max(row.start_ts, o.started_at) for o in outages if o.asset_id == row.asset_id]
        assert row.observed_minutes == pytest.approx(sum(max(s / dt.timedelta(minutes=1), 0) for s in shared))


def test_orders_within_across_and_between_outages(spark):
    at = lambda day, hour: dt.datetime(2026, 5, day, hour)
    readings = [("A", at(1, 6), "DOWN"), ("A", at(2, 5), "DOWN"), ("A", at(3, 4), "UP"), ("A", at(3, 10), "DOWN"), ("A", at(3, 12), "UP")]
    outages = observed_outages(spark.createDataFrame(readings, "asset_id string, event_ts timestamp, status string"))
    orders = [
        ("within", "A", at(2, 1), at(2, 3)),
        ("all", "A", at(1, 0), at(9, 0)),
        ("between", "A", at(3, 5), at(3, 9)),
        ("other", "B", at(1, 0), at(9, 0)),
        ("same", "A", at(3, 11), at(3, 13)),
        ("same", "A", at(3, 11), at(3, 13)),
        ("backward", "A", at(3, 11), at(3, 10)),
    ]
    found = work_order_outage_minutes(spark.createDataFrame(orders, "id string, asset_id string, start_ts timestamp, end_ts timestamp"), outages)
    minutes = sorted(((r.id, r.observed_minutes) for r in found.collect()), key=str)
    assert minutes == [("all", 2880.0), ("backward", None), ("between", 0.0), ("other", 0.0), ("same", 60.0), ("same", 60.0), ("within", 120.0)]


def test_precursors_summarise_the_window_before_each_failure(spark, folder):
    readings = _readings(spark, folder)
    values = lambda rows, name: [r[name] for r in rows if r[name] is not None]
    expected = []
    for failure in Landing(spark, folder).failures().collect():
        if failure.asset_id is None or failure.failure_ts is None:
            continue
        rows = [r for r in readings.get(failure.asset_id, []) if failure.failure_ts - DAY <= r.event_ts < failure.failure_ts]
        vibration = values(rows, "vibration_mm_s")
        mean = round(sum(vibration) / len(vibration), 6) if vibration else None
        down = sum(r.status == "DOWN" for r in rows)
        hottest, lowest = max(values(rows, "temperature_c"), default=None), min(values(rows, "pressure_kpa"), default=None)
        expected.append((*failure, len(rows), down, mean, max(vibration, default=None), hottest, lowest))
    got = [(*r[:5], None if r[5] is None else round(r[5], 6), *r[6:]) for r in jobs.failure_precursors(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
