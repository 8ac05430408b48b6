"""Failure response, sensor drift, observed KPIs, served tables and alerts against plain loops over the same rows."""

import datetime as dt
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

from rigwatch.operators import reports
from rigwatch.operators.condition import SENSORS
from rigwatch.plans import jobs
from rigwatch.plans.landing import Landing
from rigwatch.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from rigwatch.streaming.alerts import unplanned_down


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return os.path.join(data_dir, request.param)


def near(a, b):
    return a is b is None or None not in (a, b) and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def minutes(first, last):
    return None if last is None else (last - first) / dt.timedelta(minutes=1)


def test_each_failure_meets_the_next_repair(spark, folder):
    landing, orders, expected = Landing(spark, folder), defaultdict(list), Counter()
    for row in landing.work_orders().collect():
        if row.start_ts is not None:
            end = row.end_ts if row.end_ts is not None and row.end_ts >= row.start_ts else None
            place = (row.start_ts, end is None, end or dt.datetime.max, row.work_order_id is None, (row.work_order_id or "").encode())
            orders[row.asset_id].append((place, row.work_order_id, row.start_ts, end))
    for row in landing.failures().collect():
        if row.asset_id is not None and row.failure_ts is not None:
            following = [order for order in orders[row.asset_id] if order[2] >= row.failure_ts]
            _, name, start, end = min(following, default=(None, None, None, None))
            waits = (None if start is None else minutes(row.failure_ts, start), minutes(row.failure_ts, end))
            expected[(row.asset_id, row.failure_ts, row.failure_type, name, start, end, *waits)] += 1
    assert Counter(map(tuple, jobs.failure_response(spark, folder).collect())) == expected


def test_drift_is_measured_against_the_week_before(spark, folder):
    silver = {row.line_no for row in jobs.silver_batch(spark, folder).select("line_no").collect()}
    times = {row.line_no: row.event_ts for row in jobs.parse_event_time(spark, folder).collect()}
    values = defaultdict(lambda: defaultdict(list))
    for row in Landing(spark, folder).telemetry_lines().collect():
        if row.line_no in silver and row.asset_id is not None and times[row.line_no] is not None:
            for sensor in SENSORS:
                value = row[sensor]
                if value is not None and not math.isnan(value) and not (sensor == "pressure_kpa" and value < 0):
                    values[row.asset_id, sensor][times[row.line_no].date()].append(value)
    found = {(row.asset_id, row.sensor, row.event_date): row for row in jobs.condition_drift(spark, folder).collect()}
    assert len(found) == sum(map(len, values.values()))
    for (asset, sensor), days in values.items():
        for day, own in days.items():
            earlier = [x for back in range(1, 8) for x in days.get(day - dt.timedelta(days=back), [])]
            row, mean = found[asset, sensor, day], statistics.fmean(own)
            assert (row.readings, row.baseline_readings) == (len(own), len(earlier)) and near(row.day_mean, mean)
            assert near(row.baseline_mean, statistics.fmean(earlier) if earlier else None)
            deviation = statistics.stdev(earlier) if len(earlier) > 1 else None
            assert near(row.baseline_stddev, deviation)
            assert not deviation or near(row.drift, (mean - statistics.fmean(earlier)) / deviation)


def test_observed_downtime_adds_up_to_the_outages(spark, folder):
    expected, found = defaultdict(float), {}
    for outage in jobs.observed_outages(spark, folder).collect():
        at = outage.started_at
        while at < outage.ended_at:
            midnight = dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time())
            until = min(midnight, outage.ended_at)
            expected[outage.asset_id, at.date()] += minutes(at, until)
            at = until
    rates = {(row.asset_id, row.event_date): row.avg_prod_rate or 0.0 for row in jobs.agg_telemetry_daily(spark, folder).collect()}
    stated = {(row.asset_id, row.event_date): row.downtime_minutes for row in jobs.agg_work_orders_daily(spark, folder).collect()}
    for row in jobs.observed_daily_kpis(spark, folder).collect():
        day = row.asset_id, row.event_date
        down = found[day] = row.observed_downtime_minutes
        assert near(down, expected[day]) and down <= 1440 and row.stated_downtime_minutes == stated.get(day, 0.0)
        assert near(row.observed_availability_pct, (1 - down / 1440) * 100) and near(row.observed_loss_bbl, down / 60 * rates[day])
    assert found.keys() == rates.keys() and near(sum(found.values()), sum(expected.values()))


def test_alerts_are_down_readings_outside_orders(spark, folder):
    landing, orders = Landing(spark, folder), defaultdict(list)
    for row in landing.work_orders().collect():
        if row.start_ts is not None and (row.end_ts is not None or row.downtime_minutes is not None):
            orders[row.asset_id].append((row.start_ts, row.end_ts or row.start_ts + dt.timedelta(minutes=row.downtime_minutes)))
    down = jobs.decode_telemetry(spark, folder).where("status = 'DOWN' AND asset_id IS NOT NULL").select("asset_id", "event_ts")
    from rigwatch.functions import parse_event_time

    times = {(row.asset_id, row.at) for row in down.select("asset_id", parse_event_time("event_ts").alias("at")).collect() if row.at is not None}
    expected = {(asset, at) for asset, at in times if not any(first <= at < end for first, end in orders[asset])}
    assert sorted(map(tuple, unplanned_down(landing.topic_records(), landing.work_orders()).collect())) == sorted(expected)


def test_audit_names_the_first_finding(spark):
    day = dt.date(2026, 1, 1)
    row = lambda asset, **changes: tuple(({"asset_id": asset, "event_date": day} | dict.fromkeys(GOLD_COLUMNS[2:7], 1.5) | dict.fromkeys(GOLD_COLUMNS[7:], 2) | changes)[c] for c in GOLD_COLUMNS)
    gold = [row(asset) for asset in ("same", "near", "stale", "null", "missing", "twice")]
    served = [row("same"), row("near", mttr_minutes=1.5009), row("stale", total_events=3, mtbf_minutes=1.6), row("null", availability_pct=None)]
    served += [row("twice"), row("twice"), row(None), row(None), row("other", event_date=None)]
    found = reports.audit_served(*(spark.createDataFrame(rows, GOLD_SCHEMA) for rows in (served, gold))).collect()
    assert {row.asset_id: (row.finding, row.served_rows, row.differing) for row in found} == {
        "stale": ("stale", 1, ["mtbf_minutes", "total_events"]),
        "null": ("stale", 1, ["availability_pct"]),
        "missing": ("missing", 0, []),
        "twice": ("repeated", 2, []),
        None: ("unknown", 2, []),
        "other": ("unknown", 1, []),
    }


def test_summary_of_the_served_table(spark, folder):
    rows = jobs.normalize_serving_types(spark, folder).collect()
    column = lambda name: [row[name] for row in rows if row[name] is not None]
    (found,) = jobs.served_kpi_summary(spark, folder).collect()
    expected = math.fsum(column("production_loss_bbl")), statistics.fmean(column("availability_pct")), math.fsum(column("downtime_minutes"))
    assert all(math.isclose(a, b, abs_tol=0.00501) for a, b in zip(found, expected, strict=True))
    empty = reports.served_summary(spark.createDataFrame([], GOLD_SCHEMA)).collect()
    assert [tuple(row) for row in empty] == [(0.0, 0.0, 0.0)]
