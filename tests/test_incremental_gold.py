import datetime as dt
import json
import random

import pytest

from rigwatch.operators.daily import telemetry_sums
from rigwatch.plans import batch, incremental
from rigwatch.schemas import GOLD_COLUMNS, SILVER_SCHEMA, TELEMETRY_LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from rigwatch.sources.maintenance import parse_failures, parse_work_orders
from rigwatch.streaming.ingest import IngestPaths, record_file_stream, run_ingest

START = dt.datetime(2026, 1, 1)


def silver(spark, seed, count, days=range(4)):
    random.seed(seed)
    rows = []
    for _ in range(count):
        at = START + dt.timedelta(days=random.choice(days), seconds=random.randrange(86400))
        rate = random.choice([None, 0.1, 7.35, 1e300, float("inf"), float("nan")] if seed == 3 else [None, 0.1, 7.35])
        asset, status = random.choice(["A", "B", "b", None]), random.choice(["DOWN", "RUNNING", None])
        rows.append((asset, random.choice([at, at, at, None]), 1.0, 1.0, 1.0, rate, status, "C", "kPa"))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


@pytest.fixture()
def maintenance(spark):
    orders = [(str(i), "AB"[i % 2], f"2026-01-0{1 + i % 5}T01:00:00Z", None, "VALVE", 10.0 * i) for i in range(12)]
    columns = "work_order_id string, asset_id string, start_ts string, end_ts string, issue_code string, downtime_minutes double"
    failures = [("A", "2026-01-02T00:00:00Z", "MECH"), ("B", "2026-01-05T00:00:00Z", "ELEC")]
    failures = spark.createDataFrame(failures, "asset_id string, failure_ts string, failure_type string")
    return parse_work_orders(spark.createDataFrame(orders, columns)), parse_failures(failures)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("fold_every", [2, 20])
def test_added_silver_gives_the_gold_of_a_full_rebuild(spark, scratch, maintenance, monkeypatch, fold_every):
    read = []
    monkeypatch.setattr(incremental, "FOLD_EVERY", fold_every)
    monkeypatch.setattr(incremental, "telemetry_sums", lambda rows: read.append(rows.count()) or telemetry_sums(rows))
    layers = batch.Layers(scratch)
    silver(spark, 1, 200).write.parquet(layers.batch_silver)
    incremental.store_batch_sums(spark, layers)
    before = {row[:2] for row in rows(incremental.write_gold_from_sums(spark, *maintenance, layers))}
    portions = [silver(spark, 2, 50, days=[1, 4]), silver(spark, 3, 40), silver(spark, 4, 9).where("asset_id IS NULL"), silver(spark, 5, 30, days=[2, 6])]
    for portion in portions:
        portion.write.mode("append").parquet(layers.stream_silver)
        changed = rows(incremental.refresh_gold(spark, *maintenance, layers))
        added = portion.where("asset_id IS NOT NULL AND event_ts IS NOT NULL").selectExpr("asset_id", "to_date(event_ts)").distinct()
        assert [row[:2] for row in changed] == rows(added)
        stored = rows(spark.read.parquet(layers.gold).select(*GOLD_COLUMNS))
        assert {row[:-1] for row in changed} <= set(stored)
        assert {row[:2] for row in changed if row[-1]} == {row[:2] for row in changed} - before
        before |= {row[:2] for row in changed}
    assert read == [200, *(portion.count() for portion in portions)]
    again = batch.Layers(f"{scratch}/full")
    everything = batch.read_silver(spark, layers.batch_silver, layers.stream_silver)
    assert stored == rows(batch.write_gold(spark, everything, *maintenance, again))
    assert incremental.refresh_gold(spark, *maintenance, layers).count() == 0


def test_a_repeated_micro_batch_replaces_its_own_output(spark, scratch, maintenance, monkeypatch):
    layers = batch.Layers(scratch)
    silver(spark, 1, 60).write.parquet(layers.stream_silver)
    incremental.add_stream_silver(spark, layers)
    incremental.write_gold_from_sums(spark, *maintenance, layers)
    silver(spark, 2, 60, days=[3, 5]).write.mode("append").parquet(layers.stream_silver)
    refresh = incremental._refresh_days

    def interrupted(*args):
        refresh(*args)
        raise RuntimeError("the test stops the job here")

    monkeypatch.setattr(incremental, "_refresh_days", interrupted)
    with pytest.raises(Exception, match="stops the job here"):
        incremental.refresh_gold(spark, *maintenance, layers)
    monkeypatch.setattr(incremental, "_refresh_days", refresh)
    changed = incremental.refresh_gold(spark, *maintenance, layers)
    assert {row.event_date.day for row in changed.where("is_new").collect()} == {6}
    again = batch.Layers(f"{scratch}/full")
    assert rows(spark.read.parquet(layers.gold).select(*GOLD_COLUMNS)) == rows(batch.write_gold(spark, spark.read.parquet(layers.stream_silver), *maintenance, again))


def test_a_day_of_gold_reads_one_day_of_sums(spark, scratch, maintenance):
    layers, (orders, failures), day = batch.Layers(scratch), maintenance, dt.date(2026, 1, 2)
    silver(spark, 1, 80).write.parquet(layers.batch_silver)
    incremental.store_batch_sums(spark, layers)
    before = rows(incremental.write_gold_from_sums(spark, orders.limit(0), failures, layers))
    changed = rows(incremental.rebuild_gold_days(spark, orders, failures, layers, [day]))
    full = rows(batch.write_gold(spark, spark.read.parquet(layers.batch_silver), orders, failures, batch.Layers(f"{scratch}/full")))
    assert changed == [row for row in full if row[1] == day] != [row for row in before if row[1] == day]
    assert [row for row in rows(spark.read.parquet(layers.gold).select(*GOLD_COLUMNS)) if row[1] != day] == [row for row in before if row[1] != day]
    assert "PartitionFilters: [isnotnull(event_date" in plan(incremental.read_sums(spark, layers, days=[day]))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_day_of_silver_reads_its_own_partition(spark, scratch):
    layers, day = batch.Layers(scratch), "2026-01-02"
    times = ["2026-01-01T23:59:59Z", "2026-01-02T00:00:00Z", "2026-01-03T01:00:00+02:00", "2026-01-03T00:00:00Z", "later"]
    readings = [("A", time, 1.0, 1.0, 1.0, 1.0, "DOWN", "C", "kPa") for time in times]
    lines = spark.createDataFrame([(i, *reading) for i, reading in enumerate(readings)], TELEMETRY_LINE_SCHEMA)
    assert batch.write_batch_silver(spark, lines, layers, partition_by_date=True).count() == len(times)
    messages = [(0, i, START, "telemetry", json.dumps({"asset_id": "B", "event_ts": time}).encode()) for i, time in enumerate(times)]
    spark.createDataFrame(messages, TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic")
    paths = IngestPaths(layers.bronze, layers.stream_silver, f"{scratch}/1", f"{scratch}/2")
    run_ingest(record_file_stream(spark, f"{scratch}/topic"), paths, partition_by_date=True)
    silver = batch.read_silver(spark, layers.batch_silver, layers.stream_silver, day, day)
    assert sorted((row.asset_id, row.event_ts.hour) for row in silver.collect()) == [("A", 0), ("A", 23), ("B", 0), ("B", 23)]
    assert plan(silver).count("PartitionFilters: [isnotnull(event_date") == 2
    assert batch.read_silver(spark, layers.batch_silver, layers.stream_silver).count() == 2 * len(times)
