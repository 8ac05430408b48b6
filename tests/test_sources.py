import datetime as dt
import json
import os

import pytest
from pyspark.sql.utils import AnalysisException

from rigwatch.operators.serving_types import normalize_serving_types
from rigwatch.plans import batch
from rigwatch.schemas import GOLD_COLUMNS, TELEMETRY_LINE_SCHEMA
from rigwatch.sources.layers import gold_sample, read_gold_sample_csv, read_silver, write_gold_sample_csv
from rigwatch.sources.maintenance import read_failures_json, read_work_orders_csv
from rigwatch.sources.telemetry import decode_telemetry, read_telemetry_jsonl

UPLOAD_COLUMNS = [
    "asset_id", "event_date", "mtbf_minutes", "mttr_minutes", "downtime_minutes",
    "availability_pct", "production_loss_bbl", "repair_count", "failure_count", "total_events",
]


def test_jsonl_reader_binds_by_name_and_keeps_values_as_stored(spark, scratch):
    path = os.path.join(scratch, "t.jsonl")
    with open(path, "w") as f:
        f.write(json.dumps({"status": "DOWN ", "event_ts": "12:30:00", "asset_id": " asset_017", "line_no": 2,
                            "temperature_c": None, "pressure_kpa": -1.5, "extra": "x" * 5000}) + "\n")
        f.write('{"line_no": 3, "asset_id": "A", "production_rate_bbl_hr": NaN}\n')
    rows = {r["line_no"]: r for r in read_telemetry_jsonl(spark, path).collect()}
    assert read_telemetry_jsonl(spark, path).schema == TELEMETRY_LINE_SCHEMA
    assert (rows[2]["asset_id"], rows[2]["event_ts"], rows[2]["status"], rows[2]["pressure_kpa"]) == (
        " asset_017", "12:30:00", "DOWN ", -1.5)
    assert rows[3]["production_rate_bbl_hr"] != rows[3]["production_rate_bbl_hr"]


def test_jsonl_reader_fails_on_a_missing_file(spark, scratch):
    with pytest.raises(AnalysisException):
        read_telemetry_jsonl(spark, os.path.join(scratch, "absent.jsonl")).collect()


def test_work_order_csv_binds_columns_by_header_name(spark, scratch):
    # A made-up export with reordered columns, quoting and junk times.
    path = os.path.join(scratch, "wo.csv")
    with open(path, "w") as f:
        f.write("downtime_minutes,issue_code,end_ts,start_ts,asset_id,work_order_id\n")
        f.write('12.5,"pump, failed ""badly""",,2026-02-15T23:30:00-02:00, ASSET_001 ,WO-1\n')
        f.write("NaN,VALVE,2026-01-01T00:00:00Z,junk,ASSET_002,\n")
    rows = sorted(read_work_orders_csv(spark, path).collect(), key=lambda r: r["asset_id"])
    assert rows[0]["work_order_id"] == "WO-1" and rows[0]["asset_id"] == " ASSET_001 "
    assert rows[0]["issue_code"] == 'pump, failed "badly"'
    assert rows[0]["start_ts"] == dt.datetime(2026, 2, 16, 1, 30) and rows[0]["end_ts"] is None
    assert rows[0]["downtime_minutes"] == 12.5
    assert (rows[1]["work_order_id"], rows[1]["start_ts"], rows[1]["downtime_minutes"]) == (None, None, None)


def test_failure_log_array_gives_one_row_per_element(spark, scratch):
    path = os.path.join(scratch, "failures.json")
    with open(path, "w") as f:
        json.dump([{"asset_id": "A", "failure_ts": "2026-01-01T00:00:00Z", "failure_type": "MECH"}] * 2
                  + [{"asset_id": "B", "failure_ts": "bad", "failure_type": None}], f, indent=2)
    rows = read_failures_json(spark, path).collect()
    assert len(rows) == 3
    assert sorted((r["asset_id"], r["failure_ts"]) for r in rows) == [
        ("A", dt.datetime(2026, 1, 1)), ("A", dt.datetime(2026, 1, 1)), ("B", None)]


def test_decode_keeps_bad_payloads_as_null_rows(spark):
    # Payloads made up for the test; several are deliberately broken.
    payloads = [
        b'{"asset_id": "A", "event_ts": "2026-01-01T00:00:00Z", "temperature_c": "71.5", "pressure_kpa": 3, "vibration_mm_s": NaN, "extra": {"x": 1}}',
        b"{bad",
        b"",
        None,
        b"key=value",
        '{"asset_id": "ＡＳＳＥＴ_０１", "event_ts": "２０２６-01-01T00:00:00Z"}'.encode(),
        b'{"asset_id": "B", "temperature_c": "NaN", "pressure_kpa": NaN, "vibration_mm_s": "Infinity", "production_rate_bbl_hr": 1e2}',
    ]
    records = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "kafka_partition int, msg_offset long, value binary")
    rows = {r["msg_offset"]: r for r in decode_telemetry(records).collect()}
    assert len(rows) == 7
    assert rows[0]["asset_id"] == "A" and rows[0]["temperature_c"] is None and rows[0]["pressure_kpa"] == 3.0
    assert rows[0]["vibration_mm_s"] != rows[0]["vibration_mm_s"]
    for i in (1, 2, 3, 4):
        assert all(rows[i][c] is None for c in ("asset_id", "event_ts", "temperature_c", "status"))
    assert rows[5]["asset_id"] == "ＡＳＳＥＴ_０１"
    assert rows[6]["temperature_c"] is None and rows[6]["vibration_mm_s"] is None
    assert rows[6]["pressure_kpa"] != rows[6]["pressure_kpa"] and rows[6]["production_rate_bbl_hr"] == 100.0


def test_serving_types_of_a_whole_row(spark):
    row = spark.createDataFrame(
        [("P-7", "2025-11-03", " 7.25", "0.5", "x", "1e1", "-3.", "9007199254740993", "", "-4.9")], ",".join(f"{c} string" for c in UPLOAD_COLUMNS)
    )
    got = normalize_serving_types(row).first()
    assert tuple(got) == ("P-7", dt.date(2025, 11, 3), 7.25, 0.5, None, 10.0, -3.0, 9007199254740993, 0, -4)


def test_gold_sample_csv_keeps_white_space_and_key_order(spark, scratch):
    rows = [(f" A{i % 3}" if i % 2 else f"A{i % 3}", dt.date(2026, 1, 1 + i), 0.0, 0.0, 0.0, 100.0, 0.0, 0, 0, 1) for i in range(25)]
    from rigwatch.schemas import GOLD_SCHEMA

    gold = spark.createDataFrame(rows, GOLD_SCHEMA)
    path = os.path.join(scratch, "sample")
    write_gold_sample_csv(gold, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as f:
        assert f.readline().strip() == ",".join(GOLD_COLUMNS)
    assert read_gold_sample_csv(spark, path).collect() == gold_sample(gold).collect()


def test_silver_union_keeps_both_writers_rows_and_fails_without_silver(spark, scratch):
    layers = batch.Layers(scratch)
    df = spark.createDataFrame([(1, "A", "2026-01-01T00:00:00Z", 1.0, 1.0, 1.0, 1.0, "RUNNING", "C", "kPa")], TELEMETRY_LINE_SCHEMA)
    batch.write_batch_silver(spark, df, layers)
    with pytest.raises(FileNotFoundError):
        read_silver(spark, os.path.join(scratch, "none1"), os.path.join(scratch, "none2"))
    assert read_silver(spark, layers.batch_silver, layers.stream_silver).count() == 1


def test_lines_without_positions_are_numbered_in_file_order(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # Two files, each split in several byte ranges by a small maximum split size.
    for name, first in (("part-a.jsonl", 0), ("part-b.jsonl", 5000)):
        with open(os.path.join(folder, name), "w") as f:
            for i in range(first, first + 5000):
                f.write(json.dumps({"asset_id": f"A{i}", "event_ts": "2026-01-01T00:00:00Z", "status": "x" * (i % 50)}) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_telemetry_jsonl(spark, folder, number_lines=True)
        assert df.rdd.getNumPartitions() > 4
        rows = df.select("line_no", "asset_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r["line_no"], r["asset_id"]) for r in rows) == [(i + 1, f"A{i}") for i in range(10000)]


def test_numbered_lines_stay_where_they_are_read(spark, scratch):
    folder = f"{scratch}/lines"
    spark.createDataFrame([("a-1", "2024-01-01T00:00:00Z")], "asset_id string, event_ts string").write.json(folder)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files that are too large to send
    try:
        numbered = read_telemetry_jsonl(spark, folder, number_lines=True)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r.line_no for r in numbered.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
