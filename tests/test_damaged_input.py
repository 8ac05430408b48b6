"""Extreme, broken and mistyped input never goes unnoticed and never spoils other rows."""

import json
import os
import subprocess
import sys

import pytest

from rigwatch.functions import exact_mean_double, exact_sum_double, rounded_mean_double, rounded_sum_double
from rigwatch.sources.maintenance import read_failures_json, read_work_orders_csv
from rigwatch.sources.telemetry import decode_telemetry, read_telemetry_jsonl

INF = float("inf")


def test_sums_and_means_count_every_value(spark):
    rows = {"a": [0.1, 0.2, 0.3], "b": [INF, 10.0], "c": [1e300, 1.0], "d": [None, float("nan")], "e": [2.5, None], "f": [-INF, 1.0]}
    df = spark.createDataFrame([(k, v) for k, values in rows.items() for v in values], "k string, v double")
    got = df.groupBy("k").agg(exact_sum_double("v"), exact_mean_double("v"), rounded_sum_double("v"), rounded_mean_double("v"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "a": (0.6, 0.6 / 3, 0.6, 0.2),
        "b": (INF, INF, INF, INF),
        "c": (1e300, 5e299, 1e300, pytest.approx(5e299)),
        "d": (0.0, None, 0.0, 0.0),
        "e": (2.5, 2.5, 2.5, 2.5),
        "f": (-INF, -INF, -INF, -INF),
    }


def test_payloads_that_are_not_one_object_decode_to_nulls(spark):
    # Payloads made up for this test.
    whole = '{"asset_id":"A","temperature_c":1.5,"status":"UP","vibration_mm_s":NaN,"other":{"x":[1]}}'
    more = [whole + ',"x":1', f'{whole},"reading":{whole}', f'{whole}],"list":[{whole}']
    broken = [*more, whole + " x", whole + whole, f"{whole},{whole}", whole.replace('"', "'"), "17", "[1]", "", "null", whole[:-1], f"[{whole}]"]
    mistyped = ['{"asset_id":%s,"status":"UP","temperature_c":2}' % value for value in ("17", "true", "{}", "[]", "null")]
    numbers = ['{"status":"UP","temperature_c":%s}' % value for value in ('"NaN"', '"1"', "Infinity", "-Infinity", "1e999", '"Infinity"')]
    payloads = [whole, f" {whole}\n", *broken, None, *mistyped, *numbers]
    records = spark.createDataFrame([(i, None if p is None else p.encode()) for i, p in enumerate(payloads)], "n int, value binary")
    found = [tuple(r) for r in decode_telemetry(records, keep=("n",)).select("asset_id", "status", "temperature_c").collect()]
    assert found[:2] == [("A", "UP", 1.5)] * 2
    assert found[2:16] == [(None, None, None)] * 14
    assert found[16:21] == [(None, "UP", 2.0)] * 5
    assert found[21:] == [(None, "UP", None)] * 6


@pytest.mark.parametrize("line", ['{"line_no":2,"asset_id":"B"', '{"line_no":2,"asset_id":"B","temperature_c":"hot"}'])
def test_a_damaged_line_fails_the_read(spark, scratch, line):
    path = os.path.join(scratch, "lines.json")
    with open(path, "w") as file:
        file.write(json.dumps({"line_no": 1, "asset_id": "A", "temperature_c": float("nan")}) + "\n")
    assert read_telemetry_jsonl(spark, path).count() == 1
    with open(path, "a") as file:
        file.write(line + "\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_telemetry_jsonl(spark, path).collect()


FAILURES = '[\n  {"asset_id": "A", "failure_ts": "2026-01-01T00:00:00Z", "failure_type": "MECH"},\n  {"asset_id": "B"}\n]'
ORDERS = "asset_id,work_order_id,start_ts,end_ts,issue_code,downtime_minutes\nA,1,2026-01-01T00:00:00Z,,VALVE,5\nB,2,,,VALVE,5"


@pytest.mark.parametrize("read, text, cut", [(read_failures_json, FAILURES, -4), (read_work_orders_csv, ORDERS, -9)])
def test_a_maintenance_file_that_was_cut_off_fails_the_read(spark, scratch, read, text, cut):
    for name, content in (("whole", text), ("cut", text[:cut])):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(content)
    assert read(spark, os.path.join(scratch, "whole")).count() == 2
    with pytest.raises(Exception, match="MALFORMED"):
        read(spark, os.path.join(scratch, "cut")).collect()


LOAD = """
import sys
from rigwatch.__main__ import main
sys.exit(main(["load", "--landing", sys.argv[1], "--table", "kpis", "--table-location", sys.argv[2]]))
"""
