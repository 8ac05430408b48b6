"""Each batch job against its DuckDB reference statement, on whole landing tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from rigwatch.plans import jobs
from rigwatch.plans.reference_sql import REFERENCE_SQL

TABLES = ["telemetry_readings", "telemetry_messages", "work_orders", "failure_events", "kpi_upload", "dq_expectations"]
ORDERED = {"kpi_view", "kpi_page", "top_loss_assets", "top_loss_assets_in_range", "gold_sample_csv"}
# Jobs whose input is a landed file format; the SQL states the rows the reader must return.
READERS = {"scan_telemetry_jsonl", "scan_work_orders_csv", "scan_failures_json"}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - READERS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = os.path.join(data_dir, scale)
    expected = [tuple(map(_norm, r)) for r in _duck(folder).execute(REFERENCE_SQL[name]).fetchall()]
    got = [tuple(map(_norm, r)) for r in getattr(jobs, name)(spark, folder).collect()]
    if name not in ORDERED:
        expected.sort(key=_key)
        got.sort(key=_key)
    assert len(got) == len(expected)
    for e, g in zip(expected, got):
        assert len(e) == len(g) and all(_same(x, y) for x, y in zip(e, g)), (e, g)


PARAMETERISED = {
    "kpi_page": (
        dict(limit=37, asset_id="ASSET_003", start_date="2026-01-10", end_date="2026-02-10"),
        "SELECT * FROM gold WHERE asset_id = 'ASSET_003' AND event_date BETWEEN DATE '2026-01-10' AND DATE '2026-02-10' "
        "ORDER BY event_date DESC, asset_id LIMIT 37",
    ),
    "filter_kpis": (
        dict(asset_id="", start_date="2026-02-01"),
        "SELECT * FROM gold WHERE event_date >= DATE '2026-02-01'",
    ),
    "kpi_summary_filtered": (
        dict(asset_id="ASSET_003", end_date="2026-01-31"),
        None,
    ),
    "top_loss_assets_in_range": (
        dict(start_date="2026-01-15", end_date="2026-01-20"),
        None,
    ),
}


@pytest.mark.parametrize("name", sorted(PARAMETERISED))
def test_parameterised_reports_match_sql(spark, data_dir, name):
    from rigwatch.plans.reference_sql import GOLD_CTES, KPI_SUMMARY, TOP_LOSS_ASSETS

    folder = os.path.join(data_dir, "sf0.01")
    params, body = PARAMETERISED[name]
    if name == "kpi_summary_filtered":
        sql = KPI_SUMMARY.replace(
            "FROM gold", "FROM gold WHERE asset_id = 'ASSET_003' AND event_date <= DATE '2026-01-31'"
        )
    elif name == "top_loss_assets_in_range":
        sql = TOP_LOSS_ASSETS.replace(
            "FROM gold GROUP BY", "FROM gold WHERE event_date BETWEEN DATE '2026-01-15' AND DATE '2026-01-20' GROUP BY"
        )
    else:
        sql = f"WITH {GOLD_CTES} {body}"
    expected = [tuple(map(_norm, r)) for r in _duck(folder).execute(sql).fetchall()]
    got = [tuple(map(_norm, r)) for r in getattr(jobs, name)(spark, folder, **params).collect()]
    if name not in ORDERED:
        expected.sort(key=_key)
        got.sort(key=_key)
    assert len(got) == len(expected) > 0
    for e, g in zip(expected, got):
        assert all(_same(x, y) for x, y in zip(e, g)), (e, g)
