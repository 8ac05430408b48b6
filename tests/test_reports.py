import datetime as dt
import json

import pytest

from rigwatch.operators import reports
from rigwatch.schemas import GOLD_COLUMNS, GOLD_SCHEMA

D = dt.date


def gold(spark, rows):
    """Gold rows from (asset, day, downtime, availability, loss) with fixed other columns."""
    full = [(a, d, 0.0, 0.0, dn, av, loss, 1, 0, 3) for (a, d, dn, av, loss) in rows]
    return spark.createDataFrame(full, GOLD_SCHEMA)


ROWS = [
    ("B", D(2026, 1, 2), 10.0, 99.31, 5.0),
    ("A", D(2026, 1, 2), 0.0, 100.0, 5.0),
    ("a", D(2026, 1, 1), 20.0, 98.61, 7.25),
    (" A", D(2026, 1, 3), 0.0, 100.0, 0.0),
]


def test_view_orders_newest_day_first_then_binary_asset_order(spark):
    got = [(r["asset_id"], r["event_date"]) for r in reports.kpi_view(gold(spark, ROWS)).collect()]
    assert got == [(" A", D(2026, 1, 3)), ("A", D(2026, 1, 2)), ("B", D(2026, 1, 2)), ("a", D(2026, 1, 1))]


def test_page_filters_exactly_and_rejects_bad_limits(spark):
    g = gold(spark, ROWS)
    assert [r["asset_id"] for r in reports.kpi_page(g, 1).collect()] == [" A"]
    assert [r["asset_id"] for r in reports.kpi_page(g, 10, asset_id="A").collect()] == ["A"]
    assert reports.kpi_page(g, 10, asset_id="").count() == 4
    assert reports.kpi_page(g, 10, start_date="2026-01-02", end_date="2026-01-02").count() == 2
    assert reports.kpi_page(g, 10, start_date="2026-01-03", end_date="2026-01-01").count() == 0
    for bad in (0, 5001, -1, 2.5, True):
        with pytest.raises(reports.InvalidPageLimit):
            reports.kpi_page(g, bad)


def test_json_items_keep_every_member_and_the_page_order(spark):
    g = gold(spark, ROWS + [("Ünïcode", D(2026, 1, 1), None, None, None)])
    row = reports.kpi_page_json(g, 3).first()
    items = json.loads(row["items"])
    assert row["count"] == 3
    assert [(i["asset_id"], i["event_date"]) for i in items] == [
        (" A", "2026-01-03"),
        ("A", "2026-01-02"),
        ("B", "2026-01-02"),
    ]
    assert all(list(i) == GOLD_COLUMNS for i in items)
    records = {r["asset_id"]: json.loads(r["record"]) for r in reports.kpi_json_records(g).collect()}
    assert records["Ünïcode"]["downtime_minutes"] is None and records["Ünïcode"]["repair_count"] == 1
    assert records["a"]["production_loss_bbl"] == 7.25
    empty = reports.kpi_page_json(g, 5, asset_id="nobody").first()
    assert (empty["count"], empty["items"]) == (0, "[]")


def test_summaries_round_once_and_are_zero_when_empty(spark):
    g = gold(spark, ROWS)
    s = reports.kpi_summary(g).first()
    assert (s["total_production_loss_bbl"], s["avg_availability_pct"], s["total_downtime_minutes"]) == (17.25, 99.48, 30.0)
    e = reports.kpi_summary_filtered(g, asset_id="nobody").first()
    assert tuple(e) == (0.0, 0.0, 0.0)
    h = reports.kpi_headline_metrics(g, 2).first()
    assert tuple(h) == (5.0, 100.0)
    assert tuple(reports.kpi_headline_metrics(g.limit(0)).first()) == (0.0, 0.0)


def test_top_loss_breaks_ties_by_lower_asset_id(spark):
    got = [(r["asset_id"], r["total_loss_bbl"]) for r in reports.top_loss_assets(gold(spark, ROWS), 3).collect()]
    assert got == [("a", 7.25), ("A", 5.0), ("B", 5.0)]
    in_range = reports.top_loss_assets_in_range(gold(spark, ROWS), "2026-01-02", None)
    assert [r["asset_id"] for r in in_range.collect()] == ["A", "B", " A"]


def test_fleet_daily_summary(spark):
    got = {r["event_date"]: tuple(r)[1:] for r in reports.fleet_daily_summary(gold(spark, ROWS)).collect()}
    assert got[D(2026, 1, 2)] == (2, 10.0, 99.66, 10.0)
