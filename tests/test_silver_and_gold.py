import datetime as dt

from pyspark.sql import functions as F

from rigwatch.operators.cleaning import build_batch_silver, build_stream_silver, clean_readings
from rigwatch.operators.daily import activity_without_telemetry, failures_daily, telemetry_daily, work_orders_daily
from rigwatch.operators.kpis import compute_gold
from rigwatch.schemas import GOLD_COLUMNS, TELEMETRY_LINE_SCHEMA
from rigwatch.sources.maintenance import parse_failures, parse_work_orders

NAN = float("nan")


def lines(spark, rows):
    """Telemetry lines from (line_no, asset, ts, temperature, pressure, rate, status) tuples."""
    full = [(n, a, ts, t, 1.0, p, r, s, "C", "kPa") for (n, a, ts, t, p, r, s) in rows]
    return spark.createDataFrame(full, TELEMETRY_LINE_SCHEMA)


def work_orders(spark, rows):
    df = spark.createDataFrame(
        rows, "work_order_id string, asset_id string, start_ts string, end_ts string, issue_code string, downtime_minutes double"
    )
    return parse_work_orders(df)


def failures(spark, rows):
    return parse_failures(spark.createDataFrame(rows, "asset_id string, failure_ts string, failure_type string"))


def gold_rows(spark, tele, wo, fail):
    gold = compute_gold(build_batch_silver(lines(spark, tele)), work_orders(spark, wo), failures(spark, fail))
    assert gold.columns == GOLD_COLUMNS
    return {(r["asset_id"], r["event_date"]): r.asDict() for r in gold.collect()}


def test_dedup_keeps_the_first_line_even_when_a_later_one_is_cleaner(spark):
    df = lines(
        spark,
        [
            (7, "K9", "2025-12-31T23:59:59Z", 21.5, 640.0, 3.0, "DOWN"),
            (9, "K9", "2025-12-31T23:59:59Z", 22.5, 650.0, 4.0, "RUNNING"),
            (4, "K9", "2025-12-31T23:59:59Z", float("nan"), -0.5, None, None),
        ],
    )
    kept = build_batch_silver(df).select("line_no", "temperature_c", "pressure_kpa", "status").collect()
    assert [tuple(row) for row in kept] == [(4, 0.0, None, None)]


def test_two_spellings_of_one_instant_collide_and_null_keys_collapse(spark):
    df = lines(
        spark,
        [
            (1, "A1", "2026-02-15T00:00:00Z", 1.0, 1.0, 1.0, "RUNNING"),
            (2, "A1", "2026-02-15T01:00:00+01:00", 2.0, 1.0, 1.0, "RUNNING"),
            (3, "A1", "junk", 3.0, 1.0, 1.0, "RUNNING"),
            (4, "A1", "12:30:00", 4.0, 1.0, 1.0, "RUNNING"),
            (5, "a1", "2026-02-15T00:00:00Z", 5.0, 1.0, 1.0, "RUNNING"),
            (6, None, "junk", 6.0, 1.0, 1.0, "RUNNING"),
            (7, None, None, 7.0, 1.0, 1.0, "RUNNING"),
        ],
    )
    kept = sorted(r["line_no"] for r in build_batch_silver(df).collect())
    assert kept == [1, 3, 5, 6]


def test_cleaning_keeps_every_row_and_is_idempotent(spark):
    df = lines(
        spark,
        [
            (1, " A1", "2026-02-15T00:00:00Z", NAN, NAN, NAN, "down"),
            (2, "A1", "bad", None, 0.0, 5.0, "DOWN "),
            (2, "A1", "bad", None, 0.0, 5.0, "DOWN "),
        ],
    )
    once = clean_readings(df)
    twice = clean_readings(once)
    assert once.count() == 3
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    first = once.where("line_no = 1").first()
    assert (first["asset_id"], first["temperature_c"], first["pressure_kpa"], first["production_rate_bbl_hr"]) == (
        " A1",
        0.0,
        None,
        None,
    )
    assert once.where("line_no = 2").first()["pressure_kpa"] == 0.0


def test_stream_silver_keeps_one_row_per_key(spark):
    df = lines(
        spark,
        [
            (1, "A1", "2026-02-15T00:00:00Z", 1.0, 1.0, 1.0, "RUNNING"),
            (2, "A1", "2026-02-15T00:00:00+00:00", 1.0, 1.0, 1.0, "RUNNING"),
            (3, None, None, None, None, None, None),
            (4, None, "x", None, None, None, None),
        ],
    ).drop("line_no")
    assert build_stream_silver(df).count() == 2


def test_daily_kpis_of_one_asset(spark):
    day = "2025-12-30T"
    got = gold_rows(
        spark,
        [
            (1, "K9", day + "04:00:00Z", 1.0, 1.0, 30.0, "DOWN"),
            (2, "K9", day + "05:00:00Z", 1.0, 1.0, 60.0, "DOWN"),
            (3, "K9", day + "06:00:00Z", 1.0, 1.0, None, "RUNNING"),
        ],
        [("W1", "K9", day + "04:10:00Z", None, "VALVE", 200.0), ("W2", "K9", day + "09:00:00Z", None, "POWER", 160.0)],
        [("K9", day + f"0{hour}:00:00Z", "HYD") for hour in (4, 7, 9, 9)],
    )
    assert got == {
        ("K9", dt.date(2025, 12, 30)): {
            "asset_id": "K9",
            "event_date": dt.date(2025, 12, 30),
            "mtbf_minutes": 270.0,
            "mttr_minutes": 180.0,
            "downtime_minutes": 360.0,
            "availability_pct": 75.0,
            "production_loss_bbl": 270.0,
            "repair_count": 2,
            "failure_count": 4,
            "total_events": 3,
        }
    }


def _kpis(spark, downtimes, repairs_with_id, failures_n, rates):
    """One asset-day with the given orders, failures and rates; returns its gold row."""
    day = "2026-03-01T"
    tele = [(i + 1, "A", f"{day}{i:02d}:00:00Z", 1.0, 1.0, r, "RUNNING") for i, r in enumerate(rates)]
    wo = [
        (f"WO-{i}" if has_id else None, "A", day + "05:00:00Z", None, "VALVE", d)
        for i, (d, has_id) in enumerate(zip(downtimes, repairs_with_id))
    ]
    fail = [("A", day + "06:00:00Z", "ELEC")] * failures_n
    row = gold_rows(spark, tele, wo, fail)[("A", dt.date(2026, 3, 1))]
    return (row["mtbf_minutes"], row["mttr_minutes"], row["availability_pct"], row["production_loss_bbl"])


def test_kpi_formula_edge_cases(spark):
    assert _kpis(spark, [], [], 0, [50.0]) == (0.0, 0.0, 100.0, 0.0)
    assert _kpis(spark, [1000.0, 500.0], [True, True], 1, [10.0]) == (-60.0, 750.0, 0.0, 250.0)
    assert _kpis(spark, [30.0], [True], 0, [0.25]) == (0.0, 30.0, 97.92, 0.12)
    assert _kpis(spark, [60.0], [True], 2, [None, NAN]) == (690.0, 60.0, 95.83, 0.0)
    assert _kpis(spark, [-60.0], [True], 0, [10.0]) == (0.0, -60.0, 100.0, -10.0)
    assert _kpis(spark, [90.0], [False], 0, [20.0]) == (0.0, 0.0, 93.75, 30.0)


def test_orders_book_on_their_start_day_and_days_without_readings_vanish(spark):
    tele = [(1, "A", "2026-03-01T10:00:00Z", 1.0, 1.0, 60.0, "RUNNING")]
    wo = [
        ("WO-1", "A", "2026-03-01T23:30:00Z", "2026-03-02T01:30:00Z", "POWER", 120.0),
        ("WO-2", "A", "2026-03-05T10:00:00Z", None, "POWER", 30.0),
        ("WO-3", "A", "junk", None, "POWER", 30.0),
        ("WO-4", None, "2026-03-01T10:00:00Z", None, "POWER", 30.0),
    ]
    got = gold_rows(spark, tele, wo, [("A", "2026-03-07T00:00:00Z", "HYD")])
    assert list(got) == [("A", dt.date(2026, 3, 1))]
    assert got[("A", dt.date(2026, 3, 1))]["downtime_minutes"] == 120.0
    missing = activity_without_telemetry(
        telemetry_daily(build_batch_silver(lines(spark, tele))),
        work_orders_daily(work_orders(spark, wo)),
        failures_daily(failures(spark, [("A", "2026-03-07T00:00:00Z", "HYD"), ("A", "2026-03-05T00:00:00Z", None)])),
    )
    assert {(r["event_date"], r["downtime_minutes"], r["repair_count"], r["failure_count"]) for r in missing.collect()} == {
        (dt.date(2026, 3, 5), 30.0, 1, 1),
        (dt.date(2026, 3, 7), 0.0, 0, 1),
    }


def test_telemetry_daily_counts_only_exact_down_and_keeps_down_rates(spark):
    tele = [
        (1, "A", "2026-03-01T01:00:00Z", 1.0, 1.0, 10.0, "DOWN"),
        (2, "A", "2026-03-01T02:00:00Z", 1.0, 1.0, 20.0, "down"),
        (3, "A", "2026-03-01T03:00:00Z", 1.0, 1.0, None, "DOWN "),
        (4, "A", "2026-03-01T04:00:00Z", 1.0, 1.0, 30.0, None),
        (5, None, "2026-03-01T04:00:00Z", 1.0, 1.0, 30.0, "DOWN"),
    ]
    row = telemetry_daily(build_batch_silver(lines(spark, tele))).first()
    assert (row["total_events"], row["down_events"], row["avg_prod_rate"]) == (4, 1, 20.0)


def test_gold_does_not_depend_on_partitioning(spark):
    tele = [(i, f"A{i % 3}", f"2026-03-0{1 + i % 4}T{i % 24:02d}:00:00Z", 1.0, 1.0, i * 1.125, "RUNNING") for i in range(200)]
    wo = [(f"WO-{i}", f"A{i % 3}", f"2026-03-0{1 + i % 4}T05:00:00Z", None, "VALVE", 10.5 * i) for i in range(20)]
    base = lines(spark, tele)
    one = compute_gold(build_batch_silver(base.repartition(1)), work_orders(spark, wo), failures(spark, []))
    many = compute_gold(build_batch_silver(base.repartition(7, F.rand())), work_orders(spark, wo), failures(spark, []))
    assert sorted(one.collect()) == sorted(many.collect())
    assert one.agg(F.sum("total_events")).first()[0] == build_batch_silver(base).count()


def test_downtime_by_issue_keeps_codes_as_stored_and_honours_bounds(spark):
    from rigwatch.operators.daily import downtime_by_issue

    wo = work_orders(
        spark,
        [
            ("WO-1", "A", "2026-03-01T05:00:00Z", None, "PUMP_FAIL", 30.0),
            ("WO-1", "A", "2026-03-01T05:00:00Z", None, "PUMP_FAIL", 30.0),
            ("WO-2", "A", "2026-03-02T05:00:00Z", None, "pump_fail", 10.5),
            (None, "A", "2026-03-03T05:00:00Z", None, None, float("nan")),
            ("WO-3", "A", "junk", None, "VALVE", 99.0),
        ],
    )
    got = {(r["issue_code"]): (r["days"], r["orders"], r["repair_count"], r["downtime_minutes"]) for r in downtime_by_issue(wo).collect()}
    assert got == {"PUMP_FAIL": (1, 2, 2, 60.0), "pump_fail": (1, 1, 1, 10.5), None: (1, 1, 0, 0.0)}
    bounded = downtime_by_issue(wo, "2026-03-02", "2026-03-02").collect()
    assert [(r["issue_code"], r["downtime_minutes"]) for r in bounded] == [("pump_fail", 10.5)]
