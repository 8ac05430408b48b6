"""The physical plans have the shape the jobs are designed for."""

import os

from rigwatch.operators import reports
from rigwatch.plans import batch, jobs
from rigwatch.plans.landing import Landing
from rigwatch.sources.layers import read_gold


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_runs_without_python_and_prunes_the_telemetry_scan(spark, data_dir):
    text = plan(jobs.gold_kpis(spark, os.path.join(data_dir, "sf0.01")))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    scan = next(line for line in text.splitlines() if "telemetry_readings" in line)
    for unused in ("temperature_c", "vibration_mm_s", "pressure_kpa", "unit_temperature"):
        assert unused not in scan


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    text = plan(jobs.agg_telemetry_daily(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "partial_count" in text


def test_top_k_reports_avoid_a_global_sort(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for df in (jobs.kpi_page(spark, folder), jobs.top_loss_assets(spark, folder)):
        assert "TakeOrderedAndProject" in plan(df)


def test_report_filters_reach_the_gold_scan(spark, data_dir, scratch):
    landing = Landing(spark, os.path.join(data_dir, "sf0.001"))
    layers = batch.Layers(scratch)
    silver = batch.write_batch_silver(spark, landing.telemetry_lines(), layers)
    batch.write_gold(spark, silver, landing.work_orders(), landing.failures(), layers, partition_by_date=True)
    page = reports.kpi_page(read_gold(spark, layers.gold), 10, "ASSET_003", "2026-01-10", "2026-01-20")
    text = plan(page)
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "EqualTo(asset_id,ASSET_003)" in text
    assert page.count() <= 10
