"""Job entry points over a landing folder: each takes ``(spark, landing_root)``.

They read the raw tables of :class:`rigwatch.plans.landing.Landing`, run the
operators and return a DataFrame.  Jobs that write layers or the serving table put
them in a fresh work folder under the session's checkpoint root
(:func:`rigwatch.session.work_folder`) and return what they wrote, read back.
Optional parameters keep the defaults a user of the KPI service gets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions import epoch_seconds, parse_event_time as parse_instant
from rigwatch.operators import arrival, condition, daily, outages, reports, response
from rigwatch.operators.cleaning import build_batch_silver, clean_readings as clean
from rigwatch.operators.kpis import compute_gold
from rigwatch.operators.quality import (
    expectation_suite,
    load_rules,
    not_null_check,
    timestamp_range_check,
    unique_check,
    validate_gold,
    validate_silver,
    value_range_check,
    with_epoch_seconds,
)
from rigwatch.operators.serving_types import normalize_serving_types as normalize
from rigwatch.plans import batch
from rigwatch.plans.landing import Landing
from rigwatch.schemas import READING_KEY
from rigwatch.session import work_folder
from rigwatch.sources.layers import read_gold_sample_csv, write_gold_sample_csv
from rigwatch.sources.serving import ServingTarget, read_serving_table
from rigwatch.sources.telemetry import decode_telemetry as decode, unusable_records

SERVING_TABLE = "kpis_by_asset_day"


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return build_batch_silver(Landing(spark, root).telemetry_lines())


def _gold(
    spark: SparkSession, root: str, start_date: str | dt.date | None = None, end_date: str | dt.date | None = None
) -> DataFrame:
    """Gold, of the days within the bounds if there are any."""
    landing = Landing(spark, root)
    silver = build_batch_silver(landing.telemetry_lines(), start_date, end_date)
    return compute_gold(silver, landing.work_orders(), landing.failures())


def _serving_target(spark: SparkSession, name: str) -> ServingTarget:
    return ServingTarget(SERVING_TABLE, location=work_folder(spark, name))


# Readings: parsing and cleaning.


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry line's reading time as a UTC instant (null when not ISO-8601)."""
    lines = Landing(spark, root).telemetry_lines()
    return lines.select("line_no", parse_instant("event_ts").alias("event_ts"))


def event_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry line's reading time in whole seconds since the epoch."""
    lines = Landing(spark, root).telemetry_lines()
    return lines.select("line_no", epoch_seconds(parse_instant("event_ts")).alias("event_ts_epoch"))


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry line, cleaned; nothing dropped."""
    return clean(Landing(spark, root).telemetry_lines())


def decode_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record's payload decoded into the nine reading fields."""
    return decode(Landing(spark, root).topic_records())


def silver_batch(spark: SparkSession, root: str) -> DataFrame:
    """Build batch silver, replace it in its own folder, and return it as written."""
    layers = batch.Layers(work_folder(spark, "silver_batch"))
    return batch.write_batch_silver(spark, Landing(spark, root).telemetry_lines(), layers)


# Daily aggregates and gold.


def agg_telemetry_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily.telemetry_daily(_silver(spark, root))


def agg_work_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily.work_orders_daily(Landing(spark, root).work_orders())


def agg_failures_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily.failures_daily(Landing(spark, root).failures())


def gold_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily reliability KPIs per asset from batch silver, work orders and failures."""
    return _gold(spark, root)


def activity_days_without_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Asset-days with repairs or failures but no readings, which gold leaves out."""
    landing = Landing(spark, root)
    return daily.activity_without_telemetry(
        daily.telemetry_daily(_silver(spark, root)),
        daily.work_orders_daily(landing.work_orders()),
        daily.failures_daily(landing.failures()),
    )


def readings_left_out_of_gold(spark: SparkSession, root: str) -> DataFrame:
    """Batch silver readings gold ignores, by reason (null asset id, unreadable time)."""
    return daily.readings_left_out(_silver(spark, root))


def unconverted_unit_readings(spark: SparkSession, root: str) -> DataFrame:
    """Asset-days whose batch silver readings declare units other than C and kPa."""
    return daily.unconverted_unit_readings(_silver(spark, root))


def downtime_by_issue(
    spark: SparkSession,
    root: str,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    """Downtime and repairs per asset and issue code, over all work orders by default."""
    return daily.downtime_by_issue(Landing(spark, root).work_orders(), start_date, end_date)


def reading_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per asset, how far topic records trail their reading times."""
    return arrival.reading_lateness_profile(Landing(spark, root).topic_records())


def observed_outages(spark: SparkSession, root: str, max_gap: dt.timedelta = outages.MAX_GAP) -> DataFrame:
    """Every outage that an asset's batch silver readings show."""
    return outages.observed_outages(_silver(spark, root), max_gap)


def verify_work_order_downtime(spark: SparkSession, root: str) -> DataFrame:
    """Each work order's stated downtime beside the outage time its asset's readings show meanwhile."""
    orders = Landing(spark, root).work_orders().select("work_order_id", "asset_id", "start_ts", "end_ts", "downtime_minutes")
    return outages.work_order_outage_minutes(orders, observed_outages(spark, root))


def observed_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Each asset-day's downtime, availability and loss as its readings show them, beside what orders state."""
    silver, orders = _silver(spark, root), Landing(spark, root).work_orders()
    return outages.observed_daily_kpis(daily.telemetry_daily(silver), daily.work_orders_daily(orders), outages.observed_outages(silver))


def failure_response(spark: SparkSession, root: str) -> DataFrame:
    """Each failure with the repair that followed it, and how long the asset waited."""
    landing = Landing(spark, root)
    return response.failure_response(landing.failures(), landing.work_orders())


def condition_drift(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each sensor's mean of a day beside the asset's days before it, from batch silver with missing temperatures as such."""
    lines = Landing(spark, root).telemetry_lines().withColumn("measured", F.col("temperature_c"))
    return condition.condition_drift(build_batch_silver(lines).withColumn("temperature_c", F.col("measured")), days)


def failure_precursors(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Each failure with a summary of its asset's readings in the hours before."""
    return outages.failure_precursors(Landing(spark, root).failures(), _silver(spark, root), hours)


def topic_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Write the topic records that can never reach gold to a folder of their own; return them as written."""
    path = work_folder(spark, "dead_letters")
    unusable_records(Landing(spark, root).topic_records()).write.parquet(path)
    return spark.read.parquet(path)


def gold_sample_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the first twenty gold rows in key order as a one-file CSV; return it read back."""
    path = work_folder(spark, "gold_sample")
    write_gold_sample_csv(_gold(spark, root), path)
    return read_gold_sample_csv(spark, path)


# Reports over gold.


def kpi_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_view(_gold(spark, root))


def filter_kpis(
    spark: SparkSession,
    root: str,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    return reports.filter_kpis(_gold(spark, root, start_date, end_date), asset_id, start_date, end_date)


def kpi_page(
    spark: SparkSession,
    root: str,
    limit: int = reports.PAGE_LIMIT_DEFAULT,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    reports.check_page_limit(limit)
    return reports.kpi_page(_gold(spark, root, start_date, end_date), limit, asset_id, start_date, end_date)


def kpi_json_records(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_json_records(_gold(spark, root))


def kpi_page_json(
    spark: SparkSession,
    root: str,
    limit: int = reports.PAGE_LIMIT_DEFAULT,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    reports.check_page_limit(limit)
    return reports.kpi_page_json(_gold(spark, root, start_date, end_date), limit, asset_id, start_date, end_date)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(_gold(spark, root))


def kpi_summary_filtered(
    spark: SparkSession,
    root: str,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    return reports.kpi_summary_filtered(_gold(spark, root, start_date, end_date), asset_id, start_date, end_date)


def agg_asset_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.asset_totals(_gold(spark, root))


def top_loss_assets(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_loss_assets(_gold(spark, root))


def top_loss_assets_in_range(
    spark: SparkSession,
    root: str,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    return reports.top_loss_assets_in_range(_gold(spark, root, start_date, end_date), start_date, end_date)


def fleet_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_daily_summary(_gold(spark, root))


def kpi_headline_metrics(
    spark: SparkSession, root: str, n: int | None = reports.HEADLINE_ROWS_DEFAULT
) -> DataFrame:
    return reports.kpi_headline_metrics(_gold(spark, root), n)


# Quality checks.


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return not_null_check(_silver(spark, root), "silver", ["asset_id"])


def dq_timestamp_range(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return timestamp_range_check(_silver(spark, root), "silver", "event_ts", as_of)


def dq_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per (asset_id, instant) in the parsed but not deduplicated telemetry."""
    return unique_check(clean(Landing(spark, root).telemetry_lines()), "parsed_telemetry", READING_KEY)


def dq_value_range(spark: SparkSession, root: str) -> DataFrame:
    """Upload rows whose availability is missing or outside [0, 100]."""
    rows = normalize(Landing(spark, root).kpi_upload())
    return value_range_check(rows, "serving_upload", "availability_pct", 0.0, 100.0, nulls_fail=True)


def dq_validate_silver(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return validate_silver(_silver(spark, root), "silver", as_of)


def dq_validate_gold(spark: SparkSession, root: str) -> DataFrame:
    return validate_gold(_gold(spark, root), "gold")


def dq_expectation_suite(spark: SparkSession, root: str) -> DataFrame:
    """The declared rules evaluated against batch silver and gold, one report row per rule."""
    landing = Landing(spark, root)
    # Written first, so that telemetry is read and deduplicated once for both layers.
    silver = silver_batch(spark, root)
    gold = compute_gold(silver, landing.work_orders(), landing.failures())
    rules = load_rules(landing.expectations())
    return expectation_suite(rules, {"silver": with_epoch_seconds(silver), "gold": gold})


def dq_gate(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Every declared and built-in check on batch silver and gold, as written; the report rows."""
    landing = Landing(spark, root)
    layers = batch.Layers(work_folder(spark, "dq_gate"))
    silver = batch.write_batch_silver(spark, landing.telemetry_lines(), layers)
    batch.write_gold(spark, silver, landing.work_orders(), landing.failures(), layers)
    return batch.run_quality_gate(spark, layers, load_rules(landing.expectations()), as_of).report


def publish_checked_kpis(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Silver, gold and its sample, the gate, and a serving load only if every check passes."""
    landing = Landing(spark, root)
    layers = batch.Layers(work_folder(spark, "publish"))
    result = batch.publish_checked_kpis(
        spark,
        landing.telemetry_lines(),
        landing.work_orders(),
        landing.failures(),
        load_rules(landing.expectations()),
        layers,
        _serving_target(spark, "serving"),
        as_of,
    )
    return result.report


# Serving.


def normalize_serving_types(spark: SparkSession, root: str) -> DataFrame:
    return normalize(Landing(spark, root).kpi_upload())


def load_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the serving table with the cast upload rows; return what the table holds."""
    target = _serving_target(spark, "serving")
    batch.load_serving_table(Landing(spark, root).kpi_upload(), target)
    return read_serving_table(spark, target)


def load_serving_table_checked(spark: SparkSession, root: str) -> DataFrame:
    """Check the upload and load it only if both checks pass; return the two report rows."""
    target = _serving_target(spark, "serving")
    return batch.load_serving_table_checked(Landing(spark, root).kpi_upload(), target).report


def scan_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the upload into the serving table twice, then read the table back in full."""
    target = _serving_target(spark, "serving")
    upload = Landing(spark, root).kpi_upload()
    batch.load_serving_table(upload, target)
    batch.load_serving_table(upload, target)
    return read_serving_table(spark, target)


def _served(spark: SparkSession, root: str) -> DataFrame:
    target = _serving_target(spark, "serving")
    batch.load_serving_table(Landing(spark, root).kpi_upload(), target)
    return read_serving_table(spark, target)


def served_kpi_page(
    spark: SparkSession,
    root: str,
    limit: int = reports.PAGE_LIMIT_DEFAULT,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    """Load the upload into the serving table and answer a page request from the stored table."""
    reports.check_page_limit(limit)
    return reports.kpi_page(_served(spark, root), limit, asset_id, start_date, end_date)


def scan_kpis_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard feed: served KPIs when the table has rows, else gold files, else nothing."""
    target = _serving_target(spark, "serving")
    batch.load_serving_table(Landing(spark, root).kpi_upload(), target)
    layers = batch.Layers(work_folder(spark, "fallback"))
    landing = Landing(spark, root)
    silver = batch.write_batch_silver(spark, landing.telemetry_lines(), layers)
    batch.write_gold(spark, silver, landing.work_orders(), landing.failures(), layers)
    source, rows = batch.read_kpis_with_fallback(spark, target, layers.gold)
    return rows.withColumn("source", F.lit(source))


def served_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load the upload into the serving table and summarise the stored table."""
    return reports.served_summary(_served(spark, root))


def audit_served_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Load the upload into the serving table and list where it disagrees with the KPIs that the tables give now."""
    return reports.audit_served(_served(spark, root), _gold(spark, root))
