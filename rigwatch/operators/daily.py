"""Daily aggregates per asset and UTC day, the inputs of the gold KPIs.

Rows with a null asset or a null parsed time are left out: they belong to no asset-day.
Asset ids compare exactly, case and white space included.  Each aggregate is a
hash aggregate with map-side partial aggregation, and all three are hash-partitioned
on the same key, so the gold joins need no further shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import exact_mean_double, exact_sum_double, nan_to_null, utc_date
from rigwatch.functions.numbers import EXACT, joined_sum, sum_parts
from rigwatch.schemas import DAY_KEY

SUM_COLUMNS = ["total_events", "down_events", "rates", "rate_sum", "rate_rest"]


def _dated(df: DataFrame, ts_column: str) -> DataFrame:
    return df.where(F.col("asset_id").isNotNull() & F.col(ts_column).isNotNull()).withColumn(
        "event_date", utc_date(ts_column)
    )


def telemetry_daily(silver: DataFrame) -> DataFrame:
    """Readings, DOWN readings (status exactly ``DOWN``) and mean production rate per asset-day.

    The mean skips null (and NaN) rates and is null when the day has none; DOWN readings
    stay in the mean.  It divides an exact decimal sum by the count, so it does not
    depend on how rows are split across tasks, and a loss that falls exactly on a
    half-cent is rounded as the tie it is.
    """
    return (
        _dated(silver, "event_ts")
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("status") == "DOWN").alias("down_events"),
            exact_mean_double(nan_to_null("production_rate_bbl_hr")).alias("avg_prod_rate"),
        )
    )


def telemetry_sums(silver: DataFrame) -> DataFrame:
    """What :func:`telemetry_daily` is made of, as exact sums and counts per asset-day.

    The sums of several parts of silver add up to those of all (:func:`add_sums`), so new
    readings can be added without reading the old ones again.
    """
    rate = nan_to_null("production_rate_bbl_hr")
    exact, rest = sum_parts(rate, EXACT)
    return (
        _dated(silver, "event_ts")
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("status") == "DOWN").alias("down_events"),
            F.count(rate).alias("rates"),
            exact.alias("rate_sum"),
            rest.alias("rate_rest"),
        )
    )


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per asset-day from any number of rows of :func:`telemetry_sums`."""
    added = [F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in SUM_COLUMNS]
    return sums.groupBy(*DAY_KEY).agg(*added)


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """The rows of :func:`telemetry_daily` from one row of sums for each asset-day."""
    mean = joined_sum(F.col("rate_sum"), F.col("rate_rest")) / F.nullif("rates", F.lit(0)).cast("double")
    return sums.select(*DAY_KEY, "total_events", "down_events", mean.alias("avg_prod_rate"))


def work_orders_daily(work_orders: DataFrame) -> DataFrame:
    """Stated downtime and repairs per asset and start day.

    An order is booked wholly on its start day; end times play no part.  Downtime is the
    sum of the non-null values (NaN is null), fractions and negatives included, or 0.
    Repairs count non-null order ids, repeats included.  The downtime sum is exact, so it
    does not depend on how the orders are split across tasks.
    """
    return (
        _dated(work_orders, "start_ts")
        .groupBy(*DAY_KEY)
        .agg(
            exact_sum_double(nan_to_null("downtime_minutes")).alias("downtime_minutes"),
            F.count("work_order_id").alias("repair_count"),
        )
    )


def failures_daily(failures: DataFrame) -> DataFrame:
    """Logged failures per asset-day; repeated rows each count, the type plays no part."""
    return _dated(failures, "failure_ts").groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("failure_count"))


def activity_without_telemetry(telemetry_days: DataFrame, work_days: DataFrame, failure_days: DataFrame) -> DataFrame:
    """Asset-days with repairs or failures but no readings: the activity gold leaves out.

    Missing work-order or failure figures are 0.  Each side loses the days with readings
    before the two are joined, so both anti joins and the full outer join run on the
    aggregates' own hash partitioning, with no further shuffle.
    """
    telemetry_keys = telemetry_days.select(*DAY_KEY)
    work_only = work_days.join(telemetry_keys, DAY_KEY, "left_anti")
    failures_only = failure_days.join(telemetry_keys, DAY_KEY, "left_anti")
    return (
        work_only.join(failures_only, DAY_KEY, "full_outer")
        .select(
            "asset_id",
            "event_date",
            F.coalesce("downtime_minutes", F.lit(0.0)).alias("downtime_minutes"),
            F.coalesce("repair_count", F.lit(0).cast("bigint")).alias("repair_count"),
            F.coalesce("failure_count", F.lit(0).cast("bigint")).alias("failure_count"),
        )
    )


def readings_left_out(silver: DataFrame) -> DataFrame:
    """Silver readings that belong to no asset-day, by reason; the readings gold ignores.

    ``null_asset`` counts readings without an asset id; ``unreadable_time`` those with an
    asset id but no parsed reading time.  Both reasons always appear, with 0 when none.
    """
    counts = silver.agg(
        F.count_if(F.col("asset_id").isNull()).alias("null_asset"),
        F.count_if(F.col("asset_id").isNotNull() & F.col("event_ts").isNull()).alias("unreadable_time"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("null_asset").alias("reason"), F.col("null_asset").alias("readings")),
                F.struct(F.lit("unreadable_time").alias("reason"), F.col("unreadable_time").alias("readings")),
            )
        ).alias("r")
    ).select("r.*")


# Units the KPIs assume; readings declaring others were sent without conversion.
EXPECTED_TEMPERATURE_UNIT = "C"
EXPECTED_PRESSURE_UNIT = "kPa"


def unconverted_unit_readings(silver: DataFrame) -> DataFrame:
    """Per asset-day with readings, how many declare a unit other than C or kPa.

    Values are never converted, so such readings (F, psi) skew the day's figures.  A
    missing unit is not counted: it says nothing about the value.  Only asset-days
    with at least one mismatch appear.
    """
    temp_off = F.coalesce(F.col("unit_temperature") != EXPECTED_TEMPERATURE_UNIT, F.lit(False))
    pressure_off = F.coalesce(F.col("unit_pressure") != EXPECTED_PRESSURE_UNIT, F.lit(False))
    return (
        _dated(silver, "event_ts")
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(temp_off).alias("temperature_unit_mismatches"),
            F.count_if(pressure_off).alias("pressure_unit_mismatches"),
        )
        .where((F.col("temperature_unit_mismatches") > 0) | (F.col("pressure_unit_mismatches") > 0))
    )


def downtime_by_issue(
    work_orders: DataFrame, start_date: dt.date | str | None = None, end_date: dt.date | str | None = None
) -> DataFrame:
    """Stated downtime and repairs per asset and issue code, to rank failure causes.

    Issue codes compare as stored (``PUMP_FAIL`` and ``pump_fail`` stay apart, a null
    code is its own group).  Orders count as in the daily aggregate: a parsed start time
    and an asset id are required, downtime is the exact sum of non-null values, repairs
    count non-null order ids.  ``days`` is the number of distinct start days.  Optional
    inclusive bounds on the start day select a period; a missing bound is open.
    """
    dated = _dated(work_orders, "start_ts")
    if start_date is not None:
        dated = dated.where(F.col("event_date") >= F.lit(dt.date.fromisoformat(str(start_date))))
    if end_date is not None:
        dated = dated.where(F.col("event_date") <= F.lit(dt.date.fromisoformat(str(end_date))))
    per_day = dated.groupBy("asset_id", "issue_code", "event_date").agg(
        exact_sum_double(nan_to_null("downtime_minutes")).alias("downtime_minutes"),
        F.count("work_order_id").alias("repair_count"),
        F.count(F.lit(1)).alias("orders"),
    )
    return per_day.groupBy("asset_id", "issue_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").alias("orders"),
        F.sum("repair_count").alias("repair_count"),
        exact_sum_double("downtime_minutes").alias("downtime_minutes"),
    )
