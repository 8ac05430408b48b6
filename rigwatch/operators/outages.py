"""What the sensors themselves say about outages and failures.

An outage is a longest run of neighbouring ``DOWN`` readings of one asset.  Readings
are first folded into runs within each day of each asset, and only the runs are then ordered
per asset, so a busy asset's readings are spread over as many tasks as it has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.time import SECONDS_PER_DAY
from rigwatch.schemas import DAY_KEY

MAX_GAP = dt.timedelta(hours=24)
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
MICROS_PER_MINUTE = 60_000_000.0


def _micros(length: dt.timedelta) -> int:
    return length // dt.timedelta(microseconds=1)


def _day(at: Column) -> Column:
    """The UTC day, counted from 1970, of an instant in microseconds."""
    return F.floor(at / F.lit(MICROS_PER_DAY))


def _runs(rows: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Join neighbouring rows (down, first, last, n) of each key: up with up, and down with down if no gap is too long."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    gap = F.col("first") - F.lag("last").over(in_order)
    same = (F.lag("down").over(in_order) == F.col("down")) & (~F.col("down") | (gap <= max_gap))
    numbered = rows.withColumn("starts", F.when(same, 0).otherwise(1))
    numbered = numbered.withColumn("run", F.sum("starts").over(in_order))
    sums = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")]
    return numbered.groupBy(*keys, "run", "down").agg(*sums).drop("run")


def observed_outages(silver: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Each outage in silver readings, which hold one row per asset and instant.

    Readings more than ``max_gap`` apart belong to different outages.  An outage lasts until the
    asset's next reading, or until its own last one if the next is further away than that.
    Readings without an asset or a time are left out.
    """
    at = F.unix_micros("event_ts")
    down = F.coalesce(F.col("status") == "DOWN", F.lit(False))
    readings = silver.where("asset_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "asset_id", _day(at).alias("day"), down.alias("down"), at.alias("first"), at.alias("last"), F.lit(1).cast("bigint").alias("n")
    )
    gap = _micros(max_gap)
    runs = _runs(_runs(readings, ["asset_id", "day"], gap).drop("day"), ["asset_id"], gap)
    following = F.lead("first").over(Window.partitionBy("asset_id").orderBy("first"))
    end = F.when(following - F.col("last") <= gap, following).otherwise(F.col("last"))
    return runs.withColumn("end", end).where("down").select(
        "asset_id",
        F.timestamp_micros("first").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        F.col("n").alias("down_readings"),
        ((F.col("end") - F.col("first")) / MICROS_PER_MINUTE).alias("outage_minutes"),
    )


def _outage_parts(outages: DataFrame) -> DataFrame:
    """Each outage cut at midnight UTC: asset_id, day, first and end in microseconds."""
    first, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    days = outages.select("asset_id", first.alias("first"), end.alias("end"), F.explode(F.sequence(_day(first), _day(end))).alias("day"))
    begins, ends = F.greatest("first", F.col("day") * MICROS_PER_DAY), F.least("end", (F.col("day") + 1) * MICROS_PER_DAY)
    return days.select("asset_id", "day", begins.alias("first"), ends.alias("end"))


def observed_daily_kpis(telemetry_days: DataFrame, work_days: DataFrame, outages: DataFrame) -> DataFrame:
    """Each asset-day with readings: downtime, availability and loss by its outages, and the downtime that orders state.

    The first two arguments are the daily aggregates of readings and work orders.  An outage counts on
    each day as far as it lies within it.  Nothing is rounded or corrected.
    """
    minutes = (F.sum(F.col("end") - F.col("first")) / MICROS_PER_MINUTE).alias("observed")
    observed = _outage_parts(outages).groupBy("asset_id", F.date_from_unix_date(F.col("day").cast("int")).alias("event_date")).agg(minutes)
    stated = work_days.select(*DAY_KEY, F.col("downtime_minutes").alias("stated"))
    rows = telemetry_days.join(observed, DAY_KEY, "left").join(stated, DAY_KEY, "left")
    down = F.coalesce("observed", F.lit(0.0))
    return rows.select(
        *DAY_KEY,
        down.alias("observed_downtime_minutes"),
        F.coalesce("stated", F.lit(0.0)).alias("stated_downtime_minutes"),
        ((1 - down / 1440.0) * 100.0).alias("observed_availability_pct"),
        (down / 60.0 * F.coalesce("avg_prod_rate", F.lit(0.0))).alias("observed_loss_bbl"),
    )


def work_order_outage_minutes(work_orders: DataFrame, outages: DataFrame) -> DataFrame:
    """Each work order with ``observed_minutes``: how long its asset was out while the order ran.

    That is the asset's outage time up to the order's end less that up to its start, so
    no order is paired with outages, however long it runs.  Null without an asset or a valid
    start and end.
    """
    orders = work_orders.withColumn("order_no", F.monotonically_increasing_id())
    valid = F.col("asset_id").isNotNull() & (F.col("start_ts") <= F.col("end_ts"))
    edges = F.array(*(F.struct(F.unix_micros(c).alias("at"), F.lit(sign).alias("sign")) for c, sign in (("start_ts", -1), ("end_ts", 1))))
    no_edge = F.array(F.struct(F.lit(None).cast("bigint").alias("at"), F.lit(0).alias("sign")))
    points = orders.withColumn("edge", F.explode(F.when(valid, edges).otherwise(no_edge)))
    order = F.struct("order_no", *work_orders.columns).alias("order")
    asked, invalid = points.where("edge.at IS NOT NULL"), points.where("edge.at IS NULL")
    asked = asked.select("asset_id", _day(F.col("edge.at")).alias("day"), F.col("edge.at").alias("at"), F.col("edge.sign").alias("sign"), order)

    length = (F.col("end") - F.col("first")).alias("length")
    parts = _outage_parts(outages).select("asset_id", "day", F.col("first").alias("at"), F.col("end").alias("until"), length)
    rows = parts.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("asset_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.greatest(F.max("until").over(so_far) - F.col("at"), F.lit(0))  # what the latest part has still to go
    within = F.coalesce(F.sum("length").over(so_far) - running, F.lit(0))
    earlier = Window.partitionBy("asset_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("asset_id", "day").agg(F.sum("length").alias("length"))
    totals = totals.select("asset_id", "day", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    counted = rows.withColumn("within", within).where("order IS NOT NULL").join(totals, ["asset_id", "day"])
    minutes = F.sum(F.col("sign") * (F.col("before") + F.col("within"))) / MICROS_PER_MINUTE
    found = counted.groupBy("order").agg(minutes.alias("observed_minutes")).select("order.*", "observed_minutes")
    unknown = invalid.select("order_no", *work_orders.columns, F.lit(None).cast("double").alias("observed_minutes"))
    return found.unionByName(unknown).drop("order_no")


def failure_precursors(failures: DataFrame, silver: DataFrame, hours: int = 24) -> DataFrame:
    """Each failure with its asset's readings in the ``hours`` before it, the instant itself excluded.

    Failures without an asset or a time are left out; those without readings have counts of 0.
    Readings and failures meet by asset and period of that length, two periods a failure.
    """
    span = _micros(dt.timedelta(hours=hours))
    period = lambda at: F.floor(at / F.lit(span))
    at = F.unix_micros("failure_ts")
    failures = failures.where("asset_id IS NOT NULL AND failure_ts IS NOT NULL").select("asset_id", "failure_ts", "failure_type")
    moments = failures.select("asset_id", "failure_ts").distinct()
    asked = moments.select("asset_id", "failure_ts", at.alias("at"), F.explode(F.array(period(at) - 1, period(at))).alias("period"))
    read_at = F.unix_micros("event_ts")
    readings = silver.where("asset_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "asset_id", read_at.alias("read_at"), period(read_at).alias("period"), "status", "vibration_mm_s", "temperature_c", "pressure_kpa"
    )
    before = asked.join(readings, ["asset_id", "period"]).where((F.col("read_at") >= F.col("at") - span) & (F.col("read_at") < F.col("at")))
    found = before.groupBy("asset_id", "failure_ts").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("status") == "DOWN").alias("down_readings"),
        F.avg("vibration_mm_s").alias("avg_vibration_mm_s"),
        F.max("vibration_mm_s").alias("max_vibration_mm_s"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.min("pressure_kpa").alias("min_pressure_kpa"),
    )
    return failures.join(found, ["asset_id", "failure_ts"], "left").fillna(0, ["readings", "down_readings"])
