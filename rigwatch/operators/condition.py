"""Wear that sensors show before a failure: each day beside the asset's own days before it.

Readings are folded into one row for each asset, day and sensor; only those rows meet in a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import nan_to_null, utc_date

SENSORS = ["vibration_mm_s", "temperature_c", "pressure_kpa"]


def condition_drift(readings: DataFrame, days: int = 7) -> DataFrame:
    """How far each sensor's mean of a day is from that of the ``days`` dates before, in standard deviations.

    One row for each asset, UTC date and sensor with values.  Null and NaN values are missing, so
    ``readings`` must not have filled them.  Every value of the earlier dates weighs the same.  Readings
    without an asset or a time are left out.
    """
    dated = readings.where("asset_id IS NOT NULL AND event_ts IS NOT NULL").withColumn("event_date", utc_date("event_ts"))
    values = dated.select("asset_id", "event_date", *(nan_to_null(sensor).alias(sensor) for sensor in SENSORS))
    values = values.unpivot(["asset_id", "event_date"], SENSORS, "sensor", "value").where("value IS NOT NULL")
    daily = values.groupBy("asset_id", "event_date", "sensor").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("squares")
    )
    before = Window.partitionBy("asset_id", "sensor").orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    rows = daily.withColumn("before", F.collect_list(F.struct("n", "mean", "squares")).over(before))  # at most ``days`` of them
    total = lambda part: F.aggregate("before", F.lit(0.0), lambda so_far, day: so_far + part(day))
    rows = rows.withColumn("earlier", total(lambda day: day["n"]))
    rows = rows.withColumn("baseline", total(lambda day: day["n"] * day["mean"]) / F.nullif("earlier", F.lit(0.0)))
    apart = total(lambda day: day["squares"] + day["n"] * F.pow(day["mean"] - F.col("baseline"), F.lit(2.0)))
    rows = rows.withColumn("deviation", F.when(F.col("earlier") > 1, F.sqrt(apart / (F.col("earlier") - 1))))
    return rows.select(
        "asset_id",
        "event_date",
        "sensor",
        F.col("n").alias("readings"),
        F.col("mean").alias("day_mean"),
        F.col("earlier").cast("bigint").alias("baseline_readings"),
        F.col("baseline").alias("baseline_mean"),
        F.col("deviation").alias("baseline_stddev"),
        F.try_divide(F.col("mean") - F.col("baseline"), "deviation").alias("drift"),
    )
