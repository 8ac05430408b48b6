"""How maintenance answers failures: the repair that followed each one.

Failures and orders meet by asset and day.  The next order on the same day comes from the rows of that
day, a later one from the first orders of each day.  So a busy asset is spread over as many tasks
as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions import utc_date

MICROS_PER_MINUTE = 60_000_000.0


def failure_response(failures: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Each failure with the next order of its asset to start at that instant or later, and the minutes until then.

    Of orders that start together, the one that ends first counts, then the one with the lowest id; a missing
    end or id comes last.  An end before the start counts as missing.  Failures without an asset or a
    time are left out, those that no order follows stay.
    """
    valid_end = F.when(F.col("end_ts") >= F.col("start_ts"), F.col("end_ts"))
    # Ordered as a whole, with a flag before each column whose nulls come last.
    order = F.struct(
        "start_ts",
        valid_end.isNull().alias("open"),
        valid_end.alias("end_ts"),
        F.col("work_order_id").isNull().alias("unnamed"),
        "work_order_id",
    )
    dated = lambda rows, at: rows.where(F.col("asset_id").isNotNull() & F.col(at).isNotNull()).withColumn("day", utc_date(at)).withColumn("at", F.unix_micros(at))
    orders = dated(work_orders, "start_ts").groupBy("asset_id", "day", "at").agg(F.min(order).alias("order"))
    rows = orders.unionByName(dated(failures, "failure_ts").select("asset_id", "day", "at", "failure_ts", "failure_type"), allowMissingColumns=True)
    # Backwards in time, everything so far is at the same instant or later.
    backwards = Window.partitionBy("asset_id", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("same_day", F.min("order").over(backwards)).where("failure_ts IS NOT NULL")
    first = orders.groupBy("asset_id", "day").agg(F.min("order").alias("order"))
    days = first.unionByName(rows.select("asset_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("asset_id", "day").agg(F.min("order").alias("order"))
    after = Window.partitionBy("asset_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = days.select("asset_id", "day", F.min("order").over(after).alias("later"))
    found = rows.join(later, ["asset_id", "day"]).withColumn("order", F.coalesce("same_day", "later"))
    since = lambda at: (F.unix_micros(at) - F.col("at")) / MICROS_PER_MINUTE
    return found.select(
        "asset_id",
        "failure_ts",
        "failure_type",
        "order.work_order_id",
        F.col("order.start_ts").alias("repair_started_at"),
        F.col("order.end_ts").alias("repaired_at"),
        since("order.start_ts").alias("wait_minutes"),
        since("order.end_ts").alias("restore_minutes"),
    )
