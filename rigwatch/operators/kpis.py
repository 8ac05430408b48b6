"""Gold: daily reliability KPIs per asset.

Telemetry defines the rows: every asset-day with silver readings gets one gold row,
and repairs or failures on a day without readings do not appear (see
:func:`rigwatch.operators.daily.activity_without_telemetry` for those).  The three
daily inputs are aggregated before they are joined, so no join fans out, and all
three are hash-partitioned on (asset_id, event_date): the two left joins reuse that
partitioning instead of shuffling again.  Adaptive execution may still turn a join
into a broadcast when it measures one side as small at run time.

With d the downtime, r the repairs, f the failures and m the mean rate (0 when none),
all rounded to two decimals with halves to even:

* availability_pct    = min(max(1 - d/1440, 0), 1) * 100
* mttr_minutes        = d / r, or 0 without repairs
* mtbf_minutes        = (1440 - d) / f, or 0 without failures (negative above a day)
* production_loss_bbl = d / 60 * m
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import round2
from rigwatch.operators.daily import failures_daily, telemetry_daily, work_orders_daily
from rigwatch.schemas import DAY_KEY, GOLD_COLUMNS

MINUTES_PER_DAY = 1440.0


def availability_pct(downtime: Column) -> Column:
    return round2(F.least(F.greatest(F.lit(1.0) - downtime / F.lit(MINUTES_PER_DAY), F.lit(0.0)), F.lit(1.0)) * 100.0)


def mttr_minutes(downtime: Column, repairs: Column) -> Column:
    return round2(F.coalesce(F.try_divide(downtime, repairs.cast("double")), F.lit(0.0)))


def mtbf_minutes(downtime: Column, failures: Column) -> Column:
    return round2(F.coalesce(F.try_divide(F.lit(MINUTES_PER_DAY) - downtime, failures.cast("double")), F.lit(0.0)))


def production_loss_bbl(downtime: Column, mean_rate: Column) -> Column:
    return round2(downtime / F.lit(60.0) * F.coalesce(mean_rate, F.lit(0.0)))


def gold_from_daily(telemetry_days: DataFrame, work_days: DataFrame, failure_days: DataFrame) -> DataFrame:
    """Join the three daily aggregates on (asset_id, event_date) and apply the KPI formulas."""
    joined = telemetry_days.join(work_days, DAY_KEY, "left").join(failure_days, DAY_KEY, "left")
    d = F.coalesce(F.col("downtime_minutes"), F.lit(0.0))
    r = F.coalesce(F.col("repair_count"), F.lit(0).cast("bigint"))
    f = F.coalesce(F.col("failure_count"), F.lit(0).cast("bigint"))
    filled = joined.withColumns({"downtime_minutes": d, "repair_count": r, "failure_count": f})
    d, r, f = F.col("downtime_minutes"), F.col("repair_count"), F.col("failure_count")
    return filled.select(
        "asset_id",
        "event_date",
        mtbf_minutes(d, f).alias("mtbf_minutes"),
        mttr_minutes(d, r).alias("mttr_minutes"),
        d.alias("downtime_minutes"),
        availability_pct(d).alias("availability_pct"),
        production_loss_bbl(d, F.col("avg_prod_rate")).alias("production_loss_bbl"),
        r.alias("repair_count"),
        f.alias("failure_count"),
        F.col("total_events"),
    ).select(*GOLD_COLUMNS)


def compute_gold(silver: DataFrame, work_orders: DataFrame, failures: DataFrame) -> DataFrame:
    """Gold from silver readings and parsed work orders and failures."""
    return gold_from_daily(telemetry_daily(silver), work_orders_daily(work_orders), failures_daily(failures))
