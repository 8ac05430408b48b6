"""Reporting queries over gold: views, pages, JSON items, summaries and rankings.

Totals add the already rounded daily values exactly (as decimals), and means weigh
every asset-day the same.  Orders are total: gold has one row per asset and day.
Top-k queries plan as ``TakeOrderedAndProject`` (a per-task top-k and a merge), not as
a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions import exact_mean_double, exact_sum_double, json_record, round2, rounded_mean_double, rounded_sum_double, within_dates
from rigwatch.schemas import DAY_KEY, GOLD_COLUMNS

VIEW_COLUMNS = [
    "asset_id",
    "event_date",
    "mtbf_minutes",
    "mttr_minutes",
    "downtime_minutes",
    "availability_pct",
    "production_loss_bbl",
]
PAGE_LIMIT_DEFAULT = 100
PAGE_LIMIT_MAX = 5000
HEADLINE_ROWS_DEFAULT = 2000
TOP_ASSETS = 10


def view_order() -> list[Column]:
    """Newest day first, then asset id in binary order."""
    return [F.col("event_date").desc_nulls_first(), F.col("asset_id").asc_nulls_last()]


class InvalidPageLimit(ValueError):
    pass


def filter_kpis(
    gold: DataFrame,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    """Rows for an exact asset id (null or empty means any) within inclusive date bounds."""
    out = gold
    if asset_id:
        out = out.where(F.col("asset_id") == F.lit(asset_id))
    return within_dates(out, F.col("event_date"), start_date, end_date)


def kpi_view(gold: DataFrame) -> DataFrame:
    """Every gold row with the seven reporting columns, newest day first."""
    return gold.select(*VIEW_COLUMNS).orderBy(*view_order())


def check_page_limit(limit: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= PAGE_LIMIT_MAX:
        raise InvalidPageLimit(f"limit must be an integer from 1 to {PAGE_LIMIT_MAX}, got {limit!r}")
    return limit


def kpi_page(
    gold: DataFrame,
    limit: int = PAGE_LIMIT_DEFAULT,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    """One page: filtered rows in view order, at most ``limit`` (1 to 5000), all ten columns."""
    check_page_limit(limit)
    return filter_kpis(gold, asset_id, start_date, end_date).orderBy(*view_order()).limit(limit).select(*GOLD_COLUMNS)


def kpi_json_records(gold: DataFrame) -> DataFrame:
    """Each gold row as a JSON object of its ten columns (nulls kept, ISO dates)."""
    return gold.select("asset_id", "event_date", json_record(GOLD_COLUMNS).alias("record"))


def kpi_page_json(
    gold: DataFrame,
    limit: int = PAGE_LIMIT_DEFAULT,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    """A page answered as the KPI service does: one row with ``count`` and the JSON ``items``.

    The page is at most 5000 rows, so gathering it into one array is bounded.  Items keep
    the page order: they are sorted on (newest day, asset id) before being joined.
    """
    page = kpi_page(gold, limit, asset_id, start_date, end_date)
    keyed = page.select(
        F.struct(
            (-F.unix_date("event_date")).alias("day_desc"),
            F.col("asset_id").alias("asset"),
            json_record(GOLD_COLUMNS).alias("record"),
        ).alias("item")
    )
    ordered = F.array_sort(F.collect_list("item"))
    return keyed.agg(
        F.count(F.lit(1)).alias("count"),
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x["record"]), ","), F.lit("]")).alias(
            "items"
        ),
    )


def _summary(gold: DataFrame) -> DataFrame:
    return gold.agg(
        rounded_sum_double("production_loss_bbl").alias("total_production_loss_bbl"),
        rounded_mean_double("availability_pct").alias("avg_availability_pct"),
        rounded_sum_double("downtime_minutes").alias("total_downtime_minutes"),
    )


def kpi_summary(gold: DataFrame) -> DataFrame:
    """Fleet headline over all gold: total loss, mean availability, total downtime; zeros when empty."""
    return _summary(gold)


def kpi_summary_filtered(
    gold: DataFrame,
    asset_id: str | None = None,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
) -> DataFrame:
    """:func:`kpi_summary` over the rows :func:`filter_kpis` keeps."""
    return _summary(filter_kpis(gold, asset_id, start_date, end_date))


def served_summary(served: DataFrame) -> DataFrame:
    """:func:`kpi_summary` of KPI rows from elsewhere, which may have any number of decimals."""
    return served.agg(
        rounded_sum_double("production_loss_bbl").alias("total_production_loss_bbl"),
        F.coalesce(round2(exact_mean_double("availability_pct")), F.lit(0.0)).alias("avg_availability_pct"),
        rounded_sum_double("downtime_minutes").alias("total_downtime_minutes"),
    )


def audit_served(served: DataFrame, gold: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Asset-days whose served KPI rows disagree with gold, with the first finding that applies.

    ``missing``: only gold has the day; ``unknown``: only the serving table; ``repeated``: the serving table
    has it more than once; ``stale``: the columns in ``differing`` differ by more than ``tolerance``.  Null
    assets and dates equal each other, null figures differ from all numbers.
    """
    figures = [c for c in GOLD_COLUMNS if c not in DAY_KEY]
    row = lambda is_served: (F.struct(*figures).alias("row"), F.lit(is_served).alias("is_served"))
    both = served.select(*DAY_KEY, *row(True)).unionByName(gold.select(*DAY_KEY, *row(False)))
    is_served = F.col("is_served")
    pairs = both.groupBy(*DAY_KEY).agg(
        F.count_if(is_served).alias("served_rows"), F.max(F.when(is_served, F.col("row"))).alias("own"), F.max(F.when(~is_served, F.col("row"))).alias("now")
    )
    own, now = (lambda c: F.col(f"own.{c}").cast("double")), (lambda c: F.col(f"now.{c}").cast("double"))
    near = lambda c: own(c).eqNullSafe(now(c)) | F.coalesce(F.abs(own(c) - now(c)) <= tolerance, F.lit(False))
    differing = F.array_compact(F.array(*(F.when(~near(c), c) for c in figures)))
    finding = (
        F.when(F.col("served_rows") == 0, "missing")
        .when(F.col("now").isNull(), "unknown")
        .when(F.col("served_rows") > 1, "repeated")
        .when(F.size(differing) > 0, "stale")
    )
    listed = F.when(F.col("finding") == "stale", differing).otherwise(F.array().cast("array<string>"))
    return pairs.withColumn("finding", finding).where("finding IS NOT NULL").select(*DAY_KEY, "finding", "served_rows", listed.alias("differing"))


def asset_totals(gold: DataFrame) -> DataFrame:
    """Per asset: exact total loss and unweighted mean availability, not rounded again."""
    return gold.groupBy("asset_id").agg(
        exact_sum_double("production_loss_bbl").alias("total_loss_bbl"),
        exact_mean_double("availability_pct").alias("avg_availability_pct"),
    )


def top_loss_assets(gold: DataFrame, n: int = TOP_ASSETS) -> DataFrame:
    """The ``n`` assets with the highest total loss; ties go to the lower asset id."""
    return asset_totals(gold).orderBy(F.col("total_loss_bbl").desc_nulls_first(), F.col("asset_id").asc()).limit(n)


def top_loss_assets_in_range(
    gold: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    n: int = TOP_ASSETS,
) -> DataFrame:
    """:func:`top_loss_assets` over the days within inclusive bounds (a missing bound is open)."""
    return top_loss_assets(filter_kpis(gold, None, start_date, end_date), n)


def fleet_daily_summary(gold: DataFrame) -> DataFrame:
    """Per day: asset-days reported, total loss, mean availability, total downtime (rounded)."""
    return gold.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("asset_days"),
        rounded_sum_double("production_loss_bbl").alias("total_production_loss_bbl"),
        rounded_mean_double("availability_pct").alias("avg_availability_pct"),
        rounded_sum_double("downtime_minutes").alias("total_downtime_minutes"),
    )


def kpi_headline_metrics(gold: DataFrame, n: int | None = HEADLINE_ROWS_DEFAULT) -> DataFrame:
    """Dashboard headline over the newest ``n`` rows in view order (all rows when ``n`` is None)."""
    rows = gold if n is None else gold.orderBy(*view_order()).limit(n)
    return rows.agg(
        rounded_sum_double("production_loss_bbl").alias("total_loss_bbl"),
        rounded_mean_double("availability_pct").alias("avg_availability_pct"),
    )
