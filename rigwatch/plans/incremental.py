"""Gold kept up to date from new silver alone.

Gold needs little from silver: a few exact sums for each asset-day.  They are stored, and a
stream over the stream writer's silver adds to them.  Its checkpoint knows which files are new, so
no reading is read twice, however old silver grows.

Each micro-batch writes its sums to a folder named by its number, then the gold rows of the
asset-days that it touched.  One that failed half way is repeated and replaces its own output.  Now
and then the sums so far are folded into one folder, so that readers open few of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.daily import add_sums, daily_from_sums, failures_daily, telemetry_sums, work_orders_daily
from rigwatch.operators.kpis import gold_from_daily
from rigwatch.plans.batch import Layers
from rigwatch.schemas import DAY_KEY, GOLD_COLUMNS, SILVER_SCHEMA
from rigwatch.sources.layers import read_gold, read_if_present, write_gold_sample_csv, write_parquet

#: Micro-batches between two folds.
FOLD_EVERY = 20


def store_batch_sums(spark: SparkSession, layers: Layers) -> None:
    """Replace the sums of batch silver, after batch silver itself was replaced."""
    sums = telemetry_sums(spark.read.parquet(layers.batch_silver))
    write_parquet(sums.repartition("event_date"), f"{layers.daily_sums}/batch", ["event_date"])


def _write_part(sums: DataFrame, layers: Layers, part: int, kind: str) -> None:
    # A day holds one row for each asset, so one task a day is enough.
    write_parquet(sums.repartition("event_date"), f"{layers.daily_sums}/stream/part={part}/kind={kind}", ["event_date"])


def _stream_sums(spark: SparkSession, layers: Layers, upto: int | None = None) -> DataFrame | None:
    """The newest fold and what was added after it; with ``upto`` as of that micro-batch."""
    rows = read_if_present(spark, f"{layers.daily_sums}/stream")
    if rows is None:
        return None
    is_fold = F.col("kind") == "fold"
    if upto is not None:
        rows = rows.where((F.col("part") < upto) | (~is_fold & (F.col("part") == upto)))
    fold = rows.where(is_fold).agg(F.max("part")).first()[0]
    if fold is None:
        return rows.drop("part", "kind")
    return rows.where((is_fold & (F.col("part") == fold)) | (~is_fold & (F.col("part") > fold))).drop("part", "kind")


def read_sums(spark: SparkSession, layers: Layers, upto: int | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """One row of sums for each asset-day of all silver that was added.

    ``upto`` leaves out later micro-batches, ``days`` reads only those days' partitions.
    """
    parts = [part for part in (read_if_present(spark, f"{layers.daily_sums}/batch"), _stream_sums(spark, layers, upto)) if part is not None]
    if not parts:
        raise FileNotFoundError("no daily sums exist: add silver first")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return add_sums(rows if days is None else rows.where(F.col("event_date").isin(days)))


def _gold(sums: DataFrame, work_orders: DataFrame, failures: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    of_days = lambda daily: daily if days is None else daily.where(F.col("event_date").isin(days))
    return gold_from_daily(daily_from_sums(sums), of_days(work_orders_daily(work_orders)), of_days(failures_daily(failures)))


def write_gold_from_sums(spark: SparkSession, work_orders: DataFrame, failures: DataFrame, layers: Layers) -> DataFrame:
    """Rebuild gold, partitioned by date, and its sample from the stored sums; silver is not read."""
    gold = _gold(read_sums(spark, layers), work_orders, failures)
    write_parquet(gold.repartition("event_date"), layers.gold, ["event_date"])
    written = read_gold(spark, layers.gold)
    write_gold_sample_csv(written, layers.gold_sample)
    return written


def rebuild_gold_days(spark: SparkSession, work_orders: DataFrame, failures: DataFrame, layers: Layers, days: list[dt.date]) -> DataFrame:
    """Replace the gold of some days, for work orders or failures that came late or were corrected; return it.

    Only those days' sums are read.  Days without readings have no gold.
    """
    gold = _gold(read_sums(spark, layers, days=days), work_orders, failures, days)
    _replace_days(gold, layers)
    return read_gold(spark, layers.gold).where(F.col("event_date").isin(days))


def _replace_days(gold: DataFrame, layers: Layers) -> None:
    writer = gold.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(layers.gold)


def _refresh_days(spark: SparkSession, work_orders: DataFrame, failures: DataFrame, layers: Layers, part: int) -> None:
    """Store the gold rows of the asset-days that one micro-batch touched, and list them as its changes."""
    added = read_if_present(spark, f"{layers.daily_sums}/stream/part={part}/kind=sums")
    if added is None:
        return
    days = [row["event_date"] for row in added.select("event_date").distinct().collect()]  # at most every day there is
    own = added.select(*DAY_KEY, F.col("total_events").alias("added_events"))
    sums = read_sums(spark, layers, part, days).join(own, DAY_KEY)
    is_new = sums.select(*DAY_KEY, (F.col("total_events") == F.col("added_events")).alias("is_new"))
    fresh = _gold(sums.drop("added_events"), work_orders, failures, days).join(is_new, DAY_KEY)
    write_parquet(fresh, f"{layers.gold_changes}/part={part}")
    fresh = spark.read.parquet(f"{layers.gold_changes}/part={part}")
    unchanged = read_gold(spark, layers.gold).where(F.col("event_date").isin(days)).join(own, DAY_KEY, "left_anti")
    # Kept before writing, as the same partitions are read and replaced.
    _replace_days(unchanged.unionByName(fresh.select(*GOLD_COLUMNS)).checkpoint(), layers)


def add_stream_silver(
    spark: SparkSession, layers: Layers, work_orders: DataFrame | None = None, failures: DataFrame | None = None
) -> list[int]:
    """Add the stream silver that has not been added yet to the stored sums; return the numbers of the micro-batches.

    With work orders and failures, stored gold follows each micro-batch.
    """
    parts = []

    def add(rows: DataFrame, part: int) -> None:
        _write_part(telemetry_sums(rows), layers, part, "sums")
        if work_orders is not None:
            _refresh_days(spark, work_orders, failures, layers, part)
        if part % FOLD_EVERY == FOLD_EVERY - 1:
            _write_part(add_sums(_stream_sums(spark, layers, part)), layers, part, "fold")
        parts.append(part)

    silver = spark.readStream.schema(SILVER_SCHEMA).parquet(layers.stream_silver)
    writer = silver.writeStream.foreachBatch(add).option("checkpointLocation", f"{layers.checkpoints}/daily_sums")
    writer.trigger(availableNow=True).start().awaitTermination()
    return parts


def refresh_gold(spark: SparkSession, work_orders: DataFrame, failures: DataFrame, layers: Layers) -> DataFrame:
    """Bring stored gold up to date with new stream silver; return the rows that changed.

    Only new silver, the sums of the days that it touches and those days' gold are read.  Gold must have
    been written by :func:`write_gold_from_sums`.  ``is_new`` tells which asset-days gold did not have.
    """
    parts = add_stream_silver(spark, layers, work_orders, failures)
    write_gold_sample_csv(read_gold(spark, layers.gold), layers.gold_sample)
    changes = read_if_present(spark, layers.gold_changes) if parts else None
    if changes is None:
        return read_gold(spark, layers.gold).limit(0).withColumn("is_new", F.lit(False))
    rows = changes.where(F.col("part") >= parts[0]).groupBy(*DAY_KEY)
    newest = rows.agg(F.max_by(F.struct(*GOLD_COLUMNS), "part").alias("gold"), F.bool_or("is_new").alias("is_new"))
    return newest.select("gold.*", "is_new")


def build_gold(spark: SparkSession, work_orders: DataFrame, failures: DataFrame, layers: Layers) -> DataFrame:
    """Gold from the silver of both writers, after either was replaced or before the first refresh.

    Batch silver is read in full, stream silver as far as it has not been added yet.
    """
    if read_if_present(spark, layers.batch_silver) is not None:
        store_batch_sums(spark, layers)
    if read_if_present(spark, layers.stream_silver) is not None:
        add_stream_silver(spark, layers)
    return write_gold_from_sums(spark, work_orders, failures, layers)
