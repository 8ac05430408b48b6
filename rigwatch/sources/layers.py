"""The silver and gold layers at rest (Parquet), and the gold CSV sample.

Batch silver and stream silver live in separate folders.  A streaming file sink
records its committed files in ``_spark_metadata`` and Spark's reader honours that
log, so reading the stream folder never picks up files of unfinished batches; the
batch writer commits through the output committer.  Readers of "all silver" take
the bag union of the two, aligned by column name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rigwatch.functions import utc_date, within_dates
from rigwatch.schemas import DAY_KEY, GOLD_COLUMNS, GOLD_SCHEMA, SILVER_COLUMNS

GOLD_SAMPLE_ROWS = 20


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the folder's content in full with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_present(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def union_silver(batch: DataFrame | None, stream: DataFrame | None) -> DataFrame:
    """Bag union of batch and stream silver by column name; nothing is deduplicated."""
    parts = [p.select(*SILVER_COLUMNS) for p in (batch, stream) if p is not None]
    if not parts:
        raise FileNotFoundError("no silver exists: neither the batch nor the stream writer has output")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def by_date(silver: DataFrame) -> DataFrame:
    """Silver with its UTC day as ``event_date``, the column that silver can be partitioned by."""
    return silver.withColumn("event_date", utc_date("event_ts"))


def _of_days(silver: DataFrame | None, first: dt.date | str | None, last: dt.date | str | None) -> DataFrame | None:
    if silver is None or first is last is None:
        return silver
    day = F.col("event_date") if "event_date" in silver.columns else utc_date("event_ts")
    return within_dates(silver, day, first, last)


def read_silver(
    spark: SparkSession,
    batch_path: str | None,
    stream_path: str | None,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """All committed silver from both writers; an error when neither has any.

    Inclusive bounds on the UTC day select readings; of silver that is partitioned by date, only
    those days' files are read.
    """
    parts = (read_if_present(spark, path) for path in (batch_path, stream_path))
    return union_silver(*(_of_days(part, first, last) for part in parts))


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Gold as written; a missing path is an error."""
    return spark.read.parquet(path).select(*GOLD_COLUMNS)


def gold_sample(gold: DataFrame, rows: int = GOLD_SAMPLE_ROWS) -> DataFrame:
    """The first rows of gold in key order (asset_id in binary order, then day).

    ``orderBy`` followed by ``limit`` plans as a top-k per task and a final merge, never
    a global sort of gold.
    """
    return gold.orderBy(*DAY_KEY).limit(rows).select(*GOLD_COLUMNS)


def write_gold_sample_csv(gold: DataFrame, path: str, rows: int = GOLD_SAMPLE_ROWS) -> DataFrame:
    """Replace the CSV sample: one file, one header line, dates as YYYY-MM-DD."""
    sample = gold_sample(gold, rows)
    (
        sample.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return sample


def read_gold_sample_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a gold CSV sample back with the gold types; the header must name the gold columns."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .schema(GOLD_SCHEMA)
        .csv(path)
        .orderBy(*DAY_KEY)
    )
