"""Maintenance sources: the work-order CSV export and the failure log (a JSON array)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions import nan_to_null, parse_event_time, strip_whitespace
from rigwatch.schemas import FAILURE_TEXT_SCHEMA, WORK_ORDER_COLUMNS


def _as_double(df: DataFrame, name: str) -> F.Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return nan_to_null(strip_whitespace(name).try_cast("double"))
    return nan_to_null(F.col(name).cast("double"))


def _as_instant(df: DataFrame, name: str) -> F.Column:
    if isinstance(df.schema[name].dataType, T.TimestampType):
        return F.col(name)
    return parse_event_time(name)


def parse_work_orders(raw: DataFrame) -> DataFrame:
    """Work orders with start and end parsed to UTC instants and downtime as a double.

    Ids, assets and issue codes stay as stored; bad times become null and the row stays;
    NaN downtime is null; an end before its start is kept.
    """
    return raw.select(
        "work_order_id",
        "asset_id",
        _as_instant(raw, "start_ts").alias("start_ts"),
        _as_instant(raw, "end_ts").alias("end_ts"),
        "issue_code",
        _as_double(raw, "downtime_minutes").alias("downtime_minutes"),
    )


def read_work_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the work-order CSV export by header name, then parse it.

    Every column is read as text and bound by its header, so an export with reordered
    columns gives the same rows.  Quotes follow RFC 4180 (a doubled quote inside a
    quoted field), and quoted fields may span lines.  A row with fewer or more fields than the
    header makes the read fail, as a file that was cut off would otherwise lose data.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    missing = [c for c in WORK_ORDER_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"work-order export lacks columns {missing}")
    return parse_work_orders(raw.select(*WORK_ORDER_COLUMNS))


def parse_failures(raw: DataFrame) -> DataFrame:
    """Failures with the failure time parsed to a UTC instant; other columns as stored."""
    return raw.select("asset_id", _as_instant(raw, "failure_ts").alias("failure_ts"), "failure_type")


def read_failures_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the failure log, a JSON array of objects per file, one row per element.

    ``multiLine`` makes the reader parse each file as one JSON document, so an indented
    array yields its elements rather than one row per text line.  Each file is read by
    one task; a large log should arrive as many files.  A file that is no whole JSON
    document, or holds a value of another type, makes the read fail.
    """
    raw = (
        spark.read.schema(FAILURE_TEXT_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .json(path)
    )
    return parse_failures(raw)
