"""Batch jobs: silver, gold and its sample, the quality gate, and the serving loads.

Each job writes its layer in full (overwrite) and hands back a DataFrame that reads
what was written, so later steps start from the committed files rather than from a
recomputed lineage.  The gate reads silver and gold without changing them.  Gold is
written before it is checked: the gate protects the serving table, and a failed gate
leaves that table exactly as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from rigwatch.operators.cleaning import build_batch_silver
from rigwatch.operators.kpis import compute_gold
from rigwatch.operators.quality import GateResult, QualityGateFailed, Rule, quality_gate, validate_gold
from rigwatch.operators.serving_types import normalize_serving_types
from rigwatch.schemas import GOLD_SCHEMA
from rigwatch.sources.layers import by_date, read_gold, read_silver, write_gold_sample_csv, write_parquet
from rigwatch.sources.maintenance import read_failures_json, read_work_orders_csv
from rigwatch.sources.serving import ServingTarget, read_serving_table, write_serving_table
from rigwatch.sources.telemetry import read_telemetry_jsonl

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layers:
    """Folder layout of the layers under one root.

    Batch and stream silver are separate folders: the stream writer's folder is read
    through its commit log, and the batch writer replaces only its own folder.
    """

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._at("bronze")

    @property
    def batch_silver(self) -> str:
        return self._at("silver", "batch")

    @property
    def stream_silver(self) -> str:
        return self._at("silver", "stream")

    @property
    def gold(self) -> str:
        return self._at("gold", "kpis_by_asset_day")

    @property
    def gold_sample(self) -> str:
        return self._at("gold", "kpis_by_asset_day_sample")

    @property
    def merged(self) -> str:
        return self._at("merged")

    @property
    def daily_sums(self) -> str:
        return self._at("state", "daily_sums")

    @property
    def gold_changes(self) -> str:
        return self._at("state", "gold_changes")

    @property
    def checkpoints(self) -> str:
        return self._at("checkpoints")


def write_batch_silver(spark: SparkSession, lines: DataFrame, layers: Layers, partition_by_date: bool = False) -> DataFrame:
    """Clean and dedup telemetry lines, replace batch silver in full, return it as written.

    With ``partition_by_date`` each UTC day has files of its own.  Spark sizes them: small days
    take one task each, and a large one is split.
    """
    silver = build_batch_silver(lines)
    if partition_by_date:
        write_parquet(by_date(silver).hint("rebalance", "event_date"), layers.batch_silver, ["event_date"])
    else:
        write_parquet(silver, layers.batch_silver)
    return spark.read.parquet(layers.batch_silver)


def write_gold(
    spark: SparkSession,
    silver: DataFrame,
    work_orders: DataFrame,
    failures: DataFrame,
    layers: Layers,
    partition_by_date: bool = False,
) -> DataFrame:
    """Compute gold, replace it and its CSV sample in full, return gold as written.

    ``partition_by_date`` lays gold out by ``event_date`` so date filters prune files.
    Rows are first hash-partitioned on the date, so each day is written by one task as
    one file (a day holds one row per asset, bounded by the fleet) instead of one file
    per writer task and day.
    """
    gold = compute_gold(silver, work_orders, failures)
    if partition_by_date:
        write_parquet(gold.repartition("event_date"), layers.gold, ["event_date"])
    else:
        write_parquet(gold, layers.gold)
    written = read_gold(spark, layers.gold)
    write_gold_sample_csv(written, layers.gold_sample)
    return written


def write_gold_from_all_silver(
    spark: SparkSession, work_orders: DataFrame, failures: DataFrame, layers: Layers, partition_by_date: bool = False
) -> DataFrame:
    """Rebuild gold and its sample from the committed silver of both writers.

    The silver rows are the bag union of batch and stream silver, so a reading held by
    both counts twice.  Fails when neither writer has output.
    """
    silver = read_silver(spark, layers.batch_silver, layers.stream_silver)
    return write_gold(spark, silver, work_orders, failures, layers, partition_by_date)


def run_quality_gate(
    spark: SparkSession,
    layers: Layers,
    rules: list[Rule],
    as_of: dt.datetime | str | None = None,
    raise_on_failure: bool = False,
) -> GateResult:
    """Check batch silver and gold as written; with ``raise_on_failure`` a failed check raises."""
    silver = spark.read.parquet(layers.batch_silver)
    gold = read_gold(spark, layers.gold)
    result = quality_gate(silver, gold, rules, as_of)
    if raise_on_failure and not result.passed:
        raise QualityGateFailed(result)
    return result


def publish_checked_kpis(
    spark: SparkSession,
    lines: DataFrame,
    work_orders: DataFrame,
    failures: DataFrame,
    rules: list[Rule],
    layers: Layers,
    target: ServingTarget,
    as_of: dt.datetime | str | None = None,
    raise_on_failure: bool = False,
) -> GateResult:
    """Raw telemetry to silver, then gold and its sample, then the gate; publish gold only if it passes."""
    silver = write_batch_silver(spark, lines, layers)
    gold = write_gold(spark, silver, work_orders, failures, layers)
    result = quality_gate(silver, gold, rules, as_of)
    if result.passed:
        write_serving_table(gold, target)
    elif raise_on_failure:
        raise QualityGateFailed(result)
    return result


def publish_from_files(
    spark: SparkSession,
    telemetry: str,
    work_orders: str,
    failures: str,
    rules: list[Rule],
    layers: Layers,
    target: ServingTarget,
    as_of: dt.datetime | str | None = None,
    raise_on_failure: bool = False,
) -> GateResult:
    """:func:`publish_checked_kpis` from the raw exports: JSON lines in file order, CSV and JSON arrays."""
    lines = read_telemetry_jsonl(spark, telemetry, number_lines=True)
    orders, failed = read_work_orders_csv(spark, work_orders), read_failures_json(spark, failures)
    return publish_checked_kpis(spark, lines, orders, failed, rules, layers, target, as_of, raise_on_failure)


def load_serving_table(text_rows: DataFrame, target: ServingTarget) -> int:
    """Cast text KPI rows leniently and replace the serving table with them; no gate runs.

    Returns the number of rows the table holds after the load.
    """
    return write_serving_table(normalize_serving_types(text_rows), target)


def check_serving_upload(text_rows: DataFrame) -> GateResult:
    """The gold checks on cast upload rows, reported under dataset ``serving_upload``."""
    report = validate_gold(normalize_serving_types(text_rows), "serving_upload")
    rows = report.collect()
    spark = text_rows.sparkSession
    return GateResult(spark.createDataFrame(rows, report.schema), all(r["passed"] for r in rows))


def load_serving_table_checked(
    text_rows: DataFrame, target: ServingTarget, raise_on_failure: bool = False
) -> GateResult:
    """Check the upload first; replace the serving table only when both checks pass."""
    result = check_serving_upload(text_rows)
    if result.passed:
        load_serving_table(text_rows, target)
    elif raise_on_failure:
        raise QualityGateFailed(result)
    return result


def _log_if_unreachable(error: Exception) -> None:
    """Log that a table is missing or its database can't be reached; raise any other error again."""
    missing = isinstance(error, PySparkException) and error.getCondition() in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}
    if not missing and "java.sql.SQL" not in str(error):
        raise error
    LOG.warning("KPI source not available: %s", str(error).splitlines()[0])


def read_kpis_with_fallback(
    spark: SparkSession, target: ServingTarget | None, gold_path: str | None
) -> tuple[str, DataFrame]:
    """The dashboard's feed: served KPIs; if unreachable or empty, gold files; else no data.

    Returns the source used (``served``, ``gold`` or ``none``) and its rows; ``none``
    comes with an empty frame of the gold schema.
    """
    if target is not None:
        try:
            served = read_serving_table(spark, target)
            if not served.isEmpty():
                return "served", served
        except (PySparkException, Py4JJavaError) as error:
            _log_if_unreachable(error)
    if gold_path is not None:
        try:
            gold = read_gold(spark, gold_path)
            if not gold.isEmpty():
                return "gold", gold
        except (PySparkException, Py4JJavaError) as error:
            _log_if_unreachable(error)
    return "none", spark.createDataFrame([], GOLD_SCHEMA)


__all__ = [
    "Layers",
    "check_serving_upload",
    "load_serving_table",
    "load_serving_table_checked",
    "publish_checked_kpis",
    "publish_from_files",
    "read_kpis_with_fallback",
    "read_silver",
    "run_quality_gate",
    "write_batch_silver",
    "write_gold",
    "write_gold_from_all_silver",
]
