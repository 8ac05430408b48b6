"""The landing folder: raw inputs exported as Parquet tables, one folder entry per table.

``telemetry_readings`` holds one row per line of the telemetry file with its
``line_no``; ``telemetry_messages`` one row per broker record of the telemetry topic;
``work_orders`` and ``failure_events`` the maintenance exports (times as text);
``kpi_upload`` text KPI rows handed to the serving loader; ``dq_expectations`` the
declared quality rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rigwatch.schemas import READING_COLUMNS
from rigwatch.sources.maintenance import parse_failures, parse_work_orders


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def telemetry_lines(self) -> DataFrame:
        return self.table("telemetry_readings").select("line_no", *READING_COLUMNS)

    def topic_records(self) -> DataFrame:
        return self.table("telemetry_messages")

    def work_orders(self) -> DataFrame:
        return parse_work_orders(self.table("work_orders"))

    def failures(self) -> DataFrame:
        return parse_failures(self.table("failure_events"))

    def kpi_upload(self) -> DataFrame:
        return self.table("kpi_upload")

    def expectations(self) -> DataFrame:
        return self.table("dq_expectations")
