"""Schemas of every layer, fixed at each reader so nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one telemetry reading, as sent on the topic and in the line file.
READING_FIELDS = [
    T.StructField("asset_id", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("vibration_mm_s", T.DoubleType()),
    T.StructField("pressure_kpa", T.DoubleType()),
    T.StructField("production_rate_bbl_hr", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("unit_temperature", T.StringType()),
    T.StructField("unit_pressure", T.StringType()),
]
READING_COLUMNS = [f.name for f in READING_FIELDS]
MEASURE_COLUMNS = ["temperature_c", "vibration_mm_s", "pressure_kpa", "production_rate_bbl_hr"]

# Payload schema of a topic record and row schema of bronze.
READING_SCHEMA = T.StructType(READING_FIELDS)

# A line of the telemetry file: its position plus the reading.
TELEMETRY_LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + READING_FIELDS)

# Silver readings: the reading with a parsed instant.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
    + READING_FIELDS[2:]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# A broker record, as a Kafka source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Work orders and failures as exported: every column text except stated downtime.
WORK_ORDER_COLUMNS = ["work_order_id", "asset_id", "start_ts", "end_ts", "issue_code", "downtime_minutes"]
WORK_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("work_order_id", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("issue_code", T.StringType()),
        T.StructField("downtime_minutes", T.DoubleType()),
    ]
)
FAILURE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("failure_ts", T.StringType()),
        T.StructField("failure_type", T.StringType()),
    ]
)
FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("failure_ts", T.TimestampType()),
        T.StructField("failure_type", T.StringType()),
    ]
)

# Gold: daily KPIs per asset, in published column order.
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("mtbf_minutes", T.DoubleType()),
        T.StructField("mttr_minutes", T.DoubleType()),
        T.StructField("downtime_minutes", T.DoubleType()),
        T.StructField("availability_pct", T.DoubleType()),
        T.StructField("production_loss_bbl", T.DoubleType()),
        T.StructField("repair_count", T.LongType()),
        T.StructField("failure_count", T.LongType()),
        T.StructField("total_events", T.LongType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
GOLD_MEASURES = ["mtbf_minutes", "mttr_minutes", "downtime_minutes", "availability_pct", "production_loss_bbl"]
GOLD_COUNTS = ["repair_count", "failure_count", "total_events"]
DAY_KEY = ["asset_id", "event_date"]
READING_KEY = ["asset_id", "event_ts"]

# One row per quality check.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
