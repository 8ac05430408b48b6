"""Telemetry sources: the JSON-lines file and the payloads of the telemetry topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.functions import parse_event_time
from rigwatch.schemas import MEASURE_COLUMNS, READING_COLUMNS, READING_SCHEMA, TELEMETRY_LINE_SCHEMA


# Text members are parsed as variants, which keep their JSON type.
_MEMBERS = ", ".join(f"{c}: {'double' if c in MEASURE_COLUMNS else 'variant'}" for c in READING_COLUMNS)
_PAYLOAD = f"reading struct<{_MEMBERS}>, end boolean"


def read_telemetry_jsonl(spark: SparkSession, path: str, number_lines: bool = False) -> DataFrame:
    """Read a telemetry JSON-lines file (or a folder of them) with the fixed reading schema.

    Fields bind by name and nothing is inferred, trimmed, cast or dropped: ``event_ts``
    stays text, NaN stays NaN.  ``line_no`` is the line's position as the writer
    recorded it, which keep-first steps use as file order.  With ``number_lines`` the
    position is computed from the files instead (see :func:`number_lines_in_file_order`).
    A missing path is an error, and so is a line that is broken or holds a value of another
    type: the read fails rather than lose it.  The file is split across tasks like any JSON-lines input.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if not number_lines:
        return reader.schema(TELEMETRY_LINE_SCHEMA).json(path)
    return number_lines_in_file_order(reader.schema(READING_SCHEMA).json(path)).select(
        "line_no", *READING_COLUMNS
    )


def number_lines_in_file_order(df: DataFrame) -> DataFrame:
    """Add ``line_no``: 1-based position of each row across the files, in path then file order.

    Spark reads a file as byte-range splits, and within one split rows keep file order,
    so a row's position is the rows of all earlier splits plus its index in its own
    split.  Only a count per split (one row per split, metadata-sized) is gathered and
    accumulated; rows are never funnelled through one task.  The row index comes from
    ``monotonically_increasing_id``, which is consecutive within a task for a given
    input, so a retried task numbers its rows the same way.  The files are scanned
    twice: once to count the splits, once to number the rows.  The counts are sent to the
    rows, which stay where they are read.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    splits = tagged.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
    in_order = Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_split", "_first_id", F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), ["_file", "_split"])
    line_no = F.col("_before") + (F.col("_row_id") - F.col("_first_id")) + 1
    return numbered.withColumn("line_no", line_no.cast("bigint")).drop("_file", "_split", "_row_id", "_first_id", "_before")


def decode_telemetry(records: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "msg_offset")) -> DataFrame:
    """Decode topic records: UTF-8 JSON payload bytes into the nine reading fields.

    A payload that is not exactly one JSON object gives an all-null reading and the row stays.
    A member of the wrong JSON type (``"71.5"`` for a double, ``17`` for a text) nulls that
    field only, and so does an infinite number; unknown members are ignored; the NaN literal
    stays NaN.  ``keep`` names record
    columns carried in front of the reading (the partition and offset by default).
    Works the same on a batch or a streaming DataFrame.
    """
    return _parsed(records, keep).select(*keep, *[_field(c) for c in READING_COLUMNS])


def _parsed(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The kept columns with the payload's members in ``_reading``, null if it isn't one JSON object."""
    text = F.col("value").cast("string")
    # The parser stops after the first value; a member behind the payload shows that it was whole.
    # Text that adds members of its own is no element of a list, and several values are no member.
    within = lambda before, after, schema: F.from_json(F.concat(F.lit(before), text, F.lit(after)), schema, {"allowSingleQuotes": "false"})
    member, element = within('{"reading":', ',"end":true}', _PAYLOAD), within('{"list":[', '],"end":true}', "end boolean")
    parsed = records.select(*[F.col(c) for c in keep], text.alias("_text"), member.alias("_payload"), element["end"].alias("_whole"))
    return parsed.withColumn("_reading", F.when(F.col("_payload.end") & F.col("_whole"), F.col("_payload.reading")))


def unusable_records(records: DataFrame) -> DataFrame:
    """The topic records that can never reach gold, as stored, with the first ``reason`` that applies.

    ``payload``: no value, or not exactly one JSON object; ``asset_id``: no asset id as text;
    ``event_ts``: no reading time that can be parsed.
    """
    reason = (
        F.when(F.col("_reading").isNull(), "payload")
        .when(_field("asset_id").isNull(), "asset_id")
        .when(parse_event_time(_field("event_ts")).isNull(), "event_ts")
    )
    kept = ("kafka_partition", "msg_offset", "kafka_ts", "value")
    judged = _parsed(records, kept).select("kafka_partition", "msg_offset", "kafka_ts", reason.alias("reason"), "value")
    return judged.where("reason IS NOT NULL")


def _field(name: str) -> F.Column:
    value = F.col("_reading")[name]
    if name not in MEASURE_COLUMNS:
        is_text = F.schema_of_variant(value) == "STRING"
        return F.when(is_text, F.try_variant_get(value, "$", "string")).alias(name)
    # Spark reads the JSON string "NaN" into a double field as a number; a string member must
    # null the field, so the rare NaN is checked against the raw payload.
    quoted = F.col("_text").rlike(rf'"{name}"\s*:\s*"')
    infinite = F.abs(value) == F.lit(float("inf"))
    return F.when(infinite | (F.isnan(value) & quoted), F.lit(None).cast("double")).otherwise(value).alias(name)
