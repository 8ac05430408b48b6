import datetime as dt
import os

from pyspark.sql import functions as F

from rigwatch.__main__ import main
from rigwatch.plans import batch
from rigwatch.plans.landing import Landing
from rigwatch.sources.layers import read_gold
from rigwatch.streaming.ingest import kafka_options


def test_ingest_and_refresh(spark, data_dir, scratch):
    landing, lake = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "lake")
    places = ["--landing", landing, "--lake", lake]
    records = Landing(spark, landing).topic_records().withColumn("late", F.col("kafka_ts") >= "2026-02-20")
    assert main(["silver", *places]) == 0
    for late in (False, True):
        records.where(F.col("late") == late).drop("late").write.mode("append").parquet(f"{scratch}/topic")
        assert main(["ingest", "--topic-files", f"{scratch}/topic", "--lake", lake]) == 0
        assert main(["refresh" if late else "gold", *([] if late else ["--all-silver"]), *places]) == 0
    layers, tables = batch.Layers(lake), Landing(spark, landing)
    refreshed = read_gold(spark, layers.gold).collect()
    rebuilt = batch.write_gold_from_all_silver(spark, tables.work_orders(), tables.failures(), layers).collect()
    assert sorted(map(tuple, refreshed), key=str) == sorted(map(tuple, rebuilt), key=str)


def test_both_sinks_start_at_the_same_instant():
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    options = kafka_options("broker:9092", starting_at=start, max_offsets_per_trigger=5, options={"failOnDataLoss": "false"})
    assert options["startingTimestamp"] == "1767225600000" and "startingOffsets" not in options
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == ("5", "false")
    assert kafka_options("broker:9092")["startingTimestamp"] > options["startingTimestamp"]
