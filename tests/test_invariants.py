import os

import pytest
from pyspark.sql import functions as F

from rigwatch.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gold_keys_are_unique_and_count_every_keyed_silver_row(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    gold = jobs.gold_kpis(spark, folder)
    silver = jobs.silver_batch(spark, folder)
    assert gold.count() == gold.dropDuplicates(["asset_id", "event_date"]).count()
    keyed = silver.where(F.col("asset_id").isNotNull() & F.col("event_ts").isNotNull()).count()
    assert gold.agg(F.sum("total_events")).first()[0] == keyed
    assert gold.where((F.col("availability_pct") < 0) | (F.col("availability_pct") > 100)).count() == 0


def test_batch_silver_is_unique_on_its_key_and_stable_across_runs(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first = jobs.silver_batch(spark, folder)
    second = jobs.silver_batch(spark, folder)
    assert first.count() == first.dropDuplicates(["asset_id", "event_ts"]).count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
