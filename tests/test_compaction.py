from collections import Counter

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from rigwatch.streaming.compaction import CompactedLayer


def rows(df):
    return Counter(map(tuple, df.select("n", "day").collect()))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_rows_stay_the_same_in_fewer_files(spark, scratch, monkeypatch, partition_by):
    layer = CompactedLayer(f"{scratch}/layer", f"{scratch}/merged")

    def arrive(numbers):
        spark.createDataFrame([(n, "ab"[n % 2]) for n in numbers], "n long, day string").repartition(4).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema("n long, day string").parquet(f"{scratch}/in")
        writer = source.writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
        writer = writer.partitionBy(partition_by) if partition_by else writer
        writer.format("parquet").start(layer.layer).awaitTermination()

    arrive(range(20))
    arrive([3, 3, 4, 50])
    expected = Counter((n, "ab"[n % 2]) for n in [*range(20), 3, 3, 4, 50])
    assert rows(layer.read(spark)) == expected
    files = len(layer.small_files(spark))
    write = DataFrameWriter.parquet

    def interrupted(self, path, *args, **options):
        if path.endswith("/listed"):
            raise RuntimeError("the test stops the job here")
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", interrupted)
    with pytest.raises(RuntimeError):
        layer.compact(spark, partition_by)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert rows(layer.read(spark)) == expected
    assert layer.compact(spark, partition_by) == files and layer.compact(spark, partition_by) == 0
    assert rows(layer.read(spark)) == expected and len(layer.read(spark).inputFiles()) <= 2 < files
    arrive([7, 60])
    expected += Counter([(7, "b"), (60, "a")])
    assert rows(layer.read(spark)) == expected
    assert layer.compact(spark, partition_by) > 1
    assert rows(layer.read(spark)) == expected and layer.small_files(spark) == []
