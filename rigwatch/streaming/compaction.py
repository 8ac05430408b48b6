"""Few large files instead of the many small ones that a stream leaves.

The stream's own folder stays as it is, so that the stream and its checkpoints know nothing of
this.  A compaction merges the files that none has merged before into a folder of its own and then
lists them as merged, in one file.  Readers take the merged rows and the files that are not
listed.  So a compaction that fails half way changes nothing, and rows are always there once.

Merged originals are no longer read.  A retention job may remove them once no stream or running
query reads the folder.  Run one compaction of a layer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rigwatch.sources.layers import read_if_present


@dataclass(frozen=True)
class CompactedLayer:
    """A streamed layer and the folder that holds its merged files."""

    layer: str
    merged: str

    def _listed(self, spark: SparkSession) -> DataFrame | None:
        return read_if_present(spark, f"{self.merged}/listed")

    def small_files(self, spark: SparkSession) -> list[str]:
        """The committed files that are not merged yet.  Spark's reader keeps such a list of all files too."""
        files, listed = spark.read.parquet(self.layer).inputFiles(), self._listed(spark)
        merged = set() if listed is None else {row["file"] for row in listed.select("file").collect()}
        return sorted(set(files) - merged)

    def _read_small(self, spark: SparkSession, files: list[str]) -> DataFrame:
        schema = spark.read.parquet(self.layer).schema
        return spark.read.schema(schema).option("basePath", self.layer).parquet(*files)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the layer, from merged files where there are any."""
        small, listed = self.small_files(spark), self._listed(spark)
        if listed is None:
            return spark.read.parquet(self.layer)
        runs = [row["run"] for row in listed.select("run").distinct().collect()]
        folders = (f"{self.merged}/data/compaction={run}" for run in runs)
        rows = spark.read.option("basePath", f"{self.merged}/data").parquet(*folders).drop("compaction")
        return rows.unionByName(self._read_small(spark, small)) if small else rows

    def compact(self, spark: SparkSession, partition_by: str | None = None) -> int:
        """Merge the small files into files of the size that Spark aims at; return how many were merged.

        ``partition_by`` names the column by which the layer is partitioned, if it is.
        """
        small = self.small_files(spark)
        if len(small) < 2:
            return 0
        run = uuid.uuid4().hex
        rows = self._read_small(spark, small).hint("rebalance", *([partition_by] if partition_by else []))
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(f"{self.merged}/data/compaction={run}")
        listed = spark.createDataFrame([(run, file) for file in small], "run string, file string")
        listed.coalesce(1).write.mode("append").parquet(f"{self.merged}/listed")
        return len(small)
