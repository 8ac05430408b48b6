"""Prepares a corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, folder), where the folder holds the tables ``documents``,
``labels`` and ``benchmark``, and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm import byte_bpe, queries
from rigwatch.llm.decontamination import remove_contaminated
from rigwatch.llm.line_dedup import drop_common_lines
from rigwatch.llm.quality import keep_good
from rigwatch.llm.simhash import keep_one_of_each
from rigwatch.session import work_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity is within their language's limit."""
    return keep_good(docs, queries.trusted_documents(spark, folder))


def common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    kept = drop_common_lines(docs, min_documents=10)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, queries.read(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    ranks = queries.share_ranks(spark)
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.round_trip("text", ranks).alias("found"))
    text = F.col("found.bytes").cast("string").alias("text")
    return encoded.select("doc_id", "lang", "source", "found.ids", F.size("found.ids").alias("n_tokens"), text)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", common_lines),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = queries.read(spark, folder, "documents")
    written = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
