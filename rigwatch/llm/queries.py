"""The operators with production settings over a folder of Parquet tables, each as (spark, folder).

Tables: ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).  Texts come back as
SHA-256 digests where the whole text would only repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm import byte_bpe
from rigwatch.llm.decontamination import benchmark_overlap
from rigwatch.llm.filter_audit import audit_filters
from rigwatch.llm.language_id import UNKNOWN, identify_language, language_profiles
from rigwatch.llm.line_dedup import drop_common_lines
from rigwatch.llm.nearest import nearest_neighbours
from rigwatch.llm.personal_data import PATTERNS, find_personal_data
from rigwatch.llm.quality import score_quality
from rigwatch.llm.simhash import near_duplicates
from rigwatch.llm.substring_dedup import remove_repeats
from rigwatch.llm.toxicity import learn_toxicity, toxicity
from rigwatch.llm.url_filter import filter_urls
from rigwatch.llm.whitening import whiten

#: Long texts make Spark's usual Arrow batches (64 MB) heavy for executors with little memory.
BATCH_BYTES = 8 << 20
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder.  From then on, the session sends rows to Python in batches of up to ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("binary"), F.lit(b"")), 256)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def share_ranks(spark: SparkSession) -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's overlap with the benchmark in windows of ten words."""
    found = read(spark, folder, "documents").select("doc_id", benchmark_overlap(read(spark, folder, "benchmark")).alias("overlap"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        _digest(F.array_join("overlap.items", ",")).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.longest_words",
        "overlap.longest_at",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats runs of twenty words from earlier ones."""
    kept = remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules for each page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and what they decode to."""
    ranks = share_ranks(spark)
    encoded = read(spark, folder, "documents").select("doc_id", byte_bpe.round_trip("text", ranks).alias("found"))
    return encoded.select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are found in ten or more documents, and what is left."""
    kept = drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    is_base = lambda span: span["kind"].isin(*PATTERNS)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("personal_data", lambda span: span["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).alias(kind) for kind in PATTERNS]
    counts = [(F.size(kinds) - without).cast("long").alias(f"n_{kind}") for kind, without in zip(PATTERNS, counts, strict=True)]
    return found.select(
        "doc_id", *counts, _digest(listed(F.filter("personal_data", is_base))).alias("base_sha256"), listed(F.col("personal_data")).alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies, for shingles of four words and four bits."""
    found = near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents; the others are held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = documents.withColumn("found", identify_language("text", language_profiles(documents.where(~held_out))))
    lang = F.coalesce("found.lang", F.lit(UNKNOWN))
    return found.select("doc_id", held_out.alias("held_out"), lang.alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity, and whether that is within the limit of its language."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = score_quality(documents, trusted_documents(spark, folder))
    return scored.select("doc_id", "lang", "quality.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five common quality filters remove in every order, for each source.

    A: under 50 words; B: under 65 % different words; C: over 5 % capitals; D: symbols of markup or
    code; E: copies of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, folder, "documents").select("doc_id", "source", text.alias("text"))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    documents = documents.withColumns({"words": F.size(words), "different": F.size(F.array_distinct(words))})
    filters = {
        "A": F.col("words") < 50,
        "B": 100 * F.col("different") < 65 * F.col("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    return audit_filters(documents, read(spark, folder, "labels"), filters, copies="E")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's components along the 32 strongest axes, scaled to variance one, a row for each.

    ``deviation`` is null where it is too large for a long.
    """
    white = whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    rows = white.select("*", F.posexplode(F.arrays_zip(F.col("whitened").alias("w"), F.col("explained").alias("e"))).alias("place", "at"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.col("n").cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("at.w").alias("whitened"),
        F.col("at.e").alias("explained"),
        "identity_error",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels of two thirds of the documents; the others are held out."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learnt = learn_toxicity(documents, read(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", learnt).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
