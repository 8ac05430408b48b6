"""How quality filters overlap: what each one removes, depending on where it stands in the sequence.

Each document is reduced to the set of filters that it fails.  Documents with the same set behave
alike in every order, so the orders are worked out on one row for each source and set.

The filter for copies fails a document if a document with a smaller id has the same text.  It is a
semi-join of the documents with the first holder of each text, on hash, exact text and smaller id.
Only texts whose hash repeats take part.  The few hashes that hold a large share of all rows are
split over several tasks.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.session import work_folder

#: A hash with more than one in so many rows is split; so there are fewer such hashes than this.
SPLIT_ABOVE = 1000


def later_copies(documents: DataFrame, repeated: DataFrame, rows: int) -> DataFrame:
    """Those of ``documents`` (id, hash, text, ...) whose text a smaller id has too.

    ``repeated`` has the hashes that occur more than once, with their number ``n``, and ``rows`` is the
    number of documents.  Rows without an id are no copies and make none.
    """
    most = max(rows // SPLIT_ABOVE, 1)
    shares = repeated.select("hash", F.ceil(F.col("n") / most).alias("shares"))
    split = F.broadcast(shares.where("shares > 1"))  # fewer than SPLIT_ABOVE rows
    share = F.coalesce(F.pmod(F.xxhash64("id"), F.col("shares")), F.lit(0)).alias("share")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    dealt = documents.join(split, "hash", "left").select(*documents.columns, share)
    suspects = dealt.join(shares.select("hash", every.alias("share")), ["hash", "share"], "left_semi")
    first = suspects.groupBy("hash", "text").agg(F.min("id").alias("first"))
    first = first.join(shares, "hash").select(F.col("hash").alias("hash_"), every.alias("share_"), F.col("text").alias("text_"), "first")
    same = (F.col("hash") == F.col("hash_")) & (F.col("share") == F.col("share_")) & (F.col("text") == F.col("text_"))
    return suspects.join(first, same & (F.col("first") < F.col("id")), "left_semi").drop("share")


def failed_filters(
    documents: DataFrame, filters: dict[str, Column], copies: str, doc_id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """Rows (id, part, failed, n): the letters of the filters that a document fails, in order, and its number of rows.

    ``filters`` maps letters to failure conditions over the columns of ``documents``, null meaning
    passed; ``copies`` is the letter of the filter for copies.  A null text is empty and so is a null part.
    """
    spark = documents.sparkSession
    letters = F.concat(*(F.when(condition, letter).otherwise("") for letter, condition in filters.items()))
    body = F.coalesce(text, F.lit(""))
    own = [F.col(doc_id).alias("id"), F.xxhash64(body).alias("hash"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")]
    folder = work_folder(spark, "filters")
    documents.select(*own, letters.alias("failed")).write.parquet(f"{folder}/failed")
    failed = spark.read.parquet(f"{folder}/failed")
    # Written too, so that Spark knows its size and need not shuffle the texts if it is small.
    failed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    copied = later_copies(documents.select(*own, body.alias("text")), repeated, failed.count())
    marks = copied.select("id", "hash", "part", F.lit("").alias("failed"), F.lit(copies).alias("copy"), F.lit(0).alias("n"))
    rows = failed.withColumns({"copy": F.lit(""), "n": F.lit(1)}).unionByName(marks)
    sets = rows.groupBy("id", "hash", "part").agg(F.max("failed").alias("failed"), F.max("copy").alias("copy"), F.sum("n").alias("n"))
    return sets.select("id", "part", F.concat("failed", "copy").alias("failed"), "n")


def audit_filters(
    documents: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str, doc_id: str = "doc_id", **columns: str
) -> DataFrame:
    """Document counts for each part, order of the filters and step of the order.

    Arguments as for :func:`failed_filters`; ``labels`` has the id and the columns ``quality`` and
    ``toxic``.  Of a part's documents, ``kept`` are left after the step, ``removed`` go at it, ``redundant`` fail
    its filter but went earlier, ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` go
    at it and have that label.  ``shapley`` is what its filter removes in all orders together.

    Repeated rows count each.  A document with several labels has each label that one of them
    gives; rows without an id have none.  Without documents there are no rows.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    sets = failed_filters(documents, filters, copies, doc_id, **columns).join(known, "id", "left").groupBy("part", "failed")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    sets = sets.agg(F.sum("n").alias("n"), total(F.col("quality") == 1).alias("good"), total(F.col("toxic") == 1).alias("toxic"))
    orders = ["".join(order) for order in permutations([*filters, copies])]
    steps = sets.select("*", F.explode(F.split(F.lit(",".join(orders)), ",")).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.length("filter_order"))).alias("step"))
    letter, before = F.expr("substring(filter_order, step, 1)"), F.expr("left(filter_order, step - 1)")
    passed = F.call_function("translate", before, F.col("failed"), F.lit(""))
    steps = steps.withColumns({"fails": F.contains("failed", letter), "gone": passed != before})
    here = F.col("fails") & ~F.col("gone")
    count = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~F.col("fails") & ~F.col("gone")).alias("kept"),
        count(here).alias("removed"),
        count(F.col("fails") & F.col("gone")).alias("redundant"),
        count(F.col("failed") == letter).alias("unique_fails"),
        count(here, "good").alias("good_lost"),
        count(here, "toxic").alias("toxic_lost"),
        # Each filter of a failed set is the first of them in the same number of orders.
        F.sum(F.when(F.col("fails"), F.col("n") * (F.lit(len(orders)) / F.length("failed")).cast("long")).otherwise(0)).alias("shapley"),
    )
