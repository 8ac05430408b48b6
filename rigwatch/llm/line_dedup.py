"""Removal of lines that many documents share, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.names import fresh_name

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hashes(text: Column, min_length: int) -> Column:
    """128 bits of each line's key; null for a line that is too short to go.

    The text's UTF-8 bytes are lower-cased as if each were a Latin-1 character, all at once.  That
    changes some first bytes of longer characters too, but different characters stay different, as
    the number of bytes that follow tells them apart.
    """
    lowered = F.lower(F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1"))
    trimmed = lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    hashed = lambda key: F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))
    return F.zip_with(_lines(lowered), _lines(text), lambda low, line: F.when(F.length(trimmed(line)) >= min_length, hashed(trimmed(low))))


def drop_common_lines(documents: DataFrame, text: str = "text", min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """The documents without the lines found in at least ``min_documents`` of them.

    Lines are compared without white space at their ends and with A-Z lower-cased; keys of
    fewer than ``min_length`` characters never go.  A common line goes wherever it occurs, and
    the other lines stay in order.  All columns are kept; ``n_lines``, the number before
    dropping, and ``n_dropped`` are added, in place of columns with those names.

    Every row is a document of its own, whatever its other columns hold.  A null or empty text
    is one empty line; a text stays null.

    Each document's different keys are counted, so a line is one row for each task before the
    shuffle.  Only hashes are compared.  The places of common lines then return to their text,
    which is cut again and put together from the other places.
    """
    names = [fresh_name(name, documents.columns) for name in ("text_key", "dropped_at")]
    text_key, dropped_at = names
    read = documents.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    hashes = _line_hashes(F.col("text"), min_length)
    common = (
        read.select(F.explode(F.array_distinct(hashes)).alias("line"))
        .where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_documents)
        .select("line")
    )
    lines = read.select(key.alias(text_key), F.posexplode(hashes).alias("at", "line")).where(F.col("line").isNotNull())
    dropped = lines.join(common, "line").groupBy(text_key).agg(F.collect_set("at").alias(dropped_at))
    own_key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), F.col(text)).alias("b"))
    joined = documents.withColumn(text_key, own_key).join(dropped, text_key, "left")
    cut = _lines(F.col(text))
    kept_at = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), F.col(dropped_at))
    kept = F.array_join(F.transform(kept_at, lambda at: F.get(cut, at)), "\n")
    return joined.withColumns(
        {
            text: F.when(F.col(dropped_at).isNull(), F.col(text)).otherwise(kept),
            "n_lines": F.size(cut).cast("long"),
            "n_dropped": F.coalesce(F.size(dropped_at), F.lit(0)).cast("long"),
        }
    ).drop(*names)
