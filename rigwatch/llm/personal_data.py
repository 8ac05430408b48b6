"""Personal data in texts: patterns first, then words that give away what the patterns found.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Each different
value is a protected entity.  A word that stands near an entity, in its line or the one above or
below, tells about it as much as their pointwise mutual information over all lines of the
corpus; if that reaches a share of the entity's own information content, reading the word is
nearly as good as reading the value, and the word is found as well.  Few observations must
agree more closely than many, so that chance doesn't pass for disclosure.  Only DataFrame
operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.names import fresh_name

#: By kind, in the order of output.  A match takes as much as it can and is never retried
#: shorter; possessive quantifiers keep long runs of digits or letters cheap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What every text with a valid match has; cheaper to look for.
SIGNS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
TERM = "term"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: Column, valid) -> Column:
    """Spans of the valid matches, from the matches and what stands between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["match"].alias("value"))
        more = F.when(part["match"].isNotNull() & valid(part["match"]), F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], more).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, begin, add, lambda state: state["spans"])


def pattern_spans(text: Column) -> Column:
    """The pattern matches of a text by kind, then start; ends are exclusive, both count characters."""
    each = [
        F.when(text.rlike(SIGNS[kind]), _spans(text, kind, F.lit(pattern), lambda match, kind=kind: _is_valid(kind, match)))
        for kind, pattern in PATTERNS.items()
    ]
    return F.flatten(F.array(*(F.coalesce(found, F.array().cast(_SPANS)) for found in each)))


def _words(line: Column) -> Column:
    return F.array_distinct(F.split(F.lower(line), r"[^\p{L}]+"))


def revealing_words(texts: DataFrame, found: DataFrame, disclosure: float, doubt: float, min_length: int) -> DataFrame:
    """Rows (entity, word): words that give an entity away.

    ``texts`` has the column ``text``, ``found`` the same with its non-empty ``spans``.
    """
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line"))
    entity = F.explode(F.array_distinct(F.transform("spans", lambda span: F.lower(span["value"])))).alias("entity")
    # A value never crosses lines.  Each line is taken with its neighbours, and counted each time that it occurs.
    parts = F.split("text", "\n")
    around = F.arrays_zip(parts.alias("line"), F.concat(F.array(F.lit("")), parts).alias("above"), F.slice(parts, 2, F.size(parts)).alias("below"))
    held = found.select(F.xxhash64("text").alias("key"), "text", entity).select("key", "entity", F.posexplode(around).alias("at", "near"))
    held = held.where(F.col("near.line").isNotNull() & F.contains(F.lower(F.concat_ws("\n", "near.above", "near.line", "near.below")), F.col("entity")))
    entities = held.groupBy("entity").agg(F.count("*").alias("n_entity"))
    rest = F.replace(F.lower("near.line"), F.col("entity"), F.lit(" "))
    both = held.select("entity", F.xxhash64("key", "at").alias("key"), F.explode(_words(rest)).alias("word"))
    both = both.where(F.length("word") >= min_length).groupBy("entity", "word", "key").agg(F.count("*").alias("n"))
    # Copies of a whole text are no further observations; the same line in another text is one.
    both = both.groupBy("entity", "word").agg(F.sum("n").alias("n_both"), F.count("*").alias("observed"))
    words = lines.select(F.explode(_words(F.col("line"))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    total = lines.agg(F.count("*")).first()[0]
    joined = both.join(entities, "entity").join(words, "word")
    information = F.log2(F.lit(float(max(total, 1))) / F.col("n_entity"))
    # The mutual information reaches its share if so many of the word's lines are near the entity.
    needed = F.pow(F.lit(2.0), information * (disclosure - 1))
    share = F.least(F.col("n_both") / F.col("n_word"), F.lit(1.0))
    missed = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - needed))).otherwise(0.0)
    # Chernoff's bound on the chance of such a share, if the true one were below what is needed.
    chance = F.exp(-F.col("observed") * (share * F.log(share / needed) + missed))
    return joined.where((information > 0) & (share >= needed) & (chance <= doubt)).select("entity", "word")


def find_personal_data(
    documents: DataFrame, text: str = "text", disclosure: float = 0.9, doubt: float = 0.1, min_length: int = 3
) -> DataFrame:
    """The documents with ``personal_data`` and ``clean_text``, in place of columns with those names.

    ``personal_data`` lists structs of ``kind`` (email, ip, card, phone, then term), ``start``, ``end``
    and ``value``, ordered by kind and start.  Terms are words of at least ``min_length`` letters
    that stand near an entity of the document and disclose at least the share ``disclosure`` of it,
    with a chance of at most ``doubt`` that they only seem to.  In ``clean_text``, values are generalised to their
    kind, like ``<email>``, and terms removed; of overlapping spans the first counts.

    A null or empty text has no personal data and stays as it is.
    """
    spans_name, key_name, words_name = (fresh_name(name, documents.columns) for name in ("base_spans", "text_key", "words"))
    texts = documents.select(F.col(text).alias("text")).where(F.length("text") > 0)
    found = texts.withColumn("spans", pattern_spans(F.col("text"))).where(F.size("spans") > 0)
    revealing = revealing_words(texts, found, disclosure, doubt, min_length)
    entity = F.explode(F.array_distinct(F.transform("spans", lambda span: F.lower(span["value"])))).alias("entity")
    key = lambda name: F.struct(F.xxhash64(name).alias("a"), F.xxhash64(F.lit(1), F.col(name)).alias("b"))
    words = found.select(key("text").alias(key_name), entity).join(revealing, "entity")
    words = words.groupBy(key_name).agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias(words_name))
    joined = documents.withColumns({key_name: key(text), spans_name: pattern_spans(F.col(text))}).join(words, key_name, "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(words_name), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col(words_name).isNotNull(), _spans(F.col(text), TERM, pattern, lambda match: F.lit(True)))
    every = F.concat(F.coalesce(spans_name, F.array().cast(_SPANS)), F.coalesce(terms, F.array().cast(_SPANS)))
    spanned = joined.withColumn("personal_data", every)
    return spanned.withColumn("clean_text", _without(F.col(text), F.col("personal_data"))).drop(key_name, spans_name, words_name)


def _without(text: Column, spans: Column) -> Column:
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(state: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == TERM, "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        after = F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(before, mark)).alias("parts"))
        return F.when(span["start"] >= state["at"], after).otherwise(state)

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, begin, add, rest)).otherwise(text)
