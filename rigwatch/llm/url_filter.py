"""URL filtering against lists of hosts and paths with Bloom filter cascades, in DataFrame operations only.

A Bloom filter answers "listed" for every listed key and for a few others.  When all keys
that will ever be asked for are known, those others can be listed in turn by a second,
smaller filter, its own false positives by a third, and so on until none are left.  The
answers are then exact, and no table is joined: the filters are constants in the query.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.session import checkpoint_root

#: Largest filter that is put into a query as a constant, in 64-bit words (64 MB).
MOST_WORDS = 8 << 20


@dataclass
class BloomFilter:
    """``words`` holds the bits; ``level`` makes the hashes of each filter differ."""

    level: int
    probes: int
    words: list[int]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        return F.forall(_slots(key, self), lambda slot: F.getbit(F.get(words, _word(slot)), slot % 64) == 1)


def _word(slot: Column) -> Column:
    return F.shiftright(slot, 6).cast("int")


def _slots(key: Column, bloom: BloomFilter) -> Column:
    """The bits that stand for a key, by double hashing."""
    bits = 64 * len(bloom.words)
    first = F.pmod(F.xxhash64(F.lit(bloom.level), key), F.lit(bits))
    step = F.pmod(F.xxhash64(F.lit(-1 - bloom.level), key), F.lit(bits))
    return F.array(*((first + i * step) % bits for i in range(bloom.probes)))


def _build_filter(keys: DataFrame, count: int, level: int, false_share: float) -> BloomFilter:
    n_words = ceil(count * log2(1 / false_share) / log(2) / 64)
    if n_words > MOST_WORDS:
        raise ValueError(f"{count} keys need a filter of over {8 * MOST_WORDS >> 20} MB; split the list")
    bloom = BloomFilter(level, max(1, round(log2(1 / false_share))), [0] * n_words)
    slots = keys.select(F.explode(_slots(F.col("key"), bloom)).alias("slot"))
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    for word, bits in slots.groupBy(_word(F.col("slot"))).agg(F.bit_or(bit)).collect():
        bloom.words[word] = bits
    return bloom


@dataclass
class Cascade:
    """Filters that list keys and false positives by turns."""

    filters: list[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(False)
        for bloom in reversed(self.filters):
            answer = bloom.holds(key) & ~answer
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the keys ``listed``; it answers for all keys of ``universe``.

    Both have one text column.  Nulls and repeats don't matter, nor do listed keys outside the
    universe.  Only the first filter meets the whole universe.  Its share of false positives is
    set so that about as many remain as there are listed keys.
    """
    checkpoint_root(universe.sparkSession)
    universe = universe.toDF("key").dropna().distinct()
    inside = listed.toDF("key").dropna().distinct().checkpoint()
    total, count = universe.count(), inside.count()
    outside, filters = universe.join(inside, "key", "left_anti"), []
    false_share = min(0.5, max(count, 1) / max(total, 1))
    while count:
        filters.append(_build_filter(inside, count, len(filters), false_share))
        wrong = outside.where(filters[-1].holds(F.col("key"))).checkpoint()
        inside, outside, count, false_share = wrong, inside, wrong.count(), 0.5
    return Cascade(filters)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a url without ``://``."""
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _rule_keys(host: Column, path: Column, most_labels: int, path_lengths: list[int]) -> Column:
    """The keys of all rules that could fit, longest first: ends of the host with beginnings of the path."""
    labels = F.split(host, r"\.", -1)
    size = F.size(labels)
    ends = F.transform(
        F.sequence(F.greatest(size - most_labels + 1, F.lit(1)), size),
        lambda i: F.array_join(F.slice(labels, i, size), "."),
    )
    starts = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    pair = lambda end, n: F.struct(
        (-F.length(end) - n).alias("order"), n.alias("path"), F.concat(end, F.substring(path, F.lit(1), n)).alias("key")
    )
    pairs = F.flatten(F.transform(ends, lambda end: F.transform(starts, lambda n: pair(end, n))))
    return F.transform(F.array_sort(pairs), lambda x: x["key"])


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages with the columns ``host``, ``path``, ``rule`` and ``verdict``, in place of columns with those names.

    ``rules`` has the columns ``verdict`` ("allow" or "block"), ``host`` and ``path``.  A rule
    fits its host and all subdomains if the url's path starts with the rule's.  The longest one
    wins (host and path together, then the longer host); "block" wins over "allow" for the same
    host and path.  Urls that no rule fits, null ones among them, get ``default``.

    The universe of the cascades is every host ending and path beginning in the pages that
    has the shape of a rule.  Rules are lists of bounded size; their shapes reach the driver.
    """
    rules = rules.select("verdict", F.col("host").alias("host"), F.col("path").alias("path")).dropna()
    shapes = rules.select(F.size(F.split("host", r"\.", -1)).alias("labels"), F.length("path").alias("length"))
    most_labels, lengths = shapes.agg(F.max("labels"), F.array_sort(F.collect_set("length"))).first()
    host, path = url_parts(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    if not lengths:
        return parted.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = _rule_keys(F.col("host"), F.col("path"), most_labels, lengths)
    asked = pages.select(host.alias("host"), path.alias("path"))
    universe = asked.select(F.explode(keys).alias("key"))
    listed = {v: rules.where(F.col("verdict") == v).select(F.concat("host", "path").alias("key")) for v in ("block", "allow")}
    block, allow = (build_cascade(some, universe) for some in listed.values())
    found = F.filter(keys, lambda key: block.holds(key) | allow.holds(key))
    verdict = F.when(F.col("rule").isNull(), default).when(block.holds(F.col("rule")), "block").otherwise("allow")
    return parted.withColumn("rule", F.get(found, F.lit(0))).withColumn("verdict", verdict)
