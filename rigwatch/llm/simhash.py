"""Near-duplicate detection with SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most ``k`` bits agree closely in some part of
the bits: with parts 1 to m and thresholds that add up to k - m + 1, at least one part
differs in no more bits than its threshold.  So each part needs only a lookup of equal or
nearly equal keys.

* Correlated bits go into the same part, so that the parts are as independent as possible.
* The number of parts and their (unequal) thresholds are the cheapest ones by dynamic
  programming on the expected number of candidates.
* A fingerprint is filed under its own key, and probes every key within the threshold.
  Candidates are verified by counting the differing bits.

Equal fingerprints are one row from the start.  Within a key, links are reported as a
spanning forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.components import connected_components
from rigwatch.llm.names import fresh_name
from rigwatch.llm.words import by_bucket, pieces
from rigwatch.session import checkpoint_root

BITS = 64
#: What it costs to send a key, in comparisons of two fingerprints.
KEY_COST = 20
#: Keys with more fingerprints than this are searched by spreading from one to the next.
LARGE_KEY = 32

_FILED = np.dtype([("part", "i4"), ("key", "u8"), ("probe", "u1"), ("print", "u8")])


def _shingle_hashes(text: str, size: int) -> list[int]:
    words = text.encode().lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[start:end], 42) for start, end in zip(starts, ends[size - 1 :], strict=False)]


def _fingerprints(texts: list[str | None], size: int) -> np.ndarray:
    """Each text's fingerprint; a bit is set if more than half of the shingles' hashes have it."""
    hashes = [_shingle_hashes(text or "", size) for text in texts]
    counts = np.array([len(some) for some in hashes])
    prints = np.zeros(len(texts), dtype=np.uint64)
    if filled := np.flatnonzero(counts).tolist():
        every = np.array([h for some in hashes for h in some], dtype=">u8")
        bits = np.unpackbits(every.view(np.uint8)).reshape(-1, BITS)
        first = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
        most = 2 * np.add.reduceat(bits, first, axis=0, dtype=np.int64) > counts[filled][:, None]
        prints[filled] = np.packbits(most, axis=1).view(">u8").ravel()
    return prints


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """The SimHash fingerprint of each text, as a long.

    Words are runs of anything but white space, with A-Z lower-cased; shingles are joined by a
    space and hashed with XXH64 (seed 42).  Fewer words than a shingle are hashed as they are.
    A null text, or one without words, has fingerprint 0.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(texts[part].to_pylist(), shingle) for part in pieces(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return F.arrow_udf(fingerprints, "long").asNondeterministic()(text)


def group_bits(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, correlated ones into the same part.

    ``together[i, j]`` counts the fingerprints that have both bits.
    """
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - part)
        group = [max(free, key=lambda bit: (sum(related[bit, x] for x in free), -bit))]
        free.discard(group[0])
        while len(group) < size:
            best = max(free, key=lambda bit: (sum(related[bit, x] for x in group), -bit))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def part_costs(share: np.ndarray, total: int, most: int) -> list[float]:
    """Expected cost of a part by threshold, from -1 (the part isn't used) to ``most``.

    ``share`` has, for each bit of the part, how many of the fingerprints have it set.
    """
    differing = np.zeros(most + 2)
    differing[0] = 1
    for p in 2 * share * (1 - share):
        differing[1:] = differing[1:] * (1 - p) + differing[:-1] * p
        differing[0] *= 1 - p
    pairs = total * total / 2 * np.cumsum(differing)
    keys = [total * (1 + sum(comb(len(share), d) for d in range(1, t + 1)) + (t > 0)) for t in range(most + 1)]
    return [0.0, *(KEY_COST * keys[t] + pairs[t] for t in range(most + 1))]


def plan_parts(together: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the lowest expected cost; parts that aren't used are left out."""
    share, best = np.diag(together) / max(total, 1), (np.inf, [])
    for parts in range(2, distance + 2):
        groups, budget = group_bits(together, total, parts), distance - parts + 1
        # By the thresholds spent so far, each counted from -1: the lowest cost and its thresholds.
        known = {0: (0.0, [])}
        for group in groups:
            costs, after = part_costs(share[group], total, distance), {}
            for spent, (cost, chosen) in known.items():
                for more, extra in enumerate(costs):
                    if cost + extra < after.get(spent + more, (np.inf,))[0]:
                        after[spent + more] = (cost + extra, [*chosen, more - 1])
            known = after
        cost, thresholds = known[budget + parts]
        if cost < best[0]:
            best = (cost, [(group, t) for group, t in zip(groups, thresholds, strict=True) if t >= 0])
    return best[1]


def _keys(prints: np.ndarray, plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Where fingerprints are filed and what they probe."""
    found = []
    for number, (bits, threshold) in enumerate(plan):
        mask = np.uint64(sum(1 << bit for bit in bits))
        flips = [0, *(sum(1 << b for b in some) for d in range(1, threshold + 1) for some in combinations(bits, d))]
        for flip in flips:
            rows = np.empty(len(prints), dtype=_FILED)
            rows["part"], rows["key"], rows["probe"], rows["print"] = number, (prints & mask) ^ np.uint64(flip), flip > 0, prints
            found.append(rows)
    return np.concatenate(found) if found else np.zeros(0, dtype=_FILED)


def spread_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each connected group of fingerprints, one of them and the others.

    A fingerprint is compared only with those not reached yet, so a large group of near copies
    takes little more than one pass.
    """
    left = np.unique(prints)
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue, reached = [root], []
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= distance
            if near.any():
                reached.append(left[near])
                queue.extend(left[near])
                left = left[~near]
        if reached:
            yield root, np.concatenate(reached)


def _verified(filed: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of the same keys."""
    filed = filed[np.lexsort((filed["probe"], filed["key"], filed["part"]))]
    new = np.ones(len(filed), dtype=bool)
    new[1:] = (filed["key"][1:] != filed["key"][:-1]) | (filed["part"][1:] != filed["part"][:-1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(filed))
    a, b = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    for start, stop in zip(first[end - first > LARGE_KEY].tolist(), end[end - first > LARGE_KEY].tolist(), strict=True):
        if not filed["probe"][start]:
            for root, others in spread_links(filed["print"][start:stop], distance):
                a.append(np.full(len(others), root))
                b.append(others)
    last = np.repeat(np.where(end - first > LARGE_KEY, first, end), end - first)
    at = np.flatnonzero((filed["probe"] == 0) & (np.arange(len(filed)) + 1 < last))
    step = 1
    while len(at):
        x, y = filed["print"][at], filed["print"][at + step]
        near = np.bitwise_count(x ^ y) <= distance
        a.append(x[near])
        b.append(y[near])
        step += 1
        at = at[at + step < last[at]]
    return np.concatenate(a), np.concatenate(b)


def _bits_together(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have both of any two bits, and how many there are."""

    def count(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
            counts = (bits.T @ bits).astype(np.int64)
            rows = {"bit": np.arange(BITS * BITS), "n": counts.ravel()}
            yield pa.RecordBatch.from_pydict(rows | {"bit": np.append(rows["bit"], -1), "n": np.append(rows["n"], len(values))})

    counts = dict(prints.mapInArrow(count, "bit long, n long").groupBy("bit").agg(F.sum("n")).collect())
    together = np.array([counts.get(i, 0) for i in range(BITS * BITS)], dtype=np.float64)
    return together.reshape(BITS, BITS), counts.get(-1, 0)


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect any two fingerprints within ``distance`` bits, directly or by way of others.

    ``prints`` has one column of distinct, non-null longs.
    """
    plan = plan_parts(*_bits_together(prints), distance)
    buckets = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches):
        for batch in batches:
            filed = _keys(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), plan)
            bucket = (filed["key"] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) + filed["part"].astype(np.uint64)
            sent = list(by_bucket((bucket % np.uint64(buckets)).astype(np.int32), filed))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in sent], pa.int32()), pa.array([x.tobytes() for _, x in sent], pa.binary())],
                names=["bucket", "data"],
            )

    def verify(table: pa.Table) -> pa.Table:
        a, b = _verified(np.frombuffer(b"".join(table["data"].to_pylist()), dtype=_FILED), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.mapInArrow(send, "bucket int, data binary").groupBy("bucket").applyInArrow(verify, "a long, b long")


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Each document's fingerprint and component, as ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; the component
    is the smallest id that links lead to, its own included.  Texts without words all have
    fingerprint 0 and are linked like any others.  A document with a null id gets the
    component of its group, or null if the group has no other id.  Rows may share an id.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select(F.col(doc_id).alias("doc"), simhash(F.col(text), shingle).alias("print")).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("doc").alias("doc"))
    groups = connected_components(fingerprint_links(firsts.select("print"), distance)).toDF("print", "group")
    grouped = firsts.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = grouped.groupBy("group").agg(F.min("doc").alias("component"))
    component = grouped.join(least, "group").select("print", "component")
    return prints.join(component, "print").select(
        F.col("doc").alias(doc_id), F.col("print").alias("fingerprint"), F.col("component").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The document with the smallest id of each component, with its columns as they were.

    Rows that share an id are told apart by their texts; of rows that share both, one stays.
    Rows with a null id stay.
    """
    key, other = (fresh_name(name, documents.columns) for name in ("row_key", "copy"))
    parts = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    keyed = documents.withColumn(key, F.when(F.col(doc_id).isNotNull(), parts))
    found = near_duplicates(keyed, key, text, **options).where(F.col(key).isNotNull())
    copies = found.where(F.col("component_id") != F.col(key)).select(F.col(key).alias(other)).distinct()
    repeated = found.groupBy(F.col(key).alias(other)).count().where("count > 1").select(other)
    kept = keyed.join(copies, F.col(key) == F.col(other), "left_anti")
    single = kept.join(repeated, F.col(key) == F.col(other), "left_anti")
    several = kept.join(repeated, F.col(key) == F.col(other), "left_semi").dropDuplicates([key])
    return single.unionAll(several).drop(key)
