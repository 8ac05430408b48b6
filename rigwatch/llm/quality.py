"""Text quality by the perplexity of a language model trained on trusted documents.

The model predicts each word from the two before it: an interpolated n-gram model with
modified Kneser-Ney smoothing.  Every word of the trusted texts has its own counts; they are
tables in Spark that grow with those texts.  Below single words stands a spelling model, which
predicts each character from the three before it, so that new words and what stands between
words have a probability as well.

Each run of three words is sent once, to the shard of its middle word.  So a shard has all n-grams
that start or end with its words, and counts them itself; it asks other shards only for the
probabilities of single words.  Only the sum for each text comes back.  Frequent words are sent
as short numbers from a code book, the others by their hashes.  Neighbours mostly have the same
language, so each language numbers its own words.  Texts that the model learns from are sent apart
from the others, as only they are counted before the single words are asked for.

The spelling model has symbols for the 62 most frequent characters, one for the others, which
are told apart by their own frequency, and one for the start.  It is sent to the tasks that read texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.names import fresh_name
from rigwatch.llm.words import Words, by_bucket, count_values
from rigwatch.session import checkpoint_root, work_folder

ORDER, SYMBOL_BITS = 4, 6
START, OTHER = 0, 1
SYMBOLS = 1 << SYMBOL_BITS
#: Characters at the model's average are added to each text, as short texts say little.
PRIOR_CHARACTERS = 60
#: Up to so many ids of trusted documents (some 30 MB) are sent to the texts; beyond, both are shuffled.
SENT_IDS = 1_000_000
#: One in so many trusted documents is left out of training and sets the limits.
HELD_OUT = 4
#: The quantile that even a few scores show.
SEEN = 0.9
#: Stand for the start and the end of a text among the hashes of its words.
FIRST_WORD, LAST_WORD = np.uint64(1), np.uint64(2)
#: The bits of a word's hash that are sent; among 20 million different words, less than one pair is expected to share them.
WORD_HASH = np.uint64((1 << 48) - 1)
#: The bits kept of a word that stands first of three, as it only has to differ from others before the same word.
BEFORE_HASH = (1 << 36) - 1
#: Bits of the end of a text, which has no spelling.
END_BITS = 10.0
#: The least weight that a history leaves to the order below, and the least probability.
LEAST_WEIGHT, LEAST = 1e-9, 1e-300
#: A task sends its texts' words in pieces of about so many, as larger pieces pack better.
SENT_WORDS = 3 << 19
#: So many packed numbers share one table of how frequent each size is.
PACKED = 1 << 13
#: Bits of spelling are sent as whole numbers of this fraction of a bit.
FRACTION = 1 << 14
#: The most words that have short numbers, and about how many characters of text they are taken from.
BOOK_WORDS, BOOK_CHARACTERS = 1 << 20, 1 << 26
#: Numbers of FIRST_WORD and LAST_WORD in every code book.
FIRST, LAST = 0, 1
#: The most frequent languages number their words apart, all others together; two bits tell them apart.
KINDS = 4
#: Characters of all texts for each shard, and the least number of shards.
SHARD_CHARACTERS, LEAST_SHARDS = 3 << 22, 32
#: About so many of a shard's values are sorted at once.
SORTED = 1 << 18
#: Scripts written without spaces, by first and last character: each character counts as a word.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xABFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))

_PLACE = np.dtype([("a", "i8"), ("b", "i8"), ("text", "i4"), ("bits", "f8")])


class SpellingModel(NamedTuple):
    """The symbol of each code point, bits of surprise by n-gram, and the bits that tell a code point from others with its symbol."""

    table: np.ndarray
    bits: np.ndarray
    rarity: np.ndarray

    def __reduce__(self):
        codec = pa.Codec("zstd", compression_level=6)  # rows of unseen n-grams repeat at long distances
        return _spelling_model, tuple((codec.compress(x.tobytes(), asbytes=True), x.nbytes, x.dtype.str) for x in self)


def _spelling_model(*packed: tuple[bytes, int, str]) -> SpellingModel:
    return SpellingModel(*(np.frombuffer(pa.decompress(data, size, "zstd"), dtype=kind) for data, size, kind in packed))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def symbol_table(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """By code point, the symbol of each character and the bits that tell it from others with that symbol.

    ``texts`` has one column.
    """

    def count(batches):
        for batch in batches:
            points, n = count_values(_points(text.as_py() or "") for text in batch.column(0))
            yield pa.RecordBatch.from_pydict({"point": points, "n": n})

    counts = texts.mapInArrow(count, "point long, n long").groupBy("point").agg(F.sum("n").alias("n"))
    table, seen = np.full(0x110000, OTHER, dtype=np.uint8), np.ones(0x110000)
    for place, row in enumerate(counts.orderBy(F.desc("n"), "point").collect()):  # at most all of Unicode
        seen[row["point"]] += row["n"]
        if place < SYMBOLS - 2:
            table[row["point"]] = place + 2
    others = table == OTHER
    return table, np.where(others, np.log2(seen[others].sum() / seen), 0).astype(np.float16)


def grams(text: str, table: np.ndarray) -> np.ndarray:
    """For each character, the code of the ORDER symbols that end with it."""
    symbols = np.concatenate([np.full(ORDER - 1, START, dtype=np.int32), table[_points(text)].astype(np.int32)])
    n = len(symbols) - ORDER + 1
    return sum(symbols[i : i + n] << (SYMBOL_BITS * (ORDER - 1 - i)) for i in range(ORDER)).astype(np.int32)


def count_grams(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """Rows (gram, n) over all texts."""

    def count(batches):
        for batch in batches:
            codes, n = count_values(grams(text.as_py() or "", table) for text in batch.column(0))
            yield pa.RecordBatch.from_pydict({"gram": codes.astype(np.int32), "n": n})

    return texts.mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    return estimate_discounts(counts.select(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5))).first())


def estimate_discounts(seen: Sequence[int]) -> list[float]:
    """The discounts, from how many n-grams occur once, twice, three and four times."""
    if not all(seen):
        return [0.5, 0.75, 0.9]  # too few rare n-grams to estimate from
    share = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(i - (i + 1) * share * seen[i] / seen[i - 1], 0.0), float(i)) for i in (1, 2, 3)]


def _stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared work folder, where it takes a fraction of a checkpoint's space."""
    folder = work_folder(table.sparkSession, "quality")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def kneser_ney(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each order from 1: the probabilities (gram, p) of its n-grams, and (history, weight), what it leaves to the order below.

    ``counts`` are those of the highest order.  Lower orders count the different symbols that
    an n-gram follows.
    """
    tables = [_stored(counts)]
    for order in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * order) - 1)
        tables.insert(0, _stored(tables[0].groupBy(ending.alias("gram")).agg(F.count("*").alias("n"))))
    found = []
    for order, table in enumerate(tables, start=1):
        d1, d2, d3 = discounts(table)
        off = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        table = table.withColumns({"history": F.shiftright("gram", SYMBOL_BITS), "off": off})
        totals = table.groupBy("history").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight"))
        joined = table.join(totals, "history")
        own = (F.col("n") - F.col("off")) / F.col("total")
        if order == 1:
            joined = joined.withColumn("below", F.lit(1 / SYMBOLS))
        else:
            below = found[-1][0].select(F.col("gram").alias("ending"), F.col("p").alias("below"))
            ending = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
            joined = joined.withColumn("ending", ending).join(below, "ending")
        probability = (own + F.col("weight") * F.col("below")).alias("p")
        probabilities = joined.select("gram", probability)
        found.append((_stored(probabilities) if order < ORDER else probabilities, totals.select("history", "weight")))
    return found


def surprise_table(orders: list[tuple[DataFrame, DataFrame]]) -> np.ndarray:
    """Bits of surprise for every possible n-gram of the highest order."""
    below = np.full(1, 1 / SYMBOLS)
    for order, (probabilities, weights) in enumerate(orders, start=1):
        known, left = probabilities.toArrow(), weights.toArrow()  # at most SYMBOLS**order rows
        weight = np.ones(SYMBOLS ** (order - 1), dtype=np.float32)
        weight[left["history"].to_numpy()] = left["weight"].to_numpy()
        endings = np.broadcast_to(below, (SYMBOLS, SYMBOLS)) if order == 1 else np.tile(below.reshape(-1, SYMBOLS), (SYMBOLS, 1))
        table = (weight[:, None] * endings[: len(weight)]).astype(np.float32).ravel()
        table[known["gram"].to_numpy()] = known["p"].to_numpy()
        below = table
    return -np.log2(np.maximum(below, 1e-12)).astype(np.float16)


def train(trusted: DataFrame, text: str = "text") -> SpellingModel:
    """The spelling model of the trusted texts."""
    checkpoint_root(trusted.sparkSession)
    texts = trusted.select(text).dropna()
    table, rarity = symbol_table(texts)
    return SpellingModel(table, surprise_table(kneser_ney(count_grams(texts, table))), rarity)


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """By code point: 1 for letters, marks and digits, 2 for those that are words by themselves, else 0."""
    kinds = np.array([unicodedata.category(chr(point))[0] in "LMN" for point in range(0x110000)], dtype=np.uint8)
    for first, last in UNSPACED:
        kinds[first : last + 1] *= 2
    return kinds


def spell(text: str, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, float]:
    """Hash and spelling bits of each word, and the bits of all characters between words.

    A word is spelt as if it stood after a space, so it has the same bits everywhere.
    """
    table, bits, rarity = model
    points = _points(text)
    kinds = _word_characters()[points]
    begins, ends = kinds > 0, kinds > 0
    begins[1:] &= (kinds[1:] == 2) | (kinds[:-1] != 1)
    ends[:-1] &= (kinds[:-1] == 2) | (kinds[1:] != 1)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    symbols = np.concatenate([np.full(ORDER - 1, START, dtype=np.int32), table[points]])
    codes = symbols[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        codes |= symbols[ORDER - 1 - back : len(symbols) - back] << np.int32(SYMBOL_BITS * back)
    for inside in range(ORDER - 1):  # these characters of a word have the space among the symbols before them
        at = start + inside
        at = at[at < end]
        own = SYMBOL_BITS * (inside + 1)
        codes[at] = codes[at] & ((1 << own) - 1) | int(table[ord(" ")]) << own
    each = np.concatenate([[0.0], np.cumsum(bits[codes].astype(np.float64) + rarity[points])])
    own = each[end] - each[start]
    return Words(points, start, end, np.array([0, len(start)])).hashes(), own, float(each[-1] - own.sum())


def _pack(values: np.ndarray, marks: np.ndarray | int = 0) -> bytes:
    """Whole numbers from 0 to 2**50, each with a mark from 0 to 3.

    How many bits each has is compressed with its mark; the bits after its first are packed as they are.
    """
    size = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    marked = size + np.uint8(64) * np.asarray(marks, dtype=np.uint8)
    bits = [np.zeros(0, dtype=np.uint8)]
    for n in range(2, int(size.max(initial=0)) + 1):
        chosen = np.ascontiguousarray(values[size == n], dtype=">i8")
        bits.append(np.unpackbits(chosen.view(np.uint8).reshape(-1, 8), axis=1)[:, 65 - n :].ravel())
    sizes = b"".join(len(x).to_bytes(4, "little") + x for at in range(0, len(size), PACKED) for x in [pa.compress(marked[at : at + PACKED].tobytes(), "zstd", asbytes=True)])
    return len(size).to_bytes(8, "little") + sizes + np.packbits(np.concatenate(bits)).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return _unpack_marked(data)[0]


def _unpack_marked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    total, at, sizes = int.from_bytes(data[:8], "little"), 8, []
    for first in range(0, total, PACKED):
        end = at + 4 + int.from_bytes(data[at : at + 4], "little")
        sizes.append(pa.decompress(data[at + 4 : end], min(PACKED, total - first), "zstd", asbytes=True))
        at = end
    marked = np.frombuffer(b"".join(sizes), dtype=np.uint8)
    size = marked % 64
    order = np.argsort(size, kind="stable")  # as they are packed
    bits = np.maximum(size[order], 1).astype(np.int64) - 1
    start = np.cumsum(bits) - bits
    packed = data[at:] + bytes(8)
    eight = np.ndarray(len(packed) - 7, dtype=">u8", buffer=packed, strides=1)  # the eight bytes from each byte on
    found = eight[start >> 3].astype(np.uint64) << (start & 7).astype(np.uint64)
    values = np.empty(total, dtype=np.int64)
    # Shifted in two steps, as there may be no bits to keep.
    values[order] = (found >> np.uint64(1) >> (63 - bits).astype(np.uint64)).astype(np.int64) | (size[order] > 0).astype(np.int64) << bits
    return values, marked // 64


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=0))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data))


def _fixed(values: np.ndarray) -> np.ndarray:
    """Bits as whole numbers."""
    return np.rint(values * FRACTION).astype(np.int64)


class CodeBook:
    """Short numbers for frequent words; any other word has its hash, moved up beyond them."""

    def __init__(self, words: np.ndarray, bits: np.ndarray, kinds: np.ndarray | None = None):
        """``words`` are hashes by falling frequency, ``bits`` those of their spelling, ``kinds`` stand for their languages."""
        words = np.concatenate([[FIRST_WORD, LAST_WORD], words]).astype(np.uint64)
        code = np.argsort(words)
        kinds = np.zeros(len(words), dtype=np.uint8) if kinds is None else np.concatenate([[0, 0], kinds]).astype(np.uint8)
        self._fill(words[code], code, np.concatenate([[0.0, END_BITS], bits]), kinds)

    def _fill(self, words: np.ndarray, code: np.ndarray, bits: np.ndarray, kinds: np.ndarray) -> None:
        self.words, self.code, self.bits, self.kinds = words, code.astype(np.int32), bits, kinds
        self.by_kind = np.argsort(kinds, kind="stable").astype(np.int32)
        self.first = np.searchsorted(kinds[self.by_kind], np.arange(KINDS))
        self.place = np.empty(len(kinds), dtype=np.int32)
        self.place[self.by_kind] = np.arange(len(kinds)) - self.first[kinds[self.by_kind]]

    def __getstate__(self) -> tuple[bytes, ...]:
        return _pack_rising(self.words.astype(np.int64)), _pack(self.code), _pack(_fixed(self.bits), self.kinds)

    def __setstate__(self, packed: tuple[bytes, ...]) -> None:
        bits, kinds = _unpack_marked(packed[2])
        self._fill(_unpack_rising(packed[0]).astype(np.uint64), _unpack(packed[1]), bits / FRACTION, kinds)

    def _kind(self, numbers: np.ndarray) -> np.ndarray:
        return np.where(numbers < len(self.words), self.kinds[np.minimum(numbers, len(self.words) - 1)], np.uint8(0))

    def pack(self, numbers: np.ndarray, beside: np.ndarray) -> bytes:
        """The numbers as places within their languages, marked by how these differ from those of the words ``beside`` them."""
        known = numbers < len(self.words)
        marks = np.where(known, self._kind(numbers) - self._kind(beside), np.uint8(0)) % np.uint8(KINDS)
        return _pack(np.where(known, self.place[np.where(known, numbers, 0)], numbers), marks)

    def unpack(self, data: bytes, beside: np.ndarray) -> np.ndarray:
        numbers, marks = _unpack_marked(data)
        known = np.flatnonzero(numbers < len(self.words))
        kinds = (marks[known] + self._kind(beside[known])) % np.uint8(KINDS)
        numbers[known] = self.by_kind[self.first[kinds] + numbers[known]]
        return numbers

    def numbers(self, words: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.code[place], words.astype(np.int64) + len(self.words))

    def spelling(self, numbers: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Bits of each word; ``others`` has those of the words beyond the book, in their order."""
        known = numbers < len(self.words)
        bits = self.bits[np.where(known, numbers, 0)]
        bits[~known] = others / FRACTION
        return bits


def code_book(texts: DataFrame, shared, characters: int) -> CodeBook:
    """The words of about BOOK_CHARACTERS of the ``characters`` of all texts.

    It only shortens what is sent: words that are not in it are sent as well, and counted alike.
    """

    def count(batches):
        words, bits, kinds = np.zeros(0, dtype=np.uint64), np.zeros(0), np.zeros(0, dtype=np.uint8)
        n = np.zeros(0, dtype=np.int64)
        for batch in batches:
            spelt = [spell(text, shared.value) for text in batch.column(0).to_pylist()]
            found = np.concatenate([words, *(x & WORD_HASH for x, _, _ in spelt)])
            bits = np.concatenate([bits, *(own for _, own, _ in spelt)])
            kinds = np.concatenate([kinds, np.repeat(batch.column(1).to_numpy().astype(np.uint8), [len(x) for x, _, _ in spelt])])
            times = np.concatenate([n, np.ones(len(found) - len(n), dtype=np.int64)])
            words, first, place = np.unique(found, return_index=True, return_inverse=True)
            bits, kinds, n = bits[first], kinds[first], np.bincount(place, weights=times).astype(np.int64)
        for part, at in by_bucket((words % np.uint64(LEAST_SHARDS)).astype(np.int32), np.arange(len(words))):
            yield from _table([(part, _pack_rising(words[at].astype(np.int64)), _pack(n[at], kinds[at]), _pack(_fixed(bits[at])))], _COUNTED).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        words, n, kinds, bits = read(table.to_pylist())
        words, first, place = np.unique(words, return_index=True, return_inverse=True)
        times = np.bincount(place * KINDS + kinds, weights=n, minlength=KINDS * len(words)).reshape(-1, KINDS)
        return _table([(table["part"][0].as_py(), _pack_rising(words), _pack(times.sum(axis=1).astype(np.int64), times.argmax(axis=1)), _pack(bits[first]))], _COUNTED)

    def read(rows: list) -> list[np.ndarray]:
        found = [(_unpack_rising(row["words"]), *_unpack_marked(row["n"]), _unpack(row["bits"])) for row in rows]
        return [np.concatenate([np.zeros(0, dtype=np.int64), *column]) for column in zip(*found, strict=True)] or [np.zeros(0, dtype=np.int64)] * 4

    some = texts.where(F.pmod(F.xxhash64("a"), F.lit(1 + characters // BOOK_CHARACTERS)) == 0).select("text", "kind")
    rows = some.mapInArrow(count, _spark_schema(_COUNTED)).groupBy("part").applyInArrow(merge, _spark_schema(_COUNTED)).collect()
    words, n, kinds, bits = read(rows)
    frequent = np.lexsort((words, -n))[:BOOK_WORDS]
    return CodeBook(words[frequent], bits[frequent] / FRACTION, kinds[frequent])


def _framed(words: np.ndarray) -> np.ndarray:
    return np.concatenate([[FIRST_WORD, FIRST_WORD], words, [LAST_WORD]]).astype(np.uint64)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), schema.types, strict=True)] if rows else [[]] * len(schema), schema=schema)


_COUNTED = pa.schema({"part": pa.int32()} | dict.fromkeys(("words", "n", "bits"), pa.binary()))
_SENT = pa.schema({"shard": pa.int32(), "batch": pa.int64()} | dict.fromkeys(("places", "learnt", "middle", "bits", "at", "before", "after"), pa.binary()))
_ASKED = pa.schema({"shard": pa.int32(), "asker": pa.int32()} | dict.fromkeys(("counts", "words", "n", "bits"), pa.binary()))
_TOLD = pa.schema({"shard": pa.int32(), "teller": pa.int32(), "counts": pa.binary(), "n": pa.binary(), "bits": pa.binary()})
_SUMS = pa.schema({"batch": pa.int64()} | dict.fromkeys(("places", "texts", "sums"), pa.binary()))


def _spark_schema(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _sent_rows(name: int, places: np.ndarray, read: list[tuple], learnt: np.ndarray, shards: int, book: CodeBook) -> list[tuple]:
    """The runs of three words of some texts, packed for the shard of each run's middle word.

    They are in the order of their middle words, then of their texts, so that these two take little space.
    """
    runs = [book.numbers(_framed(words) & WORD_HASH) for words, _ in read]
    lengths = np.array([len(run) - 2 for run in runs])
    words = np.concatenate(runs)
    del runs
    bits = np.concatenate([np.array(x, dtype=np.float32) for _, own in read for x in ([0.0, 0.0], own, [END_BITS])])
    text = np.repeat(np.arange(len(read), dtype=np.int32), lengths)
    start = np.arange(len(text), dtype=np.int32) + 2 * text
    rows = [(name % shards, name, places.tobytes(), *[None] * 6)]
    learnt = _pack(learnt.astype(np.int64))
    for to, chosen in by_bucket((words[start + 1] % shards).astype(np.int32), np.arange(len(start), dtype=np.int32)):
        at = start[chosen]
        middle, first, place = np.unique(words[at + 1], return_index=True, return_inverse=True)
        place = place * len(read) + text[chosen]
        order = np.argsort(place)
        others = _fixed(bits[at[first[middle >= len(book.words)]] + 1])
        before, after = words[at[order]], words[at[order] + 2]
        before, beside = np.where(before < len(book.words), before, len(book.words) + (before & BEFORE_HASH)), words[at[order] + 1]
        packed = (_pack_rising(middle // shards), _pack(others), _pack_rising(place[order]), book.pack(before, beside), book.pack(after, beside))
        rows.append((to, name, None, learnt, *packed))
    return rows


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    joined = high.astype(np.int64)
    joined <<= 32
    joined |= low
    return joined


def _parted(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (joined >> 32).astype(np.int32), joined.astype(np.int32)


def _distinct(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different values, rising, and each value's place among them.  The only array in ``held`` is taken out, to free it early.

    One range of values is sorted after the other, as sorting takes several times their space.
    """
    values = held.pop()
    place, found, known = np.empty(len(values), dtype=np.int32), [values[:0]], 0
    some = np.sort(values[:: 1 + len(values) // (1 << 12)])
    cuts = np.unique(some[:: 1 + len(some) * SORTED // max(len(values), 1)])[1:]
    for i in range(len(cuts) + 1):
        inside = np.ones(len(values), dtype=bool) if not len(cuts) else values < cuts[i] if i < len(cuts) else values >= cuts[-1]
        if 0 < i < len(cuts):
            inside &= values >= cuts[i - 1]
        at = np.flatnonzero(inside)
        part = values[at]
        order = np.argsort(part)
        part = part[order]
        new = np.ones(len(part), dtype=bool)
        np.not_equal(part[1:], part[:-1], out=new[1:])
        found.append(part[new])
        place[at[order]] = np.cumsum(new, dtype=np.int32) + np.int32(known - 1)
        known += len(found[-1])
    del values
    return np.concatenate(found), place


def _add_up(places: np.ndarray, values: Callable[[slice], np.ndarray], size: int) -> np.ndarray:
    """The sum of the values for each place.  They are made in pieces, as there may be many."""
    total = np.zeros(size)
    for part in _slices(len(places)):
        np.add.at(total, places[part], values(part))
    return total


def _slices(n: int) -> Iterator[slice]:
    return (slice(at, at + (1 << 18)) for at in range(0, n, 1 << 18))


class _Runs:
    """All runs (u, v, w) of a shard, which has every run with the same middle word, and their counts in the texts learnt from.

    A frequent word has many runs, so few arrays are held that have a value for each.  The counts are the
    same without the runs of texts that are not learnt from, which ``only_learnt`` leaves out.
    """

    def __init__(self, table: pa.Table, shards: int, book: CodeBook, only_learnt: bool = False):
        self.texts, learnt, others, found = [], [], [], ([], [], [], [])
        for i in range(len(table)):
            row = table.slice(i, 1).to_pylist()[0]
            if row["at"] is not None and not (only_learnt and not _unpack(row["learnt"]).any()):
                *columns, own, times, text = self._read(row, shards, book)
                for held, column in zip(found, columns, strict=True):
                    held.append(column)
                others.append(own)
                learnt.append(times)
                self.texts.append((row["batch"], text))

        def join(arrays: list[np.ndarray], kind: type) -> np.ndarray:
            joined = np.concatenate([np.zeros(0, dtype=kind), *arrays])
            arrays.clear()
            return joined

        words, *places = found
        offsets = np.cumsum([0, *(len(x) for x in words)])
        self.words, ids = _distinct([join(words, np.int64)])
        for held in places:
            for i, at in enumerate(offsets[:-1]):
                held[i] = ids[at:][held[i]]
        del ids
        known = np.searchsorted(self.words, len(book.words))
        self.bits = np.zeros(len(self.words))
        self.bits[:known] = book.bits[self.words[:known]]
        for own, bits in others:
            place = np.searchsorted(self.words, own)
            self.bits[place] = np.maximum(self.bits[place], bits)
        u, v, w = (join(held, np.int32) for held in places)
        pairs = [_joined(v, w)]
        del v, w
        pairs, pair = _distinct(pairs)
        runs = [_joined(pair, u)]
        del u, pair
        runs, self.run = _distinct(runs)
        (self.v, self.w), (self.pair, before) = _parted(pairs), _parted(runs)
        del pairs, runs
        histories = [_joined(before, self.v[self.pair])]
        del before
        histories, self.history = _distinct(histories)
        # As in any Kneser-Ney model, lower orders count the different words that stand before.
        self.n3, at = np.zeros(len(self.pair), dtype=np.int32), 0
        for times, (_, text) in zip(learnt, self.texts, strict=True):
            np.add.at(self.n3, self.run[at : at + len(text)], times[text])
            at += len(text)
        self.n2 = np.bincount(self.pair[self.n3 > 0], minlength=len(self.v)).astype(np.int32)
        known = np.bincount(self.history[self.n3 > 0], minlength=len(histories)) > 0
        self.n1 = np.bincount(_parted(histories)[1][known], minlength=len(self.words)).astype(np.int32)
        self.n1[self.words == FIRST] = 0
        self.ends = self.words[self.w] == LAST

    @staticmethod
    def _read(row: dict, shards: int, book: CodeBook) -> tuple:
        """Different words; for each run the places of u, v and w among them; bits of middle words beyond the book; how often each text is learnt; each run's text."""
        learnt, middle = _unpack(row["learnt"]), _unpack_rising(row["middle"]) * shards + row["shard"]
        place, text = np.divmod(_unpack_rising(row["at"]), len(learnt))
        beside = middle[place]
        words, ids = np.unique(np.concatenate([middle, book.unpack(row["before"], beside), book.unpack(row["after"], beside)]), return_inverse=True)
        own, ids = ids[: len(middle)].astype(np.int32), ids[len(middle) :].astype(np.int32)
        others = middle[middle >= len(book.words)], _unpack(row["bits"]) / FRACTION
        return words, ids[: len(place)].copy(), own[place], ids[len(place) :].copy(), others, learnt.astype(np.int32), text.astype(np.int32)

    def counts(self) -> np.ndarray:
        """How many n-grams of each order occur once to four times and in all, the sum of ``n1``, and the words seen last in a text."""
        seen = [x for n in (self.n1, self.n2, self.n3) for x in (*np.bincount(n[n < 5], minlength=5)[1:], np.count_nonzero(n))]
        return np.array([*seen, self.n1.sum(), np.count_nonzero(self.n2[self.ends])], dtype=np.int64)

    def asked(self, shards: int) -> list[np.ndarray]:
        """For each shard, the places of its words that are known to follow one of this shard's."""
        follow = np.unique(self.w[(self.n2 > 0) & ~self.ends])
        shard = self.words[follow] % shards
        return [follow[shard == i] for i in range(shards)]


class _Discounts:
    """What holds for the whole model, from the summed ``counts`` of all shards."""

    def __init__(self, counts: np.ndarray):
        *seen, total, self.last = (int(x) for x in counts)
        if self.last:  # the end of a text is a word too, with runs in every shard
            seen[4] += 1
            if self.last < 5:
                seen[self.last - 1] += 1
        self.steps = [np.array([0.0, *estimate_discounts(seen[i : i + 4])]) for i in (0, 5, 10)]
        self.total = total + self.last
        once, twice, kinds = seen[0], seen[1], seen[4]
        off = self.steps[0] @ [0, once, twice, kinds - once - twice]
        self.weight = max(off / self.total, LEAST_WEIGHT) if self.total else 1.0

    def off(self, n: np.ndarray, order: int) -> np.ndarray:
        return self.steps[order - 1][np.minimum(n, 3)]

    def single(self, n: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of single words, and what it is by their spelling alone."""
        rest = np.maximum(self.weight * 2.0**-bits, LEAST)
        return (n - self.off(n, 1)) / max(self.total, 1) + rest, rest


def _gains(runs: _Runs, whole: _Discounts, below: np.ndarray) -> np.ndarray:
    """What the model adds to the logarithm of the spelling probability, for each different run.

    ``below`` has the probabilities of the single words that follow.
    """

    def order(n, number, history, below, ending, found=None):
        size = history.max(initial=-1) + 1
        total = _add_up(history, lambda part: n[part].astype(np.float64), size)
        weight = np.maximum(_add_up(history, lambda part: whole.off(n[part], number), size) / np.maximum(total, 1), LEAST_WEIGHT)
        weight[total == 0] = 1.0
        total = np.maximum(total, 1)
        gain = np.empty(len(n))
        for part in _slices(len(n)):
            left = weight[history[part]]
            rest = np.maximum(left * below[ending[part]], LEAST)
            probability = (n[part] - whole.off(n[part], number)) / total[history[part]] + rest
            gain[part] = np.log2(probability / rest) + np.log2(left)
            if found is not None:
                found[part] = probability
        return gain

    single, spelt = whole.single(runs.n1, runs.bits)
    last, last_spelt = whole.single(np.array([whole.last]), np.array([END_BITS]))
    own = np.log2(single / spelt)[runs.v] + np.where(runs.ends, np.log2(last / last_spelt), 0.0) + math.log2(whole.weight)
    below, two = np.where(runs.words == LAST, last, below), np.empty(len(runs.n2))
    del single, spelt
    gain = order(runs.n2, 2, runs.v, below, runs.w, two)
    gain += own
    del own, below
    added = order(runs.n3, 3, runs.history, two, runs.pair)
    for part in _slices(len(added)):
        added[part] += gain[runs.pair[part]]
    return added


def _with_kind(texts: DataFrame, sizes: dict) -> DataFrame:
    """With a column ``kind``: which of the largest languages a text has, by ``sizes``, or 0."""
    largest = sorted(filter(None, sizes), key=lambda x: (-sizes[x], x))[: KINDS - 1]
    place = F.array_position(F.array(*map(F.lit, largest)), F.col("lang")) if largest else F.lit(0)
    return texts.withColumn("kind", F.coalesce(place, F.lit(0)).cast("int"))


def surprise(texts: DataFrame, shared) -> DataFrame:
    """Rows (a, b, bits) from rows (a, b, text, learnt): mean bits of surprise for a character, the logarithm of its perplexity.

    The model learns from the texts marked ``learnt``.  ``shared`` is the broadcast spelling
    model.  Texts are not empty.  A column ``lang``, if there is one, makes what is sent shorter.
    """
    texts = texts.withColumn("lang", (F.col("lang") if "lang" in texts.columns else F.lit(None)).cast("string"))
    sizes = dict(texts.groupBy("lang").agg(F.sum(F.length("text").cast("long"))).collect())
    characters, texts = sum(sizes.values()), _with_kind(texts, sizes)
    shards = max(LEAST_SHARDS, characters // SHARD_CHARACTERS)
    book = texts.sparkSession.sparkContext.broadcast(code_book(texts, shared, characters))

    def send(batches):
        number, places, read, learnt, kinds, words = TaskContext.get().partitionId() << 32, [], [], [], [], 0

        def rows():
            place, times, kind = (np.concatenate(x) for x in (places, learnt, kinds))
            for i, part in enumerate((times > 0, times == 0)):
                chosen = np.flatnonzero(part)
                chosen = chosen[np.argsort(kind[chosen], kind="stable")]
                if len(chosen):
                    own, new = place[part[place["text"]]], np.zeros(len(times), dtype=np.int32)
                    new[chosen] = np.arange(len(chosen))
                    own["text"] = new[own["text"]]
                    yield from _table(_sent_rows(number + i, own, [read[at] for at in chosen], times[chosen], shards, book.value), _SENT).to_batches()

        for batch in batches:
            column = batch.column(2).dictionary_encode()  # copies are read once
            spelt = [spell(text, shared.value) for text in column.dictionary.to_pylist()]
            place = np.empty(len(batch), dtype=_PLACE)
            place["a"], place["b"] = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            at = column.indices.to_numpy(zero_copy_only=False)
            place["text"] = at + len(read)
            place["bits"] = np.array([between + own.sum() + END_BITS for _, own, between in spelt])[at]
            places.append(place)
            learnt.append(np.bincount(at, weights=batch.column(3).to_numpy(zero_copy_only=False), minlength=len(spelt)))
            kinds.append(batch.column(4).to_numpy()[np.unique(at, return_index=True)[1]])
            read += [(found, own) for found, own, _ in spelt]
            words += sum(len(found) for found, _, _ in spelt)
            if words >= SENT_WORDS:
                yield from rows()
                number, places, read, learnt, kinds, words = number + 2, [], [], [], [], 0
        if read:
            yield from rows()

    def ask(table: pa.Table) -> pa.Table:
        shard, runs = table["shard"][0].as_py(), _Runs(table, shards, book.value, only_learnt=True)
        counts, own = runs.counts().tobytes(), np.flatnonzero(runs.n1)
        others = own[runs.words[own] >= len(book.value.words)]
        rows = [(shard, None, None, _pack_rising(runs.words[own]), _pack(runs.n1[own]), _pack(_fixed(runs.bits[others])))]
        rows += [(to, shard, counts, _pack_rising(runs.words[words]), None, None) for to, words in enumerate(runs.asked(shards))]
        return _table(rows, _ASKED)

    def tell(table: pa.Table) -> pa.Table:
        rows, shard = table.to_pylist(), table["shard"][0].as_py()
        asked = [row for row in rows if row["asker"] is not None]
        counts = sum(np.frombuffer(row["counts"], dtype=np.int64) for row in asked).tobytes()
        own = next((row for row in rows if row["asker"] is None), None)
        if not own:
            return _table([(row["asker"], shard, counts, None, None) for row in asked], _TOLD)
        words, n, bits = _unpack_rising(own["words"]), _unpack(own["n"]), _unpack(own["bits"])
        others = np.searchsorted(words, len(book.value.words))

        def answer(row):
            place = np.searchsorted(words, _unpack_rising(row["words"]))
            return row["asker"], shard, counts, _pack(n[place]), _pack(bits[place[place >= others] - others])

        return _table([answer(row) for row in asked], _TOLD)

    def add_up(table: pa.Table, told: pa.Table) -> pa.Table:
        runs = _Runs(table, shards, book.value)
        rows = [(row["batch"], row["places"], None, None) for row in table.select(["batch", "places"]).to_pylist() if row["places"] is not None]
        if runs.texts:
            whole, below = _Discounts(np.frombuffer(told["counts"][0].as_py(), dtype=np.int64)), np.ones(len(runs.words))
            asked = runs.asked(shards)
            for row in told.to_pylist():
                if row["n"] is not None:
                    words = asked[row["teller"]]
                    below[words] = whole.single(_unpack(row["n"]), book.value.spelling(runs.words[words], _unpack(row["bits"])))[0]
            gain, at = _gains(runs, whole, below), 0
            for batch, text in runs.texts:
                sums = np.bincount(text, weights=gain[runs.run[at : at + len(text)]])
                here = np.bincount(text) > 0
                at += len(text)
                sums = _fixed(sums[here])
                rows.append((batch, None, _pack(here), _pack(np.where(sums < 0, -2 * sums - 1, 2 * sums))))
        return _table(rows, _SUMS)

    def add(table: pa.Table) -> pa.Table:
        places = np.frombuffer(next(x for x in table["places"].to_pylist() if x is not None), dtype=_PLACE)
        total = np.zeros(places["text"].max(initial=-1) + 1)
        for row in table.drop(["places"]).to_pylist():
            if row["sums"] is not None:
                sums = _unpack(row["sums"])
                total[np.flatnonzero(_unpack(row["texts"]))] += np.where(sums % 2, -(sums + 1) // 2, sums // 2) / FRACTION
        return pa.table({"a": places["a"], "b": places["b"], "bits": places["bits"] - total[places["text"]]})

    # Both uses of ``sent`` read the same shuffled data.
    sent = texts.select("a", "b", "text", F.col("learnt").cast("int"), "kind").mapInArrow(send, _spark_schema(_SENT)).repartition("shard")
    asked = sent.groupBy("shard").applyInArrow(ask, _spark_schema(_ASKED))
    told = asked.groupBy("shard").applyInArrow(tell, _spark_schema(_TOLD))
    sums = sent.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(add_up, _spark_schema(_SUMS))
    return sums.groupBy("batch").applyInArrow(add, "a long, b long, bits double")


def score_quality(
    documents: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", quantile: float = 0.99
) -> DataFrame:
    """The documents with a struct column ``quality``, in place of a column with that name.

    ``trusted`` has the ids of trusted documents in a column named as ``doc_id``.  Fields:
    ``perplexity`` (of a character), ``score`` (its binary logarithm, drawn towards the
    language's median in short texts), ``limit`` and ``kept``.  A document is kept up to its
    language's limit: the ``quantile`` of the scores of trusted documents that the model was
    not trained on.  A language without such documents, or none, gets the limit of all
    together.  Documents are kept if their text is null or empty, or if no trusted document
    has text.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ids = trusted.select(F.col(doc_id).alias("trusted_id")).dropna().distinct()
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    a, b = F.xxhash64(doc_id, text), F.xxhash64(F.lit(1), doc_id, text)
    texts = documents.select(a.alias("a"), b.alias("b"), F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    texts = texts.where(F.length("text") > 0)
    texts = texts.join(ids, F.col("id") == F.col("trusted_id"), "left")
    left_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    reliable = texts.where(F.col("trusted_id").isNotNull())
    shared = spark.sparkContext.broadcast(train(reliable.where(~left_out).select("text")))
    marked = texts.withColumn("learnt", F.col("trusted_id").isNotNull() & ~left_out)
    bits = _stored(surprise(marked, shared).groupBy("a", "b").agg(F.first("bits").alias("total")))
    held_out = reliable.where(left_out).select("a", "b", "lang", F.length("text").alias("length")).join(bits, ["a", "b"])
    return _judged(documents, bits, (a, b), F.col(lang), F.length(text), held_out.checkpoint(), quantile)


def _by_language(held_out: DataFrame, value: Column) -> tuple[dict, tuple | None]:
    """A value and the number of rows for each language, and for all together."""
    rows = held_out.rollup("lang").agg(F.grouping("lang").alias("all"), value.alias("at"), F.count("*").alias("n")).collect()
    known = {row["lang"]: (row["at"], row["n"]) for row in rows if row["lang"] is not None}
    return known, next(((row["at"], row["n"]) for row in rows if row["all"] and row["n"]), None)


def _looked_up(known: dict, every: float, lang: Column) -> Column:
    pairs = [F.lit(x) for key, value in known.items() for x in (key, float(value))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), lang) if pairs else F.lit(None), F.lit(float(every)))


def _limit(middle: float, at: list[float], n: int, quantile: float) -> float:
    """The quantile of ``n`` scores, from their median and the values at ``SEEN`` and at the quantile.

    Too few scores to show it are taken to thin out exponentially above ``SEEN``.
    """
    if (n + 1) * (1 - quantile) >= 1 or quantile <= SEEN:
        return at[1]
    return middle + (at[0] - middle) * math.log(0.5 / (1 - quantile)) / math.log(0.5 / (1 - SEEN))


def _judged(
    documents: DataFrame, bits: DataFrame, key: tuple[Column, Column], lang: Column, length: Column, held_out: DataFrame, quantile: float
) -> DataFrame:
    a, b, total, size = (fresh_name(name, documents.columns) for name in ("key_a", "key_b", "total_bits", "size"))
    mean = F.col("total") / F.col("length")
    middles, every = _by_language(held_out, F.percentile_approx(mean, 0.5, 10000))
    middle_of = lambda lang: _looked_up({k: at for k, (at, _) in middles.items()}, every[0] if every else 0.0, lang)
    drawn = lambda total, length, middle: (total + middle * PRIOR_CHARACTERS) / (length + PRIOR_CHARACTERS)
    score = drawn(F.col("total"), F.col("length"), middle_of(F.col("lang")))
    tops, top = _by_language(held_out, F.percentile_approx(score, F.array(F.lit(SEEN), F.lit(quantile)), 10000))
    limits = {k: _limit(middles[k][0], at, n, quantile) for k, (at, n) in tops.items()}
    limit = _looked_up(limits, _limit(every[0], *top, quantile) if top else math.inf, lang)
    score = drawn(F.col(total), F.col(size), middle_of(lang))
    fields = [
        F.pow(F.lit(2.0), F.col(total) / F.col(size)).alias("perplexity"),
        score.alias("score"),
        limit.alias("limit"),
        F.coalesce(score <= limit, F.lit(True)).alias("kept"),
    ]
    joined = documents.withColumns({a: key[0], b: key[1], size: length}).join(bits.toDF(a, b, total), [a, b], "left")
    columns = [c for c in documents.columns if c != "quality"]
    return joined.withColumn("quality", F.struct(*fields)).select(*columns, "quality")


def keep_good(documents: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The documents that ``score_quality`` keeps, with their columns as they were."""
    name = fresh_name("quality_", documents.columns)
    own = {"quality": name} if "quality" in documents.columns else {}
    scored = score_quality(documents.withColumnsRenamed(own), trusted, **options)
    kept = scored.where(F.col("quality.kept")).drop("quality")
    return kept.withColumnsRenamed({v: k for k, v in own.items()}).select(documents.columns)
