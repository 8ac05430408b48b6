"""Exact removal of repeated passages, found through difference-cover anchors.

A difference cover modulo 13 is a set of residues whose differences give every residue.
Positions in the cover are hashed as short anchors.  Wherever two equal windows of 20
words start, some offset puts both on the cover, so both hold the same anchor there: a
third of the positions is enough to find every repeat.

1. Anchors: each batch sends its distinct anchor hashes to buckets, which note those seen
   twice in a bit table of fixed size.
2. Extension: windows around a noted anchor are compared as a whole.  Each batch settles
   its own repeats and sends only the first of each window on, so a passage that a third of
   all documents share is a few rows.  The earliest place of each window stays.
3. The places to remove are joined to their documents.

The bit table only saves work: a false positive in it costs a comparison, never a word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.words import by_bucket, merge_spans, mix, not_white_space, pieces, run_hashes, split_words

#: A perfect difference set: each residue but 0 is the difference of exactly one pair.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Size of the table of repeated anchors, in bits (64 MB).
TABLE_BITS = 1 << 29
#: Bits set for each anchor.
PROBES = 3

_WINDOW = np.dtype([("hash", "u8"), ("check", "u8"), ("doc", "i8"), ("at", "i4")])
_SENT = pa.schema({"bucket": pa.int32(), "kind": pa.int8(), "doc": pa.int64(), "data": pa.binary()})
_SENT_DDL = "bucket int, kind tinyint, doc long, data binary"
_ASKED, _REMOVED = 0, 1


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The table slots of each hash, one row a probe."""
    return np.stack([mix(hashes + np.uint64(i)) % np.uint64(bits) for i in range(PROBES)])


def _anchors(words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each anchor, counted from the start of its text."""
    text = words.text_of_word()
    runs = run_hashes(hashes, size)
    at = np.arange(len(runs))
    inside = at + size <= words.first[text[: len(runs)] + 1]
    inside &= np.isin((at - words.first[text[: len(runs)]]) % PERIOD, COVER)
    return at[inside], runs[inside]


def _repeated_anchors(documents: DataFrame, window: int, buckets: int, bits: int) -> np.ndarray:
    """The bit table of anchors that occur more than once."""
    size = window - PERIOD + 1
    share = bits // buckets

    def send(batches):
        for batch in batches:
            for part in pieces(batch.column(0)):
                words = split_words(batch.column(0)[part], not_white_space())
                _, runs = _anchors(words, words.hashes(), size)
                runs, counts = np.unique(runs, return_counts=True)
                runs = np.concatenate([runs, runs[counts > 1]])  # twice, if this batch repeats it
                found = list(by_bucket((runs % np.uint64(buckets)).astype(np.int32), runs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in found], pa.int32()), pa.array([x.tobytes() for _, x in found], pa.binary())],
                    names=["bucket", "data"],
                )

    def note(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        runs = np.sort(np.frombuffer(b"".join(table["data"].to_pylist()), dtype=np.uint64))
        slots = np.zeros(share, dtype=np.uint8)
        slots[_slots(runs[1:][runs[1:] == runs[:-1]], share).ravel()] = 1
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "bits": [zlib.compress(np.packbits(slots), 1)]})

    sent = documents.select("text").mapInArrow(send, "bucket int, data binary")
    noted = sent.groupBy("bucket").applyInArrow(note, "bucket int, bits binary")
    table = np.zeros((buckets, share // 8), dtype=np.uint8)
    for bucket, packed in noted.collect():  # the table's size at most
        table[bucket] = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
    return table


def _is_noted(table: np.ndarray, runs: np.ndarray) -> np.ndarray:
    bucket = (runs % np.uint64(len(table))).astype(np.int64)
    noted = np.ones(len(runs), dtype=bool)
    for slot in _slots(runs, table.shape[1] * 8):
        slot = slot.astype(np.int64)
        noted &= (table[bucket, slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
    return noted


def _candidates(table: np.ndarray, texts: pa.Array, docs: np.ndarray, window: int) -> np.ndarray:
    """The windows that hold a noted anchor, as records."""
    size = window - PERIOD + 1
    words = split_words(texts, not_white_space())
    hashes, text = words.hashes(), words.text_of_word()
    at, runs = _anchors(words, hashes, size)
    at = at[_is_noted(table, runs)]
    whole = run_hashes(hashes, window)
    # A window holds an anchor that starts at its first word or up to PERIOD - 1 words later.
    near = merge_spans(np.maximum(at - PERIOD + 1, 0), at - np.maximum(at - PERIOD + 1, 0) + 1, len(hashes))[: len(whole)]
    chosen = np.flatnonzero(near & (np.arange(len(whole)) + window <= words.first[text[: len(whole)] + 1]))
    found = np.empty(len(chosen), dtype=_WINDOW)
    found["hash"], found["check"] = whole[chosen], run_hashes(mix(hashes), window, seed=1)[chosen]
    found["doc"], found["at"] = docs[text[chosen]], chosen - words.first[text[chosen]]
    return found


def _later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records split into the first of each window and the rest."""
    found = found[np.lexsort((found["at"], found["doc"], found["check"], found["hash"]))]
    same = np.zeros(len(found), dtype=bool)
    same[1:] = (found["hash"][1:] == found["hash"][:-1]) & (found["check"][1:] == found["check"][:-1])
    # Rows that share an id and a place are one window of one document.
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(found))))
    own = (found["doc"] == found["doc"][first]) & (found["at"] == found["at"][first])
    return found[~same], found[same & ~own]


def _removed_rows(found: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int, bytes]]:
    """A row for each document, with the starts of its windows to remove."""
    found = found[np.argsort(found["doc"], kind="stable")]
    for part in np.split(found, np.flatnonzero(np.diff(found["doc"])) + 1):
        if len(part):
            doc = int(part["doc"][0])
            yield doc % buckets, _REMOVED, doc, part["at"].tobytes()


def _sent(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_SENT.names, row, strict=True)) for row in rows], _SENT)


def _removals(documents: DataFrame, window: int, buckets: int, shared) -> DataFrame:
    """Rows (doc, data) from rows (doc_id, text): starts of windows whose words also start earlier."""

    def send(batches):
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for part in pieces(batch.column(1)):
                first, later = _later(_candidates(shared.value, batch.column(1)[part], docs[part], window))
                asked = by_bucket((first["hash"] % np.uint64(buckets)).astype(np.int32), first)
                rows = [(bucket, _ASKED, 0, some.tobytes()) for bucket, some in asked]
                yield from _sent(rows + list(_removed_rows(later, buckets))).to_batches()

    def settle(table: pa.Table) -> pa.Table:
        is_asked = pc.equal(table["kind"], _ASKED)
        asked = np.frombuffer(b"".join(table.filter(is_asked)["data"].to_pylist()), dtype=_WINDOW)
        settled = _sent(list(_removed_rows(_later(asked)[1], buckets)))
        return pa.concat_tables([settled, table.filter(pc.invert(is_asked)).cast(_SENT)])

    return documents.mapInArrow(send, _SENT_DDL).groupBy("bucket").applyInArrow(settle, _SENT_DDL).select("doc", "data")


def _without(texts: pa.Array, removals: pa.Array, window: int) -> pa.Array:
    """Each text's remaining words, joined by one space, with its counts."""
    found = []
    for text, starts in zip(texts, removals, strict=True):
        words = (text.as_py() or "").encode().split()
        kept = words
        if starts.is_valid:
            places = np.frombuffer(b"".join(starts.as_py()), dtype=np.int32)
            gone = merge_spans(places[places + window <= len(words)], window, len(words))
            kept = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
        found.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
    return pa.array(found, pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}))


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Texts without the passages that occur earlier, as ``doc_id, text, n_words, n_removed``.

    Words are runs of anything but white space.  A word goes if a run of ``window`` words that
    covers it also starts earlier: in a document with a smaller id, or earlier in the same one.
    The remaining words are joined by one space.

    A null or empty text has no words and gives an empty text.  Documents with a null id keep
    all words and are compared with none.  Rows that share an id count as one document: they
    do not repeat each other at the same place, and all lose the places at which any of them
    repeats earlier words.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    spark = documents.sparkSession
    buckets = 1 << max(8, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    rows = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    named = rows.where(F.col("doc").isNotNull())
    table = spark.sparkContext.broadcast(_repeated_anchors(named, window, buckets, TABLE_BITS))
    removals = _removals(named, window, buckets, table).groupBy("doc").agg(F.collect_list("data").alias("starts"))
    rest = F.arrow_udf(
        lambda texts, starts: _without(texts, starts, window), "text string, n_words long, n_removed long"
    ).asNondeterministic()
    kept = rows.join(removals, "doc", "left").select("doc", rest("text", "starts").alias("kept"))
    return kept.select(F.col("doc").alias(doc_id), F.col("kept.text").alias(text), "kept.n_words", "kept.n_removed")
