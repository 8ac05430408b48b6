"""Benchmark decontamination with suffix arrays over the training text.

Every Arrow batch of documents is a shard.  Its words are sorted into a suffix array,
in which every suffix of every benchmark item is looked up by binary search.  That gives
the longest verbatim match at each training position and the places of all benchmark
windows.  Shards are searched where they lie, so documents are never shuffled.

The benchmark is read in blocks of bounded size.  Each block is broadcast and searched in
one pass; normally there is one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.names import fresh_name
from rigwatch.llm.words import letters_and_digits, merge_spans, pieces, run_hashes, split_words

#: Text of the benchmark items searched, and so broadcast, at once.
BLOCK_BYTES = 8 << 20

OVERLAP = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "longest_words": pa.int32(),
        "longest_at": pa.int32(),
        "spans": pa.list_(pa.int32()),
    }
)
OVERLAP_DDL = "n_words long, n_hit long, items array<string>, longest_words int, longest_at int, spans array<int>"


@dataclass
class BenchmarkIndex:
    """Words of a block of benchmark items as numbers (0 stands between items), with their windows.

    Equal windows are one: ``window_of`` has the number of the window that begins at a place, or -1.
    Windows of the same items share a group; ``owners`` has the items of each group.
    """

    vocabulary: np.ndarray
    sequence: np.ndarray
    stem: int
    stems: np.ndarray
    stem_at: np.ndarray
    window_of: np.ndarray
    window_length: np.ndarray
    group_of: np.ndarray
    owners: list[np.ndarray]
    items: list[str]

    def items_of(self, groups: np.ndarray) -> set[str]:
        every = [self.owners[group] for group in groups.tolist()]
        return {self.items[i] for i in np.unique(np.concatenate(every)).tolist()} if every else set()


def build_index(items: list[tuple[str, str]], window: int) -> BenchmarkIndex | None:
    """Index (id, text) pairs; None if no item has a word.  Shorter items are one window each."""
    words = split_words(pa.array([text for _, text in items], pa.large_string()), letters_and_digits(), lower=True)
    hashes = words.hashes()
    if not len(hashes):
        return None
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    item = words.text_of_word()
    at = np.arange(len(hashes)) + item
    sequence = np.zeros(len(hashes) + len(items) + 1, dtype=np.int64)
    sequence[at] = numbers + 1
    length = np.minimum(words.counts, window)[item]
    begins = np.arange(len(hashes)) + length <= words.first[item + 1]
    stem = int(min(3, length.min()))
    inside = np.arange(len(hashes)) + stem <= words.first[item + 1]
    stem_at = at[inside]
    stems = run_hashes(sequence.astype(np.uint64), stem)[stem_at]
    order = np.argsort(stems, kind="stable")
    names = sorted({name for name, _ in items})
    place = {name: i for i, name in enumerate(names)}
    owner = np.array([place[name] for name, _ in items])[item]
    ranks, window_of, lengths = block_ranks(sequence, window), np.full(len(sequence), -1), []
    for size in np.unique(length[begins]).tolist():
        some = at[begins & (length == size)]
        distinct, number = np.unique(_blocks_at(ranks, some, size), return_inverse=True)
        window_of[some] = number + len(lengths)
        lengths += [size] * len(distinct)
    pairs = np.unique(window_of[at[begins]] * len(names) + owner[begins])
    cuts = np.searchsorted(pairs, np.arange(1, len(lengths)) * len(names))
    groups: dict[bytes, int] = {}
    group_of = [groups.setdefault(owners.tobytes(), len(groups)) for owners in np.split(pairs % len(names), cuts)]
    owners = [np.frombuffer(group, dtype=np.int64) for group in groups]
    return BenchmarkIndex(
        vocabulary, sequence, stem, stems[order], stem_at[order], window_of, np.array(lengths),
        np.array(group_of), owners, names,
    )


def block_ranks(sequence: np.ndarray, depth: int) -> list[np.ndarray]:
    """By place, the rank of the next 1, 2, 4 and so on numbers, until ``depth`` is reached or all differ.

    Blocks are compared up to their first 0; what begins with 0 has rank 0.
    """
    at = np.flatnonzero(sequence)
    ranks, values = [], sequence[at]
    while True:
        distinct, order = np.unique(values, return_inverse=True)
        rank = np.zeros(len(sequence) + 1, dtype=np.int32)
        rank[at] = order + 1
        ranks.append(rank)
        known = 1 << (len(ranks) - 1)
        if known >= depth or len(distinct) == len(at):
            return ranks
        values = (rank[at].astype(np.int64) << 32) + rank[np.minimum(at + known, len(sequence))]


def _blocks_at(ranks: list[np.ndarray], at: np.ndarray, size: int) -> np.ndarray:
    """Numbers that are equal where the next ``size`` numbers are; none of these may be 0."""
    level = min(size.bit_length(), len(ranks)) - 1
    return (ranks[level][at].astype(np.int64) << 32) + ranks[level][at + size - (1 << level)]


def _common(ranks: list[np.ndarray], left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many numbers are the same from places ``a`` and ``b`` on, up to the next 0."""
    same, end = np.zeros(len(a), dtype=np.int64), len(ranks[0]) - 1
    for level in reversed(range(len(ranks))):
        rank = ranks[level]
        same += (rank[np.minimum(a + same, end)] == rank[np.minimum(b + same, end)]).astype(np.int64) << level
    return np.minimum(same, np.minimum(left[a], left[b]))


def _runs(sequence: np.ndarray) -> np.ndarray:
    """Places of the numbers other than 0, and of the 0 after each run of them."""
    filled = np.append(sequence != 0, False)
    filled[1:] |= filled[:-1].copy()
    return np.flatnonzero(filled[:-1])


def search(index: BenchmarkIndex, sequence: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look the benchmark's suffixes up in the suffix array of the training sequence.

    ``stems`` are the hashes of the benchmark's stems in the sequence; suffixes without one match
    nothing.  Returns the longest match at each training position, and the position and number of
    each benchmark window found there.  Time grows with the words that match, not with their square.
    """
    longest = np.zeros(len(sequence), dtype=np.int32)
    found_at, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    if not len(stems):
        return longest, found_at[0], found[0]
    low, high = np.searchsorted(index.stems, stems), np.searchsorted(index.stems, stems, side="right")
    sizes = high - low
    shared = index.stem_at[np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)]
    tested = np.where(merge_spans(shared, index.stem, len(index.sequence)), index.sequence, 0)
    own, theirs = _runs(sequence), _runs(tested)
    both = np.concatenate([sequence[own], [0], tested[theirs], [0]])
    ends = np.flatnonzero(both == 0)
    left = ends[np.searchsorted(ends, np.arange(len(both)))] - np.arange(len(both))
    ranks = block_ranks(both, int(left.max()))
    at = np.flatnonzero(both)
    at = at[np.argsort(ranks[-1][at], kind="stable")]
    suffixes, queries = at[at < len(own)], at[at > len(own)]
    place = np.searchsorted(ranks[-1][suffixes], ranks[-1][queries])
    # The longest match of a suffix is with the benchmark's suffix just before or just after it.
    after = np.searchsorted(place, np.arange(len(suffixes)), side="right")
    for near in (after - 1, after):
        on = (near >= 0) & (near < len(queries))
        into = own[suffixes[on]]
        longest[into] = np.maximum(longest[into], _common(ranks, left, suffixes[on], queries[near[on]]))
    window = index.window_of[theirs[queries - len(own) - 1]]
    whole = (window >= 0) & (left[queries] >= index.window_length[window])
    window, first = np.unique(window[whole], return_index=True)
    begins = queries[whole][first]
    for size in np.unique(index.window_length[window]).tolist():
        chosen, fits = index.window_length[window] == size, suffixes[left[suffixes] >= size]
        known, order = np.unique(_blocks_at(ranks, begins[chosen], size), return_index=True)
        blocks = _blocks_at(ranks, fits, size)
        to = np.minimum(np.searchsorted(known, blocks), len(known) - 1)
        equal = known[to] == blocks
        found_at.append(own[fits[equal]])
        found.append(window[chosen][order[to[equal]]])
    return longest, np.concatenate(found_at), np.concatenate(found)


def _overlaps(index: BenchmarkIndex, texts: pa.Array, before: list[dict] | None) -> Iterator[dict]:
    """One record for each text; ``before`` has those of the blocks searched so far."""
    words = split_words(texts, letters_and_digits(), lower=True)
    hashes, text = words.hashes(), words.text_of_word()
    place = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
    sequence = np.zeros(len(hashes) + len(texts), dtype=np.int64)
    at = np.arange(len(hashes)) + text
    sequence[at] = np.where(index.vocabulary[place] == hashes, place + 1, 0)
    # A match starts with words that start somewhere in the benchmark; other words can't belong to one.
    runs = run_hashes(sequence.astype(np.uint64), index.stem)
    stems = np.flatnonzero(index.stems[np.minimum(np.searchsorted(index.stems, runs), len(index.stems) - 1)] == runs)
    sequence[~merge_spans(stems, index.stem, len(sequence))] = 0
    longest, found_at, found = search(index, sequence, np.unique(runs[stems]))
    first = words.first + np.arange(len(texts) + 1)
    hit = merge_spans(found_at, index.window_length[found], len(sequence))
    owner = np.searchsorted(first, found_at, side="right") - 1
    pairs = np.unique(owner * len(index.owners) + index.group_of[found])
    groups_from = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(index.owners))
    touched = np.zeros(len(texts), dtype=bool)
    touched[owner] = True
    touched[np.searchsorted(first, np.flatnonzero(longest), side="right") - 1] = True
    for i, n in enumerate(words.counts.tolist()):
        record = {"n_words": n, "n_hit": 0, "items": [], "longest_words": 0, "longest_at": None, "spans": []}
        old = before[i] if before else record
        if not touched[i]:
            yield old
            continue
        mask, matches = hit[first[i] : first[i] + n], longest[first[i] : first[i] + n]
        names = index.items_of(pairs[groups_from[i] : groups_from[i + 1]] % len(index.owners))
        if old["spans"]:
            spans = np.array(old["spans"]).reshape(-1, 2)
            mask = mask | merge_spans(spans[:, 0], spans[:, 1] - spans[:, 0], n)
        best = int(matches.argmax())
        longer = matches[best] > old["longest_words"]
        yield {
            "n_words": n,
            "n_hit": int(mask.sum()),
            "items": sorted(names | set(old["items"])),
            "longest_words": int(matches[best]) if longer else old["longest_words"],
            "longest_at": best if longer else old["longest_at"],
            "spans": np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))).tolist(),
        }


def _blocks(benchmark: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of up to ``most`` text bytes; a longer item stands alone."""
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).where(F.col(text) != "")
    block, size = [], 0
    for name, passage in rows.toLocalIterator():
        if block and size + len(passage) > most:
            yield block
            block, size = [], 0
        block.append((name, passage))
        size += len(passage)
    if block:
        yield block


def benchmark_overlap(
    benchmark: DataFrame, text: Column | str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column with each text's verbatim overlap with the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A
    benchmark window is ``window`` consecutive words of an item, or the whole of a shorter
    item.  The struct has ``n_words``; ``n_hit``, the words inside any occurrence of a
    window; ``items``, the sorted ids (as text) of the items whose windows occur;
    ``longest_words`` and ``longest_at``, length and first word of the longest match of at least
    three words (fewer if an item is shorter); ``spans``, the hit words as start, end, start, end
    and so on.

    A null or empty text has no words and no overlap.  Items without words are skipped; a
    null item id counts as the empty string, and items with the same id as one.
    """
    text = F.col(text) if isinstance(text, str) else text
    result = None
    for block in _blocks(benchmark, item_id, item_text, block_bytes):
        if index := build_index(block, window):
            shared = benchmark.sparkSession.sparkContext.broadcast(index)
            result = _search_pass(shared, text, result)
    return _search_pass(None, text, None) if result is None else result


def _search_pass(shared, text: Column, before: Column | None) -> Column:
    def overlap(texts: pa.Array, records: pa.Array | None = None) -> pa.Array:
        found = []
        for part in pieces(texts):
            some = texts[part]
            if shared is None:
                counts = split_words(some, letters_and_digits()).counts.tolist()
                found += [{"n_words": n, "n_hit": 0, "items": [], "longest_words": 0, "spans": []} for n in counts]
            else:
                found += _overlaps(shared.value, some, None if records is None else records[part].to_pylist())
        return pa.array(found, OVERLAP)

    if before is None:
        return F.arrow_udf(lambda texts: overlap(texts), OVERLAP_DDL).asNondeterministic()(text)
    return F.arrow_udf(lambda texts, records: overlap(texts, records), OVERLAP_DDL).asNondeterministic()(text, before)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they were."""
    overlap = fresh_name("overlap", documents.columns)
    searched = documents.withColumn(overlap, benchmark_overlap(benchmark, F.col(text), **options))
    return searched.where(F.col(overlap)["n_hit"] == 0).drop(overlap)
