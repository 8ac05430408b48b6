"""Words of Arrow text columns as numpy arrays: boundaries, 64-bit hashes, hashes of word runs.

Texts are cut into words byte-wise, which is right for UTF-8 whenever every character
beyond ASCII belongs to a word (or every such character doesn't).  All work is done on
whole arrays, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Text bytes handled at once; temporary arrays take about 40 times as much.
PIECE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_MODULUS = 1 << 64


def not_white_space() -> np.ndarray:
    """By byte: True unless it is a space or one of the controls 09 to 0D."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """By byte: True for ASCII letters and digits and for all of a character beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    table[0x80:] = True
    for first, last in ("09", "az", "AZ"):
        table[ord(first) : ord(last) + 1] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base to the powers 0 to n, modulo 2**64."""
    return _power_table(int(base), 1 << n.bit_length())[: n + 1]


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, _MODULUS))


@dataclass
class Words:
    """Words of several texts: text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(_WORD_BASE, n)[:n], out=sums[1:])
        undo = _powers(_inverse(_WORD_BASE), n)
        return mix((sums[self.end] - sums[self.start]) * undo[self.start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and where each begins, ending with their total; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    if not len(texts) or not buffer:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, is_word: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of word bytes in each text; null texts have none."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values, by the run's first position."""
    n = len(words)
    if n < length or not length:
        return np.zeros(0, dtype=np.uint64)
    base = _BASE + np.uint64(2 * seed)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * _powers(base, n)[:n], out=sums[1:])
    undo = _powers(_inverse(base), n)[: n - length + 1]
    return mix((sums[length:] - sums[:-length]) * undo)


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[slice]:
    """Slices of the column with up to ``most`` text bytes each; a longer text stands alone."""
    sizes = np.zeros(len(texts) + 1, dtype=np.int64)
    lengths = pa.compute.binary_length(texts.cast(pa.large_string())).fill_null(0)
    np.cumsum(lengths.to_numpy(zero_copy_only=False), out=sizes[1:])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, side="right")) - 1)
        yield slice(at, to)
        at = to


def merge_spans(start: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """True for each of ``total`` positions covered by a span that begins at ``start``."""
    change = np.bincount(start, minlength=total + 1) - np.bincount(start + length, minlength=total + 1)
    return np.cumsum(change[:total]) > 0


def by_bucket(bucket: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket's number and values."""
    order = np.argsort(bucket, kind="stable")
    bucket, values = bucket[order], values[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for part, first in zip(np.split(values, cuts), np.concatenate([[0], cuts]), strict=True):
        if len(part):
            yield int(bucket[first]), part


def count_values(arrays: Iterable[np.ndarray], most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Different values of all arrays and how often each occurs, with about ``most`` values held at once."""
    values, counts, waiting, size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), [], 0
    for array in chain(arrays, [None]):
        if array is not None:
            waiting.append(array)
            size += len(array)
        if waiting and (array is None or size >= most):
            new, n = np.unique(np.concatenate(waiting), return_counts=True)
            values, place = np.unique(np.concatenate([values, new]), return_inverse=True)
            counts = np.bincount(place, weights=np.concatenate([counts, n])).astype(np.int64)
            waiting, size = [], 0
    return values, counts
