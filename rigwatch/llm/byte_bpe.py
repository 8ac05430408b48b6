"""Byte-level BPE encoding and decoding of text columns with the tokenizers library.

The vocabulary is a rank file: each line has a token's bytes in base 64 and its rank, which
is also its id.  Bytes are shown to the library as characters by the usual table (visible
characters stand for themselves, the others for characters from 256 on).  Decoding turns ids
back into bytes first and bytes into text last, so characters split between tokens come
back whole.

No token crosses the start of a word after a single space.  So texts are cut there, and each
different part goes through the library once; its ids are remembered within bounds.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from rigwatch.llm.words import Words, not_white_space, pieces, text_bytes

#: How many parts a Python worker remembers (give or take a slice's), and up to what length in bytes.
REMEMBERED_PARTS, REMEMBERED_LENGTH = 300_000, 64
#: Parts handed to the library at once; its results are large.
BATCH_PARTS = 2000
#: Unicode's white space beyond ASCII, in UTF-8.
OTHER_SPACE = re.compile("|".join("\x85 \xa0 \u1680 \u2028 \u2029 \u202f \u205f \u3000".split(" ")).encode() + rb"|\xe2\x80[\x80-\x8a]")


def byte_characters() -> list[str]:
    """The character that stands for each byte."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer that merges the neighbours whose joined bytes have the lowest rank."""
    shown = byte_characters()
    text = ["".join(shown[byte] for byte in token) for token in tokens]
    ids = {token: i for i, token in enumerate(text)}
    merges = []
    for token in text:
        cuts = [(token[:i], token[i:]) for i in range(len(token) - 1, 0, -1)]
        merges += [(left, right) for left, right in cuts if left in ids and right in ids]
    tokenizer = Tokenizer(BPE(vocab=ids, merges=merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class Encoder:
    """Encodes texts, remembering the ids of the parts that it has met."""

    def __init__(self, tokens: list[bytes]):
        self._tokenizer = build_tokenizer(tokens)
        self._known: dict[bytes, bytes] = {}

    def _look_up(self, parts: list[bytes]) -> list[bytes]:
        """Each part's ids as 32-bit integers."""
        if len(self._known) > REMEMBERED_PARTS:
            self._known = {}
        found = list(map(self._known.get, parts))
        new = [i for i, ids in enumerate(found) if ids is None]
        for some in batched(new, BATCH_PARTS):
            encoded = self._tokenizer.encode_batch_fast([parts[i].decode() for i in some], add_special_tokens=False)
            for i, result in zip(some, encoded, strict=True):
                found[i] = array("i", result.ids).tobytes()
                if len(parts[i]) <= REMEMBERED_LENGTH:
                    self._known[parts[i]] = found[i]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text begin, ending with their total."""
        data, offsets = text_bytes(texts)
        parts = _cut(data, offsets)
        which, part = _different(parts)
        whole = data.tobytes()
        each = self._look_up([whole[a:b] for a, b in zip(parts.start[which].tolist(), parts.end[which].tolist(), strict=True)])
        size = np.fromiter(map(len, each), dtype=np.int32, count=len(each)) >> 2
        sizes, begin = size[part], (np.cumsum(size) - size)[part]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(b"".join(each), dtype=np.int32)
        return ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)], ends[parts.first]


def _cut(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Parts that are encoded on their own: they begin with a single space between visible characters."""
    space = ~not_white_space()[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-2] = (data[1:-1] == 0x20) & ~space[:-2] & ~space[2:]
    # Other white space than ASCII's can join what stands on both sides of a space.
    text = data.tobytes()
    for match in OTHER_SPACE.finditer(text):
        at = np.searchsorted(offsets, match.start(), side="right") - 1
        begins[offsets[at] : offsets[at + 1]] = False
    begins[offsets[:-1]] = True
    begins[-1] = False
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, offsets))


def _different(parts: Words) -> tuple[np.ndarray, np.ndarray]:
    """An example of each different part, and for each part the place of its example.

    ``parts`` follow each other without gaps.  Parts with equal hashes are compared byte by byte.
    """
    _, which, part = np.unique(parts.hashes(), return_index=True, return_inverse=True)
    sizes, example = parts.end - parts.start, which[part]
    at = np.arange(len(parts.data)) + np.repeat(parts.start[example] - parts.start, sizes)
    if (sizes == sizes[example]).all() and (parts.data[at] == parts.data).all():
        return which, part
    whole = parts.data.tobytes()
    texts = np.array([whole[a:b] for a, b in zip(parts.start, parts.end, strict=True)] + [None], dtype=object)[:-1]
    return np.unique(texts, return_index=True, return_inverse=True)[1:]


@lru_cache(maxsize=1)
def _tokens(name: str) -> list[bytes]:
    return read_ranks(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return Encoder(_tokens(name))


def share_ranks(spark: SparkSession, path: str) -> str:
    """Send the rank file to every executor once; returns the name that the columns below take."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(text: Column | str, ranks: str) -> Column:
    """Token ids of each text, without special tokens; a null or empty text has none."""

    return F.arrow_udf(lambda texts: _ids(texts, ranks), "array<int>").asNondeterministic()(text)


def _ids(texts: pa.Array, ranks: str) -> pa.Array:
    found = []
    for part in pieces(texts):
        ids, ends = _encoder(ranks).encode(texts[part])
        found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())))
    return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))


def decode(ids: Column | str, ranks: str) -> Column:
    """The bytes that the ids stand for; null ids give null."""

    return F.arrow_udf(lambda rows: _bytes(rows, ranks), "binary").asNondeterministic()(ids)


def _bytes(rows: pa.Array, ranks: str) -> pa.Array:
    token = _tokens(ranks).__getitem__
    return pa.array((b"".join(map(token, row.values.to_pylist())) if row.is_valid else None for row in rows), pa.binary())


def round_trip(text: Column | str, ranks: str) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``bytes``, what they decode to; needs one Python worker a task."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, ranks)
        return pa.StructArray.from_arrays([ids, _bytes(ids, ranks)], ["ids", "bytes"])

    return F.arrow_udf(both, "ids array<int>, bytes binary").asNondeterministic()(text)


def offsets(text: Column | str, ids: Column | str, ranks: str) -> Column:
    """For each token, the character of the text in which its first byte lies.

    Tokens that start within a character have that character's offset.
    """

    def places(texts: pa.Array, rows: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        found = []
        for text, row in zip(texts, rows, strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            lengths = sizes[row.values.to_numpy()] if row.is_valid else sizes[:0]
            found.append(character[np.cumsum(lengths) - lengths])
        return pa.array(found, pa.list_(pa.int32()))

    return F.arrow_udf(places, "array<int>").asNondeterministic()(text, ids)
