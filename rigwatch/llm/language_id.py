"""Language identification by the rank order of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three characters) over
all its training texts.  A text's own list is compared with each profile by how far every
n-gram is out of place; the language with the smallest total wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.llm.words import count_values

#: Length of a profile.
RANKS = 300
#: Given to texts without letters.
UNKNOWN = "und"

_CHARACTER_BITS = 21
_BLANK = 0x20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: itself for a letter, a blank for anything else."""
    return np.array([i if chr(i).isalpha() else _BLANK for i in range(0x110000)], dtype=np.uint64)


def n_grams(text: str) -> np.ndarray:
    """The codes of a text's n-grams, repeats included.  Between words stands one blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    letters = _letters()[points]
    letters = letters[np.concatenate([[True], (letters[1:] != _BLANK) | (letters[:-1] != _BLANK)])]
    shift = np.uint64(_CHARACTER_BITS)
    pairs = (letters[:-1] << shift) | letters[1:]
    triples = (pairs[:-1] << shift) | letters[2:]
    return np.concatenate([letters[letters != _BLANK], pairs, triples]).view(np.int64)


def language_profiles(rows: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows (lang, gram, rank) from all texts with a language; equally frequent n-grams go by code."""

    def count(batches):
        for batch in batches:
            names = np.array(batch.column(0).to_pylist())
            for name in np.unique(names).tolist():
                own = (batch.column(1)[i].as_py() for i in np.flatnonzero(names == name).tolist())
                grams, n = count_values(map(n_grams, own))
                yield pa.RecordBatch.from_pydict({"lang": [name] * len(grams), "gram": grams, "n": n})

    labelled = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # Compared as it is, the row number lets Spark cut each task's n-grams before they meet.
    return counts.withColumn("place", rank).where(F.col("place") <= RANKS).select("lang", "gram", (F.col("place") - 1).alias("rank"))


class Profiles:
    """The profiles' n-grams with their rank in each language (RANKS where they have none)."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], dtype=np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams)), RANKS)
        for lang, gram, rank in rows:
            self.ranks[self.languages.index(lang), np.searchsorted(self.grams, gram)] = rank

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near it is from 0 to 1."""
        grams, counts = np.unique(n_grams(text or ""), return_counts=True)
        if not self.languages or not (grams < 1 << _CHARACTER_BITS).any():  # single letters have the smallest codes
            return UNKNOWN, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[:RANKS]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == grams, self.ranks[:, at], RANKS)
        distance = np.where(ranks < RANKS, np.abs(ranks - np.arange(len(grams))), RANKS).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (RANKS * len(grams))


def identify_language(text: Column | str, profiles: DataFrame) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    The score is 1 for a text whose n-grams all have their rank in the profile, and 0 if the
    profile has none of them.  Equally near languages go by name.  A null text, or one
    without letters, is ``und`` with score 0; so is every text if there are no profiles.
    """
    known = Profiles([tuple(row) for row in profiles.select("lang", "gram", "rank").collect()])  # RANKS for each language

    def identify(texts: pa.Array) -> pa.Array:
        found = [known.identify(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    return F.arrow_udf(identify, "lang string, score double").asNondeterministic()(text)
