"""Toxicity by a small recurrent network that reads every text in overlapping windows.

A word enters as its own vector, if the training texts have it often enough, and as the mean of
vectors for its runs of characters, so that new, bent and misspelt words say something too.  Two
gated recurrent units read each window, one forwards and one backwards.  Attention weighs their
states, and the weighted mean gives the window's score.  A text scores as its worst window.

Only whole texts have labels, so the network learns from the window of each text that it finds
worst at the time.  It is trained in numpy, in one task, from a bounded sample of labelled texts.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.llm.words import Words, letters_and_digits, pieces, run_hashes, split_words

#: Words of a window, and from one window to the next.
WINDOW, STEP = 32, 16
HIDDEN, WORD_SIZE, CHARACTER_SIZE = 8, 8, 16
#: Lengths of the runs of characters (bytes, with a mark at both ends of a word), which share vectors by hash.
RUNS, CHARACTER_VECTORS = (3, 5, 7), 1 << 14
#: Words with a vector of their own: the most frequent, each seen so many times at least.
VOCABULARY, TIMES_OF_WORD = 1 << 13, 5
#: Share of the words without their own vector in training, so that the characters must tell as well.
UNKNOWN = 0.5
EPOCHS, BATCH, RATE = 10, 64, 0.01
#: Windows computed at once.
WINDOWS_AT_ONCE = 2048
#: Up to so many windows of a text, evenly spread, are learnt from; all are scored.
LEARNT_WINDOWS = 64

Parameters = dict[str, np.ndarray]


@dataclass
class Lexicon:
    """The different words of some texts: which vectors belong to each."""

    own: np.ndarray
    """Place in the vocabulary, from 1; 0 if it isn't there."""
    runs: np.ndarray
    """Character vectors of all words, one word after the other."""
    first: np.ndarray
    """Where each word's begin in ``runs``."""

    def mean_of_runs(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.first):
            return vectors[:0]
        sizes = np.diff(self.first, append=len(self.runs))[:, None].astype(vectors.dtype)
        return np.add.reduceat(vectors[self.runs], self.first) / sizes


def look_up(words: Words, vocabulary: np.ndarray) -> tuple[Lexicon, np.ndarray]:
    """The lexicon of some words, and the place of each word in it, from 1.

    ``vocabulary`` has the sorted hashes of the words with a vector of their own.
    """
    known, example, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
    at = np.searchsorted(vocabulary, known)
    own = np.where(np.append(vocabulary, np.uint64(0))[at] == known, at + 1, 0)
    start, sizes = words.start[example], words.end[example] - words.start[example] + 2
    end = np.cumsum(sizes)
    spelt = np.zeros(sizes.sum() + RUNS[-1], dtype=np.uint64)
    at = np.arange(len(spelt) - RUNS[-1])
    inside = np.ones(len(at), dtype=bool)
    inside[end - 1] = inside[end - sizes] = False
    spelt[at[inside]] = words.data[(at - np.repeat(end - sizes + 1 - start, sizes))[inside]]
    runs = np.stack([run_hashes(spelt, size, seed=size)[: len(at)] for size in RUNS], axis=1) % np.uint64(CHARACTER_VECTORS)
    whole = (np.repeat(end, sizes) - at)[:, None] >= RUNS
    first = np.cumsum(whole.sum(axis=1)) - whole.sum(axis=1)
    return Lexicon(own, runs[whole].astype(np.int64), first[end - sizes]), place + 1


def cut_windows(places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows over texts, as rows of word places filled up with 0, and the text of each.

    Text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``.  A text without words has one empty window.
    """
    counts = np.diff(first)
    windows = np.maximum(-(-(counts - WINDOW) // STEP), 0) + 1
    text = np.repeat(np.arange(len(counts)), windows)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * STEP
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < counts[text][:, None]
    return np.where(inside, np.append(places, 0)[np.where(inside, first[text][:, None] + at, -1)], 0), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_gates(lexicon: Lexicon, model: Parameters) -> tuple[np.ndarray, np.ndarray]:
    """What each word adds to the gates of both readers, after a row for no word; and the words' vectors."""
    vectors = np.hstack([model["words"][lexicon.own], lexicon.mean_of_runs(model["characters"])])
    return np.vstack([np.zeros_like(model["bias"]), vectors @ model["input"] + model["bias"]]), vectors


def read_windows(windows: np.ndarray, gates: np.ndarray, model: Parameters, keep: bool = False) -> tuple[np.ndarray, dict]:
    """The logit of each window; with ``keep`` also all that the gradients need."""
    n = len(windows)
    turns = np.stack([windows.T, windows.T[::-1]], axis=1)
    state, kept = np.zeros((2, n, HIDDEN), gates.dtype), []
    states = np.empty((WINDOW, *state.shape), gates.dtype)
    table = gates.reshape(len(gates), 2, 3 * HIDDEN)
    for turn, places in enumerate(turns):
        given = np.stack([table[places[0], 0], table[places[1], 1]])
        back = state @ model["state"]
        both = _sigmoid(given[..., : 2 * HIDDEN] + back[..., : 2 * HIDDEN])
        update, reset = both[..., :HIDDEN], both[..., HIDDEN:]
        new = np.tanh(given[..., 2 * HIDDEN :] + reset * back[..., 2 * HIDDEN :])
        update = update * (places > 0)[..., None]
        if keep:
            kept.append((state, update, reset, new, back[..., 2 * HIDDEN :]))
        state = state + update * (new - state)
        states[turn] = state
    joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    weights = np.where(windows.T > 0, joined @ model["attention"], np.float32(-30))
    weights = np.exp(weights - weights.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weights, joined)
    return pooled @ model["output"] + model["base"][0], {"turns": turns, "kept": kept, "joined": joined, "weights": weights, "pooled": pooled}


def gradients(windows: np.ndarray, wanted: np.ndarray, lexicon: Lexicon, model: Parameters) -> Parameters:
    """How the mean loss of the windows changes with each parameter."""
    gates, vectors = word_gates(lexicon, model)
    logits, seen = read_windows(windows, gates, model, keep=True)
    joined, weights, pooled = seen["joined"], seen["weights"], seen["pooled"]
    off = (_sigmoid(logits) - wanted) / len(windows)
    found = {"output": pooled.T @ off, "base": off.sum(keepdims=True)}
    to_pooled = off[:, None] * model["output"]
    to_weights = weights * (np.einsum("tnh,nh->tn", joined, to_pooled) - (pooled * to_pooled).sum(axis=1))
    to_weights = np.where(windows.T > 0, to_weights, 0)
    found["attention"] = np.einsum("tn,tnh->h", to_weights, joined)
    to_joined = weights[:, :, None] * to_pooled + to_weights[:, :, None] * model["attention"]
    to_states = np.stack([to_joined[..., :HIDDEN], to_joined[::-1, :, HIDDEN:]], axis=1)
    found["state"] = np.zeros_like(model["state"])
    to_gates = np.zeros((WINDOW, 2, len(windows), 3 * HIDDEN), gates.dtype)
    later = np.zeros_like(to_states[0])
    for turn in range(WINDOW - 1, -1, -1):
        state, update, reset, new, back = seen["kept"][turn]
        now = to_states[turn] + later
        to_new = now * update * (1 - new**2)
        to_update = now * (new - state) * update * (1 - update)
        to_reset = to_new * back * reset * (1 - reset)
        through = np.concatenate([to_update, to_reset, to_new * reset], axis=2)
        found["state"] += state.transpose(0, 2, 1) @ through
        later = now * (1 - update) + through @ model["state"].transpose(0, 2, 1)
        to_gates[turn] = np.concatenate([to_update, to_reset, to_new], axis=2)
    to_table = np.zeros((len(gates), 2, 3 * HIDDEN), gates.dtype)
    for side in (0, 1):
        _add_rows(to_table[:, side], seen["turns"][:, side].ravel(), to_gates[:, side].reshape(-1, 3 * HIDDEN))
    to_table = to_table[1:].reshape(len(vectors), -1)
    found["bias"], found["input"] = to_table.sum(axis=0), vectors.T @ to_table
    to_vectors = to_table @ model["input"].T
    found["words"], found["characters"] = np.zeros_like(model["words"]), np.zeros_like(model["characters"])
    _add_rows(found["words"], lexicon.own, to_vectors[:, :WORD_SIZE])
    sizes = np.diff(lexicon.first, append=len(lexicon.runs))
    _add_rows(found["characters"], lexicon.runs, np.repeat(to_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
    found["words"][0] = 0
    return found


def _add_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to its place in the table."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    if len(first):
        table[places[first]] += np.add.reduceat(rows[order], first)


def new_model(words: int) -> Parameters:
    random = np.random.default_rng(11)
    size = WORD_SIZE + CHARACTER_SIZE
    draw = lambda scale, *shape: (random.standard_normal(shape) * scale).astype(np.float32)
    return {
        "words": np.vstack([np.zeros((1, WORD_SIZE), np.float32), draw(0.3, words, WORD_SIZE)]),
        "characters": draw(0.5, CHARACTER_VECTORS, CHARACTER_SIZE),
        "input": draw(size**-0.5, size, 6 * HIDDEN),
        "bias": np.zeros(6 * HIDDEN, np.float32),
        "state": draw(HIDDEN**-0.5, 2, HIDDEN, 3 * HIDDEN),
        "attention": draw(0.3, 2 * HIDDEN),
        "output": draw(0.3, 2 * HIDDEN),
        "base": np.zeros(1, np.float32),
    }


def _some_words(windows: np.ndarray, lexicon: Lexicon) -> tuple[np.ndarray, Lexicon]:
    """The windows with places in a lexicon of their own words only."""
    used, places = np.unique(np.append(windows, 0), return_inverse=True)
    used = used[1:] - 1
    ends = np.append(lexicon.first, len(lexicon.runs))
    sizes = ends[used + 1] - ends[used]
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(ends[used] - first, sizes)
    return places[:-1].reshape(windows.shape), Lexicon(lexicon.own[used], lexicon.runs[at], first)


def score_windows(windows: np.ndarray, lexicon: Lexicon, model: Parameters) -> np.ndarray:
    """The logit of each window."""
    gates, _ = word_gates(lexicon, model)
    parts = [read_windows(windows[at : at + WINDOWS_AT_ONCE], gates, model)[0] for at in range(0, len(windows), WINDOWS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def train(windows: np.ndarray, text: np.ndarray, toxic: np.ndarray, lexicon: Lexicon, words: int) -> Parameters:
    """A model from the windows of some texts, with the number and the label of the text of each window.

    ``words`` is the size of the vocabulary.  ``toxic`` has the label of each text.
    """
    random, model = np.random.default_rng(12), new_model(words)
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in model.items()}
    steps = 0
    for epoch in range(EPOCHS):
        # At first any window stands for its text, later the worst one.
        rank = random.random(len(windows)) if epoch < 2 else score_windows(windows, lexicon, model)
        order = np.lexsort((rank, text))
        worst = order[np.flatnonzero(np.diff(text[order], append=-1))]
        order = random.permutation(worst)
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            own, some = _some_words(windows[chosen], lexicon)
            some.own[random.random(len(some.own)) < UNKNOWN] = 0
            steps += 1
            rate = RATE * (1 - epoch / EPOCHS) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            for name, change in gradients(own, toxic[text[chosen]], some, model).items():
                mean, square = moments[name]
                mean += 0.1 * (change - mean)
                square += 0.001 * (change**2 - square)
                model[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    return model


def _read(texts: pa.Array) -> Words:
    return split_words(texts, letters_and_digits(), lower=True)


def excerpts(texts: pa.Array) -> pa.Array:
    """The texts' words, of longer texts those of ``LEARNT_WINDOWS`` windows."""
    found = []
    for piece in pieces(texts):
        words = _read(texts[piece])
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            places = np.arange(first, last)
            if len(places) > LEARNT_WINDOWS * WINDOW:
                begin = np.linspace(first, last - WINDOW, LEARNT_WINDOWS).astype(np.int64)
                places = np.unique(begin[:, None] + np.arange(WINDOW))
            found.append(b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in places))
    return pa.array(found, pa.binary()).cast(pa.string())


def fit(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, Parameters]:
    """The vocabulary and the network for texts with their labels, 0 or 1."""
    words = _read(texts)
    known, times = np.unique(words.hashes(), return_counts=True)
    frequent = np.flatnonzero(times >= TIMES_OF_WORD)
    vocabulary = np.sort(known[frequent[np.argsort(-times[frequent], kind="stable")[:VOCABULARY]]])
    lexicon, places = look_up(words, vocabulary)
    windows, text = cut_windows(places, words.first)
    return vocabulary, train(windows, text, toxic.astype(np.float32), lexicon, len(vocabulary))


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = 2500
) -> tuple[np.ndarray, Parameters]:
    """A vocabulary and a network from up to ``sample`` documents of each label, 0 and 1, drawn by hash of their id.

    ``labels`` has the columns ``doc_id`` and ``toxic``.  Other labels are ignored, and so are null ids
    and texts.  Of documents that share an id, one counts.  Without any document, every score will be 0.5.
    """
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    labelled = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    drawn = labelled.dropDuplicates(["id"]).withColumn("turn", turn).where(F.col("turn") <= sample).drop("turn")
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    texts = texts.join(F.broadcast(drawn), "id").select("id", "toxic", F.arrow_udf(excerpts, "string")("text").alias("text"))

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        vocabulary, model = fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())
        file = io.BytesIO()
        np.savez(file, vocabulary=vocabulary, **model)
        return pa.table({"model": pa.array([file.getvalue()], pa.binary())})

    found = texts.dropDuplicates(["id"]).withColumn("all", F.lit(0)).groupBy("all").applyInArrow(learn, "model binary").first()
    if not found:
        return np.zeros(0, np.uint64), {name: value * 0 for name, value in new_model(0).items()}
    model = dict(np.load(io.BytesIO(found["model"])))
    return model.pop("vocabulary"), model


def score_texts(texts: pa.Array, vocabulary: np.ndarray, model: Parameters) -> np.ndarray:
    """The worst window's probability of being toxic, for each text."""
    found = [np.zeros(0)]
    for piece in pieces(texts):
        words = _read(texts[piece])
        lexicon, places = look_up(words, vocabulary)
        windows, text = cut_windows(places, words.first)
        worst = np.maximum.reduceat(score_windows(windows, lexicon, model), np.flatnonzero(np.diff(text, prepend=-1)))
        found.append(_sigmoid(worst.astype(np.float64)))
    return np.concatenate(found)


def toxicity(text: Column | str, learnt: tuple[np.ndarray, Parameters]) -> Column:
    """How likely each text is to be labelled toxic, from 0 to 1; null texts count as empty."""
    return F.arrow_udf(lambda texts: pa.array(score_texts(texts, *learnt)), "double")(text)
