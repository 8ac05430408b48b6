import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rigwatch.llm import queries
from rigwatch.llm.toxicity import (
    HIDDEN,
    STEP,
    WINDOW,
    _read,
    cut_windows,
    gradients,
    learn_toxicity,
    look_up,
    new_model,
    read_windows,
    score_texts,
    toxicity,
    word_gates,
)


def small_network():
    texts = pa.array(["One two three, one TWO", "", "été " + "word " * 40, None])
    words = _read(texts)
    lexicon, places = look_up(words, np.unique(words.hashes())[:3])
    model = {name: value.astype(np.float64) for name, value in new_model(3).items()}
    windows, text = cut_windows(places, words.first)
    return windows, text, lexicon, model


def test_windows_cover_every_word():
    for count in (0, 1, WINDOW, WINDOW + 1, 5 * STEP, 1000):
        windows, text = cut_windows(np.arange(1, count + 4), np.array([0, 3, 3 + count]))
        own = windows[text == 1]
        assert set(own.ravel()) - {0} == set(range(4, count + 4))
        assert all(row[0] == 4 + i * STEP for i, row in enumerate(own) if count)


def test_network_equals_a_plain_reading():
    windows, _, lexicon, model = small_network()
    gates, _ = word_gates(lexicon, model)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for row, logit in zip(windows, read_windows(windows, gates, model)[0], strict=True):
        row, both = row[row > 0], []
        for side, order in ((0, row), (1, row[::-1])):
            state, states = np.zeros(HIDDEN), []
            for place in order:
                given = np.split(gates[place].reshape(2, -1)[side], 3)
                back = np.split(state @ model["state"][side], 3)
                update, reset = sigmoid(given[0] + back[0]), sigmoid(given[1] + back[1])
                state = (1 - update) * state + update * np.tanh(given[2] + reset * back[2])
                states.append(state)
            both.append(states[:: 1 - 2 * side])
        joined = np.hstack(both) if len(row) else np.zeros((1, 2 * HIDDEN))
        weights = np.exp(joined @ model["attention"])
        assert np.isclose(logit, weights / weights.sum() @ joined @ model["output"] + model["base"][0])


def test_gradients_equal_small_changes():
    windows, text, lexicon, model = small_network()
    wanted = np.array([1.0, 0.0, 1.0, 0.0])[text]

    def loss():
        logits = read_windows(windows, word_gates(lexicon, model)[0], model)[0]
        return np.mean(np.logaddexp(0, logits) - wanted * logits)

    found = gradients(windows, wanted, lexicon, model)
    for name, value in model.items():
        flat = value.reshape(-1)
        for at in np.argsort(-np.abs(found[name]).ravel())[:5]:
            before, flat[at] = flat[at], flat[at] + 1e-5
            higher, flat[at] = loss(), before - 1e-5
            change, flat[at] = (higher - loss()) / 2e-5, before
            assert np.isclose(found[name].ravel()[at], change, rtol=1e-4, atol=1e-9), name


def test_held_out_documents(spark, scratch):
    """Made-up texts, toxic if one word begins with a certain stem."""
    random.seed(6)
    parts = ["ba", "lo", "min", "tre", "su", "ka", "ven", "or"]
    word = lambda: "".join(random.choices(parts, k=random.randrange(1, 4)))
    rows, labels = [], []
    for doc_id in range(900):
        words = [word() for _ in range(random.randrange(5, 90))]
        toxic = doc_id % 3 == 0
        if toxic:
            words.insert(random.randrange(len(words)), "grukz" + word())
        rows.append((doc_id, " ".join(words), "x"))
        labels.append((doc_id, int(toxic)))
    long = " ".join(word() for _ in range(30_000))
    rows += [(1001, None, "x"), (1002, "", "x"), (1003, long, "x"), (1004, long + " grukzba", "x"), (None, "grukzlo", "x"), (5, "ba", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic string").repartition(3)
    documents.write.parquet(f"{scratch}/documents.parquet")
    marks = spark.createDataFrame([*labels, (None, 1), (7, None), (1002, 0)], "doc_id long, toxic int")
    marks.write.parquet(f"{scratch}/labels.parquet")
    found = queries.document_toxicity(spark, scratch).collect()
    assert len(found) == len(rows) and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in found)
    truth = dict(labels) | {1001: 0, 1002: 0, 1003: 0, 1004: 1}
    checked = [row.predicted == truth[row.doc_id] for row in found if row.doc_id in truth and (row.held_out or row.doc_id > 1000)]
    assert np.mean(checked) > 0.95
    unlabelled = learn_toxicity(documents, marks.limit(0))
    assert documents.select(toxicity("text", unlabelled).alias("score")).agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)
    assert len(score_texts(pa.array([], pa.string()), *unlabelled)) == 0
