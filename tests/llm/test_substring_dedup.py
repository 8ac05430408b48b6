import random

from rigwatch.llm.substring_dedup import COVER, PERIOD, remove_repeats


def kept_words(documents, window=20):
    """Brute force: compare every window with all that start before it."""
    seen, kept = {}, {}
    for doc, text in sorted(documents.items()):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[at : at + window]), (doc, at)) != (doc, at):
                gone.update(range(at, at + window))
        kept[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return kept


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(spark):
    random.seed(5)
    word = lambda: random.choice("aa bb ccc dé e f".split()) + str(random.randrange(40))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    documents = {}
    for doc in range(120):
        words = []
        for _ in range(random.randrange(5)):
            words += [word() for _ in range(random.randrange(30))] + random.choice(passages)
        documents[doc] = "\n ".join(words)
    documents |= {200: documents[3], 201: documents[3], 202: "x " * 90, 203: "", 204: None, 205: " \t"}
    rows = spark.createDataFrame(list(documents.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(rows).collect()}
    assert found == kept_words(documents)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text, 0), (1, text, 1), (None, text, 2)], "doc_id long, text string, doc int")
    assert [(r.n_words, r.n_removed) for r in remove_repeats(rows).collect()] == [(30, 0)] * 3
    assert remove_repeats(rows.limit(0)).collect() == []


def test_rows_that_share_an_id_but_not_a_length(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (2, "x y"), (2, f"z {text}"), (2, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 30, 0), (2, 0, 0), (2, 2, 0), (2, 31, 30)]
