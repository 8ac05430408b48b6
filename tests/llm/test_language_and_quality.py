import math
import pickle
import random
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigwatch.llm import quality
from rigwatch.llm.language_id import identify_language, language_profiles
from rigwatch.llm.words import mix

WORDS = {"en": "the of and with that from this there", "de": "der die und nicht mit eine für über", "fr": "les des une été pour avec être où"}


def sentence(lang, n):
    return " ".join(random.choice(WORDS[lang].split()) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    random.seed(1)
    learnt = [(sentence(lang, 30), lang) for lang in WORDS for _ in range(20)] + [("the", None), (None, "en")]
    profiles = language_profiles(spark.createDataFrame(learnt, "text string, lang string"))
    asked = [(sentence(lang, 12), lang) for lang in WORDS for _ in range(20)]
    asked += [(x, "und") for x in (None, "", "12 !!", " \n")]
    rows = spark.createDataFrame(asked, "text string, lang string")
    found = rows.select("lang", identify_language("text", profiles).alias("found")).collect()
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in found)
    nothing = rows.select(identify_language("text", profiles.limit(0)).alias("found")).collect()
    assert {r.found.lang for r in nothing} == {"und"}


def plain_ranks(texts):
    """The n-grams of some texts by falling frequency, then by their characters, single ones first."""
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        line = f" {' '.join(words)} " if words else " "
        counts.update(line[i : i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1) if n > 1 or line[i] != " ")
    code = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    return sorted(counts, key=lambda gram: (-counts[gram], code(gram)))[:300]


def test_languages_equal_a_plain_comparison(spark):
    random.seed(7)
    letters = {"a": "abcdeé", "b": "cdefgß", "c": "efgхцч"}
    text = lambda lang, n: "".join(random.choice(letters[lang] + " -1") for _ in range(n))
    learnt = {lang: [text(lang, 400) for _ in range(5)] for lang in letters}
    rows = spark.createDataFrame([(t, lang) for lang, texts in learnt.items() for t in texts], "text string, lang string").repartition(4)
    profiles = {lang: plain_ranks(texts) for lang, texts in learnt.items()}
    asked = [text(random.choice("abc"), random.randrange(3, 60)) for _ in range(60)]
    found = spark.createDataFrame([(t,) for t in asked], "text string").select("text", identify_language("text", language_profiles(rows)).alias("found"))
    for row in found.collect():
        own = plain_ranks([row.text])
        away = {lang: sum(abs(ranks.index(g) - i) if g in ranks else 300 for i, g in enumerate(own)) for lang, ranks in profiles.items()}
        best = min(away, key=lambda lang: (away[lang], lang))
        if any(c.isalpha() for c in row.text):
            assert row.found.lang == best and math.isclose(row.found.score, 1 - away[best] / (300 * len(own)), abs_tol=1e-9)


def plain_probabilities(texts, table):
    """Interpolated modified Kneser-Ney, stated with dictionaries."""
    size = quality.ORDER
    counts = {size: Counter()}
    for text in texts:
        symbols = (quality.START,) * (size - 1) + tuple(int(table[ord(c)]) for c in text)
        counts[size].update(symbols[i : i + size] for i in range(len(text)))
    for n in range(size - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def discount(n, count):
        n1, n2, n3, n4 = (sum(c == i for c in counts[n].values()) for i in range(1, 5))
        if not n1 * n2 * n3 * n4:
            return (0.5, 0.75, 0.9)[min(count, 3) - 1]
        y, seen = n1 / (n1 + 2 * n2), (n1, n2, n3, n4)
        i = min(count, 3)
        return min(max(i - (i + 1) * y * seen[i] / seen[i - 1], 0), i)

    def p(gram):
        if not gram:
            return 1 / quality.SYMBOLS
        after = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        off = {g: discount(len(gram), c) for g, c in after.items()}
        own = after[gram] - off[gram] if gram in after else 0
        return (own + sum(off.values()) * p(gram[1:])) / sum(after.values())

    return p


def test_probabilities_equal_a_plain_model(spark):
    random.seed(2)
    texts = [sentence("en", 6) for _ in range(30)]
    table, bits, _ = quality.train(spark.createDataFrame([(x,) for x in texts] + [(None,), ("",)], "text string"))
    p = plain_probabilities(texts, table)
    for _ in range(300):
        gram = tuple(random.randrange(14) for _ in range(quality.ORDER))
        code = sum(s << quality.SYMBOL_BITS * i for i, s in enumerate(reversed(gram)))
        assert math.isclose(bits[code], -math.log2(p(gram)), rel_tol=1e-3, abs_tol=1e-3)
    after = (2.0 ** -bits.astype(np.float64)).reshape(-1, quality.SYMBOLS).sum(axis=1)
    assert np.allclose(after, 1, atol=5e-3)


def plain_word_bits(learnt, asked, model):
    """Bits of each text under the word model, stated with dictionaries."""
    first, last, spelt = int(quality.FIRST_WORD), int(quality.LAST_WORD), {int(quality.LAST_WORD): quality.END_BITS}

    def read(text):
        words, bits, between = quality.spell(text, model)
        words = [int(x & quality.WORD_HASH) for x in words]
        spelt.update(zip(words, bits, strict=True))
        run = (first, first, *words, last)
        return [run[i : i + 3] for i in range(len(run) - 2)], between

    counts = {3: Counter(gram for text in learnt for gram in read(text)[0])}
    for n in (2, 1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    steps = {n: quality.estimate_discounts([sum(c == i for c in found.values()) for i in range(1, 5)]) for n, found in counts.items()}

    def p(gram):
        after = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        below = p(gram[1:]) if len(gram) > 1 else 2.0 ** -spelt[gram[0]]
        if not after:
            return below
        off = {g: steps[len(gram)][min(c, 3) - 1] for g, c in after.items()}
        return (after.get(gram, 0) - off.get(gram, 0) + sum(off.values()) * below) / sum(after.values())

    return {text: between - sum(math.log2(p(gram)) for gram in grams) for text in asked for grams, between in [read(text)]}


@pytest.mark.parametrize("book_words", [quality.BOOK_WORDS, 3])
def test_word_model_equals_a_plain_one(spark, monkeypatch, book_words):
    monkeypatch.setattr(quality, "BOOK_WORDS", book_words)
    random.seed(6)
    learnt = [sentence("en", random.randrange(1, 12)) for _ in range(60)] * 2 + ["the new one"]
    asked = [sentence("en", random.randrange(1, 12)) + random.choice(["", " fox", " the fox."]) for _ in range(40)] + ["?!"]
    rows = [(i, 0, text, i < len(learnt)) for i, text in enumerate(learnt + asked)]
    model = quality.train(spark.createDataFrame([(x,) for x in learnt], "text string"))
    texts = spark.createDataFrame(rows, "a long, b long, text string, learnt boolean").repartition(5)
    found = {r.a: r.bits for r in quality.surprise(texts, spark.sparkContext.broadcast(model)).collect()}
    expected = plain_word_bits(learnt, set(learnt + asked), model)
    assert len(found) == len(rows)
    assert all(math.isclose(found[i], expected[text], rel_tol=1e-5, abs_tol=1e-4) for i, _, text, _ in rows)


def test_a_word_takes_few_bytes_on_its_way_to_the_shards():
    made_up = np.random.default_rng(8)
    read = [(mix(made_up.zipf(1.3, 500).astype(np.uint64)), np.ones(500)) for _ in range(1000)]
    words, n = np.unique(np.concatenate([x for x, _ in read]) & quality.WORD_HASH, return_counts=True)
    book = quality.CodeBook(words[np.argsort(-n, kind="stable")], np.ones(len(words)))
    rows = quality._sent_rows(0, np.zeros(1000, quality._PLACE), read, np.ones(1000), 32, book)
    assert sum(len(x) for row in rows for x in row[3:] if x) < 4 * 500 * 1000


def test_languages_number_their_words_apart():
    made_up = np.random.default_rng(12)
    kinds = np.repeat(np.arange(quality.KINDS), 250)
    read = [(mix((made_up.zipf(1.3, 500) * quality.KINDS + kind).astype(np.uint64)), np.ones(500)) for kind in kinds]
    words, first, n = np.unique(np.concatenate([x for x, _ in read]) & quality.WORD_HASH, return_index=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    size, counts, bits = {}, {}, made_up.integers(0, 99 * quality.FRACTION, len(words)) / quality.FRACTION
    for name, own in (("together", None), ("apart", kinds[first // 500][order])):
        book = pickle.loads(pickle.dumps(quality.CodeBook(words[order], bits, own)))
        assert np.array_equal(book.bits[2:], bits)
        assert np.array_equal(book.numbers(words[order]), np.arange(len(words)) + 2)
        rows = quality._sent_rows(0, np.zeros(1000, quality._PLACE), read, np.ones(1000), 32, book)
        size[name] = sum(len(x) for row in rows for x in row[3:] if x)
        counts[name] = [quality._Runs(quality._table([row for row in rows if row[0] == i], quality._SENT), 32, book).counts() for i in range(32)]
    assert size["apart"] < 0.93 * size["together"]
    assert np.array_equal(counts["apart"], counts["together"])


def test_other_texts_are_not_needed_for_the_counts(monkeypatch):
    made_up = np.random.default_rng(13)
    read = [(mix(made_up.zipf(1.3, 50).astype(np.uint64)), np.ones(50)) for _ in range(80)]
    book, rows = quality.CodeBook(np.zeros(0, dtype=np.uint64), np.zeros(0)), []
    for name, learnt in enumerate((1, 0)):
        rows += quality._sent_rows(name, np.zeros(0, quality._PLACE), read[40 * name :][:40], np.full(40, learnt), 1, book)
    table, unpacked = quality._table(rows, quality._SENT), []
    whole = quality._Runs(table, 1, book)
    monkeypatch.setattr(quality._Runs, "_read", staticmethod(lambda *row, read=quality._Runs._read: unpacked.append(row) or read(*row)))
    some = quality._Runs(table, 1, book, only_learnt=True)
    assert len(unpacked) == 1
    assert np.array_equal(some.counts(), whole.counts())
    assert np.array_equal(some.words[some.asked(1)[0]], whole.words[whole.asked(1)[0]])


def test_a_shard_takes_little_more_memory_than_its_runs(monkeypatch):
    monkeypatch.setattr(quality, "SORTED", 1 << 16, raising=False)
    made_up = np.random.default_rng(10)
    words = mix(made_up.zipf(1.5, (4000, 500)).astype(np.uint64))
    words[:, ::2] = 7  # one word in the middle of half of all runs
    book, shards = quality.CodeBook(np.array([7], dtype=np.uint64), np.ones(1)), 64
    read = [(x, np.ones(500)) for x in words]
    rows = [row for at in range(0, 4000, 200) for row in quality._sent_rows(at, np.zeros(0, quality._PLACE), read[at : at + 200], np.ones(200), shards, book)]
    table = quality._table([row for row in rows if row[0] == 2], quality._SENT)
    tracemalloc.start()
    runs = quality._Runs(table, shards, book)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(runs.run) >= 1_000_000 and most < 40 * len(runs.run)


def test_distinct_values_and_their_places(monkeypatch):
    monkeypatch.setattr(quality, "SORTED", 100)
    made_up = np.random.default_rng(11)
    for values in (made_up.integers(0, 500, 3000), made_up.zipf(1.2, 3000), np.full(3000, 5), np.arange(3000), np.zeros(0, dtype=np.int64)):
        found, place = quality._distinct([values.copy()])
        assert np.array_equal(found, np.unique(values)) and np.array_equal(found[place], values)


def test_packed_numbers_come_back():
    made_up = np.random.default_rng(9)
    for n in (0, 1, 7, 3 * quality.PACKED + 1):
        values = made_up.integers(0, 1 << 50, n) >> made_up.integers(0, 51, n)
        assert np.array_equal(quality._unpack(quality._pack(values)), values)
        values.sort()
        assert np.array_equal(quality._unpack_rising(quality._pack_rising(values)), values)


def test_clean_documents_stay_and_junk_goes(spark):
    random.seed(3)
    rows = [(i, sentence("en" if i % 2 else "de", random.randrange(3, 60)), "en" if i % 2 else "de") for i in range(300)]
    rows += [(1000, "XQ%% ZZ## " * 9, "en"), (1001, None, "en"), (1002, "", None), (1003, sentence("en", 20), "new"), (None, "§§§§ 0 " * 30, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("quality", F.lit("own"))
    trusted = spark.range(0, 200).withColumnRenamed("id", "doc_id")
    kept = quality.keep_good(documents, trusted)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {1000, None} and {1001, 1002, 1003} <= ids
    assert len(ids) >= 300
    assert quality.keep_good(documents, trusted.limit(0)).count() == len(rows)
    assert quality.keep_good(documents.limit(0), trusted).count() == 0


def test_words_tell_what_their_characters_do_not(spark):
    random.seed(4)
    # Made-up words; all have the same letters in much the same order.
    words = ["".join(x) for x in product("ab", repeat=10)]
    random.shuffle(words)
    known, other = words[:40], words[40:80]
    text = lambda words: " ".join(random.choices(words, k=60))
    rows = [(i, text(known), "en") for i in range(400)] + [(1000 + i, text(other), "en") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good(documents, spark.range(0, 300).toDF("doc_id")).collect()}
    assert not any(i >= 1000 for i in kept)
    assert len(kept) >= 390


def test_the_limit_is_a_score_of_trusted_documents_left_out_of_training(spark):
    random.seed(5)
    rows = [(i, sentence("en", random.randrange(20, 60)), "en") for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality.score_quality(documents, documents.select("doc_id")).select("quality.*").collect()
    assert any(math.isclose(r.score, r.limit, rel_tol=1e-9) for r in found)
    assert 1 <= sum(not r.kept for r in found) <= 8
