import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from rigwatch.llm import queries
from rigwatch.llm.filter_audit import audit_filters


def failed(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": copied,
    }
    return {letter for letter, fails in checks.items() if fails}


def audit(rows, labels):
    """Brute force: every document walks through every order."""
    counts = Counter()
    parts = {source or "" for _, _, source in rows}
    for doc_id, text, source in rows:
        copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in rows)
        fails, part = failed(text or "", copied), source or ""
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in permutations("ABCDE"):
            order, gone = "".join(order), False
            for step, letter in enumerate(order, start=1):
                here = letter in fails and not gone
                counts[part, order, step, "redundant"] += letter in fails and gone
                gone |= here
                counts[part, order, step, "kept"] += not gone
                counts[part, order, step, "removed"] += here
                counts[part, order, step, "unique_fails"] += fails == {letter}
                counts[part, order, step, "good_lost"] += here and quality == 1
                counts[part, order, step, "toxic_lost"] += here and toxic == 1
                counts[part, letter, "shapley"] += here
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    steps = ((p, "".join(o), s) for p in parts for o in permutations("ABCDE") for s in range(1, 6))
    return {(*key, *(counts[*key, n] for n in names), counts[key[0], key[1][key[2] - 1], "shapley"]) for key in steps}


def test_every_order_equals_brute_force(spark, scratch):
    random.seed(5)
    long = " ".join(f"word{i}" for i in range(60))
    texts = ["", None, long, long.upper(), "same " * 70, long + " #", "a | b", "ÉTÉ   x", long + "\n" + long]
    rows = [(i, random.choice(texts), random.choice(["a", "b", None])) for i in range(70)]
    rows += [(100 + i, long, "a") for i in range(80)] + [(None, long, "b"), (3, long, "a"), (3, long, "a")]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 150, 2)}
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, q, int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = queries.filter_overlap(spark, scratch)
    names = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    assert {tuple(row) for row in found.select(names).collect()} == audit(rows, labels)


def test_no_documents_and_other_columns(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string, hash int, n int, failed string, share int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents, labels, {"A": F.length("text") < 3}, copies="B").count() == 0
    one = spark.createDataFrame([(1, "x", "s", 1, 1, "A", 1)] * 2, documents.schema)
    found = audit_filters(one, labels, {"A": F.length("text") < 3}, copies="B").where("filter_order = 'AB' and step = 1").collect()
    assert [(row.removed, row.kept, row.unique_fails) for row in found] == [(2, 0, 2)]
