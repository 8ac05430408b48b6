from collections import Counter

from pyspark.sql import functions as F

from rigwatch.llm.line_dedup import _line_hashes, drop_common_lines


def brute_force(texts, least):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    found = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < least]
        found.append((None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


def test_equals_brute_force(spark):
    texts = [f"own {i}\n  Shared LINE\t\n\nown {i}\r\nÉ\n" for i in range(4)] + ["shared line", "é\nÉ", "É", "", None, "\n", "x"]
    texts += ["copy\nshared line\nshared line"] * 3
    rows = spark.createDataFrame([(i % 5, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, line string")
    for least in (1, 3, 6, 100):
        found = drop_common_lines(rows, min_documents=least)
        assert found.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
        assert sorted(((r.text, r.n_lines, r.n_dropped) for r in found.collect()), key=str) == brute_force(texts, least)
    assert drop_common_lines(rows.limit(0)).count() == 0


def test_only_a_to_z_lose_their_case(spark):
    # One line for each character, so that any two with the same hash would show.
    points = [i for i in range(0x20, 0x3000) if not chr(i).isspace()] + list(range(0x1F000, 0x1F700))
    text = "\n".join(f"A{chr(i)}b" for i in points)
    hashes = spark.createDataFrame([(text,)], "text string").select(_line_hashes(F.col("text"), 1).alias("found")).first().found
    assert len(hashes) == len(points) and len(set(hashes)) == len(points) - 26
    assert hashes[points.index(ord("Q"))] == hashes[points.index(ord("q"))]


def test_short_lines_are_measured_in_characters(spark):
    rows = spark.createDataFrame([(" éé \nééé\nabc",)] * 3, "text string")
    found = drop_common_lines(rows, min_documents=2, min_length=3).collect()
    assert {(r.text, r.n_dropped) for r in found} == {(" éé ", 2)}


def test_lines_are_not_translated_one_character_at_a_time(spark):
    plan = drop_common_lines(spark.createDataFrame([("a",)], "text string"))._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan
