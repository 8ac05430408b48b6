import numpy as np
import pytest
from pyspark.sql import functions as F

from rigwatch.llm import nearest


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in vectors], "vec_id long, embedding array<float>")


def brute_force(vectors, queries, k):
    best = set()
    for q in queries:
        scores = sorted((-round(float(np.dot(vectors[q], v)), 9), i) for i, v in vectors.items() if i != q)[:k]
        best |= {(q, rank, i) for rank, (_, i) in enumerate(scores, 1)}
    return best


@pytest.mark.parametrize("scale", [1.0, 1e-9, 1e9])
def test_recall_against_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(nearest, "INDEX_ROWS", 1500)
    random = np.random.default_rng(1)
    centres = random.standard_normal((30, 16))
    vectors = {i: (centres[i % 30] * (i % 3) + random.standard_normal(16)).astype(np.float32).astype(float) for i in range(4000)}
    table = rows_of(spark, ((i, vector * scale) for i, vector in vectors.items()))
    found = {(r.query_id, r["rank"], r.vec_id) for r in nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()}
    true = {(q, i) for q, _, i in brute_force(vectors, range(0, 4000, 20), 20)}
    assert len(found) == 200 * 20
    assert len(true & {(q, i) for q, _, i in found}) > 0.95 * len(true)


def test_ties_and_vectors_that_take_no_part(spark):
    vectors = {i: np.array([1.0, 2.0, 0.5]) for i in range(40)} | {50: np.array([-1.0, 0, 0]), 51: np.array([9.0, 9, 9])}
    odd = [(60, None), (61, [0, 0, 0]), (62, [1, None, 2]), (63, [float("nan"), 1, 1]), (64, [float("inf"), 1, 1]), (65, []), (66, [1, 1]), (None, [1, 1, 1])]
    table = rows_of(spark, [*vectors.items(), *odd]).withColumn("rank", F.lit(1))
    found = nearest.nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == brute_force(vectors, [0, 10, 20, 30, 50], 5)
    few = rows_of(spark, [(1, [1, 0]), (2, [0, 1])])
    assert [(r.query_id, r.vec_id, r.score) for r in nearest.nearest_neighbours(few, few).orderBy("query_id").collect()] == [(1, 2, 0), (2, 1, 0)]
    assert nearest.nearest_neighbours(few.limit(0), few).count() == 0
