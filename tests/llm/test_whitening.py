import math

import numpy as np
import pytest

from rigwatch.llm import queries
from rigwatch.llm.whitening import cross_counts, whiten


def test_planes_give_exact_products():
    values = np.random.default_rng(1).integers(0, 1 << 20, (1000, 5))
    counts = cross_counts(values, 20)
    found = sum((1 << place) * table.astype(object) for place, table in enumerate(counts))
    assert (found == np.triu(values.T.astype(object) @ values)).all()


def test_components_equal_a_plain_eigendecomposition(spark, scratch):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((700, 40)) @ random.standard_normal((40, 40)) + 9
    odd = [None, [], [1.0, 2.0], [math.nan] * 40, [math.inf] + [0.0] * 39, [None] + [0.0] * 39]
    rows = [(i, v) for i, v in enumerate(vectors.tolist() + vectors[:3].tolist())] + [(1000 + i, v) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    table = queries.whitened_vectors(spark, scratch).toPandas()

    x = np.floor(64 * np.vstack([vectors, vectors[:3]])).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = ((x - total / n) @ axes / np.sqrt(values))[:, ::-1][:, :32]
    found = table.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert found.shape == wanted.shape and list(table.n.unique()) == [n]
    assert np.allclose(found * np.sign(found[0]), wanted * np.sign(wanted[0]), atol=1e-6)
    assert np.allclose(table.groupby("component").explained.first(), values[::-1][:32] / values.sum())
    assert table.groupby("vec_id").deviation.first().tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert table.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows, components", [([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 3.0]], 1), ([[1e9, 0.0], [-1e9, 5e8], [0.0, 1e9]], 2)])
def test_few_equal_or_large_vectors(spark, rows, components):
    found = whiten(spark.createDataFrame([(str(i), v) for i, v in enumerate(rows)], "vec_id string, embedding array<double>")).collect()
    assert [len(row.whitened) for row in found] == [components] * len(rows)
    x = [[math.floor(64 * c) for c in row] for row in rows]
    total, n = [sum(c) for c in zip(*x, strict=True)], len(rows)
    assert [int(row.deviation) for row in found] == [sum((n * c - s) ** 2 for c, s in zip(row, total, strict=True)) for row in x]


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []
