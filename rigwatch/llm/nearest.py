"""Approximate nearest neighbours by inner product: stable projections in kd-trees with a stopping test.

Vectors get one more component, which gives all of them the same length; the largest inner
product then has the smallest distance.  They are projected on a few random Gaussian
directions, which form the space of a kd-tree.  A query takes the tree's leaves in the order
of their projected distance and computes true inner products for their vectors.  The
squared ratio of projected to true distance follows a chi-square distribution; a query stops
when a vector nearer than its k-th best would project as far as the next leaf only with a
small probability.

The rows are dealt into blocks, each with a tree of its own, and queries visit every block
in blocks too.  The best of each block are merged.
"""

from __future__ import annotations

from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Number of projections; even, for the closed form of the chi-square distribution.
PROJECTIONS = 8
LEAF_ROWS = 256
#: Rows of a tree, and queries that visit it together.
INDEX_ROWS, QUERY_ROWS = 1 << 14, 1 << 13


def chi_square_quantile(share: float, freedom: int = PROJECTIONS) -> float:
    """Where the distribution (with an even number of degrees of freedom) reaches ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle, term, total = (low + high) / 2, 1.0, 0.0
        for i in range(freedom // 2):
            total += term
            term *= middle / 2 / (i + 1)
        low, high = (middle, high) if 1 - exp(-middle / 2) * total < share else (low, middle)
    return low


def kd_leaves(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Leaves of a kd-tree: positions, halved along the widest side until ``rows`` or fewer are left."""
    open_, leaves = [np.arange(len(points))], []
    while open_:
        some = open_.pop()
        if len(some) <= rows:
            leaves.append(np.sort(some))
            continue
        values = points[some]
        side = int(np.ptp(values, axis=0).argmax())
        order = np.argsort(values[:, side], kind="stable")
        open_ += [some[order[: len(some) // 2]], some[order[len(some) // 2 :]]]
    return leaves


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores of each row; equal ones (but for rounding) by smaller id."""
    order = np.lexsort((ids, -np.round(scores, 12)), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_block(
    row_ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, longest: float, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of each query's k best rows, -1 where there are fewer."""
    order = np.argsort(row_ids, kind="stable")
    row_ids, exact_rows, exact_queries = row_ids[order], rows[order], queries
    # Lengths don't change the order of a query's neighbours, so all are compared at one scale.
    rows, queries = exact_rows / longest, queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
    directions = np.random.default_rng(7).standard_normal((rows.shape[1] + 1, PROJECTIONS))
    rest = np.sqrt(np.maximum(1 - (rows**2).sum(axis=1), 0))
    points = np.column_stack([rows, rest]) @ directions
    seen_from = queries @ directions[:-1]
    leaves = kd_leaves(points, LEAF_ROWS)
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    away = np.stack([(np.maximum(np.maximum(a - seen_from, seen_from - b), 0) ** 2).sum(axis=1) for a, b in zip(low, high, strict=True)], 1)
    turn = np.argsort(away, axis=1, kind="stable")
    stop = chi_square_quantile(share)
    ids = np.full((len(queries), k), -1, dtype=np.int64)
    scores = np.full((len(queries), k), -np.inf)
    first, step = 0, 1
    active = np.arange(len(queries))
    while first < len(leaves) and len(active):
        # Each active query takes its next leaves; those with a leaf in common are computed together.
        visits = turn[active, first : first + step]
        kth = 2 - 2 * scores[active, -1]
        wanted = np.take_along_axis(away[active], visits, 1) <= stop * kth[:, None]
        for leaf in np.unique(visits[wanted]).tolist():
            who = active[((visits == leaf) & wanted).any(axis=1)]
            some = leaves[leaf]
            found = queries[who] @ rows[some].T
            found[query_ids[who][:, None] == row_ids[some]] = -np.inf
            if len(some) > k:  # rows are in the order of their ids, and a stable sort keeps it
                near = np.argsort(-np.round(found, 12), axis=1, kind="stable")[:, :k]
            else:
                near = np.broadcast_to(np.arange(len(some)), found.shape)
            ids[who], scores[who] = _best(
                np.hstack([ids[who], row_ids[some][near]]), np.hstack([scores[who], np.take_along_axis(found, near, 1)]), k
            )
        first += step
        step *= 2
        active = active[wanted[:, -1]]
    ids[np.isinf(scores)] = -1
    # Once more, in one order of additions, so that equal vectors have equal scores.
    at = np.searchsorted(row_ids, np.maximum(ids, row_ids[0]))
    exact = np.einsum("qkd,qd->qk", exact_rows[at], exact_queries)
    return ids, exact


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Rows (id, vector) that can take part, with components as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, share: float = 0.97
) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each query, as ``query_id, rank, vec_id, score``.

    Both tables have the same two columns; a query is not its own neighbour.  ``share`` is the
    least probability with which a true neighbour is verified.  Scores are exact, in double
    precision; equal ones go by smaller id.

    Vectors that are null, zero, empty or hold a null or non-finite component take no part, nor
    do those without an id or with another length than most.  With fewer than k other rows, all
    are returned.
    """
    rows = _usable(vectors, vec_id, vector)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("longest")
    )
    most = lengths.orderBy(F.desc("n"), "length").first()
    schema = "query_id long, vec_id long, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, count, longest = most
    blocks = ceil(count / INDEX_ROWS)
    same = F.size("vector") == length
    asked = _usable(queries, vec_id, vector).where(same)
    shares = ceil(asked.count() / QUERY_ROWS)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    part = F.pmod(F.xxhash64("id"), F.lit(max(shares, 1))).alias("part")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    index = rows.where(same).select("id", "vector", block, every(shares).alias("part"))
    visits = asked.select("id", "vector", part, every(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        own = right["id"].to_numpy()
        ids, scores = search_block(left["id"].to_numpy(), matrix(left), own, matrix(right), k, longest, share)
        found = ids >= 0
        return pa.table({"query_id": np.repeat(own, k)[found.ravel()], "vec_id": ids[found], "score": scores[found]})

    found = index.groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
