"""Whitening of embeddings from exact integer cross-products.

Each component is rounded down to a 64th and becomes an integer.  For each dimension, the rows'
integers above the smallest one are cut into bit planes, and each plane packs 64 rows into a word.
The number of ones in the AND of two planes, weighted by their place values, adds up to the exact
sum of products of two dimensions.  So the covariances are centred as integers, however far the
values are from zero, and don't depend on how the rows are dealt to tasks.

What reaches the driver has the size of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integers are 64ths of a component, moved up by an offset.
UNIT, OFFSET = 64, 1_000_000
#: Larger components are taken for infinite, so that a batch's sums fit 64 bits.
LARGEST = float(1 << 36)
#: Rows whose planes are multiplied at once.
BLOCK_ROWS = 4096

_WHITE = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
_RANGES = "dimension int, low long, high long, total decimal(38,0), n long"


@dataclass
class Whitening:
    """What whitens the vectors of a fit list: ``n`` rows of integers at least ``low``, ``total`` above it."""

    n: int
    low: np.ndarray
    high: np.ndarray
    total: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]

    def centred(self, integers: np.ndarray) -> np.ndarray:
        """n times each value less the sum of all, exactly."""
        most = self.n * int((self.high - self.low).max(initial=0))
        kind = np.int64 if len(self.low) * most**2 < 1 << 63 else object
        return (integers - self.low).astype(kind) * self.n - np.array(self.total, dtype=kind)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) / self.n @ self.axes / np.sqrt(self.variances)


def to_integers(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * UNIT).astype(np.int64).reshape(len(column), -1) + OFFSET


def ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least and largest integer, sum and number of rows for each dimension of each batch."""
    for batch in batches:
        if batch.num_rows:
            x = to_integers(batch.column(0))
            total = pa.array(x.sum(axis=0)).cast(pa.decimal128(38, 0))
            columns = [np.arange(x.shape[1], dtype=np.int32), x.min(axis=0), x.max(axis=0), total, np.full(x.shape[1], len(x))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["dimension", "low", "high", "total", "n"])


def bit_planes(integers: np.ndarray, bits: int) -> np.ndarray:
    """Words of 64 rows by dimension and bit, from non-negative integers."""
    planes = integers.T[:, None, :] >> np.arange(bits)[None, :, None] & 1
    packed = np.packbits(planes.astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def cross_counts(integers: np.ndarray, bits: int) -> np.ndarray:
    """By place value (as a power of two) and two dimensions, the ones that their planes have in common.

    The first dimension is never after the second.
    """
    planes = bit_planes(integers, bits)
    found = np.zeros((2 * bits, len(planes), len(planes)), dtype=np.int64)
    for one, own in enumerate(planes):
        for bit, plane in enumerate(own):
            both = np.bitwise_count(planes[one:] & plane).sum(axis=2, dtype=np.int64)
            found[bit : bit + bits, one, one:] += both.T
    return found


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Whiten the vectors of the only column; there is at least one."""
    merged = vectors.mapInArrow(ranges, _RANGES).groupBy("dimension").agg(F.min("low"), F.max("high"), F.sum("total"), F.sum("n"))
    _, lows, highs, totals, (n, *_) = zip(*merged.orderBy("dimension").collect(), strict=True)
    low, high = np.array(lows), np.array(highs)
    total = [int(one) - n * least for one, least in zip(totals, lows, strict=True)]
    bits = max(int((high - low).max()).bit_length(), 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2 * bits, len(low), len(low)), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                found += cross_counts(to_integers(batch.column(0).slice(at, BLOCK_ROWS)) - low, bits)
        place, one, two = (at.astype(np.int32) for at in np.nonzero(found))
        yield pa.RecordBatch.from_pydict({"place": place, "one": one, "two": two, "n": found[place, one, two]})

    counts = vectors.mapInArrow(count, "place int, one int, two int, n long").groupBy("place", "one", "two").agg(F.sum("n").alias("n"))
    products = [[0] * len(low) for _ in low]
    for place, one, two, ones in counts.collect():
        products[one][two] += ones << place
    covariance = np.zeros((len(low), len(low)))
    for one, row in enumerate(products):
        for two in range(one, len(low)):
            covariance[one, two] = covariance[two, one] = (n * row[two] - total[one] * total[two]) / n**2
    variances, axes = np.linalg.eigh(covariance)
    real = np.flatnonzero(variances > variances[-1] * len(low) * np.finfo(float).eps)[::-1][:components]
    explained = (variances[real] / np.trace(covariance)).tolist()
    return Whitening(n, low, high, total, axes[:, real], variances[real], explained)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariances and the identity."""
    size = len(model.variances)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            white = model.project(model.centred(to_integers(batch.column(0))))
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        one, two = (place.ravel().astype(np.int32) for place in np.indices(total.shape))
        yield pa.RecordBatch.from_pydict({"one": one, "two": two, "total": total.ravel()})

    sums = vectors.mapInArrow(add, "one int, two int, total double").groupBy("one", "two").agg(F.sum("total").alias("total"))
    means = np.zeros((size + 1, size))
    for one, two, total in sums.collect():
        means[one, two] = total / model.n
    return float(np.abs(means[:-1] - np.outer(means[-1], means[-1]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """Each vector's whitened components, as ``vec_id, n, deviation, whitened, explained, identity_error``.

    ``whitened`` and ``explained`` (shares of the total variance) go by falling variance.  ``n`` is the number
    of vectors, ``deviation`` the exact sum of squares of n times the vector's integers less their
    totals, ``identity_error`` how far the result is from white.  There are fewer components than asked
    for if the vectors span fewer dimensions, and none if all are equal.

    Vectors take no part if they are null or empty, hold a null, infinite or NaN component or one
    above 2**36 in size, or have another length than most.  Repeated rows count each.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(finite)
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), "length").first()
    if not most:
        return vectors.sparkSession.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {_WHITE}")
    rows = rows.where(F.size("vector") == most["length"])
    fitted = fit(rows.select("vector"), components)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = fitted.centred(to_integers(batch.column(1)))
            white = fitted.project(centred)
            ends = (np.arange(len(white) + 1) * white.shape[1]).astype(np.int32)
            squares = pa.array([Decimal(int(x)) for x in (centred**2).sum(axis=1)], pa.decimal128(38, 0))
            arrays = [batch.column(0), squares, pa.ListArray.from_arrays(ends, white.ravel())]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "deviation", "whitened"])

    white = rows.mapInArrow(apply, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    explained = F.lit(fitted.explained).cast("array<double>")
    error = F.lit(_identity_error(rows.select("vector"), fitted))
    return white.select("vec_id", F.lit(fitted.n).alias("n"), "deviation", "whitened", explained.alias("explained"), error.alias("identity_error"))
