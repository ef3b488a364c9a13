"""Whitening of embeddings with exact statistics.

Entries become integers.  A task stores its vectors as bit planes: one bit of
one dimension, for 64 vectors in a word.  Counting the bits that two planes
share gives their part of a cross-product, so all sums are exact and do not
depend on the order in which Spark adds them.  They are centred as integers;
only then does the eigenvector routine see a floating-point covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

# An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
# Larger entries are faults, like infinite ones: their squares would not fit.
LARGEST = float(1 << 40)
# Vectors whose bit planes are in memory at once.
BLOCK_ROWS = 32_768


@dataclass
class Whitening:
    """What whitens vectors of ``len(sums)`` dimensions: how many were counted,
    their sums, unit eigenvectors as columns, eigenvalues and each one's share
    of the variance, and how far whitened vectors are from the identity."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the mean, and ``n * x - sums`` as integers."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        near = x - whole
        return near - rest / self.n, self.n * near - rest

    def project(self, x: np.ndarray) -> np.ndarray:
        flat = self.variances == 0
        return (self.centred(x)[0] @ self.axes) / np.sqrt(np.where(flat, 1, self.variances)) * ~flat


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector can be counted: not null or empty, no null,
    non-finite or huge entries, and as long as most such vectors are (the
    longer ones, in a tie)."""
    good = vectors.filter(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
                          & (F.size(vector) > 0))
    common = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.filter(F.size(vector) == (common["size"] if common else 0))


def _integers(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of integers."""
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(SCALE * entries.reshape(len(column), -1)).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns of ``x`` and of their products, as Python
    integers; products stand above the diagonal and on it."""
    rows, size = x.shape
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    planes = int(y.max()).bit_length()
    words = -(-rows // 64)
    bits = np.zeros((planes, size, words * 8), np.uint8)
    for p in range(planes):
        packed = np.packbits((y.T >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1)
        bits[p, :, :packed.shape[1]] = packed
    bits = bits.view(np.uint64)
    exact = np.int64 if 2 * planes + rows.bit_length() < 62 else object
    weights = np.array([1 << p for p in range(planes)], exact)
    products = np.zeros((size, size), object)
    for i in range(size):
        for p in range(planes):
            shared = np.bitwise_count(bits[p, i] & bits[:, i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (weights @ shared.astype(exact) * weights[p]).astype(object)
    above, low = y.astype(object if exact is object else np.int64).sum(axis=0).astype(object), low.astype(object)
    products += np.outer(low, above) + np.outer(above, low) + rows * np.outer(low, low)
    return above + rows * low, np.triu(products)


def _count_products(vector: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            x = _integers(batch.column(vector)) - SHIFT if batch.num_rows else np.zeros((0, 1), np.int64)
            for start in range(0, len(x), BLOCK_ROWS):
                part = x[start:start + BLOCK_ROWS]
                more = cross_products(part)
                n, sums, products = n + len(part), sums + more[0], products + more[1]
        if n:
            i, j = np.triu_indices(len(sums))
            values = [n, *sums, *products[i, j]]
            places = np.array([[-1] * (len(sums) + 1) + [*i], [-1, *range(len(sums)), *j]], np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[0]), pa.array(places[1]), pa.array(map(Decimal, values), pa.decimal128(38, 0))],
                ["i", "j", "value"])

    return run


def fit(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening | None:
    """The whitening of all ``usable`` vectors; None without any.

    The process that plans the job gets one number for each pair of
    dimensions, however many vectors there are."""
    parts = vectors.select(vector).mapInArrow(_count_products(vector), "i int, j int, value decimal(38,0)")
    total = {(r["i"], r["j"]): int(r["value"]) for r in
             parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    if not total:
        return None
    n = total.pop((-1, -1))
    size = sum(i == -1 for i, _ in total)
    sums = [total[-1, j] for j in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    # What rounding leaves of a component without variance.
    variances = np.where(variances > trace * size * 1e-15, variances, 0.0)
    model = Whitening(n, [s + n * SHIFT for s in sums], axes, variances, variances / (trace or 1.0))
    model.identity_error = _identity_error(vectors, model, vector)
    return model


def _identity_error(vectors: DataFrame, model: Whitening, vector: str) -> float:
    """The largest entry of the whitened vectors' covariance less the
    identity, over the components that have variance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((model.axes.shape[1] + 1,) * 2)
        for batch in batches:
            if batch.num_rows:
                z = model.project(_integers(batch.column(vector)))
                z = np.column_stack([np.ones(len(z)), z])
                total += z.T @ z
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, total)], ["i", "j", "value"])

    found = np.zeros((model.axes.shape[1] + 1,) * 2)
    for r in vectors.select(vector).mapInArrow(run, "i int, j int, value double").groupBy("i", "j").sum("value").collect():
        found[r[0], r[1]] = r[2] / model.n
    covariance = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
    live = model.variances > 0
    return float(np.abs(covariance - np.eye(len(live)))[np.ix_(live, live)].max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """``usable`` vectors with the columns ``deviation`` and ``whitened``.

    ``deviation`` is the sum of ``(n * x - sums) ** 2`` over the dimensions,
    null where it does not fit a long.  ``whitened`` has a value for each
    component, 0 for one without variance.  Rows are independent, so repeated
    rows and ties do not matter; columns named like the new ones are
    replaced.  Without a model, which an empty table has none of, no row
    comes back."""
    new = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    kept = [f for f in vectors.schema.fields if f.name.lower() not in {"deviation", "whitened"}]
    schema = StructType(kept + new)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _integers(batch.column(vector))
            # Sums wrap at 64 bits, which is exact where the true sum fits.
            apart, exact = model.centred(x)
            fits = ((apart * model.n) ** 2).sum(axis=1) < (1 << 63) * (1 - 1e-9)
            z = model.project(x)
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [pa.array((exact * exact).sum(axis=1), mask=~fits),
                   pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel()))], [f.name for f in schema.fields])

    return vectors.mapInArrow(run, schema)
