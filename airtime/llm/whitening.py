"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance matrix is factored by a pivoted Cholesky decomposition, V = L Lᵀ. One-sided Jacobi rotations then make
the columns of the triangular factor L orthogonal. Their squared norms are the eigenvalues of V and their directions its
eigenvectors, so V itself is never rotated and small eigenvalues keep their accuracy.

Entries are first put on a grid of whole numbers. Counts, sums and products of such numbers are exact in any order,
so a rerun, or a lost executor, changes no digit of the model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import finite_vectors

#: Grid steps per unit, and the number that zero becomes.
STEPS = 64
ZERO = 1_000_000
#: Entries beyond this many steps from zero count as this many.
FARTHEST = 2.0 ** 40
COMPONENTS = 32
_SMALL = np.finfo(float).eps


def on_grid(matrix: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(matrix * STEPS, -FARTHEST, FARTHEST)).astype(np.int64) + ZERO


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L Lᵀ = ``matrix``, as many columns as the rank. Row order is kept: L is triangular in the order of its pivots."""
    left = matrix.diagonal().copy()
    least = len(left) * _SMALL * left.max(initial=0)
    order = np.arange(len(left))
    factor = np.zeros_like(matrix)
    for k in range(len(left)):
        best = k + int(left[order[k:]].argmax())
        if left[order[best]] <= least:
            return factor[:, :k]
        order[[k, best]] = order[[best, k]]
        pivot, rest = order[k], order[k + 1:]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[rest, k] = (matrix[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for i in range(len(columns)):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 8 * _SMALL * np.sqrt(aa * bb):
                    continue
                turned = True
                ratio = (bb - aa) / (2 * ab)
                tangent = (1.0 if ratio >= 0 else -1.0) / (abs(ratio) + np.hypot(1.0, ratio))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns.T


@dataclass
class Whitening:
    """The model: ``rows`` vectors with exact ``sums`` per dimension, components as rows, their variances, and that of all."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def _centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean, split into whole steps and what remains of the sums."""
        whole = [s // self.rows for s in self.sums]
        return np.array(whole, np.int64), np.array([s - self.rows * w for s, w in zip(self.sums, whole)], np.int64)

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        whole, rest = self._centre()
        return (on_grid(matrix) - whole) - rest / self.rows

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Squared distance from the mean in grid steps, times ``rows`` squared: a whole number."""
        whole, rest = self._centre()
        steps = on_grid(matrix) - whole
        if matrix.shape[1] * (self.rows * (np.abs(steps).max(initial=0) + 1.0)) ** 2 < 2 ** 62:
            return pa.array(((self.rows * steps - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((self.rows * steps.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([int(x) if x < 10 ** 38 else None for x in exact], pa.decimal128(38, 0))


def _products(rows: DataFrame, vector: str, length: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the outer product of ``values`` with itself; each task ships one triangle of the matrix."""
    def multiply(batches):
        total = 0.0
        for batch in batches:
            for _, matrix in finite_vectors(batch.column(0)):
                if matrix.shape[1] == length:
                    found = values(matrix)
                    total = total + found.T @ found
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    found = (rows.select(vector).mapInArrow(multiply, "i bigint, j bigint, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    i, j = found["i"].to_numpy(), found["j"].to_numpy()
    size = int(j.max(initial=-1)) + 1
    out = np.zeros((size, size))
    out[i, j] = out[j, i] = found["total"].to_numpy()
    return out


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit up to ``components`` components to all vectors of finite numbers.

    Vectors of another length than the commonest (the longest of equally common ones) are left out. Directions without
    variance give no component; so do tables with fewer than two different vectors. The driver receives one matrix.
    """
    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in finite_vectors(batch.column(0)):
                sums = np.append(on_grid(matrix).sum(axis=0), len(matrix)).astype(object)
                totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + sums
        for length, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(sums)), pa.array(range(len(sums))),
                                              pa.array(list(sums), pa.decimal128(38, 0))], ["length", "place", "total"])

    added = rows.select(vector).mapInArrow(add, "length bigint, place bigint, total decimal(38,0)")
    totals = added.groupBy("length", "place").agg(F.sum("total").alias("total"))
    common = totals.where("place = length").orderBy(F.desc("total"), F.desc("length")).first()
    if common is None:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    n, length = int(common["total"]), common["length"]
    sums = [int(r["total"]) for r in totals.where((F.col("length") == length) & (F.col("place") < length)).orderBy("place").collect()]
    model = Whitening(n, sums, np.empty((0, length)), np.empty(0), 0.0)

    # Products of whole numbers: rows are centred on the mean in whole steps, and what remains of it is taken out exactly.
    whole, rest = model._centre()
    products = _products(rows, vector, length, lambda matrix: (on_grid(matrix) - whole).astype(float))
    exact = n * np.vectorize(int, otypes=[object])(products) - np.outer(rest.astype(object), rest.astype(object))
    covariance = (exact / n ** 2).astype(float)

    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns ** 2).sum(axis=0)
    best = np.argsort(-variances, kind="stable")[:components]
    directions = (columns[:, best] / np.sqrt(variances[best])).T
    largest = np.abs(directions).argmax(axis=1)
    signs = np.sign(directions[np.arange(len(best)), largest])
    return Whitening(n, sums, directions * signs[:, None], variances[best], float(covariance.trace()))


def identity_error(rows: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened rows is from the identity: its largest absolute difference."""
    if not len(model.variances):
        return 0.0
    covariance = _products(rows, vector, len(model.sums), model.whiten) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", out: str = "whitened") -> DataFrame:
    """Add the struct ``out``: the array ``components`` and ``deviation``, the squared distance from the mean in grid steps
    times the squared number of fitted rows (null from 10^38 on).

    It is null for vectors that the model cannot take: null ones, those with a null or non-finite entry and those of another
    length. A column already named ``out`` is replaced.
    """
    known = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<components:array<double>,deviation:decimal(38,0)>")
    def apply(vectors: pa.Array) -> pa.Array:
        fitted = known.value
        for places, matrix in finite_vectors(vectors):
            if matrix.shape[1] != len(fitted.sums):
                continue
            found = fitted.whiten(matrix)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            values = pa.StructArray.from_arrays([lists, fitted.deviations(matrix)], ["components", "deviation"])
            order = np.full(len(vectors), -1)
            order[places] = np.arange(len(places))
            return values.take(pa.array(order, mask=order < 0))
        return pa.nulls(len(vectors), pa.struct([("components", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))]))

    return rows.withColumn(out, apply.asNondeterministic()(F.col(vector)))
