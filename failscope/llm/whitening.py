"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed in Spark; only matrices of the vectors' dimension
reach the driver. Its eigenvectors are first computed in single precision and
then corrected by matrix products in extended precision, which doubles the
number of right digits each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import binaries, stored

SCALE, SHIFT, FARTHEST = 64, 1_000_000, 2.0**52
ROUNDS, SUMMED_AT_ONCE = 30, 1000


def on_grid(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key``, ``dim`` and ``x``: the vector in steps of 1/64, as 64-bit whole numbers."""
    schema = T.StructType([vectors.schema[key], T.StructField("dim", T.IntegerType()), T.StructField("x", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch[vector]
            values = np.floor(np.clip(rows.flatten().to_numpy().astype(np.float64) * SCALE, -FARTHEST, FARTHEST)).astype(np.int64) + SHIFT
            lengths = rows.value_lengths().to_numpy()
            parts = np.split(values, np.cumsum(lengths)[:-1]) if len(lengths) else []
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(lengths, pa.int32()), binaries([p.tobytes() for p in parts])], schema.fieldNames())

    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.select(key, vector).where(finite & (F.size(vector) > 0)).mapInArrow(run, schema)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """The vectors of each batch by dimension, with their rows."""
    for batch in batches:
        for dim in np.unique(batch["dim"].to_numpy()):
            rows = batch.filter(pa.array(batch["dim"].to_numpy() == dim))
            yield int(dim), np.frombuffer(b"".join(rows["x"].to_pylist()), np.int64).reshape(-1, dim), rows


def totals(vectors: DataFrame, measure, kind: type) -> dict[int, np.ndarray]:
    """For each dimension, the sum over all vectors of the matrix that ``measure`` gives for some of them.

    Every task adds up its own. The rows of these matrices are then summed in
    two stages, so no group grows with the number of tasks beyond a thousand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for dim, x, _ in matrices(batches):
            found[dim] = found.get(dim, 0) + measure(dim, x)
        for dim, total in found.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays([pa.array([dim] * n, pa.int32()), pa.array(range(n), pa.int32()), binaries([row.tobytes() for row in total])], ["dim", "row", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(group["sums"].to_pylist()), kind).reshape(len(group), -1).sum(axis=0)
        return pa.table({"dim": group["dim"][:1], "row": group["row"][:1], "sums": binaries([total.tobytes()])})

    schema = "dim int, row int, sums binary"
    parts = vectors.mapInArrow(run, schema).withColumn("part", F.floor(F.spark_partition_id() / SUMMED_AT_ONCE))
    parts = parts.groupBy("part", "dim", "row").applyInArrow(add, schema)
    out: dict[int, dict[int, np.ndarray]] = {}
    for r in parts.groupBy("dim", "row").applyInArrow(add, schema).collect():
        out.setdefault(r.dim, {})[r.row] = np.frombuffer(r.sums, kind)
    return {dim: np.stack([rows[k] for k in range(len(rows))]) for dim, rows in out.items()}


def _rotated(a: np.ndarray, x: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """Solve each cluster of eigenvalues on its own: a small problem, shifted to the cluster's middle."""
    order = np.argsort(-values)
    for group in np.split(order, np.flatnonzero(-np.diff(values[order]) > near) + 1):
        if len(group) > 1:
            own = x[:, group]
            inner = own.T @ (a @ own) - values[group].mean() * (own.T @ own)
            x[:, group] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1].astype(np.longdouble)
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns, to double precision.

    Each round corrects all vectors by products with the matrix (Ogita and
    Aishima). Where eigenvalues are too close to be told apart yet, the round
    only makes vectors orthogonal, and their cluster is solved by itself.
    """
    size = np.abs(a).max() or 1.0
    a = a.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, norm = np.eye(len(a), dtype=np.longdouble), np.sqrt((a * a).sum())
    for _ in range(ROUNDS):
        s, r = x.T @ (a @ x), one - x.T @ x
        s, r = (s + s.T) / 2, (r + r.T) / 2  # small gaps would blow up what rounding makes unequal
        values = np.diag(s) / (1 - np.diag(r))
        off = np.sqrt(((s - np.diag(values)) ** 2).sum()) + norm * np.sqrt((r * r).sum())
        near = max(2 * off, 1e-16)  # what double precision can't tell apart stays one cluster
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > near
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ change
        if np.abs(change).max() < 1e-8 and off < 1e-13:  # what is left is of the order of the change squared
            break
        x = _rotated(a, x, values, near)
    x /= np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x *= np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


class Whitening(NamedTuple):
    """What whitens vectors of one dimension."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # eigenvectors by falling variance, each over its standard deviation; NaN without variance
    explained: np.ndarray
    error: float

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of (n*x - S)**2; None beyond 64 bits."""
        if (np.abs(x - self.sums / self.n) * self.n).max(initial=0) ** 2 * x.shape[1] < 2.0**62 and self.n * np.abs(x).max(initial=0.0) < 2.0**62:
            return ((self.n * x - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [d if d < 2**63 else None for d in exact]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        middle = self.sums // self.n
        return ((x - middle) - (self.sums - middle * self.n) / self.n) @ self.axes


def fit(grid: DataFrame, components: int) -> dict[int, Whitening]:
    """Learn from each distinct vector once, separately for every dimension."""
    distinct = stored(grid.select("dim", "x").distinct(), "whitening")
    sums = {dim: (int(t[0, -1]), t[0, :-1]) for dim, t in totals(distinct, lambda dim, x: np.r_[x.sum(axis=0), len(x)][None, :], np.int64).items()}

    def products(dim: int, x: np.ndarray) -> np.ndarray:
        # Whole numbers around the mean: their products are exact.
        n, total = sums[dim]
        y = (x - total // n).astype(np.float64)
        return y.T @ y

    models = {}
    for dim, product in totals(distinct, products, np.float64).items():
        n, total = sums[dim]
        rest = (total - total // n * n) / n
        covariance = product / n - np.outer(rest, rest)
        values, vectors = eigenvectors(covariance)
        values, vectors = values[:components], vectors[:, :components]
        flat = values <= max(np.trace(covariance), 0) * 1e-13
        axes = vectors / np.sqrt(np.where(flat, np.nan, values))
        models[dim] = Whitening(n, total, axes, np.where(flat, 0, values) / (np.trace(covariance) or 1), 0.0)

    def measured(dim: int, x: np.ndarray) -> np.ndarray:
        w = models[dim].whitened(x)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    for dim, t in totals(distinct, measured, np.float64).items():
        n = models[dim].n
        off = np.abs(t[:-1] / n - np.outer(t[-1], t[-1]) / n**2 - np.eye(len(t) - 1))
        models[dim] = models[dim]._replace(error=float(np.nanmax(off)) if np.isfinite(off).any() else 0.0)
    return models


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The leading whitened components of every vector.

    Vectors are laid on a grid: c becomes floor(64*c) + 1000000. Returns
    ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors learned from), ``deviation`` (exact sum of (n*x - S)**2 with the
    sums S; null beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of
    all whitened components is from the identity, at most).

    Null and empty vectors, and those with null or non-finite entries, take no
    part. Repeated vectors are learned from once, but every row has its result.
    Vectors of another dimension are learned from apart. A component without
    variance has ``whitened`` null. An empty table gives an empty result.
    """
    grid = stored(on_grid(vectors, key, vector), "whitening")
    models = fit(grid, components)
    fields = [("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()),
              ("whitened", T.DoubleType()), ("explained", T.DoubleType()), ("identity_error", T.DoubleType())]
    schema = T.StructType([vectors.schema[key], *[T.StructField(*f) for f in fields]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, x, rows in matrices(batches):
            m = models[dim]
            w = m.whitened(x)
            each = np.repeat(np.arange(len(x)), w.shape[1])
            columns = [np.tile(np.arange(1, w.shape[1] + 1, dtype=np.int32), len(x)), np.full(len(each), m.n), None,
                       None, np.tile(m.explained, len(x)), np.full(len(each), m.error)]
            arrays = [None if c is None else pa.array(c) for c in columns]
            arrays[2] = pa.array(m.deviation(x), pa.int64()).take(pa.array(each))
            arrays[3] = pa.array(w.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays([rows[key].take(pa.array(each)), *arrays], schema.fieldNames())

    return grid.mapInArrow(run, schema)
