"""Nearest neighbours by inner product: int8 tiles with error bounds, then exact products.

Vectors are packed into blocks, and every block of queries meets every block
of candidates in one matrix product of 8-bit codes. The quantisation error of
a product is bounded by the residual norms of its vectors, so candidates that
cannot reach the nearest ones are known without their exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failscope.llm.arrow import binaries, stored

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def packed(vectors: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of one dimension, as rows of ``ids``, ``dim`` and ``values``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch[vector].value_lengths().to_numpy()
            for dim in np.unique(length):
                rows = batch.filter(pa.array(length == dim))
                for at in range(0, len(rows), size):
                    part = rows.slice(at, size)
                    values = part[vector].flatten().to_numpy().astype(np.float64)
                    yield pa.RecordBatch.from_arrays([binaries([part[key].to_numpy().tobytes()]), pa.array([int(dim)], pa.int32()), binaries([values.tobytes()])], ["ids", "dim", "values"])

    rows = vectors.select(F.col(key).cast("long"), vector).where(usable(F.col(vector)) & F.col(key).isNotNull())
    return rows.mapInArrow(run, "ids binary, dim int, values binary")


class Coded:
    """A block of vectors with 8-bit codes, and what bounds the error of their products."""

    def __init__(self, ids: bytes, dim: int, values: bytes):
        self.ids, self.values = np.frombuffer(ids, np.int64), np.frombuffer(values).reshape(-1, dim)
        self.scale = np.abs(self.values).max(axis=1, keepdims=True) / 127
        codes = np.rint(self.values / self.scale).astype(np.int8)
        rest = self.values - codes * self.scale
        # A little is added for the rounding of the bounds themselves.
        self.norm, self.rest = (np.sqrt((x * x).sum(axis=1)) * (1 + 1e-6) for x in (self.values, rest))
        self.codes = codes.astype(np.float32)  # whole numbers, whose sums float32 holds exactly


def _products(q: Coded, c: Coded) -> np.ndarray:
    """Products of the codes, exact: a float32 sum of 1,000 of them stays below 2**24."""
    parts = [q.codes[:, k:k + 1000] @ c.codes[:, k:k + 1000].T for k in range(0, q.codes.shape[1], 1000)]
    return sum((p.astype(np.float64) for p in parts[1:]), parts[0].astype(np.float64))


class Nearest:
    """The nearest candidates so far of each query in a block."""

    def __init__(self, queries: Coded, k: int):
        self.q, self.k = queries, k
        self.ids = np.zeros((len(queries.ids), 0), np.int64)
        self.scores = np.zeros((len(queries.ids), 0))

    def add(self, c: Coded) -> None:
        q = self.q
        if q.values.shape[1] != c.values.shape[1]:
            return
        about = _products(q, c) * q.scale * c.scale.T
        error = q.norm[:, None] * c.rest + q.rest[:, None] * (c.norm + c.rest) + 1e-12
        about[q.ids[:, None] == c.ids] = -np.inf
        least = np.full(len(q.ids), -np.inf)
        if self.k <= len(c.ids):
            least = np.partition(about - error, len(c.ids) - self.k, axis=1)[:, len(c.ids) - self.k]
        if self.scores.shape[1] == self.k:
            least = np.maximum(least, self.scores[:, -1])
        row, col = np.nonzero((about + error >= least[:, None]) & (about > -np.inf))
        exact = np.einsum("ij,ij->i", q.values[row], c.values[col])
        old = np.isfinite(self.scores)
        row = np.r_[row, np.nonzero(old)[0]]
        ids, scores = np.r_[c.ids[col], self.ids[old]], np.r_[exact, self.scores[old]]
        order = np.lexsort((ids, -scores, row))
        row, ids, scores = row[order], ids[order], scores[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.k
        width = min(self.k, int(place.max(initial=-1)) + 1)
        self.ids, self.scores = np.zeros((len(q.ids), width), np.int64), np.full((len(q.ids), width), -np.inf)
        self.ids[row[keep], place[keep]], self.scores[row[keep], place[keep]] = ids[keep], scores[keep]

    def batch(self) -> pa.RecordBatch:
        row, col = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays([pa.array(self.q.ids[row]), pa.array(self.ids[row, col]), pa.array(self.scores[row, col])], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates of ``vectors`` with the largest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    product in double precision; ties go to the smaller id. A query's own id is
    no candidate. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do candidates of another dimension. The
    result is exact.
    """
    tiles = (stored(packed(queries, key, vector, QUERY_BLOCK), "neighbours").select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "dim", "values")])
             .crossJoin(stored(packed(vectors, key, vector, CANDIDATE_BLOCK), "neighbours")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, Nearest] = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, dim, values = (batch[f"q_{c}"][row].as_py() for c in ("ids", "dim", "values"))
                if ids not in found:
                    if len(found) == 8:
                        yield found.pop(next(iter(found))).batch()
                    found[ids] = Nearest(Coded(ids, dim, values), k)
                found[ids].add(Coded(*(batch[c][row].as_py() for c in ("ids", "dim", "values"))))
        for block in found.values():
            yield block.batch()

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (tiles.mapInArrow(run, "query_id long, vec_id long, score double").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
