"""Whitened components against plain matrix algebra."""

import numpy as np
import pytest

from failscope.llm import whitening


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        turn = turn @ (3 * np.eye(40) - turn.T @ turn) / 2
    values = np.sort(np.r_[np.full(3, 5.0), 5 + 1e-9, 5 + 3e-9, 2 + 1e-6 * np.arange(10), rng.uniform(0.1, 9, 25)])[::-1]
    a = (turn * values) @ turn.T
    got, vectors = whitening.eigenvectors(a)
    assert np.allclose(got, values, rtol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15
    assert np.abs(a.astype(float) @ vectors - vectors * got).max() < 2e-14
    clear = [k for k in range(40) if np.abs(np.delete(values, k) - values[k]).min() > 1e-3]
    signs = np.sign((turn[:, clear] * vectors[:, clear]).sum(axis=0))
    assert np.abs(turn[:, clear] * signs - vectors[:, clear]).max() < 1e-14  # single precision alone is off by 1e-5


def test_eigenvectors_of_odd_matrices():
    for a in (np.zeros((3, 3)), np.eye(4) * 1e-30, np.diag([1e12, 1.0, 0.0]), np.ones((5, 5))):
        values, vectors = whitening.eigenvectors(a)
        assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-14
        assert np.allclose(values, np.sort(np.linalg.eigvalsh(a))[::-1], atol=1e-12 * max(1, np.abs(a).max()))


def rows_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


def test_whitening_agrees_with_plain_algebra(spark):
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    values[100:200] = values[7]  # repeated vectors count once
    rows = [(k, v.tolist(), 1) for k, v in enumerate(values)]
    rows += [(900, None, 1), (901, [float("nan")] * 20, 1), (902, [None] + [1.0] * 19, 1), (903, [float("inf")] * 20, 1), (904, [], 1), (905, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n long").repartition(5)
    got = rows_of(whitening.whiten(vectors, components=6))
    assert set(got) == {*range(300), 905}
    assert all(r.whitened is None and r.deviation == 0 for r in got[905].values())  # alone in its dimension
    x = np.floor(64 * values.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    e, u = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    e, u = e[::-1][:6], u[:, ::-1][:, :6]
    want = (x - total / n) @ u / np.sqrt(e)
    mine = np.array([[got[k][c].whitened for c in range(1, 7)] for k in range(300)])
    assert np.allclose(mine * np.sign((mine * want).sum(axis=0)), want, atol=1e-9)
    trace = np.trace(np.cov(distinct.T.astype(float), bias=True))
    for k in (0, 150, 299):
        assert {r.deviation for r in got[k].values()} == {int(((n * x[k] - total) ** 2).sum())}
        assert [got[k][c].explained for c in range(1, 7)] == pytest.approx(e / trace)
        assert {r.n for r in got[k].values()} == {n} and max(r.identity_error for r in got[k].values()) < 1e-9


def test_whitening_of_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    got = rows_of(whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0])], schema)))
    assert {abs(r[1].whitened) for r in got.values()} == {1.0} and all(r[2].whitened is None for r in got.values())
    huge = rows_of(whitening.whiten(spark.createDataFrame([(1, [3e38]), (2, [-3e38]), (3, [0.0])], schema)))
    assert huge[1][1].deviation is None and huge[3][1].whitened == pytest.approx(0, abs=1e-9)
