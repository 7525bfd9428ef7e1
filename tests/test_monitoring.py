"""Drift, alert budgets, calibration, back-tests, lead times and feature pruning
against plain versions over small made-up rows."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from failscope.operators import distributions
from failscope.plans import labels

D = dt.date


def gap(a, b):
    points = np.unique(np.r_[a, b])
    return max(abs((a <= x).mean() - (b <= x).mean()) for x in points)


def test_largest_gaps_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    left = np.c_[rng.normal(size=700), rng.integers(0, 3, 700), np.full(700, -1), rng.normal(size=700), np.zeros(700)]
    right = np.c_[rng.normal(0.4, 2, size=500), rng.integers(0, 4, 500), np.full(500, -1), left[:500, 3], np.ones(500)]
    names = ["a", "b", "same", "d", "apart"]
    tables = [spark.createDataFrame([tuple(map(float, r)) for r in t], names) for t in (left, right)]
    got = {r.feature: r.drift for r in distributions.largest_gaps(*tables, names).collect()}
    for k, name in enumerate(names):
        assert got[name] == pytest.approx(gap(left[:, k].round(6), right[:, k].round(6)), abs=1e-12)
    assert got["same"] == 0 and got["apart"] == 1
    assert {r.feature: r.drift for r in distributions.largest_gaps(*tables[::-1], names).collect()} == got
    none = distributions.largest_gaps(tables[0], tables[1].limit(0), names)
    assert none.count() == 5 and none.where("drift is not null").count() == 0


def disk_days(spark, n=900):
    rng = random.Random(7)
    rows = {(f"s{rng.randint(0, 60)}", rng.randint(1, 2), D(2025, 6, rng.randint(1, 9))): (rng.choice([0.0, 0.1, 0.1, rng.random()]), rng.random() < 0.08)
            for _ in range(n)}
    return [(*k, *v) for k, v in rows.items()], "serial_number string, model int, dt date, score double, hit boolean"
