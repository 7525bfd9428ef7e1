"""Repair of counters against a search over all choices, on made-up values."""

import datetime as dt
import itertools
import random

from failscope.operators.counters import fewest_removed, impossible_values, without_values


def best_choice(values):
    for n in range(len(values) + 1):
        fits = []
        for gone in itertools.combinations(range(len(values)), n):
            rest = [v for i, v in enumerate(values) if i not in gone]
            if rest == sorted(rest):
                fits.append(list(gone))
        if fits:
            return max(fits)


def test_fewest_removed_equals_a_search_over_all_choices():
    assert fewest_removed([5, 0, 6, 99, 7, 8]) == [1, 3]
    assert fewest_removed([1, 5, 3]) == [2]
    assert fewest_removed([1, 2, 2]) == fewest_removed([]) == []
    rng = random.Random(3)
    for _ in range(600):
        values = [float(rng.randint(0, rng.choice([2, 5, 9]))) for _ in range(rng.randint(1, 8))]
        assert fewest_removed(values) == best_choice(values), values


def test_nulls_and_nan_are_passed_over(spark):
    day = lambda n: dt.date(2025, 3, n)
    rows = [("a", 1, day(4), 7.0, 1.0), ("a", 1, day(1), 5.0, 1.0), ("a", 1, day(2), None, 0.0), ("a", 1, day(3), 0.0, None),
            ("a", 1, day(5), float("nan"), 2.0), ("a", 2, day(9), 1.0, 9.0), ("b", 1, day(1), None, None)]
    panel = spark.createDataFrame(rows, "serial_number string, model int, dt date, x double, y double").repartition(3)
    removed = impossible_values(panel, ["x", "y"])
    assert sorted(tuple(r) for r in removed.collect()) == [("a", 1, day(2), "y", 0.0), ("a", 1, day(3), "x", 0.0)]
    repaired = without_values(panel, removed, ["x", "y"])
    assert repaired.columns == panel.columns and repaired.count() == 7
    assert impossible_values(repaired, ["x", "y"]).count() == impossible_values(panel.limit(0), ["x", "y"]).count() == 0
