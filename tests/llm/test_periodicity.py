"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from failscope.llm import periodicity


def plain_runs(words, least_length=6, least_repeats=4):
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least_length, least_repeats * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    drop = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "  " * 7, "x\x1cy " * 6, "ab " * 40 + "c", "word " * 3000]
    for size in (2, 3, 9):
        for _ in range(120):
            words = []
            while len(words) < rng.randint(0, 90):
                words += [rng.choice("abcdefghi"[:size]) for _ in range(rng.randint(1, 6))] * rng.choice([1, 1, 2, 4, 7])
            texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    rows = [(k % 300, t, k) for k, t in enumerate(texts)] + [(None, "b b b b b b", 999)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = periodicity.find_runs(docs).collect()
    want = []
    for doc, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        want.append((doc, runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(len(w[1]) for w in want) > 200


def test_all_squares_without_lower_limits():
    rng = np.random.default_rng(8)
    for size in (1, 2, 3):
        for n in (1, 2, 30, 150):
            codes = rng.integers(0, size, n)
            assert [tuple(r) for r in periodicity.runs_in(codes, 2, 2)] == plain_runs(codes.tolist(), 2, 2)


def test_large_intervals_are_tested_in_parts(monkeypatch):
    codes = np.random.default_rng(1).integers(0, 2, 400)
    whole = periodicity.runs_in(codes, 4, 2)
    monkeypatch.setattr(periodicity, "TESTS_AT_ONCE", 50)
    assert (periodicity.runs_in(codes, 4, 2) == whole).all() and len(whole)


def test_strongest_run_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c d d d d d d"), (2, "x")], "doc_id long, text string")
    found = periodicity.find_runs(docs)
    best = {r.doc_id: r.best for r in found.select("doc_id", periodicity.strongest(found.runs).alias("best")).collect()}
    assert tuple(best[1]) == (8, 6, 1) and best[2] is None
    assert periodicity.find_runs(docs.where("doc_id < 0")).count() == 0
