"""Removed bytes against a plain search for every string of the wanted length."""

import random
from collections import Counter

import numpy as np
import pytest

from failscope.llm import repeated_passages


def plain(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(int)))
        out.append((len(b), list(zip(edge[::2].tolist(), edge[1::2].tolist())), bytes(np.frombuffer(b, np.uint8)[~gone])))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé日") for _ in range(rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randint(20, 90))) for _ in range(12)]
    out = [None, "", "short", "x" * 199, "x" * 200, "y" * 900, "ab" * 300, "z" * 5000 + "end", "z" * 150 + "q" * 60]
    for _ in range(90):
        parts = [rng.choice([rng.choice(passages), " ".join(word() for _ in range(rng.randint(1, 80)))]) for _ in range(rng.randint(1, 6))]
        text = " ".join(parts)
        cut = rng.randint(0, 60)
        out.append(text[cut:] if rng.random() < 0.5 else text)
    return out + out[20:30] + [out[40] + "!"]


@pytest.mark.parametrize("case", ["small", "joined", "frequent"])
def test_removed_bytes_equal_a_plain_search(spark, texts, monkeypatch, case):
    monkeypatch.setattr(repeated_passages, "PER_GROUP", 100)
    if case == "joined":  # as if the repeated places were too many to broadcast
        monkeypatch.setattr(repeated_passages, "within", lambda df, size, *most: False)
    if case == "frequent":
        monkeypatch.setattr(repeated_passages, "HOT", 6)
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(4)
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    want = plain(texts, 200)
    assert [got[k] for k in range(len(texts))] == want
    assert 20 < sum(bool(w[1]) for w in want) and any(w[1] and w[2] for w in want)


def test_ranks_follow_the_bytes():
    rows = np.random.default_rng(2).integers(0, 3, (500, 24)).astype(np.uint64)
    order = sorted(set(map(tuple, rows.tolist())))
    assert repeated_passages.ranks(rows).tolist() == [order.index(tuple(r)) for r in rows.tolist()]


def test_rows_without_key_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c " * 50), (None, "a b c " * 50), (1, "d")], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeated_passages.remove_repeats(docs).collect()) == [0, 0, 1]
    assert repeated_passages.remove_repeats(docs.where("doc_id < 0")).count() == 0
