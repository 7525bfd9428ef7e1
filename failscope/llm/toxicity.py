"""Toxicity of texts by votes of the most similar labelled examples."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import binaries, give_back, pieces
from failscope.llm.shingles import mixed

STEMS = (4, 6)
PIECE, FREQUENT, PER_BLOCK, SAFE = 200_000, 3000, 256, 1e-5
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_RANDOM = np.random.default_rng(20250301)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_KIND = _RANDOM.integers(1, 2**63, len(STEMS) + 1, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def held_out(key: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places from each ``begin`` up to its ``end``, one range after the other."""
    length = end - begin
    return np.repeat(end - np.cumsum(length), length) + np.arange(length.sum())


class Terms(NamedTuple):
    """Terms of several texts: their distinct hashes, and by text and hash each term's place there and its count."""

    hashes: np.ndarray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def terms_of(texts: pa.Array) -> Terms:
    """All words of whole texts, and their stems: their first 4 and 6 bytes.

    Words are runs of letters A-Z and of characters beyond ASCII, in lower case.
    """
    lower = pc.utf8_lower(texts.fill_null("")).cast(pa.large_string())
    ends = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    raw = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = np.r_[False, _LETTER[raw], False]
    first, after = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
    edges = np.unique(ends[1:-1])  # no word goes on in the next text
    edges = edges[inside[edges] & inside[edges + 1]]
    first[edges] = after[edges] = True
    begin, end = np.flatnonzero(first), np.flatnonzero(after)
    if not len(begin):
        return Terms(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    at = spread(begin, end)
    place = at - np.repeat(begin, end - begin)
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(int(place.max()), _STEP)])
    sums = np.zeros(len(at) + 1, np.uint64)
    np.cumsum(_BYTE[raw[at]] * power[place], out=sums[1:])
    begin_at = np.r_[0, np.cumsum(end - begin)[:-1]]
    whole, size = sums[begin_at + end - begin] - sums[begin_at], end - begin
    _, chosen, word = np.unique(whole, return_index=True, return_inverse=True)
    # Terms are made once for each distinct word; one that is too short for a stem has the word's hash again.
    kinds = [mixed(whole[chosen] + _KIND[0])]
    for stem, kind in zip(STEMS, _KIND[1:], strict=True):
        long = size[chosen] >= stem
        kinds.append(np.where(long, mixed(sums[np.where(long, begin_at[chosen] + stem, 0)] - sums[begin_at[chosen]] + kind), kinds[0]))
    hashes, table = np.unique(np.stack(kinds, axis=1), return_inverse=True)
    table = table.reshape(-1, len(kinds))
    text = np.searchsorted(ends, begin, "right") - 1
    real = np.c_[np.ones(len(chosen), bool), table[:, 1:] != table[:, :1]][word]
    pair, count = np.unique((text[:, None] * len(hashes) + table[word])[real], return_counts=True)
    return Terms(hashes, pair // len(hashes), pair % len(hashes), count)


class Index(NamedTuple):
    """Inverted lists in blocks of examples, with the largest weight of each block; the most frequent terms as a matrix."""

    column: np.ndarray  # row of each term in the matrix, or -1
    matrix: np.ndarray
    lists: np.ndarray  # where the blocks of each term begin in the next three
    block: np.ndarray
    peak: np.ndarray
    begin: np.ndarray  # where each block begins in the last two
    owner: np.ndarray
    weight: np.ndarray


class Examples:
    """Exact nearest examples by cosine over all terms, and what their votes mean.

    All is kept in flat arrays: example k has the terms ``term[ends[k]:ends[k + 1]]``.
    """

    def __init__(self, hashes: np.ndarray, rarity: np.ndarray, keys: np.ndarray, labels: np.ndarray, sizes: np.ndarray, term: np.ndarray, count: np.ndarray, k: int):
        self.hashes, self.rarity, self.k = hashes, rarity, k
        empty = sizes == 0
        self.base = float((labels[empty].sum() + 0.1) / (empty.sum() + 1))
        # Examples with the same frequent words, so mostly of one language, come to lie in the same blocks.
        ends = np.r_[0, np.cumsum(sizes)]
        mark = np.zeros(len(hashes), np.uint64)
        often = np.argsort(-np.bincount(term, minlength=len(hashes)), kind="stable")[:62]
        mark[often] = np.uint64(1) << np.arange(62, 62 - len(often), -1, dtype=np.uint64)
        marked = np.flatnonzero(mark[term])
        signature = np.zeros(len(sizes), np.uint64)
        np.add.at(signature, np.searchsorted(ends, marked, "right") - 1, mark[term[marked]])
        order = np.lexsort((keys, signature))
        order = order[sizes[order] > 0]
        at = spread(ends[order], ends[order + 1])
        self.keys, self.labels, self.term = keys[order], labels[order].astype(float), term[at].astype(np.int32)
        self.ends = np.r_[0, np.cumsum(sizes[order])]
        self.weight = self.weights(self.term, count[at], self.ends)
        self.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "index"}

    def weights(self, term: np.ndarray, count: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Weights of terms, of unit length for each text."""
        w = (1 + np.log(count)) * self.rarity[term]
        length = np.sqrt(np.add.reduceat(w * w, ends[:-1])) if len(w) else w
        return (w / np.repeat(length, np.diff(ends))).astype(np.float32)

    @cached_property
    def index(self) -> Index:
        n = len(self.keys)
        owner = np.repeat(np.arange(n), np.diff(self.ends))
        often = np.argsort(-np.bincount(self.term, minlength=len(self.hashes)), kind="stable")[:FREQUENT]
        column = np.full(len(self.hashes), -1, np.int32)
        column[often] = np.arange(len(often))
        dense = column[self.term] >= 0
        matrix = np.zeros((len(often), n), np.float32)
        matrix[column[self.term[dense]], owner[dense]] = self.weight[dense]
        order = np.argsort(self.term, kind="stable")
        order = order[~dense[order]]
        term, owner, weight = self.term[order], owner[order], self.weight[order].astype(float)
        begin = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (owner[1:] // PER_BLOCK != owner[:-1] // PER_BLOCK)]) if len(term) else np.zeros(0, np.int64)
        peak = np.maximum.reduceat(weight, begin) if len(term) else weight
        return Index(column, matrix, np.searchsorted(term[begin], np.arange(len(self.hashes) + 1)), owner[begin] // PER_BLOCK, peak, np.r_[begin, len(term)], owner, weight)

    def nearest_of(self, queries: list[tuple[np.ndarray, np.ndarray]], besides: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and cosines of the ``k`` nearest examples, ties to the earlier place; never the one at ``besides``.

        The matrix gives every example a first sum. A block whose best sum and
        largest further weights don't reach the k-th best is passed over.
        """
        ix, n = self.index, len(self.keys)
        dense = np.zeros((len(queries), len(ix.matrix)), np.float32)
        for row, (terms, w) in zip(dense, queries, strict=True):
            at = ix.column[terms]
            row[at[at >= 0]] = w[at >= 0]
        sums = dense @ ix.matrix
        if besides is not None:
            sums[np.arange(len(queries)), besides] = -4
        blocks = np.arange(0, n, PER_BLOCK)
        best = np.maximum.reduceat(sums, blocks, axis=1)
        kth = lambda about: np.partition(about, -self.k)[-self.k] if self.k < n else -1.0
        for about, top, (terms, w) in zip(sums, best, queries, strict=True):
            rare = ix.column[terms] < 0
            begin, end = ix.lists[terms[rare]], ix.lists[terms[rare] + 1]
            lists, share = spread(begin, end), np.repeat(w[rare], end - begin)
            reach = top + np.bincount(ix.block[lists], share * ix.peak[lists], len(blocks))
            due = (reach >= kth(about) - SAFE)[ix.block[lists]]
            lists, share = lists[due], share[due]
            begin, end = ix.begin[lists], ix.begin[lists + 1]
            at = spread(begin, end)
            about = about + np.bincount(ix.owner[at], np.repeat(share, end - begin) * ix.weight[at], n)
            places = np.flatnonzero((about > 0) & (about >= kth(about)))
            order = np.lexsort((places, -about[places]))[:self.k]
            yield places[order], about[places[order]]

    def vote(self, places: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic examples, each counting by its cosine; far from all examples, the share of texts without any term."""
        return float((scores @ self.labels[places] + 0.5 * self.base) / (scores.sum() + 0.5))

    def votes(self, places: np.ndarray) -> list[float]:
        """The votes on examples by all others."""
        queries = [(self.term[a:b], self.weight[a:b]) for a, b in zip(self.ends[places], self.ends[places + 1], strict=True)]
        return [self.vote(*found) for found in self.nearest_of(queries, places)]

    def calibrate(self, votes: np.ndarray) -> None:
        """Fit a rising step function from the votes on each example by all others to its label."""
        order = np.argsort(votes)
        pools: list[list[float]] = []
        for vote, label in zip(votes[order], self.labels[order], strict=True):
            pools.append([label, 1, vote, vote])
            while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][3] == pools[-1][2]):
                label, n, _, high = pools.pop()
                pools[-1][:] = [pools[-1][0] + label, pools[-1][1] + n, pools[-1][2], high]
        if pools:
            share = [(label + self.base) / (n + 1) for label, n, _, _ in pools for _ in (0, 1)]
            self.steps = np.array([v for *_, low, high in pools for v in (low, high)]), np.maximum.accumulate(share)

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """For each text, the calibrated probability of label 1 and the keys of the three nearest examples."""
        score, evidence = np.full(len(texts), self.base), [[] for _ in range(len(texts))]
        found = terms_of(texts)
        at = np.searchsorted(self.hashes, found.hashes)
        at[at == len(self.hashes)] = 0
        known = self.hashes[at] == found.hashes if len(self.keys) else np.zeros(len(at), bool)
        held = known[found.term]
        text, term, count = found.text[held], at[found.term[held]], found.count[held]
        rows, begin = np.unique(text, return_index=True)
        ends = np.r_[begin, len(text)]
        w = self.weights(term, count, ends) if len(rows) else None
        queries = [(term[a:b], w[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for row, (places, cosines) in zip(rows, self.nearest_of(queries) if queries else (), strict=True):
            vote = self.vote(places, cosines)
            # Votes between two steps lie on the line that joins them; a tenth of the raw vote keeps equal steps in order.
            score[row], evidence[row] = 0.9 * np.interp(vote, *self.steps) + 0.1 * vote, self.keys[places[:3]].tolist()
        return score, evidence


def telling(n: np.ndarray, toxic: np.ndarray, total: int, total_toxic: int) -> np.ndarray:
    """Log-likelihood ratio of each term that is more frequent in toxic texts than in others; 0 for all other terms."""
    due = n * total_toxic / max(1, total)
    part = lambda seen, due: seen * np.log(np.maximum(seen, 1) / np.maximum(due, 1e-9))
    return np.where(toxic > due, np.maximum(2 * (part(toxic, due) + part(n - toxic, n - due)), 0), 0)


def fitted(keys: np.ndarray, labels: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, counts: np.ndarray, k: int) -> Examples:
    """Examples from the hashes and counts of all their terms, one text after the other."""
    distinct, term = np.unique(hashes, return_inverse=True)
    term = term.astype(np.int32)
    n = np.bincount(term, minlength=len(distinct))
    toxic = np.bincount(term, np.repeat(labels, sizes), len(distinct)) if len(term) else n
    rarity = np.log(1 + len(keys) / np.maximum(n, 1)) * (1 + telling(n, toxic, len(keys), int(labels.sum())))
    return Examples(distinct, rarity, keys, labels, sizes, term, counts, k)


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_examples: int = 4_000, most_bytes: int = 24_000_000, k: int = 15) -> Examples:
    """Choose examples, weigh their terms, and calibrate their votes.

    Labelled documents become examples, drawn by a hash of their keys so that
    there are about ``most_examples`` with ``most_bytes`` of text at most. All
    their words and stems are terms. A term weighs its inverse frequency among
    the examples, times one plus its evidence for the label, so a few telling
    words outweigh a long text. A document with several labels has the largest;
    null labels don't count. Without examples every text scores alike.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col(key))).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    sizes = docs.select(key, F.octet_length(text).alias("bytes")).join(known, key)
    size = sizes.agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).first()
    share = min(1.0, most_examples / max(1, size.n), most_bytes / max(1, size.bytes or 0))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    drawn = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE):
            found = terms_of(piece["text"])
            ends = np.searchsorted(found.text, np.arange(len(piece) + 1))
            columns = [binaries([v[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]) for v in (found.hashes[found.term], found.count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([piece[key].cast(pa.int64()), piece["label"], *columns], ["key", "label", "hashes", "counts"])

    rows = drawn.mapInArrow(terms, "key long, label int, hashes binary, counts binary").toArrow().sort_by("key")
    hashes, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("counts", np.int32)))
    sizes = pc.binary_length(rows["counts"]).to_numpy() // 4
    known_keys, known_labels = rows["key"].to_numpy(), rows["label"].to_numpy()
    del rows
    model = fitted(known_keys, known_labels, sizes.astype(np.int64), hashes, counts, k)
    del hashes, counts
    give_back()
    if len(model.keys):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            give_back()
            for batch in batches:
                for at in range(0, len(batch), 64):
                    part = batch.slice(at, 64)
                    yield pa.RecordBatch.from_arrays([part["id"], pa.array(shared.value.votes(part["id"].to_numpy()), pa.float64())], ["id", "vote"])

        voted = docs.sparkSession.range(len(model.keys)).mapInArrow(votes, "id long, vote double").toArrow().sort_by("id")
        model.calibrate(voted["vote"].to_numpy())
        shared.destroy()
    return model


def score_toxicity(docs: DataFrame, model: Examples, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of every whole text.

    Returns ``key``, ``held_out``, ``score`` (probability of label 1),
    ``predicted`` (1 from 0.5 on) and ``evidence``, the keys of the nearest
    examples. Null and empty texts, and those without any known term, get the
    share of toxic examples among such texts. Repeated rows score alike. An
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[key], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, PIECE):
            score, evidence = shared.value.scores(piece[text])
            yield pa.RecordBatch.from_arrays([piece[key], pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], schema.fieldNames())

    scored = docs.select(key, text).mapInArrow(run, schema)
    return scored.select(key, held_out(F.col(key)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def keep_clean(docs: DataFrame, model: Examples, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, PIECE):
            yield piece.filter(pa.array(shared.value.scores(piece[text])[0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
