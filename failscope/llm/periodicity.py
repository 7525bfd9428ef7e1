"""Periodic runs of words, such as a phrase that a broken generator repeats over and over.

The words of many texts share one suffix array. In each interval of suffixes
with a common prefix of d words, a suffix whose neighbour d words away lies in
the interval's other half starts a square: the same d words twice, which the
next word doesn't go on with. Squares are rotated to the left as far as the
words allow and so become runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import pieces

TESTS_AT_ONCE = 4_000_000
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes`` and, for each power of two, ranks that are equal where so many codes are.

    Ranks have an extra -1 at the end. Only suffixes that still share their
    rank are sorted again, so texts without long repeats take few steps.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    slots, key, rank, levels = np.arange(n), codes[order], np.full(n + 1, -1, np.int32), []
    while len(slots):
        new = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        levels.append(rank)
        shared = ~(new & np.r_[new[1:], True])
        slots = slots[shared]
        own = order[slots]
        key = rank[own].astype(np.int64) * (n + 1) + rank[np.minimum(own + (1 << len(levels) - 1), n)] + 1
        again = np.argsort(key)
        order[slots], key = own[again], key[again]
    return order, levels


def shared_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
    """How many codes from ``a`` on equal those from ``b`` on; or, going backward, those before them."""
    n, length = len(levels[-1]) - 1, np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = (a - length - (1 << k), b - length - (1 << k)) if backward else (a + length, b + length)
        inside = (i >= 0) & (j >= 0) & (i < n) & (j < n)
        length += np.where(inside & (levels[k][np.where(inside, i, n)] == levels[k][np.where(inside, j, n)]), 1 << k, 0)
    return length


def _nearest_below(depth: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """For each place, the next one in the direction of ``step`` that is less deep; to the left, or as deep."""
    jump = np.arange(len(depth)) + step
    open_ = at
    while len(open_):
        there = depth[jump[open_]]
        open_ = open_[there > depth[open_] if step < 0 else there >= depth[open_]]
        jump[open_] = jump[jump[open_]]
    return jump[at]


def branching_squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that the next code doesn't go on with."""
    n, place = len(order), levels[-1]
    depth = np.zeros(n + 1, np.int64)
    same = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    depth[same] = shared_length(levels, order[same - 1], order[same])
    # Each place with a depth splits its interval into [left, at) and [at, right).
    left, right = _nearest_below(depth, same, -1), _nearest_below(depth, same, 1)
    low = same - left <= right - same
    begin, size = np.where(low, left, same), np.minimum(same - left, right - same)
    other, end = np.where(low, same, left), np.where(low, right, same)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    part = np.cumsum(size) // TESTS_AT_ONCE
    for edge in np.split(np.arange(len(same)), np.flatnonzero(np.diff(part)) + 1) if len(same) else []:
        many = size[edge]
        k = np.repeat(edge, many)
        suffix = order[np.arange(len(k)) + np.repeat(begin[edge] - np.cumsum(many) + many, many)]
        d = depth[same[k]]
        for partner in (suffix + d, suffix - d):
            where = place[np.where((partner >= 0) & (partner < n), partner, n)]
            found = (where >= other[k]) & (where < end[k])
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(d[found])
    return np.concatenate(starts), np.concatenate(periods)


def runs_in(codes: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs, by start and period."""
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    order, levels = sorted_suffixes(codes)
    start, period = branching_squares(order, levels)
    end = start + 2 * period
    start = start - shared_length(levels, start, start + period, backward=True)
    long = end - start >= np.maximum(least_length, least_repeats * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # A run also repeats by multiples of its period.
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return np.stack([start, end - start, period], axis=1)[by]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """All periodic runs of every whole text, and the text without the repetitions.

    Words are runs of anything but ASCII white space, numbered from 0. A run is
    a stretch whose words repeat with a smallest ``period``, at least
    ``least_repeats`` (2 or more) times and over ``least_length`` words, and
    that no neighbouring word continues. Returns ``key``, ``runs`` (array of
    ``start``, ``length``, ``period``, by start and period) and ``collapsed``:
    the words joined by one space, without those that a run only repeats.

    Null and empty texts have no runs and collapse to the empty text. Repeated
    rows have equal results, and an empty table gives an empty one.
    """
    schema = T.StructType([docs.schema[key], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words = [(t or b"").split() for t in batch[text].cast(pa.binary()).to_pylist()]
            ends = np.cumsum([len(w) for w in words])
            coded = pa.chunked_array([pa.array(w, pa.binary()) for w in words]).combine_chunks().dictionary_encode()
            # A word of one text is not the same as in another, so nothing repeats across texts.
            owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
            runs = runs_in(owner * len(coded.dictionary) + coded.indices.to_numpy(), least_length, least_repeats)
            change = np.zeros(len(owner) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            repeated = np.cumsum(change) > 0
            of = np.searchsorted(ends, runs[:, 0], "right")
            begins = np.r_[0, ends]
            runs[:, 0] -= begins[of]
            kept = [w if not repeated[a:b].any() else [x for x, drop in zip(w, repeated[a:b], strict=True) if not drop]
                    for w, a, b in zip(words, begins[:-1], begins[1:], strict=True)]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=RUN.fieldNames())
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(words) + 1)), pa.int32()), structs)
            yield pa.RecordBatch.from_arrays([batch[key], lists, pa.array([b" ".join(w) for w in kept], pa.binary()).cast(pa.string())], schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)


def strongest(runs: Column) -> Column:
    """The run with the most repetitions, compared exactly; of equal ones the first. Null without runs."""
    more = lambda best, r: r["length"] * best["period"] > best["length"] * r["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(more(best, r), r).otherwise(best))
