"""Removal of passages that a corpus repeats, byte for byte, wherever they begin.

A suffix array of all bytes would be many times the corpus. So suffixes are
sampled by a difference cover: any two equal strings of the wanted length hold
a sampled place at the same distance from their start. As the text decides on
the places, one in about 70 bytes is enough, and those whose next bytes occur
only once drop out. The sampled suffixes left are sorted by triples of symbols,
whose names are sorted again in triples. The order of all suffixes between two
sampled places follows from theirs and the bytes before, and suffixes next to
each other in that order tell which strings occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import binaries, pieces, stored, within
from failscope.llm.shingles import mixed

GRAM, FACTOR = 64, 0x9E3779B97F4A7C15
PIECE, MERGED, PER_GROUP = 200_000, 500_000, 40_000
HOT = 100_000


@lru_cache(2)
def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _bytes(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins and the last ends."""
    texts = batch[column].cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return raw, ends - ends[0]


def cover(raw: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sampled places of some texts: hash of the next bytes, place, and the first and last string start that it stands for.

    Each string of ``length`` bytes is given the place in it whose next bytes
    have the least hash, the first of equal ones. So equal strings have equal
    places, and the strings of one place begin one after the other.
    """
    n, width = len(raw), length - GRAM + 1
    if n < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    size = max(n, PIECE * 2)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(FACTOR, size)[:n], out=sums[1:])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * _powers(pow(FACTOR, -1, 2**64), size)[:n + 1 - GRAM])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    long = np.diff(ends) >= length
    change = np.zeros(n + 1, np.int8)
    change[ends[:-1][long]] = 1
    change[ends[1:][long] - length + 1] -= 1
    inside = np.cumsum(change, dtype=np.int8).view(bool)
    starts = np.flatnonzero(inside[:len(least)])
    places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, places[1:] != places[:-1]]) if len(places) else places
    until = np.r_[new[1:], len(places)] - 1 if len(places) else places
    return grams[places[new]], places[new], starts[new], starts[until]


def _gram_counts(texts: DataFrame, length: int) -> DataFrame:
    """How often the bytes after a sampled place occur at sampled places, where more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for piece in pieces(batches, "text", PIECE):
            found.append(cover(*_bytes(piece, "text"), length)[0])
            size += len(found[-1])
            if size > MERGED:
                yield counted(found)
                found, size = [], 0
        if size:
            yield counted(found)

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1")


def ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of each row among all, equal for equal rows: triples of symbols are sorted and named, then the names likewise."""
    while symbols.shape[1] > 1:
        triples = np.pad(symbols, ((0, 0), (0, -symbols.shape[1] % 3))).reshape(-1, 3)
        order = np.lexsort(triples.T[::-1])
        ordered = triples[order]
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(np.r_[False, (ordered[1:] != ordered[:-1]).any(axis=1)])
        symbols = names.reshape(len(symbols), -1)
    return symbols[:, 0]


def _ordered(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each row of bytes in their order, and the length of what each shares with the one before it."""
    padded = np.pad(text, ((0, 0), (0, -text.shape[1] % 8)))
    order = np.argsort(ranks(padded.view(">u8").astype(np.uint64)), kind="stable")
    differ = text[order[1:]] != text[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), text.shape[1])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place, np.r_[0, shared]


def repeated_starts(around: np.ndarray, most: np.ndarray, least: np.ndarray, length: int) -> np.ndarray:
    """Which strings around sampled places occur more than once.

    Row k of ``around`` has the bytes from ``length - GRAM`` before a place to
    ``length`` after it. Column r of the result is for the string that begins r
    bytes before the place, if r is from ``least`` to ``most``. Two such strings
    are equal if the r bytes before the places are and the suffixes from there
    share the rest, which both orders tell by neighbours alone.
    """
    width = length - GRAM
    after, shared_after = _ordered(around[:, width:])
    before, shared_before = _ordered(np.ascontiguousarray(around[:, width - 1::-1]))
    found = np.zeros((len(around), width + 1), bool)
    for r in range(width + 1):
        rows = np.flatnonzero((least <= r) & (r <= most))
        name = np.cumsum(shared_before < r)[before[rows]] * (len(around) + 1) + np.cumsum(shared_after < length - r)[after[rows]]
        order = np.argsort(name)
        same = name[order[1:]] == name[order[:-1]]
        found[rows[order[1:][same]], r] = found[rows[order[:-1][same]], r] = True
    return found


Known = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]
AROUND = "gram long, digest binary, place long, first long, last long, around binary"


def _surroundings(texts: DataFrame, known: Known, length: int) -> DataFrame:
    """The bytes around each sampled place that ``known`` picks."""
    width = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", PIECE):
            raw, ends = _bytes(piece, "text")
            grams, places, first, last = cover(raw, ends, length)
            owner = np.searchsorted(ends, places, "right") - 1
            picked = np.flatnonzero(known(piece, owner, grams))
            grams, places, first, last, owner = (a[picked] for a in (grams, places, first, last, owner))
            if len(picked):
                padded = np.pad(raw, (width, length))
                around = np.lib.stride_tricks.sliding_window_view(padded, width + length)[places].copy()
                column = np.arange(width + length) - width
                around[(column < (first - places)[:, None]) | (column >= (last - places)[:, None] + length)] = 0
                begin = ends[owner]
                flat = pa.Array.from_buffers(pa.binary(width + length), len(picked), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), piece["digest"].take(pa.array(owner)), pa.array(places - begin),
                                                  pa.array(first - begin), pa.array(last - begin), flat], ["gram", "digest", "place", "first", "last", "around"])

    return texts.mapInArrow(run, AROUND)


def _judged(around: DataFrame, groups: int, length: int) -> DataFrame:
    """Ranges of bytes that repeated strings cover, from all surroundings; equal ones meet in one group."""

    def judge(group: pa.Table) -> pa.Table:
        place, first, last = (group[c].to_numpy() for c in ("place", "first", "last"))
        text = np.frombuffer(b"".join(group["around"].to_pylist()), np.uint8).reshape(len(group), -1)
        found = repeated_starts(text, place - first, place - last, length)[:, ::-1]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges > 0)
        end = np.nonzero(edges < 0)[1]
        begin = place[row] - (length - GRAM)
        return pa.table({"digest": group["digest"].take(pa.array(row)), "start": pa.array(begin + start), "end": pa.array(begin + end - 1 + length)})

    block = F.pmod(F.xxhash64("gram"), F.lit(groups))
    return around.groupBy(block.alias("block")).applyInArrow(judge, "digest binary, start long, end long")


def _judged_apart(around: DataFrame, length: int) -> DataFrame:
    """The same for places too frequent for one group: every string is counted by its checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sums = [], [], []
            for k, (place, first, last, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("place", "first", "last", "around")), strict=True)):
                for start in range(first, last + 1):
                    at = start - place + length - GRAM
                    rows.append(k)
                    starts.append(start)
                    sums.append(hashlib.blake2b(text[at:at + length], digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([binaries(sums), batch["digest"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64())], ["string", "digest", "start"])

    strings = around.mapInArrow(run, "string binary, digest binary, start long")
    repeated = strings.groupBy("string").count().where("count > 1")
    return strings.join(repeated, "string", "left_semi").select("digest", "start", (F.col("start") + length).alias("end"))


def _pair(owner: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return mixed(grams + mixed(owner.astype(np.uint64)))


def repeated_ranges(texts: DataFrame, length: int, most_known: int = 32_000_000) -> DataFrame:
    """``digest`` and ``ranges`` of bytes covered by strings that occur elsewhere, for distinct ``texts`` by ``digest``."""
    counts = stored(_gram_counts(texts, length), "passages")
    hot = counts.where(F.col("n") > HOT)
    if within(counts, 8, most_known):
        def broadcast(some: DataFrame) -> tuple[DataFrame, Known]:
            grams = texts.sparkSession.sparkContext.broadcast(np.sort(some.select("gram").toArrow()["gram"].to_numpy().view(np.uint64)))

            def known(piece: pa.RecordBatch, owner: np.ndarray, found: np.ndarray) -> np.ndarray:
                every = grams.value
                return every[np.minimum(np.searchsorted(every, found), len(every) - 1)] == found if len(every) else np.zeros(len(found), bool)

            return texts, known
        pick = broadcast
    else:
        def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text", PIECE):
                raw, ends = _bytes(piece, "text")
                grams, places, _, _ = cover(raw, ends, length)
                yield pa.RecordBatch.from_arrays([piece["digest"].take(pa.array(np.searchsorted(ends, places, "right") - 1)), pa.array(grams.view(np.int64))], ["digest", "gram"])

        def joined(some: DataFrame) -> tuple[DataFrame, Known]:
            lists = texts.mapInArrow(sample, "digest binary, gram long").join(some, "gram", "left_semi").groupBy("digest").agg(F.collect_set("gram").alias("grams"))

            def known(piece: pa.RecordBatch, owner: np.ndarray, found: np.ndarray) -> np.ndarray:
                own = np.repeat(np.arange(len(piece)), piece["grams"].value_lengths().to_numpy())
                return np.isin(_pair(owner, found), _pair(own, piece["grams"].flatten().to_numpy().view(np.uint64)))

            return texts.join(lists, "digest"), known
        pick = joined
    total = counts.where(F.col("n") <= HOT).agg(F.sum("n")).first()[0] or 0
    ranges = _judged(_surroundings(*pick(counts.where(F.col("n") <= HOT)), length), int(total // PER_GROUP) + 1, length)
    if not hot.isEmpty():
        ranges = ranges.unionByName(_judged_apart(_surroundings(*pick(hot), length), length))
    return ranges.groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, most_broadcast: int = 32_000_000) -> DataFrame:
    """Every text without the bytes that a string of ``length`` bytes covers which also starts elsewhere.

    Texts count as UTF-8 bytes; strings never cross texts, may overlap, and may
    repeat in the same text. What is left is not searched again. Returns
    ``key``, ``n_bytes``, ``removed`` (array of ``start`` and ``end`` of the
    longest removed ranges) and ``kept`` (the other bytes, joined; a cut can
    split a character). Null counts as empty. Equal texts of at least
    ``length`` bytes are removed whole, repeated rows too. An empty table gives
    an empty result.
    """
    digest = F.unhex(F.substring(F.sha2(F.col("text").cast("binary"), 256), 1, 32))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", digest)
    copied = stored(texts.groupBy("digest").agg(F.count("*").alias("copies"), F.min("key").alias("holder")).where("copies > 1"), "passages")
    if within(copied, 64):
        copied = F.broadcast(copied)
    long = texts.where(F.octet_length("text") >= length)
    distinct = long.join(copied, "digest", "left").where(F.col("copies").isNull() | F.col("key").eqNullSafe(F.col("holder"))).select("digest", "text")
    ranges = stored(repeated_ranges(distinct, length), "passages")
    if (ranges.agg(F.sum(F.size("ranges") * 16 + 64)).first()[0] or 0) <= most_broadcast:
        ranges = F.broadcast(ranges)
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("removed", span), T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            raw, ends = _bytes(piece, "text")
            size = np.diff(ends)
            change = np.zeros(len(raw) + 1, np.int64)
            lists = piece["ranges"]
            owner = np.repeat(np.arange(len(piece)), lists.value_lengths().fill_null(0).to_numpy())
            found = lists.flatten()
            np.add.at(change, ends[owner] + found.field("start").to_numpy(), 1)
            np.add.at(change, ends[owner] + found.field("end").to_numpy(), -1)
            whole = piece["copied"].to_numpy(zero_copy_only=False) & (size >= length)
            np.add.at(change, ends[:-1][whole], 1)
            np.add.at(change, ends[1:][whole], -1)
            gone = np.cumsum(change)[:-1] > 0
            first = gone & ~np.r_[False, gone[:-1]]
            first[ends[:-1][size > 0]] = gone[ends[:-1][size > 0]]
            final = gone & ~np.r_[gone[1:], False]
            final[ends[1:][size > 0] - 1] = gone[ends[1:][size > 0] - 1]
            first, final = np.flatnonzero(first), np.flatnonzero(final) + 1
            at = np.searchsorted(first, ends)
            begin = np.repeat(ends[:-1], np.diff(at))
            spans = pa.StructArray.from_arrays([pa.array(first - begin), pa.array(final - begin)], names=["start", "end"])
            left = np.r_[0, np.cumsum(~gone)][ends]
            kept = pa.Array.from_buffers(pa.large_binary(), len(piece), [None, pa.py_buffer(left.astype(np.int64).tobytes()), pa.py_buffer(raw[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([piece["key"], pa.array(size), pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans), kept.cast(pa.binary())], schema.fieldNames())

    found = texts.join(ranges, "digest", "left").join(copied.select("digest", "copies"), "digest", "left")
    return found.select("key", "text", "ranges", F.col("copies").isNotNull().alias("copied")).mapInArrow(cut, schema)
