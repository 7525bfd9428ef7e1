"""Pack tokenized documents into as few fixed-length training sequences as possible.

How a document packs depends only on its length, so the packing is planned on
the counts of each length (at most one per possible length, however many
documents there are) and then carried out by Spark: every piece looks up its
place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import pieces, ragged, stored
from failscope.llm.word_bpe import PIECE_BYTES, merger

RANK_BITS = 44


def fixed_pairs(counts: np.ndarray, limit: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Fix sequences that dominate every alternative, and take them out of ``counts``.

    A set of pieces may be fixed if each feasible set with its largest piece
    could be exchanged for it without loss. That holds for a piece that fits
    with no other; for two that fill a sequence exactly; and for a piece with
    the largest that fits beside it, where no two fit beside it together.
    """
    fixed = []
    for j in range(limit, 0, -1):
        while counts[j]:
            counts[j] -= 1  # the piece itself is no partner
            room = limit - j
            small = np.flatnonzero(counts[:room + 1])
            partner = int(small[-1]) if len(small) else 0
            single = len(small) and small[0] + (small[0] if counts[small[0]] > 1 else small[1] if len(small) > 1 else room + 1) > room
            counts[j] += 1
            if partner and partner != room and not single:
                break
            if not partner:
                times, parts = int(counts[j]), [(j, 1)]
            elif partner == j:
                times, parts = int(counts[j] // 2), [(j, 2)]
            else:
                times, parts = int(min(counts[j], counts[partner])), [(j, 1), (partner, 1)]
            for length, per in parts:
                counts[length] -= per * times
            fixed.append((parts, times))
    return fixed


def best_fit(counts: np.ndarray, limit: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Best-fit decreasing over length counts: alike sequences are filled together."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}

    def put(parts: list[tuple[int, int]], times: int, room: int) -> None:
        if times:
            if room not in open_:
                bisect.insort(rooms, room)
                open_[room] = []
            open_[room].append((parts, times))

    for length in range(limit, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                parts, times = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, parts, times = limit, [], left
            per = room // length
            full = min(times, left // per)
            put([*parts, (length, per)], full, room - per * length)
            left -= full * per
            times -= full
            if times and left:  # fewer are left than one more sequence takes
                put([*parts, (length, left)], 1, room - left * length)
                times, left = times - 1, 0
            if parts:
                put(parts, times, room)
    return [x for group in open_.values() for x in group]


def plan_sequences(counts: np.ndarray, limit: int) -> dict[str, np.ndarray]:
    """Where pieces go, by length and rank.

    Each row covers the ranks from ``first`` on (``length`` in the upper bits):
    ``per`` neighbours share a sequence, beginning at ``sequence`` and ``offset``.
    """
    counts = counts.copy()
    used, sequence, rows = np.zeros(limit + 1, np.int64), 0, []
    for parts, times in [*fixed_pairs(counts, limit), *best_fit(counts, limit)]:
        offset = 0
        for length, per in parts:
            rows.append(((length << RANK_BITS) + int(used[length]), per, sequence, offset))
            used[length] += per * times
            offset += per * length
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return dict(zip(("first", "per", "sequence", "offset"), table.T, strict=True))


def tokenized_pieces(docs: DataFrame, vocabulary: str, limit: int, end_id: int, key: str = "doc_id", text: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Tokens of each document with ``end_id`` after them, cut only where longer than ``limit``."""
    long, ints = T.LongType(), T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([docs.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", long),
                           T.StructField("length", long), T.StructField("ids_crc32", long), *[T.StructField("ids", ints)] * keep_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            ids, counts = merger(vocabulary).encode(batch[text])
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<i4")
            counts = counts + 1
            many = -(-counts // limit)
            doc = np.repeat(np.arange(len(batch)), many)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
            length = np.minimum(limit, counts[doc] - piece * limit)
            edge, raw = 4 * np.r_[0, np.cumsum(length)], memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(edge[:-1], edge[1:], strict=True)]
            columns = [batch[key].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * limit, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *[ragged(ids.tobytes(), length, pa.int32())] * keep_ids], schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text",
                   keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document with its ``sequence_id`` and ``offset`` there.

    ``ids_crc32`` is the checksum of the piece's ids as 32-bit little-endian
    integers; ``keep_ids`` adds the ids. Null and empty texts are pieces of one
    token, the end mark. Rows with equal keys are packed as documents of their
    own. An empty table gives an empty result.
    """
    rows = stored(tokenized_pieces(docs, vocabulary, limit, end_id, key, text, keep_ids), "packing")
    tally = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    counts = np.zeros(limit + 1, np.int64)
    counts[list(tally)] = list(tally.values())
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, limit))

    # Ranks within a length: a frequent length is spread over buckets, whose sizes are summed up.
    buckets = max(256, int(counts.sum()) // 100_000)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
             .select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy("length", "_bucket").orderBy(key, "piece")
    ranked = rows.withColumn("_rank", F.row_number().over(order)).join(sizes, ["length", "_bucket"])
    out = ranked.select(*[c for c in rows.columns if c != "_bucket"], (F.col("_rank") + F.col("_before") - 1).alias("_rank"))
    schema = T.StructType([*[f for f in out.schema.fields if f.name != "_rank"], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, length, rank = plan.value, batch["length"].to_numpy(), batch["_rank"].to_numpy()
            row = np.searchsorted(p["first"], (length << RANK_BITS) + rank, "right") - 1
            nth = rank - (p["first"][row] & ((1 << RANK_BITS) - 1))
            sequence, offset = p["sequence"][row] + nth // p["per"][row], p["offset"][row] + nth % p["per"][row] * length
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["_rank"]).columns, pa.array(sequence), pa.array(offset)], schema.fieldNames())

    return out.mapInArrow(place, schema)
