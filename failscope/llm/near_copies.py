"""Near-duplicate groups: an exact Jaccard join of five-word shingles.

The join never compares all pairs. Shingles have one global order, rare ones
first, in which two similar sets must share part of their first quarter. That
part of every set is cut into fragments of the order. Each fragment counts the
overlaps of its pairs on its own, and the counts are summed per pair. What
could still be similar forms small clusters, whose sets are compared exactly.
Where a common passage chains many sets together, its shingles move to the end
of the order, so that unrelated texts no longer meet through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import binaries, pieces, stored, within
from failscope.llm.components import connected
from failscope.llm.shingles import shingle_sets

SLOT_BITS, SLOT_ROWS = 20, 64
LONG_LIST = 64
CERTAIN = 1 << 30
FRAGMENT_POSTS, TILE_SHINGLES = 3_000_000, 3_000_000
MOST_COMMON = 4_000_000


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def summarised(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Size and identity of every document's set; and, in rows with a ``part``, how often each slot of shingles occurs."""
    schema = T.StructType([docs.schema[key], T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
                           T.StructField("part", T.IntegerType()), T.StructField("counts", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in pieces(batches, text):
            sets = shingle_sets(batch[text])
            slots += np.bincount(slots_of(np.concatenate(sets)), minlength=len(slots)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()),
                                              pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], schema.fieldNames())
        if slots.any():
            rows = slots.reshape(SLOT_ROWS, -1)
            none = [pa.nulls(len(rows), f.type) for f in pa.schema([("k", batch[key].type), ("n", pa.int64()), ("s", pa.int64())])]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(len(rows)), pa.int32()), binaries([r.tobytes() for r in rows])], schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)


def slot_counts(summary: DataFrame) -> np.ndarray:
    """Occurrences of all slots: a fixed-size picture of which shingles are frequent in the whole corpus."""

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in part["counts"].to_pylist())
        return pa.table({"part": part["part"][:1], "counts": binaries([total.tobytes()])})

    rows = summary.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    out = np.zeros((SLOT_ROWS, (1 << SLOT_BITS) // SLOT_ROWS), np.int64)
    for r in rows:
        out[r.part] = np.frombuffer(r.counts, np.int64)
    return out.ravel()


def leading(shingles: np.ndarray, counts: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a set at least ``percent`` similar must share one: the rarest, ties by hash.

    Those in ``common``, which is sorted, come after all others.
    """
    n = len(shingles)
    first = n - -(-percent * n // 100) + 1
    last = common[np.searchsorted(common, shingles).clip(max=len(common) - 1)] == shingles if len(common) else np.zeros(n, bool)
    return shingles[np.lexsort((shingles, counts[slots_of(shingles)], last))[:first]]


def _by_shingle(posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort posts by shingle and set, drop repeats; the second array has the ends of the lists.

    Of repeats, one with the mark ``long`` stays: it stands for other sets too.
    """
    posts = posts[np.lexsort((-posts["long"], posts["set"], posts["shingle"]))]
    new = np.r_[True, (posts["shingle"][1:] != posts["shingle"][:-1]) | (posts["set"][1:] != posts["set"][:-1])] if len(posts) else np.zeros(0, bool)
    posts = posts[new]
    return posts, np.flatnonzero(np.r_[posts["shingle"][1:] != posts["shingle"][:-1], True]) + 1 if len(posts) else np.zeros(0, np.int64)


POST = np.dtype([("shingle", np.uint64), ("set", np.int64), ("size", np.int32), ("long", np.int32)])


def _long_lists(posts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the list of each shingle begins, its size, and whether it is long."""
    begins = np.r_[0, ends[:-1]].astype(np.int64) if len(ends) else ends
    size = ends - begins
    return begins, size, (size > LONG_LIST) | (np.maximum.reduceat(posts["long"], begins) > 0 if len(begins) else np.zeros(0, bool))


def _stars(posts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace long lists by their first set; the others are linked to it."""
    begins, size, long = _long_lists(posts, ends)
    member = np.repeat(long, size)
    head = np.repeat(posts["set"][begins], size) if len(begins) else posts["set"]
    links = np.stack([head[member], posts["set"][member]], axis=1)
    posts["long"][member] = 1
    keep = ~member
    keep[begins] = True
    return posts[keep], np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def posted(docs: DataFrame, counts: np.ndarray, common: np.ndarray, fragments: int, percent: int, text: str) -> DataFrame:
    """Leading shingles of all sets by fragment, with links of sets that share a frequent one."""
    shared = docs.sparkSession.sparkContext.broadcast((counts, common))

    def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        posts, links = _stars(*_by_shingle(np.concatenate(parts)))
        fragment = ((posts["shingle"] >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        edges = np.searchsorted(fragment, np.arange(fragments + 1, dtype=np.uint64))
        split = np.array_split(links, fragments)
        columns = [[posts[name][a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for name in POST.names]
        yield pa.RecordBatch.from_arrays([pa.array(range(fragments), pa.int32()), *map(binaries, columns), binaries([x.tobytes() for x in split])],
                                         ["fragment", *POST.names, "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in pieces(batches, text):
            for shingles in filter(len, shingle_sets(batch[text])):
                first = leading(shingles, *shared.value, percent)
                post = np.zeros(len(first), POST)
                post["shingle"], post["set"], post["size"] = first, set_id(shingles), len(shingles)
                parts.append(post)
                held += len(post)
            if held > FRAGMENT_POSTS:
                yield from flush(parts)
                parts, held = [], 0
        if parts:
            yield from flush(parts)

    return docs.select(text).mapInArrow(run, "fragment int, shingle binary, set binary, size binary, long binary, links binary")


def _posts(part: pa.Table) -> np.ndarray:
    posts = np.zeros(sum(len(b) for b in part["shingle"].to_pylist()) // 8, POST)
    for name in POST.names:
        posts[name] = np.frombuffer(b"".join(part[name].to_pylist()), POST[name])
    return posts


def common_leading(posts: DataFrame) -> np.ndarray:
    """Leading shingles that more than LONG_LIST sets share, in order.

    They only change the order, never the result, so no more than MOST_COMMON
    are taken.
    """

    def find(part: pa.Table) -> pa.Table:
        posts, ends = _by_shingle(_posts(part))
        begins, _, long = _long_lists(posts, ends)
        return pa.table({"shingle": posts["shingle"][begins[long]].view(np.int64)})

    found = posts.groupBy("fragment").applyInArrow(find, "shingle long").limit(MOST_COMMON)
    return np.sort(found.toArrow()["shingle"].to_numpy().view(np.uint64))


def partial_overlaps(posts: DataFrame) -> DataFrame:
    """Per fragment, how many leading shingles each pair of sets shares there.

    A shingle that more than LONG_LIST sets share gives no pairs; its sets are
    only linked in a row, with a count that no filter drops.
    """

    def count(part: pa.Table) -> pa.Table:
        posts, links = _stars(*_by_shingle(_posts(part)))
        links = np.unique(np.r_[links, np.frombuffer(b"".join(part["links"].to_pylist()), np.int64).reshape(-1, 2)], axis=0)
        posts = posts[posts["long"] == 0]
        found = []
        for gap in range(1, LONG_LIST):
            same = np.flatnonzero(posts["shingle"][gap:] == posts["shingle"][:-gap])
            if not len(same):
                break
            a, b = posts[same], posts[same + gap]
            found.append(np.stack([a["set"], b["set"], a["size"], b["size"]], axis=1))
        pairs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        order = np.lexsort((pairs[:, 1], pairs[:, 0]))
        pairs = pairs[order]
        begin = np.flatnonzero(np.r_[True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1)]) if len(pairs) else np.zeros(0, np.int64)
        shares = np.diff(np.r_[begin, len(pairs)])
        pairs = pairs[begin]
        certain = np.c_[links, np.ones_like(links)]
        rows = np.r_[pairs, certain]
        return pa.table({"a": rows[:, 0], "b": rows[:, 1], "size_a": rows[:, 2], "size_b": rows[:, 3], "shared": np.r_[shares, np.full(len(links), CERTAIN)]})

    return posts.groupBy("fragment").applyInArrow(count, "a long, b long, size_a long, size_b long, shared long")


def could_link(pairs: DataFrame, percent: int) -> DataFrame:
    """Sum overlaps per pair and drop pairs that cannot be ``percent`` similar.

    Up to the end of the shorter leading part the overlap is known; beyond it,
    at most the rest of that set is shared.
    """
    n, m = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    total = pairs.groupBy("a", "b").agg(F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"), F.sum("shared").alias("shared"))
    need = F.ceil(F.lit(percent) * (n + m) / (100 + percent) - 1e-9)
    rest = lambda size: F.ceil(F.lit(percent) * size / 100 - 1e-9) - 1
    return total.where((F.col("shared") >= CERTAIN) | ((F.col("shared") + F.greatest(rest(n), rest(m)) >= need) & (100 * n >= percent * m))).select("a", "b")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For sets of one cluster, the first set that each is connected to by similarity.

    Each set is compared with those not reached yet, through lists of the sets
    that hold each shingle; so a group of near copies costs little more than
    one comparison of each.
    """
    size = np.array([len(s) for s in sets])
    root = np.full(len(sets), -1)
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.r_[0, np.cumsum(size)]
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(place, kind="stable")

    def index(open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = order[open_[owner[order]]]
        return owner[left], np.searchsorted(place[left], np.arange(place.max(initial=-1) + 2))

    lists, edge = index(root < 0)
    left = indexed = len(sets)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        left -= 1
        while queue and left:
            if 2 * left < indexed:
                lists, edge = index(root < 0)
                indexed = left
            s = queue.pop()
            own = place[begin[s]:begin[s + 1]]
            length = edge[own + 1] - edge[own]
            at = np.repeat(edge[own] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
            shared = np.bincount(lists[at], minlength=len(sets))
            near = np.flatnonzero((100 * shared >= percent * (size + size[s] - shared)) & (root < 0))
            root[near] = seed
            left -= len(near)
            queue += near.tolist()
    return root


def similar_links(docs: DataFrame, clusters: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """Links that connect similar sets within clusters.

    ``clusters`` has ``key``, ``root`` and ``n_shingles`` of one document for each
    set. A cluster that is too large for one task is split, and each pair of
    its splits meets in a tile.
    """
    total = clusters.groupBy("root").agg(F.sum("n_shingles").alias("_n")).select("root", F.ceil(F.col("_n") / TILE_SHINGLES).alias("splits"))
    own = F.pmod(F.xxhash64(key), F.col("splits"))
    tile = F.transform(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    placed = stored(clusters.join(total, "root").select(key, "root", tile.alias("tiles")), "near-copies")
    if within(placed, 64):
        placed = F.broadcast(placed)
    schema = "id long, root long, tiles array<struct<i:long,j:long>>, shingles binary"

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield pa.RecordBatch.from_arrays([batch[key].cast(pa.int64()), batch["root"], batch["tiles"], binaries([s.tobytes() for s in shingle_sets(batch[text])])],
                                             ["id", "root", "tiles", "shingles"])

    def links(part: pa.Table) -> pa.Table:
        part = part.sort_by([("root", "ascending"), ("i", "ascending"), ("j", "ascending"), ("id", "ascending")])
        where = np.stack([part[c].to_numpy() for c in ("root", "i", "j")], axis=1)
        ids, held = part["id"].to_numpy(), part["shingles"]
        begin = np.flatnonzero(np.r_[True, (where[1:] != where[:-1]).any(axis=1)])
        out = ids.copy()
        for a, b in zip(begin, np.r_[begin[1:], len(ids)], strict=True):
            out[a:b] = ids[a:b][linked_groups([np.frombuffer(held[int(k)].as_buffer(), np.uint64) for k in range(a, b)], percent)]
        return pa.table({"a": ids[out != ids], "b": out[out != ids]})

    rows = docs.select(key, text).join(placed, key).select(key, text, "root", "tiles").mapInArrow(sets, schema)
    rows = rows.select("id", "root", "shingles", F.explode("tiles").alias("t")).select("id", "root", "shingles", "t.i", "t.j")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return rows.withColumn("_task", F.pmod(F.xxhash64("root", "i", "j"), F.lit(parts))).groupBy("_task").applyInArrow(links, "a long, b long")


def group_near_copies(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document, its shingle count and the component of similar texts it belongs to.

    Words are runs between ASCII white space in ASCII lower case. Two documents
    link when their sets of five-word shingles are at least ``percent`` similar
    (Jaccard). Returns ``key``, ``n_shingles`` and ``component_id``, the smallest
    key reachable by links. No link is lost. Null texts and texts without words
    have no shingles and link with nothing, not even with each other. Repeated
    rows come back as often as they came. An empty table gives an empty result.
    """
    summary = stored(summarised(docs, key, text), "near-copies")
    rows = summary.where("part is null").select(key, "n_shingles", "set_id")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min(key).alias("_first"), F.first("n_shingles").alias("_n"))
    posts = (rows.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent) // 100
    counts, common, split = slot_counts(summary), np.zeros(0, np.uint64), None
    while True:
        leads = posted(docs, counts, common, max(12, posts // FRAGMENT_POSTS), percent, text)
        clusters = connected(could_link(partial_overlaps(leads), percent))
        chosen = stored(clusters.join(sets, clusters["node"] == sets["set_id"]).select(F.col("_first").alias(key), "root", F.col("_n").alias("n_shingles")), "near-copies")
        # Clusters too large for a task cost most; a new order is worth its pass while it halves them.
        sizes = chosen.groupBy("root").agg(F.sum("n_shingles").alias("_n")).where(F.col("_n") > TILE_SHINGLES)
        before, split = split, sizes.agg(F.sum("_n")).first()[0] or 0
        if not split or before is not None and 2 * split > before:
            break
        common = np.union1d(common, common_leading(leads))[:MOST_COMMON]
    groups = connected(similar_links(docs, chosen, percent, key, text))
    named = sets.join(groups, sets["_first"] == groups["node"], "left").select("set_id", F.coalesce("root", "_first").alias("_component"))
    return (rows.join(named, "set_id", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col(key)).alias("component_id")))
