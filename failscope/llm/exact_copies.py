"""Exact duplicates of whole texts, found with counting quotient filters.

Every partition counts the fingerprints of its texts in a filter: quotients
address blocks, and a block holds sorted remainders with their counts. Filters
of all partitions merge block by block without loss. Only texts whose
fingerprint was counted more than once are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import binaries, pieces, stored, within

PER_BLOCK = 1_000_000


def _fingerprints(docs: DataFrame, key: str, text: str, texts: bool) -> DataFrame:
    """Key, 64-bit fingerprint and SHA-256 of each text in ASCII lower case; or the text itself for the last."""
    last = T.StructField("_text", T.StringType()) if texts else T.StructField("text_sha256", T.StringType())
    schema = T.StructType([docs.schema[key], T.StructField("_print", T.LongType()), last])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            lower = pc.ascii_lower(batch[text].fill_null(""))
            digests = [hashlib.sha256(t) for t in lower.cast(pa.binary()).to_pylist()]
            prints = np.frombuffer(b"".join(d.digest()[:8] for d in digests), np.int64)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(prints), lower if texts else pa.array([d.hexdigest() for d in digests])], schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)


def _summed(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    begin = np.flatnonzero(np.r_[True, remainders[1:] != remainders[:-1]]) if len(order) else order
    return remainders[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def quotient_filters(prints: DataFrame, blocks: int, column: str = "_print") -> DataFrame:
    """One counting filter a partition, as rows of ``block``, ``remainders`` and ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.zeros(0, np.int64), *(b[column].to_numpy() for b in batches)]).view(np.uint64)
        values, counts = _summed(values, np.ones(len(values), np.int64))
        quotient = ((values >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        edges = np.searchsorted(quotient, np.arange(blocks + 1, dtype=np.uint64))
        full = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in full], pa.int32()), binaries([values[a:b].tobytes() for _, a, b in full]),
                                          binaries([counts[a:b].tobytes() for _, a, b in full])], ["block", "remainders", "counts"])

    return prints.select(column).mapInArrow(run, "block int, remainders binary, counts binary")


def repeated_prints(filters: DataFrame) -> DataFrame:
    """Merge filters and return the fingerprints that were counted more than once."""

    def merge(block: pa.Table) -> pa.Table:
        joined = [np.frombuffer(b"".join(block[c].to_pylist()), kind) for c, kind in (("remainders", np.uint64), ("counts", np.int64))]
        values, counts = _summed(*joined)
        return pa.table({"_print": values[counts > 1].view(np.int64)})

    return filters.groupBy("block").applyInArrow(merge, "_print long")


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Returns ``key``, ``keep_id`` (the largest key of the group),
    ``group_size`` (rows), ``kept`` (whether the row is the one that stays) and
    ``text_sha256``. Rows that repeat key and text count as rows of the group
    and are all marked alike. An empty table gives an empty result.
    """
    rows = stored(_fingerprints(docs, key, text, texts=False), "copies")
    filters = quotient_filters(rows, max(64, rows.count() // PER_BLOCK))
    repeated = stored(repeated_prints(filters), "copies")
    if within(repeated, 8):
        repeated = F.broadcast(repeated)
    groups = (_fingerprints(docs, key, text, texts=True).join(repeated, "_print", "left_semi").groupBy("_print", "_text")
              .agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    return (rows.join(groups, "text_sha256", "left")
            .select(key, F.coalesce("keep_id", key).alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col(key) == F.coalesce("keep_id", key)).alias("kept"), "text_sha256"))
