"""Walking Arrow batches in pieces of bounded size, and storing tables between steps."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from failscope.session import run_folder

PIECE_BYTES = 2_000_000


def give_back() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks, and the allocators would keep what the
    largest task of an earlier stage needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece hold about ``most`` bytes, or one row."""
    give_back()
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as Python strings, with null as the empty text."""
    return ["" if t is None else t for t in batch[column].to_pylist()]


def binaries(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def ragged(buffer: bytes, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from one buffer of values and the lengths of its rows."""
    ends = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    values = pa.Array.from_buffers(kind, int(ends[-1]), [None, pa.py_buffer(buffer)])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither
    repeat its work nor depend on executors that may be lost."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def within(df: DataFrame, row_bytes: int, most: int = 32_000_000) -> bool:
    """Whether a stored table is small enough to broadcast."""
    return df.count() * row_bytes <= most
