"""Byte-level byte-pair encoding of whole texts, and its exact inverse."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.models import BPE

from failscope.llm.arrow import pieces, ragged, texts_of

#: The pre-token pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Cuts only where PATTERN always cuts. U+001C to U+001F are no white space to PATTERN.
_CHUNKS = re.compile(r" ?[\S\x1c-\x1f]+|(?:(?![\x1c-\x1f])\s)+(?![\S\x1c-\x1f])|(?:(?![\x1c-\x1f])\s)+")
CACHED, LONGEST_CACHED = 600_000, 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable, else the next free one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 bytes and rank).

    Chunks between white space repeat a lot, so each process keeps the ids of
    chunks and words it has met; the memory is emptied when it holds CACHED texts.
    """

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.to_character = dict(enumerate(byte_characters()))
        known = {b.decode("latin-1").translate(self.to_character): r for b, r in ranks.items()}
        merges = [(t[:k], t[k:]) for t in sorted(known, key=known.get) for k in range(1, len(t)) if t[:k] in known and t[k:] in known]
        self.model = BPE(vocab=known, merges=merges, ignore_merges=True)
        self.known, self.split, self.seen = known, regex.compile(PATTERN), {}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for b, r in ranks.items():
            self.bytes_of[r] = b
        self.byte_table, self.byte_lengths = pa.array(self.bytes_of, pa.binary()), np.array([len(b) for b in self.bytes_of])

    def _word(self, word: str) -> bytes:
        """Ids of one pre-token: its own id if it has one, else by merging."""
        mapped = word.encode().decode("latin-1").translate(self.to_character)
        whole = self.known.get(mapped)
        ids = array("i", [t.id for t in self.model.tokenize(mapped)] if whole is None else [whole]).tobytes()
        if len(word) <= LONGEST_CACHED:
            self.seen[word] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        if chunk[chunk[0] == " ":].isalpha():
            return self._word(chunk)
        seen = self.seen
        ids = b"".join([seen.get(w) or self._word(w) for w in self.split.findall(chunk)])
        if len(chunk) <= LONGEST_CACHED:
            seen[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        seen = self.seen
        if len(seen) > CACHED:
            seen.clear()
        return b"".join([seen.get(c) or self._chunk(c) for c in _CHUNKS.findall(text)])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence. Tokens may end inside a character, so
        only the joined bytes are text."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode_lists(self, ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        """The bytes of many token sequences that stand one after the other in ``ids``."""
        data = self.byte_table.take(ids).buffers()[2]  # the bytes of all tokens, already joined
        token_ends = np.r_[0, np.cumsum(self.byte_lengths[ids.to_numpy()])]
        ends = token_ends[np.r_[0, np.cumsum(lengths)].astype(np.int64)].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])

    def offsets(self, ids: list[int]) -> tuple[list[int], list[int]]:
        """Character span of each token; a character split between tokens lies in the span of each."""
        raw = np.frombuffer(self.decode(ids), np.uint8)
        before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        length = np.array([len(self.bytes_of[i]) for i in ids], np.int64)
        ends = np.cumsum(length)
        starts = ends - length
        inside = np.append((raw & 0xC0) == 0x80, False)
        return (before[starts] - inside[starts]).tolist(), before[ends].tolist()


@lru_cache(2)
def codec(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", offsets: bool = False) -> DataFrame:
    """Token ids of every whole text: ``key``, ``ids`` and, if asked for, the
    character spans ``starts`` and ``ends`` of the tokens.

    ``ranks`` is the path of a rank file on every machine. Special tokens are
    never produced; their names in a text are ordinary text. Null and empty
    texts give an empty list. Repeated rows are encoded alike.
    """
    ints = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([docs.schema[key], T.StructField("ids", ints)])
    if offsets:
        schema = schema.add("starts", ints).add("ends", ints)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            own = codec(ranks)
            ids = [own.encode(t) for t in texts_of(batch, text)]
            columns = [batch[key], ragged(b"".join(ids), np.array([len(x) // 4 for x in ids]), pa.int32())]
            if offsets:
                spans = [own.offsets(np.frombuffer(x, np.int32).tolist()) for x in ids]
                columns += [pa.array([s[k] for s in spans], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that each row's ids stand for, to all columns.

    A null list decodes to no bytes; an id outside the rank file is an error.
    """
    kept = [f for f in encoded.schema.fields if f.name != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                lists = batch[ids]
                texts = codec(ranks).decode_lists(lists.flatten(), lists.value_lengths().fill_null(0).to_numpy())
                yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), texts], schema.fieldNames())

    return encoded.select(*[f.name for f in kept]).mapInArrow(run, schema)
