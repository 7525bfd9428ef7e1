"""Token ids and token counts for word-end byte-pair vocabularies (.json files of the tokenizers library).

New words of a batch are merged together in numpy instead of one by one.
"""

from __future__ import annotations

import json
import re
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from failscope.llm.arrow import pieces
from failscope.llm.byte_bpe import byte_characters

#: Larger pieces repeat more words, and each is merged once in a piece.
PIECE_BYTES = 6_000_000
#: Words whose tokens a process keeps for its next pieces.
REMEMBERED = 600_000
#: Marks that end a word and stand together in one pre-token; not the apostrophe.
_MARKS = string.punctuation.replace("'", "")
#: White space to the vocabulary's pattern; Python counts U+001C to U+001F too.
_CHUNKS = re.compile(r"[\S\x1c-\x1f]+")
#: The kind of each byte.
_OTHER, _SPACE, _LETTER, _DIGIT, _MARK = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
for _kind, _characters in ((_SPACE, string.whitespace), (_LETTER, string.ascii_letters), (_DIGIT, string.digits), (_MARK, _MARKS)):
    _KIND[list(_characters.encode())] = _kind
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Ranks:
    """Ranks of symbol pairs, as a few hashed tables without collisions inside each."""

    def __init__(self, keys: np.ndarray, rank: np.ndarray):
        self.none, self.tables = len(keys), []
        factor = np.uint64(0x9E3779B97F4A7C15)
        while len(keys):
            bits = max(8, int(len(keys)).bit_length() + 1)  # small enough for a core's cache
            shift = np.uint64(64 - bits)
            slot = (keys * factor) >> shift
            _, first = np.unique(slot, return_index=True)
            table, ranks = np.full(1 << bits, np.iinfo(np.uint64).max), np.full((1 << bits), self.none, np.int32)
            table[slot[first]], ranks[slot[first]] = keys[first], rank[first]
            self.tables.append((factor, shift, table, ranks))
            keys, rank = np.delete(keys, first), np.delete(rank, first)
            factor = np.uint64((int(factor) * 3 + 2) % 2**64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), self.none, np.int32)
        for factor, shift, table, ranks in self.tables:
            slot = (keys * factor) >> shift
            np.minimum(out, np.where(table[slot] == keys, ranks[slot], self.none), out=out)
        return out


class PairMerger:
    """Tokens of texts by merging all new words of a batch together.

    New words are one ragged array of symbols. In each step every word
    applies its own lowest-ranked pair, at all its places; a word without a
    pair left is finished, and its surviving symbols are its tokens.

    The vocabulary's normalisation (composed characters, lower case) and split
    pattern never reach across white space, so chunks can be taken alone.
    Names of special tokens are cut out first, as the library does by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        vocab, end = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        self.size = np.uint64(max(vocab.values()) + 1)
        self.symbol = np.array([[vocab[c + tail] for c in byte_characters()] for tail in ("", end)], np.uint32).ravel()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.made = np.array([vocab[a + b] for a, b in pairs], np.uint32)
        keys = np.array([vocab[a] * int(self.size) + vocab[b] for a, b in pairs], np.uint64)
        self.ranks = Ranks(keys, np.arange(len(keys), dtype=np.int32))
        self._forget()

    def _forget(self) -> None:
        self.known, self.tokens, self.counts = pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """The place of each word in ``known``, after merging those that are new there."""
        place = pc.index_in(words, value_set=self.known)
        new = place.is_null()
        fresh = words.filter(new)
        if len(self.known) and len(self.known) + len(fresh) > REMEMBERED:
            self._forget()
            return self._remembered(words)
        place = place.fill_null(0).to_numpy().copy()
        place[new.to_numpy(zero_copy_only=False)] = np.arange(len(fresh)) + len(self.known)
        tokens, counts = self.merged(fresh)
        self.known = pa.concat_arrays([self.known, fresh])
        self.tokens, self.counts = np.r_[self.tokens, tokens], np.r_[self.counts, counts]
        return place

    def merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words (none empty), one after the other, and how many each word has."""
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        length, raw = np.diff(bounds), np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        last = np.zeros(len(raw), bool)
        last[np.cumsum(length) - 1] = True
        symbols, owner = self.symbol[raw + np.uint16(256) * last], np.repeat(np.arange(len(words), dtype=np.int32), length)
        none = self.ranks.none
        rank = np.full(len(raw), none, np.int32)
        inner = np.flatnonzero(~last[:-1])
        rank[inner] = self.ranks(symbols[inner].astype(np.uint64) * self.size + symbols[inner + 1])
        finished = []
        while len(symbols):
            begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.r_[begin, len(owner)]))
            done = lowest == none
            finished.append((owner[done], symbols[done]))
            places = np.flatnonzero((rank == lowest) & ~done)
            if not len(places):
                break
            run = np.flatnonzero(np.r_[True, np.diff(places) != 1])
            within = np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))
            places = places[within % 2 == 0]  # of overlapping pairs the first, third and so on
            symbols[places] = self.made[rank[places]]
            changed = np.zeros(len(symbols), bool)
            changed[places] = True
            changed[np.maximum(places - 1, 0)] = True
            keep = ~done
            keep[places + 1] = False
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], np.flatnonzero(changed[keep])
            rank[changed] = none
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.ranks(symbols[changed].astype(np.uint64) * self.size + symbols[changed + 1])
        owner, symbols = (np.concatenate([f[k] for f in finished]) for k in (0, 1))
        return symbols[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(words))

    def _parts(self, chunk: str) -> list[bytes]:
        """Pre-tokens of one chunk. Lower case goes character by character: a final sigma is no special case."""
        low = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
        low = "".join([c.lower() for c in low]) if "\u03a3" in low else low.lower()
        word = low.rstrip(_MARKS)
        if word.isalpha():  # most chunks: one word, perhaps with marks behind it
            return [word.encode(), low[len(word):].encode()] if len(word) < len(low) else [word.encode()]
        return [w.encode() for w in self.split.findall(low)]

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokens in lower case, whether each is still a whole chunk to be split, and how many each text has.

        A chunk of plain characters splits where their kind changes and at every
        digit. Chunks with other characters or apostrophes stay whole.
        """
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        kind = _KIND[raw]
        first = np.zeros(len(raw), bool)
        first[bounds[bounds < len(raw)]] = True
        other = np.flatnonzero(kind == _OTHER)
        if len(other):
            space = kind == _SPACE
            chunk = np.cumsum(first | space, dtype=np.int32)
            whole = np.zeros(len(raw) + 1, bool)
            whole[chunk[other]] = True
            kind[whole[chunk] & ~space] = _OTHER
        first[1:] |= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        begin = np.flatnonzero(first)
        kinds = kind[begin]
        low = np.where(kind == _OTHER, raw, _LOWER[raw])
        ends = pa.py_buffer(np.r_[begin, len(raw)].astype(np.int32))
        full = kinds != _SPACE
        segments = pa.Array.from_buffers(pa.binary(), len(begin), [None, ends, pa.py_buffer(low)]).filter(pa.array(full))
        return segments, kinds[full] == _OTHER, np.diff(np.searchsorted(begin[full], bounds))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and how many each text has."""
        texts, mark = texts.fill_null("").cast(pa.string()), {}
        if any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special):
            mark = {f"\0{s}".encode(): ids for s, ids in self.special.items()}  # as special tokens stand where no text can
            rows = [[c for k, part in enumerate(self.cut.split(t)) for c in ([f"\0{part}"] if k % 2 else _CHUNKS.findall(part))] for t in texts.to_pylist()]
            segments, per_text = pa.array([c.encode() for row in rows for c in row], pa.binary()), np.array([len(r) for r in rows])
            whole = np.ones(len(segments), bool)
        else:
            segments, whole, per_text = self._segments(texts)
        if not len(segments):
            return np.zeros(0, np.int32), per_text
        coded = segments.dictionary_encode()
        distinct, place = coded.dictionary, coded.indices.to_numpy()
        split = np.zeros(len(distinct), bool)
        split[place[whole]] = True
        plain, chunks = distinct.filter(pa.array(~split)), distinct.filter(pa.array(split)).to_pylist()
        number: dict[bytes, int] = {}
        words, ends = [], []
        for chunk in chunks:
            if chunk not in mark:
                words += [number.setdefault(w, len(number)) for w in self._parts(chunk.decode())]
            ends.append(len(words))
        # Plain words come first, each by itself; then the parts of each chunk.
        n = len(plain)
        words = np.r_[np.arange(n), np.array(words, np.int64) + n]
        ends = np.r_[np.arange(n + 1), np.array(ends, np.int64) + n]
        known = self._remembered(pa.concat_arrays([plain, pa.array(number, pa.binary())]))
        tokens, ends = self._joined(self.tokens, self.counts, known[words], ends)
        for k, chunk in enumerate(chunks if mark else [], n):
            if chunk in mark:
                tokens, ends = np.insert(tokens, ends[k], mark[chunk]), np.where(np.arange(len(ends)) > k, ends + 1, ends)
        renumbered = np.where(split, n + np.cumsum(split) - 1, np.cumsum(~split) - 1)
        tokens, ends = self._joined(tokens, np.diff(ends), renumbered[place], np.r_[0, np.cumsum(per_text)])
        return tokens, np.diff(ends)

    @staticmethod
    def _joined(tokens: np.ndarray, counts: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the given rows one after the other, and the place of each of ``ends`` among them."""
        length = counts[rows]
        total = np.r_[0, np.cumsum(length)]
        begin = (np.cumsum(counts) - counts)[rows]
        return tokens[np.repeat((begin - total[:-1]).astype(np.int32), length) + np.arange(total[-1], dtype=np.int32)], total[ends]


@lru_cache(2)
def merger(path: str) -> PairMerger:
    return PairMerger(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Length of every whole text: ``key``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts have no tokens. Nothing is added, cut or padded.
    """
    schema = T.StructType([docs.schema[key], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, PIECE_BYTES):
            _, n = merger(vocabulary).encode(batch[text])
            size = pc.fill_null(pc.binary_length(batch[text]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch[key], size, pa.array(n, pa.int64()), pa.array(n > limit)], schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)
