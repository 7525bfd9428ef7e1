"""Find secrets in texts, and link the parts of credentials that are spread over a passage."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from failscope.llm.arrow import pieces, texts_of

#: Kinds that count alone: pattern, group whose length counts, and least length.
ALONE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_HEX = re.compile(r"[0-9a-f]{24,}")  # the same matches as above without visiting shorter runs
#: Parts that are too common to report alone.
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}={0,2}(?![A-Za-z0-9+/_=-])")
_IDENTIFIER = re.compile(r"""\b(?:client_?id|account|user(?:name)?|login|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.A | re.I)
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}|\b(?:host|endpoint|server)\x20*[:=]\x20*[A-Za-z0-9_.:-]{4,}", re.A)
KINDS = (*ALONE, "secret", "identifier")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def looks_random(token: str) -> bool:
    """Mixed letters and digits with over 3.5 bits a character: no word, path or number."""
    kinds = any(c.isdigit() for c in token) + any(c.islower() for c in token) + any(c.isupper() for c in token)
    return kinds == 3 and -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()) > 3.5


def interval_join(left: list[Span], right: list[Span], scope: int) -> list[tuple[Span, Span]]:
    """Each left span with the nearest right span that begins or ends within ``scope`` characters, if any.

    Both lists are sorted and free of overlaps, so one binary search finds the neighbours.
    """
    ends, pairs = [r.end for r in right], []
    for span in left:
        at = bisect_left(ends, span.start)
        near = [(max(r.start - span.end, span.start - r.end, 0), r) for r in right[max(0, at - 1):at + 1]]
        pairs += [(span, r) for gap, r in sorted(near)[:1] if gap <= scope]
    return pairs


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of ``others``, which are sorted."""
    starts, reach = [s.start for s in others], [0, *accumulate((s.end for s in others), max)]
    return [s for s in spans if reach[bisect_left(starts, s.end)] <= s.start]


def find_secrets(text: str, scope: int = 200) -> list[Span]:
    """All secret spans of a text in code points, by start and then kind.

    Assignments, access keys and long hex strings count wherever they stand. A
    random-looking token is reported only with an identifier or an endpoint
    within ``scope`` characters, and then its identifier is reported too. What
    it is a part of does not count: a token in an address needs an identifier
    or an access key, not its own or another address, and one that is the value
    of an identifier needs an endpoint or an access key.
    """
    spans = []
    for kind, (pattern, group, least) in ALONE.items():
        for m in (_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append(Span(m.start(), m.end(), kind))
    taken = sorted(spans)
    weak = [Span(*m.span(), "secret") for m in _SECRET.finditer(text) if looks_random(m[0])]
    weak = apart(weak, taken)
    if weak:
        names = [Span(*m.span(), "identifier") for m in _IDENTIFIER.finditer(text)]
        places = [Span(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
        named = interval_join(apart(weak, names), names, scope)
        access = [s for s in taken if s.kind == "access"]
        placed = interval_join(apart(weak, places), places, scope)
        spans += {part for pair in named for part in pair} | {s for s, _ in [*placed, *interval_join(weak, access, scope)]}
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """Secrets of every whole text: counts of the kinds that count alone, all
    spans, and a checksum of the spans that count alone.

    Null and empty texts have none. Repeated rows are scanned alike.
    """
    schema = T.StructType([docs.schema[key], *[T.StructField(f"n_{k}", T.LongType()) for k in ALONE],
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found = [find_secrets(t, scope) for t in texts_of(batch, text)]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in found], pa.int64()) for k in ALONE]
            base = [hashlib.sha256(listed([s for s in spans if s.kind in ALONE]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays([batch[key], *counts, pa.array(base), pa.array([listed(s) for s in found])], schema.fieldNames())

    return docs.select(key, text).mapInArrow(run, schema)


def masked(text: str, mask: str = "[secret]", scope: int = 200) -> str:
    """The text with every secret span replaced; overlapping spans become one mask."""
    out, at = [], 0
    for span in find_secrets(text, scope):
        if span.start >= at:
            out += [text[at:span.start], mask]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """All rows and columns of ``docs``, with secrets in ``text`` masked. Null stays null."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            clean = [None if t is None else masked(t, scope=scope) for t in batch[text].to_pylist()]
            yield batch.set_column(at, text, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)
