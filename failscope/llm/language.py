"""Language of texts and web pages from several kinds of evidence at once."""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.llm.arrow import binaries, pieces, stored
from failscope.llm.url_filter import host_of, path_of

SLOT_BITS = 15
_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
_DECLARED = re.compile(r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""")


class Profiles(NamedTuple):
    """Languages and the log-probability of each byte-trigram slot in each."""

    languages: list[str]
    log_share: np.ndarray


def trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts in ASCII lower case, and where each text's begin."""
    joined = [b" " + t.lower() + b"  " for t in texts.cast(pa.binary()).to_pylist()]
    raw = np.frombuffer(b"".join(joined), np.uint8).astype(np.uint32)
    slots = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - SLOT_BITS)
    return slots, np.cumsum([0, *map(len, joined)])


def learn_profiles(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", most_texts: int = 20_000) -> Profiles:
    """Count trigrams of about ``most_texts`` texts whose language is known.

    The fifth of the documents with ``crc32(key) % 5 = 0`` is left out, for
    measuring. Without any known text the only language is ``und``.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull() & (F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0))
    share = min(1.0, most_texts / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000).select(F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            slots, begin = trigram_slots(batch["text"])
            for lang, a, b in zip(batch["language"].to_pylist(), begin[:-1], begin[1:], strict=True):
                found.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                found[lang] += np.bincount(slots[a:b - 2], minlength=1 << SLOT_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), binaries([c.tobytes() for c in found.values()])], ["language", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in part["counts"].to_pylist())
        return pa.table({"language": part["language"][:1], "counts": binaries([total.tobytes()])})

    schema = "language string, counts binary"
    rows = sorted(drawn.mapInArrow(count, schema).groupBy("language").applyInArrow(add, schema).collect())
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in rows] or [np.zeros(1 << SLOT_BITS)]) + 0.5
    return Profiles([r.language for r in rows] or ["und"], np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def visible_text(page: str) -> str:
    """Text of a page without markup, scripts and comments."""
    return markup.unescape(_HIDDEN.sub(" ", page))


def _read(items: DataFrame, profiles: Profiles, keys: Sequence[str], text: str, is_html: bool, weight: int) -> DataFrame:
    """Log-likelihood of each text in each language, and the language its markup declares."""
    shared = items.sparkSession.sparkContext.broadcast(profiles)
    kept = [*keys, "_host", "_suffix"]
    schema = T.StructType([*[items.schema[c] for c in kept], T.StructField("_text", T.ArrayType(T.DoubleType())), T.StructField("_declared", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            texts, declared = batch[text].fill_null(""), pa.nulls(len(batch), pa.string())
            if is_html:
                pages = texts.to_pylist()
                found = [_DECLARED.search(p) for p in pages]
                declared = pa.array([m and m[1].lower() for m in found], pa.string())
                texts = pa.array([visible_text(p) for p in pages], pa.string())
            slots, begin = trigram_slots(texts)
            table = shared.value.log_share
            n = np.diff(begin) - 2
            sums = np.empty((len(batch), table.shape[1]))
            for k, (a, b) in enumerate(zip(begin[:-1], begin[1:], strict=True)):
                sums[k] = np.bincount(slots[a:b - 2], minlength=len(table)) @ table if b - a > 20_000 else table[slots[a:b - 2]].sum(axis=0)
            # Neighbouring trigrams say much the same: a text weighs as much as ``weight`` of them at most.
            sums *= (np.minimum(np.maximum(n - 1, 0), weight) / np.maximum(n, 1))[:, None]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(list(sums), pa.list_(pa.float64())), declared], schema.fieldNames())

    return items.select(*kept, text).mapInArrow(run, schema)


def _best(scores: Column, languages: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def _shares(rows: DataFrame, by: str, languages: list[str]) -> DataFrame:
    """How many texts of each language every value of ``by`` has, judged by text alone."""
    return rows.where(F.col(by).isNotNull()).groupBy(by).agg(F.array(*[F.count_if(F.col("_first") == x) for x in languages]).alias("_n"))


def _clue(rows: DataFrame, by: str, languages: list[str], strength: float) -> DataFrame:
    """Add ``by``'s log-likelihood ratio for each language. Values have two or three letters, so the table is small."""
    counts = _shares(rows, by, languages)
    total = counts.agg(F.array(*[F.sum(F.col("_n")[k]) for k in range(len(languages))]).alias("_all"))
    ratio = F.zip_with("_n", "_all", lambda n, all_: F.log((n + strength / len(languages)) / (all_ + strength)))
    return rows.join(F.broadcast(counts.withColumn("_all", total.scalar()).select(by, ratio.alias(f"{by}_clue"))), by, "left")


def identify_languages(items: DataFrame, profiles: Profiles, keys: Sequence[str] = ("doc_id",), text: str = "text", is_html: bool = False,
                       url: str | None = None, host: str | None = None, weight: int = 60, strength: float = 5.0) -> DataFrame:
    """The likeliest language of every text, given all evidence about it.

    The log-likelihoods of these add up: the text's trigrams; the language that
    ``<html lang>`` declares; the language-like suffix of the address (a first
    path segment of two letters, else the top-level domain); and a prior of the
    host, smoothed towards its domain and that towards all hosts. What
    declarations, suffixes and hosts are worth is counted over all items.

    Returns ``keys``, ``language``, ``confidence`` and ``text_language``, what
    the text alone says. Null and empty texts are judged by the other evidence,
    and by how frequent languages are. Repeated rows are judged alike.
    """
    languages = profiles.languages
    address = F.col(url) if url else F.lit(None).cast("string")
    segment = F.lower(F.regexp_extract(path_of(address), "^/([A-Za-z]{2})(?:/|$)", 1))
    top = F.regexp_extract(host_of(address), r"\.([a-z]{2,3})$", 1)
    suffix = F.coalesce(*[F.when(c != "", c) for c in (segment, top)])
    where = F.col(host) if host else F.when(host_of(address) != "", host_of(address))
    items = items.select(*keys, text, where.alias("_host"), suffix.alias("_suffix"))
    rows = stored(_read(items, profiles, keys, text, is_html, weight), "language").withColumn("_first", _best(F.col("_text"), languages))
    for by in ("_declared", "_suffix"):
        rows = _clue(rows, by, languages, strength)

    hosts = _shares(rows, "_host", languages).withColumn("_domain", F.substring_index("_host", ".", -2))
    add = lambda df, *by: df.groupBy(*by).agg(F.array(*[F.sum(F.col("_n")[k]) for k in range(len(languages))]).alias("_n"))
    share = lambda n, above: F.zip_with(n, above, lambda a, b: (a + strength * b) / (F.aggregate(n, F.lit(0).cast("long"), lambda s, x: s + x) + strength))
    domains = add(hosts, "_domain")
    even = F.array(*[F.lit(1 / len(languages))] * len(languages))
    overall = _shares(rows.withColumn("_all", F.lit(1)), "_all", languages).select(share(F.col("_n"), even).alias("_p"))
    domains = domains.withColumn("_p", overall.scalar()).select("_domain", share(F.col("_n"), F.col("_p")).alias("_above"))
    priors = hosts.join(domains, "_domain").select("_host", share(F.col("_n"), F.col("_above")).alias("_prior"))

    rows = rows.join(priors, "_host", "left").withColumn("_prior", F.coalesce("_prior", overall.scalar()))
    nothing = F.array(*[F.lit(0.0)] * len(languages))
    plus = lambda a, b: F.zip_with(a, F.coalesce(b, nothing), lambda x, y: x + y)
    total = F.transform("_prior", lambda p: F.log(p))
    for part in ("_text", "_declared_clue", "_suffix_clue"):
        total = plus(total, F.col(part))
    rows = rows.withColumn("_total", total)
    spread = F.aggregate("_total", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("_total")))
    return rows.select(*keys, _best(F.col("_total"), languages).alias("language"), (1 / spread).alias("confidence"), F.col("_first").alias("text_language"))
