"""Corpus operators against brute force, the public libraries, or planted cases.

All texts are made up for the tests, credentials included.
"""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from failscope.llm import byte_bpe, credentials, exact_copies, language, near_copies, neighbours, packing, toxicity, url_filter, word_bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD = ["", None, " ", "\n\n  x", "Same TEXT here", "same text HERE", "É é é ΑΣ 日本 🙂👩‍👧 don't 3½", "<|endoftext|> a", "a\x1cb \x00", "word " * 5000, "x" * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [*ODD, *ODD]
    for _ in range(25):
        base = [rng.choice(pool) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            texts.append(" ".join(copy))
    rows = [(k, t, "other", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, root long").repartition(5)


def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_byte_codec_agrees_with_the_library_and_inverts(docs):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    want = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, RANKS, offsets=True)
    rows, texts = by_id(byte_bpe.decode_ids(encoded, RANKS)), plain(docs)
    for k, text in texts.items():
        assert rows[k].ids == want.encode_ordinary(text)
        assert bytes(rows[k].decoded) == text.encode()
        assert [text[a:b] for a, b in zip(rows[k].starts, rows[k].ends, strict=True)][:1] == ([text[:rows[k].ends[0]]] if text else [])


def test_token_counts_agree_with_the_library(docs):
    library, rows = Tokenizer.from_file(WORDS), by_id(word_bpe.count_tokens(docs, WORDS, limit=50))
    for k, text in plain(docs).items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (rows[k].n_bytes, rows[k].n_tokens, rows[k].over_limit) == (len(text.encode()), n, n > 50)


def test_packing_keeps_every_token_once(docs):
    library, pieces = Tokenizer.from_file(WORDS), packing.pack_documents(docs, WORDS, limit=256, keep_ids=True).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        ids[p.doc_id] += p.ids
    assert ids == {k: [*library.encode(t, add_special_tokens=False).ids, 1] for k, t in plain(docs).items()}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256 and len(filled) <= sum(filled.values()) / 256 * 1.05 + 1


def test_exact_copies(docs):
    texts, rows = plain(docs), by_id(exact_copies.group_copies(docs))
    lower = {k: t.encode().lower() for k, t in texts.items()}
    for k, own in lower.items():
        group = [j for j, t in lower.items() if t == own]
        assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (max(group), len(group), k == max(group))
        assert rows[k].text_sha256 == hashlib.sha256(own).hexdigest()


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("tile", [3_000_000, 150])
def test_near_copies_lose_no_link(docs, monkeypatch, tile):
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", tile)  # small tiles split every larger cluster
    sets = {k: shingles(t) for k, t in plain(docs).items()}
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    rows = by_id(near_copies.group_near_copies(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == {k: (len(s), root[k]) for k, s in sets.items()}


def test_frequent_shingles_link_in_a_row(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LONG_LIST", 3)
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join([*words[:k], "new", *words[k + 1:]])) for k in range(0, 40, 2)]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_frequent_shingles_link_across_tasks(monkeypatch):
    monkeypatch.setattr(near_copies, "LONG_LIST", 3)
    merged = lambda posts: near_copies._stars(*near_copies._by_shingle(posts))
    many, few = (merged(np.array([(7, k, 10, 0) for k in sets], near_copies.POST))[0] for sets in (range(1, 9), (1, 20)))
    for parts in ([many, few], [few, many]):  # set 1 stands for seven others in one of them
        assert merged(np.concatenate(parts))[1].tolist() == [[1, 20]]


def test_common_passages_do_not_chain_unrelated_texts(spark, monkeypatch):
    clusters, links = [], near_copies.similar_links
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", 200)
    # In a large corpus the counts no longer tell a passage of 100 texts from rare ones.
    monkeypatch.setattr(near_copies, "slot_counts", lambda summary: np.zeros(1 << near_copies.SLOT_BITS, np.int64))
    monkeypatch.setattr(near_copies, "similar_links", lambda docs, chosen, *rest: clusters.append(chosen.collect()) or links(docs, chosen, *rest))
    passage = " ".join(f"common{k}" for k in range(12))
    texts = [" ".join([*(f"own{n}x{k}" for k in range(30)), passage]) for n in range(100)]
    texts.append(texts[7] + " more")
    got = by_id(near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {k: r.component_id for k, r in got.items()} == {**{k: k for k in range(100)}, 100: 7}
    assert sorted(r.doc_id for r in clusters[0]) == [7, 100]


def test_weak_secrets_need_a_counterpart():
    token = "q7Rt2LpX9vKd4MzW8nBc3HsY"
    assert credentials.listed(credentials.find_secrets(f"see {token} here")) == ""
    found = credentials.find_secrets(f"client_id = web-app then {token} here")
    assert [s.kind for s in found] == ["identifier", "secret"]
    text = 'é password: "abc" token = "24be64439e3e49cf46b2d7c90f3602a3" AKIA' + "Z" * 16
    assert credentials.listed(credentials.find_secrets(text)) == "assign:18:59,hex:27:59,access:61:81"
    assert credentials.masked(text) == 'é password: "abc" [secret]" [secret]'


def test_a_part_is_not_its_own_counterpart():
    page, token = "https://en.wikipedia.org/wiki/Battle_of_Waterloo_1815", "q7Rt2LpX9vKd4MzW8nBc3HsY"
    for text in (page, f"see {page} and {page}_II", f"client_id = {token}"):
        assert credentials.find_secrets(text) == [] and credentials.masked(text) == text
    assert credentials.masked(f"{page} {token}") == f"{page} [secret]"
    assert credentials.masked(f"user: web-app https://example.org/{token}") == "[secret] https://example.[secret]"


def test_nearest_agrees_with_all_products(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(700, 16)).astype(np.float32)
    values[5], values[9] = values[4], 0
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(700, None), (701, [float("nan")] * 16), (702, [1.0] * 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = {(r.query_id, r["rank"]): r for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=7).collect()}
    for q in range(0, 700, 20):
        scores = values.astype(float) @ values[q].astype(float)
        order = [k for k in np.lexsort((np.arange(700), -scores)) if k not in (q, 9)][:7]
        assert [got[q, n + 1].vec_id for n in range(7)] == order
        assert np.allclose([got[q, n + 1].score for n in range(7)], scores[order], atol=1e-12)


def test_url_rules_and_templates(spark):
    urls = ["https://A.Example.ORG/es/5?x#y", "http://example.org/en/12", "http://example.org", "http://x.com/de/1", None, "no address"]
    urls += [f"http://bad.com/de/{k}" for k in range(40)] + ["http://bad.com/zz/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(r.host, r.path, r.rule, r.verdict) for r in (rows[k] for k in range(3))] == [
        ("a.example.org", "/es/5", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "", None, rows[2].verdict)]
    assert rows[3].rule == "com/de/" and (rows[4].host, rows[4].path, rows[5].host) == ("", "", "")
    assert rows[len(urls) - 1].rule is None and rows[len(urls) - 1].verdict == "block"  # all that is known of its host is blocked


def test_held_out_toxicity_and_language(spark):
    rng = random.Random(2)
    words = {"en": ["the", "house", "with", "thing", "where"], "de": ["der", "haus", "nicht", "schon", "wurde"]}
    rows = []
    for k in range(600):
        lang, bad = rng.choice(["en", "de"]), k % 6 == 0
        text = [rng.choice(words[lang]) for _ in range(30)] + ["grobian"] * bad
        rows.append((k, " ".join(rng.sample(text, len(text))), lang, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model).join(docs.select("doc_id", "toxic"), "doc_id")
    assert scored.where("held_out").count() > 80 and scored.where("predicted != toxic").count() == 0
    assert toxicity.keep_clean(docs, model).count() == 500
    found = language.identify_languages(docs, language.learn_profiles(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("language != lang").count() == 0


def test_toxicity_is_learned_from_few_examples(spark):
    rng = random.Random(4)
    rows = []
    for k in range(90):
        bad = k % 6 == 0
        text = [f"w{''.join(rng.choices('abcdefgh', k=2))}" for _ in range(30)] + rng.sample(["grobian", "lump", "schuft", "trottel", "depp", "wicht"], 2 * bad)
        rows.append((k, " ".join(rng.sample(text, len(text))), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, docs.select("doc_id", "toxic"))).join(docs, "doc_id")
    assert scored.where("held_out and toxic = 1").count() > 0 and scored.where("predicted != toxic").count() == 0


@pytest.mark.parametrize("frequent", [0, 12, 3000])
def test_cosine_search_is_exact(monkeypatch, frequent):
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)  # the rest are in lists by block
    monkeypatch.setattr(toxicity, "PER_BLOCK", 16)
    rng = np.random.default_rng(1)
    texts = [np.unique(rng.integers(0, 40, rng.integers(0, 9)) + rng.choice([0, 60])) for _ in range(900)]
    sizes = np.array([len(t) for t in texts])
    index = toxicity.Examples(np.arange(100, dtype=np.uint64), 1 + np.arange(100) / 10, np.arange(900), np.arange(900) % 2, sizes,
                              np.concatenate(texts), rng.integers(1, 4, sizes.sum()), k=10)
    assert sorted(index.keys) == np.flatnonzero(sizes).tolist()
    full = np.zeros((len(index.keys), 100))
    full[np.repeat(np.arange(len(full)), np.diff(index.ends)), index.term] = index.weight
    queries = [(np.flatnonzero(row), row[row > 0].astype(np.float32)) for row in full[::50]]
    for row, (places, scores) in zip(full[::50], index.nearest_of(queries), strict=True):
        assert np.allclose(scores, np.sort(full @ row)[::-1][:10]) and np.allclose(full[places] @ row, scores)


def test_terms_of_whole_texts():
    texts = ["Grobian, grob GROBIAN!", None, "", "été 12 a_b", "grobian"]
    found = toxicity.terms_of(pa.array(texts))
    counts = [sorted(found.count[found.text == k].tolist()) for k in range(len(texts))]
    assert counts == [[1, 2, 2, 3], [], [], [1] * 4, [1] * 3]  # grob, and the word grobian with two stems, one of them shared
    shared = set(found.hashes[found.term[found.text == 4]]) - set(found.hashes[found.term[found.text == 0]])
    assert not shared


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.learn(none, labels)
    results = [byte_bpe.encode_texts(none, RANKS), word_bpe.count_tokens(none, WORDS), packing.pack_documents(none, WORDS), exact_copies.group_copies(none),
               near_copies.group_near_copies(none), credentials.scan_secrets(none), toxicity.score_toxicity(none, model)]
    assert [r.count() for r in results] == [0] * len(results)
    assert toxicity.score_toxicity(docs, model).where("predicted = 1").count() == 0
