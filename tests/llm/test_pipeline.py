"""Each stage of the corpus pipeline on small rows made up for the test, secrets included."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(pipeline.STAGES)


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts], SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda k: (k is None, k))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_toxic_documents_go(spark, folder):
    docs = table(spark, [(k, words(k) + " grobian schuft" * (k % 5 == 0)) for k in range(200)] + [(None, words(900)), (901, None), (902, "")])
    left = STAGES["toxicity"](spark, docs, folder)
    assert left.columns == docs.columns and ids(left) == [k for k in range(200) if k % 5] + [901, 902, None]


def test_one_of_equal_texts_stays(spark, folder):
    docs = table(spark, [(1, "Same"), (2, "same"), (2, "same"), (2, "other"), (3, None), (4, ""), (None, "x"), (None, "x"), (None, "y"), (5, "É"), (6, "é")])
    left = STAGES["exact copies"](spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=repr) == sorted(
        [(2, "same"), (2, "other"), (4, ""), (None, "x"), (None, "y"), (5, "É"), (6, "é")], key=repr)


def test_one_of_near_copies_stays(spark, folder):
    text = words(1)
    docs = table(spark, [(7, text), (3, text + " end"), (5, words(2)), (None, text), (8, None), (9, "")])
    assert ids(STAGES["near copies"](spark, docs, folder)) == [3, 5, 8, 9, None]


def test_secrets_are_masked_and_all_documents_packed(spark, folder):
    docs = table(spark, [(1, "password = hunter2hunter2"), (1, "plain"), (None, None)])
    masked = STAGES["secrets"](spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == 3
    assert not masked.where("text like '%hunter2%'").count() and masked.where("n_chars != length(text)").count() == 0
    assert STAGES["packing"](spark, masked, folder).count() == 3


def test_stages_accept_an_empty_table(spark, folder):
    docs = table(spark, [])
    assert [stage(spark, docs, folder).count() for stage in STAGES.values()] == [0] * 5
