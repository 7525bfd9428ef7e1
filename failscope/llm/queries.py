"""The corpus jobs over a folder of Parquet tables, with production settings.

``vocabularies`` folders hold public tokenizer files; they default to the one
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.llm import byte_bpe, credentials, exact_copies, language, near_copies, neighbours, packing, repeated_passages, toxicity, url_filter, whitening, word_bpe


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, vocabularies: str | None) -> str:
    return os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret of every document, with the linked parts of credentials."""
    return credentials.scan_secrets(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def encoded_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", vocabularies)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by learned template."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url")).drop("url")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn(docs, table(spark, folder, "labels")))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_copies.group_near_copies(table(spark, folder, "documents"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal documents that each document belongs to."""
    return exact_copies.group_copies(table(spark, folder, "documents"))


def token_counts_of_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    return word_bpe.count_tokens(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json", vocabularies))


def languages_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document (``doc_id``) and every page (``page_id``)."""
    docs, pages = table(spark, folder, "documents"), table(spark, folder, "pages")
    profiles = language.learn_profiles(docs)
    of_docs = language.identify_languages(docs, profiles, host="source")
    of_pages = language.identify_languages(pages, profiles, keys=("page_id",), text="html", is_html=True, url="url")
    return of_docs.unionByName(of_pages, allowMissingColumns=True)


def packed_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Where the pieces of every document go in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json", vocabularies))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes that occur elsewhere, and its checksum."""
    found = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
