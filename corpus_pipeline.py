"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns the columns of
``documents`` again; the last returns the packed pieces. ``run`` applies all.
An empty table passes through every stage.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.llm import credentials, exact_copies, near_copies, packing, toxicity
from failscope.llm.arrow import stored, within
from failscope.llm.queries import table, vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learned from the labelled ones among them.

    Null and empty texts stay unless most labelled ones of them are toxic.
    """
    model = toxicity.learn(docs, table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id.

    Null and empty texts are equal. Of rows that repeat id and text one stays,
    and so does one of a group whose ids are all null.
    """
    groups = exact_copies.group_copies(docs).where("group_size > 1")
    copied = stored(groups.groupBy(F.col("text_sha256").alias("_sum")).agg(F.max("keep_id").alias("_keep")), "pipeline")
    if within(copied, 100):
        copied = F.broadcast(copied)
    lower = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    marked = docs.withColumn("_sum", F.sha2(lower.cast("binary"), 256)).join(copied.withColumn("_copied", F.lit(True)), "_sum", "left")
    alone = marked.where("_copied is null")
    chosen = marked.where("_copied and doc_id <=> _keep").dropDuplicates(["_sum"])
    return alone.unionByName(chosen).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents without words or without an id have no near copies and stay.
    Rows that share an id stay or go together.
    """
    known = docs.where("doc_id is not null")
    kept = near_copies.group_near_copies(known).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return known.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts; null texts stay null or empty."""
    return credentials.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens; an empty text takes one token."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json", None))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
