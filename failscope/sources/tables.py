"""Stored tables that jobs update by key, without rewriting what did not change.

A keyed table is a folder of versions. Each batch stores the rows of the keys
that it replaces as a version of its own, next to the list of those keys.
Readers take each key from its newest version; a key listed there without rows
is gone. Files of earlier versions are never touched, and a batch that is
applied again under its number replaces only its own files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.session import checkpointed
from failscope.spec import DISK


def write_keyed(df: DataFrame, path: str, key: Sequence[str] = DISK.key) -> None:
    """Start a keyed table at ``path`` with the rows of ``df``."""
    replace_keys(path, 0, df.select(*key).limit(0), df)


def read_keyed(spark: SparkSession, path: str, besides: int | None = None) -> DataFrame:
    """The current rows, or those there would be without the version ``besides``.

    Only replaced keys take part in the join, so while they are few it is a
    broadcast join and the table is read without a shuffle.
    """
    rows, keys = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/keys")
    if besides is not None:
        rows, keys = rows.where(F.col("version") != besides), keys.where(F.col("version") != besides)
    key = [c for c in keys.columns if c != "version"]
    newest = keys.groupBy(*key).agg(F.max("version").alias("_newest"))
    current = F.col("version") == F.coalesce("_newest", F.lit(0))
    return rows.join(newest, key, "left").where(current).select(*[c for c in rows.columns if c != "version"])


def replace_keys(path: str, version: int, keys: DataFrame, rows: DataFrame) -> None:
    """Replace all rows of ``keys`` by ``rows`` as the batch numbered ``version``.

    The new rows count once their keys are listed, so a stop between the two
    writes leaves the table as it was.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/rows/version={version}")
    keys.distinct().write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/keys/version={version}")


def upsert_min(spark: SparkSession, path: str, version: int, batch: DataFrame, value: str,
               key: Sequence[str] = DISK.key) -> None:
    """Insert new keys of ``batch`` and lower ``value`` where the batch has a smaller one."""
    stored = read_keyed(spark, path, besides=version).select(*key, F.col(value).alias("_stored"))
    least = batch.groupBy(*key).agg(F.min(value).alias(value))
    better = least.join(stored, list(key), "left").where(F.col("_stored").isNull() | (F.col(value) < F.col("_stored")))
    better = checkpointed(better.drop("_stored"))
    replace_keys(path, version, better.select(*key), better)


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the current rows as a new keyed table with a single version at ``target``."""
    key = [c for c in spark.read.parquet(f"{path}/keys").columns if c != "version"]
    write_keyed(read_keyed(spark, path), target, key)
