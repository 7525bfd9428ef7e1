"""Stores that streaming batches write into.

Readings are kept by delivery. Counts per day are kept by day, and a batch
rewrites only its own days: stored rows of those days are merged with the batch,
the merge is checkpointed (so the write never reads its own target) and the
days are overwritten with dynamic partition overwrite. Replaying a batch
gives the same partitions, so a restart from saved progress cannot double
count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.session import storage_root
from failscope.sources.telemetry import collapse_daily

READING_ORDER = ["_rank", "collected_at", "record_id"]


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def days_of(df: DataFrame, col: str = "dt") -> list:
    """Distinct days of a batch (bounded by the calendar, not the data)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def read_days(spark: SparkSession, path: str, days: Sequence | None = None, col: str = "dt") -> DataFrame | None:
    if not exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if days is not None:
        df = df.where(F.col(col).isin(list(days)))
    return df


def overwrite_days(spark: SparkSession, path: str, rows: DataFrame, col: str = "dt") -> None:
    """Replace the day partitions present in ``rows``."""
    storage_root(spark)
    rows = rows.checkpoint(eager=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(col).parquet(path))


def upsert_days(spark: SparkSession, path: str, rows: DataFrame, combine: Callable[[DataFrame], DataFrame],
                col: str = "dt") -> list:
    """Merge ``rows`` into the stored days they touch with ``combine``
    (applied to stored plus new rows); returns the touched days."""
    days = days_of(rows, col)
    if not days:
        return []
    old = read_days(spark, path, days, col)
    both = rows if old is None else old.select(*rows.columns).unionByName(rows)
    overwrite_days(spark, path, combine(both).select(*rows.columns), col)
    return days


class ReadingStore:
    """Readings as they were delivered, each delivery in files of its own.

    Nothing is rewritten when late or corrected readings arrive: reading the
    store keeps one reading per disk and day, by source rank, then arrival
    time, then record id, exactly as in the batch history.
    """

    def __init__(self, spark: SparkSession, path: str, attributes: Sequence[str]):
        self.spark, self.path, self.attributes = spark, path, list(attributes)
        self.columns = ["serial_number", "model", "dt", *READING_ORDER, *self.attributes, "manufacturer", "source"]

    def shape(self, rows: DataFrame, source: str, rank: int) -> DataFrame:
        """Rows from ``feed_rows``/``accepted_log_rows`` in store shape."""
        if "record_id" not in rows.columns:
            rows = rows.withColumn("record_id", F.lit(None).cast("bigint"))
        return rows.select("serial_number", "model", "dt", F.lit(rank).alias("_rank"), "collected_at",
                           "record_id", *self.attributes, "manufacturer", F.lit(source).alias("source"))

    def add(self, rows: DataFrame, delivery: int) -> None:
        """Store a delivery; storing it again replaces it."""
        (rows.select(*self.columns).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.path}/delivery={delivery}"))

    def delivered(self, delivery: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/delivery={delivery}")

    def read(self, start=None, end=None, disks: DataFrame | None = None) -> DataFrame:
        """Readings of ``[start, end]``, optionally only those of ``disks``, each
        from its day ``first`` to its day ``last``."""
        df = self.spark.read.parquet(self.path)
        if start is not None:
            df = df.where(F.col("dt") >= start)
        if end is not None:
            df = df.where(F.col("dt") <= end)
        if disks is not None:
            df = df.join(disks, ["serial_number", "model"]).where(F.col("dt").between(F.col("first"), F.col("last")))
        keep = [*READING_ORDER, *self.attributes, "manufacturer", "source"]
        return collapse_daily(df, READING_ORDER, keep=keep).select(*self.columns)


def local_path(path: str) -> str:
    return path.replace("file://", "") if path.startswith("file://") or "://" not in path else path


def source_of(path: str) -> tuple[str, str | None]:
    """A streaming file source for a table: its folder, or the parent folder
    with a file-name filter when the table is a single file."""
    lp = local_path(path)
    if "://" not in lp and os.path.isfile(lp):
        return os.path.dirname(lp), os.path.basename(lp)
    return path, None
