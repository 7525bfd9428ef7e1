"""Reading and cleaning the fault log that labels are computed against."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.functions.dates import parse_iso_day


def read_fault_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Append fault files, aligning their columns by name."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [spark.read.parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def load_fault_log(raw: DataFrame) -> DataFrame:
    """The fault table used for labels: one row per distinct
    ``(serial_number, model, fault_time, tag)``.

    Serials lose surrounding spaces, ``fault_time`` must be an ISO day (rows
    that do not parse are rejected), repeated reports count once. A disk keeps
    every tag and every fault day; ``manufacturer`` and ``key`` are dropped.
    """
    return (
        raw.select(
            F.trim("serial_number").alias("serial_number"),
            F.col("model").cast("int").alias("model"),
            parse_iso_day(F.col("fault_time").cast("string")).alias("fault_time"),
            F.col("tag").cast("int").alias("tag"),
        )
        .where(F.col("fault_time").isNotNull())
        .repartition("serial_number", "model")  # One shuffle serves both this and grouping by disk.
        .dropDuplicates()
    )
