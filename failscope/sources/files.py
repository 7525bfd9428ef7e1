"""File sources and sinks: CSV scans aligned by name, stored tables, alert files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALERT_SCHEMA = T.StructType([
    T.StructField("manufacturer", T.StringType()),
    T.StructField("model", T.IntegerType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("dt", T.DateType()),
])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns a frame lacks become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names on the first line of a CSV file (one line is read)."""
    first = spark.read.text(path).first()
    return [] if first is None else [c.strip() for c in first[0].split(",")]


def scan_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read CSV files with headers as one table, binding columns by name.

    A single ``read.csv`` binds columns by position and would silently swap
    reordered ones, so files are grouped by header and each group is read with
    the schema in its own column order (``FAILFAST``: a malformed row is an
    error, not the end of the file); the groups are then aligned by name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    by_header: dict[tuple, list[str]] = {}
    for p in paths:
        by_header.setdefault(tuple(csv_header(spark, p)), []).append(p)
    types = {f.name: f for f in schema.fields}
    frames = []
    for header, group in by_header.items():
        fields = [types.get(c, T.StructField(c, T.StringType())) for c in header]
        frames.append(spark.read.csv(group, header=True, schema=T.StructType(fields), mode="FAILFAST",
                                     enforceSchema=False))
    return union_by_name(frames).select(*[c for c in schema.fieldNames()])


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ("dt",), fmt: str = "parquet") -> DataFrame:
    """Store a table between stages and read it back (CSV keeps a header)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
        return df.sparkSession.read.csv(path, header=True, schema=df.schema)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


DAY_PARTS = 8


def write_by_day(df: DataFrame, path: str, mode: str = "overwrite", day: str = "dt",
                 key: Sequence[str] = ("serial_number", "model")) -> None:
    """Store a table partitioned by day. Rows are dealt out by day and a few
    parts of the key first, so each task writes few day folders and a large
    day is spread over several tasks, instead of every task writing every day.
    Dealing by hash needs no sample, which would compute the rows twice."""
    keys = [k for k in key if k in df.columns]
    out = df.repartition(day, F.pmod(F.xxhash64(*keys), F.lit(DAY_PARTS))) if keys else df.repartition(day)
    w = out.write.mode(mode)
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "static")
    w.partitionBy(day).parquet(path)


def write_alert_file(alerts: DataFrame, path: str, compression: str | None = None) -> None:
    """Write alerts as headerless CSV lines ``manufacturer,model,serial,day``.

    Files are partitioned by alert day (the day also stays in each line), and
    only the days being written are replaced.
    """
    out = alerts.select("manufacturer", "model", "serial_number", F.date_format("dt", "yyyy-MM-dd").alias("dt"),
                        F.col("dt").alias("alert_day"))
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("alert_day")
    if compression:
        w = w.option("compression", compression)
    w.csv(path, header=False)


def read_alert_file(spark: SparkSession, path: str) -> DataFrame:
    """Alert lines read back, one row per line."""
    schema = T.StructType([*ALERT_SCHEMA.fields, T.StructField("alert_day", T.DateType())])
    return spark.read.schema(schema).csv(path, header=False).select(*ALERT_SCHEMA.fieldNames())
