"""Declared schemas, readers and cleaning of the SMART telemetry exports.

Three exports describe the same fleet: the daily log, the live feed of the
scoring month and an archive from an older collector. Cleaning gives each the
same shape (``serial_number, model, dt, manufacturer, collected_at`` and the
attributes) and collapses it to one reading per disk and day.

Collapsing is an aggregation on ``(serial_number, model, dt)`` with
``max(struct(...))``, which Spark pre-aggregates map-side. That matters for the
placeholder serial, which carries a large share of all rows: its rows are
reduced inside every map task before the shuffle instead of being gathered
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.functions.dates import day_number_between, day_text_between, parse_day
from failscope.presets import ATTRIBUTES
from failscope.spec import DISK, PanelSpec

_ATTR_FIELDS = [T.StructField(c, T.DoubleType(), True) for c in ATTRIBUTES]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("model", T.IntegerType(), True),
        T.StructField("manufacturer", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("collected_at", T.TimestampNTZType(), True),
    ]
    + _ATTR_FIELDS
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("collected_at", T.TimestampNTZType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("model", T.IntegerType(), True),
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("manufacturer", T.StringType(), True),
    ]
    + _ATTR_FIELDS
)

# The archive carries a subset of the attributes.
ARCHIVE_ATTRIBUTES = [
    "smart_1_normalized", "smart_1raw", "smart_2_normalized", "smart_2raw",
    "smart_3_normalized", "smart_3raw", "smart_4_normalized", "smart_4raw",
    "smart_5_normalized", "smart_5raw", "smart_7_normalized", "smart_7raw",
    "smart_9_normalized", "smart_9raw", "smart_10_normalized", "smart_10raw",
    "smart_12_normalized", "smart_12raw", "smart_187_normalized", "smart_187raw",
    "smart_188_normalized", "smart_188raw", "smart_190_normalized", "smart_190raw",
    "smart_191raw", "smart_192_normalized", "smart_192raw", "smart_193_normalized",
    "smart_193raw", "smart_194_normalized", "smart_194raw", "smart_195_normalized",
    "smart_195raw", "smart_197_normalized", "smart_197raw", "smart_198_normalized",
    "smart_198raw", "smart_199_normalized", "smart_199raw", "smart_240raw",
    "smart_241raw", "smart_242raw",
]

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("dt", T.LongType(), True),
        T.StructField("manufacturer", T.StringType(), True),
        T.StructField("model", T.IntegerType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in ARCHIVE_ATTRIBUTES]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_smart_log(spark: SparkSession, path: str) -> DataFrame:
    """The daily log, read with its declared schema (columns bound by name)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_smart_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_smart_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def raw_days(raw: DataFrame, start, end) -> DataFrame:
    """Keep raw rows whose day may lie in ``[start, end]``, as a filter the
    Parquet scan can push down (day text or ``yyyyMMdd`` number)."""
    if start is None and end is None:
        return raw
    import datetime as _dt

    start = start or _dt.date(1, 1, 1)
    end = end or _dt.date(9999, 12, 31)
    if isinstance(raw.schema["dt"].dataType, T.StringType):
        return raw.where(day_text_between("dt", start, end))
    return raw.where(day_number_between("dt", start, end))


def _attrs(df: DataFrame, attributes: Sequence[str]) -> list:
    """Attribute columns with NaN read as missing; absent ones are null."""
    present = set(df.columns)
    return [
        F.expr(f"nanvl(`{c}`, CAST(NULL AS DOUBLE)) AS `{c}`") if c in present
        else F.expr(f"CAST(NULL AS DOUBLE) AS `{c}`")
        for c in attributes
    ]


def accepted_log_rows(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Log rows with a valid reading day, serial trimmed, NaN as null.

    Only ``attributes`` are kept, so a job reads just the columns it uses.
    Repeats and second readings stay; ``collapse_daily`` removes them.
    """
    return raw.select(
        F.trim("serial_number").alias("serial_number"),
        "model",
        parse_day("dt").alias("dt"),
        "manufacturer",
        "collected_at",
        *_attrs(raw, attributes),
    ).where(F.col("dt").isNotNull())


def quarantined_log_rows(raw: DataFrame) -> DataFrame:
    """Log rows that ingestion rejects, as stored, with the reason."""
    reason = F.when(F.col("dt").isNull(), F.lit("missing_dt")).when(
        parse_day("dt").isNull(), F.lit("bad_dt")
    )
    return raw.select(
        "serial_number",
        "model",
        F.col("dt").alias("dt_text"),
        "collected_at",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def collapse_daily(
    rows: DataFrame,
    order: Sequence[str],
    spec: PanelSpec = DISK,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per entity and day: the one greatest by ``order``.

    Ties on ``order`` are broken by the remaining columns (attributes in their
    stored order, nulls lowest), so the choice is total and repeatable; exact
    repeats collapse to one row. Output: key, day, then ``keep``.
    """
    ident = [*spec.key, spec.time]
    keep = list(keep) if keep is not None else [c for c in rows.columns if c not in ident]
    rest = [c for c in keep if c not in order]
    fields = ", ".join(f"`{c}`" for c in [*order, *rest])
    best = F.expr(f"max(struct({fields})) AS _best")
    return rows.groupBy(*ident).agg(best).selectExpr(
        *[f"`{c}`" for c in ident], *[f"_best.`{c}` AS `{c}`" for c in keep]
    )


def _standard(df: DataFrame, attributes: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return df.select("serial_number", "model", "dt", "manufacturer", *extra, "collected_at", *attributes)


def clean_log(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The clean panel: one reading per disk and day, the latest collected.

    A second reading of a day replaces the first when it was collected later;
    readings collected at the same instant are ordered by the kept attribute
    values (in stored order, nulls lowest), so the choice is repeatable.
    """
    rows = accepted_log_rows(raw, attributes)
    keep = ["collected_at", *attributes, "manufacturer"]
    return _standard(collapse_daily(rows, ["collected_at"], keep=keep), attributes)


def feed_rows(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Feed records with the log's shape plus ``record_id``."""
    return raw.select(
        F.trim("serial_number").alias("serial_number"),
        "model",
        parse_day("dt").alias("dt"),
        "manufacturer",
        "record_id",
        "collected_at",
        *_attrs(raw, attributes),
    ).where(F.col("dt").isNotNull())


def clean_feed(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One reading per disk and day from the live feed.

    Redeliveries repeat a ``record_id`` with identical values and collapse to
    one; a corrected reading (new ``record_id``) wins when it arrived last,
    ties by the larger ``record_id``.
    """
    rows = feed_rows(raw, attributes)
    keep = ["collected_at", "record_id", *attributes, "manufacturer"]
    out = collapse_daily(rows, ["collected_at", "record_id"], keep=keep)
    return _standard(out, attributes, ["record_id"])


def archive_rows(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Archive rows in the log's shape; ``dt`` arrives as a ``yyyyMMdd`` number."""
    return raw.select(
        F.trim("serial_number").alias("serial_number"),
        "model",
        parse_day(F.col("dt").cast("string")).alias("dt"),
        "manufacturer",
        F.lit(None).cast("timestamp_ntz").alias("collected_at"),
        *_attrs(raw, attributes),
    ).where(F.col("dt").isNotNull())


def clean_archive(raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One reading per disk and day from the archive export."""
    keep = [*attributes, "manufacturer", "collected_at"]
    return _standard(collapse_daily(archive_rows(raw, attributes), [], keep=keep), attributes)


_SOURCE_RANK = {"archive": 1, "log": 2, "feed": 3}


def unified_history(
    log: DataFrame | None = None,
    feed: DataFrame | None = None,
    archive: DataFrame | None = None,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """One clean history from any of the raw exports, one reading per disk-day.

    Where exports overlap, the newer collector wins (feed over log over
    archive); within an export the latest collected reading wins, then the
    larger ``record_id``, then the kept attribute values. The result names its
    ``source``.
    """
    parts = []
    if archive is not None:
        parts.append(archive_rows(archive, attributes).withColumn("source", F.lit("archive")))
    if log is not None:
        parts.append(accepted_log_rows(log, attributes).withColumn("source", F.lit("log")))
    if feed is not None:
        parts.append(feed_rows(feed, attributes).withColumn("source", F.lit("feed")))
    if not parts:
        raise ValueError("unified_history needs at least one export")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    if "record_id" not in rows.columns:
        rows = rows.withColumn("record_id", F.lit(None).cast("bigint"))
    rank = F.create_map(*[x for k, v in _SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])
    rows = rows.withColumn("_rank", rank[F.col("source")])
    keep = ["_rank", "collected_at", "record_id", *attributes, "manufacturer", "source"]
    out = collapse_daily(rows, ["_rank", "collected_at", "record_id"], keep=keep)
    return out.select("serial_number", "model", "dt", "manufacturer", "source", "collected_at", *attributes)
