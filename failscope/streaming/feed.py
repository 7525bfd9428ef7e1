"""Streaming jobs over the live feed, each a ``foreachBatch`` sink that
updates stored tables and recomputes only what a batch affects."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.dates import parse_day
from failscope.operators.alerts import daily_top_k
from failscope.session import checkpointed
from failscope.sources.tables import read_keyed, replace_keys, upsert_min
from failscope.sources.telemetry import FEED_SCHEMA, feed_rows
from failscope.spec import DISK
from failscope.streaming.store import ReadingStore, days_of, overwrite_days, read_days, source_of, upsert_days


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of raw records with the declared schema."""
    folder, name = source_of(path)
    r = spark.readStream.schema(FEED_SCHEMA)
    if name:
        r = r.option("pathGlobFilter", name)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], progress: str,
                available_now: bool = True):
    """Run ``handle`` on every micro-batch until the source is drained (or
    forever when ``available_now`` is off); progress is kept at ``progress``
    so a restarted query resumes after the last committed batch."""
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", progress)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


class DiskDayRecompute:
    """Keeps a keyed table of results per disk and day current as readings arrive.

    A reading can change the results of its own disk on its day and the
    ``reach`` days after it. Only those disk-days are recomputed and stored as
    the batch's version. Of each disk in the batch, only readings from
    ``lookback`` days before its first arrived day to ``reach`` days after its
    last one are read.
    ``compute(history, start, end)`` returns the results of ``[start, end]``.
    """

    def __init__(self, store: ReadingStore, out_path: str, compute, reach: int, lookback: int,
                 start: _dt.date, end: _dt.date):
        self.store, self.out_path, self.compute = store, out_path, compute
        self.reach, self.lookback, self.start, self.end = reach, lookback, start, end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.add(self.store.shape(feed_rows(batch, self.store.attributes), "feed", 3), batch_id + 1)
        key = list(DISK.key)
        first = self.start - _dt.timedelta(days=self.reach)
        arrived = self.store.delivered(batch_id + 1).where(F.col("dt").between(first, self.end))
        disks = checkpointed(arrived.groupBy(*key).agg(F.collect_set("dt").alias("_arrived")))  # a day at most once
        spans = disks.select(*key, F.date_sub(F.array_min("_arrived"), self.lookback).alias("first"), F.date_add(F.array_max("_arrived"), self.reach).alias("last"))
        least, most = spans.agg(F.min("first"), F.max("last")).first()
        since = self.start - _dt.timedelta(days=self.lookback)
        history = checkpointed(self.store.read(max(since, least or since), min(self.end, most or self.end), spans))
        reached = F.exists("_arrived", lambda day: F.col("dt").between(day, F.date_add(day, self.reach)))

        def due(rows: DataFrame) -> DataFrame:
            return rows.where(F.col("dt").between(self.start, self.end)).join(disks, key).where(reached).drop("_arrived")

        replace_keys(self.out_path, batch_id + 1, due(history.select(*key, "dt")), due(self.compute(history, self.start, self.end)))


class DailyAlerts:
    """Keeps each day's ``k`` highest scores current, over stored scores per disk and day.

    The days that a batch re-scores are ranked again; a day that has no score
    left loses its alerts.
    """

    def __init__(self, scores: DiskDayRecompute, out_path: str, k: int):
        self.scores, self.out_path, self.k = scores, out_path, k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.scores(batch, batch_id)
        spark, path = self.scores.store.spark, self.scores.out_path
        days = spark.read.parquet(f"{path}/keys/version={batch_id + 1}").select("dt").distinct()
        scored = read_keyed(spark, path).where(F.col("dt").isin(days_of(days)))
        replace_keys(self.out_path, batch_id + 1, days, daily_top_k(scored, self.k))


# --------------------------------------------------------------- first seen
def first_seen_handler(spark: SparkSession, table: str):
    """Batch handler that lowers or inserts first-seen days by key."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feed_rows(batch, []).select("serial_number", "model", F.col("dt").alias("first_time"))
        upsert_min(spark, table, batch_id + 1, rows, "first_time")
    return handle


# ------------------------------------------------------------ fleet counts
def fleet_counts_handler(spark: SparkSession, records_path: str, counts_path: str):
    """Keeps the distinct (day, model, serial, record) rows of the touched
    days and recounts just those days."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(parse_day("dt").alias("dt"), "model",
                            F.trim("serial_number").alias("serial_number"), "record_id").where(
            F.col("dt").isNotNull())
        days = upsert_days(spark, records_path, rows, lambda df: df.distinct())
        if days:
            counts = fleet_counts(read_days(spark, records_path, days))
            overwrite_days(spark, counts_path, counts)
    return handle


def fleet_counts(records: DataFrame) -> DataFrame:
    """Per day and model: distinct disks and distinct records."""
    return records.groupBy("dt", "model").agg(
        F.count_distinct("serial_number").alias("disks"), F.count_distinct("record_id").alias("records"))


# --------------------------------------------------------------- late rows
def judge_late(records: DataFrame, seed_max: _dt.date | None = None, slack_days: int = 2) -> DataFrame:
    """Mark each record late when its day is more than ``slack_days`` behind
    the newest day among records that arrived before it (arrival order:
    ``collected_at``, then ``record_id``; a redelivery is judged once).

    The running maximum is exact and distributed: records are cut into
    one-minute arrival buckets, a prefix maximum runs over the per-bucket
    maxima (one small row per minute), and within each bucket a window
    finishes the job in parallel.
    """
    r = records.groupBy("record_id").agg(F.min(F.struct("collected_at", "dt")).alias("r")).select(
        "record_id", "r.collected_at", "r.dt")
    r = r.withColumn("_bucket", F.date_trunc("minute", "collected_at"))
    per = r.groupBy("_bucket").agg(F.max("dt").alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_prior", F.max("_bmax").over(before)).drop("_bmax")
    within = Window.partitionBy("_bucket").orderBy("collected_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    j = r.withColumn("_in", F.max("dt").over(within)).join(per, "_bucket")
    seen = F.greatest(F.col("_prior"), F.col("_in"), F.lit(seed_max).cast("date"))
    late = seen.isNotNull() & (F.col("dt") < F.date_sub(seen, slack_days))
    return j.select("record_id", "dt", "collected_at", late.alias("late"))


def late_counts(judged: DataFrame) -> DataFrame:
    return judged.groupBy("dt").agg(F.count_distinct("record_id").alias("records"),
                                    F.count_if("late").alias("late_records"))


def late_rows_handler(spark: SparkSession, records_path: str, judged_path: str, slack_days: int = 2):
    """Stores records by arrival day; a batch re-judges the arrival days from
    its earliest arrival on, seeded with the newest day seen before them."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("record_id", parse_day("dt").alias("dt"), "collected_at",
                            F.to_date("collected_at").alias("arrival_day"))
        rows = rows.where(F.col("dt").isNotNull())
        days = upsert_days(spark, records_path, rows, lambda df: df.distinct(), col="arrival_day")
        if not days:
            return
        stored = spark.read.parquet(records_path)
        seed = stored.where(F.col("arrival_day") < days[0]).agg(F.max("dt")).first()[0]
        suffix = stored.where(F.col("arrival_day") >= days[0])
        judged = judge_late(suffix, seed, slack_days).withColumn("arrival_day", F.to_date("collected_at"))
        overwrite_days(spark, judged_path, judged, col="arrival_day")
    return handle
