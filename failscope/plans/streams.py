"""Streaming jobs over the live feed, wired to the fleet tables.

Each job has a path-level form (feed location, stored tables, progress
folder) that a scheduler runs continuously or restarts, and a form over a
table folder that drains the whole feed once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.operators.change import change_features as change_op
from failscope.plans import common
from failscope.plans.alerts import SCORE_METRIC, change_scores
from failscope.plans.features import scoring_rows
from failscope.plans.ingest import _first_seen_rows
from failscope.operators.aggregates import first_seen
from failscope.presets import ATTRIBUTES, CALENDAR, LOOKBACK_DAYS, TOP_K, USABLE
from failscope.session import run_folder
from failscope.sources.tables import read_keyed, write_keyed
from failscope.sources.telemetry import accepted_log_rows, feed_rows, raw_days, table_path
from failscope.streaming.feed import (
    DailyAlerts, DiskDayRecompute, first_seen_handler, fleet_counts_handler, late_counts, late_rows_handler,
    read_feed_stream, run_batches,
)
from failscope.streaming.store import ReadingStore

K = ["serial_number", "model"]


def _feed(data_dir: str) -> str:
    return table_path(data_dir, "smart_feed")


# ------------------------------------------------------------- first seen
def run_stream_first_seen(spark: SparkSession, feed_path: str, table: str, progress: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Lower or insert first-seen days in the keyed table at ``table`` for
    every feed record that streams in."""
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    run_batches(stream, first_seen_handler(spark, table), progress)


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen table seeded from the archive and the log, kept current as
    the feed streams in; equals the first-seen table over all exports."""
    out = run_folder(spark, "stream_first_seen")
    write_keyed(first_seen(_first_seen_rows(spark, data_dir, ("archive", "log"))), f"{out}/table")
    run_stream_first_seen(spark, _feed(data_dir), f"{out}/table", f"{out}/progress")
    return read_keyed(spark, f"{out}/table").select(*K, "first_time")


# ----------------------------------------------------------- fleet counts
def run_stream_fleet_counts(spark: SparkSession, feed_path: str, out: str, progress: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    run_batches(stream, fleet_counts_handler(spark, f"{out}/records", f"{out}/counts"), progress)
    return spark.read.parquet(f"{out}/counts").select("dt", "model", "disks", "records")


def stream_fleet_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day, per-model counts of reporting disks and delivered
    records; late records update their own day, restarts never double count."""
    out = run_folder(spark, "stream_fleet_daily_counts")
    return run_stream_fleet_counts(spark, _feed(data_dir), out, f"{out}/progress")


# -------------------------------------------------------------- late rows
def run_stream_late_rows(spark: SparkSession, feed_path: str, out: str, progress: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    run_batches(stream, late_rows_handler(spark, f"{out}/records", f"{out}/judged"), progress)
    return late_counts(spark.read.parquet(f"{out}/judged"))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed day: distinct records and those that arrived more than two
    days behind the newest day already seen."""
    out = run_folder(spark, "stream_late_rows")
    return run_stream_late_rows(spark, _feed(data_dir), out, f"{out}/progress")


# ------------------------------------------------------------ ingest feed
def run_stream_ingest(spark: SparkSession, feed_path: str, store_path: str, progress: str,
                      attributes: Sequence[str] = ATTRIBUTES, max_files_per_trigger: int | None = None) -> DataFrame:
    store = ReadingStore(spark, store_path, attributes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(store.shape(feed_rows(batch, store.attributes), "feed", 3), batch_id + 1)

    run_batches(read_feed_stream(spark, feed_path, max_files_per_trigger), handle, progress)
    return store.read().select("serial_number", "model", "dt", "manufacturer", "record_id", "collected_at",
                               *store.attributes)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream: clean records, apply redeliveries once,
    let late and corrected readings win over earlier ones without rewriting
    them, and resume after a stop."""
    out = run_folder(spark, "stream_ingest_feed")
    return run_stream_ingest(spark, _feed(data_dir), f"{out}/store", f"{out}/progress")


# ---------------------------------------------- results per disk and day
def seeded_store(spark: SparkSession, data_dir: str, path: str, attributes: Sequence[str],
                 start: _dt.date, end: _dt.date) -> ReadingStore:
    """A reading store seeded with the clean log readings of ``[start, end]``."""
    store = ReadingStore(spark, path, attributes)
    log = accepted_log_rows(raw_days(common.raw_log(spark, data_dir), start, end), attributes)
    store.add(store.shape(log.where(F.col("dt").between(start, end)), "log", 2), 0)
    return store


def _recompute(store: ReadingStore, out: str, compute) -> DiskDayRecompute:
    return DiskDayRecompute(store, out, compute, LOOKBACK_DAYS, LOOKBACK_DAYS, CALENDAR.score_start, CALENDAR.score_end)


def run_disk_day_stream(spark: SparkSession, feed_path: str, store: ReadingStore, out: str, progress: str, compute,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the results of ``compute`` for every disk and scoring day at ``out``."""
    run_batches(read_feed_stream(spark, feed_path, max_files_per_trigger), _recompute(store, out, compute), progress)
    return read_keyed(spark, out)


def run_stream_daily_alerts(spark: SparkSession, feed_path: str, store: ReadingStore, out: str, progress: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the top alerts of every scoring day at ``out``, with the scores behind them."""
    handle = DailyAlerts(_recompute(store, f"{out}/scores", change_scores), f"{out}/alerts", TOP_K)
    run_batches(read_feed_stream(spark, feed_path, max_files_per_trigger), handle, progress)
    return read_keyed(spark, f"{out}/alerts").select("dt", "serial_number", "model", "score", "rank")


def change_rows(hist: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Scoring-time change features (21-day look-back) of ``[start, end]``."""
    return change_op(hist, USABLE, lookback_days=LOOKBACK_DAYS).where(F.col("dt").between(start, end))


SEED_START = CALENDAR.score_start - _dt.timedelta(days=LOOKBACK_DAYS)


def _disk_day_job(spark: SparkSession, data_dir: str, job: str, compute) -> DataFrame:
    out = run_folder(spark, job)
    store = seeded_store(spark, data_dir, f"{out}/store", USABLE, SEED_START, CALENDAR.seed_end)
    return run_disk_day_stream(spark, _feed(data_dir), store, f"{out}/out", f"{out}/progress", compute)


def stream_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change features (21-day look-back) for each disk and feed day as the
    feed streams in, seeded with August history; a late reading re-emits the
    days of its disk that it can affect."""
    cols = ["serial_number", "model", "dt"] + [f"{c}{s}" for c in USABLE for s in ("", "_shift", "_diff", "_diff_rate")]
    return _disk_day_job(spark, data_dir, "stream_change_features", change_rows).select(*cols)


def stream_scoring_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled model-input rows for each disk and feed day, as the feed streams in."""
    out = _disk_day_job(spark, data_dir, "stream_scoring_feature_matrix", scoring_rows)
    first = ["serial_number", "model", "dt"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def stream_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed day's top 19 disks by written-volume change, revised while
    the day's readings keep arriving; stored per day and resumable."""
    out = run_folder(spark, "stream_daily_alerts")
    store = seeded_store(spark, data_dir, f"{out}/store", [SCORE_METRIC], CALENDAR.seed_start, CALENDAR.seed_end)
    return run_stream_daily_alerts(spark, _feed(data_dir), store, out, f"{out}/progress")


STREAM_FLEET_DAILY_COUNTS_SQL = """
SELECT CAST(strptime(dt, '%Y%m%d') AS DATE) AS dt, model, count(DISTINCT trim(serial_number)) AS disks,
  count(DISTINCT record_id) AS records FROM smart_feed GROUP BY ALL"""

STREAM_LATE_ROWS_SQL = """
WITH r AS (SELECT record_id, min(collected_at) AS collected_at, min(CAST(strptime(dt, '%Y%m%d') AS DATE)) AS dt
           FROM smart_feed GROUP BY record_id),
m AS (SELECT *, max(dt) OVER (ORDER BY collected_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS max_seen FROM r)
SELECT dt, count(DISTINCT record_id) AS records,
  count(*) FILTER (WHERE max_seen IS NOT NULL AND dt < max_seen - INTERVAL 2 DAY) AS late_records FROM m GROUP BY dt"""
