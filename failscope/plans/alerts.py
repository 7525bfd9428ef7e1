"""Daily alert jobs: rank disks by a score and publish the top of each day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.operators.alerts import daily_top_k
from failscope.operators.windows import filled_lag, filled_value
from failscope.plans import common
from failscope.plans.sqlparts import clean_feed_sql, clean_panel_sql, unified_sql, with_ctes
from failscope.presets import CALENDAR, LOOKBACK_DAYS, TOP_K

SCORE_METRIC = "smart_241raw"


def change_scores(hist: DataFrame, start: _dt.date, end: _dt.date, metric: str = SCORE_METRIC,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Relative change of ``metric`` for every disk reading on a day in
    ``[start, end]``: ``|v - s| / s`` with v the last value seen on
    ``[D-lookback, D]`` and s the last on ``[D-lookback, D-1]``. Rows without a
    score (no earlier value, or s = 0) are dropped."""
    v = filled_value(metric, lookback_days=lookback_days)
    s = filled_lag(metric, lookback_days=lookback_days)
    scored = hist.select("serial_number", "model", "dt", F.try_divide(F.abs(v - s), s).alias("score"))
    return scored.where(F.col("dt").between(start, end) & F.col("score").isNotNull())


def top_changed_disks(hist: DataFrame, start: _dt.date, end: _dt.date, k: int = TOP_K,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The ``k`` disks per day whose written volume changed most."""
    scored = change_scores(hist, start, end, lookback_days=lookback_days)
    return daily_top_k(scored, k).select("dt", "serial_number", "model", "score", "rank")


def top_changed_disks_daily(spark: SparkSession, data_dir: str, start: _dt.date = CALENDAR.score_start,
                            end: _dt.date = CALENDAR.score_end, k: int = TOP_K,
                            lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """For each scoring day, the ``k`` disks whose total data written changed
    most relative to its last earlier reading within the look-back window.

    Reads only the look-back days before ``start`` through ``end`` of the log
    and the feed; one shuffle collapses readings per disk-day, one more orders
    each disk's days, and the top-k keeps at most k rows per day per task.
    """
    hist = common.history(spark, data_dir, sources=("log", "feed"),
                          start=start - _dt.timedelta(days=lookback_days), end=end,
                          attributes=[SCORE_METRIC])
    return top_changed_disks(hist, start, end, k, lookback_days)


TOP_CHANGED_DISKS_DAILY_SQL = with_ctes(
    clean_panel_sql([SCORE_METRIC]), clean_feed_sql([SCORE_METRIC]), unified_sql(["log", "feed"], [SCORE_METRIC]), f"""
h AS (SELECT *, datediff('day', DATE '1970-01-01', dt) AS dn FROM history),
s AS (
  SELECT serial_number, model, dt,
    last_value({SCORE_METRIC} IGNORE NULLS) OVER (PARTITION BY serial_number, model ORDER BY dn
      RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND CURRENT ROW) AS v,
    last_value({SCORE_METRIC} IGNORE NULLS) OVER (PARTITION BY serial_number, model ORDER BY dn
      RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING) AS p
  FROM h),
sc AS (
  SELECT serial_number, model, dt, CASE WHEN p <> 0 THEN abs(v - p) / p END AS score FROM s
  WHERE dt BETWEEN DATE '{CALENDAR.score_start}' AND DATE '{CALENDAR.score_end}'),
r AS (
  SELECT dt, serial_number, model, score,
    row_number() OVER (PARTITION BY dt ORDER BY score DESC, serial_number, model) AS rank
  FROM sc WHERE score IS NOT NULL)
SELECT dt, serial_number, model, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= {TOP_K}""")


# --------------------------------------------------------------- precision
def alert_precision(alerts: DataFrame, faults: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per alert day: alerts, hits (the disk has a fault 0..horizon days
    ahead) and precision, plus a total row with a null day."""
    from failscope.operators.joins import broadcast_if_small

    f = broadcast_if_small(faults.select("serial_number", "model", "fault_time"))
    hit = (alerts.join(f, ["serial_number", "model"])
           .where(F.datediff("fault_time", "dt").between(0, horizon_days))
           .select("dt", "serial_number", "model").distinct().withColumn("hit", F.lit(1)))
    a = alerts.select("dt", "serial_number", "model").join(hit, ["dt", "serial_number", "model"], "left")
    daily = a.groupBy("dt").agg(F.count("*").alias("alerts"), F.count("hit").alias("hits"))
    total = daily.agg(F.sum("alerts").alias("alerts"), F.sum("hits").alias("hits")).select(
        F.lit(None).cast("date").alias("dt"), "alerts", "hits")
    out = daily.unionByName(total)
    return out.select("dt", F.col("alerts").cast("long"), F.col("hits").cast("long"),
                      F.try_divide(F.col("hits").cast("double"), F.col("alerts")).alias("precision"))


def alert_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many daily top-change alerts name disks that fail within the
    following 30 days, per day and overall."""
    return alert_precision(top_changed_disks_daily(spark, data_dir), common.faults(spark, data_dir))


def _precision_sql() -> str:
    from failscope.plans.sqlparts import FAULTS_SQL

    body = TOP_CHANGED_DISKS_DAILY_SQL.removeprefix("WITH ")
    return f"""WITH {FAULTS_SQL.strip()}, alerts AS (WITH {body}),
hits AS (SELECT a.dt, a.serial_number, a.model,
  EXISTS (SELECT 1 FROM fault_log f WHERE f.serial_number = a.serial_number AND f.model = a.model
          AND datediff('day', a.dt, f.fault_time) BETWEEN 0 AND 30) AS hit FROM alerts a)
SELECT dt, count(*) AS alerts, count(*) FILTER (WHERE hit) AS hits,
  CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS precision FROM hits GROUP BY dt
UNION ALL SELECT NULL, count(*), count(*) FILTER (WHERE hit), CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*)
FROM hits"""


ALERT_PRECISION_REPORT_SQL = _precision_sql()


# ------------------------------------------------------------- alert file
def write_alert_file(spark: SparkSession, data_dir: str, compression: str | None = "gzip") -> DataFrame:
    """Write the daily alerts as a headerless ``manufacturer,model,serial,
    day`` file (and a compressed copy when asked); returns the file read back,
    one row per alert. Rewriting replaces only the days being written."""
    from failscope.operators.alerts import format_alerts
    from failscope.session import run_folder
    from failscope.sources.files import read_alert_file, write_alert_file as write_file

    alerts = format_alerts(top_changed_disks_daily(spark, data_dir))
    out = run_folder(spark, "write_alert_file")
    staged = alerts.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else alerts
    write_file(staged, f"{out}/alerts")
    if compression:
        write_file(staged, f"{out}/alerts_{compression}", compression=compression)
    return read_alert_file(spark, f"{out}/alerts")


WRITE_ALERT_FILE_SQL = "WITH top AS (" + TOP_CHANGED_DISKS_DAILY_SQL + \
    ") SELECT 'A' AS manufacturer, model, serial_number, dt FROM top"


# ---------------------------------------------------------------- resume
def _stored_days(spark: SparkSession, path: str) -> set:
    try:
        return {r[0] for r in spark.read.parquet(path).select("dt").distinct().collect()}
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return set()
        raise


def run_daily_alerts(spark: SparkSession, data_dir: str, path: str, start: _dt.date = CALENDAR.score_start,
                     end: _dt.date = CALENDAR.score_end) -> list:
    """Compute and append the alerts of every feed day in ``[start, end]``
    that is not finished at ``path`` (one partition per day); finished days
    are left untouched, also those without alerts. Returns the days written."""
    from failscope.functions.dates import parse_day
    from failscope.sources.telemetry import raw_days

    done = _stored_days(spark, path)
    feed = raw_days(common.raw_feed(spark, data_dir), start, end)
    days = {r[0] for r in feed.select(parse_day("dt").alias("d")).where(F.col("d").between(start, end))
            .distinct().collect()}
    done |= _stored_days(spark, f"{path}/_finished")
    todo = sorted(days - done)
    if not todo:
        return []
    hist = common.history(spark, data_dir, sources=("log", "feed"),
                          start=todo[0] - _dt.timedelta(days=LOOKBACK_DAYS), end=todo[-1],
                          attributes=[SCORE_METRIC])
    top = top_changed_disks(hist, todo[0], todo[-1]).where(F.col("dt").isin(todo))
    # A day may have no alerts, so finished days are recorded apart from them.
    # Overwriting by day makes it safe to stop between the two writes.
    top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
    spark.createDataFrame([(d,) for d in todo], "dt date").coalesce(1).write.mode("append").parquet(f"{path}/_finished")
    return todo


def resume_daily_alerts(spark: SparkSession, data_dir: str,
                        stopped_after: _dt.date = _dt.date(2025, 9, 12)) -> DataFrame:
    """Restart the day-by-day alert job after a stop: a table holding only
    the first days (as a stopped run leaves it) is completed with the missing
    days; a second run finds nothing to do."""
    from failscope.session import run_folder

    out = run_folder(spark, "resume_daily_alerts")
    first = top_changed_disks_daily(spark, data_dir, end=stopped_after)
    first.write.mode("append").partitionBy("dt").parquet(out)
    run_daily_alerts(spark, data_dir, out)
    again = run_daily_alerts(spark, data_dir, out)
    if again:
        raise RuntimeError(f"second run rewrote days {again}")
    return spark.read.parquet(out).select("dt", "serial_number", "model", "score", "rank")


RESUME_DAILY_ALERTS_SQL = TOP_CHANGED_DISKS_DAILY_SQL
