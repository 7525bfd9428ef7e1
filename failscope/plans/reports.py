"""Fleet reports: data quality, reporting life, failure statistics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.functions.dates import month_start
from failscope.operators.distributions import running_totals
from failscope.operators.joins import broadcast_if_small
from failscope.operators.windows import row_window
from failscope.plans import common
from failscope.plans.sqlparts import (
    CLEAN_ARCHIVE_SQL, DAY_OF_LOG_SQL, FAULTS_SQL, clean_feed_sql, clean_panel_sql, unified_sql, with_ctes,
)
from failscope.presets import ATTRIBUTES, CALENDAR, COUNTERS, PLACEHOLDER_SERIAL
from failscope.session import checkpointed
from failscope.sources.telemetry import ARCHIVE_ATTRIBUTES, accepted_log_rows, archive_rows
from failscope.functions.dates import parse_day

K = ["serial_number", "model"]


def _first_fault(faults: DataFrame) -> DataFrame:
    return faults.groupBy(*K).agg(F.min("fault_time").alias("first_fault"), F.count("*").alias("fault_rows"))


# ---------------------------------------------------------------- precursors
PRECURSOR_METRICS = ["smart_5raw", "smart_197raw", "smart_198raw", "smart_187raw"]


def failure_precursor_profile(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Mean bad-sector attributes of failing disks by days before their first
    fault (0..days), and a baseline row per model over disks that never fail."""
    p = common.panel(spark, data_dir, attributes=PRECURSOR_METRICS)
    ff = broadcast_if_small(_first_fault(common.faults(spark, data_dir)).select(*K, "first_fault"))
    j = p.join(ff, K, "left")
    d = F.datediff("first_fault", "dt")
    j = j.withColumn("days_before", F.when(F.col("first_fault").isNull(), F.lit(None).cast("int")).otherwise(d))
    j = j.where(F.col("first_fault").isNull() | F.col("days_before").between(0, days))
    means = [F.avg(c).alias(f"mean_{c.removeprefix('smart_')}") for c in PRECURSOR_METRICS]
    return j.groupBy("model", "days_before").agg(F.count("*").alias("rows"), *means)


FAILURE_PRECURSOR_PROFILE_SQL = with_ctes(clean_panel_sql(PRECURSOR_METRICS), FAULTS_SQL, """
ff AS (SELECT serial_number, model, min(fault_time) AS f FROM fault_log GROUP BY ALL),
j AS (SELECT p.*, CASE WHEN ff.f IS NULL THEN NULL ELSE datediff('day', p.dt, ff.f) END AS days_before, ff.f
      FROM panel p LEFT JOIN ff USING (serial_number, model))""") + """
SELECT model, CAST(days_before AS INTEGER) AS days_before, count(*) AS rows, avg(smart_5raw) AS mean_5raw,
       avg(smart_197raw) AS mean_197raw, avg(smart_198raw) AS mean_198raw, avg(smart_187raw) AS mean_187raw
FROM j WHERE f IS NULL OR days_before BETWEEN 0 AND 30 GROUP BY model, days_before"""


# ------------------------------------------------------------------ snapshot
SNAPSHOT_METRICS = ["smart_5raw", "smart_197raw", "smart_198raw", "smart_9raw", "smart_194raw"]


def disk_health_snapshot(spark: SparkSession, data_dir: str, day: _dt.date = CALENDAR.snapshot_day) -> DataFrame:
    """Each disk's latest known state as of ``day``: last report day, days of
    silence and the last reported value of key health attributes. One
    aggregation; nothing after ``day`` is read."""
    p = common.panel(spark, data_dir, end=day, attributes=SNAPSHOT_METRICS)
    last = [F.max(F.struct(F.when(F.col(c).isNotNull(), F.col("dt")), F.col(c)))[c].alias(c)
            for c in SNAPSHOT_METRICS]
    g = p.groupBy(*K).agg(F.max("dt").alias("last_dt"), *last)
    return g.select(*K, "last_dt", F.datediff(F.lit(day), "last_dt").alias("days_silent"), *SNAPSHOT_METRICS)


DISK_HEALTH_SNAPSHOT_SQL = with_ctes(clean_panel_sql(SNAPSHOT_METRICS)) + f"""
SELECT serial_number, model, max(dt) AS last_dt,
  CAST(datediff('day', max(dt), DATE '{CALENDAR.snapshot_day}') AS INTEGER) AS days_silent,
  {", ".join(f"arg_max({c}, dt) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in SNAPSHOT_METRICS)}
FROM panel WHERE dt <= DATE '{CALENDAR.snapshot_day}' GROUP BY serial_number, model"""


# ------------------------------------------------------------------ faults
def fault_tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault records and faulted disks per drive model and fault type."""
    f = common.faults(spark, data_dir)
    return f.groupBy("model", "tag").agg(
        F.count("*").alias("fault_rows"), F.count_distinct("serial_number", "model").alias("disks"))


FAULT_TAG_DISTRIBUTION_SQL = with_ctes(FAULTS_SQL) + """
SELECT model, tag, count(*) AS fault_rows, count(DISTINCT serial_number) AS disks FROM fault_log GROUP BY model, tag"""


def faults_without_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault records whose disk appears in no telemetry export, whatever the day."""
    keys = None
    for raw in (common.raw_archive(spark, data_dir), common.raw_log(spark, data_dir), common.raw_feed(spark, data_dir)):
        k = raw.select(F.trim("serial_number").alias("serial_number"), "model")
        keys = k if keys is None else keys.unionByName(k)
    f = common.faults(spark, data_dir)
    return f.join(keys.distinct(), K, "left_anti").select("serial_number", "model", "fault_time", "tag")


FAULTS_WITHOUT_TELEMETRY_SQL = with_ctes(FAULTS_SQL, """
keys AS (SELECT trim(serial_number) AS serial_number, model FROM smart_archive
         UNION SELECT trim(serial_number), model FROM smart_log
         UNION SELECT trim(serial_number), model FROM smart_feed)""") + """
SELECT f.serial_number, f.model, f.fault_time, f.tag FROM fault_log f
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.serial_number = f.serial_number AND k.model = f.model)"""


# ------------------------------------------------------------ fleet summary
def daily_fleet_summary(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Per day and model: reporting disks, disks failing that day (reporting
    or not) and reporting disks due to fail within the horizon."""
    p = common.panel(spark, data_dir, attributes=[]).select(*K, "dt")
    f = common.faults(spark, data_dir)
    disks = p.groupBy("dt", "model").agg(F.count("*").alias("disks"))
    fails = f.groupBy(F.col("fault_time").alias("dt"), "model").agg(
        F.count_distinct("serial_number").alias("failures"))
    fk = broadcast_if_small(f.select(*K, "fault_time"))
    soon = (p.join(fk, K).where(F.datediff("fault_time", "dt").between(0, horizon_days))
            .select("dt", *K).distinct().groupBy("dt", "model").agg(F.count("*").alias("soon_failing")))
    out = disks.join(fails, ["dt", "model"], "left").join(soon, ["dt", "model"], "left")
    return out.select("dt", "model", "disks", F.coalesce("failures", F.lit(0)).alias("failures"),
                      F.coalesce("soon_failing", F.lit(0)).alias("soon_failing"))


DAILY_FLEET_SUMMARY_SQL = with_ctes(clean_panel_sql([]), FAULTS_SQL) + """
SELECT dt, model, count(*) AS disks,
  (SELECT count(DISTINCT serial_number) FROM fault_log f WHERE f.fault_time = g.dt AND f.model = g.model) AS failures,
  (SELECT count(DISTINCT p.serial_number) FROM panel p JOIN fault_log f USING (serial_number, model)
    WHERE p.dt = g.dt AND p.model = g.model AND datediff('day', p.dt, f.fault_time) BETWEEN 0 AND 30) AS soon_failing
FROM panel g GROUP BY dt, model"""


def fault_rate_by_model_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized failure rate per model and month: faulted disks that report
    in the month with a fault in the month, over disk-days, times 365."""
    p = common.panel(spark, data_dir, attributes=[]).select(*K, "dt").withColumn("month", month_start("dt"))
    f = common.faults(spark, data_dir).select(*K, month_start("fault_time").alias("month")).distinct()
    agg = p.groupBy("model", "month").agg(F.count("*").alias("disk_days"),
                                          F.count_distinct("serial_number").alias("disks"))
    failed = (p.select(*K, "month").distinct().join(broadcast_if_small(f), [*K, "month"], "left_semi")
              .groupBy("model", "month").agg(F.count("*").alias("failed_disks")))
    out = agg.join(failed, ["model", "month"], "left").withColumn("failed_disks", F.coalesce("failed_disks", F.lit(0)))
    return out.select("model", "month", "disk_days", "disks", "failed_disks",
                      (F.col("failed_disks") / F.col("disk_days") * 365).cast("double").alias("afr"))


FAULT_RATE_BY_MODEL_MONTH_SQL = with_ctes(clean_panel_sql([]), FAULTS_SQL, """
pm AS (SELECT serial_number, model, date_trunc('month', dt)::DATE AS month FROM panel),
fm AS (SELECT DISTINCT serial_number, model, date_trunc('month', fault_time)::DATE AS month FROM fault_log),
fd AS (SELECT model, month, count(*) AS failed_disks FROM (SELECT DISTINCT * FROM pm) x
       WHERE EXISTS (SELECT 1 FROM fm WHERE fm.serial_number = x.serial_number AND fm.model = x.model
                     AND fm.month = x.month) GROUP BY ALL)""") + """
SELECT model, month, count(*) AS disk_days, count(DISTINCT serial_number) AS disks,
  coalesce(max(fd.failed_disks), 0) AS failed_disks,
  CAST(coalesce(max(fd.failed_disks), 0) AS DOUBLE) / count(*) * 365 AS afr
FROM pm LEFT JOIN fd USING (model, month) GROUP BY model, month"""


# --------------------------------------------------------------- lifespans
def disk_lifespan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each disk's reporting life over the unified history: span, days
    reported and missing, first fault and days reported after it."""
    h = common.history(spark, data_dir, attributes=[]).select(*K, "dt")
    ff = broadcast_if_small(_first_fault(common.faults(spark, data_dir)))
    j = h.join(ff, K, "left")
    g = j.groupBy(*K).agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count("*").alias("days_reported"),
        F.first("first_fault").alias("first_fault"), F.first("fault_rows").alias("fault_rows"),
        F.sum(F.when(F.col("dt") > F.col("first_fault"), 1).otherwise(0)).alias("after"))
    has = F.col("first_fault").isNotNull()
    return g.select(
        *K, "first_dt", "last_dt", F.col("days_reported").cast("int").alias("days_reported"),
        (F.datediff("last_dt", "first_dt") + 1 - F.col("days_reported")).cast("int").alias("days_missing"),
        "first_fault", F.coalesce("fault_rows", F.lit(0)).cast("int").alias("fault_rows"),
        F.when(has, F.datediff("first_fault", "first_dt")).alias("days_to_fault"),
        F.when(has, F.col("after")).cast("int").alias("days_after_fault"))


DISK_LIFESPAN_SUMMARY_SQL = with_ctes(
    CLEAN_ARCHIVE_SQL, clean_panel_sql([]), clean_feed_sql([]), unified_sql(["archive", "log", "feed"], []),
    FAULTS_SQL, """
ff AS (SELECT serial_number, model, min(fault_time) AS first_fault, count(*) AS fault_rows FROM fault_log GROUP BY ALL)""") + """
SELECT h.serial_number, h.model, min(dt) AS first_dt, max(dt) AS last_dt, CAST(count(*) AS INTEGER) AS days_reported,
  CAST(datediff('day', min(dt), max(dt)) + 1 - count(*) AS INTEGER) AS days_missing,
  any_value(first_fault) AS first_fault, CAST(coalesce(any_value(fault_rows), 0) AS INTEGER) AS fault_rows,
  CAST(datediff('day', min(dt), any_value(first_fault)) AS INTEGER) AS days_to_fault,
  CAST(CASE WHEN any_value(first_fault) IS NOT NULL THEN sum(CASE WHEN dt > first_fault THEN 1 ELSE 0 END) END
       AS INTEGER) AS days_after_fault
FROM history h LEFT JOIN ff USING (serial_number, model) GROUP BY h.serial_number, h.model"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of missing days inside each disk's reporting life."""
    p = common.panel(spark, data_dir, attributes=[]).select(*K, "dt")
    prev = F.lag("dt").over(row_window())
    g = p.select(*K, prev.alias("d1"), F.col("dt").alias("d2")).where(F.datediff("d2", "d1") > 1)
    return g.select(*K, F.date_add("d1", 1).alias("gap_start"), F.date_sub("d2", 1).alias("gap_end"),
                    (F.datediff("d2", "d1") - 1).alias("gap_days"))


REPORTING_GAPS_SQL = with_ctes(clean_panel_sql([]), """
g AS (SELECT serial_number, model, lag(dt) OVER (PARTITION BY serial_number, model ORDER BY dt) AS d1, dt AS d2
      FROM panel)""") + """
SELECT serial_number, model, CAST(d1 + 1 AS DATE) AS gap_start, CAST(d2 - 1 AS DATE) AS gap_end,
  CAST(datediff('day', d1, d2) - 1 AS INTEGER) AS gap_days FROM g WHERE datediff('day', d1, d2) > 1"""


# ------------------------------------------------------------ data quality
def _delay_hours(ts: str, day: str):
    return F.expr(f"timestampdiff(MICROSECOND, CAST({day} AS TIMESTAMP_NTZ), {ts})") / 3.6e9


def _is_late(ts: str, day: str):
    return F.col(ts) >= F.date_add(F.col(day), 1).cast("timestamp_ntz")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day: readings, readings that arrived after their day,
    and the longest delay in hours."""
    log = accepted_log_rows(common.raw_log(spark, data_dir), []).select(
        F.lit("log").alias("source"), "dt", "collected_at")
    feed_raw = common.raw_feed(spark, data_dir)
    feed = (feed_raw.select("record_id", parse_day("dt").alias("dt"), "collected_at").where(F.col("dt").isNotNull())
            .groupBy("record_id").agg(F.min(F.struct("collected_at", "dt")).alias("r"))
            .select(F.lit("feed").alias("source"), "r.dt", "r.collected_at"))
    rows = log.unionByName(feed)
    return rows.groupBy("source", "dt").agg(
        F.count("*").alias("rows"), F.count_if(_is_late("collected_at", "dt")).alias("late_rows"),
        F.max(_delay_hours("collected_at", "dt")).alias("max_delay_hours"))


LATE_ARRIVAL_REPORT_SQL = with_ctes(clean_panel_sql([]), clean_feed_sql([]), """
r AS (SELECT 'log' AS source, dt, collected_at FROM log_ok
      UNION ALL SELECT 'feed', dt, collected_at FROM (SELECT DISTINCT record_id, dt, collected_at FROM feed_ok))""") + """
SELECT source, dt, count(*) AS rows, count(*) FILTER (WHERE collected_at >= CAST(dt + 1 AS TIMESTAMP)) AS late_rows,
  max(epoch_us(collected_at) - epoch_us(CAST(dt AS TIMESTAMP))) / 3.6e9 AS max_delay_hours
FROM r GROUP BY source, dt"""


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dirty the raw log is per reading day: volume, disks, exact repeats,
    disks with conflicting readings, late arrivals. Rows without a valid day
    form one group with a null day."""
    raw = common.raw_log(spark, data_dir)
    rows = raw.select(F.trim("serial_number").alias("serial_number"), "model", parse_day("dt").alias("dt"),
                      *[c for c in raw.columns if c not in ("serial_number", "model", "dt")])
    late = F.when(F.col("dt").isNull(), 0).when(_is_late("collected_at", "dt"), 1).otherwise(0)
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"), F.sum(late).alias("late"))
    per_key = distinct.groupBy("dt", *K).agg(F.sum("n").alias("n"), F.count("*").alias("d"),
                                             F.sum("late").alias("late"))
    return per_key.groupBy("dt").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_disks"),
        (F.sum("n") - F.sum("d")).alias("exact_repeats"), F.count_if(F.col("d") >= 2).alias("conflicting_days"),
        F.sum("late").alias("late_rows"))


def _quality_sql() -> str:
    cols = ", ".join(["manufacturer", "collected_at", *ATTRIBUTES])
    return f"""
WITH r AS (SELECT trim(serial_number) AS serial_number, model, {DAY_OF_LOG_SQL} AS dt, {cols} FROM smart_log),
d AS (SELECT serial_number, model, dt, {cols}, count(*) AS n FROM r GROUP BY ALL),
k AS (SELECT dt, serial_number, model, sum(n) AS n, count(*) AS d,
        sum(CASE WHEN dt IS NOT NULL AND collected_at >= CAST(dt + 1 AS TIMESTAMP) THEN n ELSE 0 END) AS late
      FROM d GROUP BY dt, serial_number, model)
SELECT dt, sum(n) AS rows, count(*) AS distinct_disks, sum(n) - sum(d) AS exact_repeats,
  count(*) FILTER (WHERE d >= 2) AS conflicting_days, sum(late) AS late_rows FROM k GROUP BY dt"""


TELEMETRY_QUALITY_REPORT_SQL = _quality_sql()


def shared_serial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that carry several distinct readings on some day (such as the
    placeholder serial), with their share of all distinct readings."""
    rows = accepted_log_rows(common.raw_log(spark, data_dir)).distinct()
    per_day = rows.groupBy(*K, "dt").agg(F.count("*").alias("n"))
    per_key = per_day.groupBy(*K).agg(F.sum("n").alias("rows"), F.count("*").alias("days"),
                                      F.count_if(F.col("n") >= 2).alias("busy_days"),
                                      F.max("n").alias("max_rows_per_day"))
    total = per_key.agg(F.sum("rows")).first()[0] or 0
    return per_key.where(F.col("busy_days") >= 1).select(
        *K, "rows", "days", "busy_days", "max_rows_per_day",
        F.try_divide(F.col("rows").cast("double"), F.lit(float(total))).alias("row_share"))


SHARED_SERIAL_REPORT_SQL = with_ctes(clean_panel_sql(), """
d AS (SELECT DISTINCT * FROM log_ok),
pd AS (SELECT serial_number, model, dt, count(*) AS n FROM d GROUP BY ALL),
pk AS (SELECT serial_number, model, sum(n) AS rows, count(*) AS days, count(*) FILTER (WHERE n >= 2) AS busy_days,
         max(n) AS max_rows_per_day FROM pd GROUP BY ALL)""") + """
SELECT serial_number, model, rows, days, busy_days, max_rows_per_day,
  CAST(rows AS DOUBLE) / (SELECT sum(rows) FROM pk) AS row_share FROM pk WHERE busy_days >= 1"""


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings where a cumulative counter went below its last earlier value
    (glitches, resets, or several disks sharing one serial)."""
    p = common.panel(spark, data_dir, attributes=COUNTERS)
    run = row_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = []
    for c in COUNTERS:
        last += [F.last(c, ignorenulls=True).over(run).alias(f"{c}__v"),
                 F.last(F.when(F.col(c).isNotNull(), F.col("dt")), ignorenulls=True).over(run).alias(f"{c}__d")]
    # The last value before a reading is the previous reading's running last.
    w = row_window()
    prev = []
    for c in COUNTERS:
        prev += [F.lag(f"{c}__v").over(w).alias(f"{c}__pv"), F.lag(f"{c}__d").over(w).alias(f"{c}__pd")]
    x = p.select(*K, "dt", *COUNTERS, *last).select(*K, "dt", *COUNTERS, *prev)
    items = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value"),
                               F.col(f"{c}__pv").alias("previous_value"), F.col(f"{c}__pd").alias("previous_dt"))
                      for c in COUNTERS])
    e = x.select(*K, "dt", F.explode(items).alias("e")).select(*K, "dt", "e.*")
    return e.where(F.col("value") < F.col("previous_value"))


def _regressions_sql() -> str:
    parts = []
    for c in COUNTERS:
        parts.append(f"""SELECT serial_number, model, dt, '{c}' AS counter, {c} AS value,
  last_value({c} IGNORE NULLS) OVER w AS previous_value,
  last_value(CASE WHEN {c} IS NOT NULL THEN dt END IGNORE NULLS) OVER w AS previous_dt
FROM panel WINDOW w AS (PARTITION BY serial_number, model ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")
    return with_ctes(clean_panel_sql(COUNTERS)) + " SELECT * FROM (" + " UNION ALL ".join(parts) + \
        ") WHERE value < previous_value"


COUNTER_REGRESSIONS_SQL = _regressions_sql()


SALTS = 64


def archive_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute on which a distinct archive row disagrees with the log
    panel for the same disk and day (null equals null, NaN counts as null)."""
    attrs = ARCHIVE_ATTRIBUTES
    a = archive_rows(common.raw_archive(spark, data_dir), attrs).select(*K, "dt", *attrs).distinct()
    # Many devices share the placeholder serial, so its days are spread over
    # several tasks; the one log row of such a day is repeated for each.
    shared = F.col("serial_number") == PLACEHOLDER_SERIAL
    a = checkpointed(a.withColumn("_salt", F.when(shared, F.pmod(F.xxhash64(*attrs), F.lit(SALTS))).otherwise(0).cast("int")))
    lo, hi = a.agg(F.min("dt"), F.max("dt")).first()
    p = common.panel(spark, data_dir, start=lo, end=hi, attributes=attrs)
    lg = p.select(*K, "dt", *[F.col(c).alias(f"{c}__log") for c in attrs])
    salts = F.sequence(F.lit(0), F.when(shared, SALTS - 1).otherwise(0))
    j = a.join(lg.withColumn("_salt", F.explode(salts)), [*K, "dt", "_salt"])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("archive_value"),
                               F.col(f"{c}__log").alias("log_value")) for c in attrs])
    e = j.select(*K, "dt", F.explode(items).alias("e")).select(*K, "dt", "e.*")
    return e.where(~F.col("archive_value").eqNullSafe(F.col("log_value")))


def _reconcile_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT serial_number, model, dt, '{c}' AS column_name, a_{c} AS archive_value, l_{c} AS log_value FROM j "
        f"WHERE a_{c} IS DISTINCT FROM l_{c}" for c in ARCHIVE_ATTRIBUTES)
    sel_a = ", ".join(f"{c} AS a_{c}" for c in ARCHIVE_ATTRIBUTES)
    sel_l = ", ".join(f"{c} AS l_{c}" for c in ARCHIVE_ATTRIBUTES)
    return with_ctes(CLEAN_ARCHIVE_SQL, clean_panel_sql(ARCHIVE_ATTRIBUTES), f"""
a AS (SELECT DISTINCT serial_number, model, dt, {sel_a} FROM archive_ok),
l AS (SELECT serial_number, model, dt, {sel_l} FROM panel),
j AS (SELECT * FROM a JOIN l USING (serial_number, model, dt))""") + " " + parts


ARCHIVE_LOG_RECONCILE_SQL = _reconcile_sql()


# -------------------------------------------------------------- approximate
def approx_daily_distinct_disks(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting serials per day and model straight from
    the raw log (HyperLogLog++, merged map-side; no exact distinct shuffle)."""
    rows = accepted_log_rows(common.raw_log(spark, data_dir), [])
    return rows.groupBy("dt", "model").agg(F.approx_count_distinct("serial_number", rsd).alias("approx_disks"))


APPROX_DAILY_DISTINCT_DISKS_SQL = with_ctes(clean_panel_sql([])) + """
SELECT dt, model, count(DISTINCT serial_number) AS approx_disks FROM log_ok GROUP BY dt, model"""

QUANTILE_METRICS = ["smart_194raw", "smart_9raw"]


def approx_metric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Monthly median, 90th and 99th percentile of temperature and power-on
    hours per model, from mergeable quantile summaries (rank error about
    1/accuracy)."""
    p = common.panel(spark, data_dir, attributes=QUANTILE_METRICS)
    items = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("v")) for c in QUANTILE_METRICS])
    e = p.select("model", month_start("dt").alias("month"), F.explode(items).alias("e")).select(
        "model", "month", "e.*")
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    g = e.groupBy("model", "month", "metric").agg(q.alias("q"))
    return g.select("model", "month", "metric", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99"))


# ---------------------------------------------------------------- survival
def survival_curve(disks: DataFrame) -> DataFrame:
    """Share of each model's disks that survives to each age, from disks
    watched for part of their life only.

    ``disks`` has one row per disk: ``model``, the ages ``entry`` and ``exit``
    between which it was watched, and whether it ``failed`` at ``exit``. A disk
    counts as at risk from entry to exit, so neither late entry nor an end of
    watching without a fault shifts the curve. One row per age at which a disk
    fails. Ages are counted first and summed up in ranges, in parallel.
    """
    ends = disks.select("model", F.explode(F.array(
        F.struct(F.col("entry").alias("age_hours"), F.lit(True).alias("enters"), F.lit(False).alias("fails")),
        F.struct(F.col("exit").alias("age_hours"), F.lit(False).alias("enters"), F.col("failed").alias("fails")))).alias("_end")).select("model", "_end.*")
    ages = checkpointed(ends.groupBy("model", "age_hours").agg(
        F.count_if("enters").alias("entered"), F.count_if(~F.col("enters")).alias("left"), F.count_if("fails").alias("failures")).withColumn("leaving", F.col("left")))
    summed = running_totals(ages, ["model"], "age_hours", ["entered", "left"]).where("failures > 0")
    # A product is a sum of logarithms; nobody surviving an age ends the curve at 0.
    steps = summed.withColumn("at_risk", F.col("entered") - F.col("left") + F.col("leaving")).select(
        "model", "age_hours", "failures", "at_risk", (F.col("failures") == F.col("at_risk")).cast("long").alias("over"),
        F.when(F.col("failures") < F.col("at_risk"), F.log1p(-F.col("failures") / F.col("at_risk"))).otherwise(0.0).alias("survival"))
    curve = running_totals(checkpointed(steps), ["model"], "age_hours", ["over", "survival"])
    return curve.select("model", "age_hours", "failures", "at_risk", F.when(F.col("over") > 0, 0.0).otherwise(F.exp("survival")).alias("survival"))


def watched_ages(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Power-on hours at which each disk was first and last seen up to the day
    of its first fault, and whether it had one.

    Readings are reduced to one row per disk and day before they meet the
    faults, so a serial that many disks share stays small.
    """
    daily = readings.where((F.col("smart_9raw") > 0) & ~F.isnan("smart_9raw")).groupBy(*K, "dt").agg(
        F.min("smart_9raw").alias("_least"), F.max("smart_9raw").alias("_most"))
    first = broadcast_if_small(_first_fault(faults).select(*K, "first_fault"))
    watched = daily.join(first, K, "left").where("first_fault is null or dt <= first_fault")
    return watched.groupBy(*K).agg(F.min("_least").alias("entry"), F.max("_most").alias("exit"), F.max(F.col("first_fault").isNotNull()).alias("failed"))


def disk_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of disks that survives to each age in power-on hours, per drive
    model, from all exports and the fault log."""
    used = ["smart_9raw"]
    parts = [archive_rows(common.raw_archive(spark, data_dir), used), accepted_log_rows(common.raw_log(spark, data_dir), used),
             accepted_log_rows(common.raw_feed(spark, data_dir), used)]
    readings = [p.select(*K, "dt", *used) for p in parts]
    return survival_curve(watched_ages(readings[0].unionByName(readings[1]).unionByName(readings[2]), common.faults(spark, data_dir)))


DISK_SURVIVAL_CURVE_SQL = with_ctes(CLEAN_ARCHIVE_SQL, clean_panel_sql(), clean_feed_sql(), FAULTS_SQL) + """,
r AS (SELECT serial_number, model, dt, smart_9raw AS age FROM archive_ok
      UNION ALL SELECT serial_number, model, dt, smart_9raw FROM log_ok
      UNION ALL SELECT serial_number, model, dt, smart_9raw FROM feed_ok),
ff AS (SELECT serial_number, model, min(fault_time) AS first_fault FROM fault_log GROUP BY ALL),
d AS (SELECT r.serial_number, r.model, min(age) AS entry, max(age) AS last_age, bool_or(first_fault IS NOT NULL) AS failed
      FROM r LEFT JOIN ff ON r.serial_number = ff.serial_number AND r.model = ff.model
      WHERE age > 0 AND (first_fault IS NULL OR dt <= first_fault) GROUP BY r.serial_number, r.model),
e AS (SELECT model, last_age AS age_hours, count(*) AS failures FROM d WHERE failed GROUP BY ALL),
n AS (SELECT e.model, age_hours, failures, count(*) AS at_risk FROM e JOIN d ON e.model = d.model AND age_hours BETWEEN entry AND last_age GROUP BY ALL)
SELECT model, age_hours, failures, at_risk,
  product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY age_hours) AS survival FROM n"""
