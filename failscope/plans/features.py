"""Feature jobs: change features, usage ratios and trailing-window tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.functions.dates import month_start
from failscope.operators.change import USAGE_COLUMNS, change_features as change_op, usage_ratios
from failscope.operators.history import history_features
from failscope.operators.labels import fill_missing, label_horizon
from failscope.operators.windows import delta_ratio as delta_ratio_op
from failscope.plans import common
from failscope.plans.ingest import _first_seen_rows, _first_seen_sql
from failscope.operators.aggregates import column_profile, first_seen
from failscope.plans.sqlparts import (
    FAULTS_SQL, clean_feed_sql, clean_panel_sql, unified_sql, with_ctes,
)
from failscope.presets import (
    ATTRIBUTES, CALENDAR, DEVIATION_METRICS, LOOKBACK_DAYS, MONTH_WINDOW, NOT_INPUTS, TRAILING_AGGS,
    TRAILING_WINDOWS, USABLE,
)
from failscope.session import checkpointed, run_folder
from failscope.sources.files import write_by_day
from failscope.sources.tables import read_keyed, replace_keys, write_keyed
from failscope.sources.telemetry import table_path

K = ["serial_number", "model"]
USAGE_INPUTS = ["smart_5raw", "smart_9raw", "smart_12raw", "smart_197raw", "smart_198raw",
                "smart_241raw", "smart_242raw"]
TRAILING_METRICS = [c for c, _ in TRAILING_AGGS]
# Base metrics of the trailing-window table, in stored column order.
HISTORY_BASE = [c for c in ATTRIBUTES if c in TRAILING_METRICS]


def _days(start, end, back: int = 0):
    return (start - _dt.timedelta(days=back) if start else None), end


# ----------------------------------------------------------- change features
def change_features(spark: SparkSession, data_dir: str, start: _dt.date | None = None,
                    end: _dt.date | None = None, metrics: Sequence[str] = USABLE,
                    lookback_days: int | None = None) -> DataFrame:
    """Per disk-day and usable attribute: forward-filled value, lag (last
    earlier value), change and change rate capped at 1, over ``[start, end]``
    (default: the whole log). Lags restart at ``start``."""
    p = common.panel(spark, data_dir, start, end, attributes=metrics)
    return change_op(p, metrics, lookback_days=lookback_days)


def usage_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector counts, I/O volume and per-day / per-start usage ratios from the
    forward-filled counters of every clean reading."""
    p = common.panel(spark, data_dir, attributes=USAGE_INPUTS)
    ch = change_op(p, USAGE_INPUTS).select(*K, "dt", *USAGE_INPUTS)
    return usage_ratios(ch).select(*K, "dt", "smart_9raw", *USAGE_COLUMNS)


def _usage_sql() -> str:
    fill = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY serial_number, model ORDER BY dt "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in USAGE_INPUTS)
    return with_ctes(clean_panel_sql(USAGE_INPUTS), f"f AS (SELECT serial_number, model, dt, {fill} FROM panel)",
                     """u AS (SELECT *, smart_9raw / 24 AS h, smart_241raw + smart_242raw AS io FROM f)""") + """
SELECT serial_number, model, dt, h AS smart_9raw, smart_5raw - smart_197raw AS remap_cnt,
  smart_197raw + smart_198raw AS bad_sector_cnt, io AS io_total,
  CASE WHEN h <> 0 THEN io / h END AS io_avg,
  CASE WHEN smart_12raw = 0 THEN (CASE WHEN io <> 0 THEN -1.0 END) ELSE io / smart_12raw END AS io_avg_start,
  CASE WHEN smart_12raw = 0 THEN (CASE WHEN h <> 0 THEN -1.0 END) ELSE h / smart_12raw END AS time_per_start
FROM u"""


USAGE_RATIO_FEATURES_SQL = _usage_sql()


def delta_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute change over the previous change of the same disk, as a
    signed ratio, for every change-feature row."""
    return delta_ratio_op(change_features(spark, data_dir), USABLE)


def _delta_sql() -> str:
    w = "PARTITION BY serial_number, model ORDER BY dt"
    diffs = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - "
        f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {c}"
        for c in USABLE)
    ratios = ", ".join(
        f"CASE WHEN lag({c}) OVER ({w}) <> 0 THEN {c} / lag({c}) OVER ({w}) END AS {c}_delta_ratio" for c in USABLE)
    return with_ctes(clean_panel_sql(USABLE), f"d AS (SELECT serial_number, model, dt, {diffs} FROM panel)") + \
        f" SELECT serial_number, model, dt, {ratios} FROM d"


DELTA_RATIO_SQL = _delta_sql()


# ------------------------------------------------------ trailing-window table
def history_columns(hist: DataFrame, absolute: bool = False, base: Sequence[str] = HISTORY_BASE) -> DataFrame:
    """Trailing statistics and deviations of the preset metrics, after the ``base`` metrics themselves."""
    return history_features(hist, TRAILING_AGGS, DEVIATION_METRICS, base, absolute=absolute)


def history_rows(spark: SparkSession, data_dir: str, start: _dt.date, end: _dt.date,
                 absolute: bool = False, base: Sequence[str] = HISTORY_BASE) -> DataFrame:
    """Unlabelled trailing-window features of every log disk-day in ``[start, end]``."""
    p = common.panel(spark, data_dir, start - _dt.timedelta(days=MONTH_WINDOW), end, attributes=base)
    return history_columns(p, absolute, base).where(F.col("dt").between(start, end))


def history_feature_table(spark: SparkSession, data_dir: str, start: _dt.date = CALENDAR.history_start,
                          end: _dt.date = CALENDAR.history_end, horizon_days: int = 30) -> DataFrame:
    """Point-in-time trailing-window features for every disk and day of
    ``[start, end]`` (statistics over the previous 1-30 days, never the day
    itself), labelled against the fault log and stored partitioned by day.

    Only the month before ``start`` through ``end`` is read; all frames share
    one shuffle on the disk key. Features are computed before the label join,
    so a disk with several faults repeats identical features per fault.
    """
    feats = history_rows(spark, data_dir, start, end)
    labelled = label_horizon(feats, common.faults(spark, data_dir), horizon_days)
    out = run_folder(spark, "history_feature_table")
    write_by_day(labelled, out)
    stored = spark.read.parquet(out)
    return stored.select(*labelled.columns)


def _trailing_sql(src: str, absolute: bool = False, metrics: Sequence[str] = HISTORY_BASE) -> str:
    w = "PARTITION BY serial_number, model ORDER BY dn"
    fn = {"mean": "avg", "max": "max"}
    cols = []
    for c, aggs in TRAILING_AGGS:
        cols += [f"{fn[a]}({c}) OVER ({w} RANGE BETWEEN {MONTH_WINDOW} PRECEDING AND 1 PRECEDING) AS {c}_{a}"
                 for a in aggs]
        cols.append(f"avg({c}) OVER ({w} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS {c}_1_days")
        for n in TRAILING_WINDOWS:
            cols += [f"{fn[a]}({c}) OVER ({w} RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {c}_{a}_{n}_days"
                     for a in aggs]
    devs = []
    for c in DEVIATION_METRICS:
        pairs = [("1_days_diff", f"{c}_1_days")] + [(f"{n}_days_diff", f"{c}_mean_{n}_days") for n in TRAILING_WINDOWS]
        pairs.append(("recent_month_diff", f"{c}_mean"))
        for name, ref in pairs:
            e = f"{c} - {ref}"
            if absolute and name in ("1_days_diff", "5_days_diff", "15_days_diff", "recent_month_diff"):
                e = f"abs({e})"
            devs.append(f"{e} AS {c}_{name}")
    base = ", ".join(metrics)
    return (f"s AS (SELECT serial_number, model, dt, {base}, {', '.join(cols)} FROM "
            f"(SELECT *, datediff('day', DATE '1970-01-01', dt) AS dn FROM {src})), "
            f"t AS (SELECT *, {', '.join(devs)} FROM s)")


def absolute_deviation_features(spark: SparkSession, data_dir: str, start: _dt.date = CALENDAR.history_start,
                                end: _dt.date = CALENDAR.history_end) -> DataFrame:
    """The optional absolute-value variant of the history deviations: the
    magnitude of each deviation metric, and its 1, 5, 15 and 30-day
    deviations as magnitudes (3 and 7 stay signed)."""
    rows = history_rows(spark, data_dir, start, end, absolute=True)
    cols = []
    for c in DEVIATION_METRICS:
        cols.append(F.abs(c).alias(f"abs_{c}"))
        cols += [F.col(f"{c}_{n}") for n in ["1_days_diff", *[f"{d}_days_diff" for d in TRAILING_WINDOWS],
                                              "recent_month_diff"]]
    return rows.select(*K, "dt", *cols)


def _absolute_sql() -> str:
    cols = []
    for c in DEVIATION_METRICS:
        cols.append(f"abs({c}) AS abs_{c}")
        cols += [f"{c}_{n}" for n in ["1_days_diff", *[f"{d}_days_diff" for d in TRAILING_WINDOWS],
                                      "recent_month_diff"]]
    lo, hi = CALENDAR.history_start, CALENDAR.history_end
    return with_ctes(clean_panel_sql(HISTORY_BASE), _trailing_sql("panel", absolute=True)) + \
        f" SELECT serial_number, model, dt, {', '.join(cols)} FROM t WHERE dt BETWEEN DATE '{lo}' AND DATE '{hi}'"


ABSOLUTE_DEVIATION_FEATURES_SQL = _absolute_sql()


def _scoring_history(spark: SparkSession, data_dir: str, start: _dt.date, end: _dt.date, back: int,
                     attributes: Sequence[str]) -> DataFrame:
    """Log and feed history from ``back`` days before ``start`` to ``end``,
    restricted to disks reporting on some day of ``[start, end]``."""
    h = common.history(spark, data_dir, sources=("log", "feed"), start=start - _dt.timedelta(days=back),
                       end=end, attributes=attributes)
    active = h.where(F.col("dt").between(start, end)).select(*K).distinct()
    return h.join(active, K, "left_semi")


def history_features_for_scoring(spark: SparkSession, data_dir: str, start: _dt.date = CALENDAR.score_start,
                                 end: _dt.date = CALENDAR.score_end) -> DataFrame:
    """Trailing-window features of the disks reporting on each scoring day,
    from the month of history before it and the live feed; no labels."""
    h = _scoring_history(spark, data_dir, start, end, MONTH_WINDOW, HISTORY_BASE)
    return history_columns(h).where(F.col("dt").between(start, end))


HISTORY_FEATURES_FOR_SCORING_SQL = with_ctes(
    clean_panel_sql(HISTORY_BASE), clean_feed_sql(HISTORY_BASE), unified_sql(["log", "feed"], HISTORY_BASE),
    _trailing_sql("history")) + \
    f" SELECT * FROM t WHERE dt BETWEEN DATE '{CALENDAR.score_start}' AND DATE '{CALENDAR.score_end}'"


def threshold_first_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Model-2 disks whose remapped-sector count rises above its mean of the
    previous week (a stand-in score), first alert per disk only."""
    from failscope.operators.alerts import first_alert_per_entity, format_alerts, threshold_alerts

    feats = history_features_for_scoring(spark, data_dir)
    scored = feats.select(*K, "dt", (F.col("smart_5raw") - F.col("smart_5raw_mean_7_days")).alias("score"))
    first = first_alert_per_entity(threshold_alerts(scored, threshold, segment={"model": 2}))
    return format_alerts(first).join(first.select(*K, "dt", "score"), [*K, "dt"]).select(
        "manufacturer", "model", "serial_number", "dt", "score")


THRESHOLD_FIRST_ALERTS_SQL = with_ctes(
    clean_panel_sql(["smart_5raw"]), clean_feed_sql(["smart_5raw"]), unified_sql(["log", "feed"], ["smart_5raw"]),
    """s AS (SELECT serial_number, model, dt, smart_5raw - avg(smart_5raw) OVER (PARTITION BY serial_number, model
        ORDER BY datediff('day', DATE '1970-01-01', dt) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS score
      FROM history)""") + f"""
SELECT 'A' AS manufacturer, model, serial_number, dt, score FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number, model ORDER BY dt) AS rn FROM s
  WHERE model = 2 AND score > 0 AND dt BETWEEN DATE '{CALENDAR.score_start}' AND DATE '{CALENDAR.score_end}')
WHERE rn = 1"""


# ---------------------------------------------------------------- disk age
def disk_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading with the first day its disk was seen in any export
    and its age in days."""
    fs = first_seen(_first_seen_rows(spark, data_dir, ("archive", "log", "feed")))
    p = common.panel(spark, data_dir, attributes=[]).select(*K, "dt")
    j = p.join(fs, K, "left")
    return j.select(*K, "dt", "first_time", F.datediff("dt", "first_time").alias("time_to_first"))


DISK_AGE_FEATURES_SQL = _first_seen_sql(["archive", "log", "feed"]).replace(
    " SELECT serial_number, model, min(dt) AS first_time FROM (",
    ", fs AS (SELECT serial_number, model, min(dt) AS first_time FROM (", 1) + """ )
SELECT p.serial_number, p.model, p.dt, fs.first_time, CAST(datediff('day', fs.first_time, p.dt) AS INTEGER)
  AS time_to_first FROM panel p LEFT JOIN fs USING (serial_number, model)"""


# --------------------------------------------------------- scoring matrix
def scoring_rows(hist: DataFrame, start: _dt.date, end: _dt.date, lookback_days: int = LOOKBACK_DAYS,
                 metrics: Sequence[str] = USABLE) -> DataFrame:
    """Model inputs for every reading on ``[start, end]``: change features
    seeing only ``lookback_days`` back, usage ratios, missing as -1."""
    ch = change_op(hist, metrics, lookback_days=lookback_days)
    feats = usage_ratios(ch).where(F.col("dt").between(start, end))
    names = [c for c in feats.columns if c not in ("serial_number", "dt")]
    return fill_missing(feats, names)


def scoring_feature_matrix(spark: SparkSession, data_dir: str, start: _dt.date = CALENDAR.score_start,
                           end: _dt.date = CALENDAR.score_end, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Model inputs for each scoring day's reporting disks: change features
    with a 21-day look-back over the log and the feed, usage ratios, -1 fill."""
    h = _scoring_history(spark, data_dir, start, end, lookback_days, USABLE)
    return scoring_rows(h, start, end, lookback_days)


# ------------------------------------------------------------ period stats
PERIOD_METRICS = ["smart_5raw", "smart_194raw", "smart_197raw"]


def disk_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and sample standard deviation of selected attributes per
    disk and calendar month, skipping nulls."""
    p = common.panel(spark, data_dir, attributes=PERIOD_METRICS)
    aggs = []
    for c in PERIOD_METRICS:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.max(c).alias(f"{c}_max"), F.stddev_samp(c).alias(f"{c}_std")]
    return p.groupBy(*K, month_start("dt").alias("month")).agg(F.count("*").cast("int").alias("readings"), *aggs)


DISK_PERIOD_STATS_SQL = with_ctes(clean_panel_sql(PERIOD_METRICS)) + f"""
SELECT serial_number, model, date_trunc('month', dt)::DATE AS month, CAST(count(*) AS INTEGER) AS readings,
  {", ".join(f"avg({c}) AS {c}_mean, max({c}) AS {c}_max, stddev_samp({c}) AS {c}_std" for c in PERIOD_METRICS)}
FROM panel GROUP BY ALL"""


# ------------------------------------------------------- feature selection
def feature_names_by_rule(reported: Sequence[str]) -> list[tuple[int, str, str]]:
    """Inputs of the trailing-window classifier: every reported attribute but
    the raw duplicates, disk age, then deviations and trailing means."""
    base = [c for c in reported if c not in NOT_INPUTS] + ["time_to_first"]
    diff = [f"{c}_{n}_diff" for c in DEVIATION_METRICS if c not in NOT_INPUTS
            for n in (*[f"{d}_days" for d in (1, *TRAILING_WINDOWS)], "recent_month")]
    mean = [f"{c}_mean{n}" for c in TRAILING_METRICS for n in ("", *[f"_{d}_days" for d in TRAILING_WINDOWS])]
    named = [(name, group) for group, names in (("base", base), ("diff", diff), ("mean", mean)) for name in names]
    return [(position, *item) for position, item in enumerate(named, 1)]


def reported_attributes(log: DataFrame) -> list[str]:
    """The attribute columns of a log that hold a value in any row, in table order."""
    found = column_profile(log, [c for c in log.columns if c.startswith("smart_")]).where("not all_null").collect()
    names = {r.column_name for r in found}
    return [c for c in log.columns if c in names]


def classifier_inputs(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    """The inputs by rule for the attributes that this log reports. The log is
    read with its own columns, so an attribute that starts reporting joins them."""
    return feature_names_by_rule(reported_attributes(spark.read.parquet(table_path(data_dir, "smart_log"))))


def select_features_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and group of every input of the trailing-window classifier."""
    return spark.createDataFrame(classifier_inputs(spark, data_dir), "position int, feature string, group string")


SELECT_FEATURES_BY_NAME_SQL = f"""
WITH base AS (SELECT 1 AS part, place, name AS feature FROM ({" UNION ALL ".join(
    f"SELECT {k} AS place, '{c}' AS name, count(*) FILTER (NOT isnan({c})) AS filled FROM smart_log"
    for k, c in enumerate(ATTRIBUTES) if c not in NOT_INPUTS)}) WHERE filled > 0
  UNION ALL SELECT 1, 1000, 'time_to_first'),
rest AS (SELECT * FROM (VALUES {", ".join(f"({2 + (g == 'mean')}, {k}, '{c}')" for k, c, g in feature_names_by_rule([]) if g != "base")}) v(part, place, feature)),
named AS (SELECT * FROM base UNION ALL SELECT * FROM rest)
SELECT CAST(row_number() OVER (ORDER BY part, place) AS INTEGER) AS position, feature,
  CASE part WHEN 1 THEN 'base' WHEN 2 THEN 'diff' ELSE 'mean' END AS "group" FROM named"""


def classifier_rows(spark: SparkSession, data_dir: str, start: _dt.date, end: _dt.date, names: Sequence[str]) -> DataFrame:
    """Every log disk-day in ``[start, end]`` with the named inputs; what lacks a value is null."""
    base = [c for c in ATTRIBUTES if c in names or c in HISTORY_BASE]
    seen = first_seen(_first_seen_rows(spark, data_dir, ("archive", "log", "feed")))
    rows = history_rows(spark, data_dir, start, end, base=base).join(seen, K, "left")
    return rows.withColumn("time_to_first", F.datediff("dt", "first_time")).select(*K, "dt", *names)


def classifier_rows_sql(names: Sequence[str], start: _dt.date, end: _dt.date) -> str:
    """DuckDB statement of ``classifier_rows`` joined to every fault, with labels."""
    seen = DISK_AGE_FEATURES_SQL.removeprefix("WITH ")
    metrics = [c for c in ATTRIBUTES if c in names or c in HISTORY_BASE]
    return with_ctes(f"age AS (WITH {seen})", clean_panel_sql(metrics), FAULTS_SQL, _trailing_sql("panel", metrics=metrics)) + f"""
SELECT t.serial_number, t.model, t.dt, f.fault_time, coalesce(f.tag, -1) AS tag, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in names)},
  CASE WHEN datediff('day', t.dt, f.fault_time) <= 30 THEN 1.0 ELSE 0.0 END AS label
FROM t LEFT JOIN age USING (serial_number, model, dt) LEFT JOIN fault_log f USING (serial_number, model)
WHERE t.dt BETWEEN DATE '{start}' AND DATE '{end}'"""


# ------------------------------------------------------------- late merge
def fold_late_readings(table: str, number: int, late: DataFrame, panel_rows: DataFrame, faults: DataFrame,
                       start: _dt.date, end: _dt.date, horizon_days: int = 30) -> None:
    """Fold late readings into the stored labelled feature table at ``table``.

    A reading of day d can change the features of its disk on days d..d+30
    only; those disk-days are recomputed from ``panel_rows`` (all readings,
    on time and late) and stored as batch ``number``. Nothing else is rewritten.
    """
    hit = checkpointed(late.select(*K, F.explode(F.sequence(F.col("dt"), F.date_add("dt", MONTH_WINDOW))).alias("dt")).where(
        F.col("dt").between(start, end)).distinct())
    mine = panel_rows.join(hit.select(*K).distinct(), K, "left_semi")
    fresh = history_columns(mine).join(hit, [*K, "dt"], "left_semi")
    replace_keys(table, number, hit, label_horizon(fresh, faults, horizon_days))


def history_features_late_merge(spark: SparkSession, data_dir: str, start: _dt.date = CALENDAR.history_start,
                                end: _dt.date = CALENDAR.history_end) -> DataFrame:
    """Build the labelled trailing-window table from the readings that had
    arrived by the end of ``end``, then fold in the readings that arrived
    later, recomputing only the disk-days they affect. The result equals the
    table built from all readings."""
    from failscope.sources.telemetry import accepted_log_rows, collapse_daily, raw_days

    # Readings stored from the midnight after ``end`` on are late (no time zone).
    cutoff = F.lit((end + _dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    lo = start - _dt.timedelta(days=MONTH_WINDOW)
    rows = accepted_log_rows(raw_days(common.raw_log(spark, data_dir), lo, end), HISTORY_BASE).where(
        F.col("dt").between(lo, end))
    keep = ["collected_at", *HISTORY_BASE, "manufacturer"]
    on_time = collapse_daily(rows.where(F.col("collected_at") < cutoff), ["collected_at"], keep=keep)
    everything = collapse_daily(rows, ["collected_at"], keep=keep)
    faults = common.faults(spark, data_dir).cache()
    out = run_folder(spark, "history_features_late_merge")
    first = label_horizon(history_columns(on_time).where(F.col("dt").between(start, end)), faults)
    write_keyed(first, out, [*K, "dt"])
    late = rows.where(F.col("collected_at") >= cutoff).select(*K, "dt")
    fold_late_readings(out, 1, late, everything, faults, start, end)
    return read_keyed(spark, out).select(*first.columns)


def _history_table_sql() -> str:
    lo, hi = CALENDAR.history_start, CALENDAR.history_end
    return with_ctes(clean_panel_sql(HISTORY_BASE), FAULTS_SQL, _trailing_sql("panel")) + f"""
SELECT t.*, f.fault_time, coalesce(f.tag, -1) AS tag,
  CASE WHEN datediff('day', t.dt, f.fault_time) <= 30 THEN 1 ELSE 0 END AS get_fault_in_30_days
FROM t LEFT JOIN fault_log f USING (serial_number, model) WHERE t.dt BETWEEN DATE '{lo}' AND DATE '{hi}'"""


HISTORY_FEATURE_TABLE_SQL = _history_table_sql()
HISTORY_FEATURES_LATE_MERGE_SQL = HISTORY_FEATURE_TABLE_SQL


def _change_sql(src_ctes: list[str], src: str, lookback: int | None, where: str = "") -> str:
    w = "PARTITION BY serial_number, model ORDER BY "
    if lookback is None:
        cur = f"{w}dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        prev = f"{w}dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    else:
        cur = f"{w}dn RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW"
        prev = f"{w}dn RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    fills = []
    for c in USABLE:
        fills += [f"last_value({c} IGNORE NULLS) OVER ({cur}) AS {c}",
                  f"last_value({c} IGNORE NULLS) OVER ({prev}) AS {c}_shift"]
    cols = []
    for c in USABLE:
        r = f"abs(({c} - {c}_shift) / {c}_shift)"
        cols += [c, f"{c}_shift", f"{c} - {c}_shift AS {c}_diff",
                 f"CASE WHEN {c}_shift <> 0 THEN (CASE WHEN {r} > 1 THEN 1.0 ELSE {r} END) END AS {c}_diff_rate"]
    return with_ctes(*src_ctes, f"""
f AS (SELECT serial_number, model, dt, {", ".join(fills)} FROM
      (SELECT *, datediff('day', DATE '1970-01-01', dt) AS dn FROM {src}))""") + \
        f" SELECT serial_number, model, dt, {', '.join(cols)} FROM f {where}"


CHANGE_FEATURES_SQL = _change_sql([clean_panel_sql(USABLE)], "panel", None)
STREAM_CHANGE_FEATURES_SQL = _change_sql(
    [clean_panel_sql(USABLE), clean_feed_sql(USABLE), unified_sql(["log", "feed"], USABLE)], "history",
    LOOKBACK_DAYS, f"WHERE dt BETWEEN DATE '{CALENDAR.score_start}' AND DATE '{CALENDAR.score_end}'")


def _scoring_matrix_sql() -> str:
    w = "PARTITION BY serial_number, model ORDER BY dn"
    cur = f"{w} RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND CURRENT ROW"
    prev = f"{w} RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING"
    fills = []
    for c in USABLE:
        fills += [f"last_value({c} IGNORE NULLS) OVER ({cur}) AS {c}",
                  f"last_value({c} IGNORE NULLS) OVER ({prev}) AS {c}_shift"]
    cols, names = [], []
    for c in USABLE:
        r = f"abs(({c} - {c}_shift) / {c}_shift)"
        value = f"{c} / 24" if c == "smart_9raw" else c
        cols += [f"{value} AS {c}", f"{c}_shift", f"{c} - {c}_shift AS {c}_diff",
                 f"CASE WHEN {c}_shift <> 0 THEN (CASE WHEN {r} > 1 THEN 1.0 ELSE {r} END) END AS {c}_diff_rate"]
        names += [c, f"{c}_shift", f"{c}_diff", f"{c}_diff_rate"]
    h, io = "(smart_9raw / 24)", "(smart_241raw + smart_242raw)"
    cols += [
        "smart_5raw - smart_197raw AS remap_cnt", "smart_197raw + smart_198raw AS bad_sector_cnt",
        f"{io} AS io_total", f"CASE WHEN {h} <> 0 THEN {io} / {h} END AS io_avg",
        f"CASE WHEN smart_12raw = 0 THEN (CASE WHEN {io} <> 0 THEN -1.0 END) ELSE {io} / smart_12raw END "
        "AS io_avg_start",
        f"CASE WHEN smart_12raw = 0 THEN (CASE WHEN {h} <> 0 THEN -1.0 END) ELSE {h} / smart_12raw END "
        "AS time_per_start"]
    names += USAGE_COLUMNS
    lo, hi = CALENDAR.score_start, CALENDAR.score_end
    filled = ", ".join(f"coalesce({n}, -1) AS {n}" for n in names)
    return with_ctes(clean_panel_sql(USABLE), clean_feed_sql(USABLE), unified_sql(["log", "feed"], USABLE), f"""
f AS (SELECT serial_number, model, dt, {", ".join(fills)} FROM
      (SELECT *, datediff('day', DATE '1970-01-01', dt) AS dn FROM history)),
m AS (SELECT serial_number, model, dt, {", ".join(cols)} FROM f
      WHERE dt BETWEEN DATE '{lo}' AND DATE '{hi}')""") + f" SELECT serial_number, model, dt, {filled} FROM m"


SCORING_FEATURE_MATRIX_SQL = _scoring_matrix_sql()
