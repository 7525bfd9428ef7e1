"""Label jobs: fault-horizon labels, negative thinning, the training set."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.operators.change import changes_of, filled_and_shifted, usage_ratios
from failscope.operators.labels import (
    LABEL, fill_missing, filter_fault_types as filter_types, label_horizon as label_op, label_lists,
    observation_gap_calendar_sample as calendar_op, observation_gap_sample as gap_op,
)
from failscope.plans import common
from failscope.plans.sqlparts import FAULTS_SQL, clean_panel_sql, with_ctes
from failscope.presets import CALENDAR, GAP_ROWS, HORIZON_DAYS, LEARNABLE_TAGS, USABLE
from failscope.session import run_folder
from failscope.sources.tables import read_keyed, replace_keys, write_keyed
from failscope.spec import PanelSpec

K = ["serial_number", "model"]
OUT = ["serial_number", "model", "dt", "fault_time", "tag", LABEL]


def _labels(spark, data_dir, start=None, end=None, faults=None, min_gap_days=None) -> DataFrame:
    p = common.panel(spark, data_dir, start, end, attributes=[]).select(*K, "dt")
    f = faults if faults is not None else common.faults(spark, data_dir)
    return label_op(p, f, HORIZON_DAYS, min_gap_days).select(*OUT)


def label_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading joined to every fault of its disk: 1 when the
    fault is at most 30 days ahead, or already past; one row per fault, and
    one row with tag -1 for disks that never fail."""
    return _labels(spark, data_dir)


def _label_sql(bounded: bool = False, where: str = "") -> str:
    cond = "datediff('day', p.dt, f.fault_time) <= 30"
    if bounded:
        cond = f"datediff('day', p.dt, f.fault_time) BETWEEN 0 AND 30"
    return with_ctes(clean_panel_sql([]), FAULTS_SQL, f"""
lab AS (SELECT p.serial_number, p.model, p.dt, f.fault_time, coalesce(f.tag, -1) AS tag,
  CASE WHEN {cond} THEN 1 ELSE 0 END AS get_fault_in_30_days
  FROM panel p LEFT JOIN fault_log f USING (serial_number, model) {where})""")


LABEL_HORIZON_SQL = _label_sql() + " SELECT * FROM lab"


def label_horizon_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sided labels: positive only from 30 days before a fault up to the
    fault day itself."""
    return _labels(spark, data_dir, min_gap_days=0)


LABEL_HORIZON_BOUNDED_SQL = _label_sql(bounded=True) + " SELECT * FROM lab"

_TRAIN = f"WHERE p.dt BETWEEN DATE '{CALENDAR.train_start}' AND DATE '{CALENDAR.train_end}'"


def observation_gap_sample(spark: SparkSession, data_dir: str, gap_rows: int = GAP_ROWS) -> DataFrame:
    """Training labels with each failing disk's latest ``gap_rows`` negative
    rows dropped; positives and healthy disks keep every row."""
    return gap_op(_labels(spark, data_dir, CALENDAR.train_start, CALENDAR.train_end), gap_rows)


OBSERVATION_GAP_SAMPLE_SQL = _label_sql(where=_TRAIN) + f"""
SELECT serial_number, model, dt, fault_time, tag, get_fault_in_30_days FROM (
  SELECT *, CASE WHEN get_fault_in_30_days = 0 AND tag <> -1 THEN row_number() OVER (
    PARTITION BY serial_number, model, (get_fault_in_30_days = 0 AND tag <> -1)
    ORDER BY dt DESC, fault_time DESC, tag DESC) END AS rn FROM lab)
WHERE rn IS NULL OR rn > {GAP_ROWS}"""


def observation_gap_calendar_sample(spark: SparkSession, data_dir: str, gap_days: int = 60) -> DataFrame:
    """Training labels without negatives whose fault lies within the next two
    30-day windows (the calendar-day reading of negative thinning)."""
    return calendar_op(_labels(spark, data_dir, CALENDAR.train_start, CALENDAR.train_end), gap_days)


OBSERVATION_GAP_CALENDAR_SAMPLE_SQL = _label_sql(where=_TRAIN) + """
SELECT * FROM lab WHERE NOT (get_fault_in_30_days = 0 AND tag <> -1 AND datediff('day', dt, fault_time) <= 60)"""


def filter_fault_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels of fault types a model can learn for its drive model."""
    return filter_types(_labels(spark, data_dir, CALENDAR.train_start, CALENDAR.train_end))


def _types_cond() -> str:
    return " OR ".join(f"(model = {m} AND tag IN ({', '.join(map(str, t))}))" for m, t in LEARNABLE_TAGS.items())


FILTER_FAULT_TYPES_SQL = _label_sql(where=_TRAIN) + f" SELECT * FROM lab WHERE {_types_cond()}"


def relabel_on_new_faults(spark: SparkSession, data_dir: str,
                          cutoff: _dt.date = _dt.date(2025, 7, 1)) -> DataFrame:
    """Keep a stored label table current as fault records arrive: the table
    starts from faults before ``cutoff``; the later faults form a batch, and
    only the disks it names are relabelled against all their faults (stored
    faults plus batch). Applying the batch twice changes nothing."""
    faults = common.faults(spark, data_dir).cache()
    old = faults.where(F.col("fault_time") < cutoff)
    batch = faults.where(F.col("fault_time") >= cutoff)
    out = run_folder(spark, "relabel_on_new_faults")
    write_keyed(_labels(spark, data_dir, faults=old), f"{out}/labels")
    old.select(*K, "fault_time", "tag").write.parquet(f"{out}/faults/batch=0")
    for _ in range(2):
        apply_fault_batch(spark, data_dir, f"{out}/labels", f"{out}/faults", batch, 1)
    return read_keyed(spark, f"{out}/labels").select(*OUT)


def apply_fault_batch(spark: SparkSession, data_dir: str, labels_path: str, faults_path: str,
                      batch: DataFrame, number: int) -> None:
    """Store the faults of ``batch`` and replace the labels of the disks it
    names; nothing of other disks is rewritten. ``number`` names the batch,
    from 1 on, and a batch applied again replaces itself."""
    batch.select(*K, "fault_time", "tag").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        f"{faults_path}/batch={number}")
    keys = spark.read.parquet(f"{faults_path}/batch={number}").select(*K).distinct()
    mine = spark.read.parquet(faults_path).drop("batch").distinct().join(keys, K, "left_semi")
    p = common.panel(spark, data_dir, attributes=[]).select(*K, "dt").join(keys, K, "left_semi")
    replace_keys(labels_path, number, keys, label_op(p, mine, HORIZON_DAYS).select(*OUT))


RELABEL_ON_NEW_FAULTS_SQL = LABEL_HORIZON_SQL


# ------------------------------------------------------------ training set
SPLITS = [("train", CALENDAR.train_start, CALENDAR.train_end), ("valid", CALENDAR.valid_start, CALENDAR.valid_end)]
# The split comes first, so that rows leave the windows in the order in which splits are stored.
SPLIT_SPEC = PanelSpec(key=("split", "serial_number", "model"))


def _split_panel(spark: SparkSession, data_dir: str, splits, metrics) -> DataFrame:
    """The clean panel with ``split``; a reading stands once in every split that has its day."""
    p = common.panel(spark, data_dir, min(s for _, s, _ in splits), max(e for _, _, e in splits), attributes=metrics)
    names = F.array_compact(F.array(*[F.when(F.col("dt").between(s, e), F.lit(name)) for name, s, e in splits]))
    return p.select("*", F.explode(names).alias("split"))


def change_rate_training_set(spark: SparkSession, data_dir: str, splits=SPLITS, gap_rows: int = GAP_ROWS,
                             horizon_days: int = HORIZON_DAYS, faults: DataFrame | None = None, thinned=("train",)) -> DataFrame:
    """The change-rate training and validation tables.

    Change features per split (lags restart at a split boundary, as each
    split is processed on its own), usage ratios, 30-day labels (one row per
    fault), then for training only (the splits ``thinned``) negative thinning
    and the fault-type filter; model inputs missing are -1. The split is part of
    the window key, so all splits cost one shuffle; they may overlap. ``faults``
    defaults to the whole fault log; with a column ``split`` each split has its own.
    """
    p = _split_panel(spark, data_dir, splits, USABLE)
    train = F.col("split").isin(*thinned)
    faults = common.faults(spark, data_dir) if faults is None else faults
    lab = label_lists(p, faults, horizon_days, gap_rows, SPLIT_SPEC, where=train)
    near = filled_and_shifted(lab, USABLE, SPLIT_SPEC, carry=["labels"])
    # Rows fan out and go while they are narrow; the features of the rest follow.
    rows = near.select("*", F.inline("labels")).drop("labels")
    ch = usage_ratios(changes_of(filter_types(rows, where=train), USABLE))
    ident = ["split", "serial_number", "model", "dt"]
    outcome = ["fault_time", "tag", LABEL]
    feats = [c for c in ch.columns if c not in (*ident, *outcome)]
    return fill_missing(ch, feats).select(*ident, *feats, *outcome)


def training_feature_names(table: DataFrame) -> list[str]:
    """Model inputs of a training table, in column order (model first)."""
    skip = {"split", "serial_number", "dt", "fault_time", "tag", LABEL}
    return [c for c in table.columns if c not in skip]


def label_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per split and model before (plain labels of the split's
    range) and after thinning and fault-type filtering (training set)."""
    before = None
    for name, s, e in SPLITS:
        b = _labels(spark, data_dir, s, e).withColumn("split", F.lit(name))
        before = b if before is None else before.unionByName(b)
    b = before.groupBy("split", "model").agg(F.count("*").alias("rows_before"),
                                             F.sum(LABEL).cast("long").alias("positives_before"))
    a = change_rate_training_set(spark, data_dir).groupBy("split", "model").agg(
        F.count("*").alias("rows_after"), F.sum(LABEL).cast("long").alias("positives_after"))
    j = b.join(a, ["split", "model"], "left")
    return j.select("split", "model", "rows_before", "positives_before",
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                    F.coalesce("positives_after", F.lit(0)).cast("long").alias("positives_after"))


def _training_set_sql() -> str:
    """DuckDB statement of ``change_rate_training_set``: ``ts`` holds its rows."""
    w = "PARTITION BY serial_number, model, split ORDER BY dt"
    fills = []
    for c in USABLE:
        fills.append(f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}")
        fills.append(f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
                     f"AS {c}_shift")
    feats = []
    for c in USABLE:
        r = f"abs(({c} - {c}_shift) / {c}_shift)"
        value = f"{c} / 24" if c == "smart_9raw" else c
        feats += [f"{value} AS {c}", f"{c}_shift", f"{c} - {c}_shift AS {c}_diff",
                  f"CASE WHEN {c}_shift <> 0 THEN (CASE WHEN {r} > 1 THEN 1.0 ELSE {r} END) END AS {c}_diff_rate"]
    h, io = "(smart_9raw / 24)", "(smart_241raw + smart_242raw)"
    feats += [
        "smart_5raw - smart_197raw AS remap_cnt", "smart_197raw + smart_198raw AS bad_sector_cnt",
        f"{io} AS io_total", f"CASE WHEN {h} <> 0 THEN {io} / {h} END AS io_avg",
        f"CASE WHEN smart_12raw = 0 THEN (CASE WHEN {io} <> 0 THEN -1.0 END) ELSE {io} / smart_12raw END "
        "AS io_avg_start",
        f"CASE WHEN smart_12raw = 0 THEN (CASE WHEN {h} <> 0 THEN -1.0 END) ELSE {h} / smart_12raw END "
        "AS time_per_start",
    ]
    names = [f"{c}{s}" for c in USABLE for s in ("", "_shift", "_diff", "_diff_rate")] + [
        "remap_cnt", "bad_sector_cnt", "io_total", "io_avg", "io_avg_start", "time_per_start"]
    (_, ts, te), (_, vs, ve) = SPLITS
    cand = "(split = 'train' AND get_fault_in_30_days = 0 AND tag <> -1)"
    types = " OR ".join(f"(model = {m} AND tag IN ({', '.join(map(str, t))}))" for m, t in LEARNABLE_TAGS.items())
    filled = ", ".join(f"coalesce({n}, -1) AS {n}" for n in names)
    return with_ctes(clean_panel_sql(USABLE), FAULTS_SQL, f"""
sp AS (SELECT *, CASE WHEN dt BETWEEN DATE '{ts}' AND DATE '{te}' THEN 'train'
                      WHEN dt BETWEEN DATE '{vs}' AND DATE '{ve}' THEN 'valid' END AS split FROM panel),
f AS (SELECT split, serial_number, model, dt, {", ".join(fills)} FROM sp WHERE split IS NOT NULL),
ch AS (SELECT split, serial_number, model, dt, {", ".join(feats)} FROM f),
lab AS (SELECT ch.*, fl.fault_time, coalesce(fl.tag, -1) AS tag,
  CASE WHEN datediff('day', ch.dt, fl.fault_time) <= {HORIZON_DAYS} THEN 1 ELSE 0 END AS get_fault_in_30_days
  FROM ch LEFT JOIN fault_log fl USING (serial_number, model)),
gap AS (SELECT *, CASE WHEN {cand} THEN row_number() OVER (PARTITION BY serial_number, model, split, {cand}
  ORDER BY dt DESC, fault_time DESC, tag DESC) END AS rn FROM lab),
ts AS (SELECT split, serial_number, model, dt, {filled}, fault_time, tag, get_fault_in_30_days FROM gap
  WHERE split <> 'train' OR ((rn IS NULL OR rn > {GAP_ROWS}) AND ({types})))""")


TRAINING_SET_SQL = _training_set_sql()
CHANGE_RATE_TRAINING_SET_SQL = TRAINING_SET_SQL + " SELECT * FROM ts"


def _balance_sql() -> str:
    (_, ts, te), (_, vs, ve) = SPLITS
    return TRAINING_SET_SQL + f""",
pl AS (SELECT p.model, CASE WHEN p.dt BETWEEN DATE '{ts}' AND DATE '{te}' THEN 'train'
                      WHEN p.dt BETWEEN DATE '{vs}' AND DATE '{ve}' THEN 'valid' END AS split,
  CASE WHEN datediff('day', p.dt, f.fault_time) <= {HORIZON_DAYS} THEN 1 ELSE 0 END AS y
  FROM panel p LEFT JOIN fault_log f USING (serial_number, model)),
b AS (SELECT split, model, count(*) AS rows_before, sum(y) AS positives_before FROM pl WHERE split IS NOT NULL
      GROUP BY ALL),
a AS (SELECT split, model, count(*) AS rows_after, sum(get_fault_in_30_days) AS positives_after FROM ts GROUP BY ALL)
SELECT b.split, b.model, rows_before, CAST(positives_before AS BIGINT) AS positives_before,
  coalesce(rows_after, 0) AS rows_after, CAST(coalesce(positives_after, 0) AS BIGINT) AS positives_after
FROM b LEFT JOIN a USING (split, model)"""


LABEL_BALANCE_REPORT_SQL = _balance_sql()
