"""Model jobs: training matrix, screening, training, evaluation, scoring."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failscope.ml.auc import auc_from_counts, binned_auc_from_counts, merged_counts, score_counts
from failscope.ml.explain import counts_by_trees
from failscope.ml.models import (
    BOOSTED_PARAMS, FOREST_PARAMS, load_model, save_feature_list, save_model, score, train_boosted, train_forest,
)
from failscope.operators.alerts import daily_top_k, first_alert_per_entity, format_alerts, threshold_alerts
from failscope.operators.labels import LABEL, label_horizon
from failscope.plans import common
from failscope.plans.features import (
    _scoring_history, classifier_inputs, classifier_rows, scoring_rows,
)
from failscope.plans.labels import SPLITS, change_rate_training_set, training_feature_names
from failscope.presets import CALENDAR, LOOKBACK_DAYS, TOP_K, USABLE
from failscope.session import checkpointed, run_folder
from failscope.sources.files import read_alert_file, write_alert_file

K = ["serial_number", "model"]
ROW_ID = ["split", "serial_number", "model", "dt", "fault_time", "tag"]


# ---------------------------------------------------------------- matrix
def matrix_of(table: DataFrame, features: list[str]) -> DataFrame:
    """One ``array<double>`` feature vector and a double label per row."""
    # The transformation keeps Spark from making one method of all inputs, so long that Java would only interpret it.
    vec = F.transform(F.array(*[F.col(c).cast("double") for c in features]), lambda x: x.cast("double")).alias("features")
    return table.select(*ROW_ID, vec, F.col(LABEL).cast("double").alias("label"))


def stored_matrix(spark: SparkSession, data_dir: str, job: str, splits=SPLITS) -> tuple[DataFrame, list[str], str]:
    """Build the training matrix, store it with its feature list, read back."""
    table = change_rate_training_set(spark, data_dir, splits)
    features = training_feature_names(table)
    out = run_folder(spark, job)
    matrix = stored_by_split(matrix_of(table, features), f"{out}/matrix")
    save_feature_list(spark, features, f"{out}/features")
    return matrix, features, out


def stored_by_split(matrix: DataFrame, path: str) -> DataFrame:
    """The matrix written with a folder for each split, read back."""
    matrix.write.mode("overwrite").partitionBy("split").parquet(path)
    return matrix.sparkSession.read.schema(matrix.schema).parquet(path).select(matrix.columns)


def validation_matrix(spark: SparkSession, data_dir: str, job: str, features: list[str]) -> tuple[DataFrame, str]:
    """The validation rows of the training matrix, for a forest trained on
    ``features``. Splits don't depend on each other, so only this one is built."""
    matrix, stored_features, out = stored_matrix(spark, data_dir, job, [s for s in SPLITS if s[0] == "valid"])
    if stored_features != features:
        raise ValueError("the saved forest was trained on another feature list")
    return matrix, out


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training and validation row as one feature vector (fixed order,
    model first) with its label; the ordered feature list is stored beside
    the matrix so scoring uses the same order."""
    return stored_matrix(spark, data_dir, "training_matrix")[0]


# ------------------------------------------------------------- screening
def screen_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every change-rate feature with the label over
    the training split, ranked by magnitude (null correlations last). One
    aggregation pass computes every correlation."""
    table = change_rate_training_set(spark, data_dir).where(F.col("split") == "train")
    feats = [c for c in table.columns if c.endswith("_diff_rate")]
    y = F.col(LABEL).cast("double")
    aggs = [F.try_divide(F.covar_samp(c, y), F.stddev_samp(c) * F.stddev_samp(y)).alias(c) for c in feats]
    one = table.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("corr")) for c in feats])
    rows = one.select(F.explode(items).alias("e")).select("e.*")
    rows = rows.withColumn("corr", F.when(~F.isnan("corr"), F.col("corr")))
    # Rounded so that equal correlations (collinear features) tie exactly
    # whatever the summation order, and fall back to the name order.
    w = Window.orderBy(F.round(F.abs("corr"), 12).desc_nulls_last(), F.col("feature").asc())
    return rows.withColumn("abs_rank", F.row_number().over(w))


# ---------------------------------------------------------- rule-score AUC
def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    t = change_rate_training_set(spark, data_dir)
    return t.select("split", "model", F.col("bad_sector_cnt").alias("score"), F.col(LABEL).alias("label"))


def rule_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the bad-sector count (a fixed rule score) against the
    30-day label per split and model, and per split over all models.

    Rows are counted once per split, model and distinct score (combined
    map-side); the fleet-wide counts are sums of the per-model ones, so the
    training table is computed once.
    """
    counts = checkpointed(score_counts(_rule_scored(spark, data_dir), "score", "label", ["split", "model"]))
    fleet = counts.groupBy("split", "score").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    both = counts.withColumn("_grp", F.col("model")).unionByName(
        fleet.withColumn("model", F.lit(None).cast("int")).withColumn("_grp", F.lit(FLEET)))
    auc = auc_from_counts(both.drop("model"), "score", ["split", "_grp"])
    return auc.select("split", F.when(F.col("_grp") != FLEET, F.col("_grp")).alias("model"), "n_pos", "n_neg", "auc")


# Group key standing for "all models" inside the AUC computation.
FLEET = -(2 ** 31)


def approx_binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-score AUC from a quantile histogram of scores, with exact
    class counts: per split and model, and per split over all models."""
    counts = checkpointed(score_counts(_rule_scored(spark, data_dir), "score", "label", ["split", "model"]))
    per_model = binned_auc_from_counts(counts, "score", ["split", "model"])
    fleet = binned_auc_from_counts(merged_counts(counts, "score", ["split"]), "score", ["split"])
    fleet = fleet.withColumn("model", F.lit(None).cast("int"))
    return per_model.unionByName(fleet).select("split", "model", "n_pos", "n_neg", "auc")


# ---------------------------------------------------------------- forest
def _fit_forest(spark: SparkSession, data_dir: str, job: str, splits=SPLITS[:1]):
    """The forest of the training split, with the matrix of ``splits``. Splits
    don't depend on each other, so others are only built where they are used."""
    m, features, out = stored_matrix(spark, data_dir, job, splits)
    model = train_forest(m.where(F.col("split") == "train"))
    return model, m, features, out


def saved_forest_path(spark: SparkSession, data_dir: str, kind: str = "forest",
                      tables=("smart_log", "disk_faults")) -> str:
    """Where the model of ``kind`` trained on these tables is saved. The
    location is keyed by the input tables (paths, sizes, modification times)
    and the training parameters, so new data or settings get a new model."""
    from failscope.session import storage_root
    from failscope.sources.telemetry import table_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [repr(sorted((BOOSTED_PARAMS if kind == "boosted" else FOREST_PARAMS).items()))]
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        st = path.getFileSystem(conf).getContentSummary(path)
        mt = path.getFileSystem(conf).getFileStatus(path).getModificationTime()
        parts.append(f"{path.toString()}:{st.getLength()}:{st.getFileCount()}:{mt}")
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/failscope/models/{kind}-{key}"


def saved_forest(spark: SparkSession, data_dir: str):
    """The saved forest and its feature list, training and saving it first
    when none exists for these tables."""
    from failscope.streaming.store import exists

    path = saved_forest_path(spark, data_dir)
    if not exists(spark, f"{path}/features/_SUCCESS"):
        model, _, features, _ = _fit_forest(spark, data_dir, "forest")
        save_model(spark, model, features, path)
    return (*load_model(spark, path), path)


def _auc_row(scored: DataFrame) -> dict:
    counts = checkpointed(score_counts(scored, "score", "label", ["split"]))
    return {r["split"]: r["auc"] for r in auc_from_counts(counts, "score", ["split"]).collect()}


def train_change_rate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the change-rate regression forest on the training split, report
    train and validation AUC, and save the model with its feature list (the
    saved forest that the scoring jobs load)."""
    model, m, features, out = _fit_forest(spark, data_dir, "train_change_rate_forest", SPLITS)
    save_model(spark, model, features, saved_forest_path(spark, data_dir))
    aucs = _auc_row(score(model, m))
    return spark.createDataFrame([(aucs.get("train"), aucs.get("valid"), len(features))],
                                 "auc_train double, auc_valid double, n_features int")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation rows with the saved forest in memory and with a
    copy saved again and loaded back in a new session. The new session reads
    the rows with their first scores and adds its own, so every row comes back
    once; the two scores must agree exactly, and so must the feature lists."""
    model, features, _ = saved_forest(spark, data_dir)
    m, out = validation_matrix(spark, data_dir, "model_roundtrip", features)
    save_model(spark, model, features, f"{out}/forest")
    score(model, m, "score_before").write.parquet(f"{out}/scored")
    fresh = spark.newSession()
    loaded, loaded_features = load_model(fresh, f"{out}/forest")
    if loaded_features != features:
        raise ValueError("stored feature list differs from the trained one")
    score(loaded, fresh.read.parquet(f"{out}/scored"), "score_after").write.parquet(f"{out}/scored_again")
    return spark.read.parquet(f"{out}/scored_again").select("serial_number", "model", "dt", "fault_time", "tag",
                                                            "score_before", "score_after")


def validation_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the saved forest per drive model and for the fleet."""
    model, features, _ = saved_forest(spark, data_dir)
    m, _ = validation_matrix(spark, data_dir, "validation_auc_by_model", features)
    scored = score(model, m)
    # Rows are scored once; both figures come from the counts per score.
    counts = checkpointed(score_counts(scored, "score", "label", ["model"]))
    per = auc_from_counts(counts, "score", ["model"])
    fleet = auc_from_counts(merged_counts(counts, "score", []), "score", []).withColumn("model", F.lit(None).cast("int"))
    return per.unionByName(fleet).select("model", "n_pos", "n_neg", "auc")


def select_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC on the time split as trees are added to the forest:
    the forest's mean over its first n trees, for every n, the way boosting
    watches AUC by round. The size with the best AUC is marked (the fewest
    trees on ties). One forest is trained (or loaded) and each validation
    row is scored once per tree."""
    _, features, path = saved_forest(spark, data_dir)
    m, _ = validation_matrix(spark, data_dir, "select_tree_count", features)
    counts = counts_by_trees(m, path)
    aucs = auc_from_counts(checkpointed(merged_counts(counts, "score", ["num_trees"])), "score", ["num_trees"])
    best = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("num_trees").asc())
    return aucs.select(F.col("num_trees").cast("int"), F.col("auc").alias("auc_valid"),
                       (F.row_number().over(best) == 1).alias("chosen"))


# ------------------------------------------------------------ daily alerts
def _scoring_matrix(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """The model inputs of every disk that reports on a scoring day, as one vector."""
    h = _scoring_history(spark, data_dir, CALENDAR.score_start, CALENDAR.score_end, LOOKBACK_DAYS, USABLE)
    rows = scoring_rows(h, CALENDAR.score_start, CALENDAR.score_end, LOOKBACK_DAYS)
    vec = F.array(*[F.col(c).cast("double") for c in features]).alias("features")
    return rows.select("serial_number", "model", "dt", vec)


def _top_alerts(spark: SparkSession, data_dir: str, model, features, out: str) -> DataFrame:
    scored = score(model, _scoring_matrix(spark, data_dir, features))
    top = daily_top_k(scored.select(*K, "dt", "score"), TOP_K)
    write_alert_file(format_alerts(top), f"{out}/submission")
    return read_alert_file(spark, f"{out}/submission")


def daily_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scoring day's reporting disks with the saved forest on
    21-day look-back features and write the 19 highest per day as the
    submission file; returns the file read back."""
    loaded, loaded_features, _ = saved_forest(spark, data_dir)
    return _top_alerts(spark, data_dir, loaded, loaded_features, run_folder(spark, "daily_model_alerts"))


def train_and_score_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-rate pipeline end to end: training set, forest, then every scoring day
    at once (no day loop) and the daily top 19 written as the submission."""
    model, _, features, out = _fit_forest(spark, data_dir, "train_and_score_all_days")
    return _top_alerts(spark, data_dir, model, features, out)


# ---------------------------------------------- trailing-window pipeline
def preliminary_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The June rows that train the trailing-window classifier: every reported
    attribute, disk age, trailing means and deviations from them, labelled per
    fault. Missing values stay null. Stored with the ordered feature list."""
    return _classifier_matrix(spark, data_dir, run_folder(spark, "preliminary_training_matrix"))[0]


def _classifier_matrix(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, list[str]]:
    names = [name for _, name, _ in classifier_inputs(spark, data_dir)]
    rows = label_horizon(classifier_rows(spark, data_dir, CALENDAR.history_start, CALENDAR.history_end, names), common.faults(spark, data_dir))
    matrix = rows.select(*K, "dt", "fault_time", "tag", _vector(names), F.col(LABEL).cast("double").alias("label"))
    matrix.write.parquet(f"{out}/matrix")
    save_feature_list(spark, names, f"{out}/features")
    return spark.read.parquet(f"{out}/matrix"), names


def _vector(names: list[str]):
    return F.array(*[F.col(c).cast("double") for c in names]).alias("features")


def _filled(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(-1.0))))


PRELIMINARY_TABLES = ("smart_archive", "smart_log", "smart_feed", "disk_faults")


def train_preliminary_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-window pipeline: trailing-window features plus disk age for June
    (labelled) train a boosted classifier, saved with its feature list, that
    scores August."""
    return _preliminary_scores(spark, data_dir, retrain=True)[0]


def _preliminary_scores(spark: SparkSession, data_dir: str, retrain: bool = False):
    """August scores and training scores of the boosted classifier; the
    classifier saved for these tables is reused unless ``retrain``."""
    from failscope.streaming.store import exists

    out = run_folder(spark, "preliminary")
    matrix, names = _classifier_matrix(spark, data_dir, out)
    train = _filled(matrix)
    saved = saved_forest_path(spark, data_dir, "boosted", PRELIMINARY_TABLES)
    if retrain or not exists(spark, f"{saved}/features/_SUCCESS"):
        save_model(spark, train_boosted(train), names, saved)
    model, saved_names = load_model(spark, saved, kind="boosted")
    if saved_names != names:
        raise ValueError("the saved classifier was trained on another feature list")
    test = classifier_rows(spark, data_dir, _dt.date(2025, 8, 1), _dt.date(2025, 8, 31), names)
    scored = score(model, _filled(test.select(*K, "dt", _vector(names)))).select(*K, "dt", "score")
    return scored, score(model, train), out


def preliminary_threshold_alerts(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Trailing-window pipeline end to end: first-seen days, trailing-window
    features, the boosted classifier (the one saved for these tables, trained
    when there is none), scores above a threshold for model-2 disks, the
    first alert per disk, written as the submission file. The
    threshold defaults to the training-score quantile that matches the
    training positive rate of model 2 (a fixed probability does not carry
    over between learners)."""
    scored, train_scored, out = _preliminary_scores(spark, data_dir)
    if threshold is None:
        t2 = train_scored.where(F.col("model") == 2)
        rate = t2.agg(F.avg("label")).first()[0] or 0.0
        threshold = t2.agg(F.percentile_approx("score", 1 - rate, 10000)).first()[0] if rate > 0 else 0.5
    alerts = first_alert_per_entity(threshold_alerts(scored, threshold, segment={"model": 2}))
    write_alert_file(format_alerts(alerts), f"{out}/submission")
    return read_alert_file(spark, f"{out}/submission")


def _rule_auc_sql() -> str:
    from failscope.plans.labels import TRAINING_SET_SQL

    return TRAINING_SET_SQL + """,
s AS (SELECT split, model, bad_sector_cnt AS score, get_fault_in_30_days AS y FROM ts),
g AS (SELECT split, model, score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY ALL
      UNION ALL SELECT split, NULL, score, sum(y), sum(1 - y) FROM s GROUP BY split, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY split, model ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT split, CAST(model AS INTEGER) AS model, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY split, model"""


RULE_SCORE_AUC_SQL = _rule_auc_sql()


def _screen_sql() -> str:
    from failscope.plans.labels import TRAINING_SET_SQL

    feats = [f"{c}_diff_rate" for c in USABLE]
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, covar_samp({c}, get_fault_in_30_days) / "
        f"NULLIF(stddev_samp({c}) * stddev_samp(get_fault_in_30_days), 0) AS corr FROM ts WHERE split = 'train'"
        for c in feats)
    return TRAINING_SET_SQL + f""", r AS ({parts})
SELECT feature, corr, CAST(row_number() OVER (ORDER BY round(abs(corr), 12) DESC NULLS LAST, feature) AS INTEGER) AS abs_rank
FROM r"""


SCREEN_BY_CORRELATION_SQL = _screen_sql()


def model_alert_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the saved forest's daily top-19 alerts: per alert day and
    overall, how many alerted disks have a fault in the following 30 days."""
    from failscope.plans.alerts import alert_precision

    return alert_precision(daily_model_alerts(spark, data_dir), common.faults(spark, data_dir))
