import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from failscope.operators.selection import (
    drop_all_null_columns, drop_listed_columns, entity_id, history_slice, order_by_time, temporal_split,
)
from failscope.plans import features, models
from failscope.plans.features import feature_names_by_rule, select_features_by_name

D = dt.date


def frame(spark):
    rows = [("s", 1, D(2025, 6, d), float(d), None, float("nan")) for d in range(1, 11)]
    return spark.createDataFrame(rows, "serial_number string, model int, dt date, a double, b double, c double")


def test_empty_and_listed_columns(spark):
    df = frame(spark)
    assert drop_all_null_columns(df).columns == ["serial_number", "model", "dt", "a"]
    assert drop_listed_columns(df, ["a", "zz"]).columns == ["serial_number", "model", "dt", "b", "c"]


def test_history_slice_excludes_the_day(spark):
    df = frame(spark)
    assert [r.dt.day for r in history_slice(df, D(2025, 6, 8), 3).orderBy("dt").collect()] == [5, 6, 7]
    assert history_slice(df, D(2025, 6, 8)).count() == 1


def test_temporal_split_with_embargo(spark):
    train, valid = temporal_split(frame(spark), D(2025, 6, 6), embargo_days=2)
    assert [r.dt.day for r in train.orderBy("dt").collect()] == [1, 2, 3]
    assert valid.count() == 5


def test_entity_id_and_order(spark):
    df = spark.createDataFrame([("b", 2, D(2025, 1, 2)), ("a", 1, D(2025, 1, 2)), ("c", 1, D(2025, 1, 1))],
                               "serial_number string, model int, dt date")
    assert [r.i for r in order_by_time(df).select(entity_id().alias("i")).collect()] == ["c_1", "a_1", "b_2"]


def test_name_rules():
    got = feature_names_by_rule(["smart_1_normalized", "smart_3raw", "smart_5raw", "smart_250raw"])
    assert [(n, g) for _, n, g in got[:4]] == [("smart_5raw", "base"), ("smart_250raw", "base"), ("time_to_first", "base"), ("smart_5_normalized_1_days_diff", "diff")]
    assert [p for p, _, _ in got] == list(range(1, 3 + 42 + 95 + 1)) and got[-1][1] == "smart_242raw_mean_15_days"
    assert sum(g == "diff" for _, _, g in got) == 42


def test_an_attribute_joins_the_inputs_when_it_reports(spark, sf_dir, tmp_path):
    log = spark.read.parquet(f"{sf_dir}/smart_log.parquet").limit(3000)
    values = F.when(F.col("dt") == "20250301", 1.0)  # made up: the fleet never reports this attribute
    log.withColumn("smart_2raw", values).withColumn("smart_8raw", F.lit(float("nan"))).write.parquet(str(tmp_path / "smart_log.parquet"))
    before, after = ([r.feature for r in select_features_by_name(spark, d).orderBy("position").collect()] for d in (sf_dir, str(tmp_path)))
    assert before.index("time_to_first") == 40 and len(before) == 41 + 42 + 95
    assert set(after) - set(before) == {"smart_2raw"} and after.index("smart_2raw") == 0


def test_classifier_matrix_equals_its_statement(spark, small_dir):
    names = [n for _, n, _ in features.classifier_inputs(spark, small_dir)]
    matrix = models.preliminary_training_matrix(spark, small_dir)
    wide = matrix.select("serial_number", "model", "dt", "fault_time", "tag", *[F.col("features")[k].alias(n) for k, n in enumerate(names)], "label")
    assert_same_rows(wide, features.classifier_rows_sql(names, D(2025, 6, 1), D(2025, 6, 30)), small_dir)
