"""Hand-computed cases for the window, ratio, label and sampling operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from failscope.operators.change import change_features, usage_ratios
from failscope.operators.history import deviation_columns, trailing_stat
from failscope.operators.labels import (
    filter_fault_types, label_horizon, label_lists, observation_gap_calendar_sample, observation_gap_sample,
)
from failscope.operators.windows import day_window, delta_ratio, filled_lag, latest_n

D = dt.date


def one_disk(spark):
    rows = [(D(2018, 7, 1), 10.0), (D(2018, 7, 2), None), (D(2018, 7, 3), 15.0), (D(2018, 7, 6), 0.0),
            (D(2018, 7, 7), 4.0), (D(2018, 7, 8), 20.0)]
    return spark.createDataFrame([("d1", 1, d, x) for d, x in rows], "serial_number string, model int, dt date, x double")


def test_lag_fill_diff_rate_clip(spark):
    got = change_features(one_disk(spark), ["x"]).orderBy("dt").collect()
    assert [r.x for r in got] == [10, 10, 15, 0, 4, 20]
    assert [r.x_shift for r in got] == [None, 10, 10, 15, 0, 4]
    assert [r.x_diff for r in got] == [None, 0, 5, -15, 4, 16]
    assert [r.x_diff_rate for r in got] == [None, 0, 0.5, 1, None, 1]
    raw = change_features(one_disk(spark), ["x"], clip=False).orderBy("dt").collect()
    assert [r.x_diff_rate for r in raw] == [None, 0, 0.5, 1, None, 4]


def test_lookback_limits_the_lag(spark):
    got = change_features(one_disk(spark), ["x"], lookback_days=2).orderBy("dt").collect()
    assert got[3].dt == D(2018, 7, 6) and got[3].x_shift is None
    assert got[2].x_shift == 10


def test_trailing_stats_and_deviation(spark):
    df = one_disk(spark).select(
        "*", trailing_stat("x", "mean", 1).alias("x_1_days"), trailing_stat("x", "mean", 3).alias("x_mean_3_days"))
    for n in (5, 7, 15):
        df = df.withColumn(f"x_mean_{n}_days", trailing_stat("x", "mean", n))
    df = df.withColumn("x_mean", trailing_stat("x", "mean", 30))
    got = df.select("*", *deviation_columns(["x"])).orderBy("dt").collect()
    assert [r.x_1_days for r in got] == [None, 10, None, None, 0, 4]
    assert [r.x_mean_3_days for r in got] == [None, 10, 10, 15, 0, 2]
    assert [r.x_3_days_diff for r in got] == [None, None, 5, -15, 4, 18]


def test_absolute_deviations_only_some_windows(spark):
    df = spark.createDataFrame([(5.0, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0)],
                               "x double, x_1_days double, x_mean_3_days double, x_mean_5_days double, "
                               "x_mean_7_days double, x_mean_15_days double, x_mean double")
    r = df.select(*deviation_columns(["x"], absolute=True)).first()
    assert (r.x_1_days_diff, r.x_3_days_diff, r.x_5_days_diff, r.x_7_days_diff) == (3, -3, 3, -3)
    assert (r.x_15_days_diff, r.x_recent_month_diff) == (3, 3)


def test_usage_ratios(spark):
    cols = "smart_5raw double, smart_9raw double, smart_12raw double, smart_197raw double, smart_198raw double, " \
           "smart_241raw double, smart_242raw double"
    rows = [(0.0, 48.0, 4.0, 0.0, 0.0, 60.0, 40.0), (0.0, 48.0, 0.0, 0.0, 0.0, 60.0, 40.0),
            (0.0, 48.0, 0.0, 0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 4.0, 0.0, 0.0, 60.0, 40.0)]
    got = usage_ratios(spark.createDataFrame(rows, cols)).collect()
    assert [(r.io_total, r.io_avg, r.io_avg_start, r.time_per_start) for r in got] == [
        (100, 50, 25, 0.5), (100, 50, -1, -1), (0, 0, None, -1), (100, None, 25, 0)]


def test_delta_ratio_keeps_sign_and_guards_zero(spark):
    df = spark.createDataFrame([("d", 1, D(2025, 1, i), v) for i, v in
                                enumerate([None, 2.0, -4.0, 0.0, 3.0], start=1)],
                               "serial_number string, model int, dt date, x_diff double")
    got = delta_ratio(df, ["x"]).orderBy("dt").collect()
    assert [r.x_delta_ratio for r in got] == [None, None, -2.0, -0.0, None]


def _faults(spark, rows):
    return spark.createDataFrame(rows, "serial_number string, model int, fault_time date, tag int")


def test_label_day_30_boundary_and_fanout(spark):
    panel = spark.createDataFrame([("s", 1, d) for d in (D(2018, 6, 30), D(2018, 7, 1), D(2018, 7, 31),
                                                         D(2018, 8, 2))], "serial_number string, model int, dt date")
    faults = _faults(spark, [("s", 1, D(2018, 7, 31), 3)])
    got = label_horizon(panel, faults).orderBy("dt").collect()
    assert [r.get_fault_in_30_days for r in got] == [0, 1, 1, 1]
    bounded = label_horizon(panel, faults, min_gap_days=0).orderBy("dt").collect()
    assert [r.get_fault_in_30_days for r in bounded] == [0, 1, 1, 0]
    two = _faults(spark, [("s", 1, D(2018, 7, 31), 3), ("s", 1, D(2018, 7, 31), 4)])
    assert label_horizon(panel, two).count() == 8
    none = label_horizon(panel, _faults(spark, [("x", 1, D(2018, 7, 31), 3)])).collect()
    assert {(r.tag, r.get_fault_in_30_days, r.fault_time) for r in none} == {(-1, 0, None)}


def test_observation_gap_row_and_calendar_modes(spark):
    panel = spark.createDataFrame([("s", 1, D(2018, 7, i)) for i in range(1, 11)] + [("h", 1, D(2018, 7, 1))],
                                  "serial_number string, model int, dt date")
    lab = label_horizon(panel, _faults(spark, [("s", 1, D(2018, 7, 10), 0)]), horizon_days=2)
    kept = observation_gap_sample(lab, gap_rows=3).where(F.col("serial_number") == "s").orderBy("dt").collect()
    assert [r.dt.day for r in kept] == [1, 2, 3, 4, 8, 9, 10]
    assert observation_gap_sample(lab, 3).where(F.col("serial_number") == "h").count() == 1
    cal = observation_gap_calendar_sample(lab, gap_days=5).where(F.col("serial_number") == "s").collect()
    assert sorted(r.dt.day for r in cal) == [1, 2, 3, 4, 8, 9, 10]


def test_filter_fault_types(spark):
    df = spark.createDataFrame([(1, 5), (2, 4), (2, -1), (1, 6), (2, 1), (3, -1)], "model int, tag int")
    assert sorted((r.model, r.tag) for r in filter_fault_types(df).collect()) == [(1, 5), (2, -1), (2, 4)]


def test_latest_n_per_disk(spark):
    df = one_disk(spark)
    assert [r.dt.day for r in latest_n(df, 2).orderBy("dt").collect()] == [7, 8]


def test_no_look_ahead(spark):
    """Changing a later reading never changes an earlier feature."""
    base = one_disk(spark)
    changed = base.withColumn("x", F.when(F.col("dt") == D(2018, 7, 8), 999.0).otherwise(F.col("x")))
    cols = [filled_lag("x").alias("a"), trailing_stat("x", "mean", 3).alias("b"),
            trailing_stat("x", "max", 30).alias("c")]
    early = F.col("dt") < D(2018, 7, 8)
    a = base.select("dt", *cols).where(early).orderBy("dt").collect()
    b = changed.select("dt", *cols).where(early).orderBy("dt").collect()
    assert a == b


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partition_count_does_not_matter(spark, parts):
    df = one_disk(spark)
    want = change_features(df, ["x"]).orderBy("dt").collect()
    got = change_features(df.repartition(parts).orderBy(F.rand(1)), ["x"]).orderBy("dt").collect()
    assert got == want


def test_day_window_orders_by_day_number(spark):
    df = one_disk(spark).select("dt", F.count("*").over(day_window().rangeBetween(-2, 0)).alias("n"))
    assert [r.n for r in df.orderBy("dt").collect()] == [1, 2, 3, 1, 2, 3]


def test_label_lists_hold_what_labelling_and_thinning_leave(spark):
    keys = [("a", 1), ("b", 1), (None, 2), ("c", None)]
    days = [(*k, D(2025, 1, 1) + dt.timedelta(days=n)) for k in keys for n in range(0, 60, 2)]
    panel = spark.createDataFrame(days, "serial_number string, model int, dt date")
    faults = spark.createDataFrame(
        [("a", 1, D(2025, 2, 20), 3), ("a", 1, D(2025, 2, 20), 1), ("a", 1, D(2025, 3, 9), None), ("a", 1, D(2025, 3, 20), 2),
         (None, 2, D(2025, 3, 1), 1), ("c", None, D(2025, 3, 1), 1)], "serial_number string, model int, fault_time date, tag int")
    for gap in (0, 7, 500):
        for where in (None, F.col("dt") > D(2025, 1, 9)):
            expected = observation_gap_sample(label_horizon(panel, faults), gap, where=where)
            got = label_lists(panel, faults, gap_rows=gap, where=where).select("*", F.inline("labels")).drop("labels")
            assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
