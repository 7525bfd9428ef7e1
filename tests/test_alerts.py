import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from failscope.operators.alerts import daily_top_k, first_alert_per_entity, threshold_alerts
from failscope.plans import alerts


def test_top_changed_disks_daily_matches_duckdb(spark, sf_dir):
    df = alerts.top_changed_disks_daily(spark, sf_dir)
    assert_same_rows(df, alerts.TOP_CHANGED_DISKS_DAILY_SQL, sf_dir)
    per_day = df.groupBy("dt").count().agg(F.max("count")).first()[0]
    assert per_day <= 19


def test_top_k_ties_by_key_and_short_days(spark):
    rows = [(dt.date(2025, 9, 1), "b", 1, 0.5), (dt.date(2025, 9, 1), "a", 2, 0.5),
            (dt.date(2025, 9, 1), "a", 1, 0.5), (dt.date(2025, 9, 2), "z", 1, 0.1)]
    df = spark.createDataFrame(rows, "dt date, serial_number string, model int, score double")
    got = daily_top_k(df, 2).orderBy("dt", "rank").collect()
    assert [(r.serial_number, r.model, r.rank) for r in got] == [("a", 1, 1), ("a", 2, 2), ("z", 1, 1)]


def test_threshold_is_strict_and_first_alert_wins(spark):
    rows = [("s", 2, dt.date(2025, 9, 2), 0.9), ("s", 2, dt.date(2025, 9, 1), 0.2),
            ("t", 2, dt.date(2025, 9, 1), 0.0), ("u", 1, dt.date(2025, 9, 1), 5.0)]
    df = spark.createDataFrame(rows, "serial_number string, model int, dt date, score double")
    got = first_alert_per_entity(threshold_alerts(df, 0.0, segment={"model": 2})).collect()
    assert [(r.serial_number, r.dt, r.score) for r in got] == [("s", dt.date(2025, 9, 1), 0.2)]


def test_a_day_without_alerts_counts_as_finished(spark, small_dir, tmp_path):
    from failscope.plans.alerts import run_daily_alerts
    from failscope.sources.telemetry import table_path

    # Made for the test: the feed's last day holds only a disk without any history, so it has no score.
    folder = str(tmp_path)
    for name in ("smart_log", "smart_feed"):
        rows = spark.read.parquet(table_path(small_dir, name))
        if name == "smart_feed":
            new = rows.where("dt = '20250905'").limit(1).withColumn("serial_number", F.lit("SNEW")).withColumn("dt", F.lit("20250930"))
            rows = rows.where("dt < '20250906'").unionByName(new)
        rows.write.parquet(f"{folder}/{name}.parquet")
    days = run_daily_alerts(spark, folder, f"{folder}/alerts")
    assert dt.date(2025, 9, 30) in days
    assert spark.read.parquet(f"{folder}/alerts").where("dt = '2025-09-30'").count() == 0
    assert run_daily_alerts(spark, folder, f"{folder}/alerts") == []
