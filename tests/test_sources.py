"""Cleaning rules for the raw exports, the fault log and file sources."""

import datetime as dt

from pyspark.sql import functions as F

from failscope.functions.dates import parse_day
from failscope.sources.faults import load_fault_log
from failscope.sources.files import read_alert_file, scan_csv, write_alert_file
from failscope.sources.telemetry import LOG_SCHEMA, clean_log, quarantined_log_rows
from pyspark.sql import types as T


def test_parse_day_accepts_two_shapes_only(spark):
    texts = ["20250301", "2025-03-01", "20250231", "2025-13-01", "0", "31/08/2025", "NaT", "", None, "2025-3-1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day("t").alias("d")).collect()]
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 1)] + [None] * 8


def _log(spark, rows):
    full = []
    for serial, day, at, v in rows:
        rec = {f.name: None for f in LOG_SCHEMA.fields}
        rec.update(serial_number=serial, model=1, manufacturer="A", dt=day, collected_at=at, smart_5raw=v)
        full.append(rec)
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_clean_log_collapses_repeats_and_keeps_latest_reading(spark):
    t = dt.datetime
    raw = _log(spark, [
        (" s1", "20250301", t(2025, 3, 1, 5), 1.0),
        ("s1", "2025-03-01", t(2025, 3, 1, 5), 1.0),        # same reading in ISO form
        ("s1", "20250301", t(2025, 3, 1, 9), 2.0),          # second reading, later
        ("s1", "20250231", t(2025, 3, 1, 9), 3.0),          # junk day
        ("s1", None, t(2025, 3, 1, 9), 3.0),
        ("s2", "20250302", t(2025, 3, 2, 1), float("nan")),
    ])
    got = clean_log(raw).orderBy("serial_number").collect()
    assert [(r.serial_number, r.dt, r.smart_5raw) for r in got] == [
        ("s1", dt.date(2025, 3, 1), 2.0), ("s2", dt.date(2025, 3, 2), None)]
    q = quarantined_log_rows(raw).collect()
    assert sorted((r.dt_text, r.reason) for r in q if r.dt_text) == [("20250231", "bad_dt")]
    assert [r.reason for r in q if r.dt_text is None] == ["missing_dt"]


def test_fault_log_trims_parses_and_dedupes(spark):
    raw = spark.createDataFrame(
        [("A", 1, "s1 ", "2025-03-01", 1, "1s1"), ("A", 1, "s1", "2025-03-01", 1, "1s1"),
         ("A", 1, "s1", "2025-03-01", 2, "1s1"), ("A", 1, "s2", "bad", 0, "1s2")],
        "manufacturer string, model int, serial_number string, fault_time string, tag int, key string")
    got = sorted(tuple(r) for r in load_fault_log(raw).collect())
    assert got == [("s1", 1, dt.date(2025, 3, 1), 1), ("s1", 1, dt.date(2025, 3, 1), 2)]


def test_csv_files_align_by_header_name(spark, tmp_path):
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text("k,x,y\n1,10,20\n")
    b.write_text("k,y,x\n2,200,100\n")
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("x", T.IntegerType()),
                           T.StructField("y", T.IntegerType())])
    got = sorted(tuple(r) for r in scan_csv(spark, [str(a), str(b)], schema).collect())
    assert got == [(1, 10, 20), (2, 100, 200)]


def test_alert_file_is_headerless_and_replaces_only_written_days(spark, tmp_path):
    d1, d2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    df = spark.createDataFrame([("A", 2, "s1", d1), ("A", 1, "s2", d2), ("A", 1, "s2", d1)],
                               "manufacturer string, model int, serial_number string, dt date")
    path = str(tmp_path / "alerts")
    write_alert_file(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["A,1,s2,2025-09-01", "A,1,s2,2025-09-02", "A,2,s1,2025-09-01"]
    write_alert_file(df.where(F.col("dt") == d2).withColumn("serial_number", F.lit("s9")), path)
    got = sorted((r.serial_number, r.dt) for r in read_alert_file(spark, path).collect())
    assert got == [("s1", d1), ("s2", d1), ("s9", d2)]
    write_alert_file(df, str(tmp_path / "gz"), compression="gzip")
    assert read_alert_file(spark, str(tmp_path / "gz")).count() == 3
