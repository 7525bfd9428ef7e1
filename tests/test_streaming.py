"""Streaming jobs: a run stopped part-way and restarted from its saved
progress ends with the same tables as the batch jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows_of
from failscope.plans import alerts, common, streams
from failscope.session import run_folder
from failscope.sources.tables import read_keyed
from failscope.sources.telemetry import FEED_SCHEMA, table_path
from failscope.streaming.feed import DailyAlerts, DiskDayRecompute
from failscope.streaming.store import ReadingStore


@pytest.fixture(scope="module")
def feed_parts(spark, sf_dir):
    """The feed cut into arrival-ordered files, as a collector would deliver it."""
    out = run_folder(spark, "feed_parts")
    feed = spark.read.parquet(table_path(sf_dir, "smart_feed"))
    feed.withColumn("part", (F.dayofmonth("collected_at") / 8).cast("int") + 10 * F.month("collected_at")).repartition(
        "part").write.partitionBy("part").parquet(f"{out}/staged")
    parts = sorted(os.listdir(f"{out}/staged"))
    parts = [p for p in parts if p.startswith("part=")]
    files = []
    for i, p in enumerate(parts):
        df = spark.read.parquet(f"{out}/staged/{p}")
        target = f"{out}/files/{i:03d}"
        df.coalesce(1).write.parquet(target)
        files.append(target)
    return out, files


def _deliver(spark, files, folder, tag="a"):
    """Copy delivery files into the folder the stream watches."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                src = os.path.join(f, name)
                dst = os.path.join(folder, f"{tag}-{os.path.basename(f)}-{name}")
                with open(src, "rb") as a, open(dst, "wb") as b:
                    b.write(a.read())


def _same(a, b):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols) == rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def test_daily_alerts_revised_and_resumed(spark, sf_dir, feed_parts):
    base, files = feed_parts
    out = run_folder(spark, "t_alerts")
    store = streams.seeded_store(spark, sf_dir, f"{out}/store", [alerts.SCORE_METRIC],
                                 dt.date(2025, 8, 10), dt.date(2025, 8, 31))
    half = len(files) // 2
    _deliver(spark, files[:half], f"{out}/in")
    streams.run_stream_daily_alerts(spark, f"{out}/in", store, out, f"{out}/progress", max_files_per_trigger=1)
    _deliver(spark, files[half:], f"{out}/in")
    res = streams.run_stream_daily_alerts(spark, f"{out}/in", store, out, f"{out}/progress", max_files_per_trigger=1)
    _same(res, alerts.top_changed_disks_daily(spark, sf_dir))


def _readings(spark, rows):
    """Feed records made up for a test: serial, day, written volume and arrival day."""
    schema = [f for f in FEED_SCHEMA.fields if f.name in ("dt", "serial_number", "model", "manufacturer", "record_id", "collected_at")]
    data = [{"serial_number": s, "model": 1, "manufacturer": "A", "dt": f"202509{day:02d}", "record_id": 100 * arrived + k,
             "collected_at": dt.datetime(2025, 9, arrived)} for k, (s, day, _, arrived) in enumerate(rows)]
    df = spark.createDataFrame([tuple(d[f.name] for f in schema) for d in data], T.StructType(schema))
    volume = spark.createDataFrame([(d["record_id"], float(r[2])) for d, r in zip(data, rows)], "record_id long, v double")
    df = df.join(volume, "record_id")
    have = {f.name for f in schema}
    return df.select(*[F.col(f.name) if f.name in have else
                       (F.col("v") if f.name == alerts.SCORE_METRIC else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in FEED_SCHEMA.fields])


def test_late_reading_touches_its_own_disk_and_can_empty_a_day(spark):
    out = run_folder(spark, "t_revised")
    store = ReadingStore(spark, f"{out}/store", [alerts.SCORE_METRIC])
    scores = DiskDayRecompute(store, f"{out}/scores", alerts.change_scores, 21, 21, dt.date(2025, 9, 1), dt.date(2025, 9, 30))
    handle = DailyAlerts(scores, f"{out}/alerts", 19)
    handle(_readings(spark, [("a", 1, 10, 2), ("a", 2, 20, 3), ("b", 1, 10, 2), ("b", 3, 15, 4)]), 0)
    found = lambda: {(r.dt.day, r.serial_number, r.score) for r in read_keyed(spark, f"{out}/alerts").collect()}
    assert found() == {(2, "a", 1.0), (3, "b", 0.5)}
    # The first reading of disk a is corrected to 0: its rate of change on day 2 is undefined.
    late = _readings(spark, [("a", 1, 0, 9)])
    for _ in range(2):  # a replayed batch changes nothing
        handle(late, 1)
        assert found() == {(3, "b", 0.5)}
    assert {r.serial_number for r in spark.read.parquet(f"{out}/scores/keys/version=2").collect()} == {"a"}


def test_a_delivery_reads_only_the_days_around_it(spark):
    out = run_folder(spark, "t_bounded")
    store = ReadingStore(spark, f"{out}/store", [alerts.SCORE_METRIC])
    read = []

    def compute(history, start, end):
        read.append({(r.serial_number, r.dt.day) for r in history.collect()})
        return alerts.change_scores(history, start, end, lookback_days=3)

    handle = DiskDayRecompute(store, f"{out}/scores", compute, 3, 3, dt.date(2025, 9, 1), dt.date(2025, 9, 30))
    handle(_readings(spark, [(s, day, 10 + day, 29) for s in ("a", "b") for day in range(1, 29)]), 0)
    handle(_readings(spark, [("a", 10, 99, 30), ("b", 20, 99, 30)]), 1)
    assert read[1] == {("a", day) for day in range(7, 14)} | {("b", day) for day in range(17, 24)}
    whole = alerts.change_scores(store.read(), dt.date(2025, 9, 1), dt.date(2025, 9, 30), lookback_days=3)
    _same(read_keyed(spark, f"{out}/scores"), whole)
    handle(_readings(spark, []), 2)  # a delivery without readings changes nothing
    _same(read_keyed(spark, f"{out}/scores"), whole)


def test_counts_and_late_rows_do_not_depend_on_batches(spark, sf_dir, feed_parts):
    base, files = feed_parts
    out = run_folder(spark, "t_counts")
    _deliver(spark, files, f"{out}/in")
    counts = streams.run_stream_fleet_counts(spark, f"{out}/in", f"{out}/c", f"{out}/pc", max_files_per_trigger=1)
    _same(counts, streams.stream_fleet_daily_counts(spark, sf_dir))
    late = streams.run_stream_late_rows(spark, f"{out}/in", f"{out}/l", f"{out}/pl", max_files_per_trigger=2)
    _same(late, streams.stream_late_rows(spark, sf_dir))


def test_ingest_applies_redeliveries_once(spark, sf_dir, feed_parts):
    base, files = feed_parts
    out = run_folder(spark, "t_ingest")
    _deliver(spark, files, f"{out}/in")
    _deliver(spark, files[:2], f"{out}/in", tag="again")
    got = streams.run_stream_ingest(spark, f"{out}/in", f"{out}/store", f"{out}/p", max_files_per_trigger=3)
    from failscope.sources.telemetry import clean_feed

    _same(got, clean_feed(common.raw_feed(spark, sf_dir)))


def test_late_rows_same_when_deliveries_come_out_of_order(spark, sf_dir, feed_parts):
    base, files = feed_parts
    out = run_folder(spark, "t_late_order")
    half = len(files) // 2
    _deliver(spark, files[half:], f"{out}/in", tag="b")
    streams.run_stream_late_rows(spark, f"{out}/in", f"{out}/l", f"{out}/p", max_files_per_trigger=1)
    _deliver(spark, files[:half], f"{out}/in", tag="c")
    late = streams.run_stream_late_rows(spark, f"{out}/in", f"{out}/l", f"{out}/p", max_files_per_trigger=1)
    _same(late, streams.stream_late_rows(spark, sf_dir))
