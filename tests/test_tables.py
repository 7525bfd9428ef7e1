"""Keyed tables: batches leave the files of other keys alone and can be replayed."""

import os

from failscope.session import run_folder
from failscope.sources.tables import compact, read_keyed, replace_keys, upsert_min, write_keyed

SCHEMA = "serial_number string, model int, v int"


def _files(folder):
    return {(root, f): os.stat(os.path.join(root, f)).st_mtime_ns for root, _, names in os.walk(folder) for f in names}


def _rows(df):
    return sorted(tuple(r) for r in df.select("serial_number", "model", "v").collect())


def test_batches_replace_only_their_keys(spark):
    path = run_folder(spark, "t_tables")
    write_keyed(spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("c", 1, 4)], SCHEMA), path)
    before = _files(f"{path}/rows")
    batch = spark.createDataFrame([("a", 1, 9), ("d", 1, 5)], SCHEMA)
    keys = spark.createDataFrame([("a", 1), ("c", 1), ("d", 1)], "serial_number string, model int")
    for _ in range(2):
        replace_keys(path, 1, keys, batch)
        assert _rows(read_keyed(spark, path)) == [("a", 1, 9), ("b", 1, 3), ("d", 1, 5)]
    after = _files(f"{path}/rows")
    assert {k: after[k] for k in before} == before
    assert _rows(read_keyed(spark, path, besides=1)) == [("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("c", 1, 4)]
    target = run_folder(spark, "t_tables_compact")
    compact(spark, path, target)
    assert _rows(read_keyed(spark, target)) == _rows(read_keyed(spark, path))


def test_upsert_min_stores_only_improvements(spark):
    path = run_folder(spark, "t_min")
    write_keyed(spark.createDataFrame([("a", 1, 5), ("b", 1, 5)], SCHEMA), path)
    batch = spark.createDataFrame([("a", 1, 7), ("b", 1, 3), ("b", 1, 4), ("c", 1, 8)], SCHEMA)
    for _ in range(2):
        upsert_min(spark, path, 1, batch, "v")
        assert _rows(read_keyed(spark, path)) == [("a", 1, 5), ("b", 1, 3), ("c", 1, 8)]
    assert _rows(spark.read.parquet(f"{path}/rows/version=1")) == [("b", 1, 3), ("c", 1, 8)]
