"""Shared fixtures: one local Spark session and the fleet test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["smart_log", "smart_feed", "smart_archive", "disk_faults"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="failscope-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("failscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", root)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(root)
    yield s


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
        return v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str, columns=None, rel=1e-6):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    columns = columns or spark_df.columns
    got = [r.asDict() for r in spark_df.select(*columns).collect()]
    ref = duck(data_dir).sql(sql).df()
    want = ref[columns].to_dict("records")
    a, b = rows_of(got, columns), rows_of(want, columns)
    assert len(a) == len(b), f"row count {len(a)} != DuckDB {len(b)}"
    for x, y in zip(a, b):
        for cx, cy in zip(x, y):
            if isinstance(cx, float) and isinstance(cy, float):
                assert math.isclose(cx, cy, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert cx == cy, (x, y)
