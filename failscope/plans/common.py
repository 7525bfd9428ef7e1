"""Loading the fleet tables in their clean forms, shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from failscope.presets import ATTRIBUTES
from failscope.sources.faults import load_fault_log, read_fault_log
from failscope.sources.telemetry import (
    clean_log, raw_days, read_smart_archive, read_smart_feed, read_smart_log,
    table_path, unified_history,
)


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_smart_log(spark, table_path(data_dir, "smart_log"))


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_smart_feed(spark, table_path(data_dir, "smart_feed"))


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_smart_archive(spark, table_path(data_dir, "smart_archive"))


def panel(spark: SparkSession, data_dir: str, start: _dt.date | None = None,
          end: _dt.date | None = None, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The clean log panel, optionally only days in ``[start, end]`` and only
    the named attributes (the scan then reads just those columns)."""
    p = clean_log(raw_days(raw_log(spark, data_dir), start, end), attributes)
    if start is not None:
        p = p.where(p.dt >= start)
    if end is not None:
        p = p.where(p.dt <= end)
    return p


def history(spark: SparkSession, data_dir: str, sources=("archive", "log", "feed"),
            start: _dt.date | None = None, end: _dt.date | None = None,
            attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The unified history of the named exports, optionally for ``[start, end]``."""
    parts = {}
    if "archive" in sources:
        parts["archive"] = raw_days(raw_archive(spark, data_dir), start, end)
    if "log" in sources:
        parts["log"] = raw_days(raw_log(spark, data_dir), start, end)
    if "feed" in sources:
        parts["feed"] = raw_days(raw_feed(spark, data_dir), start, end)
    h = unified_history(**parts, attributes=attributes)
    if start is not None:
        h = h.where(h.dt >= start)
    if end is not None:
        h = h.where(h.dt <= end)
    return h


def faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned fault table."""
    return load_fault_log(read_fault_log(spark, table_path(data_dir, "disk_faults")))
