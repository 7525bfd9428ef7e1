"""Readers, cleaners and writers for telemetry and fault tables."""

from failscope.sources.telemetry import (
    LOG_SCHEMA, FEED_SCHEMA, ARCHIVE_SCHEMA, table_path, read_smart_log,
    read_smart_feed, read_smart_archive, accepted_log_rows, quarantined_log_rows,
    collapse_daily, clean_log, feed_rows, clean_feed, archive_rows,
    clean_archive, unified_history,
)
from failscope.sources.faults import read_fault_log, load_fault_log

__all__ = [
    "LOG_SCHEMA", "FEED_SCHEMA", "ARCHIVE_SCHEMA", "table_path", "read_smart_log",
    "read_smart_feed", "read_smart_archive", "accepted_log_rows",
    "quarantined_log_rows", "collapse_daily", "clean_log", "feed_rows",
    "clean_feed", "archive_rows", "clean_archive", "unified_history",
    "read_fault_log",
]
