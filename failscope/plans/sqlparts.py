"""DuckDB SQL fragments restating the cleaning rules, for the SQL checks of the jobs.

Each constant is a list of common table expressions over the raw tables
(registered as views under their table names). The DuckDB statements of the
jobs start from them, so a job and its statement agree on what a clean
reading is. They are tests of the Spark jobs, not an execution path.
"""

from __future__ import annotations

from failscope.presets import ATTRIBUTES
from failscope.sources.telemetry import ARCHIVE_ATTRIBUTES


def _day(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


def _attrs(present: list[str]) -> str:
    out = []
    for c in ATTRIBUTES:
        if c in present:
            out.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            out.append(f"CAST(NULL AS DOUBLE) AS {c}")
    return ", ".join(out)


def _order(attrs) -> str:
    return "".join(f"{c} DESC NULLS LAST, " for c in attrs)


def _list(attrs) -> str:
    return "".join(f", {c}" for c in attrs)


# Day parsing as the jobs do it, for reuse in DuckDB statements.
DAY_OF_LOG_SQL = _day("dt")


def clean_panel_sql(attrs=ATTRIBUTES) -> str:
    """``log_rows`` (raw, day parsed), ``log_ok`` (valid day) and ``panel``:
    one reading per disk and day, the latest collected, ties by the kept
    attribute values."""
    return f"""
log_rows AS (
  SELECT trim(serial_number) AS serial_number, model, {_day('dt')} AS dt, manufacturer,
         collected_at, {_attrs(ATTRIBUTES)}
  FROM smart_log),
log_ok AS (SELECT * FROM log_rows WHERE dt IS NOT NULL),
panel AS (
  SELECT serial_number, model, dt, manufacturer, collected_at{_list(attrs)} FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, model, dt
      ORDER BY collected_at DESC, {_order(attrs)}manufacturer DESC NULLS LAST) AS rn
    FROM log_ok) WHERE rn = 1)"""


def clean_feed_sql(attrs=ATTRIBUTES) -> str:
    """``feed_rows``, ``feed_ok`` and ``feed_panel`` (one reading per disk-day)."""
    return f"""
feed_rows AS (
  SELECT trim(serial_number) AS serial_number, model, {_day('dt')} AS dt, manufacturer,
         record_id, collected_at, {_attrs(ATTRIBUTES)}
  FROM smart_feed),
feed_ok AS (SELECT * FROM feed_rows WHERE dt IS NOT NULL),
feed_panel AS (
  SELECT serial_number, model, dt, manufacturer, record_id, collected_at{_list(attrs)} FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, model, dt
      ORDER BY collected_at DESC, record_id DESC, {_order(attrs)}manufacturer DESC NULLS LAST) AS rn
    FROM feed_ok) WHERE rn = 1)"""


# Archive rows cleaned like log rows (day from a yyyyMMdd number).
CLEAN_ARCHIVE_SQL = f"""
archive_rows AS (
  SELECT trim(serial_number) AS serial_number, model, {_day('CAST(dt AS VARCHAR)')} AS dt,
         manufacturer, CAST(NULL AS TIMESTAMP) AS collected_at, {_attrs(ARCHIVE_ATTRIBUTES)}
  FROM smart_archive),
archive_ok AS (SELECT * FROM archive_rows WHERE dt IS NOT NULL)"""


def unified_sql(sources: list[str], attrs=ATTRIBUTES) -> str:
    """The ``history`` CTE over the named exports (log, feed, archive): one
    reading per disk and day, feed over log over archive, latest collected."""
    parts = []
    rank = {"archive": 1, "log": 2, "feed": 3}
    for s in sources:
        src = {"log": "log_ok", "feed": "feed_ok", "archive": "archive_ok"}[s]
        rid = "record_id" if s == "feed" else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT serial_number, model, dt, manufacturer, collected_at, {rid} AS record_id"
            f"{_list(attrs)}, '{s}' AS source, {rank[s]} AS src_rank FROM {src}"
        )
    union = " UNION ALL ".join(parts)
    return f"""
history AS (
  SELECT serial_number, model, dt, manufacturer, source, collected_at{_list(attrs)} FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, model, dt
      ORDER BY src_rank DESC, collected_at DESC NULLS LAST, record_id DESC NULLS LAST, {_order(attrs)}
               manufacturer DESC NULLS LAST) AS rn
    FROM ({union})) WHERE rn = 1)"""


# The fault table used for labels.
FAULTS_SQL = """
faults AS (
  SELECT DISTINCT trim(serial_number) AS serial_number, CAST(model AS INTEGER) AS model,
         CASE WHEN regexp_full_match(CAST(fault_time AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(CAST(fault_time AS VARCHAR), '%Y-%m-%d') AS DATE) END AS fault_time,
         CAST(tag AS INTEGER) AS tag
  FROM disk_faults),
fault_log AS (SELECT * FROM faults WHERE fault_time IS NOT NULL)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)
