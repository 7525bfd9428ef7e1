"""Date parsing for reading days that arrive as text or integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(text: Column | str) -> Column:
    """Parse a reading day written as ``yyyyMMdd`` or ``yyyy-MM-dd``.

    The shape is checked first, so lenient parses (``2025-3-1``) and junk
    (``0``, ``NaT``, ``31/08/2025``, ``20250231``) give null instead of an
    error. Parsing is per row, so one bad row never spoils a column. Both
    shapes share one parse: filters on the day repeat this expression, and Java
    never compiles the code of a wide scan once it grows past 8000 bytes.
    """
    s = F.col(text) if isinstance(text, str) else text
    return F.when(s.rlike(r"^([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})$"), F.try_to_date(F.replace(s, F.lit("-"), F.lit("")), "yyyyMMdd"))


def parse_iso_day(text: Column | str) -> Column:
    """Parse an ISO ``yyyy-MM-dd`` day; anything else gives null."""
    s = F.col(text) if isinstance(text, str) else text
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for ``rangeBetween`` frames over calendar days."""
    d = F.col(day) if isinstance(day, str) else day
    return F.unix_date(d)


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "month")


def day_text_between(text: Column | str, start, end) -> Column:
    """Cheap pre-filter on raw day text that Parquet can push down.

    True for every valid ``yyyyMMdd`` or ``yyyy-MM-dd`` text whose day lies in
    ``[start, end]`` (same-width digit strings sort like their days); junk that
    slips through is removed when the day is parsed.
    """
    s = F.col(text) if isinstance(text, str) else text
    compact = s.between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))
    iso = s.between(start.isoformat(), end.isoformat())
    return compact | iso


def day_number_between(num: Column | str, start, end) -> Column:
    """Pre-filter for days stored as ``yyyyMMdd`` integers."""
    s = F.col(num) if isinstance(num, str) else num
    return s.between(int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d")))
