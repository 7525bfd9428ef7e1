"""Null-safe arithmetic for telemetry ratios.

Spark runs with ANSI mode on, where ``x / 0`` raises; every division here is a
``try_divide`` so a zero divisor gives null, never infinity or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    """NaN is a missing reading, like null."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when ``den`` is 0 or either side is null."""
    return F.try_divide(_c(num), _c(den))


def change_rate(diff: Column | str, previous: Column | str) -> Column:
    """Relative change ``|diff / previous|``; null when ``previous`` is 0 or null."""
    return F.abs(F.try_divide(_c(diff), _c(previous)))


def clip_upper(x: Column | str, cap: float = 1.0) -> Column:
    """Cap at ``cap`` while keeping null as null (``least`` would give ``cap``)."""
    c = _c(x)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def per_start_ratio(num: Column | str, starts: Column | str) -> Column:
    """``num / starts`` where a disk with zero starts gives -1, or null when the
    numerator is zero as well (0 / 0 has no meaning)."""
    n, s = _c(num), _c(starts)
    return F.try_divide(n, F.when(s == 0, -n).otherwise(s))
