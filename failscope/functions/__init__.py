"""Scalar column expressions (JVM-side, codegen friendly)."""

from failscope.functions.dates import parse_day, day_number, month_start
from failscope.functions.arith import (
    nan_to_null, safe_ratio, change_rate, clip_upper, per_start_ratio,
)

__all__ = [
    "parse_day", "day_number", "month_start", "nan_to_null", "safe_ratio",
    "change_rate", "clip_upper", "per_start_ratio",
]
