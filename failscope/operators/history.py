"""Trailing-window statistics and deviations from them (point in time).

For a reading on day D the statistics cover the previous n calendar days
``[D-n, D-1]``, never D itself, so a feature never sees its own day or the
future. Every frame is over the same partitioning, so the whole table costs
one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failscope.operators.windows import day_window, q, window_sql
from failscope.presets import ABSOLUTE_DEVIATIONS, MONTH_WINDOW, TRAILING_WINDOWS
from failscope.spec import DISK, PanelSpec

_AGG = {"mean": F.avg, "max": F.max, "std": F.stddev_samp}


def trailing_stat(c: str, agg: str, days: int, spec: PanelSpec = DISK) -> Column:
    """``agg`` of ``c`` over ``[D-days, D-1]``; null when no value there."""
    return _AGG[agg](c).over(day_window(spec).rangeBetween(-days, -1))


def trailing_columns(
    metric_aggs: Sequence[tuple[str, Sequence[str]]],
    spec: PanelSpec = DISK,
    windows: Sequence[int] = TRAILING_WINDOWS,
    month: int = MONTH_WINDOW,
) -> list[Column]:
    """Per metric: ``{c}_{agg}`` over the month, ``{c}_1_days`` (mean on D-1
    exactly), then ``{c}_{agg}_{n}_days`` for each window n."""
    out = []
    for c, aggs in metric_aggs:
        out += [trailing_stat(c, a, month, spec).alias(f"{c}_{a}") for a in aggs]
        out.append(trailing_stat(c, "mean", 1, spec).alias(f"{c}_1_days"))
        for n in windows:
            out += [trailing_stat(c, a, n, spec).alias(f"{c}_{a}_{n}_days") for a in aggs]
    return out


def deviation_columns(metrics: Sequence[str], absolute: bool = False,
                      windows: Sequence[int] = TRAILING_WINDOWS) -> list[Column]:
    """Value minus its history: ``{c}_1_days_diff``, ``{c}_{n}_days_diff``
    and ``{c}_recent_month_diff``. With ``absolute`` the 1, 5, 15 and 30 day
    deviations become magnitudes while 3 and 7 stay signed."""
    out = []
    for c in metrics:
        pairs = [(f"{c}_1_days_diff", f"{c}_1_days")]
        pairs += [(f"{c}_{n}_days_diff", f"{c}_mean_{n}_days") for n in windows]
        pairs.append((f"{c}_recent_month_diff", f"{c}_mean"))
        for name, ref in pairs:
            e = F.col(c) - F.col(ref)
            if absolute and any(name.endswith(s) for s in ABSOLUTE_DEVIATIONS):
                e = F.abs(e)
            out.append(e.alias(name))
    return out


_SQL_AGG = {"mean": "avg", "max": "max", "std": "stddev_samp"}


def trailing_sql(metric_aggs: Sequence[tuple[str, Sequence[str]]], spec: PanelSpec = DISK,
                 windows: Sequence[int] = TRAILING_WINDOWS, month: int = MONTH_WINDOW) -> list[str]:
    """``trailing_columns`` as SQL expression text (same names and order)."""
    def one(c: str, a: str, n: int, name: str) -> str:
        w = window_sql(spec, f"RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING", by_day=True)
        return f"{_SQL_AGG[a]}({q(c)}) OVER ({w}) AS {q(name)}"

    out = []
    for c, aggs in metric_aggs:
        out += [one(c, a, month, f"{c}_{a}") for a in aggs]
        out.append(one(c, "mean", 1, f"{c}_1_days"))
        for n in windows:
            out += [one(c, a, n, f"{c}_{a}_{n}_days") for a in aggs]
    return out


def history_features(
    panel: DataFrame,
    metric_aggs: Sequence[tuple[str, Sequence[str]]],
    deviations: Sequence[str],
    base: Sequence[str],
    spec: PanelSpec = DISK,
    absolute: bool = False,
) -> DataFrame:
    """Base metrics, trailing statistics and deviations for every reading.

    ``panel`` must hold one reading per entity and day and must reach back the
    month before the first output day; filter output days afterwards.
    """
    key = [q(c) for c in (*spec.key, spec.time, *base)]
    stats = panel.selectExpr(*key, *trailing_sql(metric_aggs, spec))
    return stats.select("*", *deviation_columns(deviations, absolute))
