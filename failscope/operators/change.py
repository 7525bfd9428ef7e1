"""Change features: filled value, lag, difference and change rate, plus the
usage ratios derived from the filled counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from failscope.operators.windows import RUNNING, q, window_sql
from failscope.spec import DISK, PanelSpec

USAGE_COLUMNS = ["remap_cnt", "bad_sector_cnt", "io_total", "io_avg", "io_avg_start", "time_per_start"]


def change_features(
    panel: DataFrame,
    metrics: Sequence[str],
    spec: PanelSpec = DISK,
    lookback_days: int | None = None,
    clip: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per metric ``c`` (filled), ``c_shift``, ``c_diff``, ``c_diff_rate``.

    ``c`` is the last non-null value so far and ``c_shift`` the last non-null
    value before this reading, so the lag is taken over readings whatever the
    date gap. With ``lookback_days`` both only see that many days back (the
    scoring form). ``c_diff_rate = |c_diff / c_shift|``, null when the shift is
    0 or null, capped at 1 unless ``clip`` is off. One window stage computes
    every metric.
    """
    return changes_of(filled_and_shifted(panel, metrics, spec, lookback_days, carry), metrics, clip)


def filled_and_shifted(panel: DataFrame, metrics: Sequence[str], spec: PanelSpec = DISK, lookback_days: int | None = None,
                       carry: Sequence[str] = ()) -> DataFrame:
    """The part of ``change_features`` that looks at other readings: ``c`` and ``c_shift``."""
    key = [q(c) for c in (*spec.key, spec.time, *carry)]
    if lookback_days is None:
        # The last value before this reading is the previous reading's filled
        # value: a running frame plus a lag, both linear per entity.
        run, w = window_sql(spec, RUNNING), window_sql(spec)
        filled = panel.selectExpr(*key, *[f"last({q(c)}, true) OVER ({run}) AS {q(c)}" for c in metrics])
        return filled.selectExpr(*key, *[x for c in metrics for x in (
            q(c), f"lag({q(c)}) OVER ({w}) AS {q(c + '_shift')}")])
    cur = window_sql(spec, f"RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW", by_day=True)
    prev = window_sql(spec, f"RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING", by_day=True)
    return panel.selectExpr(*key, *[x for c in metrics for x in (
        f"last({q(c)}, true) OVER ({cur}) AS {q(c)}", f"last({q(c)}, true) OVER ({prev}) AS {q(c + '_shift')}")])


def changes_of(shifted: DataFrame, metrics: Sequence[str], clip: bool = True) -> DataFrame:
    """The part of ``change_features`` within a reading: ``c_diff`` and ``c_diff_rate`` beside ``c`` and ``c_shift``."""
    made = {name for c in metrics for name in (c, c + "_shift")}
    cols = [q(c) for c in shifted.columns if c not in made]
    for c in metrics:
        v, sh = q(c), q(c + "_shift")
        rate = f"abs(try_divide({v} - {sh}, {sh}))"
        if clip:
            rate = f"CASE WHEN {rate} > 1 THEN 1.0D ELSE {rate} END"
        cols += [v, sh, f"{v} - {sh} AS {q(c + '_diff')}", f"{rate} AS {q(c + '_diff_rate')}"]
    return shifted.selectExpr(*cols)


def usage_ratios(df: DataFrame) -> DataFrame:
    """Sector counts, I/O volume and per-day / per-start usage from filled
    attributes. ``smart_9raw`` becomes days (its shift and diff stay in hours);
    a disk with zero starts gets -1, or null when the numerator is 0 too."""
    days = "(`smart_9raw` / 24)"
    io = "(`smart_241raw` + `smart_242raw`)"

    def per_start(num: str) -> str:
        return f"try_divide({num}, CASE WHEN `smart_12raw` = 0 THEN -{num} ELSE `smart_12raw` END)"

    ratios = {
        "remap_cnt": "`smart_5raw` - `smart_197raw`",
        "bad_sector_cnt": "`smart_197raw` + `smart_198raw`",
        "io_total": io,
        "io_avg": f"try_divide({io}, {days})",
        "io_avg_start": per_start(io),
        "time_per_start": per_start(days),
    }
    base = [q(c) if c != "smart_9raw" else f"{days} AS `smart_9raw`" for c in df.columns]
    return df.selectExpr(*base, *[f"{ratios[c]} AS {q(c)}" for c in USAGE_COLUMNS])
