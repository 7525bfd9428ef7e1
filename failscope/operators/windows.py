"""Per-entity window operators: lags, forward fill, look-back value, ratios.

Row-based operators (``lag_metrics``, ``filled_lag``, ``latest_n``) count
readings whatever the date gap; day-based ones (``lookback``) count calendar
days. All frames over one ``PanelSpec`` share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from failscope.spec import DISK, PanelSpec


def row_window(spec: PanelSpec = DISK, tiebreak: Sequence[str] = ()) -> WindowSpec:
    """Readings of one entity in time order."""
    return Window.partitionBy(*spec.key).orderBy(spec.time, *tiebreak)


def day_window(spec: PanelSpec = DISK) -> WindowSpec:
    """Readings of one entity ordered by day number, for calendar frames."""
    return Window.partitionBy(*spec.key).orderBy(F.unix_date(F.col(spec.time)))


def q(name: str) -> str:
    """Quote a column name for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def window_sql(spec: PanelSpec = DISK, frame: str | None = None, by_day: bool = False) -> str:
    """The OVER clause of an entity window, for expressions written as SQL
    text (one parse for a whole projection instead of one call per column)."""
    order = f"unix_date({q(spec.time)})" if by_day else q(spec.time)
    out = f"PARTITION BY {', '.join(q(k) for k in spec.key)} ORDER BY {order}"
    return f"{out} {frame}" if frame else out


RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def filled_value(c: str, spec: PanelSpec = DISK, lookback_days: int | None = None) -> Column:
    """Last non-null value up to and including this reading; with
    ``lookback_days`` only values at most that many days old count."""
    if lookback_days is None:
        w = row_window(spec).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = day_window(spec).rangeBetween(-lookback_days, Window.currentRow)
    return F.last(c, ignorenulls=True).over(w)


def filled_lag(c: str, spec: PanelSpec = DISK, lookback_days: int | None = None) -> Column:
    """Last non-null value strictly before this reading (the filled lag)."""
    if lookback_days is None:
        w = row_window(spec).rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = day_window(spec).rangeBetween(-lookback_days, -1)
    return F.last(c, ignorenulls=True).over(w)


def lag_metrics(df: DataFrame, metrics: Sequence[str], spec: PanelSpec = DISK) -> DataFrame:
    """``{c}_shift`` = the value on the previous reading of the entity."""
    w = row_window(spec)
    return df.select("*", *[F.lag(c).over(w).alias(f"{c}_shift") for c in metrics])


def forward_fill(df: DataFrame, metrics: Sequence[str], spec: PanelSpec = DISK,
                 lookback_days: int | None = None) -> DataFrame:
    """Replace nulls by the last earlier non-null value; leading nulls stay."""
    filled = {c: filled_value(c, spec, lookback_days).alias(c) for c in metrics}
    return df.select(*[filled.get(c, F.col(c)) for c in df.columns])


def delta_ratio(df: DataFrame, metrics: Sequence[str], spec: PanelSpec = DISK) -> DataFrame:
    """``{c}_delta_ratio`` = ``{c}_diff`` over the previous reading's ``{c}_diff``,
    sign kept; null on the first reading, on nulls and on a zero divisor."""
    w = row_window(spec)
    return df.select(
        *spec.key, spec.time,
        *[F.try_divide(F.col(f"{c}_diff"), F.lag(f"{c}_diff").over(w)).alias(f"{c}_delta_ratio")
          for c in metrics],
    )


def latest_n(df: DataFrame, n: int, spec: PanelSpec = DISK) -> DataFrame:
    """The ``n`` most recent readings of every entity."""
    w = Window.partitionBy(*spec.key).orderBy(F.col(spec.time).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
