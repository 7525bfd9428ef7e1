"""Column and row selection: empty or listed columns, history slices,
time splits, entity ids."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failscope.operators.aggregates import column_profile, numeric_columns
from failscope.spec import DISK, PanelSpec


def drop_all_null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove numeric columns without a single value (null or NaN only).

    Which columns are empty depends on the data, so this costs one
    aggregation; only the per-column profile reaches the driver.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    empty = {r.column_name for r in column_profile(df, columns).where("all_null").collect()}
    return df.select(*[c for c in df.columns if c not in empty])


def drop_listed_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns (absent names are ignored)."""
    return df.drop(*[c for c in columns if c in df.columns])


def history_slice(df: DataFrame, day: _dt.date, days_back: int | None = None, time: str = "dt") -> DataFrame:
    """Rows on ``day`` itself, or with ``days_back`` the rows of the
    ``days_back`` days before it, ``[day - days_back, day - 1]``."""
    if days_back is None:
        return df.where(F.col(time) == F.lit(day))
    return df.where(F.col(time).between(day - _dt.timedelta(days=days_back), day - _dt.timedelta(days=1)))


def temporal_split(df: DataFrame, valid_start: _dt.date, embargo_days: int = 0,
                   time: str = "dt") -> tuple[DataFrame, DataFrame]:
    """Training rows before ``valid_start`` and validation rows from it on.

    With an embargo the last ``embargo_days`` training days are left out, so
    training labels that look ahead cannot see validation faults.
    """
    cut = valid_start - _dt.timedelta(days=embargo_days)
    return df.where(F.col(time) < F.lit(cut)), df.where(F.col(time) >= F.lit(valid_start))


def entity_id(spec: PanelSpec = DISK, sep: str = "_") -> Column:
    """One text id per entity, e.g. ``serial_model``; joins use the key itself."""
    return F.concat_ws(sep, *[F.col(c).cast("string") for c in spec.key])


def order_by_time(df: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Rows in day order with a total tie-break on the key (for output)."""
    return df.orderBy(spec.time, *spec.key)
