"""Turning scores into alerts: daily top k, threshold, first alert per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failscope.presets import ALERT_MANUFACTURER
from failscope.spec import DISK, PanelSpec


def daily_top_k(scored: DataFrame, k: int, score: str = "score", spec: PanelSpec = DISK,
                rank: str = "rank") -> DataFrame:
    """The ``k`` highest scores of each day, ties by key ascending; ``rank``
    is 1 for the highest. Spark plans the rank filter as a window group limit
    that keeps only k rows per day in every task before the shuffle."""
    w = Window.partitionBy(spec.time).orderBy(F.col(score).desc(), *[F.col(c).asc() for c in spec.key])
    return scored.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def threshold_alerts(scored: DataFrame, threshold: float, score: str = "score",
                     segment: dict | None = None) -> DataFrame:
    """Rows scoring strictly above ``threshold`` (and in ``segment``)."""
    cond = F.col(score) > threshold
    for c, v in (segment or {}).items():
        cond = cond & (F.col(c) == v)
    return scored.where(cond)


def first_alert_per_entity(alerts: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """The earliest alert of each entity, even if a later one scores higher.

    An aggregation (``min`` of a struct led by the day), so it is combined
    map-side and never gathers an entity's alerts in one place.
    """
    rest = [c for c in alerts.columns if c not in (*spec.key, spec.time)]
    first = F.min(F.struct(spec.time, *rest)).alias("_first")
    return alerts.groupBy(*spec.key).agg(first).select(
        *spec.key, *[F.col(f"_first.{c}").alias(c) for c in (spec.time, *rest)]
    ).select(*alerts.columns)


def format_alerts(alerts: DataFrame, manufacturer: str = ALERT_MANUFACTURER) -> DataFrame:
    """Submission columns: manufacturer, model, serial_number, dt."""
    return alerts.select(F.lit(manufacturer).alias("manufacturer"), "model", "serial_number", "dt")
