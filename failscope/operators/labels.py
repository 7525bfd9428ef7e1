"""Labelling readings against the fault log, and training-row sampling."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failscope.operators.joins import broadcast_if_small
from failscope.presets import LEARNABLE_TAGS
from failscope.spec import DISK, PanelSpec

LABEL = "get_fault_in_30_days"


def label_horizon(
    panel: DataFrame,
    faults: DataFrame,
    horizon_days: int = 30,
    min_gap_days: int | None = None,
    spec: PanelSpec = DISK,
    label: str = LABEL,
) -> DataFrame:
    """Join every reading to every fault of its entity and label it.

    ``label`` is 1 when ``fault_time - dt <= horizon_days``; without a lower
    bound readings after the fault day are positive too, with
    ``min_gap_days=0`` they are not (a two-sided horizon). An entity without faults keeps one
    row with ``fault_time`` null and ``tag`` -1; one with f fault rows yields f
    rows per reading. Only key, ``fault_time`` and ``tag`` are taken from the
    faults, so no column is duplicated.
    """
    f = faults.select(*spec.key, "fault_time", "tag")
    joined = panel.join(broadcast_if_small(f), list(spec.key), "left")
    gap = F.datediff("fault_time", spec.time)
    hit = gap <= horizon_days
    if min_gap_days is not None:
        hit = hit & (gap >= min_gap_days)
    return joined.select(
        *panel.columns,
        "fault_time",
        F.coalesce(F.col("tag"), F.lit(-1)).alias("tag"),
        F.when(hit, 1).otherwise(0).alias(label),
    )


def observation_gap_sample(labelled: DataFrame, gap_rows: int = 30, spec: PanelSpec = DISK,
                           label: str = LABEL, where: Column | None = None) -> DataFrame:
    """Drop each failing entity's ``gap_rows`` latest negative rows.

    Positives and rows of entities that never fail stay. Among an entity's
    negatives with a fault (tag other than -1), the latest by day, then
    ``fault_time`` and ``tag`` descending, are dropped however far they lie
    from the fault; older ones stay. Rows outside ``where`` (when given) are
    neither ranked nor dropped.
    """
    cand = (F.col(label) == 0) & (F.col("tag") != -1)
    if where is not None:
        cand = cand & where
    w = Window.partitionBy(*spec.key, cand).orderBy(
        F.col(spec.time).desc(), F.col("fault_time").desc(), F.col("tag").desc()
    )
    return (
        labelled.withColumn("_rn", F.row_number().over(w))
        .where(~cand | (F.col("_rn") > gap_rows))
        .drop("_rn")
    )


def label_lists(panel: DataFrame, faults: DataFrame, horizon_days: int = 30, gap_rows: int = 30, spec: PanelSpec = DISK,
                where: Column | None = None) -> DataFrame:
    """The panel with ``labels``: an array of ``fault_time``, ``tag`` and label for each reading.

    It holds what ``label_horizon`` and then ``observation_gap_sample`` (within
    ``where``) give for the reading. Every reading stays, so lags can be taken
    afterwards, in the same order of days: wide rows are not sorted again by
    fault. ``spec.key`` may have columns that the faults lack.
    """
    on = [c for c in spec.key if c in faults.columns]
    lists = faults.groupBy(*on).agg(F.sort_array(F.collect_list(F.struct("fault_time", "tag")), asc=False).alias("_faults"))
    none = F.array(F.struct(F.lit(None).cast("date").alias("fault_time"), F.lit(-1).alias("tag")))
    labels = F.transform(F.coalesce("_faults", none), lambda f: F.struct(
        f["fault_time"].alias("fault_time"), F.coalesce(f["tag"], F.lit(-1)).alias("tag"),
        F.when(F.datediff(f["fault_time"], F.col(spec.time)) <= horizon_days, 1).otherwise(0).alias(LABEL)))
    cand = lambda x: (x[LABEL] == 0) & (x["tag"] != -1)
    thinned = F.col("_faults").isNotNull() if where is None else F.col("_faults").isNotNull() & where
    rows = panel.join(broadcast_if_small(lists), on, "left").withColumn("labels", labels)
    rows = rows.withColumn("_cands", F.when(thinned, F.size(F.filter("labels", cand))).otherwise(0))
    days = Window.partitionBy(*spec.key).orderBy(spec.time)
    total = F.sum("_cands").over(days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    so_far = F.sum("_cands").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Later readings use up the gap first; a reading's own negatives stand latest fault first.
    left = F.greatest(gap_rows - (total - so_far), F.lit(0)).cast("int")
    kept = F.concat(F.filter("labels", lambda x: ~cand(x)), F.slice(F.filter("labels", cand), F.col("_left") + 1, F.size("labels")))
    rows = rows.withColumn("_left", left)
    return rows.select(*panel.columns, F.when(F.col("_cands") > 0, kept).otherwise(F.col("labels")).alias("labels"))


def observation_gap_calendar_sample(labelled: DataFrame, gap_days: int = 60, spec: PanelSpec = DISK,
                                    label: str = LABEL) -> DataFrame:
    """Drop negatives whose own fault lies at most ``gap_days`` ahead (two
    30-day windows); positives and rows without a fault stay."""
    near = (F.col(label) == 0) & (F.col("tag") != -1) & (F.datediff("fault_time", spec.time) <= gap_days)
    return labelled.where(~near)


def filter_fault_types(df: DataFrame, learnable: Mapping[int, Sequence[int]] = LEARNABLE_TAGS,
                       where: Column | None = None) -> DataFrame:
    """Keep rows whose fault type is learnable for their drive model; rows of
    models without a rule go. Rows outside ``where`` (when given) stay."""
    cond = F.lit(False)
    for model, tags in learnable.items():
        cond = cond | ((F.col("model") == model) & F.col("tag").isin(list(tags)))
    return df.where(cond if where is None else (~where | cond))


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = -1) -> DataFrame:
    """Replace missing model inputs by a sentinel."""
    return df.fillna(value, subset=list(columns))


def day_range(df: DataFrame, start: _dt.date | None, end: _dt.date | None, time: str = "dt") -> DataFrame:
    """Rows with ``start <= time <= end`` (either bound optional)."""
    if start is not None:
        df = df.where(F.col(time) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(time) <= F.lit(end))
    return df
