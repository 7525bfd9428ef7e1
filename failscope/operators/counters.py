"""Repair of cumulative counters that went down or jumped."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from failscope.spec import DISK, PanelSpec


def fewest_removed(values: Sequence[float]) -> list[int]:
    """Positions to remove, as few as possible, so that the rest never falls.

    Among equally small choices the first removed position is as late as
    possible, then the second, and so on.
    """
    # Longest run of values from each position on that never falls: seen from
    # the end, ``ends`` holds the largest negated start of a run of each length.
    ends: list[float] = []
    longest = [0] * len(values)
    for i in range(len(values) - 1, -1, -1):
        at = bisect_right(ends, -values[i])
        ends[at:at + 1] = [-values[i]]
        longest[i] = at + 1
    removed, left, last = [], len(ends), float("-inf")
    for i, value in enumerate(values):
        if value >= last and longest[i] == left:
            left, last = left - 1, value
        else:
            removed.append(i)
    return removed


@pandas_udf(ArrayType(IntegerType()))
def _removed_positions(values: pd.Series) -> pd.Series:
    return values.map(fewest_removed)


def impossible_values(panel: DataFrame, counters: Sequence[str], spec: PanelSpec = DISK) -> DataFrame:
    """The counter values that have to go so that no counter of an entity falls.

    ``panel`` has one row per entity and day, so a group holds one value per
    day. Null and NaN values are passed over. Only counters that fall somewhere
    reach Python. Returns key, day, ``counter`` and ``value``.
    """
    day, value = F.col(spec.time), lambda c: F.col(c).cast("double")
    series = panel.groupBy(*spec.key).agg(*[
        F.array_sort(F.collect_list(F.when(value(c).isNotNull() & ~F.isnan(value(c)), F.struct(day.alias("day"), value(c).alias("value"))))).alias(c) for c in counters])
    each = series.select(*spec.key, F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("readings")) for c in counters])).alias("_each"))
    each = each.select(*spec.key, "_each.*").withColumn("_values", F.col("readings.value"))
    falling = each.where(F.col("_values") != F.array_sort("_values"))
    positions = falling.withColumn("_removed", _removed_positions("_values"))
    gone = positions.select(*spec.key, "counter", F.explode(F.transform("_removed", lambda i: F.col("readings")[i])).alias("_gone"))
    return gone.select(*spec.key, F.col("_gone.day").alias(spec.time), "counter", F.col("_gone.value").alias("value"))


def without_values(panel: DataFrame, removed: DataFrame, counters: Sequence[str], spec: PanelSpec = DISK) -> DataFrame:
    """``panel`` with the removed counter values set to null."""
    ident = [*spec.key, spec.time]
    named = removed.groupBy(*ident).agg(F.collect_set("counter").alias("_gone"))
    joined = panel.join(named, ident, "left")
    keep = {c: F.when(F.col("_gone").isNull() | ~F.array_contains("_gone", c), F.col(c)).alias(c) for c in counters}
    return joined.select(*[keep.get(c, F.col(c)) for c in panel.columns])
