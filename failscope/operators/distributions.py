"""Running totals, exact ranks and gaps between distributions, without one task per group.

Each needs an order over many rows. Rows are cut into ranges of that order,
the ranges are worked on in parallel, and only their totals are summed one
after the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failscope.ml.auc import bin_index
from failscope.session import checkpointed

BUCKETS = 256


def running_totals(counts: DataFrame, by: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """Replace each column of ``sums`` by its total over the group's rows up to this ``value``.

    ``counts`` holds each value of a group once and is read several times, so
    it should be stored. Split points and range totals are broadcast: a group
    has 256 of each, however many values it holds.
    """
    if not by:
        return running_totals(counts.withColumn("_all", F.lit(0)), ["_all"], value, sums).drop("_all")
    by = list(by)
    probs = [k / BUCKETS for k in range(1, BUCKETS)]
    splits = counts.groupBy(*by).agg(F.percentile_approx(value, probs, 10 * BUCKETS).alias("_splits"))
    cut = bin_index(counts.join(F.broadcast(splits), by), value, "_splits", BUCKETS, "_range").drop("_splits")
    totals = cut.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_total_{c}") for c in sums])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_total_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums])
    within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in counts.columns if c not in sums]
    own = cut.select(*kept, "_range", *[F.sum(c).over(within).alias(c) for c in sums])
    return own.join(F.broadcast(offsets), [*by, "_range"]).select(*kept, *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in sums])


def exact_ranks(rows: DataFrame, by: Sequence[str], order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 in the given order.

    The rows are sorted by group and order over all tasks and numbered in each;
    what earlier tasks hold of a group is added. Rows that tie in ``order`` are
    numbered as they come. The result is stored, so the numbers stay the same
    when a task runs again.
    """
    keys = [F.col(c).asc() for c in by]
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    numbered = checkpointed(placed.withColumn("_at", F.monotonically_increasing_id())).withColumn("_task", F.shiftright("_at", 33))
    parts = numbered.groupBy(*by, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    ranked = numbered.join(F.broadcast(parts), [*by, "_task"])  # a row for each task and each group that begins in it
    return ranked.select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(rank))


def largest_gaps(left: DataFrame, right: DataFrame, columns: Sequence[str], digits: int = 6) -> DataFrame:
    """How far the distributions of each column are apart in two tables.

    ``drift`` is the largest difference, over all numbers x, between the shares
    of rows with a value of at most x: 0 for equal distributions, 1 for ranges
    that don't overlap, null if a table has no value of the column. Values are
    rounded to ``digits`` decimals. All columns are counted in one pass over
    each table, value by value.
    """
    columns = list(columns)

    def stacked(table: DataFrame, side: int) -> DataFrame:
        values = F.array(*[F.round(F.col(c).cast("double"), digits) for c in columns])
        each = table.select(F.posexplode(values).alias("_column", "_value")).where("_value is not null")
        return each.groupBy("_column", "_value").agg(F.count("*").alias("_n")).withColumn("_side", F.lit(side))

    on = lambda side: F.sum(F.when(F.col("_side") == side, F.col("_n")).otherwise(0))
    counts = stacked(left, 0).unionByName(stacked(right, 1)).groupBy("_column", "_value").agg(on(0).alias("_left"), on(1).alias("_right"))
    counts = checkpointed(counts)
    sizes = counts.groupBy("_column").agg(F.sum("_left").alias("_all_left"), F.sum("_right").alias("_all_right"))
    sums = running_totals(counts, ["_column"], "_value", ["_left", "_right"])
    share = lambda side: F.try_divide(F.col(f"_{side}"), F.col(f"_all_{side}"))
    gaps = sums.join(F.broadcast(sizes), "_column").groupBy("_column").agg(F.max(F.abs(share("left") - share("right"))).alias("drift"))
    names = left.sparkSession.createDataFrame(list(enumerate(columns)), "_column int, feature string")
    return names.join(gaps, "_column", "left").select("feature", "drift")
