"""Per-entity and per-column aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failscope.functions.arith import nan_to_null
from failscope.spec import DISK, PanelSpec

_AGGS = {"mean": F.avg, "max": F.max, "min": F.min, "std": F.stddev_samp}


def entity_stats(df: DataFrame, metric_aggs: Sequence[tuple[str, Sequence[str]]], suffix: str = "",
                 by: Sequence[str] | None = None, spec: PanelSpec = DISK) -> DataFrame:
    """``{c}_{agg}{suffix}`` per entity (and extra ``by`` columns), nulls skipped."""
    keys = list(spec.key) + list(by or [])
    aggs = [_AGGS[a](c).alias(f"{c}_{a}{suffix}") for c, names in metric_aggs for a in names]
    return df.groupBy(*keys).agg(*aggs)


def first_record(df: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """The whole earliest row of every entity (ties by the other columns)."""
    rest = [c for c in df.columns if c not in (*spec.key, spec.time)]
    first = F.min(F.struct(spec.time, *rest)).alias("_first")
    return df.groupBy(*spec.key).agg(first).select(
        *spec.key, *[F.col(f"_first.{c}").alias(c) for c in (spec.time, *rest)]
    ).select(*df.columns)


def first_seen(df: DataFrame, spec: PanelSpec = DISK, name: str = "first_time") -> DataFrame:
    """Earliest day of every entity; combined map-side before the shuffle."""
    return df.groupBy(*spec.key).agg(F.min(spec.time).alias(name))


def distinct_entities(df: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    return df.select(*spec.key).distinct()


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: min, max, count of values that are neither null nor NaN,
    and whether there is no value at all. One aggregation pass over the table,
    returning one row per column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.count(v).alias(f"n{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"),
                 F.col(f"mx{i}").alias("max_value"), F.col(f"n{i}").alias("non_null_count"))
        for i, c in enumerate(columns)
    ])
    return one.select(F.explode(rows).alias("p")).select(
        "p.column_name", "p.min_value", "p.max_value", "p.non_null_count",
        (F.col("p.non_null_count") == 0).alias("all_null"),
    )


_INT_RANGES = [
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
]
# Largest finite single-precision value.
FLOAT_MAX = 3.4028234663852886e38


def narrow_type(source_type: str, min_value: float | None, max_value: float | None) -> str:
    """Narrowest Spark type whose range strictly contains ``[min, max]``."""
    if min_value is None or max_value is None:
        return source_type if source_type in {n for n, _, _ in _INT_RANGES} else "double"
    if source_type in {n for n, _, _ in _INT_RANGES}:
        for name, lo, hi in _INT_RANGES:
            if lo < min_value and max_value < hi:
                return name
        return "bigint"
    if -FLOAT_MAX < min_value and max_value < FLOAT_MAX:
        return "float"
    return "double"


def narrow_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: ``column_name, source_type, narrow_type``.

    The profile is one aggregate row per column (bounded by the schema width),
    so only it is brought to the driver to pick each type.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    prof = column_profile(df, columns).collect()
    rows = [(r.column_name, types[r.column_name], narrow_type(types[r.column_name], r.min_value, r.max_value))
            for r in prof]
    spark = df.sparkSession
    return spark.createDataFrame(rows, "column_name string, source_type string, narrow_type string")


def narrowed_copy(df: DataFrame, plan: DataFrame) -> DataFrame:
    """``df`` with numeric columns cast to the chosen storage types. Read it
    back and widen before computing: narrow integers overflow under ANSI."""
    chosen = {r.column_name: r.narrow_type for r in plan.collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])
