"""What the parts of a forest add to its scores: its inputs row by row, and its trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType


def forest_nodes(spark: SparkSession, path: str) -> pd.DataFrame:
    """The nodes of the forest saved at ``path``, all trees in one table.

    ``left`` and ``right`` are row numbers in it (a leaf names itself), ``mean``
    is the mean label of the tree's training rows that reach the node. A forest
    has at most trees x 2^(depth + 1) nodes, whatever it was trained on.
    """
    nodes = spark.read.parquet(f"{path}/model/data").select("treeID", "nodeData.*").select(
        F.col("treeID").alias("tree"), "id", F.col("prediction").alias("mean"), F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
    # Ids of a tree are numbered from 0 without gaps.
    first = nodes.groupby("tree")["id"].transform(lambda ids: ids.index[0])
    leaf = nodes["left"] < 0
    for side in ("left", "right"):
        nodes[side] = np.where(leaf, nodes.index, nodes[side] + first)
    nodes["feature"] = np.where(leaf, 0, nodes["feature"])
    return nodes


def credits(nodes: pd.DataFrame, rows: np.ndarray) -> np.ndarray:
    """What each input adds to the score of each row, averaged over all trees.

    A row walks from root to leaf. At every split the change of the mean is
    credited to the input tested there.
    """
    mean, left, right, feature, threshold = (nodes[c].to_numpy() for c in ("mean", "left", "right", "feature", "threshold"))
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    total, every = np.zeros(rows.shape), np.arange(len(rows))
    for at in roots:
        here = np.full(len(rows), at)
        while True:
            tested = feature[here]
            there = np.where(rows[every, tested] <= threshold[here], left[here], right[here])
            if (there == here).all():
                break
            total[every, tested] += mean[there] - mean[here]
            here = there
    return total / max(len(roots), 1)


def explain_scores(scored: DataFrame, names: Sequence[str], path: str) -> DataFrame:
    """One row per scored row and input, with the input's ``contribution``.

    ``scored`` holds ``features`` in the order of ``names`` and the ``score`` of
    the forest saved at ``path``. ``base``, the same for all rows, plus all
    contributions of a row is its score.
    """
    nodes = forest_nodes(scored.sparkSession, path)
    base = float(nodes.loc[nodes["id"] == 0, "mean"].mean())

    @pandas_udf(ArrayType(DoubleType()))
    def contributions(features: pd.Series) -> pd.Series:
        return pd.Series(list(credits(nodes, np.stack(features.to_list())))) if len(features) else pd.Series(dtype=object)

    kept = [c for c in scored.columns if c != "features"]
    parts = F.arrays_zip(F.array(*[F.lit(c) for c in names]).alias("feature"), F.col("features").alias("value"), F.col("_credits").alias("contribution"))
    each = scored.withColumn("_credits", contributions("features")).select(*kept, F.lit(base).alias("base"), F.explode(parts).alias("_part"))
    return each.select(*kept, "base", F.col("_part")["feature"].alias("feature"), F.col("_part")["value"].alias("value"), F.col("_part")["contribution"].alias("contribution"))


def running_scores(nodes: pd.DataFrame, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The scores of all rows by the first tree, the first two, and so on."""
    mean, left, right, feature, threshold = (nodes[c].to_numpy() for c in ("mean", "left", "right", "feature", "threshold"))
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for trees, at in enumerate(np.flatnonzero(nodes["id"].to_numpy() == 0), 1):
        here = np.full(len(rows), at)
        while True:
            there = np.where(rows[every, feature[here]] <= threshold[here], left[here], right[here])
            if (there == here).all():
                break
            here = there
        total = total + mean[here]
        yield total / trees


def counts_by_trees(matrix: DataFrame, path: str) -> DataFrame:
    """Positives and negatives per score, for every number of first trees of the forest saved at ``path``.

    Each task counts a batch of rows at once, so rows with equal scores leave it
    as one row. ``matrix`` holds ``features`` and a 0/1 ``label``.
    """
    nodes = forest_nodes(matrix.sparkSession, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for trees, scores in enumerate(running_scores(nodes, rows), 1):
                distinct, place = np.unique(scores, return_inverse=True)
                pos, neg = (np.bincount(place[labels == y], minlength=len(distinct)) for y in (1, 0))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), trees, np.int32)), pa.array(distinct), pa.array(pos), pa.array(neg)],
                                                 ["num_trees", "score", "_pos", "_neg"])

    return matrix.select("features", F.col("label").cast("double")).mapInArrow(count, "num_trees int, score double, _pos long, _neg long")
