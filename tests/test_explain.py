"""Contributions of inputs to forest scores, on made-up rows and on the fleet."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from failscope.ml.explain import counts_by_trees, explain_scores
from failscope.ml.models import save_model, score, train_forest
from failscope.plans import features


def sums(explained):
    return explained.groupBy("dt", "serial_number", "model").agg(
        F.max("score").alias("score"), (F.max("base") + F.sum("contribution")).alias("total"), F.count("*").alias("inputs"))


def test_one_tree_is_credited_as_by_hand(spark, tmp_path):
    # The label is 1 where x > 5; y is noise that one tree of depth 1 can't use.
    rows = [([float(x), float(x % 2)], float(x > 5)) for x in range(10)]
    matrix = spark.createDataFrame(rows, "features array<double>, label double")
    forest = train_forest(matrix, numTrees=1, maxDepth=1, subsamplingRate=1.0, featureSubsetStrategy="all")
    save_model(spark, forest, ["x", "y"], str(tmp_path))
    got = explain_scores(score(forest, matrix).drop("label"), ["x", "y"], str(tmp_path)).collect()
    assert len(got) == 20 and {r.base for r in got} == {0.4}
    for r in got:
        assert r.contribution == pytest.approx(0 if r.feature == "y" else r.score - 0.4)
    assert explain_scores(score(forest, matrix.limit(0)), ["x", "y"], str(tmp_path)).count() == 0


def test_contributions_add_up_to_the_score(spark, tmp_path):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 5)).round(1)
    x[:, 4] = 1.0
    rows = [("s", 1, i, [*map(float, r)], float(r[0] + r[1] * r[2] > 0.5)) for i, r in enumerate(x)]
    matrix = spark.createDataFrame(rows, "serial_number string, model int, dt int, features array<double>, label double")
    forest = train_forest(matrix, numTrees=12, maxDepth=6)
    save_model(spark, forest, list("abcde"), str(tmp_path))
    explained = explain_scores(score(forest, matrix), list("abcde"), str(tmp_path)).cache()
    assert all(r.total == pytest.approx(r.score, abs=1e-9) for r in sums(explained).collect())
    assert explained.where("feature = 'e' and contribution <> 0").count() == 0
    assert explained.where("feature = 'a' and abs(contribution) > 0.01").count() > 300


def test_scores_are_counted_for_every_number_of_trees(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [([float(v) for v in rng.integers(0, 9, 3)], float(rng.random() < 0.3)) for _ in range(400)]
    matrix = spark.createDataFrame(rows, "features array<double>, label double").repartition(3)
    forest = train_forest(matrix, numTrees=5, maxDepth=3)
    save_model(spark, forest, ["a", "b", "c"], str(tmp_path))
    got = {}
    for r in counts_by_trees(matrix, str(tmp_path)).collect():
        at = got.setdefault((r.num_trees, r.score), [0, 0])
        at[0], at[1] = at[0] + r._pos, at[1] + r._neg
    want = {}
    for features, label in rows:
        total = 0.0
        for n, tree in enumerate(forest.trees, 1):
            total += tree.predict(Vectors.dense(features))
            want.setdefault((n, total / n), [0, 0])[0 if label else 1] += 1
    assert got == want
