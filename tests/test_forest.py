"""Grown forests keep their stated shares, and every node tells its rows."""

import numpy as np
from failscope.ml.models import save_model, train_forest
from failscope.session import run_folder


def made_up(spark, rows=3000, inputs=10):
    # Made-up rows for the test: the label depends on two inputs together.
    rnd = np.random.default_rng(5)
    x = np.round(rnd.normal(size=(rows, inputs)), 2)
    y = ((x[:, 0] > 0.5) & (x[:, 3] < 0.2)) | (rnd.random(rows) < 0.05)
    return x, y, spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")


def saved_nodes(spark, model, inputs):
    path = run_folder(spark, "t_forest")
    save_model(spark, model, [str(k) for k in range(inputs)], path)
    return spark.read.parquet(f"{path}/model/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()


def test_a_tree_tests_only_its_share_of_the_inputs(spark):
    _, _, table = made_up(spark)
    nodes = saved_nodes(spark, train_forest(table, numTrees=6, maxDepth=7, featureSubsetStrategy="0.3"), 10)
    tested = {}
    for n in nodes:
        tested.setdefault(n.treeID, set()).update({n.split.featureIndex} - {-1})
    assert len(tested) == 6 and all(1 <= len(inputs) <= 3 for inputs in tested.values())
    assert len({frozenset(inputs) for inputs in tested.values()}) > 1


def test_nodes_hold_the_count_and_mean_of_the_rows_that_reach_them(spark):
    x, y, table = made_up(spark)
    nodes = saved_nodes(spark, train_forest(table.repartition(5), numTrees=1, maxDepth=6, subsamplingRate=1.0, featureSubsetStrategy="all"), 10)
    reached = {0: np.full(len(x), True)}
    for n in nodes:
        mine = reached[n.id]
        assert n.rawCount == mine.sum() and abs(n.prediction - y[mine].mean()) < 1e-12
        if n.leftChild >= 0:
            low = x[:, n.split.featureIndex] <= n.split.leftCategoriesOrThreshold[0]
            reached[n.leftChild], reached[n.rightChild] = mine & low, mine & ~low
            gain = y[mine].var() - sum(y[m].var() * m.sum() for m in (mine & low, mine & ~low)) / mine.sum()
            assert abs(n.gain - gain) < 1e-9
    assert len(nodes) > 20
