"""Tree ensembles over a feature matrix, saved with their feature list."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.ml.forest import fit_forest

# Change-rate forest: squared loss on the 0/1 label, 100 trees of depth 8,
# each on 62.3% of the rows drawn without replacement and 70% of features.
FOREST_PARAMS = dict(numTrees=100, maxDepth=8, subsamplingRate=0.623, bootstrap=False,
                     featureSubsetStrategy="0.7", seed=2019)
# Trailing-window boosted classifier: 115 rounds at rate 0.001, 80% row and
# feature sampling.
BOOSTED_PARAMS = dict(maxIter=115, stepSize=0.001, maxDepth=7, subsamplingRate=0.8,
                      featureSubsetStrategy="0.8", seed=2019)


def as_vectors(matrix: DataFrame, features: str = "features") -> DataFrame:
    """The matrix with its ``array<double>`` features as an ML vector."""
    return matrix.withColumn("_vec", array_to_vector(F.col(features)))


def train_forest(matrix: DataFrame, label: str = "label", **overrides) -> RandomForestRegressionModel:
    return fit_forest(matrix, label, **{**FOREST_PARAMS, **overrides}, featuresCol="_vec", predictionCol="score")


def train_boosted(matrix: DataFrame, label: str = "label", **overrides) -> GBTClassificationModel:
    params = {**BOOSTED_PARAMS, **overrides}
    est = GBTClassifier(featuresCol="_vec", labelCol=label, predictionCol="_pred", **params)
    est = est.setProbabilityCol("_prob").setRawPredictionCol("_raw")
    return est.fit(as_vectors(matrix))


def score(model, matrix: DataFrame, name: str = "score") -> DataFrame:
    """Forest mean prediction, or the positive-class probability of a
    classifier, as column ``name``; the vector columns are dropped."""
    out = model.transform(as_vectors(matrix))
    if isinstance(model, GBTClassificationModel):
        out = out.withColumn(name, vector_to_array("_prob")[1]).drop("_pred", "_prob", "_raw")
    elif name != "score":
        out = out.withColumnRenamed("score", name)
    return out.drop("_vec")


def save_feature_list(spark: SparkSession, features: Sequence[str], path: str) -> None:
    """Store an ordered feature list as a one-row JSON table."""
    spark.createDataFrame([(json.dumps(list(features)),)], "features string").coalesce(1).write.mode(
        "overwrite").json(path)


def load_feature_list(spark: SparkSession, path: str) -> list[str]:
    return json.loads(spark.read.json(path).first()["features"])


def save_model(spark: SparkSession, model, features: Sequence[str], path: str) -> None:
    """Save a model and the ordered feature list it was trained on."""
    model.write().overwrite().save(f"{path}/model")
    save_feature_list(spark, features, f"{path}/features")


def load_model(spark: SparkSession, path: str, kind: str = "forest"):
    cls = RandomForestRegressionModel if kind == "forest" else GBTClassificationModel
    return cls.load(f"{path}/model"), load_feature_list(spark, f"{path}/features")
