"""Gradient-boosted trees on the feature table: training, walk-forward
evaluation, split-count importance and Shapley attributions.

Training uses MLlib's ``GBTRegressor`` (squared error). The settings mirror a
leaf-wise learner as closely as MLlib allows: 400 trees, learning rate 0.03,
depth 3 (at most 8 leaves), 3 rows per leaf, 80% of the features considered
at each split, seed 42; row subsampling stays off. MLlib has no L1/L2 leaf
penalty, and its first tree has weight 1.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.operators import treeshap
from stockcast.operators.cleaning import CATEGORY
from stockcast.operators.panel import FEATURES

cloudpickle.register_pickle_by_value(treeshap)


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings."""
    max_iter: int = 400
    step_size: float = 0.03
    max_depth: int = 3
    min_instances_per_node: int = 3
    feature_subset: str = "0.8"
    subsampling_rate: float = 1.0
    seed: int = 42


def pipeline(feature_cols: list[str], params: TreeParams = TreeParams(), label: str = "demand") -> Pipeline:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       lossType="squared", maxIter=params.max_iter, stepSize=params.step_size,
                       maxDepth=params.max_depth, minInstancesPerNode=params.min_instances_per_node,
                       featureSubsetStrategy=params.feature_subset,
                       subsamplingRate=params.subsampling_rate, seed=params.seed)
    return Pipeline(stages=[assembler, gbt])


def train_boosted_trees(features: DataFrame, feature_cols: list[str] | None = None,
                        params: TreeParams = TreeParams(), label: str = "demand") -> PipelineModel:
    """Fit one regressor across all categories."""
    data = features.select(*(feature_cols or FEATURES), F.col(label).cast("double").alias(label))
    return pipeline(feature_cols or FEATURES, params, label).fit(data)


def month_range(start: dt.date, end: dt.date) -> list[dt.date]:
    out, m = [], start
    while m <= end:
        out.append(m)
        m = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
    return out


def walk_forward(features: DataFrame, test_start: dt.date = dt.date(2018, 3, 1),
                 test_end: dt.date = dt.date(2018, 8, 1), feature_cols: list[str] | None = None,
                 params: TreeParams = TreeParams(), cat: str = CATEGORY, parallel: int = 6) -> DataFrame:
    """For each test month, train on all earlier rows and predict that month.

    The monthly fits are independent Spark jobs and are submitted from a few
    driver threads at once, so the cluster works on all months together.
    Predictions are clipped at 0 and rounded half-to-even to 1 decimal; the
    lag-1 value is kept as the naive forecast.
    """
    cols = feature_cols or FEATURES
    months = month_range(test_start, test_end)
    data = features.select("year_month", cat, *cols, F.col("demand").cast("double").alias("demand"))

    def one(month: dt.date) -> DataFrame | None:
        train = data.where(F.col("year_month") < F.lit(month))
        test = data.where(F.col("year_month") == F.lit(month))
        if train.isEmpty() or test.isEmpty():
            return None
        model = pipeline(cols, params).fit(train)
        scored = model.transform(test)
        pred = F.bround(F.when(F.col("prediction") < 0, F.lit(0.0)).otherwise(F.col("prediction")), 1)
        out = scored.select("year_month", cat, F.col("demand").alias("actual"), pred.alias("predicted"),
                            F.col("lag_1").cast("double").alias("predicted_naive"))
        return out

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(months)))) as pool:
        parts = [p for p in pool.map(one, months) if p is not None]
    if not parts:
        schema = "year_month date, {} string, actual double, predicted double, predicted_naive double".format(cat)
        return features.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_vs_naive(walk: DataFrame, cat: str = CATEGORY) -> DataFrame:
    """Per category over rows with a non-zero actual: model and lag-1 MAPE
    (2 dp, half-to-even) and the gain in points, best first."""
    a = F.col("actual")
    nz = a != 0
    agg = walk.groupBy(F.col(cat).alias("category")).agg(
        F.bround(100.0 * F.avg(F.when(nz, F.abs(F.col("predicted") - a) / a)), 2).alias("model_mape"),
        F.bround(100.0 * F.avg(F.when(nz, F.abs(F.col("predicted_naive") - a) / a)), 2).alias("naive_mape"))
    return (agg.withColumn("gain", F.col("naive_mape") - F.col("model_mape"))
            .orderBy(F.col("gain").desc_nulls_last(), "category"))


def pooled_vs_naive(walk: DataFrame) -> DataFrame:
    """Pooled model and lag-1 MAE, RMSE and MAPE (4 dp) with the MAPE gain."""
    a = F.col("actual")

    def trio(p: str, name: str):
        e = F.col(p) - a
        return [F.bround(F.avg(F.abs(e)), 4).alias(f"{name}_mae"),
                F.bround(F.sqrt(F.avg(e * e)), 4).alias(f"{name}_rmse"),
                F.bround(100.0 * F.avg(F.when(a != 0, F.abs(e) / a)), 4).alias(f"{name}_mape")]

    return (walk.agg(*trio("predicted", "model"), *trio("predicted_naive", "naive"))
            .withColumn("gain_points", F.bround(F.col("naive_mape") - F.col("model_mape"), 4)))


# --- model structure -----------------------------------------------------------------

def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def gbt_stage_path(model: PipelineModel, pipeline_path: str) -> str:
    """Where a saved pipeline keeps its boosted-tree stage (Spark's layout:
    ``stages/<index>_<uid>``, the index zero-padded to the stage count's width)."""
    n = len(model.stages)
    idx = next(i for i, st in enumerate(model.stages) if isinstance(st, GBTRegressionModel))
    return f"{pipeline_path}/stages/{str(idx).zfill(len(str(n)))}_{model.stages[idx].uid}"


def node_table(spark: SparkSession, model: PipelineModel, pipeline_path: str) -> DataFrame:
    """The saved trees' nodes: (treeID, id, leftChild, rightChild,
    featureIndex, threshold, prediction, rawCount)."""
    data = spark.read.parquet(f"{gbt_stage_path(model, pipeline_path)}/data")
    return data.select("treeID", F.col("nodeData.id").alias("id"),
                       F.col("nodeData.leftChild").alias("leftChild"),
                       F.col("nodeData.rightChild").alias("rightChild"),
                       F.col("nodeData.split.featureIndex").alias("featureIndex"),
                       F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
                       F.col("nodeData.prediction").alias("prediction"),
                       F.col("nodeData.rawCount").alias("rawCount"))


def split_importance(spark: SparkSession, model: PipelineModel, pipeline_path: str,
                     feature_cols: list[str] | None = None) -> DataFrame:
    """Number of splits on each feature over all trees, descending; features
    never split on get 0."""
    cols = feature_cols or FEATURES
    splits = (node_table(spark, model, pipeline_path).where(F.col("leftChild") >= 0)
              .groupBy("featureIndex").agg(F.count("*").alias("splits")))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "featureIndex int, feature string")
    return (names.join(splits, "featureIndex", "left")
            .select("feature", F.coalesce(F.col("splits"), F.lit(0)).cast("double").alias("importance"))
            .orderBy(F.col("importance").desc(), "feature"))


def load_trees(spark: SparkSession, model: PipelineModel,
               pipeline_path: str) -> tuple[list[treeshap.Tree], np.ndarray]:
    """The ensemble as NumPy trees and their weights.

    The node table's size is fixed by the model settings (trees x nodes per
    tree), not by the data, so it is collected once and shipped to tasks.
    """
    nodes = node_table(spark, model, pipeline_path).toPandas()
    gbt = next(st for st in model.stages if isinstance(st, GBTRegressionModel))
    weights = np.asarray(gbt.treeWeights, dtype=float)
    trees = []
    for tid in range(len(weights)):
        t = nodes[nodes["treeID"] == tid].sort_values("id")
        trees.append(treeshap.Tree(
            left=t["leftChild"].to_numpy(int), right=t["rightChild"].to_numpy(int),
            feature=t["featureIndex"].to_numpy(int), threshold=t["threshold"].fillna(0.0).to_numpy(float),
            value=t["prediction"].to_numpy(float), cover=t["rawCount"].to_numpy(float)))
    return trees, weights


def shap_values(features: DataFrame, trees: list[treeshap.Tree], weights: np.ndarray,
                feature_cols: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Per row: the ``keep`` columns, each feature's Shapley attribution, the
    expected value and the model output (their sum). Rows are spread over
    tasks with the trees.
    """
    cols = list(feature_cols or FEATURES)
    keep = list(keep or [])
    k = len(cols)
    base = float(sum(w * t.expected() for t, w in zip(trees, weights)))
    schema = T.StructType([features.schema[c] for c in keep]
                          + [T.StructField(f"shap_{c}", T.DoubleType()) for c in cols]
                          + [T.StructField("expected_value", T.DoubleType()),
                             T.StructField("model_output", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(float)
            out = treeshap.shap_values(trees, weights, x)
            pred = sum(w * t.predict(x) for t, w in zip(trees, weights))
            frame = pdf[keep].reset_index(drop=True)
            for j, c in enumerate(cols):
                frame[f"shap_{c}"] = out[:, j]
            frame["expected_value"] = base
            frame["model_output"] = pred
            yield frame

    # Attribution is CPU-bound per row; spread the rows over all task slots.
    n = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = features.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols if c not in keep]).repartition(n)
    return data.mapInPandas(run, schema)


def shap_importance(values: DataFrame, feature_cols: list[str] | None = None) -> DataFrame:
    """Mean absolute Shapley attribution per feature, descending."""
    cols = list(feature_cols or FEATURES)
    agg = values.agg(*[F.avg(F.abs(F.col(f"shap_{c}"))).alias(c) for c in cols])
    return (agg.unpivot([], cols, "feature", "mean_abs_shap")
            .orderBy(F.col("mean_abs_shap").desc(), "feature"))
