"""Boosted-tree runs: the walk-forward experiment and feature selection."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators import features as fsel
from stockcast.operators import trees
from stockcast.operators.panel import FEATURES, TRAIN_END
from stockcast.plans import forecast


@dataclass
class BoostedResult:
    walk: DataFrame
    per_category: DataFrame
    pooled: DataFrame
    model: PipelineModel
    model_path: str
    importance: DataFrame
    run_log: DataFrame


def boosted_experiment(features: DataFrame, root: str, params: trees.TreeParams = trees.TreeParams(),
                       train_end: dt.date = TRAIN_END, run_id: str | None = None) -> BoostedResult:
    """Walk-forward forecasts against lag-1 with pooled and per-category
    metrics, a final model on the training months, its split importances and
    a run record, all written under ``root``."""
    spark = features.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    walk_path = os.path.join(root, "walk_forward")
    with ThreadPoolExecutor(max_workers=1) as pool:  # the final fit runs beside the monthly ones
        final = pool.submit(trees.train_boosted_trees, features.where(F.col("year_month") <= F.lit(train_end)), params=params)
        trees.walk_forward(features, params=params).write.mode("overwrite").parquet(walk_path)
        model = final.result()
    walk = spark.read.parquet(walk_path)
    per_cat = trees.model_vs_naive(walk)
    pooled = trees.pooled_vs_naive(walk)
    model_path = trees.save_model(model, os.path.join(root, "model"))
    importance = trees.split_importance(spark, model, model_path)
    metrics = pooled.select(
        F.explode(F.array(
            F.struct(F.lit("model").alias("model"), F.col("model_mae").alias("mae"),
                     F.col("model_rmse").alias("rmse"), F.col("model_mape").alias("mape")),
            F.struct(F.lit("lag_1").alias("model"), F.col("naive_mae").alias("mae"),
                     F.col("naive_rmse").alias("rmse"), F.col("naive_mape").alias("mape")))).alias("m"))
    metrics = metrics.select(F.lit("walk_forward").alias("dataset"), "m.*")
    log = forecast.log_run(
        spark, os.path.join(root, "run_log"), run_id,
        {"max_iter": params.max_iter, "step_size": params.step_size, "max_depth": params.max_depth,
         "min_instances_per_node": params.min_instances_per_node, "feature_subset": params.feature_subset,
         "seed": params.seed, "train_end": train_end},
        metrics, {"walk_forward": walk_path, "model": model_path})
    return BoostedResult(walk, per_cat, pooled, model, model_path, importance, log)


@dataclass
class SelectionResult:
    stats: DataFrame
    filtered: DataFrame
    pruned: DataFrame
    importance: DataFrame
    kept_features: list[str]
    model: PipelineModel
    shap: DataFrame


def select_features(features: DataFrame, root: str, min_mean_demand: float = 50.0, min_months: int = 9,
                    threshold: float = 0.95, min_pct: float = 3.0,
                    params: trees.TreeParams = trees.TreeParams(), train_end: dt.date = TRAIN_END) -> SelectionResult:
    """Filter categories, prune correlated features, drop low-importance ones,
    retrain on what is left and compute mean absolute Shapley values.

    Fails when no category passes the volume and history limits.
    """
    spark = features.sparkSession
    stats = fsel.category_stats(features, train_end)
    filtered = fsel.filter_categories(features, stats, min_mean_demand, min_months)
    if filtered.isEmpty():
        raise ValueError(f"no category has a mean demand of {min_mean_demand} and {min_months} months of history")
    data = filtered
    pruned = fsel.prune_correlated(data, FEATURES, threshold)
    remaining = [r["feature"] for r in pruned.where("kept").orderBy("position").collect()]
    base_model = trees.train_boosted_trees(data.where(F.col("year_month") <= F.lit(train_end)), params=params)
    base_path = trees.save_model(base_model, os.path.join(root, "importance_model"))
    importance = fsel.filter_by_importance(trees.split_importance(spark, base_model, base_path), remaining, min_pct)
    kept = [r["feature"] for r in importance.where("kept").collect()]
    kept = [f for f in remaining if f in kept] or remaining
    model = trees.train_boosted_trees(data, kept, params)
    model_path = trees.save_model(model, os.path.join(root, "selected_model"))
    forest, weights = trees.load_trees(spark, model, model_path)
    shap = trees.shap_importance(trees.shap_values(data, forest, weights, kept), kept)
    return SelectionResult(stats, filtered, pruned, importance, kept, model, shap)
