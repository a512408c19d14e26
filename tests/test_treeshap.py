"""TreeSHAP against brute-force Shapley values, and on a fitted ensemble."""

from __future__ import annotations

import os
import tempfile
from itertools import combinations
from math import factorial

import numpy as np
from pyspark.sql import functions as F

from stockcast.operators import trees, treeshap


def brute_force_shap(tree: treeshap.Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Exact Shapley values by enumerating feature subsets, with the same
    path-dependent conditional expectation (for checking small trees)."""
    def cond(j: int, s: frozenset) -> float:
        if tree.left[j] < 0:
            return float(tree.value[j])
        f = tree.feature[j]
        if f in s:
            return cond(tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j], s)
        lc, rc = tree.left[j], tree.right[j]
        return (tree.cover[lc] * cond(lc, s) + tree.cover[rc] * cond(rc, s)) / tree.cover[j]

    m = n_features
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for r in range(len(others) + 1):
            for sub in combinations(others, r):
                s = frozenset(sub)
                wgt = factorial(len(s)) * factorial(m - len(s) - 1) / factorial(m)
                phi[i] += wgt * (cond(0, s | {i}) - cond(0, s))
    return phi


def _toy_tree() -> treeshap.Tree:
    # node: 0 split f0<=0.5 -> 1,2 ; 1 split f1<=1 -> 3,4 ; 2 split f2<=2 -> 5,6 ; leaves 3..6
    return treeshap.Tree(
        left=np.array([1, 3, 5, -1, -1, -1, -1]), right=np.array([2, 4, 6, -1, -1, -1, -1]),
        feature=np.array([0, 1, 2, 0, 0, 0, 0]), threshold=np.array([0.5, 1.0, 2.0, 0, 0, 0, 0]),
        value=np.array([0, 0, 0, 1.0, 3.0, -2.0, 5.0]), cover=np.array([10, 6, 4, 2, 4, 3, 1], dtype=float))


def test_matches_brute_force():
    tree = _toy_tree()
    rng = np.random.default_rng(0)
    rows = rng.uniform(-1, 3, size=(20, 3))
    found = treeshap.shap_values([tree, tree], np.array([1.0, 0.5]), rows)
    assert np.allclose(found, [1.5 * brute_force_shap(tree, x, 3) for x in rows])
    assert np.allclose(found.sum(axis=1) + 1.5 * tree.expected(), 1.5 * tree.predict(rows))


def test_repeated_feature_on_path():
    tree = treeshap.Tree(
        left=np.array([1, 3, -1, -1, -1]), right=np.array([2, 4, -1, -1, -1]),
        feature=np.array([0, 0, 0, 0, 0]), threshold=np.array([1.0, 0.0, 0, 0, 0]),
        value=np.array([0, 0, 7.0, -1.0, 2.0]), cover=np.array([9, 5, 4, 2, 3], dtype=float))
    for x0 in (-1.0, 0.5, 2.0):
        x = np.array([x0, 0.0])
        assert np.allclose(treeshap.shap_values([tree], np.ones(1), x[None])[0], brute_force_shap(tree, x, 2))


def test_fitted_ensemble_is_additive(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(a), float(b), float(2 * a - b + rng.normal(scale=0.1)))
            for i, (a, b) in enumerate(rng.uniform(0, 5, (120, 2)))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, demand double")
    params = trees.TreeParams(max_iter=5)
    model = trees.train_boosted_trees(df, ["x1", "x2"], params)
    path = os.path.join(tempfile.mkdtemp(prefix="stockcast-gbt-"), "model")
    trees.save_model(model, path)
    forest, weights = trees.load_trees(spark, model, path)
    values = trees.shap_values(df, forest, weights, ["x1", "x2"], keep=["id"]).toPandas().sort_values("id")
    total = values["shap_x1"] + values["shap_x2"] + values["expected_value"]
    assert np.allclose(total, values["model_output"])
    spark_pred = model.transform(df).select("id", "prediction").toPandas().sort_values("id")["prediction"]
    assert np.allclose(values["model_output"].to_numpy(), spark_pred.to_numpy())
    imp = trees.split_importance(spark, model, path, ["x1", "x2"]).collect()
    assert sum(r.importance for r in imp) > 0
    assert df.where(F.col("x1").isNull()).count() == 0
