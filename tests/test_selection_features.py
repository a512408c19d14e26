"""Feature selection and the boosted-tree walk-forward on small hand-made
rows: the greedy correlation walk, importance shares and leakage."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.operators import features, trees


def test_greedy_walk_only_kept_features_drop_others(spark):
    rng = np.random.default_rng(1)
    n = 5000
    a = rng.normal(size=n)
    b = a + rng.normal(scale=0.08 ** 0.5, size=n)         # about 0.96 with a
    e = b + rng.normal(scale=0.09 ** 0.5, size=n)         # about 0.96 with b, 0.92 with a
    c = rng.normal(size=n)                                # independent
    d = -a                                                # tied to a
    k = np.ones(n)                                        # constant: NULL correlations
    rows = [tuple(map(float, r)) for r in zip(a, b, e, c, d, k)]
    df = spark.createDataFrame(rows, "a double, b double, e double, c double, d double, k double")
    corr = features.correlation_pairs(df, ["a", "b", "e"])
    assert abs(corr[("a", "b")]) > 0.95 and abs(corr[("b", "e")]) > 0.95 and abs(corr[("a", "e")]) <= 0.95
    got = {r.feature: r for r in features.prune_correlated(df, ["a", "b", "e", "c", "d", "k"]).collect()}
    assert got["a"].kept and got["c"].kept and got["k"].kept
    assert (got["b"].kept, got["b"].dropped_by) == (False, "a")
    assert (got["d"].kept, got["d"].dropped_by) == (False, "a")
    assert got["e"].kept, "a dropped feature must not drop later ones"
    assert [got[f].position for f in ["a", "b", "e", "c", "d", "k"]] == [1, 2, 3, 4, 5, 6]


def test_importance_shares(spark):
    imp = spark.createDataFrame([("x", 97.0), ("y", 2.0), ("z", 1.0), ("w", 50.0)], "feature string, importance double")
    got = {r.feature: r for r in features.filter_by_importance(imp, ["x", "y", "z"]).collect()}
    assert set(got) == {"x", "y", "z"}
    assert sum(r.share_pct for r in got.values()) == pytest.approx(100.0)
    assert got["x"].kept and not got["y"].kept and not got["z"].kept
    zero = spark.createDataFrame([("x", 0.0)], "feature string, importance double")
    assert features.filter_by_importance(zero).first().share_pct == 0.0


def test_walk_forward_never_sees_the_future(spark):
    rng = np.random.default_rng(5)
    rows = []
    for cat in ["a", "b", "c"]:
        for m in range(1, 9):
            month = dt.date(2018, m, 1)
            vals = rng.integers(1, 50, size=12).tolist()
            rows.append((month, cat, int(rng.integers(1, 100)), *vals))
    cols = ["lag_1", "lag_2", "lag_3", "lag_6", "rolling_mean_3", "rolling_mean_6", "rolling_std_3",
            "month_num", "quarter", "is_november", "month_index", "category_enc"]
    schema = "year_month date, product_category_name string, demand long, " + ", ".join(f"{c} long" for c in cols)
    ft = spark.createDataFrame(rows, schema)
    params = trees.TreeParams(max_iter=3)
    first = {(r.year_month, r.product_category_name): r.predicted
             for r in trees.walk_forward(ft, params=params).collect()}
    later = ft.withColumn("demand", F.when(F.col("year_month") >= "2018-06-01", F.col("demand") * 10)
                          .otherwise(F.col("demand")))
    second = {(r.year_month, r.product_category_name): r.predicted
              for r in trees.walk_forward(later, params=params).collect()}
    for key, value in first.items():
        if key[0] < dt.date(2018, 7, 1):
            assert second[key] == value
        assert value >= 0
    assert {k[0] for k in first} == {dt.date(2018, m, 1) for m in range(3, 9)}
