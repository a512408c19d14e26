"""Approximate quantiles against the exact ranks computed by brute force."""

from __future__ import annotations

import math

import numpy as np

from stockcast import jobs
from stockcast.sources.tables import load_tables


def _rank_window(values: np.ndarray, v: float) -> tuple[int, int]:
    """1-based ranks a value occupies in the sorted values."""
    s = np.sort(values)
    return int(np.searchsorted(s, v, "left")) + 1, int(np.searchsorted(s, v, "right"))


def test_price_quantiles_within_stated_rank_error(spark, sf_mid):
    got = jobs.approx_price_quantiles(spark, sf_mid).collect()
    t = load_tables(spark, sf_mid, ["order_items", "products"])
    items = t["order_items"].select("product_id", "price").toPandas()
    cats = t["products"].select("product_id", "product_category_name").toPandas().drop_duplicates("product_id")
    joined = items.merge(cats, on="product_id", how="left").dropna(subset=["price"])
    assert got and {r.product_category_name for r in got} == set(joined["product_category_name"].dropna()) | (
        {None} if joined["product_category_name"].isna().any() else set())
    for r in got:
        group = joined[joined["product_category_name"].isna()] if r.product_category_name is None else \
            joined[joined["product_category_name"] == r.product_category_name]
        values = group["price"].astype(float).to_numpy()
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = _rank_window(values, v)
            assert lo <= hi, "the value must be an actual price"
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_category_medians_within_stated_rank_error(spark, sf_mid):
    repaired = jobs.repair_product_category(spark, sf_mid).toPandas()
    for r in jobs.approx_category_medians(spark, sf_mid).collect():
        col = repaired.loc[repaired["product_category_name"] == r.product_category_name, r.measure]
        values = col.dropna().astype(float).to_numpy()
        values = values[~np.isnan(values)]
        assert r.n == len(values)
        if r.n == 0:
            assert r.median_approx is None
            continue
        lo, hi = _rank_window(values, r.median_approx)
        assert lo <= hi
        assert lo - (0.01 * r.n + 1) <= r.n / 2 <= hi + 0.01 * r.n + 1
