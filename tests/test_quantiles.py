"""Exact quantiles against NumPy, with ties, single values and a hot value."""

from __future__ import annotations

import numpy as np
import pytest

from stockcast.operators import profile


@pytest.fixture
def separate_ranges(spark):
    """Small ranges stay apart instead of being merged into one partition."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_quantiles_equal_numpy(spark, separate_ranges):
    pick = np.random.default_rng(3)
    columns = {"spread": pick.normal(size=997), "ties": pick.integers(0, 5, 400).astype(float), "hot": np.append(np.full(900, 7.0), pick.normal(size=99)),
               "one": np.array([4.5]), "two": np.array([1.0, 2.0])}
    rows = spark.createDataFrame([(name, float(v)) for name, values in columns.items() for v in values], "column_name string, v double").repartition(5)
    ranges = profile.value_ranges(rows)
    wanted = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    found = {r.column_name: r for r in profile.quantiles(ranges, wanted).collect()}
    assert ranges.select("part").distinct().count() > 1 and found.keys() == columns.keys()
    for name, values in columns.items():
        assert found[name].n == len(values)
        assert [found[name][q] for q in wanted] == pytest.approx(np.quantile(values, list(wanted.values())).tolist())
    assert profile.quantiles(profile.value_ranges(rows.limit(0)), wanted).count() == 0
