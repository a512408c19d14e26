"""The monthly panel and the naive forecasts against their reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockcast import jobs
from tests.conftest import compare_with_sql


def test_monthly_base_matches_sql(spark, sf_mid):
    compare_with_sql(jobs.build_panel(spark, sf_mid), sf_mid, "monthly_base")


def test_monthly_base_on_odd_rows(spark, odd_dir):
    compare_with_sql(jobs.build_panel(spark, odd_dir), odd_dir, "monthly_base")


def test_panel_is_filled(spark, sf_small):
    cov = jobs.panel_coverage(spark, sf_small).first()
    assert cov["rows"] == cov["categories"] * cov["months"]


def test_naive_forecasts_match_sql(spark, sf_mid):
    compare_with_sql(jobs.naive_forecasts(spark, sf_mid), sf_mid, "naive_forecasts")


def test_monthly_base_is_written(spark, sf_small):
    written = jobs.monthly_base(spark, sf_small)
    assert written.count() == jobs.build_panel(spark, sf_small).count()
    assert written.where(F.col("demand_next_month").isNull()).count() == 0
