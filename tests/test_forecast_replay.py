"""Replayed forecasts against the forecasts of today's panel, and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockcast.operators import naive
from stockcast.operators.cleaning import CATEGORY
from stockcast.plans.forecast_replay import forecast_replay
from stockcast.sources.tables import load_tables


def test_replay(spark, sf_small, tmp_path):
    """Made-up deliveries in the second run: those from August on arrive a month later still."""
    tables = load_tables(spark, sf_small, ["orders", "order_items", "products", "category_translation", "order_payments"])
    rows = {(r.issue_month, r[CATEGORY], r.model): r for r in forecast_replay(tables, str(tmp_path / "a")).collect()}
    today = {(r.year_month, r[CATEGORY], r.model): r for r in naive.naive_forecasts(spark.read.parquet(str(tmp_path / "a" / "monthly_base"))).collect()}
    assert rows.keys() == {key for key in today if dt.date(2018, 1, 1) <= key[0] <= dt.date(2018, 6, 1)} and rows
    for key, r in rows.items():
        assert (r.actual, r.prediction_final) == (today[key].actual, pytest.approx(today[key].prediction))
        assert r.prediction_known is None or r.prediction_known <= r.prediction_completed + 1e-9
    assert any(r.prediction_known is not None and r.prediction_known < r.prediction_completed for r in rows.values())
    lag = [r for r in rows.values() if r.model == "lag_1"]
    error = spark.read.parquet(str(tmp_path / "a" / "errors")).where("model = 'lag_1'").first()
    assert error.mae_known == pytest.approx(sum(abs(r.prediction_known - r.actual) for r in lag) / len(lag))

    late = F.col("order_delivered_customer_date") >= F.lit(dt.datetime(2018, 7, 1)).cast("timestamp_ntz")
    moved = tables["orders"].withColumn("order_delivered_customer_date", F.when(late, F.col("order_delivered_customer_date") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("order_delivered_customer_date")))
    again = forecast_replay({**tables, "orders": moved}, str(tmp_path / "b"), [dt.date(2018, 6, 1)]).collect()
    assert all((r.prediction_known, r.prediction_completed) == (rows[tuple(r)[:3]].prediction_known, pytest.approx(rows[tuple(r)[:3]].prediction_completed)) for r in again)
