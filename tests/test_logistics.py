"""Delivery lanes against plain Python, and the risk of late deliveries by its laws."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockcast.operators import logistics
from stockcast.sources import schemas
from stockcast.sources.tables import empty_table, load_tables


def test_distance_and_positions_on_made_up_places(spark):
    """Made-up rows: one zip with two places and a repeated row, one without a coordinate, and one not listed."""
    places = spark.createDataFrame([(" 1037", Decimal(-23), Decimal(-46), "a", "SP"), (" 1037", Decimal(-23), Decimal(-46), "a", "SP"), ("01037", Decimal(-25), Decimal(-48), "a", "SP"),
                                    ("20000", Decimal(-22), None, "b", "RJ"), ("30000", Decimal(-19), Decimal(-44), "c", "MG")], schemas.RAW_SCHEMAS["geolocation"])
    assert {r.zip: (r.lat, r.lng) for r in logistics.zip_positions(places).collect()} == {"01037": (-24, -47), "30000": (-19, -44)}
    day = lambda n: dt.datetime(2018, 1, 1, 12) + dt.timedelta(days=n)
    orders = spark.createDataFrame([("o1", "c1", " Delivered", day(0), None, None, day(5), day(9)), ("o2", "c2", "delivered", day(0), None, None, day(9), day(5)),
                                    ("o3", "c1", "shipped", day(0), None, None, day(5), day(9))], schemas.RAW_SCHEMAS["orders"])
    items = spark.createDataFrame([(o, i, "p", "s1", day(1), Decimal(10), Decimal(f)) for o, i, f in [("o1", 1, 4), ("o1", 1, 4), ("o1", 2, 6), ("o2", 1, 3), ("o3", 1, 3)]], schemas.RAW_SCHEMAS["order_items"])
    customers = spark.createDataFrame([("c1", "u", "30000", "x", "mg "), ("c2", "u", "20000", "x", "RJ")], schemas.RAW_SCHEMAS["customers"])
    sellers = spark.createDataFrame([("s1", "1037", "x", "SP")], schemas.RAW_SCHEMAS["sellers"])
    found = {r.customer_state: r for r in logistics.delivery_lanes(orders, items, customers, sellers, places).collect()}
    a, b, turn = math.radians(-24), math.radians(-19), math.radians(3)
    km = 6371 * math.acos(math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(turn))
    assert found["MG"][1:] == ("MG", 2, 2, pytest.approx(km), 5.0, 5.0, 0.0)
    assert found["RJ"][1:] == ("RJ", 1, 0, None, 3.0, 9.0, 1.0)


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return load_tables(spark, sf_mid)


def test_risk_beats_the_constant_guess(spark, tables, tmp_path):
    scored = logistics.late_delivery_risk(tables, str(tmp_path / "run")).collect()
    report = spark.read.parquet(str(tmp_path / "run" / "report")).first()
    assert report.orders == len(scored) == len({r.order_id for r in scored}) and all(0 <= r.risk <= 1 for r in scored)
    assert report.log_loss < 0.95 * report.constant_log_loss
    loss = sum(-math.log(r.risk if r.late else 1 - r.risk) for r in scored) / len(scored)
    assert report.log_loss == pytest.approx(loss)
    assert os.path.isdir(tmp_path / "run" / "model")


def test_delivery_of_scored_orders_changes_no_risk(spark, tables, tmp_path):
    """Made-up deliveries: all orders of 2018 arrive a year later."""
    new = F.col("order_purchase_timestamp") >= F.lit(dt.datetime(2018, 1, 1)).cast("timestamp_ntz")
    later = F.col("order_delivered_customer_date") + F.expr("INTERVAL 365 DAYS")
    moved = tables["orders"].withColumn("order_delivered_customer_date", F.when(new, later).otherwise(F.col("order_delivered_customer_date")))
    before = {r.order_id: r for r in logistics.late_delivery_risk(tables, str(tmp_path / "a")).collect()}
    after = {r.order_id: r for r in logistics.late_delivery_risk({**tables, "orders": moved}, str(tmp_path / "b")).collect()}
    assert before.keys() == after.keys() and all(r.late for r in after.values())
    assert all(r.risk == pytest.approx(after[o].risk, rel=1e-6) for o, r in before.items())


def test_risk_without_anything_to_learn_from(spark, tables, odd_dir, tmp_path):
    no_history = tables["orders"].where(F.col("order_purchase_timestamp") >= F.lit(dt.datetime(2018, 1, 1)).cast("timestamp_ntz"))
    bare = {**{name: empty_table(spark, name) for name in tables}, "orders": no_history}
    rows = logistics.late_delivery_risk(bare, str(tmp_path / "a"))
    assert rows.count() > 0 and {r.risk for r in rows.collect()} == {0.5}
    assert logistics.late_delivery_risk(load_tables(spark, odd_dir), str(tmp_path / "b")).where("risk IS NULL OR late IS NULL").count() == 0
