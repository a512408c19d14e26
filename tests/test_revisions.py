"""Restated demand and batch drift by their laws, on small made-up batches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockcast.operators import nowcast, revisions
from stockcast.sources import schemas
from stockcast.sources.tables import BATCH_FILES, empty_table, load_batch, load_tables

SENT = ["orders", "order_items", "order_payments", "customers"]


@pytest.fixture(scope="module")
def stored(spark, sf_small):
    return load_tables(spark, sf_small)


@pytest.fixture(scope="module")
def batch(spark, sf_small):
    return load_batch(spark, sf_small, {name: BATCH_FILES[name] for name in SENT})


def revised(stored, batch):
    rows = revisions.demand_revisions(stored["orders"], stored["order_items"], batch["orders"], batch["order_items"], stored["products"], stored["category_translation"]).collect()
    return {(r.year_month, r.product_category_name): tuple(r)[2:] for r in rows}


def test_empty_and_repeated_batches_change_nothing(spark, stored, batch):
    nothing = revised(stored, {name: empty_table(spark, name) for name in SENT})
    assert nothing and all((late, new, after) == (0, 0, before) for before, late, new, after in nothing.values())
    once = revised(stored, batch)
    assert once == revised(stored, {name: df.union(df) for name, df in batch.items()})
    assert all(before == once[cell][0] for cell, (before, *_) in nothing.items())
    assert all(sum(row[:3]) == row[3] > 0 for row in once.values()) and sum(row[2] for row in once.values()) > 0


def test_a_stored_order_delivered_later_counts_in_its_month(spark, stored):
    """Made-up rows: the batch reports a stored order as delivered, with another purchase time."""
    order = next(r for r in stored["orders"].join(stored["order_items"].select("order_id"), "order_id", "left_semi").collect()
                 if r.order_status and r.order_status.strip().lower() == "shipped" and r.order_purchase_timestamp)
    sent = spark.createDataFrame([(order.order_id, "c", "DELIVERED ", dt.datetime(2019, 1, 1), None, None, dt.datetime(2019, 1, 2), None)], schemas.RAW_SCHEMAS["orders"])
    found = revised(stored, {"orders": sent, "order_items": empty_table(spark, "order_items")})
    late = {cell: row[1] for cell, row in found.items() if row[1]}
    assert late and set(late.values()) == {1} and {month for month, _ in late} == {order.order_purchase_timestamp.date().replace(day=1)}


def test_drift(spark, stored, batch):
    rows = revisions.batch_drift(stored, batch).collect()
    shares = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        shares[r.feature][0] += r.stored_share
        shares[r.feature][1] += r.batch_share
        assert 0 <= r.drift <= 1
    assert len(shares) == 5 and all(total == pytest.approx([1, 1]) for total in shares.values())
    again = revisions.batch_drift(stored, {name: df.union(df).union(stored[name]) for name, df in batch.items()}).collect()
    key = lambda r: (r.feature, r.value or "")
    assert [tuple(r)[:4] for r in sorted(rows, key=key)] == [tuple(r)[:4] for r in sorted(again, key=key)]
    empty = revisions.batch_drift(stored, {name: empty_table(spark, name) for name in SENT}).collect()
    assert {(r.batch_rows, r.batch_share, r.drift) for r in empty} == {(0, None, None)}


def test_nowcast_lies_between_known_and_all_orders(spark, stored):
    """Made-up deliveries: whatever arrives after the cutoff arrives a month later still."""
    names = ("order_items", "products", "category_translation")
    late = F.col("order_delivered_customer_date") >= F.lit(dt.datetime(2018, 8, 1)).cast("timestamp_ntz")
    moved = stored["orders"].withColumn("order_delivered_customer_date", F.when(late, F.col("order_delivered_customer_date") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("order_delivered_customer_date")))
    found, again = (sorted(tuple(r) for r in nowcast.demand_nowcast(orders, *[stored[n] for n in names]).collect()) for orders in (stored["orders"], moved))
    assert found == again and all(known <= expected + 1e-9 and expected <= orders + 1e-9 for _, _, orders, known, expected in found)
    assert any(known < expected for *_, known, expected in found)
