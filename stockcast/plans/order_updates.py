"""Bringing stored orders up to date with what a monthly batch sends again.

An order is often stored before it is delivered. The monthly increment never
changes stored rows, so without these updates such an order would not count as
demand until the next full load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators.cleaning import drop_invalid_orders
from stockcast.operators.panel import monthly_base
from stockcast.sources import warehouse

EVENTS = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def _last_event() -> Column:
    return F.greatest(*EVENTS)


def latest_orders(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Every stored order in its latest state, and whether that is ``updated``.

    Of an order's stored row and the rows sent for it, the one with the latest
    approval, hand-over or delivery wins; on a tie a sent row, and among those
    the greatest. Orders that are only sent, and deliveries without a date, are
    left out. Only one row per sent order meets the stored table, which keeps
    its place unless the batch itself is large.
    """
    columns = stored.columns
    row = F.struct(*columns)
    news = (drop_invalid_orders(sent)[0].groupBy("order_id").agg(F.max(F.struct(_last_event().alias("event"), row.alias("row"))).alias("_new")))
    newer = F.col("_new").isNotNull() & (_last_event().isNull() | F.coalesce(F.col("_new.event") >= _last_event(), F.lit(False)))
    changed = ~row.eqNullSafe(F.col("_new.row"))
    joined = stored.join(news, "order_id", "left").withColumn("_take", newer)
    return joined.select(*[F.when(F.col("_take"), F.col(f"_new.row.{c}")).otherwise(F.col(c)).alias(c) for c in columns], (F.col("_take") & changed).alias("updated"))


def merge_order_updates(spark: SparkSession, root: str, batch: dict[str, DataFrame], panel_path: str) -> DataFrame:
    """Update the orders of the warehouse ``root`` from a batch, and rebuild the monthly panel.

    The updated table is written beside the old one, which stays in use until
    the new one is whole. Returns the orders as :func:`latest_orders` does.
    """
    if "orders" not in batch:
        raise ValueError("order updates need the batch's orders")
    stored = warehouse.read_warehouse(spark, root)
    folder = warehouse.stage_version({"orders": latest_orders(stored["orders"], batch["orders"]).drop("updated")}, root)
    result = latest_orders(stored["orders"], batch["orders"])
    warehouse.switch_version(spark, root, folder, ["orders"])
    grown = warehouse.read_warehouse(spark, root)
    monthly_base(grown["orders"], grown["order_items"], grown["products"], grown["category_translation"], grown["order_payments"]).write.mode("overwrite").parquet(panel_path)
    return result
