"""What a monthly batch changes: past demand restated, and how its rows differ from the stored ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions import buckets
from stockcast.functions.dates import month_start
from stockcast.functions.text import clean_code, strip_ws
from stockcast.operators.cleaning import CATEGORY, repair_product_category

NEW_PRODUCT = "new_product"


def _by_order(orders: DataFrame, name: str) -> DataFrame:
    """One row per order: its earliest purchase time, and whether any of its rows is a delivery."""
    done = (clean_code("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    return orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias(f"{name}_time"), F.bool_or(F.coalesce(done, F.lit(False))).alias(f"{name}_delivered"),
                                          F.lit(True).alias(name))


def demand_revisions(orders: DataFrame, items: DataFrame, batch_orders: DataFrame, batch_items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Past demand per month and category, before and after a batch.

    Orders that the batch reports as delivered for the first time are added to
    the month they were bought in: ``late_deliveries`` were stored already,
    ``new_orders`` came with the batch. A stored order keeps its stored
    purchase time and items. An order counts once for each category among its
    items. The stored tables stay as they are.
    """
    state = _by_order(orders, "stored").join(_by_order(batch_orders, "sent"), "order_id", "full")
    known = F.coalesce("stored", F.lit(False))
    before = F.coalesce("stored_delivered", F.lit(False))
    after = before | F.coalesce("sent_delivered", F.lit(False))
    changed = (state.where(after).select("order_id", known.alias("known"), month_start(F.when(known, F.col("stored_time")).otherwise(F.col("sent_time"))).alias("year_month"), before.alias("before"))
               .where("year_month IS NOT NULL"))
    sold = (items.select("order_id", "product_id", F.lit(True).alias("known")).unionByName(batch_items.select("order_id", "product_id", F.lit(False).alias("known"))))
    category = repair_product_category(products.select("product_id", CATEGORY), translation)
    once = sold.join(category, "product_id").join(changed, ["order_id", "known"]).select("order_id", "known", "before", "year_month", CATEGORY).distinct()
    return once.groupBy("year_month", CATEGORY).agg(
        F.count_if("before").alias("demand_before"), F.count_if(F.col("known") & ~F.col("before")).alias("late_deliveries"),
        F.count_if(~F.col("known")).alias("new_orders"), F.count("*").alias("demand_after"))


def batch_drift(stored: dict[str, DataFrame], batch: dict[str, DataFrame]) -> DataFrame:
    """How the new rows of a batch are spread over the values of five features, beside the stored rows.

    A batch row is new if its key is not stored. ``drift`` is half the sum of the
    differences between both shares: 0 if they are the same, 1 if no value
    occurs on both sides. It is NULL when one side has no rows.
    """
    category = repair_product_category(stored["products"].select("product_id", CATEGORY), stored["category_translation"])
    item_key = ["order_id", "order_item_id"]

    def with_category(items: DataFrame) -> DataFrame:
        return items.join(category, "product_id", "left").withColumn(CATEGORY, F.coalesce(CATEGORY, F.lit(NEW_PRODUCT)))

    features: list[tuple[str, str, list[str], Column, list[str]]] = [
        ("order_status", "orders", ["order_id"], clean_code("order_status"), ["order_status"]),
        ("payment_type", "order_payments", ["order_id", "payment_sequential"], clean_code("payment_type"), ["payment_type"]),
        ("customer_state", "customers", ["customer_id"], F.upper(strip_ws("customer_state")), ["customer_state"]),
        ("price_segment", "order_items", item_key, buckets.right_closed("price", buckets.PRICE_BINS), ["price"]),
        ("product_category", "order_items", item_key, F.col(CATEGORY), ["product_id"]),
    ]
    parts = []
    for feature, table, key, value, columns in features:
        held = stored[table].select(*key, *columns).distinct()  # rows with one key are copies: the key and these columns tell them apart
        new = batch[table].distinct().join(stored[table].select(*key), key, "left_anti")
        sides = {"stored_rows": held, "batch_rows": new}
        for side, rows in sides.items():
            rows = with_category(rows) if feature == "product_category" else rows
            counted = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
            parts.append(counted.select(F.lit(feature).alias("feature"), "value", *[(F.col("n") if side == s else F.lit(0)).cast("long").alias(s) for s in sides]))
    counts = reduce(DataFrame.unionByName, parts).groupBy("feature", "value").agg(F.sum("stored_rows").alias("stored_rows"), F.sum("batch_rows").alias("batch_rows"))
    whole = Window.partitionBy("feature")
    shares = counts.select("*", *[F.try_divide(F.col(f"{side}_rows"), F.sum(f"{side}_rows").over(whole)).alias(f"{side}_share") for side in ("stored", "batch")])
    return shares.withColumn("drift", F.sum(F.abs(F.col("batch_share") - F.col("stored_share"))).over(whole) / 2)
