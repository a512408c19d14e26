"""Demand of recent months, while some of their orders are still on their way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.dates import month_start, whole_days
from stockcast.functions.text import clean_code
from stockcast.operators.cleaning import CATEGORY, repair_product_category

SETTLED_DAYS = 90


def demand_nowcast(orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, cutoff: dt.datetime = dt.datetime(2018, 8, 1)) -> DataFrame:
    """Orders, delivered orders and expected deliveries per month and category, as known at ``cutoff``.

    An order that is not delivered yet counts with its chance: of the orders
    bought ``SETTLED_DAYS`` or more before that were also open at its age, the
    share that was delivered in the end. Chances depend on the age in days
    alone, so they are looked up in a table with one row a day. What happens
    after ``cutoff`` has no influence.
    """
    now = F.lit(cutoff).cast("timestamp_ntz")
    known = F.coalesce((clean_code("order_status") == "delivered") & (F.col("order_delivered_customer_date") < now), F.lit(False))
    category = repair_product_category(products.select("product_id", CATEGORY), translation)
    bought = (orders.where(F.col("order_purchase_timestamp") < now)
              .select("order_id", month_start("order_purchase_timestamp").alias("year_month"), known.alias("known"), whole_days("order_purchase_timestamp", now).alias("age"),
                      whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("took")))
    sold = items.select("order_id", "product_id").join(category, "product_id").select("order_id", CATEGORY).distinct().join(bought, "order_id")

    settled = sold.where(F.col("age") >= SETTLED_DAYS).dropDuplicates(["order_id"])
    never = settled.agg(F.count_if(~F.col("known")).alias("n")).scalar()
    delivered = settled.where("known").groupBy(F.col("took").alias("age")).agg(F.count("*").alias("n"))
    ages = sold.where(~F.col("known")).select("age", F.lit(0).cast("long").alias("n")).distinct()
    later = F.sum("n").over(Window.orderBy(F.col("age").desc()).rangeBetween(Window.unboundedPreceding, 0))  # one row a day
    per_day = delivered.unionByName(ages).groupBy("age").agg(F.sum("n").alias("n")).select("age", later.alias("later"))
    chances = per_day.select("age", F.coalesce(F.try_divide("later", F.col("later") + never), F.lit(0.0)).alias("chance"))

    return (sold.join(chances, "age", "left").groupBy("year_month", CATEGORY)
            .agg(F.count("*").alias("orders"), F.count_if("known").alias("known_demand"),
                 F.sum(F.when(F.col("known"), 1.0).otherwise(F.coalesce("chance", F.lit(0.0)))).alias("expected_demand")))
