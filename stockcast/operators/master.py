"""Item-level joins and derived features (the master table).

All fact joins are equi-joins on ``order_id`` or ``product_id``; the adaptive
planner broadcasts the dimension side when its runtime size allows and
otherwise shuffles, splitting skewed partitions (a seller or product with a
large share of the items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions import buckets
from stockcast.functions.dates import calendar_parts, whole_days
from stockcast.functions.text import clean_code
from stockcast.operators.cleaning import CATEGORY, latest_review_per_id, normalize_text
from stockcast.operators.panel import first_payments

SENTIMENT_BINS = [(0, 2, "negative"), (2, 3, "neutral"), (3, 5, "positive")]


def delivered_order_items(orders: DataFrame, items: DataFrame, products: DataFrame,
                          categories: list[str] | None = None) -> DataFrame:
    """Items of delivered orders with their category as stored (not NULL),
    optionally limited to ``categories`` (empty = all)."""
    o = (orders.select("order_id", "order_purchase_timestamp", clean_code("order_status").alias("order_status"))
         .where(F.col("order_status") == "delivered"))
    p = products.select("product_id", CATEGORY).where(F.col(CATEGORY).isNotNull())
    if categories:
        p = p.where(F.col(CATEGORY).isin(list(categories)))
    return (items.join(o, "order_id").join(p, "product_id")
            .select("order_id", "order_item_id", "order_purchase_timestamp", "order_status",
                    "product_id", CATEGORY, "price", "freight_value"))


def first_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with its payment of sequence 1; NULLs when there is none."""
    return orders.select("order_id").join(first_payments(payments), "order_id", "left")


def one_review_per_order(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per order, the review with the greatest review id in byte order, with
    its score, title and message (and any ``extra`` columns).

    Reviews without an order are left out. A ``max_by`` aggregate, so an order
    with many reviews is combined map-side."""
    rest = ["review_id", "review_score", "review_comment_title", "review_comment_message"] + list(extra or [])
    picked = reviews.where("order_id IS NOT NULL").groupBy("order_id").agg(F.max_by(F.struct(*rest), F.col("review_id")).alias("_r"))
    return picked.select("order_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def calendar_features(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *calendar_parts("order_purchase_timestamp", "purchase"))


def delivery_features(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").cast("bigint").alias("delivery_days"),
        whole_days("order_purchase_timestamp", "order_estimated_delivery_date").cast("bigint")
        .alias("estimated_delivery_days"))


def _ratio(num: str, den: str = "price"):
    """``num / den`` rounded half-to-even to 4 decimals, NULL when ``den`` is 0.

    Money columns are decimals, so the quotient is computed in decimal
    arithmetic and a tie such as 233.49 / 200.00 = 1.16745 rounds exactly
    (to 1.1674) instead of depending on a binary approximation."""
    n, d = F.col(num), F.col(den)
    return F.when(d != 0, F.bround(n / d, 4).cast("double"))


def value_columns() -> list:
    """Volume, price plus freight and the two ratios to price."""
    return [
        (F.col("product_length_cm").cast("double") * F.col("product_height_cm").cast("double")
         * F.col("product_width_cm").cast("double")).alias("product_volume_cm3"),
        (F.col("price") + F.col("freight_value")).cast("double").alias("total_order_value"),
        _ratio("freight_value").alias("freight_ratio"),
        _ratio("payment_value").alias("payment_price_ratio"),
    ]


def value_features(items: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct item: product volume, price + freight, freight and
    first-payment ratios to price (4 dp, half-to-even; NULL at price 0)."""
    pay = first_payments(payments).select("order_id", "payment_value")
    prod = products.select("product_id", "product_length_cm", "product_height_cm", "product_width_cm")
    base = items.dropDuplicates().join(prod, "product_id", "left").join(pay, "order_id", "left")
    return base.select("order_id", "order_item_id", *value_columns())


def review_features(reviews: DataFrame) -> DataFrame:
    """Message length before trimming and a sentiment label from the score."""
    return reviews.select(
        "review_id",
        F.char_length("review_comment_message").cast("int").alias("review_message_length"),
        buckets.right_closed("review_score", SENTIMENT_BINS).alias("review_sentiment"))


def segment_columns(installments: str, freight_ratio: str, delivery_days: str,
                    weight: str, price: str) -> list:
    return [
        buckets.right_closed(installments, buckets.INSTALLMENT_BINS).alias("installment_profile"),
        buckets.right_closed(freight_ratio, buckets.FREIGHT_BINS).alias("freight_profile"),
        buckets.right_closed(delivery_days, buckets.DELIVERY_BINS).alias("delivery_speed"),
        buckets.right_closed(weight, buckets.WEIGHT_BINS).alias("weight_segment"),
        buckets.right_closed(price, buckets.PRICE_BINS).alias("price_segment"),
        F.lit("standard_product").alias("product_segment"),
    ]


def segment_features(orders: DataFrame, items: DataFrame, products: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Installment, freight, delivery-speed, weight and price segments per item."""
    pay = first_payments(payments).select("order_id", "payment_installments")
    days = delivery_features(orders).select("order_id", "delivery_days")
    prod = products.select("product_id", "product_weight_g")
    base = (items.dropDuplicates().join(pay, "order_id", "left").join(days, "order_id", "left")
            .join(prod, "product_id", "left")
            .withColumn("freight_ratio", _ratio("freight_value")))
    return base.select("order_id", "order_item_id",
                       *segment_columns("payment_installments", "freight_ratio", "delivery_days",
                                        "product_weight_g", "price"))


def master_table(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame,
                 sellers: DataFrame, payments: DataFrame, reviews: DataFrame,
                 translation: DataFrame, dedupe_output: bool = False) -> DataFrame:
    """One row per distinct order item with 39 joined and 21 derived columns.

    Inner joins of orders, items, products and customers; left joins of
    sellers, the first payment, one review per order and the English category
    name. Orders without items vanish. Text is stripped and placeholders become
    NULL.

    Exact duplicate items are dropped before the joins, on the seven item
    columns. Every other side is unique on its join key (orders, products,
    customers, sellers and categories by their ids; payments and reviews are
    reduced to one row per order), so the output has no duplicate rows without
    an all-column distinct over the 60 wide columns, which would shuffle every
    column and block pruning. ``dedupe_output`` adds that distinct for inputs
    whose dimension keys are not unique.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date")
    rev = one_review_per_order(latest_review_per_id(reviews), ["review_creation_date", "review_answer_timestamp"])
    tr = translation.dropDuplicates([CATEGORY])
    joined = (items.dropDuplicates().join(o, "order_id")
              .join(products, "product_id")
              .join(customers, "customer_id")
              .join(sellers, "seller_id", "left")
              .join(first_payments(payments), "order_id", "left")
              .join(rev, "order_id", "left")
              .join(tr, CATEGORY, "left"))
    derived = joined.select(
        "*",
        *calendar_parts("order_purchase_timestamp", "purchase"),
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").cast("bigint").alias("delivery_days"),
        whole_days("order_purchase_timestamp", "order_estimated_delivery_date").cast("bigint")
        .alias("estimated_delivery_days"),
        *value_columns(),
        F.char_length("review_comment_message").cast("int").alias("review_message_length"),
        buckets.right_closed("review_score", SENTIMENT_BINS).alias("review_sentiment"),
    )
    derived = derived.select("*", *segment_columns("payment_installments", "freight_ratio", "delivery_days",
                                                   "product_weight_g", "price"))
    out = normalize_text(derived)
    return out.dropDuplicates() if dedupe_output else out
