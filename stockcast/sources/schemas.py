"""Declared schemas of the raw marketplace tables.

Each table is declared once; readers never infer types. Product counts and
sizes arrive as floating-point numbers (as read from text) and are conformed
to integers by :func:`stockcast.sources.batch.conform_product_types`.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I),
    ("review_comment_title", S), ("review_comment_message", S),
    ("review_creation_date", TS), ("review_answer_timestamp", TS),
)

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)

PRODUCT_MEASURES = [
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]
# The three whole-number counts among the product measures; the rest are sizes.
PRODUCT_COUNTS = ["product_name_lenght", "product_description_lenght", "product_photos_qty"]

PRODUCTS = _schema(("product_id", S), ("product_category_name", S),
                   *[(c, D) for c in PRODUCT_MEASURES])

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S), ("geolocation_lat", T.DecimalType(10, 8)),
    ("geolocation_lng", T.DecimalType(11, 8)), ("geolocation_city", S), ("geolocation_state", S),
)

CATEGORY_TRANSLATION = _schema(("product_category_name", S), ("product_category_name_english", S))

# Logical table name -> declared schema. "orders" is the stored orders table.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "geolocation": GEOLOCATION,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "orders": ORDERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
}

# Primary keys used by duplicate checks and idempotent appends. Payments and
# places have no natural key in the source export; payments are keyed on
# (order, sequence) and places on all their columns.
TABLE_KEYS: dict[str, list[str] | None] = {
    "customers": ["customer_id"],
    "geolocation": None,
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "orders": ["order_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
}

# Parents before children: the order in which a full load writes tables.
LOAD_ORDER = [
    "customers", "sellers", "category_translation", "products", "orders",
    "order_items", "order_payments", "order_reviews", "geolocation",
]
