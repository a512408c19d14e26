"""Applying a whole monthly drop to the warehouse.

Every stored table gains the rows whose key it lacks; stored rows never
change. A new row needs its parents among stored or added rows, else it is
held back in a folder of its own, from which it can be sent again. New rows
of all tables are staged before any table grows, and appends only take keys
that are still missing, so a run that broke off is finished by repeating it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import cleaning
from stockcast.operators.panel import monthly_base
from stockcast.session import scratch_path
from stockcast.sources import schemas, warehouse
from stockcast.sources.tables import empty_table, exists

# What names a row of each table, and the tables its references lead to.
KEYS = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "geolocation": [field.name for field in schemas.RAW_SCHEMAS["geolocation"]],
}
PARENTS = {
    "orders": {"customer_id": "customers"},
    "order_items": {"order_id": "orders", "product_id": "products", "seller_id": "sellers"},
    "order_payments": {"order_id": "orders"},
    "order_reviews": {"order_id": "orders"},
}


def clean_drop(batch: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The drop's nine tables, cleaned as stored rows are; absent ones are empty."""
    if "orders" not in batch:
        raise ValueError("a monthly drop must contain orders")
    spark = batch["orders"].sparkSession
    b = {name: batch.get(name, empty_table(spark, name)) for name in KEYS}
    kept, removed = cleaning.drop_invalid_orders(cleaning.normalize_codes(b["orders"], ["order_status"]))
    categories = cleaning.ensure_default_category(b["category_translation"])
    known = stored["category_translation"].unionByName(categories).dropDuplicates(KEYS["category_translation"])
    return {
        "customers": cleaning.standardize_address(b["customers"], "customer"),
        "sellers": cleaning.standardize_address(b["sellers"], "seller"),
        "category_translation": categories,
        "products": cleaning.impute_product_measures(cleaning.repair_product_category(b["products"], known)),
        "orders": cleaning.backfill_approval(kept),
        "order_items": cleaning.cascade_delete(b["order_items"], removed),
        "order_payments": cleaning.normalize_codes(cleaning.cascade_delete(b["order_payments"], removed), ["payment_type"]),
        "order_reviews": cleaning.cascade_delete(b["order_reviews"], removed),
        "geolocation": b["geolocation"],
    }


def _lacking(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key ``stored`` has not; NULLs equal each other."""
    held = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(held, same, "left_anti")


def apply_monthly_drop(spark: SparkSession, root: str, batch: dict[str, DataFrame], panel_path: str) -> DataFrame:
    """Grow the nine tables under ``root`` by a drop and rebuild the monthly panel.

    Returns per table the rows before, added, rejected (new keys of which every
    row lacks a parent) and after. Rejected rows are kept under
    ``_rejected``. Repeating a drop adds nothing.
    """
    stored = warehouse.read_warehouse(spark, root)
    cleaned = clean_drop(batch, stored)
    staging = scratch_path(spark, "monthly-drop")
    added, report = {}, []
    for name in schemas.LOAD_ORDER:
        keys = KEYS[name]
        new = _lacking(cleaned[name], stored[name], keys)
        whole = new
        for column, parent in PARENTS.get(name, {}).items():
            key = KEYS[parent][0]
            there = stored[parent].select(key).unionByName(added[parent].select(key))
            whole = whole.join(there.select(F.col(key).alias(column)), column, "left_semi")
        typed = [F.col(field.name).cast(field.dataType) for field in stored[name].schema]
        whole.dropDuplicates(keys).select(*typed).write.parquet(os.path.join(staging, name))
        added[name] = spark.read.parquet(os.path.join(staging, name))
        held_back = _lacking(new, added[name], keys)
        rejected = os.path.join(staging, "_rejected", name)
        held_back.write.parquet(rejected)
        report.append((name, stored[name].count(), added[name].count(), spark.read.parquet(rejected).select(*keys).distinct().count()))
    for name in schemas.LOAD_ORDER:
        added[name].write.mode("append").parquet(warehouse.table_dir(spark, root, name))
        held_back, kept = spark.read.parquet(os.path.join(staging, "_rejected", name)).distinct(), os.path.join(root, "_rejected", name)
        if exists(spark, kept):
            held_back = _lacking(held_back, spark.read.parquet(kept), held_back.columns)
        held_back.write.mode("append").parquet(kept)
    grown = warehouse.read_warehouse(spark, root)
    monthly_base(grown["orders"], grown["order_items"], grown["products"], grown["category_translation"],
                 grown["order_payments"]).write.mode("overwrite").parquet(panel_path)
    return spark.createDataFrame([(n, before, plus, out, before + plus) for n, before, plus, out in report],
                                 "table_name string, rows_before bigint, rows_added bigint, rows_rejected bigint, rows_after bigint")
