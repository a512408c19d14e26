"""Checks on an incoming batch of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.sources.schemas import RAW_SCHEMAS

# Expected tables, in reporting order.
EXPECTED = ["customers", "geolocation", "order_items", "order_payments", "order_reviews",
            "orders", "products", "sellers", "category_translation"]
# Tables a batch must hold, per load mode.
REQUIRED = {"monthly": {"orders"}, "full": set(RAW_SCHEMAS)}


class MissingTableError(RuntimeError):
    """Raised when a batch lacks a table its mode requires."""


def validate_batch(found: dict[str, DataFrame], mode: str = "monthly",
                   spark: SparkSession | None = None) -> DataFrame:
    """One row per expected table: whether it was found, whether the mode
    requires it, and its rows and columns (NULL when absent).

    Raises :class:`MissingTableError` when a required table is missing. Row
    counts are one aggregation per found table, unioned into one job.
    """
    required = REQUIRED[mode]
    missing = sorted(required - set(found))
    if missing:
        raise MissingTableError(f"{mode} batch is missing required tables: {', '.join(missing)}")
    spark = spark or next(iter(found.values())).sparkSession
    schema = "table_name string, found boolean, required boolean, row_count bigint, column_count int"
    absent = [(n, False, n in required, None, None) for n in EXPECTED if n not in found]
    out = spark.createDataFrame(absent, schema)
    for name in EXPECTED:
        if name in found:
            df = found[name]
            out = out.unionByName(df.agg(F.count("*").cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("found"), F.lit(name in required).alias("required"),
                "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")))
    return out
