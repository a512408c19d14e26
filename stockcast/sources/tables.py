"""Loading the raw and batch tables from a folder of Parquet or headed CSV files.

A data folder holds one file (or directory) per table. The stored
orders export is named ``store_orders``; a monthly batch uses the ``batch_``
prefix. Every read applies the declared schema, so a column that changed type
upstream fails loudly instead of silently changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources import schemas
from stockcast.sources.files import read_csv_dataset

# Logical table name -> file stem in a stored export.
STORED_FILES = {
    "customers": "customers",
    "geolocation": "geolocation",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "orders": "store_orders",
    "products": "products",
    "sellers": "sellers",
    "category_translation": "category_translation",
}

# Logical table name -> file stem in a monthly batch drop.
BATCH_FILES = {name: f"batch_{name}" for name in STORED_FILES}


def table_path(data_dir: str, stem: str, file_format: str = "parquet") -> str:
    return os.path.join(data_dir, f"{stem}.{file_format}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system so that it
    works for local folders and cluster storage alike."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, data_dir: str, name: str, stem: str | None = None,
               file_format: str = "parquet") -> DataFrame:
    """Read one logical table with its declared schema, from ``parquet`` or headed ``csv`` files."""
    stem = stem or STORED_FILES[name]
    if file_format == "csv":
        return read_csv_dataset(spark, data_dir, {name: stem})[name]
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(data_dir, stem))


def load_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                files: dict[str, str] | None = None, file_format: str = "parquet") -> dict[str, DataFrame]:
    """Read the named stored tables (all nine by default) into a dict."""
    files = files or STORED_FILES
    names = names or list(files)
    return {n: read_table(spark, data_dir, n, files[n], file_format) for n in names}


def load_batch(spark: SparkSession, data_dir: str,
               files: dict[str, str] | None = None, file_format: str = "parquet") -> dict[str, DataFrame]:
    """Read whichever batch tables are present; absent ones are left out."""
    files = files or BATCH_FILES
    found = {}
    for name, stem in files.items():
        path = table_path(data_dir, stem, file_format)
        if exists(spark, path):
            found[name] = read_table(spark, data_dir, name, stem, file_format)
    return found


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], schemas.RAW_SCHEMAS[name])
