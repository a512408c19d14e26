"""File sources and sinks: headed CSV, Parquet stages and JSON documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockcast.sources import schemas

# Export times are whole seconds; written times keep their microseconds, and
# the reader accepts both.
READ_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
WRITE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_dataset(spark: SparkSession, data_dir: str, files: dict[str, str] | None = None,
                     null_value: str = "") -> dict[str, DataFrame]:
    """Read the headed CSV export, one file or folder per table, with the
    declared schemas. Reviews may hold line breaks inside quoted text, so only
    that table is read in multi-line mode (which stops file splitting).

    Exports write NULL as an empty field; tables written with another
    ``null_value`` (for an exact round trip of empty text) pass it here."""
    files = files or {n: n for n in schemas.RAW_SCHEMAS}
    out = {}
    for name, stem in files.items():
        path = os.path.join(data_dir, f"{stem}.csv")
        reader = (spark.read.schema(schemas.RAW_SCHEMAS[name])
                  .option("header", True).option("escape", '"').option("nullValue", null_value)
                  .option("timestampNTZFormat", READ_TIME_FORMAT))
        if name == "order_reviews":
            reader = reader.option("multiLine", True)
        out[name] = reader.csv(path)
    return out


def write_csv_tables(tables: dict[str, DataFrame], out_dir: str, skip_empty: bool = False,
                     null_value: str = "") -> dict[str, int]:
    """Write each table as headed CSV; return the rows written per table.

    Empty tables are skipped when ``skip_empty`` is set (report tables). With
    the default ``null_value`` NULL and empty text both become empty fields,
    as in the exports; another marker keeps them apart."""
    counts = {}
    for name, df in tables.items():
        n = df.count()
        if skip_empty and n == 0:
            continue
        (df.write.mode("overwrite").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("nullValue", null_value)
         .option("timestampNTZFormat", WRITE_TIME_FORMAT).csv(os.path.join(out_dir, f"{name}.csv")))
        counts[name] = n
    return counts


def parquet_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing what is there) and read it back.

    Reading back cuts the lineage, so later stages restart from the stored
    table rather than recomputing it after an executor is lost. A partitioned
    stage is written one folder per partition value (so later
    reads of a few months prune the rest) and read back with its declared
    schema and original column order.
    """
    # Without the hint every task would write a small file for each partition value.
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def json_summary(df: DataFrame, path: str) -> DataFrame:
    """Write a (nested) summary as JSON lines and read it back with its schema."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_json_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
