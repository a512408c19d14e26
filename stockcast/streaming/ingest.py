"""Incremental ingestion of dropped order files with Structured Streaming.

New files in a landing folder are read as a stream with the declared orders
schema. Each micro-batch appends only order ids the stored table does not
hold yet (stored rows win, one row per new id), so

* the file source's checkpoint makes a restart resume where it stopped;
* a replayed micro-batch, or the same rows dropped again under another file
  name, adds nothing, because its ids are stored by then.

``trigger(availableNow=True)`` processes everything present and stops, which
suits a monthly drop; the same query runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources import schemas, warehouse


def append_unseen_orders(table_path: str, staging_root: str, key: tuple[str, ...] = ("order_id",)):
    """A ``foreachBatch`` function appending a micro-batch's unseen keys."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = spark.read.schema(schemas.ORDERS).parquet(table_path)
        new_rows = warehouse.append_new_rows(stored, batch, list(key))
        staging = os.path.join(staging_root, f"batch-{batch_id}")
        new_rows.write.mode("overwrite").parquet(staging)
        staged = spark.read.schema(schemas.ORDERS).parquet(staging)
        if not staged.isEmpty():
            staged.write.mode("append").parquet(table_path)

    return run


def ingest_orders(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  file_format: str = "parquet", once: bool = True):
    """Start the ingestion stream from ``source`` (a folder or glob of order
    files) into the Parquet table at ``table_path``. With ``once`` it consumes
    what is there and returns after stopping; otherwise it returns the
    running query."""
    stream = spark.readStream.schema(schemas.ORDERS).format(file_format).option("header", True).load(source)
    writer = (stream.writeStream.foreachBatch(append_unseen_orders(table_path, checkpoint + "_staging"))
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start()
