"""Incremental load of uploaded order lines into a store-partitioned table.

New upload files are picked up in arrival order, appended to a Parquet table
partitioned by ``store_id`` and recorded in the checkpoint.  A micro-batch takes
as many files as fit ``BATCH_BYTES`` and brings each store's lines together:
every batch may write to every store, so small batches would leave a file per
upload and store.  The file sink commits each batch in its own log,
so a batch replayed after a crash is never written twice; late lines
(uploaded long after their order date) are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tijara.sources.sinks import gathered_by_store
from tijara.sources.tables import ORDER_LINE_COLUMNS, SCHEMAS

#: Upload files that one micro-batch reads, in all.
BATCH_BYTES = 4 << 30


def start_order_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending the order-line files under ``source`` to ``target``.

    ``files_per_trigger`` limits a micro-batch by files instead of bytes.
    """
    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    lines = gathered_by_store(reader.parquet(source))
    writer = (lines.writeStream.format("parquet").partitionBy("store_id")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def loaded_orders(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table with the columns in their stored order."""
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(target).select(*ORDER_LINE_COLUMNS)


LOADED_ORDERS_SQL = """
SELECT order_id, store_id, customer_id, product_id, quantity, order_date, order_time, visitors, status,
       total_price, uploaded_at
FROM order_lines
"""
