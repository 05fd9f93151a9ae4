"""One roll-up of sales per store, day and product, kept up to date as order lines arrive.

Every batch adds its own partial sums under its number, so the work follows the
new lines and not the history.  A batch that is run again after a crash adds a
second attempt; readers take one attempt of each batch, so no line is lost or
counted twice.

Stored totals and list values are both kept.  Which of them prices a store is
decided when the roll-up is read, because a store's first total may arrive late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tijara.functions.common import MONEY, broadcast_if_small, is_cancelled, is_completed, money
from tijara.functions.pricing import PRICED_LINES_CTE, product_prices
from tijara.session import materialize
from tijara.sources.tables import SCHEMAS

KEYS = ("store_id", "order_date", "product_id")
SUMS = ("lines", "completed", "cancelled", "units", "totals", "stored", "listed")


def partial_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sums of a batch of order lines per store, day and product."""
    done = F.coalesce(is_completed(), F.lit(False))
    value = (F.col("quantity").cast("decimal(18,3)") * F.coalesce(F.col("selling_price"), F.lit(0).cast(MONEY))).cast(MONEY)
    n = lambda c: F.count_if(c)
    # Quantities of one product and price are summed before the catalogue is joined; each line is rounded to cents.
    return (order_lines.groupBy(*KEYS, "quantity").agg(
                F.count(F.lit(1)).alias("lines"), n(done).alias("completed"), n(is_cancelled()).alias("cancelled"),
                F.count("total_price").alias("totals"), F.sum(F.when(done, F.col("total_price"))).alias("stored"))
            .join(product_prices(products), ["store_id", "product_id"], "left")
            .groupBy(*KEYS).agg(
                *[F.sum(c).alias(c) for c in ("lines", "completed", "cancelled")],
                F.coalesce(F.sum(F.col("quantity") * F.col("completed")), F.lit(0.0)).alias("units"),
                F.sum("totals").alias("totals"), F.coalesce(F.sum("stored"), F.lit(0)).cast("decimal(28,2)").alias("stored"),
                F.coalesce(F.sum(value * F.col("completed")), F.lit(0)).cast("decimal(28,2)").alias("listed")))


def start_sales_rollup(spark: SparkSession, source: str, products: DataFrame, target: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def add(batch: DataFrame, number: int) -> None:
        partial_sales(batch, products).write.parquet(f"{target}/batch={number}/attempt={uuid.uuid4().hex}")

    writer = reader.parquet(source).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_rollup(spark: SparkSession, target: str) -> DataFrame:
    """Lines, units and revenue per store, day (null is one of its own) and product, from the stored sums alone."""
    types = dict(x.split() for x in SCHEMAS["order_lines"].replace(", ", "\n").split("\n"))
    schema = ", ".join([f"{k} {types[k]}" for k in KEYS] + ["lines bigint", "completed bigint", "cancelled bigint", "units double",
                                                            "totals bigint", "stored decimal(28,2)", "listed decimal(28,2)"])
    parts = spark.read.schema(f"{schema}, batch bigint, attempt string").parquet(target)
    attempts = materialize(parts.groupBy("batch").agg(F.min("attempt").alias("attempt")))
    sums = (parts.join(broadcast_if_small(attempts), ["batch", "attempt"], "left_semi")
            .groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]))
    priced = broadcast_if_small(materialize(parts.groupBy("store_id").agg((F.sum("totals") > 0).alias("has_totals"))))
    revenue: Column = F.when(F.col("has_totals"), F.col("stored")).otherwise(F.col("listed"))
    return (sums.join(priced, "store_id")
            .select(*KEYS, "lines", "completed", "cancelled", "units", money(revenue).alias("revenue")))


SALES_ROLLUP_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT store_id, order_date, product_id, count(*) AS lines,
       count(*) FILTER (WHERE status IN ('completed', 'delivered')) AS completed, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       COALESCE(sum(quantity) FILTER (WHERE status IN ('completed', 'delivered')), 0) AS units,
       CAST(COALESCE(sum(CAST(value AS DECIMAL(18,2))) FILTER (WHERE status IN ('completed', 'delivered')), 0) AS DECIMAL(18,2)) AS revenue
FROM priced GROUP BY 1, 2, 3
"""
