"""Daily completed revenue per store, kept up to date as order lines arrive.

The stream aggregates per (store_id, order_date) without a watermark: lines
may arrive months late and must still count, and the state holds one row per
store and day, which grows with calendar time, not with lines.  Each
micro-batch writes the complete result as a snapshot (an idempotent
overwrite), so a replayed batch rewrites the same content.

Both candidate values are kept: the sum of stored total prices and the sum
of quantity x catalogue price.  A store's value rule depends on whether any
of its lines carries a total price, which later lines can change, so the rule
is applied when the snapshot is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tijara.functions.common import EXACT_VALUE, MONEY, is_completed, money
from tijara.functions.pricing import product_prices
from tijara.sources.tables import SCHEMAS


def start_daily_revenue(spark: SparkSession, source: str, products: DataFrame, target: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    lines = spark.readStream.schema(SCHEMAS["order_lines"]).parquet(source)
    prices = product_prices(products)
    done = is_completed()
    fallback = F.col("quantity").cast("decimal(18,3)") * F.coalesce(F.col("selling_price"), F.lit(0).cast(MONEY))
    agg = (lines.join(prices, ["store_id", "product_id"], "left")
           .groupBy("store_id", "order_date")
           .agg(F.count("total_price").alias("priced_lines"),
                F.count_if(done).alias("lines"),
                F.sum(F.when(done, F.col("total_price").cast(EXACT_VALUE))).alias("stored_value"),
                F.sum(F.when(done, fallback.cast(EXACT_VALUE))).alias("list_value")))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(write_snapshot)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Revenue and completed lines per store and dated day from the latest snapshot."""
    snap = spark.read.parquet(target)
    flags = snap.groupBy("store_id").agg((F.sum("priced_lines") > 0).alias("has_price"))
    value = F.when(F.col("has_price"), F.col("stored_value")).otherwise(F.col("list_value"))
    return (snap.join(flags, "store_id")
            .where(F.col("order_date").isNotNull() & (F.col("lines") > 0))
            .select("store_id", "order_date", "lines", money(F.coalesce(value, F.lit(0))).alias("revenue")))


# The same result as a batch over the whole table.
def _daily_revenue_sql() -> str:
    from tijara.functions.pricing import PRICED_LINES_CTE
    return f"""
WITH {PRICED_LINES_CTE}
SELECT store_id, order_date, count(*) AS lines, CAST(COALESCE(sum(value), 0) AS DECIMAL(18,2)) AS revenue
FROM priced WHERE status IN ('completed', 'delivered') AND order_date IS NOT NULL
GROUP BY store_id, order_date
"""


DAILY_STORE_REVENUE_SQL = _daily_revenue_sql()
