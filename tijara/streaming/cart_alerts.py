"""Recovery actions for abandoned carts, emitted as cart lines arrive.

The cart stream is joined to the static catalogue and customer dimensions and
appended to a file sink; the checkpoint and the sink's commit log make every
cart's action appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tijara.operators.actions import abandoned_cart_actions
from tijara.sources.tables import SCHEMAS

ALERT_COLUMNS = ("cart_id", "store_id", "cart_value", "discount_pct", "tier")


def start_cart_alerts(spark: SparkSession, source: str, products: DataFrame, customers: DataFrame,
                      target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    carts = spark.readStream.schema(SCHEMAS["carts"]).parquet(source)
    alerts = abandoned_cart_actions(carts, products, customers).select(*ALERT_COLUMNS)
    writer = (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def cart_alerts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*ALERT_COLUMNS)


def _cart_alerts_sql() -> str:
    from tijara.operators.actions import ABANDONED_CART_ACTIONS_SQL
    return f"SELECT cart_id, store_id, cart_value, discount_pct, tier FROM ({ABANDONED_CART_ACTIONS_SQL})"


CART_ALERTS_SQL = _cart_alerts_sql()
