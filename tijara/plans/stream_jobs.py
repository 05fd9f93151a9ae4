"""Jobs that run the streaming pipelines over a folder's tables until caught up.

Each job reads its table's files as a stream, runs an available-now trigger
to the end of the input and returns the table the stream maintains.  Rerun
over the same folder, a job resumes from its checkpoint and adds nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tijara.sources import sinks
from tijara.sources.tables import StoreTables, table_path
from tijara.streaming import cart_alerts, daily_revenue, order_load
from tijara.streaming import sales_rollup as rollup
from tijara.streaming.common import run_available, stream_folder


def _source(folder: str, name: str) -> str:
    """The table's files as a stream source: a glob matching the table's file or folder."""
    return table_path(folder, name) + "*"


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    source = _source(folder, "order_lines")
    base = stream_folder(spark, "incremental_order_load", source)
    target = f"{sinks.output_root(spark)}/{base.rsplit('/', 1)[1]}/order_lines"
    run_available(order_load.start_order_load(spark, source, target, f"{base}/checkpoint"))
    return order_load.loaded_orders(spark, target)


def stream_daily_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    source = _source(folder, "order_lines")
    base = stream_folder(spark, "stream_daily_store_revenue", source)
    target = f"{sinks.output_root(spark)}/{base.rsplit('/', 1)[1]}/snapshot"
    products = StoreTables(spark, folder).products
    run_available(daily_revenue.start_daily_revenue(spark, source, products, target, f"{base}/checkpoint"))
    return daily_revenue.daily_revenue(spark, target)


def stream_abandoned_cart_alerts(spark: SparkSession, folder: str) -> DataFrame:
    source = _source(folder, "carts")
    base = stream_folder(spark, "stream_abandoned_cart_alerts", source)
    target = f"{sinks.output_root(spark)}/{base.rsplit('/', 1)[1]}/alerts"
    t = StoreTables(spark, folder)
    run_available(cart_alerts.start_cart_alerts(spark, source, t.products, t.customers, target, f"{base}/checkpoint"))
    return cart_alerts.cart_alerts(spark, target)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    source = _source(folder, "order_lines")
    base = stream_folder(spark, "sales_rollup", source)
    target = f"{sinks.output_root(spark)}/{base.rsplit('/', 1)[1]}/sums"
    run_available(rollup.start_sales_rollup(spark, source, StoreTables(spark, folder).products, target, f"{base}/checkpoint"))
    return rollup.sales_rollup(spark, target)
