"""Jobs for campaigns, customers, stock, profiles and stored-table upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijara.operators import (
    campaigns, cleaning, customers, inventory, profiles, retention, sales_history, table_quality,
)
from tijara.session import materialize
from tijara.sources import sinks
from tijara.sources.tables import STORE_TABLES, StoreTables, read_table


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return campaigns.campaign_performance(t.campaigns, t.order_lines, t.products)


def campaign_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_efficiency(StoreTables(spark, folder).campaigns)


def platform_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return campaigns.platform_performance(t.campaigns, t.order_lines, t.products)


def period_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    start, end = campaigns.DEFAULT_PERIOD
    return campaigns.period_campaigns(StoreTables(spark, folder).campaigns, start, end)


def campaign_action_summary(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_action_summary(StoreTables(spark, folder).campaigns)


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.purchase_gaps(StoreTables(spark, folder).order_lines)


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return customers.customer_features(t.order_lines, t.products, t.customers)


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return customers.churn_risk(t.order_lines, t.products, t.customers)


def churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return customers.churn_summary(t.order_lines, t.products, t.customers)


def rfm_discount(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return customers.rfm_discount(t.order_lines, t.products, t.customers)


def inventory_status(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return inventory.inventory_status(t.products, t.order_lines)


def low_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return inventory.low_stock(t.products, t.order_lines)


def profile_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return profiles.profile_orders(t.order_lines, t.products)


def profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_customers(StoreTables(spark, folder).customers)


def profile_products(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_products(StoreTables(spark, folder).products)


def profile_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_campaigns(StoreTables(spark, folder).campaigns)


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_order_lines(StoreTables(spark, folder).order_lines)


def clean_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_store_customers(StoreTables(spark, folder).customers)


def store_table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return sinks.store_table_inventory({name: getattr(t, name) for name in STORE_TABLES})


def clean_store_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Re-clean stored order lines, write the cleaned table and a per-store report.

    The cleaned table is written partitioned by store under the output folder,
    together with rows before and after per store; the written table is
    returned, which also cuts the lineage of the cleaning plan.
    """
    lines = StoreTables(spark, folder).order_lines
    root = sinks.run_folder(spark, "clean_store_orders")
    cleaned = cleaning.clean_store_orders(lines)
    sinks.gathered_by_store(cleaned).write.mode("overwrite").partitionBy("store_id").parquet(f"{root}/order_lines")
    written = spark.read.schema(cleaned.schema).parquet(f"{root}/order_lines")
    before = lines.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows_before"))
    after = written.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows_after"))
    (before.join(after, "store_id", "left")
     .select("store_id", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
     .write.mode("overwrite").parquet(f"{root}/report"))
    return written.select(*lines.columns)


def restock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Restock alerts per store, written to the actions table under the output folder."""
    t = StoreTables(spark, folder)
    alerts = inventory.restock_alerts(t.products, t.order_lines)
    path = sinks.run_folder(spark, "actions/restock")
    alerts.withColumn("category", F.lit("Inventory")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*alerts.columns)


def status_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.status_variants(StoreTables(spark, folder).order_lines)


def late_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return profiles.late_upload_lines(t.order_lines, t.products)


def platform_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return campaigns.platform_trend(t.campaigns, t.order_lines, t.products)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(StoreTables(spark, folder).order_lines)


def cart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return retention.cart_recovery(t.carts, t.order_lines, t.products)


def margin_safe_discounts(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return retention.margin_safe_discounts(t.order_lines, t.products, t.customers)


def store_quality_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return table_quality.quality_dashboard({name: read_table(spark, folder, name) for name in STORE_TABLES})


def buyers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of every span of months, from a stored summary that later reports can read too."""
    path = sinks.run_folder(spark, "buyer_summary")
    sales_history.buyer_summary(StoreTables(spark, folder).order_lines).write.parquet(path)
    return sales_history.buyers_by_span(spark.read.parquet(path))


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return sales_history.churn_backtest(StoreTables(spark, folder).order_lines)


def revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return sales_history.revenue_drivers(t.order_lines, t.products)


def data_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every feature and month; stores and months that drifted are written as retraining alerts."""
    t = StoreTables(spark, folder)
    drift = materialize(sales_history.data_drift(t.order_lines, t.products, t.customers))
    (drift.where("drifted").groupBy("store_id", "month").agg(F.array_sort(F.collect_set("feature")).alias("features"))
     .write.parquet(sinks.run_folder(spark, "actions/retrain")))
    return drift
