"""Jobs for the sales KPIs and store profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tijara.functions import pricing
from tijara.operators import kpis
from tijara.sources.tables import StoreTables


def priced_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return pricing.priced_order_lines(t.order_lines, t.products)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.total_revenue(t.order_lines, t.products)


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.avg_order_value(t.order_lines, t.products)


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cancellation_rate(StoreTables(spark, folder).order_lines)


def conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.conversion_rate(StoreTables(spark, folder).order_lines)


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.best_products(t.order_lines, t.products)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.revenue_by_category(t.order_lines, t.products)


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.product_profit(t.order_lines, t.products)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.monthly_revenue(t.order_lines, t.products)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.repeat_purchase_rate(t.order_lines, t.customers)


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.revenue_by_city(t.order_lines, t.customers, t.products)


def customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customers_by_city(StoreTables(spark, folder).customers)


def kpi_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.kpi_dashboard(t.order_lines, t.products)


def top_products_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.top_products_by_city(t.order_lines, t.customers, t.products)


def recent_top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.recent_top_products(t.order_lines, t.products)


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.peak_hours(StoreTables(spark, folder).order_lines)


def top_product_list_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return kpis.top_product_list_revenue(t.order_lines, t.products)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_distinct_buyers(StoreTables(spark, folder).order_lines)


def named_period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.named_period_bounds(StoreTables(spark, folder).order_lines)
