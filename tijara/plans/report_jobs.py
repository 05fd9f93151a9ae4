"""Jobs for the store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tijara.plans import reports
from tijara.sources.tables import StoreTables


def period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.period_metrics(t.order_lines, t.products, t.customers, *reports.DEFAULT_PERIOD)


def report_limitations(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.report_limitations(t.order_lines, t.campaigns, t.products, t.customers,
                                      *reports.DEFAULT_PERIOD)


def kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.kpi_alerts(t.order_lines, t.customers)


def benchmark_grades(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.benchmark_grades(t.order_lines, t.customers, t.campaigns, t.products, t.grade_bands)


def ml_insights_report(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.ml_insights(t.order_lines, t.customers, t.products)


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.period_report(t.order_lines, t.products, t.customers, t.campaigns, period="quarter")


def period_leaders(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.period_leaders(t.order_lines, t.products, *reports.DEFAULT_PERIOD)


def digest_details(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.digest_details(t.order_lines, t.products)


def store_digest(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return reports.store_digest(t.order_lines, t.products, t.customers)
