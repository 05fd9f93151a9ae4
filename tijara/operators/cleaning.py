"""Cleaning of stored store tables: duplicates, price bounds, city and name labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijara.functions.common import strip_text, title_case

DEFAULT_PRICE_CAP = 10000


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """Drop exact repeated rows (double uploads); nulls compare equal.

    A whole-row distinct hashes every column, so copies of one row meet in one
    reducer while distinct rows of a hot store still spread over many.
    """
    return order_lines.dropDuplicates()


def clean_store_orders(order_lines: DataFrame, price_cap=DEFAULT_PRICE_CAP) -> DataFrame:
    """Keep lines with quantity > 0 and 0 < total_price < cap, then drop exact copies.

    A null total_price fails the bound, so stores without prices lose all lines.
    """
    keep = (F.col("quantity") > 0) & (F.col("total_price") > 0) & (F.col("total_price") < price_cap)
    return order_lines.where(F.coalesce(keep, F.lit(False))).dropDuplicates()


def clean_store_customers(customers: DataFrame) -> DataFrame:
    """Strip names; fill a null city with 'Unknown', else strip and title-case it."""
    city = F.when(F.col("city").isNull(), F.lit("Unknown")).otherwise(title_case(strip_text(F.col("city"))))
    return customers.select("customer_id", "store_id", strip_text(F.col("customer_name")).alias("customer_name"),
                            city.alias("city"), "gender", "registration_date")


DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

CLEAN_STORE_ORDERS_SQL = """
SELECT DISTINCT * FROM order_lines
WHERE quantity > 0 AND total_price > 0 AND total_price < 10000
"""
