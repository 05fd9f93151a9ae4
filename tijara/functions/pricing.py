"""Dimension look-ups and the money value of an order line.

Uploaded catalogues and customer lists repeat keys.  A product is described by
its row with the largest selling_price (nulls lowest; remaining ties by name,
category, cost and stock), and a customer by the largest name and the largest
city among its rows in the same store.

A line's value is its ``total_price``.  Stores that never uploaded a total
price (null on every line) are priced as quantity x the product's
selling_price, 0 when the product is unknown.  In a store that has prices a
stored null stays null and is skipped by sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import EXACT_VALUE, MONEY, broadcast_if_small, is_completed
from tijara.session import materialize

PRODUCT_ATTRS = ("selling_price", "product_name", "category", "cost_price", "stock_quantity")


def product_dims(products: DataFrame) -> DataFrame:
    """One row per (store_id, product_id): the row with the largest selling_price.

    A grouped ``max`` over a struct keeps the whole winning row in one partial
    aggregate, so repeated keys never meet in a single task before the merge.
    """
    cols = [c for c in PRODUCT_ATTRS if c in products.columns]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_best")
    return (products.groupBy("store_id", "product_id").agg(best)
            .select("store_id", "product_id", *[F.col(f"_best.{c}").alias(c) for c in cols]))


def product_prices(products: DataFrame) -> DataFrame:
    """(store_id, product_id, selling_price): the largest price among repeated rows.

    This is the selling_price of ``product_dims``'s row, computed with a plain
    ``max`` so the scan reads three columns and the aggregate stays hashed.
    """
    return products.groupBy("store_id", "product_id").agg(F.max("selling_price").alias("selling_price"))


def customer_dims(customers: DataFrame) -> DataFrame:
    """One row per (store_id, customer_id) with the largest name and city."""
    return (customers.groupBy("store_id", "customer_id")
            .agg(F.max("customer_name").alias("customer_name"), F.max("city").alias("city")))


def store_price_flags(order_lines: DataFrame) -> DataFrame:
    """Per store: does any line carry a total_price?  One row per store."""
    return order_lines.groupBy("store_id").agg(
        (F.count("total_price") > 0).alias("store_has_price"))


def priced_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines plus ``value`` (exact decimal, unrounded) for every line.

    The per-store flags are computed once and broadcast after a check of their
    number, so lines keep their place.  Lines of stores that carry totals need no
    catalogue at all; only the lines of stores without totals are joined to
    catalogue prices (broadcast when the price table is small, else a
    sort-merge join of just those lines).
    """
    flags = broadcast_if_small(materialize(store_price_flags(order_lines)))
    tagged = order_lines.join(flags, "store_id", "left").withColumn(
        "store_has_price", F.coalesce(F.col("store_has_price"), F.lit(False)))
    stored = (tagged.where(F.col("store_has_price"))
              .withColumn("value", F.col("total_price").cast(EXACT_VALUE)))
    exact = F.col("quantity").cast("decimal(18,3)") * F.coalesce(F.col("selling_price"), F.lit(0).cast(MONEY))
    listed = (tagged.where(~F.col("store_has_price"))
              .join(product_prices(products), ["store_id", "product_id"], "left")
              .withColumn("value", exact.cast(EXACT_VALUE)).drop("selling_price"))
    return stored.unionByName(listed).drop("store_has_price")


def product_sales(order_lines: DataFrame, keep: Column, grain: dict[str, Column] | None = None) -> DataFrame:
    """Sums over the lines where ``keep`` holds, per store, product and ``grain``, both by stored total and by quantity.

    ``prices`` counts the totals of all lines, kept or not: they tell whether a store has any.
    """
    keep = F.coalesce(keep, F.lit(False))
    return order_lines.groupBy("store_id", "product_id", *[c.alias(n) for n, c in (grain or {}).items()]).agg(
        F.count("total_price").alias("prices"), F.count_if(keep).alias("lines"),
        F.sum(F.when(keep, F.col("total_price"))).alias("stored"),
        F.count(F.when(keep, F.col("total_price"))).alias("stored_lines"),
        F.sum(F.when(keep, F.col("quantity").cast("decimal(18,3)"))).alias("units"),
        F.count(F.when(keep, F.col("quantity"))).alias("listed_lines"),
        F.sum(F.when(keep, F.col("quantity"))).alias("quantity"))


def monthly_product_sales(order_lines: DataFrame) -> DataFrame:
    """``product_sales`` of completed lines per ``month``; lines without a date have a null month.

    Revenue, units and demand can all be summed from it.  Those take it as
    ``sold``, so that a report with several of them reads the order lines once.
    """
    return product_sales(order_lines, is_completed(), {"month": F.trunc("order_date", "month")})


def revenue_by(order_lines: DataFrame, products: DataFrame, keep: Column,
               grain: dict[str, Column] | None = None, attributes: Sequence[str] = (),
               sold: DataFrame | None = None) -> DataFrame:
    """Exact ``value`` of the lines where ``keep`` holds, per store, ``grain`` and product ``attributes``.

    ``valued`` counts the lines that have a value and ``lines`` all kept ones; a
    group without kept lines has none.  The order lines are scanned once and
    summed per product both ways, by stored total and by quantity.  Which of the
    two counts for a store is decided on the final groups, which are few.
    ``sold`` are the ``product_sales`` of the kept lines, if they are known already.
    """
    grain = grain or {}
    sold = product_sales(order_lines, keep, grain) if sold is None else sold
    dims = (product_dims(products).select("store_id", "product_id", "selling_price", *attributes) if attributes
            else product_prices(products))
    listed = (F.col("units") * F.coalesce(F.col("selling_price"), F.lit(0).cast(MONEY))).cast(EXACT_VALUE)
    groups = (sold.join(dims, ["store_id", "product_id"], "left").withColumn("listed", listed)
              .groupBy("store_id", *grain, *attributes)
              .agg(*[F.sum(c).alias(c) for c in ("prices", "lines", "stored", "stored_lines", "listed", "listed_lines")]))
    has_prices = F.sum("prices").over(Window.partitionBy("store_id")) > 0
    return (groups.withColumn("has_prices", has_prices)
            .select("store_id", *grain, *attributes, "lines",
                    F.when(F.col("has_prices"), F.col("stored").cast(EXACT_VALUE))
                    .otherwise(F.col("listed").cast(EXACT_VALUE)).alias("value"),
                    F.when(F.col("has_prices"), F.col("stored_lines")).otherwise(F.col("listed_lines")).alias("valued")))


def priced_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line, repeats kept, with its resolved ``line_value`` in cents."""
    out = priced_lines(order_lines, products)
    cols = ["order_id", "store_id", "customer_id", "product_id", "quantity", "order_date",
            "status", "total_price"]
    return out.select(*cols, F.col("value").cast(MONEY).alias("line_value"))


# The same resolution in plain SQL, as common table expressions that other SQL
# texts in the library build on: product_dims, customer_dims, priced.
PRICED_LINES_CTE = """
product_dims AS (
  SELECT store_id, product_id, selling_price, product_name, category, cost_price, stock_quantity
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id
          ORDER BY selling_price DESC NULLS LAST, product_name DESC NULLS LAST,
                   category DESC NULLS LAST, cost_price DESC NULLS LAST,
                   stock_quantity DESC NULLS LAST) AS rn
        FROM products) WHERE rn = 1
),
customer_dims AS (
  SELECT store_id, customer_id, max(customer_name) AS customer_name, max(city) AS city
  FROM customers GROUP BY store_id, customer_id
),
store_flags AS (
  SELECT store_id, count(total_price) > 0 AS store_has_price FROM order_lines GROUP BY store_id
),
priced AS (
  SELECT o.*,
         CASE WHEN f.store_has_price THEN CAST(o.total_price AS DECIMAL(38,5))
              ELSE CAST(CAST(o.quantity AS DECIMAL(18,3)) * COALESCE(d.selling_price, 0) AS DECIMAL(38,5))
         END AS value
  FROM order_lines o
  JOIN store_flags f USING (store_id)
  LEFT JOIN product_dims d ON d.store_id = o.store_id AND d.product_id = o.product_id
)"""

PRICED_ORDER_LINES_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT order_id, store_id, customer_id, product_id, quantity, order_date, status, total_price,
       CAST(value AS DECIMAL(18,2)) AS line_value
FROM priced
"""
