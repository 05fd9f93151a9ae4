"""Keeping shoppers: do buyers return, do abandoned carts, and how much discount do they allow?

Purchase dates are gathered per customer before carts meet them, so a customer
with many carts and many orders never produces all pairs of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import EXACT_VALUE, is_completed, money, percent
from tijara.functions.pricing import product_prices
from tijara.operators import customers as cust
from tijara.operators.actions import cart_value

RETURN_DAYS = 30


def cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Share of each month's first-time buyers who buy again in later months.

    Only months in which someone of the cohort bought have a row.  Lines
    without a customer belong to no cohort.
    """
    months = (order_lines.where(is_completed() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("store_id", "customer_id")
              .agg(F.collect_set(F.trunc("order_date", "month")).alias("months")))
    active = (months.select("store_id", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .select("store_id", "cohort",
                      F.months_between("month", "cohort").cast("int").alias("months_since"))
              .groupBy("store_id", "cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("store_id", "cohort"))
    return (active.withColumn("customers", size)
            .select("store_id", "cohort", "months_since", "customers", "active",
                    percent(F.col("active"), F.col("customers"), 2).alias("retention")))


def cart_recovery(carts: DataFrame, order_lines: DataFrame, products: DataFrame,
                  days: int = RETURN_DAYS) -> DataFrame:
    """How many abandoned carts were followed by a purchase within ``days``, per store and month.

    A shopper returned if they bought anything in the store, and the cart is
    recovered if they bought its product.  Each cart counts once.
    """
    bought = order_lines.where(is_completed() & F.col("order_date").isNotNull())
    visits = bought.groupBy("store_id", "customer_id").agg(F.collect_set("order_date").alias("visit_dates"))
    same = (bought.groupBy("store_id", "customer_id", "product_id")
            .agg(F.collect_set("order_date").alias("product_dates")))

    def followed(dates: str) -> Column:
        hit = F.exists(dates, lambda d: d.between(F.col("cart_date"), F.date_add("cart_date", days)))
        return F.coalesce(hit, F.lit(False))

    left = (carts.where((F.col("status") == "abandoned") & F.col("cart_date").isNotNull())
            .join(product_prices(products), ["store_id", "product_id"], "left")
            .join(visits, ["store_id", "customer_id"], "left")
            .join(same, ["store_id", "customer_id", "product_id"], "left")
            .select("store_id", F.trunc("cart_date", "month").alias("month"), cart_value().alias("value"),
                    followed("visit_dates").alias("back"), followed("product_dates").alias("same")))
    counts = left.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if("back").alias("returned"), F.count_if("same").alias("recovered"),
        money(F.coalesce(F.sum(F.when(F.col("same"), F.col("value"))), F.lit(0))).alias("recovered_value"))
    return counts.select("store_id", "month", "carts", "returned", "recovered",
                         percent(F.col("returned"), F.col("carts"), 2).alias("return_rate"),
                         percent(F.col("recovered"), F.col("carts"), 2).alias("recovery_rate"), "recovered_value")


def margin_safe_discounts(order_lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each buyer's recommended discount, lowered to what the margin of their purchases allows.

    The margin is that of the list prices over everything the customer bought;
    products without a price or a cost say nothing about it.
    """
    best = F.max(F.struct("selling_price", "cost_price")).alias("best")
    prices = (products.groupBy("store_id", "product_id").agg(best)
              .select("store_id", "product_id", "best.selling_price", "best.cost_price")
              .where(F.col("selling_price").isNotNull() & F.col("cost_price").isNotNull()))
    units = F.sum(F.col("quantity").cast("decimal(18,3)")).cast("decimal(18,3)").alias("units")
    sales = (order_lines.where(is_completed()).groupBy("store_id", "customer_id", "product_id").agg(units)
             .join(prices, ["store_id", "product_id"])
             .groupBy("store_id", "customer_id")
             .agg(F.sum(F.col("units") * F.col("selling_price")).cast(EXACT_VALUE).alias("price"),
                  F.sum(F.col("units") * F.col("cost_price")).cast(EXACT_VALUE).alias("cost")))
    offers = cust.rfm_discount(order_lines, products, customers).select("store_id", "customer_id", "discount_pct")
    known = F.col("price") != 0
    whole_margin = F.expr("CAST((price - cost) * 100 DIV price AS INT)")
    safe = F.when(known, F.least("discount_pct", F.greatest(whole_margin, F.lit(0))))
    kept = F.col("price") * (F.lit(100) - F.col("safe_discount_pct"))
    return (offers.join(sales, ["store_id", "customer_id"], "left")
            .withColumn("safe_discount_pct", safe)
            .select("store_id", "customer_id", "discount_pct",
                    F.when(known, percent(F.col("price") - F.col("cost"), F.col("price"), 2)).alias("margin_pct"),
                    "safe_discount_pct",
                    F.when(known, percent(kept - F.col("cost") * 100, kept, 2)).alias("margin_left_pct")))


_DONE = "status IN ('completed', 'delivered')"

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT store_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM order_lines WHERE {_DONE} AND order_date IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY store_id, customer_id) AS cohort FROM m),
s AS (SELECT store_id, cohort, count(DISTINCT customer_id) AS customers FROM c GROUP BY ALL)
SELECT store_id, cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, customers,
       count(*) AS active, round_even(100.0 * count(*) / customers, 2) AS retention
FROM c JOIN s USING (store_id, cohort) GROUP BY store_id, cohort, month, customers
"""

CART_RECOVERY_SQL = f"""
WITH p AS (SELECT store_id, product_id, max(selling_price) AS price FROM products GROUP BY ALL),
l AS (SELECT DISTINCT store_id, customer_id, product_id, order_date FROM order_lines WHERE {_DONE}),
k AS (SELECT c.store_id, CAST(date_trunc('month', cart_date) AS DATE) AS month,
             p.price * CAST(trunc(COALESCE(quantity, 1.0)) AS DECIMAL(18,0)) AS value,
             EXISTS (SELECT 1 FROM l WHERE l.store_id = c.store_id AND l.customer_id = c.customer_id
                     AND l.order_date BETWEEN cart_date AND cart_date + 30) AS back,
             EXISTS (SELECT 1 FROM l WHERE l.store_id = c.store_id AND l.customer_id = c.customer_id
                     AND l.product_id = c.product_id AND l.order_date BETWEEN cart_date AND cart_date + 30) AS same
      FROM carts c LEFT JOIN p ON p.store_id = c.store_id AND p.product_id = c.product_id
      WHERE status = 'abandoned' AND cart_date IS NOT NULL)
SELECT store_id, month, count(*) AS carts, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE same) AS recovered,
       round_even(100.0 * count(*) FILTER (WHERE back) / count(*), 2) AS return_rate,
       round_even(100.0 * count(*) FILTER (WHERE same) / count(*), 2) AS recovery_rate,
       COALESCE(CAST(sum(value) FILTER (WHERE same) AS DECIMAL(18,2)), 0) AS recovered_value
FROM k GROUP BY store_id, month
"""

MARGIN_SAFE_DISCOUNTS_SQL = f"""
WITH d AS ({cust.RFM_DISCOUNT_SQL}),
p AS (SELECT store_id, product_id, selling_price AS s, cost_price AS c
      FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id
              ORDER BY selling_price DESC NULLS LAST, cost_price DESC NULLS LAST) AS n FROM products)
      WHERE n = 1 AND s IS NOT NULL AND c IS NOT NULL),
t AS (SELECT o.store_id, o.customer_id, sum(CAST(quantity AS DECIMAL(18,3)) * p.s) AS p,
             sum(CAST(quantity AS DECIMAL(18,3)) * p.c) AS c
      FROM order_lines o JOIN p ON p.store_id = o.store_id AND p.product_id = o.product_id
      WHERE {_DONE} GROUP BY ALL),
m AS (SELECT d.store_id, d.customer_id, d.discount_pct, t.p, t.c,
             CASE WHEN t.p <> 0 THEN
               CAST(least(d.discount_pct, greatest(0, floor(100.0 * (t.p - t.c) / t.p))) AS INTEGER) END AS safe
      FROM d LEFT JOIN t ON t.store_id = d.store_id AND t.customer_id = d.customer_id)
SELECT store_id, customer_id, discount_pct,
       CASE WHEN p <> 0 THEN round_even(100.0 * (p - c) / p, 2) END AS margin_pct, safe AS safe_discount_pct,
       CASE WHEN p <> 0 THEN round_even(100.0 * (p * (100 - safe) - 100 * c) / (p * (100 - safe)), 2) END AS margin_left_pct
FROM m
"""
