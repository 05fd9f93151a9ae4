"""Sales KPIs per store: revenue, averages, rates, product and city breakdowns.

All operators work on every store at once; ``store_id`` is part of every
grouping key.  Store-level results come from partial-plus-final hash
aggregates, so a store holding a large share of the lines still contributes
one pre-aggregated row per map task.  Finer grains (product, customer, day)
are aggregated before any dimension join, so joins see aggregates, not lines.

Optional ``start_date``/``end_date`` bounds are inclusive and apply to
``order_date``; with any bound, lines with a null date are excluded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import (
    MONEY, in_date_range, is_cancelled, is_completed, money, percent, round_half_even,
)
from tijara.functions.pricing import (
    PRICED_LINES_CTE, customer_dims, priced_lines, product_dims, product_prices, revenue_by,
)

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def _sum_or_zero(c: Column) -> Column:
    return money(F.coalesce(F.sum(c), F.lit(0)))


def _ratio(num: Column, den: Column) -> Column:
    """num / den in double; 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def total_revenue(order_lines: DataFrame, products: DataFrame,
                  start_date=None, end_date=None) -> DataFrame:
    """Completed revenue per store with at least one line; 0 when none in range."""
    keep = is_completed() & in_date_range("order_date", start_date, end_date)
    return revenue_by(order_lines, products, keep).select(
        "store_id", money(F.coalesce("value", F.lit(0))).alias("revenue"))


def avg_order_value(order_lines: DataFrame, products: DataFrame,
                    start_date=None, end_date=None) -> DataFrame:
    """Mean value of a completed line per store, 2 places half-even; 0 when none."""
    keep = is_completed() & in_date_range("order_date", start_date, end_date)
    return revenue_by(order_lines, products, keep).select(
        "store_id", round_half_even(_ratio(F.col("value"), F.col("valued")), 2).alias("avg_value"))


def cancellation_rate(order_lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """100 x lines with status exactly 'cancelled' / all lines, 2 places."""
    inr = in_date_range("order_date", start_date, end_date)
    return order_lines.groupBy("store_id").agg(
        percent(F.count_if(inr & is_cancelled()), F.count_if(inr), 2)
        .alias("rate"))


def daily_store_activity(lines: DataFrame) -> DataFrame:
    """Per store and order_date: largest visitors value, completed, cancelled and all lines."""
    return lines.groupBy("store_id", "order_date").agg(
        F.max("visitors").alias("day_visitors"),
        F.count_if(is_completed()).alias("day_completed"),
        F.count_if(is_cancelled()).alias("day_cancelled"),
        F.count(F.lit(1)).alias("day_lines"))


def conversion_from_daily(daily: DataFrame) -> DataFrame:
    """Store conversion from ``daily_store_activity`` rows.

    With visitor counts: 100 x completed / sum of each dated day's visitors,
    4 places, method 'visitors'.  Without: 100 x completed / lines, 2 places.
    """
    agg = daily.groupBy("store_id").agg(
        (F.count("day_visitors") > 0).alias("has_visitors"),
        F.sum(F.when(F.col("order_date").isNotNull(), F.col("day_visitors"))).alias("visits"),
        F.sum("day_completed").alias("completed"),
        F.sum("day_lines").alias("lines"))
    by_visits = percent(F.col("completed"), F.col("visits"), 4)
    by_lines = percent(F.col("completed"), F.col("lines"), 2)
    return agg.select(
        "store_id",
        F.when(F.col("has_visitors"), by_visits).otherwise(by_lines).alias("rate"),
        F.when(F.col("has_visitors"), F.lit("visitors")).otherwise(F.lit("lines")).alias("method"))


def conversion_rate(order_lines: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Completed lines per visitor (or per line without visitor counts), per store."""
    stores = order_lines.select("store_id").distinct()
    lines = order_lines.where(in_date_range("order_date", start_date, end_date))
    conv = conversion_from_daily(daily_store_activity(lines))
    return (stores.join(conv, "store_id", "left")
            .select("store_id", F.coalesce("rate", F.lit(0.0)).alias("rate"),
                    F.coalesce("method", F.lit("lines")).alias("method")))


def completed_units_by_product(order_lines: DataFrame, start_date=None, end_date=None,
                               sold: DataFrame | None = None) -> DataFrame:
    """Completed units per (store_id, product_id), aggregated before any join.

    ``sold`` are the all-history ``monthly_product_sales``, if they are known already.
    """
    if sold is not None:
        return sold.where("lines > 0").groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))
    keep = is_completed() & in_date_range("order_date", start_date, end_date)
    return (order_lines.where(keep).groupBy("store_id", "product_id")
            .agg(F.sum("quantity").alias("units")))


def best_products(order_lines: DataFrame, products: DataFrame,
                  start_date=None, end_date=None, sold: DataFrame | None = None) -> DataFrame:
    """Completed units per product and store, with name and category."""
    units = completed_units_by_product(order_lines, start_date, end_date, sold)
    dims = product_dims(products).select("store_id", "product_id", "product_name", "category")
    return (units.join(dims, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", "units", "product_name", "category"))


def revenue_by_category(order_lines: DataFrame, products: DataFrame,
                        start_date=None, end_date=None, sold: DataFrame | None = None) -> DataFrame:
    """Completed revenue per category text as stored; unknown or null category dropped."""
    keep = is_completed() & in_date_range("order_date", start_date, end_date)
    return (revenue_by(order_lines, products, keep, attributes=["category"], sold=sold)
            .where((F.col("lines") > 0) & F.col("category").isNotNull())
            .select("store_id", "category", money(F.coalesce("value", F.lit(0))).alias("revenue")))


def product_profit(order_lines: DataFrame, products: DataFrame,
                   start_date=None, end_date=None) -> DataFrame:
    """List-price profit per sold product: (selling - cost) x completed units."""
    units = completed_units_by_product(order_lines, start_date, end_date)
    dims = product_dims(products).select("store_id", "product_id", "selling_price", "cost_price")
    ppu = (F.col("selling_price") - F.col("cost_price")).cast(MONEY)
    return (units.join(dims, ["store_id", "product_id"], "left")
            .select("store_id", "product_id", "units", ppu.alias("profit_per_unit"),
                    round_half_even(ppu.cast("double") * F.col("units"), 2).alias("total_profit")))


def monthly_revenue(order_lines: DataFrame, products: DataFrame,
                    start_date=None, end_date=None) -> DataFrame:
    """Completed revenue per store and calendar month; empty months are absent."""
    keep = (is_completed() & F.col("order_date").isNotNull()
            & in_date_range("order_date", start_date, end_date))
    return (revenue_by(order_lines, products, keep, {"month": F.trunc("order_date", "month")}).where("lines > 0")
            .select("store_id", "month", money(F.coalesce("value", F.lit(0))).alias("revenue")))


def repeat_purchase_rate(order_lines: DataFrame, customers: DataFrame,
                         start_date=None, end_date=None, per_customer: DataFrame | None = None) -> DataFrame:
    """Active, repeat, one-time and never-purchased customers per store.

    ``per_customer`` has the completed lines of each customer as ``order_count``, if they are known already.
    """
    if per_customer is None:
        keep = is_completed() & in_date_range("order_date", start_date, end_date)
        per_customer = (order_lines.where(keep).groupBy("store_id", "customer_id")
                        .agg(F.count(F.lit(1)).alias("order_count")))
    buyers = per_customer.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("order_count") > 1).alias("repeat_customers"),
        F.count_if(F.col("order_count") == 1).alias("one_time"))
    registered = (customers.where(F.col("customer_id").isNotNull())
                  .groupBy("store_id").agg(F.count_distinct("customer_id").alias("total_customers")))
    stores = order_lines.select("store_id").union(customers.select("store_id")).distinct()
    z = F.lit(0).cast("bigint")
    out = (stores.join(buyers, "store_id", "left").join(registered, "store_id", "left")
           .select("store_id",
                   F.coalesce("active", z).alias("active"),
                   F.coalesce("repeat_customers", z).alias("repeat_customers"),
                   F.coalesce("one_time", z).alias("one_time"),
                   F.coalesce("total_customers", z).alias("total_customers")))
    return out.select(
        "*", (F.col("total_customers") - F.col("active")).alias("never_purchased"),
        percent(F.col("repeat_customers"), F.col("active"), 2)
        .alias("repeat_rate"))


def revenue_by_city(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                    start_date=None, end_date=None) -> DataFrame:
    """Completed revenue per customer city; null or unknown customers are 'Unknown'."""
    keep = is_completed() & in_date_range("order_date", start_date, end_date)
    per_customer = (priced_lines(order_lines, products).where(keep)
                    .groupBy("store_id", "customer_id").agg(F.sum("value").alias("value")))
    dims = customer_dims(customers).select("store_id", "customer_id", "city")
    return (per_customer.join(dims, ["store_id", "customer_id"], "left")
            .groupBy("store_id", F.coalesce("city", F.lit("Unknown")).alias("city"))
            .agg(money(F.coalesce(F.sum("value"), F.lit(0))).alias("revenue")))


def customers_by_city(customers: DataFrame, drop_unknown: bool = False, top: int | None = None) -> DataFrame:
    """Registered customers per city (largest city among a customer's rows).

    A null city counts as 'Unknown'.  The report variant drops those
    customers (``drop_unknown``) and keeps each store's ``top`` cities by
    customers, ties by city name.
    """
    dims = customer_dims(customers)
    if drop_unknown:
        dims = dims.where(F.col("city").isNotNull())
    out = (dims.groupBy("store_id", F.coalesce("city", F.lit("Unknown")).alias("city"))
           .agg(F.count(F.lit(1)).alias("customers")))
    if top is None:
        return out
    w = Window.partitionBy("store_id").orderBy(F.desc("customers"), F.asc("city"))
    return out.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).drop("_r")


def kpi_dashboard(order_lines: DataFrame, products: DataFrame, start_date=None, end_date=None,
                  sold: DataFrame | None = None, daily: DataFrame | None = None) -> DataFrame:
    """One row per store with lines in range: the headline numbers of a dashboard.

    Only revenue and average value need prices; cancellation and conversion
    come from a daily roll-up, the top product from a per-product one, and
    distinct orders and customers from exact distinct counts of the lines.
    ``sold`` and ``daily`` are the all-history ``monthly_product_sales`` and
    ``daily_store_activity``, if they are known already.
    """
    inr = in_date_range("order_date", start_date, end_date)
    lines, done = order_lines.where(inr), is_completed()
    worth = revenue_by(order_lines, products, done & inr, sold=sold).select(
        "store_id", money(F.coalesce("value", F.lit(0))).alias("revenue"),
        round_half_even(_ratio(F.col("value"), F.col("valued")), 2).alias("avg_value"))
    daily = daily_store_activity(lines) if daily is None else daily
    rates = daily.groupBy("store_id").agg(
        percent(F.sum("day_cancelled"), F.sum("day_lines"), 2).alias("cancellation_rate"))
    conv = conversion_from_daily(daily).select("store_id", F.col("rate").alias("conversion_rate"))
    units = completed_units_by_product(order_lines, start_date, end_date, sold)
    top = units.groupBy("store_id").agg(
        F.max(F.struct(F.col("units"), (-F.col("product_id")).alias("neg_id"))).alias("t"))
    top = top.select("store_id", (-F.col("t.neg_id")).alias("top_product_id"))
    distinct = lines.groupBy("store_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))
    return (rates.join(worth, "store_id").join(conv, "store_id").join(top, "store_id", "left")
            .join(distinct, "store_id")
            .select("store_id", "revenue", "avg_value", "cancellation_rate", "conversion_rate",
                    "top_product_id", "orders", "customers"))


def top_products_by_city(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                         top_n: int = 3) -> DataFrame:
    """Top ``top_n`` product names by completed units in each customer city."""
    per = (order_lines.where(is_completed())
           .groupBy("store_id", "customer_id", "product_id").agg(F.sum("quantity").alias("units")))
    cdims = customer_dims(customers).select("store_id", "customer_id", "city")
    pdims = product_dims(products).select("store_id", "product_id", "product_name")
    named = (per.join(pdims, ["store_id", "product_id"])
             .where(F.col("product_name").isNotNull())
             .join(cdims, ["store_id", "customer_id"], "left")
             .groupBy("store_id", F.coalesce("city", F.lit("Unknown")).alias("city"), "product_name")
             .agg(F.sum("units").alias("units")))
    w = Window.partitionBy("store_id", "city").orderBy(F.desc("units"), F.asc("product_name"))
    return (named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("store_id", "city", F.col("rank").cast("int"), "product_name", "units"))


def recent_top_products(order_lines: DataFrame, products: DataFrame,
                        as_of=DEFAULT_AS_OF, limit: int = 5) -> DataFrame:
    """Top products by revenue over the 30 days up to ``as_of``, all statuses.

    A store with no line in that window falls back to its whole history.
    Recent and all-time sums come from one aggregate; a per-store flag picks.
    """
    as_of_col = F.to_date(F.lit(str(as_of)))
    recent = (F.col("order_date") > F.date_sub(as_of_col, 30)) & (F.col("order_date") <= as_of_col)
    recent = F.coalesce(recent, F.lit(False))
    per = (priced_lines(order_lines, products).groupBy("store_id", "product_id").agg(
        F.count_if(recent).alias("n_recent"),
        F.sum(F.when(recent, F.col("quantity"))).alias("units_recent"),
        F.sum(F.when(recent, F.col("value"))).alias("value_recent"),
        F.sum("quantity").alias("units_all"),
        F.sum("value").alias("value_all")))
    flags = per.groupBy("store_id").agg((F.sum("n_recent") > 0).alias("has_recent"))
    picked = (per.join(flags, "store_id")
              .where(~F.col("has_recent") | (F.col("n_recent") > 0))
              .select("store_id", "product_id",
                      F.when(F.col("has_recent"), F.col("units_recent")).otherwise(F.col("units_all")).alias("units"),
                      money(F.when(F.col("has_recent"), F.col("value_recent")).otherwise(F.col("value_all"))).alias("revenue"),
                      F.when(F.col("has_recent"), F.lit("recent")).otherwise(F.lit("all")).alias("window")))
    w = Window.partitionBy("store_id").orderBy(F.desc_nulls_last("revenue"), F.asc("product_id"))
    ranked = picked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    names = product_dims(products).select("store_id", "product_id", "product_name")
    return (ranked.join(names, ["store_id", "product_id"], "left")
            .select("store_id", F.col("rank").cast("int"), "product_id", "product_name", "units",
                    "revenue", "window"))


# An order time H:MM, HH:MM, H:M or HH:M with a valid hour and minute.
ORDER_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})$"


def order_hour(order_time: str | Column = "order_time") -> Column:
    """Hour 0-23 of an order time written H:M style; null for anything else."""
    c = F.col(order_time) if isinstance(order_time, str) else order_time
    ok = F.coalesce(c.rlike(ORDER_TIME_PATTERN), F.lit(False))
    h = F.regexp_extract(c, ORDER_TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(c, ORDER_TIME_PATTERN, 2).cast("int")
    return F.when(ok & (h <= 23) & (m <= 59), h)


def hour_label(hour: Column) -> Column:
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def peak_hours(order_lines: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest hours per store by completed lines, ties to the earlier hour."""
    counts = (order_lines.where(is_completed()).select("store_id", order_hour().alias("hour"))
              .where(F.col("hour").isNotNull())
              .groupBy("store_id", "hour").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("store_id").orderBy(F.desc("lines"), F.asc("hour"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("store_id", F.col("rank").cast("int"), F.col("hour").cast("int"),
                    hour_label(F.col("hour")).alias("label"), "lines"))


def top_product_list_revenue(order_lines: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """Units x list price for each store's top products by completed units."""
    units = completed_units_by_product(order_lines)
    w = Window.partitionBy("store_id").orderBy(F.desc("units"), F.asc("product_id"))
    ranked = units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    prices = product_prices(products)
    value = F.coalesce(round_half_even(F.col("units") * F.col("selling_price").cast("double"), 2),
                       F.lit(0.0))
    return (ranked.join(prices, ["store_id", "product_id"], "left")
            .select("store_id", F.col("rank").cast("int"), "product_id", "units",
                    value.alias("list_revenue")))


def approx_distinct_buyers(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store and month, any status.

    The sketch is merged map-side, so a hot store never ships its customer ids
    to one task; ``rsd`` 0.01 keeps estimates well inside 5% of the exact count.
    """
    return (order_lines.where(F.col("order_date").isNotNull())
            .groupBy("store_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers")))


# Named reporting periods and their look-back in days (None: from the first order).
PERIOD_DAYS = (("today", 1), ("week", 7), ("month", 30), ("quarter", 90), ("half_year", 180),
               ("year", 365), ("two_years", 730), ("all", None))


def named_period_bounds(order_lines: DataFrame, as_of=DEFAULT_AS_OF,
                        periods: tuple[str, ...] | None = None) -> DataFrame:
    """Start and end date of each named period per store for ``as_of``.

    A date d is in a look-back period of N days when as_of - N < d <= as_of;
    ``all`` starts at the store's earliest order date.
    """
    known = dict(PERIOD_DAYS)
    names = periods or tuple(known)
    for name in names:
        if name not in known:
            raise ValueError(f"unknown period {name!r}")
    as_of_col = F.to_date(F.lit(str(as_of)))
    firsts = order_lines.groupBy("store_id").agg(F.min("order_date").alias("first_date"))
    spec = F.array(*[F.struct(F.lit(n).alias("period"),
                              F.lit(known[n]).cast("int").alias("days")) for n in names])
    return (firsts.select("store_id", "first_date", F.explode(spec).alias("p"))
            .select("store_id", F.col("p.period").alias("period"),
                    F.when(F.col("p.days").isNull(), F.col("first_date"))
                    .otherwise(F.date_sub(as_of_col, F.col("p.days") - 1)).alias("start_date"),
                    as_of_col.alias("end_date")))


# ---------------------------------------------------------------------------
# The same results in SQL over tables registered under their own names, used
# to cross-check the operators at their default parameters.

_DONE = "status IN ('completed', 'delivered')"

TOTAL_REVENUE_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT store_id, CAST(COALESCE(sum(CASE WHEN {_DONE} THEN value END), 0) AS DECIMAL(18,2)) AS revenue
FROM priced GROUP BY store_id
"""

AVG_ORDER_VALUE_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT store_id,
       round_even(COALESCE(CAST(sum(CASE WHEN {_DONE} THEN value END) AS DOUBLE)
                 / nullif(count(CASE WHEN {_DONE} THEN value END), 0), 0), 2) AS avg_value
FROM priced GROUP BY store_id
"""

CANCELLATION_RATE_SQL = """
SELECT store_id, round_even(100.0 * count(*) FILTER (WHERE status = 'cancelled') / count(*), 2) AS rate
FROM order_lines GROUP BY store_id
"""

CONVERSION_RATE_SQL = f"""
WITH daily AS (
  SELECT store_id, order_date, max(visitors) AS v,
         count(*) FILTER (WHERE {_DONE}) AS c, count(*) AS n
  FROM order_lines GROUP BY store_id, order_date
), s AS (
  SELECT store_id, count(v) > 0 AS has_v, sum(CASE WHEN order_date IS NOT NULL THEN v END) AS visits,
         sum(c) AS c, sum(n) AS n
  FROM daily GROUP BY store_id
)
SELECT store_id,
       CASE WHEN has_v THEN round_even(COALESCE(100.0 * c / nullif(visits, 0), 0), 4)
            ELSE round_even(COALESCE(100.0 * c / nullif(n, 0), 0), 2) END AS rate,
       CASE WHEN has_v THEN 'visitors' ELSE 'lines' END AS method
FROM s
"""

BEST_PRODUCTS_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT o.store_id, o.product_id, sum(o.quantity) AS units, d.product_name, d.category
FROM order_lines o LEFT JOIN product_dims d ON d.store_id = o.store_id AND d.product_id = o.product_id
WHERE o.{_DONE}
GROUP BY o.store_id, o.product_id, d.product_name, d.category
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT p.store_id, d.category, CAST(sum(p.value) AS DECIMAL(18,2)) AS revenue
FROM priced p JOIN product_dims d ON d.store_id = p.store_id AND d.product_id = p.product_id
WHERE p.{_DONE} AND d.category IS NOT NULL
GROUP BY p.store_id, d.category
"""

PRODUCT_PROFIT_SQL = f"""
WITH {PRICED_LINES_CTE},
u AS (SELECT store_id, product_id, sum(quantity) AS units FROM order_lines WHERE {_DONE}
      GROUP BY store_id, product_id)
SELECT u.store_id, u.product_id, u.units,
       CAST(d.selling_price - d.cost_price AS DECIMAL(18,2)) AS profit_per_unit,
       round_even(CAST(d.selling_price - d.cost_price AS DOUBLE) * u.units, 2) AS total_profit
FROM u LEFT JOIN product_dims d ON d.store_id = u.store_id AND d.product_id = u.product_id
"""

MONTHLY_REVENUE_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(COALESCE(sum(value), 0) AS DECIMAL(18,2)) AS revenue
FROM priced WHERE {_DONE} AND order_date IS NOT NULL
GROUP BY store_id, month
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH pc AS (SELECT store_id, customer_id, count(*) AS n FROM order_lines WHERE {_DONE}
            GROUP BY store_id, customer_id),
b AS (SELECT store_id, count(*) AS active, count(*) FILTER (WHERE n > 1) AS repeat_customers,
             count(*) FILTER (WHERE n = 1) AS one_time FROM pc GROUP BY store_id),
r AS (SELECT store_id, count(DISTINCT customer_id) AS total_customers FROM customers GROUP BY store_id),
s AS (SELECT store_id FROM order_lines UNION SELECT store_id FROM customers)
SELECT s.store_id, COALESCE(active, 0) AS active, COALESCE(repeat_customers, 0) AS repeat_customers,
       COALESCE(one_time, 0) AS one_time, COALESCE(total_customers, 0) AS total_customers,
       COALESCE(total_customers, 0) - COALESCE(active, 0) AS never_purchased,
       round_even(COALESCE(100.0 * repeat_customers / nullif(active, 0), 0), 2) AS repeat_rate
FROM s LEFT JOIN b USING (store_id) LEFT JOIN r USING (store_id)
"""

REVENUE_BY_CITY_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT p.store_id, COALESCE(c.city, 'Unknown') AS city, CAST(COALESCE(sum(p.value), 0) AS DECIMAL(18,2)) AS revenue
FROM priced p LEFT JOIN customer_dims c ON c.store_id = p.store_id AND c.customer_id = p.customer_id
WHERE p.{_DONE}
GROUP BY p.store_id, COALESCE(c.city, 'Unknown')
"""

CUSTOMERS_BY_CITY_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT store_id, COALESCE(city, 'Unknown') AS city, count(*) AS customers
FROM customer_dims GROUP BY store_id, COALESCE(city, 'Unknown')
"""

KPI_DASHBOARD_SQL = f"""
WITH {PRICED_LINES_CTE},
base AS (
  SELECT store_id,
         CAST(COALESCE(sum(CASE WHEN {_DONE} THEN value END), 0) AS DECIMAL(18,2)) AS revenue,
         round_even(COALESCE(CAST(sum(CASE WHEN {_DONE} THEN value END) AS DOUBLE)
                    / nullif(count(CASE WHEN {_DONE} THEN value END), 0), 0), 2) AS avg_value,
         round_even(100.0 * count(*) FILTER (WHERE status = 'cancelled') / count(*), 2) AS cancellation_rate,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
  FROM priced GROUP BY store_id
),
conv AS ({CONVERSION_RATE_SQL}),
units AS (SELECT store_id, product_id, sum(quantity) AS u FROM order_lines WHERE {_DONE}
          GROUP BY store_id, product_id),
top AS (SELECT store_id, product_id AS top_product_id FROM
        (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY u DESC, product_id) AS rn FROM units)
        WHERE rn = 1)
SELECT b.store_id, revenue, avg_value, cancellation_rate, conv.rate AS conversion_rate,
       top.top_product_id, orders, customers
FROM base b JOIN conv USING (store_id) LEFT JOIN top USING (store_id)
"""

TOP_PRODUCTS_BY_CITY_SQL = f"""
WITH {PRICED_LINES_CTE},
u AS (
  SELECT o.store_id, COALESCE(c.city, 'Unknown') AS city, d.product_name, sum(o.quantity) AS units
  FROM order_lines o
  JOIN product_dims d ON d.store_id = o.store_id AND d.product_id = o.product_id
  LEFT JOIN customer_dims c ON c.store_id = o.store_id AND c.customer_id = o.customer_id
  WHERE o.{_DONE} AND d.product_name IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT store_id, city, CAST(rank AS INTEGER) AS rank, product_name, units FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, city ORDER BY units DESC, product_name) AS rank FROM u)
WHERE rank <= 3
"""

RECENT_TOP_PRODUCTS_SQL = f"""
WITH {PRICED_LINES_CTE},
r AS (SELECT *, COALESCE(order_date > DATE '2025-12-31' - INTERVAL 30 DAY AND order_date <= DATE '2025-12-31', FALSE) AS recent
      FROM priced),
f AS (SELECT store_id, bool_or(recent) AS has_recent FROM r GROUP BY store_id),
agg AS (
  SELECT r.store_id, r.product_id, sum(quantity) AS units, CAST(sum(value) AS DECIMAL(18,2)) AS revenue,
         CASE WHEN f.has_recent THEN 'recent' ELSE 'all' END AS window
  FROM r JOIN f USING (store_id) WHERE recent OR NOT f.has_recent
  GROUP BY r.store_id, r.product_id, f.has_recent
)
SELECT a.store_id, CAST(a.rank AS INTEGER) AS rank, a.product_id, d.product_name, a.units, a.revenue, a.window
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC NULLS LAST, product_id) AS rank
      FROM agg) a
LEFT JOIN product_dims d ON d.store_id = a.store_id AND d.product_id = a.product_id
WHERE a.rank <= 5
"""

PEAK_HOURS_SQL = f"""
WITH h AS (
  SELECT store_id, CAST(regexp_extract(order_time, '^([0-9]{{1,2}}):([0-9]{{1,2}})$', 1) AS INTEGER) AS hour,
         CAST(regexp_extract(order_time, '^([0-9]{{1,2}}):([0-9]{{1,2}})$', 2) AS INTEGER) AS minute
  FROM order_lines WHERE {_DONE} AND regexp_matches(order_time, '^[0-9]{{1,2}}:[0-9]{{1,2}}$')
), c AS (SELECT store_id, hour, count(*) AS lines FROM h WHERE hour <= 23 AND minute <= 59 GROUP BY 1, 2)
SELECT store_id, CAST(rank AS INTEGER) AS rank, hour, lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS label, lines
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY lines DESC, hour) AS rank FROM c)
WHERE rank <= 3
"""

TOP_PRODUCT_LIST_REVENUE_SQL = f"""
WITH {PRICED_LINES_CTE},
u AS (SELECT store_id, product_id, sum(quantity) AS units FROM order_lines WHERE {_DONE}
      GROUP BY store_id, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_id) AS rank FROM u)
SELECT r.store_id, CAST(r.rank AS INTEGER) AS rank, r.product_id, r.units,
       COALESCE(round_even(r.units * CAST(d.selling_price AS DOUBLE), 2), 0) AS list_revenue
FROM r LEFT JOIN product_dims d ON d.store_id = r.store_id AND d.product_id = r.product_id
WHERE r.rank <= 3
"""

NAMED_PERIOD_BOUNDS_SQL = """
WITH f AS (SELECT store_id, min(order_date) AS first_date FROM order_lines GROUP BY store_id),
p(period, days) AS (VALUES ('today', 1), ('week', 7), ('month', 30), ('quarter', 90),
   ('half_year', 180), ('year', 365), ('two_years', 730), ('all', NULL))
SELECT f.store_id, p.period,
       CASE WHEN p.days IS NULL THEN f.first_date
            ELSE CAST(DATE '2025-12-31' - (p.days - 1) * INTERVAL 1 DAY AS DATE) END AS start_date,
       DATE '2025-12-31' AS end_date
FROM f, p
"""


def leaders(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each store by ``order`` (e.g. ``F.desc("units"), F.asc("product_id")``).

    Adds a 1-based ``rank``; give a total order so ties are stable.  A rank
    limit over a window lets Spark keep only each task's top rows before the
    shuffle, so a large store never sends all its rows to one task.
    """
    w = Window.partitionBy("store_id").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
