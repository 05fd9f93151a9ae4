"""Customer behaviour: purchase gaps, RFM features, churn risk and discounts.

Everything is computed per (store_id, customer_id) with grouped aggregates.
Store-wide reference dates (the latest order of a store) are one row per
store, joined back by broadcast.  The mean gap between consecutive purchases
telescopes to (latest - earliest) / (dated lines - 1), so no per-customer
sort or window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijara.functions.common import is_completed, money, round_half_even
from tijara.functions.pricing import PRICED_LINES_CTE, customer_dims, priced_lines

# Churn risk: inactivity beyond these multiples of the usual gap; a customer
# without a measurable gap is assumed to buy every 30 days.
HIGH_RISK_GAPS = 4
MEDIUM_RISK_GAPS = 2
DEFAULT_GAP_DAYS = 30.0


def _gap(latest, earliest, dated) -> F.Column:
    return F.try_divide(F.datediff(latest, earliest).cast("double"), (dated - 1).cast("double"))


def purchase_gaps(order_lines: DataFrame) -> DataFrame:
    """Mean days between consecutive completed lines, for customers with two or more."""
    per = (order_lines.where(is_completed() & F.col("order_date").isNotNull())
           .groupBy("store_id", "customer_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.max("order_date").alias("last"),
                F.min("order_date").alias("first")))
    return (per.where(F.col("lines") >= 2)
            .select("store_id", "customer_id", "lines",
                    _gap(F.col("last"), F.col("first"), F.col("lines")).alias("avg_gap_days")))


def completed_per_customer(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Spend, completed lines and their dates per customer: what customer features, segments and churn are made of.

    Those take it as ``per_customer``, so that a report with several of them reads the order lines once.
    """
    return (priced_lines(order_lines, products).where(is_completed())
            .groupBy("store_id", "customer_id")
            .agg(F.sum("value").alias("spent"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.count("order_date").alias("dated"),
                 F.max("order_date").alias("last"),
                 F.min("order_date").alias("first")))


def customer_features(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                      per_customer: DataFrame | None = None) -> DataFrame:
    """Spend, line count, average value and recency per buying customer.

    Recency is measured from the store's latest completed order date.
    """
    per = completed_per_customer(order_lines, products) if per_customer is None else per_customer
    store_last = per.groupBy("store_id").agg(F.max("last").alias("store_last"))
    dims = customer_dims(customers)
    return (per.join(store_last, "store_id")
            .join(dims, ["store_id", "customer_id"], "left")
            .select("store_id", "customer_id", money(F.col("spent")).alias("total_spent"),
                    "order_count",
                    (F.col("spent").cast("double") / F.col("order_count")).alias("avg_order_value"),
                    F.datediff("store_last", "last").cast("int").alias("days_since_last"),
                    "customer_name", "city"))


def churn_scores(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                 per_customer: DataFrame | None = None) -> DataFrame:
    """Every repeat customer with inactivity, usual gap and a High/Medium/Low risk."""
    per = (completed_per_customer(order_lines, products) if per_customer is None else per_customer).where(F.col("order_count") > 1)
    store_last = order_lines.groupBy("store_id").agg(F.max("order_date").alias("store_last"))
    gap = F.coalesce(_gap(F.col("last"), F.col("first"), F.col("dated")), F.lit(DEFAULT_GAP_DAYS))
    days = F.datediff("store_last", "last")
    risk = (F.when(days > HIGH_RISK_GAPS * F.col("avg_gap_days"), "High")
            .when(days > MEDIUM_RISK_GAPS * F.col("avg_gap_days"), "Medium").otherwise("Low"))
    dims = customer_dims(customers)
    return (per.join(store_last, "store_id")
            .withColumn("avg_gap_days", gap)
            .withColumn("days_since_last", days.cast("int"))
            .withColumn("risk", risk)
            .join(dims, ["store_id", "customer_id"], "left")
            .select("store_id", "customer_id", "customer_name", "city", "days_since_last",
                    "avg_gap_days", "risk", money(F.col("spent")).alias("total_spent"), "order_count"))


def churn_risk(order_lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Repeat customers at High or Medium risk of churning."""
    return churn_scores(order_lines, products, customers).where(F.col("risk").isin("High", "Medium"))


def churn_summary(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                  per_customer: DataFrame | None = None) -> DataFrame:
    """Repeat and at-risk customer counts per store with the churn rate."""
    scores = churn_scores(order_lines, products, customers, per_customer)
    agg = scores.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.count_if(F.col("risk") == "High").alias("high"),
        F.count_if(F.col("risk") == "Medium").alias("medium"))
    stores = order_lines.select("store_id").distinct()
    z = F.lit(0).cast("bigint")
    out = stores.join(agg, "store_id", "left").select(
        "store_id", F.coalesce("repeat_customers", z).alias("repeat_customers"),
        F.coalesce("high", z).alias("high"), F.coalesce("medium", z).alias("medium"))
    at_risk = F.col("high") + F.col("medium")
    rate = F.coalesce(round_half_even(F.try_divide(100.0 * at_risk, F.col("repeat_customers")), 2),
                      F.lit(0.0))
    return out.select("store_id", "repeat_customers", at_risk.alias("at_risk"), "high", "medium",
                      rate.alias("churn_rate"))


def rfm_scores(features: DataFrame, recency_days: str = "days_since_last") -> DataFrame:
    """Recency, frequency and monetary scores 1-3 and the recommended discount.

    r: 3 within 30 days, 2 within 90; f: 3 from 8 lines, 2 from 4; m: 3 from
    3000 spent, 2 from 1000.  A total of 8+ gives 5%, 6+ 10%, 4+ 15%, else 20%.
    """
    d, n, s = F.col(recency_days), F.col("order_count"), F.col("total_spent")
    r = F.when(d <= 30, 3).when(d <= 90, 2).otherwise(1)
    f = F.when(n >= 8, 3).when(n >= 4, 2).otherwise(1)
    m = F.when(s >= 3000, 3).when(s >= 1000, 2).otherwise(1)
    score = F.col("r") + F.col("f") + F.col("m")
    disc = F.when(score >= 8, 5).when(score >= 6, 10).when(score >= 4, 15).otherwise(20)
    return (features.withColumn("r", r.cast("int")).withColumn("f", f.cast("int"))
            .withColumn("m", m.cast("int")).withColumn("score", score.cast("int"))
            .withColumn("discount_pct", disc.cast("int")))


def rfm_discount(order_lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """A discount for every buying customer from recency, frequency and spend."""
    return (rfm_scores(customer_features(order_lines, products, customers))
            .select("store_id", "customer_id", "r", "f", "m", "score", "discount_pct"))


_DONE = "status IN ('completed', 'delivered')"

PURCHASE_GAPS_SQL = f"""
SELECT store_id, customer_id, count(*) AS lines,
       CAST(date_diff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1) AS avg_gap_days
FROM order_lines WHERE {_DONE} AND order_date IS NOT NULL
GROUP BY store_id, customer_id HAVING count(*) >= 2
"""

_PER_CUSTOMER = f"""
pc AS (SELECT store_id, customer_id, sum(value) AS spent, count(*) AS order_count,
              count(order_date) AS dated, max(order_date) AS last, min(order_date) AS first
       FROM priced WHERE {_DONE} GROUP BY store_id, customer_id)"""

CUSTOMER_FEATURES_SQL = f"""
WITH {PRICED_LINES_CTE},{_PER_CUSTOMER},
sl AS (SELECT store_id, max(last) AS store_last FROM pc GROUP BY store_id)
SELECT pc.store_id, pc.customer_id, CAST(spent AS DECIMAL(18,2)) AS total_spent, order_count,
       CAST(spent AS DOUBLE) / order_count AS avg_order_value,
       CAST(date_diff('day', last, store_last) AS INTEGER) AS days_since_last,
       d.customer_name, d.city
FROM pc JOIN sl USING (store_id)
LEFT JOIN customer_dims d ON d.store_id = pc.store_id AND d.customer_id = pc.customer_id
"""

CHURN_SCORES_SQL = f"""
WITH {PRICED_LINES_CTE},{_PER_CUSTOMER},
sl AS (SELECT store_id, max(order_date) AS store_last FROM order_lines GROUP BY store_id),
s AS (
  SELECT pc.*, CAST(date_diff('day', last, store_last) AS INTEGER) AS days_since_last,
         COALESCE(CAST(date_diff('day', first, last) AS DOUBLE) / nullif(dated - 1, 0), 30.0) AS avg_gap_days
  FROM pc JOIN sl USING (store_id) WHERE order_count > 1
)
SELECT s.store_id, s.customer_id, d.customer_name, d.city, days_since_last, avg_gap_days,
       CASE WHEN days_since_last > 4 * avg_gap_days THEN 'High'
            WHEN days_since_last > 2 * avg_gap_days THEN 'Medium' ELSE 'Low' END AS risk,
       CAST(spent AS DECIMAL(18,2)) AS total_spent, order_count
FROM s LEFT JOIN customer_dims d ON d.store_id = s.store_id AND d.customer_id = s.customer_id
"""

CHURN_RISK_SQL = f"SELECT * FROM ({CHURN_SCORES_SQL}) WHERE risk IN ('High', 'Medium')"

CHURN_SUMMARY_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
a AS (SELECT store_id, count(*) AS repeat_customers, count(*) FILTER (WHERE risk = 'High') AS high,
             count(*) FILTER (WHERE risk = 'Medium') AS medium FROM sc GROUP BY store_id),
s AS (SELECT DISTINCT store_id FROM order_lines)
SELECT s.store_id, COALESCE(repeat_customers, 0) AS repeat_customers,
       COALESCE(high, 0) + COALESCE(medium, 0) AS at_risk, COALESCE(high, 0) AS high,
       COALESCE(medium, 0) AS medium,
       COALESCE(round_even(100.0 * (high + medium) / nullif(repeat_customers, 0), 2), 0) AS churn_rate
FROM s LEFT JOIN a USING (store_id)
"""

RFM_DISCOUNT_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
s AS (SELECT store_id, customer_id,
        CASE WHEN days_since_last <= 30 THEN 3 WHEN days_since_last <= 90 THEN 2 ELSE 1 END AS r,
        CASE WHEN order_count >= 8 THEN 3 WHEN order_count >= 4 THEN 2 ELSE 1 END AS f,
        CASE WHEN total_spent >= 3000 THEN 3 WHEN total_spent >= 1000 THEN 2 ELSE 1 END AS m
      FROM f)
SELECT store_id, customer_id, CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f, CAST(m AS INTEGER) AS m,
       CAST(r + f + m AS INTEGER) AS score,
       CAST(CASE WHEN r + f + m >= 8 THEN 5 WHEN r + f + m >= 6 THEN 10 WHEN r + f + m >= 4 THEN 15 ELSE 20 END AS INTEGER) AS discount_pct
FROM s
"""
