"""How a store's buyers, revenue and order data change from month to month.

Every result starts from aggregates per customer, product or value and month,
so order lines are read once and a store that holds a large share of them sends
a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import MONEY, is_completed, money, percent, round_half_even
from tijara.functions.pricing import PRICED_LINES_CTE, priced_lines
from tijara.operators.customers import HIGH_RISK_GAPS, MEDIUM_RISK_GAPS

CHURN_DAYS = 90
DRIFT_THRESHOLD = 0.2


def month_of(date: str | Column) -> Column:
    return F.trunc(date, "month")


# ---------------------------------------------------------------------------
# Buyers of any span of months

def buyer_summary(order_lines: DataFrame) -> DataFrame:
    """Buyers per store, month of a purchase and month of their purchase before (null for the first).

    This small table answers every span of months: a buyer counts in the span
    by the first month they buy in, the one whose purchase before lies outside.
    """
    bought = (order_lines.where(is_completed() & F.col("order_date").isNotNull())
              .select("store_id", "customer_id", month_of("order_date").alias("month")).distinct())
    before = F.lag("month").over(Window.partitionBy("store_id", "customer_id").orderBy("month"))
    return (bought.withColumn("month_before", before)
            .groupBy("store_id", "month", "month_before").agg(F.count(F.lit(1)).alias("buyers")))


def buyers_by_span(summary: DataFrame) -> DataFrame:
    """Exact distinct buyers from every month to every later one, from ``buyer_summary`` alone."""
    months = summary.select("store_id", "month").distinct()
    begins = months.withColumnRenamed("month", "from_month")
    ends = months.withColumnRenamed("month", "to_month")
    spans = begins.join(ends, "store_id").where("from_month <= to_month")
    fits = (F.col("month_before").isNull() | (F.col("month_before") < F.col("from_month"))) & (F.col("from_month") <= F.col("month"))
    new = (begins.join(summary, "store_id").where(fits)
           .groupBy("store_id", "from_month", F.col("month").alias("to_month")).agg(F.sum("buyers").alias("new")))
    upto = Window.partitionBy("store_id", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return (spans.join(new, ["store_id", "from_month", "to_month"], "left")
            .select("store_id", "from_month", "to_month", F.coalesce(F.sum("new").over(upto), F.lit(0)).alias("buyers")))


BUYERS_BY_SPAN_SQL = """
WITH b AS (SELECT DISTINCT store_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM order_lines WHERE status IN ('completed', 'delivered') AND order_date IS NOT NULL),
m AS (SELECT DISTINCT store_id, m FROM b)
SELECT f.store_id, f.m AS from_month, t.m AS to_month, count(DISTINCT b.customer_id) AS buyers
FROM m f JOIN m t ON t.store_id = f.store_id AND t.m >= f.m
JOIN b ON b.store_id = f.store_id AND b.m BETWEEN f.m AND t.m
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Past churn warnings

def churn_backtest(order_lines: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Per store, month end and risk level the customers warned about and those who came back within ``days``.

    Between two purchase months a customer's history stays the same, so each
    such stretch is judged from one row.  Customers need more than one line.
    """
    done = order_lines.where(is_completed() & F.col("order_date").isNotNull())
    monthly = done.groupBy("store_id", "customer_id", month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    # As long as the days after a month end are known to the store.
    stores = (monthly.groupBy("store_id").agg(F.max("last").alias("store_last"))
              .select("store_id", month_of(F.date_sub(F.col("store_last"), days - 1)).alias("end")))  # first month not judged
    own = Window.partitionBy("store_id", "customer_id").orderBy("month")
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (monthly.join(stores, "store_id")
                 .select("store_id", "month", "last", F.sum("lines").over(upto).alias("lines"), F.min("first").over(upto).alias("first"),
                         F.lead("first").over(own).alias("next"),
                         F.least(F.coalesce(F.lead("month").over(own), F.col("end")), F.col("end")).alias("until"))
                 .where("lines > 1 AND month < until")
                 .withColumn("month", F.explode(F.expr("sequence(month, add_months(until, -1), interval 1 month)"))))
    end = F.last_day("month")
    since, gap = F.datediff(end, "last"), F.datediff("last", "first") / (F.col("lines") - 1)
    risk = F.when(since > HIGH_RISK_GAPS * gap, "High").when(since > MEDIUM_RISK_GAPS * gap, "Medium").otherwise("Low")
    counted = stretches.groupBy("store_id", "month", risk.alias("risk")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("next") <= F.date_add(end, days)).alias("returned"))
    return counted.withColumn("return_rate", percent(F.col("returned"), F.col("customers"), 2))


CHURN_BACKTEST_SQL = """
WITH b AS (SELECT store_id, customer_id, order_date AS t FROM order_lines
           WHERE status IN ('completed', 'delivered') AND order_date IS NOT NULL),
s AS (SELECT store_id, min(t) AS a, max(t) AS z FROM b GROUP BY 1),
d AS (SELECT store_id, z, last_day(CAST(unnest(generate_series(date_trunc('month', a), date_trunc('month', z), INTERVAL 1 MONTH)) AS DATE)) AS d FROM s),
c AS (SELECT d.store_id, d.d, b.customer_id, count(*) AS n, min(t) AS first, max(t) AS last
      FROM d JOIN b ON b.store_id = d.store_id AND b.t <= d.d WHERE d.d + 90 <= d.z GROUP BY 1, 2, 3 HAVING count(*) > 1),
r AS (SELECT *, (last - first) / (n - 1) AS gap, d - last AS since,
             EXISTS (SELECT 1 FROM b WHERE b.store_id = c.store_id AND b.customer_id = c.customer_id AND t > d AND t <= d + 90) AS back FROM c)
SELECT store_id, CAST(date_trunc('month', d) AS DATE) AS month,
       CASE WHEN since > 4 * gap THEN 'High' WHEN since > 2 * gap THEN 'Medium' ELSE 'Low' END AS risk,
       count(*) AS customers, count(*) FILTER (WHERE back) AS returned,
       round_even(100.0 * count(*) FILTER (WHERE back) / count(*), 2) AS return_rate
FROM r GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# What moved revenue

def revenue_drivers(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's change in revenue, split into new and dropped products, units sold and price per unit.

    Every product-month counts for its own month and, as the state before, for
    the store's next month, so the two meet in one grouping instead of a join.
    """
    lines = (priced_lines(order_lines, products).where(is_completed())
             .withColumn("line_value", F.col("value").cast(MONEY))
             .where(F.col("order_date").isNotNull() & F.col("line_value").isNotNull()))
    sold = lines.groupBy("store_id", month_of("order_date").alias("month"), "product_id").agg(
        F.sum("line_value").alias("r"), F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("q"))
    by_store = Window.partitionBy("store_id").orderBy("month")
    months = (sold.select("store_id", "month").distinct()
              .select("store_id", "month", F.lead("month").over(by_store).alias("next_month"), F.lag("month").over(by_store).alias("previous_month")))
    sold = sold.join(months, ["store_id", "month"])
    none = F.lit(None)
    now = sold.select("store_id", "month", "previous_month", "product_id", "r", "q", none.cast("decimal(38,2)").alias("r0"), none.cast("double").alias("q0"))
    then = (sold.where("next_month IS NOT NULL")
            .select("store_id", F.col("next_month").alias("month"), F.col("month").alias("previous_month"), "product_id",
                    none.cast("decimal(38,2)").alias("r"), none.cast("double").alias("q"), F.col("r").alias("r0"), F.col("q").alias("q0")))
    both = (now.unionByName(then).where("previous_month IS NOT NULL").groupBy("store_id", "month", "previous_month", "product_id")
            .agg(*[F.max(c).alias(c) for c in ("r", "q", "r0", "q0")]))
    r, r0 = F.col("r").cast("double"), F.col("r0").cast("double")
    kept = F.col("r").isNotNull() & F.col("r0").isNotNull()
    unit = F.try_divide(r0, F.col("q0"))  # null without earlier units
    parts = {"new_products": F.when(F.col("r0").isNull(), r), "dropped_products": F.when(F.col("r").isNull(), -r0),
             "volume": F.when(kept, F.coalesce((F.col("q") - F.col("q0")) * unit, F.lit(0.0))),
             "price": F.when(kept, F.coalesce(r - F.col("q") * unit, r - r0))}
    zero = F.lit(0).cast("decimal(38,2)")
    total, total0 = F.coalesce(F.sum("r"), zero), F.coalesce(F.sum("r0"), zero)
    return both.groupBy("store_id", "month", "previous_month").agg(
        money(total).alias("revenue"), money(total - total0).alias("change"),
        *[round_half_even(F.coalesce(F.sum(c), F.lit(0.0)), 6).alias(n) for n, c in parts.items()])


REVENUE_DRIVERS_SQL = f"""
WITH {PRICED_LINES_CTE},
s AS (SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, product_id,
             sum(CAST(value AS DECIMAL(18,2))) AS r, sum(quantity) AS q
      FROM priced WHERE status IN ('completed', 'delivered') AND order_date IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT store_id, month, lag(month) OVER (PARTITION BY store_id ORDER BY month) AS previous_month
      FROM (SELECT DISTINCT store_id, month FROM s)),
a AS (SELECT m.*, s.product_id, s.r, s.q FROM m JOIN s USING (store_id, month)),
b AS (SELECT m.*, s.product_id, s.r, s.q FROM m JOIN s ON s.store_id = m.store_id AND s.month = m.previous_month),
j AS (SELECT COALESCE(a.store_id, b.store_id) AS store_id, COALESCE(a.month, b.month) AS month,
             COALESCE(a.previous_month, b.previous_month) AS previous_month, CAST(a.r AS DOUBLE) AS r, a.q, CAST(b.r AS DOUBLE) AS r0, b.q AS q0
      FROM a FULL JOIN b ON a.store_id = b.store_id AND a.month = b.month AND a.product_id = b.product_id)
SELECT store_id, month, previous_month, CAST(COALESCE(sum(r), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(sum(r), 0) - COALESCE(sum(r0), 0) AS DECIMAL(18,2)) AS change,
       COALESCE(sum(r) FILTER (WHERE r0 IS NULL), 0) AS new_products, -COALESCE(sum(r0) FILTER (WHERE r IS NULL), 0) AS dropped_products,
       COALESCE(sum(CASE WHEN q0 <> 0 THEN (q - q0) * r0 / q0 ELSE 0 END) FILTER (WHERE r IS NOT NULL AND r0 IS NOT NULL), 0) AS volume,
       COALESCE(sum(CASE WHEN q0 <> 0 THEN r - q * r0 / q0 ELSE r - r0 END) FILTER (WHERE r IS NOT NULL AND r0 IS NOT NULL), 0) AS price
FROM j WHERE previous_month IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Drift of the data that models learn from

def data_drift(order_lines: DataFrame, products: DataFrame, customers: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """How far each month's distribution of a feature lies from all earlier months of the store.

    The measure is a sum over every value seen so far.  Values absent from a
    month change only through their earlier counts, so running sums over those
    counts stand for them, and only values that occur have rows.
    """
    dated = order_lines.where("order_date IS NOT NULL").withColumn("month", month_of("order_date"))

    def counts(feature: str, value: Column, lines: DataFrame, n: Column) -> DataFrame:
        return (lines.groupBy("store_id", "month", value.cast("string").alias("value")).agg(n.alias("n"))
                .select("store_id", F.lit(feature).alias("feature"), "month", "value", "n"))

    def looked_up(feature: str, key: str, table: DataFrame) -> DataFrame:
        per_key = dated.groupBy("store_id", "month", key).agg(F.count(F.lit(1)).alias("n"))
        texts = table.groupBy("store_id", key).agg(F.max(feature).alias(feature))
        return counts(feature, F.col(feature), per_key.join(texts, ["store_id", key], "left"), F.sum("n"))

    one = F.count(F.lit(1))
    seen = (counts("status", F.col("status"), dated, one).unionByName(counts("quantity", F.col("quantity"), dated, one))
            .unionByName(looked_up("category", "product_id", products)).unionByName(looked_up("city", "customer_id", customers)))
    earlier = Window.partitionBy("store_id", "feature", "value").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("m", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    a, b, after = F.col("n") + 0.5, F.col("m") + 0.5, F.col("m") + F.col("n") + 0.5
    old = F.when(F.col("m") > 0, 1.0).otherwise(0.0)  # a value that is new has no earlier weight
    moment = lambda x: x * F.log(x)
    monthly = seen.groupBy("store_id", "feature", "month").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m_present"), F.count(F.lit(1)).alias("present"), F.sum(1 - old).alias("new"),
        F.sum(a * (F.log(a) - F.log(b))).alias("own"), F.sum(b * (F.log(a) - F.log(b))).alias("other"),
        F.sum(old * F.log(b)).alias("log_present"), F.sum(old * moment(b)).alias("moment_present"),
        F.sum(F.log(after) - old * F.log(b)).alias("log_added"), F.sum(moment(after) - old * moment(b)).alias("moment_added"))
    before = Window.partitionBy("store_id", "feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, 0)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    monthly = (monthly.withColumns({"m": F.sum("n").over(before), "k": F.sum("new").over(upto), "log_all": past("log_added"),
                                    "moment_all": past("moment_added")}).where("m IS NOT NULL"))
    own_total, other_total = F.col("n") + F.col("k") / 2, F.col("m") + F.col("k") / 2
    # Over absent values, whose count is 0 and whose earlier weight is b: sums of 1, b, log b and b log b.
    absent, half = F.col("k") - F.col("present"), F.log(F.lit(0.5))
    weights = F.col("m") - F.col("m_present") + absent / 2
    logs, moments = F.col("log_all") - F.col("log_present"), F.col("moment_all") - F.col("moment_present")
    drift = ((F.col("own") + 0.5 * (absent * half - logs)) / own_total
             - (F.col("other") + weights * half - moments) / other_total)
    chance = (F.col("k") - 1) * (1 / F.col("n") + 1 / F.col("m"))
    return (monthly.select("store_id", "feature", "month", F.col("n").alias("lines"), F.col("m").alias("earlier"),
                           drift.alias("drift"), chance.alias("by_chance"))
            .withColumn("drifted", F.col("drift") - F.col("by_chance") > threshold))


DATA_DRIFT_SQL = """
WITH o AS (SELECT o.*, CAST(date_trunc('month', order_date) AS DATE) AS month FROM order_lines o WHERE order_date IS NOT NULL),
p AS (SELECT store_id, product_id, max(category) AS category FROM products GROUP BY 1, 2),
c AS (SELECT store_id, customer_id, max(city) AS city FROM customers GROUP BY 1, 2),
v AS (SELECT store_id, month, 'status' AS feature, status AS value FROM o
      UNION ALL SELECT store_id, month, 'quantity', CAST(quantity AS VARCHAR) FROM o
      UNION ALL SELECT o.store_id, month, 'category', category FROM o LEFT JOIN p ON p.store_id = o.store_id AND p.product_id = o.product_id
      UNION ALL SELECT o.store_id, month, 'city', city FROM o LEFT JOIN c ON c.store_id = o.store_id AND c.customer_id = o.customer_id),
n AS (SELECT store_id, feature, month, value, count(*) AS n FROM v GROUP BY ALL),
mo AS (SELECT store_id, feature, month, sum(n) AS n, sum(sum(n)) OVER (PARTITION BY store_id, feature ORDER BY month) - sum(n) AS m FROM n GROUP BY 1, 2, 3),
f AS (SELECT store_id, feature, value, min(month) AS first FROM n GROUP BY ALL),
g AS (SELECT mo.*, f.value, count(*) OVER (PARTITION BY mo.store_id, mo.feature, mo.month) AS k,
             COALESCE((SELECT sum(n.n) FROM n WHERE n.store_id = mo.store_id AND n.feature = mo.feature AND n.month = mo.month
                       AND n.value IS NOT DISTINCT FROM f.value), 0) AS a,
             COALESCE((SELECT sum(n.n) FROM n WHERE n.store_id = mo.store_id AND n.feature = mo.feature AND n.month < mo.month
                       AND n.value IS NOT DISTINCT FROM f.value), 0) AS b
      FROM mo JOIN f ON f.store_id = mo.store_id AND f.feature = mo.feature AND f.first <= mo.month WHERE m > 0),
q AS (SELECT *, (a + 0.5) / (n + k / 2) AS p, (b + 0.5) / (m + k / 2) AS q FROM g),
r AS (SELECT store_id, feature, month, CAST(n AS BIGINT) AS lines, CAST(m AS BIGINT) AS earlier, sum((p - q) * ln(p / q)) AS drift,
             (k - 1) * (1 / n + 1 / m) AS by_chance FROM q GROUP BY store_id, feature, month, n, m, k)
SELECT *, drift - by_chance > 0.2 AS drifted FROM r
"""
