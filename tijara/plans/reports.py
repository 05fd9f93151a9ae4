"""Store reports: period metrics, data-gap flags, KPI alerts, benchmark grades,
model insights, the sectioned period report and the all-history store digest.

Every section is its own DataFrame keyed by store; a report is the set of
section tables, and its packed form is one JSON document per section row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import in_date_range, is_completed, money, percent, round_half_even
from tijara.functions.pricing import PRICED_LINES_CTE, monthly_product_sales, product_dims, revenue_by
from tijara.operators import baskets, campaigns, customers, forecasting, inventory, kpis, segments
from tijara.session import materialize

DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_PERIOD = ("2025-01-01", "2025-12-31")
# KPI alert rules: name, metric column, comparison and threshold (percent).
ALERT_RULES = (("high_cancellation", "cancellation_rate", ">", 10.0),
               ("high_repeat_rate", "repeat_rate", ">", 80.0),
               ("low_conversion", "conversion_rate", "<", 1.0))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def filter_by_period(order_lines: DataFrame, campaigns_df: DataFrame, start_date, end_date):
    """Order lines dated inside [start_date, end_date], and the campaigns wholly inside it.

    A campaign that merely overlaps the period is left out; one without an
    end date is never wholly inside.
    """
    s, e = F.to_date(F.lit(str(start_date))), F.to_date(F.lit(str(end_date)))
    return (order_lines.where(in_date_range("order_date", start_date, end_date)),
            campaigns_df.where((F.col("start_date") >= s) & (F.col("end_date") <= e)))


def period_metrics(order_lines: DataFrame, products: DataFrame, customers_df: DataFrame,
                   start_date, end_date) -> DataFrame:
    """Core metrics over [start_date, end_date], counting completed lines as orders.

    Stores with customers but no line in the period get a row with
    ``no_data`` true and null metrics.
    """
    inr, done = in_date_range("order_date", start_date, end_date), is_completed()
    lines = order_lines.where(inr)
    daily = kpis.daily_store_activity(lines)
    worth = revenue_by(order_lines, products, done & inr).select(
        "store_id", money(F.coalesce("value", F.lit(0))).alias("revenue"),
        round_half_even(_ratio(F.col("value"), F.col("valued")), 2).alias("avg_value"))
    base = daily.groupBy("store_id").agg(
        percent(F.sum("day_cancelled"), F.sum("day_lines"), 2).alias("cancellation_rate"),
        F.sum("day_completed").alias("total_orders")).join(worth, "store_id")
    conv = kpis.conversion_from_daily(daily).select("store_id", F.col("rate").alias("conversion_rate"))
    buyers = (lines.where(done).groupBy("store_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("store_id").agg(F.count(F.lit(1)).alias("unique_customers"),
                                       F.count_if(F.col("n") > 1).alias("repeat")))
    metrics = (base.join(conv, "store_id").join(buyers, "store_id", "left")
               .select("store_id", "revenue", "avg_value", "cancellation_rate", "conversion_rate",
                       percent(F.col("repeat"), F.col("unique_customers"), 2)
                       .alias("repeat_rate"),
                       "total_orders",
                       F.coalesce("unique_customers", F.lit(0).cast("bigint")).alias("unique_customers"),
                       F.lit(False).alias("no_data")))
    empty = (customers_df.select("store_id").distinct().join(metrics.select("store_id"), "store_id", "left_anti")
             .select("store_id", *[F.lit(None).cast(t).alias(c) for c, t in (
                 ("revenue", "decimal(18,2)"), ("avg_value", "double"), ("cancellation_rate", "double"),
                 ("conversion_rate", "double"), ("repeat_rate", "double"), ("total_orders", "bigint"),
                 ("unique_customers", "bigint"))], F.lit(True).alias("no_data")))
    return metrics.unionByName(empty)


def report_limitations(order_lines: DataFrame, campaigns_df: DataFrame, products: DataFrame,
                       customers_df: DataFrame, start_date, end_date, rules: DataFrame | None = None) -> DataFrame:
    """Data gaps that limit a store's report for the period, one row per flag that holds.

    ``rules`` are the order lines' association rules, if they are known already.
    """
    inr = in_date_range("order_date", start_date, end_date)
    stores = (order_lines.select("store_id").union(customers_df.select("store_id"))
              .union(campaigns_df.select("store_id")).union(products.select("store_id")).distinct())
    pc = campaigns.period_campaigns(campaigns_df, start_date, end_date)
    rules = baskets.association_rules(order_lines) if rules is None else rules
    rules = rules.select("store_id").distinct().withColumn("has_rules", F.lit(True))
    period_lines = order_lines.where(inr)
    costs = product_dims(products).where(F.col("selling_price").isNotNull() & F.col("cost_price").isNotNull()) \
        .select("store_id", "product_id")
    sold_costed = (period_lines.where(is_completed()).select("store_id", "product_id").distinct()
                   .join(costs, ["store_id", "product_id"]).select("store_id").distinct()
                   .withColumn("has_costs", F.lit(True)))
    activity = period_lines.groupBy("store_id").agg(
        (F.count("visitors") > 0).alias("has_visitors"),
        (F.count_if(is_completed()) > 0).alias("has_active"))
    t = (stores.join(pc, "store_id", "left").join(rules, "store_id", "left")
         .join(sold_costed, "store_id", "left").join(activity, "store_id", "left"))
    flags = F.array_compact(F.array(
        F.when(F.coalesce(F.col("campaigns"), F.lit(0)) == 0, F.lit("no_campaigns")),
        F.when((F.coalesce(F.col("campaigns"), F.lit(0)) > 0) & F.col("best_roi").isNull(), F.lit("roi_unavailable")),
        F.when(F.col("has_rules").isNull(), F.lit("no_basket_rules")),
        F.when(~F.coalesce(F.col("has_visitors"), F.lit(False)), F.lit("no_visitor_data")),
        F.when(F.col("has_costs").isNull(), F.lit("no_cost_data")),
        F.when(~F.coalesce(F.col("has_active"), F.lit(False)), F.lit("no_active_customers"))))
    return t.select("store_id", F.explode(flags).alias("flag"))


def store_kpis(order_lines: DataFrame, customers_df: DataFrame) -> DataFrame:
    """All-history cancellation, conversion and repeat rates per store."""
    return (kpis.cancellation_rate(order_lines).withColumnRenamed("rate", "cancellation_rate")
            .join(kpis.conversion_rate(order_lines).select("store_id", F.col("rate").alias("conversion_rate")),
                  "store_id")
            .join(kpis.repeat_purchase_rate(order_lines, customers_df).select("store_id", "repeat_rate"),
                  "store_id", "outer"))


def kpi_alerts(order_lines: DataFrame, customers_df: DataFrame) -> DataFrame:
    """One row per store and fired alert with the KPI value."""
    k = store_kpis(order_lines, customers_df)
    spec = F.array(*[F.struct(F.lit(name).alias("alert"), F.col(metric).alias("value"),
                              (F.col(metric) > limit if op == ">" else F.col(metric) < limit).alias("fires"))
                     for name, metric, op, limit in ALERT_RULES])
    return (k.select("store_id", F.explode(spec).alias("a"))
            .where(F.coalesce(F.col("a.fires"), F.lit(False)))
            .select("store_id", "a.alert", "a.value"))


def benchmark_grades(order_lines: DataFrame, customers_df: DataFrame, campaigns_df: DataFrame,
                     products: DataFrame, grade_bands: DataFrame) -> DataFrame:
    """Grade each store's KPIs against the band table (a fixed lookup, broadcast).

    A value is in a band when lo < value (or = lo if lo_inclusive) and
    value < hi (or = hi if hi_inclusive); null bounds are open.
    """
    k = store_kpis(order_lines, customers_df)
    churn = customers.churn_summary(order_lines, products, customers_df).select("store_id", "churn_rate")
    perf = (campaigns.campaign_performance(campaigns_df, order_lines, products)
            .groupBy("store_id").agg(F.sum("revenue").alias("r"), F.sum("budget").alias("b")))
    roi = perf.select("store_id", F.when(F.col("b") != 0, 100.0 * (F.col("r").cast("double") - F.col("b").cast("double"))
                                         / F.col("b").cast("double")).alias("campaign_roi"))
    vals = (k.join(churn, "store_id", "outer").join(roi, "store_id", "outer")
            .select("store_id", F.explode(F.array(
                F.struct(F.lit("cancellation").alias("metric"), F.col("cancellation_rate").alias("value")),
                F.struct(F.lit("conversion").alias("metric"), F.col("conversion_rate").alias("value")),
                F.struct(F.lit("repeat_purchase").alias("metric"), F.col("repeat_rate").alias("value")),
                F.struct(F.lit("churn").alias("metric"), F.col("churn_rate").alias("value")),
                F.struct(F.lit("campaign_roi").alias("metric"), F.col("campaign_roi").alias("value")))).alias("m"))
            .select("store_id", "m.metric", F.col("m.value").cast("double").alias("value"))
            .where(F.col("value").isNotNull()))
    bands = F.broadcast(grade_bands.select("metric", "grade", "lo", "hi", "lo_inclusive", "hi_inclusive"))
    v = F.col("value")
    above_lo = F.col("lo").isNull() | (v > F.col("lo")) | (F.col("lo_inclusive") & (v == F.col("lo")))
    below_hi = F.col("hi").isNull() | (v < F.col("hi")) | (F.col("hi_inclusive") & (v == F.col("hi")))
    graded = vals.join(bands, (vals["metric"] == bands["metric"]) & above_lo & below_hi, "left")
    return graded.select("store_id", vals["metric"], "value", "grade")


def period_leaders(order_lines: DataFrame, products: DataFrame, start_date, end_date, top: int = 3) -> DataFrame:
    """Who led a period: the ``top`` products by units and by profit, and every category by revenue."""
    period = (start_date, end_date)
    dims = product_dims(products).select("store_id", "product_id", "product_name")
    no_product = F.lit(None).cast("bigint")
    units = kpis.leaders(kpis.best_products(order_lines, products, *period), top, F.desc("units"), F.asc("product_id"))
    profit = kpis.leaders(kpis.product_profit(order_lines, products, *period), top,
                          F.desc_nulls_last("total_profit"), F.asc("product_id"))
    by_revenue = Window.partitionBy("store_id").orderBy(F.desc("revenue"), F.asc("category"))
    category = (kpis.revenue_by_category(order_lines, products, *period)
                .withColumn("rank", F.row_number().over(by_revenue)).withColumn("product_id", no_product))

    def section(df: DataFrame, name: str, label: str, value: str) -> DataFrame:
        return df.select("store_id", F.lit(name).alias("section"), F.col("rank").cast("int").alias("rank"), "product_id",
                         F.col(label).alias("name"), F.col(value).cast("double").alias("value"))

    return (section(units, "units", "product_name", "units")
            .unionByName(section(profit.join(dims, ["store_id", "product_id"], "left"), "profit", "product_name",
                                 "total_profit"))
            .unionByName(section(category, "category", "category", "revenue")))


def digest_details(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lists behind a store's digest: all categories by revenue, and its unusual months with theirs."""
    cats = (kpis.revenue_by_category(order_lines, products).groupBy("store_id")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("revenue")).alias("order"), "category", "revenue")))
                 .alias("c")))
    odd = (forecasting.revenue_anomalies(order_lines, products).where("is_anomaly").groupBy("store_id")
           .agg(F.array_sort(F.collect_list(F.struct("month", money(F.col("revenue")).alias("revenue")))).alias("m")))

    def listed(entries: str, field: str, kind: str) -> Column:
        return F.coalesce(F.col(f"{entries}.{field}"), F.array().cast(f"array<{kind}>"))

    return (order_lines.select("store_id").distinct().join(cats, "store_id", "left").join(odd, "store_id", "left")
            .select("store_id", listed("c", "category", "string").alias("categories"),
                    listed("c", "revenue", "decimal(18,2)").alias("category_revenue"),
                    listed("m", "month", "date").alias("unusual_months"),
                    listed("m", "revenue", "decimal(18,2)").alias("unusual_revenue")))


def independent_sections(stores: DataFrame, sections: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """(store_id, section, item, detail) of all sections; one that fails reports its error for every store instead.

    Each section is computed on its own, so a failure cannot take others with it.
    """
    report = None
    for name, build in sections.items():
        try:
            part = materialize(build())
        except Exception as error:
            detail = F.to_json(F.struct(F.lit(f"{type(error).__name__}: {error}"[:500]).alias("error")))
            part = stores.select("store_id", F.lit(None).cast("int").alias("item"), detail.alias("detail"))
        part = part.select("store_id", F.lit(name).alias("section"), "item", "detail")
        report = part if report is None else report.unionByName(part)
    return report


def ml_insights(order_lines: DataFrame, customers_df: DataFrame, products: DataFrame,
                find_rules: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Model insights as (store_id, section, item, detail JSON): anomaly severity, segment
    summary, churn summary and the top three association rules by lift.

    A store whose series cannot be scored has its error in place of anomalies.
    ``find_rules`` gives the association rules, if another part of a report needs them too.
    """
    # Called inside the sections, so that a failure is theirs.
    buyers = cache(lambda: materialize(customers.completed_per_customer(order_lines, products)))

    def packed(df: DataFrame, item: Column) -> DataFrame:
        cols = [c for c in df.columns if c not in ("store_id", "item")]
        return df.select("store_id", item.cast("int").alias("item"), F.to_json(F.struct(*cols)).alias("detail"))

    def anomalies() -> DataFrame:
        flags = materialize(forecasting.revenue_anomalies(order_lines, products, with_errors=True))
        severity = forecasting.anomaly_severity(flags.where("error IS NULL").drop("error"))
        return (packed(severity, F.month("month") + 100 * F.year("month"))
                .unionByName(packed(flags.where("error IS NOT NULL").select("store_id", "error"), F.lit(None))))

    def rules() -> DataFrame:
        w = Window.partitionBy("store_id").orderBy(F.desc("lift"), F.desc("confidence"), "antecedent", "consequent")
        found = find_rules() if find_rules else baskets.association_rules(order_lines)
        ranked = found.withColumn("item", F.row_number().over(w))
        return packed(ranked.where(F.col("item") <= 3), F.col("item"))

    return independent_sections(order_lines.select("store_id").distinct(), {
        "anomalies": anomalies,
        "segments": lambda: packed(segments.segment_summary(segments.customer_segments(order_lines, products, customers_df, buyers())), F.lit(None)),
        "churn": lambda: packed(customers.churn_summary(order_lines, products, customers_df, buyers()), F.lit(None)),
        "basket_rules": rules,
    })


def period_report(order_lines: DataFrame, products: DataFrame, customers_df: DataFrame,
                  campaigns_df: DataFrame, period: str = "month", start_date=None, end_date=None,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """A named or explicit period's report as (store_id, section, detail JSON) rows.

    Sections: metrics, leaders by units, profit and category, campaigns, model
    insights over all history, and data limitations.  Explicit dates need both bounds.
    """
    if (start_date is None) != (end_date is None):
        raise ValueError("give both start_date and end_date, or neither")
    if start_date is None:
        bounds = kpis.named_period_bounds(order_lines, as_of, (period,))
        row = bounds.groupBy().agg(F.min("start_date").alias("s"), F.max("end_date").alias("e")).first()
        start_date, end_date = row["s"], row["e"]
    label = F.lit(f"{start_date}..{end_date}")

    def packed(df: DataFrame, name: str) -> DataFrame:
        cols = [c for c in df.columns if c != "store_id"]
        return df.select("store_id", F.lit(name).alias("section"), label.alias("period"),
                         F.to_json(F.struct(*cols)).alias("detail"))

    find_rules = cache(lambda: materialize(baskets.association_rules(order_lines)))
    ins = ml_insights(order_lines, customers_df, products, find_rules).select(
        "store_id", F.concat(F.lit("ml_"), F.col("section")).alias("section"), label.alias("period"), "detail")
    led = period_leaders(order_lines, products, start_date, end_date).select(
        "store_id", F.concat(F.lit("leaders_"), F.col("section")).alias("section"), label.alias("period"),
        F.to_json(F.struct("rank", "product_id", "name", "value")).alias("detail"))
    return (packed(period_metrics(order_lines, products, customers_df, start_date, end_date), "metrics")
            .unionByName(led)
            .unionByName(packed(campaigns.period_campaigns(campaigns_df, start_date, end_date), "campaigns"))
            .unionByName(ins)
            .unionByName(packed(report_limitations(order_lines, campaigns_df, products, customers_df,
                                                   start_date, end_date, find_rules()), "limitations")))


def store_digest(order_lines: DataFrame, products: DataFrame, customers_df: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """One all-history summary row per store, joined from the per-store results.

    Lists (leaders, peak hours) are cut to their top entries with
    ranked windows before they are collected, so no list grows with the data.
    The sums per product and month, per day and per customer are computed once
    for all parts.  Each store's models take a while to fit, so the features
    spread the stores over tasks after the monthly revenue is stored.
    """
    sold = materialize(monthly_product_sales(order_lines))
    daily = materialize(kpis.daily_store_activity(order_lines))
    buyers = materialize(customers.completed_per_customer(order_lines, products))
    months = forecasting.add_calendar_features(materialize(forecasting.monthly_series(order_lines, products, sold=sold)))
    dash = kpis.kpi_dashboard(order_lines, products, sold=sold, daily=daily)
    # Beside the sums per customer, repeat rate and churn need only the stores and their days.
    rep = kpis.repeat_purchase_rate(daily, customers_df, per_customer=buyers).select("store_id", "repeat_rate")
    best = kpis.best_products(order_lines, products, sold=sold)
    wb = Window.partitionBy("store_id").orderBy(F.desc("units"), "product_id")
    leaders = (best.withColumn("r", F.row_number().over(wb)).where(F.col("r") <= 5)
               .groupBy("store_id").agg(F.array_sort(F.collect_list(F.struct("r", "product_name"))).alias("l"))
               .select("store_id", F.transform("l", lambda s: s["product_name"]).alias("top_products")))
    cats = kpis.revenue_by_category(order_lines, products, sold=sold)
    wc = Window.partitionBy("store_id").orderBy(F.desc("revenue"), "category")
    top_cat = (cats.withColumn("r", F.row_number().over(wc)).where(F.col("r") == 1)
               .select("store_id", F.col("category").alias("top_category")))
    span = daily.groupBy("store_id").agg(F.min("order_date").alias("first_date"),
                                         F.max("order_date").alias("last_date"))
    fc = (forecasting.forecast_series(months, ["store_id"]).where(F.col("horizon") == 1)
          .select("store_id", F.col("forecast").alias("next_month_forecast"),
                  F.col("reliability").alias("forecast_reliability")))
    anomalies = (forecasting.anomaly_flags(months).where("is_anomaly")
                 .groupBy("store_id").agg(F.count(F.lit(1)).alias("anomaly_months")))
    segs = segments.customer_segments(order_lines, products, customers_df, buyers)
    seg_sizes = (segs.groupBy("store_id", "segment").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("segment", "n")))
                                          .alias("segment_sizes")))
    demand = forecasting.product_demand_forecast(order_lines, products, sold=sold)
    strongest = F.struct("predicted_demand", (-F.col("product_id")).alias("order"))
    dem = demand.groupBy("store_id").agg(
        F.max_by("product_id", strongest).alias("top_demand_product"),
        F.count_if(F.col("trend") == "Declining").alias("declining_products"))
    churn = customers.churn_summary(daily, products, customers_df, buyers).select("store_id", "churn_rate", "at_risk")
    rules = baskets.association_rules(order_lines)
    wr = Window.partitionBy("store_id").orderBy(F.desc("lift"), F.desc("confidence"), "antecedent", "consequent")
    top_rule = (rules.withColumn("r", F.row_number().over(wr)).where(F.col("r") == 1)
                .select("store_id", F.concat(F.array_join(F.col("antecedent").cast("array<string>"), ","), F.lit(" -> "),
                                             F.array_join(F.col("consequent").cast("array<string>"), ","))
                        .alias("top_rule")))
    restock = (inventory.low_stock(products, order_lines, as_of).groupBy("store_id")
               .agg(F.count(F.lit(1)).alias("restock_products")))
    peaks = (kpis.peak_hours(order_lines).groupBy("store_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("p"))
             .select("store_id", F.transform("p", lambda s: s["label"]).alias("peak_hours")))
    out = dash
    for part in (rep, leaders, top_cat, span, fc, anomalies, seg_sizes, dem, churn, top_rule, restock, peaks):
        out = out.join(part, "store_id", "left")
    return out


_DONE = "status IN ('completed', 'delivered')"

PERIOD_LEADERS_SQL = f"""
WITH {PRICED_LINES_CTE},
l AS (SELECT p.store_id, p.product_id, quantity, value, product_name, category,
             CAST(d.selling_price - d.cost_price AS DOUBLE) AS margin
      FROM priced p LEFT JOIN product_dims d ON d.store_id = p.store_id AND d.product_id = p.product_id
      WHERE {_DONE} AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
u AS (SELECT store_id, product_id, product_name, sum(quantity) AS units,
             round_even(margin * sum(quantity), 2) AS profit FROM l GROUP BY store_id, product_id, product_name, margin),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_id) AS ru,
             row_number() OVER (PARTITION BY store_id ORDER BY profit DESC NULLS LAST, product_id) AS rp FROM u),
c AS (SELECT store_id, category, CAST(COALESCE(sum(value), 0) AS DECIMAL(18,2)) AS revenue
      FROM l WHERE category IS NOT NULL GROUP BY ALL)
SELECT store_id, 'units' AS section, CAST(ru AS INTEGER) AS rank, product_id, product_name AS name, units AS value
FROM r WHERE ru <= 3
UNION ALL SELECT store_id, 'profit', rp, product_id, product_name, profit FROM r WHERE rp <= 3
UNION ALL SELECT store_id, 'category', row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, category),
                 NULL, category, CAST(revenue AS DOUBLE) FROM c
"""

PERIOD_METRICS_SQL = f"""
WITH {PRICED_LINES_CTE},
l AS (SELECT * FROM priced WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'),
daily AS (SELECT store_id, order_date, max(visitors) AS v, count(*) FILTER (WHERE {_DONE}) AS c, count(*) AS n
          FROM l GROUP BY 1, 2),
conv AS (SELECT store_id, CASE WHEN count(v) > 0 THEN round_even(COALESCE(100.0 * sum(c) / nullif(sum(v), 0), 0), 4)
                          ELSE round_even(COALESCE(100.0 * sum(c) / nullif(sum(n), 0), 0), 2) END AS conversion_rate
         FROM daily GROUP BY store_id),
pc AS (SELECT store_id, customer_id, count(*) AS n FROM l WHERE {_DONE} GROUP BY 1, 2),
b AS (SELECT store_id, count(*) AS unique_customers, count(*) FILTER (WHERE n > 1) AS rep FROM pc GROUP BY 1),
m AS (
  SELECT store_id,
         CAST(COALESCE(sum(CASE WHEN {_DONE} THEN value END), 0) AS DECIMAL(18,2)) AS revenue,
         round_even(COALESCE(CAST(sum(CASE WHEN {_DONE} THEN value END) AS DOUBLE)
                    / nullif(count(CASE WHEN {_DONE} THEN value END), 0), 0), 2) AS avg_value,
         round_even(100.0 * count(*) FILTER (WHERE status = 'cancelled') / count(*), 2) AS cancellation_rate,
         count(*) FILTER (WHERE {_DONE}) AS total_orders
  FROM l GROUP BY store_id
)
SELECT m.store_id, revenue, avg_value, cancellation_rate, conv.conversion_rate,
       round_even(COALESCE(100.0 * b.rep / nullif(b.unique_customers, 0), 0), 2) AS repeat_rate,
       total_orders, COALESCE(b.unique_customers, 0) AS unique_customers, FALSE AS no_data
FROM m JOIN conv USING (store_id) LEFT JOIN b USING (store_id)
UNION ALL
SELECT DISTINCT store_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, TRUE FROM customers
WHERE store_id NOT IN (SELECT store_id FROM l)
"""

KPI_ALERTS_SQL = f"""
WITH k AS ({kpis.CANCELLATION_RATE_SQL}),
c AS ({kpis.CONVERSION_RATE_SQL}),
r AS ({kpis.REPEAT_PURCHASE_RATE_SQL})
SELECT store_id, 'high_cancellation' AS alert, rate AS value FROM k WHERE rate > 10
UNION ALL SELECT store_id, 'high_repeat_rate', repeat_rate FROM r WHERE repeat_rate > 80
  AND store_id IN (SELECT store_id FROM order_lines)
UNION ALL SELECT store_id, 'low_conversion', rate FROM c WHERE rate < 1
"""
