"""A small made-up store whose results are worked out by hand.

Seven order lines over three months, five customers (one without a city),
three catalogue products plus an order for an unknown product, three
campaigns (one with zero clicks) and three carts.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tijara.operators import baskets, customers, kpis

D = dt.date
S = "s1"


@pytest.fixture(scope="module")
def store(spark):
    lines = spark.createDataFrame([
        (1, S, 1, 1, 2.0, D(2024, 1, 1), "10:00", 100, "completed", "200"),
        (1, S, 1, 2, 1.0, D(2024, 1, 1), "10:00", 100, "completed", "20"),
        (2, S, 2, 1, 1.0, D(2024, 1, 11), "11:05", 50, "delivered", "100"),
        (3, S, 2, 2, 3.0, D(2024, 1, 31), "9:30", 50, "completed", "60"),
        (4, S, 3, 9, 1.0, D(2024, 3, 1), "noon", 100, "completed", "40"),
        (5, S, 3, 1, 1.0, D(2024, 3, 10), "10:10", 50, "refunded", "100"),
        (6, S, 4, 2, 1.0, D(2024, 3, 31), "10:45", 50, "cancelled", "20"),
    ], "order_id long, store_id string, customer_id long, product_id long, quantity double, order_date date, "
       "order_time string, visitors long, status string, total_price string"
    ).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    custs = spark.createDataFrame(
        [(1, S, "A", "Riyadh"), (2, S, "B", "Jeddah"), (3, S, "C", None), (4, S, "D", "Riyadh"), (5, S, "E", "Jeddah")],
        "customer_id long, store_id string, customer_name string, city string")
    prods = spark.createDataFrame(
        [(1, S, "Speaker", "Audio", "60", "100", 10), (2, S, "Cable", "Accessories", "5", "20", 0),
         (3, S, "Watch", "Wearables", "100", "300", 21)],
        "product_id long, store_id string, product_name string, category string, cost_price string, "
        "selling_price string, stock_quantity long"
    ).withColumn("cost_price", F.col("cost_price").cast("decimal(18,2)")).withColumn(
        "selling_price", F.col("selling_price").cast("decimal(18,2)"))
    camps = spark.createDataFrame(
        [(1, S, "c1", "x", "100", 50, D(2024, 1, 1), D(2024, 1, 11), None, None, None),
         (2, S, "c2", "x", "200", 0, D(2024, 1, 11), D(2024, 1, 31), None, None, None),
         (3, S, "c3", "y", "50", 10, D(2024, 2, 1), D(2024, 2, 10), None, None, None)],
        "campaign_id long, store_id string, campaign_name string, platform string, budget string, clicks long, "
        "start_date date, end_date date, conversions long, campaign_revenue string, roi double"
    ).withColumn("budget", F.col("budget").cast("decimal(18,2)")).withColumn(
        "campaign_revenue", F.col("campaign_revenue").cast("decimal(18,2)"))
    carts = spark.createDataFrame(
        [(1, S, 1, 1, 2.0, D(2024, 2, 1), "abandoned", 2), (2, S, 3, 2, 1.0, D(2024, 2, 1), "abandoned", 1),
         (3, S, 2, 1, 1.0, D(2024, 2, 1), "completed", 2)],
        "cart_id long, store_id string, customer_id long, product_id long, quantity double, cart_date date, "
        "status string, total_orders long")
    return lines, custs, prods, camps, carts


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_revenue_and_rates(store):
    lines, custs, prods, _, _ = store
    assert float(one(kpis.total_revenue(lines, prods)).revenue) == 420.0
    assert one(kpis.avg_order_value(lines, prods)).avg_value == 84.0
    assert one(kpis.cancellation_rate(lines)).rate == 14.29
    conv = one(kpis.conversion_rate(lines))
    assert (conv.rate, conv.method) == (1.25, "visitors")
    assert one(kpis.conversion_rate(lines.drop("visitors").withColumn("visitors", F.lit(None).cast("long")))).rate == 71.43


def test_breakdowns(store):
    lines, custs, prods, _, _ = store
    cats = {r.category: float(r.revenue) for r in kpis.revenue_by_category(lines, prods).collect()}
    assert cats == {"Audio": 300.0, "Accessories": 80.0}
    profit = {r.product_id: (r.units, r.total_profit) for r in kpis.product_profit(lines, prods).collect()}
    assert profit == {1: (3.0, 120.0), 2: (4.0, 60.0), 9: (1.0, None)}
    months = {r.month: float(r.revenue) for r in kpis.monthly_revenue(lines, prods).collect()}
    assert months == {D(2024, 1, 1): 380.0, D(2024, 3, 1): 40.0}
    cities = {r.city: float(r.revenue) for r in kpis.revenue_by_city(lines, custs, prods).collect()}
    assert cities == {"Riyadh": 220.0, "Jeddah": 160.0, "Unknown": 40.0}
    rep = one(kpis.repeat_purchase_rate(lines, custs))
    assert (rep.active, rep.repeat_customers, rep.one_time, rep.never_purchased, rep.repeat_rate) == (3, 2, 1, 2, 66.67)
    dash = one(kpis.kpi_dashboard(lines, prods))
    assert (dash.orders, dash.customers, dash.top_product_id) == (6, 4, 2)
    peaks = kpis.peak_hours(lines).collect()
    assert [(r.rank, r.label) for r in peaks] == [(1, "10:00"), (2, "09:00"), (3, "11:00")]


def test_rules(store):
    lines = store[0]
    rules = {(tuple(r.antecedent), tuple(r.consequent)): (r.support, r.confidence, r.lift)
             for r in baskets.association_rules(lines).collect()}
    assert rules == {((1,), (2,)): (0.25, 0.5, 1.0), ((2,), (1,)): (0.25, 0.5, 1.0)}
