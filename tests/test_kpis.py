"""KPI operators against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tijara.functions import pricing
from tijara.operators import kpis
from tijara.plans import kpi_jobs

CASES = [
    ("priced_order_lines", kpi_jobs.priced_order_lines, pricing.PRICED_ORDER_LINES_SQL),
    ("total_revenue", kpi_jobs.total_revenue, kpis.TOTAL_REVENUE_SQL),
    ("avg_order_value", kpi_jobs.avg_order_value, kpis.AVG_ORDER_VALUE_SQL),
    ("cancellation_rate", kpi_jobs.cancellation_rate, kpis.CANCELLATION_RATE_SQL),
    ("conversion_rate", kpi_jobs.conversion_rate, kpis.CONVERSION_RATE_SQL),
    ("best_products", kpi_jobs.best_products, kpis.BEST_PRODUCTS_SQL),
    ("revenue_by_category", kpi_jobs.revenue_by_category, kpis.REVENUE_BY_CATEGORY_SQL),
    ("product_profit", kpi_jobs.product_profit, kpis.PRODUCT_PROFIT_SQL),
    ("monthly_revenue", kpi_jobs.monthly_revenue, kpis.MONTHLY_REVENUE_SQL),
    ("repeat_purchase_rate", kpi_jobs.repeat_purchase_rate, kpis.REPEAT_PURCHASE_RATE_SQL),
    ("revenue_by_city", kpi_jobs.revenue_by_city, kpis.REVENUE_BY_CITY_SQL),
    ("customers_by_city", kpi_jobs.customers_by_city, kpis.CUSTOMERS_BY_CITY_SQL),
    ("kpi_dashboard", kpi_jobs.kpi_dashboard, kpis.KPI_DASHBOARD_SQL),
    ("top_products_by_city", kpi_jobs.top_products_by_city, kpis.TOP_PRODUCTS_BY_CITY_SQL),
    ("recent_top_products", kpi_jobs.recent_top_products, kpis.RECENT_TOP_PRODUCTS_SQL),
    ("peak_hours", kpi_jobs.peak_hours, kpis.PEAK_HOURS_SQL),
    ("top_product_list_revenue", kpi_jobs.top_product_list_revenue, kpis.TOP_PRODUCT_LIST_REVENUE_SQL),
    ("named_period_bounds", kpi_jobs.named_period_bounds, kpis.NAMED_PERIOD_BOUNDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_date_bounds(spark, odd):
    """Inclusive bounds; lines without a date fall outside; stores without lines in range keep a 0."""
    from tijara.sources.tables import StoreTables
    t = StoreTables(spark, odd)
    df = kpis.total_revenue(t.order_lines, t.products, start_date="2024-01-01", end_date="2024-06-30")
    sql = kpis.TOTAL_REVENUE_SQL.replace(
        "CASE WHEN status IN ('completed', 'delivered') THEN value END",
        "CASE WHEN status IN ('completed', 'delivered') AND order_date BETWEEN DATE '2024-01-01' "
        "AND DATE '2024-06-30' THEN value END")
    assert sql != kpis.TOTAL_REVENUE_SQL
    assert_matches_sql(df, odd, sql)
    rates = kpis.cancellation_rate(t.order_lines, start_date="2025-01-01")
    sql = """SELECT store_id, round_even(COALESCE(100.0 * count(*) FILTER (WHERE status = 'cancelled'
             AND order_date >= DATE '2025-01-01') / nullif(count(*) FILTER (WHERE order_date >= DATE '2025-01-01'), 0), 0), 2)
             AS rate FROM order_lines GROUP BY store_id"""
    assert_matches_sql(rates, odd, sql)


def test_city_report_variant(spark, odd):
    from tijara.sources.tables import StoreTables
    t = StoreTables(spark, odd)
    named = spark.read.parquet(f"{odd}/customers.parquet").where("city IS NOT NULL")
    full: dict = {}
    for r in kpis.customers_by_city(named).collect():
        full.setdefault(r.store_id, []).append((-r.customers, r.city))
    got: dict = {}
    for r in kpis.customers_by_city(t.customers, drop_unknown=True, top=8).collect():
        got.setdefault(r.store_id, []).append((-r.customers, r.city))
    assert set(got) <= set(full)
    for store, rows in got.items():
        assert sorted(rows) == sorted(full[store])[:8]


def test_leaders(spark, sf001):
    from pyspark.sql import functions as F
    from tijara.sources.tables import StoreTables
    t = StoreTables(spark, sf001)
    best = kpis.best_products(t.order_lines, t.products)
    top = kpis.leaders(best, 3, F.desc("units"), F.asc("product_id")).collect()
    rows = best.collect()
    for store in {r.store_id for r in rows}:
        want = sorted((r for r in rows if r.store_id == store), key=lambda r: (-r.units, r.product_id))[:3]
        got = sorted((r for r in top if r.store_id == store), key=lambda r: r.rank)
        assert [r.product_id for r in got] == [r.product_id for r in want]


def test_rates_round_ties_to_even(spark):
    # 23 of 160 is 14.375 percent, which rounds to the even 14.38.
    lines = spark.createDataFrame([("s", "cancelled" if i < 23 else "completed") for i in range(160)], "store_id string, status string")
    assert kpis.cancellation_rate(lines).first().rate == 14.38
