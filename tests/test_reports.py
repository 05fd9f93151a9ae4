"""Report sections: metrics and alerts against SQL, grades on made-up bands, digest shape."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tijara.operators import customers
from tijara.plans import  report_jobs, reports
from tijara.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_period_metrics(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(report_jobs.period_metrics(spark, path), path, reports.PERIOD_METRICS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kpi_alerts(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(report_jobs.kpi_alerts(spark, path), path, reports.KPI_ALERTS_SQL)


def test_band_edges(spark):
    # Made-up stores with a known share of cancelled lines, and bands with open, closed and missing ends.
    bands = spark.createDataFrame(
        [(1, "cancellation", "Good", None, 5.0, False, False),
         (2, "cancellation", "Average", 5.0, 10.0, True, True),
         (3, "cancellation", "Poor", 12.0, None, False, False)],
        "band_id long, metric string, grade string, lo double, hi double, lo_inclusive boolean, hi_inclusive boolean")
    cancelled = {"a": 4, "b": 5, "c": 10, "d": 11, "e": 12, "f": 13}
    day = dt.date(2024, 1, 1)
    lines = spark.createDataFrame(
        [(s, 1, 1, 1.0, day, None, "cancelled" if i < n else "completed", 1) for s, n in cancelled.items() for i in range(100)],
        "store_id string, customer_id long, product_id long, quantity double, order_date date, visitors long, "
        "status string, price int").withColumn("total_price", F.col("price").cast("decimal(18,2)"))
    customers = spark.createDataFrame([("only", 5, "A", "x")],
                                      "store_id string, customer_id long, customer_name string, city string")
    products = spark.createDataFrame([], "store_id string, product_id long, selling_price decimal(18,2)")
    campaigns = spark.createDataFrame(
        [], "campaign_id long, store_id string, campaign_name string, platform string, budget decimal(18,2), clicks long, "
            "start_date date, end_date date, conversions long, campaign_revenue decimal(18,2), roi double")
    rows = reports.benchmark_grades(lines, customers, campaigns, products, bands).collect()
    got = {r.store_id: r.grade for r in rows if r.metric == "cancellation"}
    assert got == {"a": "Good", "b": "Average", "c": "Average", "d": None, "e": None, "f": "Poor"}
    assert "only" in {r.store_id for r in rows}


def test_benchmark_grades_cover_metrics(spark, sf001):
    rows = report_jobs.benchmark_grades(spark, sf001).collect()
    assert {r.metric for r in rows} <= {"cancellation", "conversion", "repeat_purchase", "churn", "campaign_roi"}
    assert len({(r.store_id, r.metric) for r in rows}) == len(rows)


def test_limitations_and_report(spark, sf001):
    flags = report_jobs.report_limitations(spark, sf001).collect()
    assert {r.flag for r in flags} <= {"no_campaigns", "roi_unavailable", "no_basket_rules", "no_visitor_data",
                                       "no_cost_data", "no_active_customers"}
    rep = report_jobs.period_report(spark, sf001).collect()
    sections = {r.section for r in rep}
    assert {"metrics", "campaigns", "limitations"} <= sections
    for r in rep[:20]:
        json.loads(r.detail)


def shop_tables(spark):
    """Made-up order lines, products and customers of ten stores; odd stores have no totals, and some lines no date."""
    lines = [(100 * s + i, f"s{s}", i % 4, i % 5, 1.5 + i % 3, None if i == 7 else dt.date(2025, 1 + i % 8, 1 + i), "10:30",
              40 + i if s % 3 else None, "cancelled" if i % 6 == 5 else "completed", Decimal(10 + i * s) if s % 2 == 0 and i != 3 else None)
             for s in range(10) for i in range(24)]
    products = [(p, f"s{s}", f"p{p}", "even" if p % 2 == 0 else None, Decimal(2), Decimal(3 + p), 9) for s in range(10) for p in range(4)]
    people = [(c, f"s{s}", f"c{c}", "Riyadh", None, None) for s in range(1, 11) for c in range(3)]
    return (spark.createDataFrame([(*row, None) for row in lines], SCHEMAS["order_lines"]),
            spark.createDataFrame(products, SCHEMAS["products"]), spark.createDataFrame(people, SCHEMAS["customers"]))


def test_a_failing_section_leaves_the_others(spark):
    # Made-up stores, one section that works and one that fails while it runs.
    stores = spark.createDataFrame([("a",), ("b",)], "store_id string")
    good = lambda: stores.select("store_id", F.lit(1).alias("item"), F.lit("{}").alias("detail"))
    bad = lambda: stores.select("store_id", F.lit(1).alias("item"), F.raise_error(F.lit("broken series")).cast("string").alias("detail"))
    rows = reports.independent_sections(stores, {"good": good, "bad": bad}).collect()
    assert sorted((r.store_id, r.section) for r in rows) == [("a", "bad"), ("a", "good"), ("b", "bad"), ("b", "good")]
    assert all(("broken series" in json.loads(r.detail)["error"]) == (r.section == "bad") for r in rows if r.section == "bad")


def test_period_report_mines_baskets_once(spark, tiny, monkeypatch):
    mined, mine, build = [], reports.baskets.association_rules, reports.independent_sections
    monkeypatch.setattr(reports.baskets, "association_rules", lambda lines: mined.append(1) or mine(lines))
    monkeypatch.setattr(reports, "independent_sections",
                        lambda stores, parts: build(stores, {"basket_rules": parts["basket_rules"]}))
    assert "limitations" in {r.section for r in report_jobs.period_report(spark, tiny).collect()}
    assert len(mined) == 1
