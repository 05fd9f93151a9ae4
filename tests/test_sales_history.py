"""Buyers of spans, past churn warnings, revenue drivers and drift against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_matches_sql
from tijara.functions.pricing import priced_order_lines
from tijara.operators import sales_history
from tijara.plans import store_jobs

CASES = [
    ("buyers_by_span", store_jobs.buyers_by_span, sales_history.BUYERS_BY_SPAN_SQL),
    ("churn_backtest", store_jobs.churn_backtest, sales_history.CHURN_BACKTEST_SQL),
    ("revenue_drivers", store_jobs.revenue_drivers, sales_history.REVENUE_DRIVERS_SQL),
    ("data_drift", store_jobs.data_drift, sales_history.DATA_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql, rel=1e-7, abs_=2e-6)


def test_a_buyer_counts_once_in_a_span(spark):
    # Made-up lines: one customer buys in January and March, another in February.
    lines = spark.createDataFrame([("s", c, dt.date(2025, m, 5), "completed") for c, m in ((1, 1), (1, 3), (1, 3), (2, 2))],
                                  "store_id string, customer_id long, order_date date, status string")
    got = {(r.from_month.month, r.to_month.month): r.buyers
           for r in sales_history.buyers_by_span(sales_history.buyer_summary(lines)).collect()}
    assert got == {(1, 1): 1, (1, 2): 2, (1, 3): 2, (2, 2): 1, (2, 3): 2, (3, 3): 1}


def test_pricing_keeps_lines_in_place(spark, sf001):
    lines, products = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_lines", "products"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        priced = priced_order_lines(lines, products)
        plan = priced._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = plan.split("Union")[1].split("SortMergeJoin")[0]
    assert "BroadcastHashJoin" in stored and "Exchange hashpartitioning" not in stored
