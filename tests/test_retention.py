"""Returning buyers, recovered carts and safe discounts against SQL; store data quality on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_matches_sql
from tijara.operators import retention, table_quality
from tijara.plans import report_jobs, reports, store_jobs

CASES = [
    ("cohort_retention", store_jobs.cohort_retention, retention.COHORT_RETENTION_SQL),
    ("cart_recovery", store_jobs.cart_recovery, retention.CART_RECOVERY_SQL),
    ("margin_safe_discounts", store_jobs.margin_safe_discounts, retention.MARGIN_SAFE_DISCOUNTS_SQL),
    ("period_leaders", report_jobs.period_leaders, reports.PERIOD_LEADERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_cart_counts_once(spark):
    # Made-up carts: the first is bought twice on the last possible day, the second a day too late.
    day = dt.date(2024, 1, 1)
    carts = spark.createDataFrame(
        [("s", 1, 7, 2.5, day, "abandoned"), ("s", 2, 7, None, day, "abandoned"), ("s", 1, 8, 1.0, day, "abandoned")],
        "store_id string, customer_id long, product_id long, quantity double, cart_date date, status string")
    lines = spark.createDataFrame(
        [("s", 1, 7, day + dt.timedelta(30), "completed")] * 2 + [("s", 2, 7, day + dt.timedelta(31), "completed")],
        "store_id string, customer_id long, product_id long, order_date date, status string")
    products = spark.createDataFrame([("s", 7, "10.00")], "store_id string, product_id long, selling_price string")
    products = products.withColumn("selling_price", products.selling_price.cast("decimal(18,2)"))
    row = retention.cart_recovery(carts, lines, products).first()
    assert (row.carts, row.returned, row.recovered, float(row.recovered_value)) == (3, 2, 1, 20.0)


def test_quality_of_repeated_and_unknown_rows(spark):
    # Made-up rows: one repeated, one with blank text, one from an unknown customer.
    carts = spark.createDataFrame(
        [("s", 1, 5, 1.0, "active"), ("s", 1, 5, 1.0, "active"), ("s", 9, 5, -2.0, " \t"), ("s", None, 6, None, None)],
        "store_id string, customer_id long, product_id long, quantity double, status string")
    known = {"customers": spark.createDataFrame([("s", 1), ("t", 9)], "store_id string, customer_id long"),
             "products": spark.createDataFrame([("s", 5)], "store_id string, product_id long")}
    got = {r.column_name: (r.row_count, r.missing, r.covered, r.invalid, r.unknown, r.duplicates)
           for r in table_quality.table_quality(carts, "carts", known).collect()}
    assert got == {"customer_id": (4, 1, True, 0, 1, 1), "product_id": (4, 0, True, 0, 1, 1),
                   "quantity": (4, 1, True, 1, 0, 1), "status": (4, 2, True, 0, 0, 1)}
