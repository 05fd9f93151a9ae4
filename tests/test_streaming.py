"""Streaming jobs: batch-equal results, and restarts that add nothing twice."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tijara.plans import stream_jobs
from tijara.sources.tables import ORDER_LINE_COLUMNS
from tijara.streaming import cart_alerts, daily_revenue, order_load, sales_rollup
from tijara.streaming.common import run_available

CASES = [
    ("incremental_order_load", stream_jobs.incremental_order_load, order_load.LOADED_ORDERS_SQL),
    ("stream_daily_store_revenue", stream_jobs.stream_daily_store_revenue, daily_revenue.DAILY_STORE_REVENUE_SQL),
    ("sales_rollup", stream_jobs.sales_rollup, sales_rollup.SALES_ROLLUP_SQL),
    ("stream_abandoned_cart_alerts", stream_jobs.stream_abandoned_cart_alerts, cart_alerts.CART_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_batch_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)
    # Running again resumes from the checkpoint and changes nothing.
    assert_matches_sql(job(spark, path), path, sql)


def _batch(spark, start_id, n, uploaded, late=False):
    # Made-up order lines of one upload batch.
    rows = [(start_id + i, "s1" if i % 2 else "s2", 10 + i, 1, 1.0,
             dt.date(2025, 1, 1) if late else dt.date(2025, 6, 1), "10:00", None, "completed",
             10.0, uploaded) for i in range(n)]
    return (spark.createDataFrame(rows, "order_id long, store_id string, customer_id long, product_id long, "
                                        "quantity double, order_date date, order_time string, visitors long, "
                                        "status string, total_price double, uploaded_at timestamp")
            .withColumn("total_price", F.col("total_price").cast("decimal(18,2)")))


def test_restart_adds_no_duplicates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, ck = f"{root}/landing", f"{root}/table", f"{root}/ck"
    t0 = dt.datetime(2025, 6, 2)
    _batch(spark, 0, 5, t0).write.mode("append").parquet(landing)
    _batch(spark, 100, 4, t0).write.mode("append").parquet(landing)
    run_available(order_load.start_order_load(spark, landing, target, ck, files_per_trigger=1))
    first = order_load.loaded_orders(spark, target).count()
    # The stream stops; a late upload lands; the stream restarts from its checkpoint.
    _batch(spark, 200, 3, t0 + dt.timedelta(days=120), late=True).write.mode("append").parquet(landing)
    run_available(order_load.start_order_load(spark, landing, target, ck, files_per_trigger=1))
    run_available(order_load.start_order_load(spark, landing, target, ck, files_per_trigger=1))
    loaded = order_load.loaded_orders(spark, target)
    assert first == 9
    assert loaded.count() == 12
    assert loaded.select("order_id").distinct().count() == 12
    assert tuple(loaded.columns) == ORDER_LINE_COLUMNS


def test_a_late_total_reprices_earlier_days(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = spark.createDataFrame([("s1", 1, 3.0), ("s2", 1, 3.0)], "store_id string, product_id long, p double").select(
        "store_id", "product_id", F.col("p").cast("decimal(18,2)").alias("selling_price"))
    t0 = dt.datetime(2025, 6, 2)
    no_totals = _batch(spark, 0, 4, t0).withColumn("total_price", F.lit(None).cast("decimal(18,2)"))
    no_totals.write.mode("append").parquet(f"{root}/landing")
    start = lambda: run_available(sales_rollup.start_sales_rollup(spark, f"{root}/landing", products, f"{root}/sums", f"{root}/ck"))
    start()
    revenue = lambda: {(r.store_id, str(r.order_date)): (r.lines, float(r.revenue)) for r in sales_rollup.sales_rollup(spark, f"{root}/sums").collect()}
    assert revenue() == {("s1", "2025-06-01"): (2, 6.0), ("s2", "2025-06-01"): (2, 6.0)}
    _batch(spark, 100, 1, t0, late=True).write.mode("append").parquet(f"{root}/landing")  # a line of s2 with a total
    start()
    start()
    assert revenue() == {("s1", "2025-06-01"): (2, 6.0), ("s2", "2025-06-01"): (2, 0.0), ("s2", "2025-01-01"): (1, 10.0)}
    # A second attempt at a batch, as after a crash, changes nothing.
    again = spark.read.parquet(f"{root}/sums").where("batch = 0").drop("batch", "attempt")
    again.write.parquet(f"{root}/sums/batch=0/attempt=zz")
    assert revenue()["s1", "2025-06-01"] == (2, 6.0)


def test_many_uploads_leave_few_files(spark, monkeypatch):
    """Files grow with the stores, not with uploads times stores."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n in range(6):
        _batch(spark, 100 * n, 10, dt.datetime(2025, 6, 2 + n)).coalesce(1).write.mode("append").parquet(f"{root}/order_lines.parquet")
    monkeypatch.setattr(stream_jobs.sinks, "output_root", lambda _: f"{root}/tables")
    loaded = stream_jobs.incremental_order_load(spark, root)
    assert loaded.count() == 60 and loaded.select("order_id").distinct().count() == 60
    assert loaded.select(F.input_file_name()).distinct().count() == 2
