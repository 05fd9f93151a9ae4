"""Customer segments: planted groups are found; summaries and action lists hold together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tijara.operators import churn_model, segments
from tijara.plans import action_jobs


def _planted(spark):
    # Made-up store: 10 big spenders, 30 regulars and 30 lapsed one-time buyers.
    rows, cid = [], 0
    day = dt.date(2025, 12, 1)
    for n, spend, lines, back in ((10, 900.0, 12, 2), (30, 90.0, 4, 20), (30, 20.0, 1, 400)):
        for _ in range(n):
            cid += 1
            for i in range(lines):
                rows.append((cid, "s9", cid, 1, 1.0, day - dt.timedelta(days=back + i), "10:00", None,
                             "completed", spend + (cid % 3)))
    return spark.createDataFrame(
        rows, "order_id long, store_id string, customer_id long, product_id long, quantity double, "
              "order_date date, order_time string, visitors long, status string, total_price double"
    ).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))


def test_planted_groups(spark):
    lines = _planted(spark)
    products = spark.createDataFrame([("s9", 1, "P", "C", 1.0, 2.0, 5)],
                                     "store_id string, product_id long, product_name string, category string, "
                                     "cost_price double, selling_price double, stock_quantity long")
    customers = spark.createDataFrame([(i, "s9", f"c{i}", "X") for i in range(1, 71)],
                                      "customer_id long, store_id string, customer_name string, city string")
    segs = segments.customer_segments(lines, products, customers).collect()
    by_segment: dict = {}
    for r in segs:
        by_segment.setdefault(r.segment, set()).add(r.customer_id)
    assert by_segment["VIP"] == set(range(1, 11))
    assert by_segment["Regular"] == set(range(11, 41))
    assert by_segment["Dormant"] == set(range(41, 71))


def test_summary_counts_match(spark, sf001):
    segs = action_jobs.customer_segments(spark, sf001)
    total = segs.count()
    summary = segments.segment_summary(segs).collect()
    assert sum(r.customers for r in summary) == total
    assert {r.segment for r in summary} <= {"VIP", "Regular", "Dormant"}


def test_action_list_and_send_times(spark, sf001):
    acts = action_jobs.smart_action_list(spark, sf001)
    kinds = {r.action_type for r in acts.select("action_type").distinct().collect()}
    assert {"restock", "winback", "vip_offer", "abandoned_cart", "campaign", "send_time"} <= kinds
    times = action_jobs.best_send_time(spark, sf001).collect()
    assert all(0 <= r.hour <= 23 and r.label == f"{r.hour:02d}:00" for r in times)


def test_a_bad_first_start_is_outdone(spark):
    # Made-up points: two groups of equal spend that the spend tertiles cannot tell apart, and a far third one.
    groups = [((0.0, 0.0), 30), ((0.0, 9.0), 30), ((9.0, 0.0), 4)]
    points = [("s", 100 * g + i, [spend, other + i * 1e-3, 0.0, 0.0]) for g, ((spend, other), n) in enumerate(groups) for i in range(n)]
    got = segments.kmeans_segments(spark.createDataFrame(points, "store_id string, customer_id long, z array<double>")).collect()
    assert len({(r.customer_id // 100, r.cluster) for r in got}) == 3


def test_churn_model_ranks_better_than_recency(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    bought = churn_model.purchase_days(lines)
    model = churn_model.train(bought)
    found = churn_model.predict(bought, model).cache()
    assert churn_model.ranking_quality(found, "probability") > churn_model.ranking_quality(found, "since_last") + 0.02
    # Later lines decide who churned, never the prediction.
    known = bought.where(F.col("day") <= F.lit(model.as_of))
    blind = churn_model.predict(known, churn_model.train(known))
    assert blind.where("NOT churned").count() == 0
    both = found.join(blind.withColumnRenamed("probability", "p"), ["store_id", "customer_id"])
    assert both.count() == found.count() and both.where("abs(p - probability) > 1e-6").count() == 0


def test_churn_without_history(spark):
    # Made-up lines of one customer who has bought only once.
    lines = spark.createDataFrame([("s", 1, dt.date(2025, 9, 2), "completed")], "store_id string, customer_id long, order_date date, status string")
    bought = churn_model.purchase_days(lines)
    model = churn_model.train(bought)
    assert model.fitted is None
    row = churn_model.predict(bought, model).first()
    assert row.churned and 0 < row.probability < 1


def test_settled_stores_are_left_alone(spark, monkeypatch):
    """Steps go on only for stores whose centres still move."""
    # Made-up points: store a has three customers, store b many that take long to settle.
    rows = [("a", i, [float(i)] * 4) for i in range(3)]
    rows += [("b", i, [i * 37 % 101 / 50, i * 53 % 97 / 50, i * 11 % 89 / 50, i * 71 % 83 / 50]) for i in range(400)]
    points = spark.createDataFrame(rows, "store_id string, customer_id long, z array<double>")
    stepped, step = [], segments._round

    def watched(points, centres, few):
        stepped.append({r.store_id for r in centres.select("store_id").distinct().collect()})
        return step(points, centres, few)

    monkeypatch.setattr(segments, "_round", watched)
    assert segments.kmeans_segments(points).count() == 403
    assert stepped[0] == {"a", "b"} and stepped[-1] == {"b"}


def test_one_start_of_many_stays_small(spark, monkeypatch):
    """Centres too many to send around with all their starts are few again once a start is chosen."""
    # Made-up points of two stores, so there are two centre rows for every start.
    rows = [(s, i, [i * 37 % 101 / 50, i * 53 % 97 / 50, i * 11 % 89 / 50, i * 71 % 83 / 50]) for s in "ab" for i in range(400)]
    points = spark.createDataFrame(rows, "store_id string, customer_id long, z array<double>")
    sent, step = [], segments._round

    def watched(points, centres, few):
        sent.append(few)
        return step(points, centres, few)

    monkeypatch.setattr(segments, "_round", watched)
    monkeypatch.setattr(segments, "BROADCAST_ROWS", 5)
    assert segments.kmeans_segments(points).count() == 800
    assert sent[0] is False and sent[-1] is True
