"""Jobs for action lists, baskets and the export and import of action payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijara.operators import actions, baskets, inventory
from tijara.sources import sinks
from tijara.sources.tables import StoreTables, read_table


def winback_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return actions.winback_actions(t.order_lines, t.customers, t.products)


def abandoned_cart_actions(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return actions.abandoned_cart_actions(t.carts, t.products, t.customers)


def action_tiers(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return actions.action_tiers(actions.winback_actions(t.order_lines, t.customers, t.products),
                                actions.abandoned_cart_actions(t.carts, t.products, t.customers))


def _payloads(t: StoreTables) -> DataFrame:
    return actions.export_action_payloads(
        inventory.restock_alerts(t.products, t.order_lines),
        actions.winback_actions(t.order_lines, t.customers, t.products),
        actions.abandoned_cart_actions(t.carts, t.products, t.customers))


def export_action_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Export every restock, win-back and cart action as JSON, one folder per store.

    The payload files are JSON lines under ``<output>/action_payloads/store_id=...``;
    the written table is returned.
    """
    path = sinks.run_folder(spark, "action_payloads")
    payloads = sinks.gathered_by_store(_payloads(StoreTables(spark, folder)))
    payloads.write.mode("overwrite").partitionBy("store_id").json(path)
    written = spark.read.schema("action_key string, kind string, priority int, payload string, "
                                "store_id string").json(path)
    return written.select("action_key", "kind", "store_id", "priority", "payload")


def import_action_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Replies to exported actions, parsed and joined back to the action they answer.

    A reply names its action by kind, store and customer or cart.  Every reply is
    kept, also second ones; those to actions that were never exported have no kind.
    """
    replies = read_table(spark, folder, "action_replies").select(
        "reply_id", F.concat_ws(":", "kind", "store_id", F.when(F.col("kind") == "winback", F.col("customer_id"))
                                .when(F.col("kind") == "cart", F.col("cart_id")).cast("string")).alias("action_key"),
        "replied_at", "reply")
    return actions.import_action_replies(_payloads(StoreTables(spark, folder)), replies)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(StoreTables(spark, folder).order_lines)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.association_rules(StoreTables(spark, folder).order_lines)


def _segments(t: StoreTables) -> DataFrame:
    from tijara.operators import segments
    return segments.customer_segments(t.order_lines, t.products, t.customers)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _segments(StoreTables(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    from tijara.operators import segments
    return segments.segment_summary(_segments(StoreTables(spark, folder)))


def _vip_offers(t: StoreTables, segs: DataFrame) -> DataFrame:
    from tijara.operators import kpis
    top = kpis.recent_top_products(t.order_lines, t.products, limit=5)
    return actions.vip_offers(segs, top)


def vip_offers(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return _vip_offers(t, _segments(t))


def best_send_time(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return actions.best_send_time(t.order_lines, _segments(t))


def smart_action_list(spark: SparkSession, folder: str) -> DataFrame:
    from tijara.operators import campaigns
    t = StoreTables(spark, folder)
    segs = _segments(t)
    return actions.smart_action_list(
        inventory.restock_alerts(t.products, t.order_lines),
        actions.winback_actions(t.order_lines, t.customers, t.products),
        _vip_offers(t, segs),
        actions.abandoned_cart_actions(t.carts, t.products, t.customers),
        campaigns.campaign_action_summary(t.campaigns),
        actions.best_send_time(t.order_lines, segs))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    lines = StoreTables(spark, folder).order_lines
    return baskets.recommend_products(lines, baskets.association_rules(lines))
