"""Market-basket analysis per store: frequent itemsets and association rules.

Baskets are a store's completed orders (non-null order_id); an item is a
product whose summed quantity in the basket is positive.  Mining is level-wise
(Apriori) with every join keyed by ``store_id``, so support is measured
against each store's own basket count, which a single global FP-growth run
cannot do:

* level 1 counts (store, item) and keeps items with support >= min_support;
* level k extends each basket's frequent (k-1)-itemsets by one larger frequent
  item of the same basket, joined on (store_id, order_id), and keeps the
  extensions whose basket count reaches the threshold.

Only items and itemsets that are frequent are ever extended, so the work per
basket is bounded by its frequent items and ``max_size``.  Levels are
checkpointed to the shared checkpoint folder as they are found.  Rules split each
itemset into antecedent and consequent with a bit-mask explode and look up
both supports with equi-joins on (store_id, items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import is_completed, round_half_even
from tijara.session import materialize

DEFAULT_MIN_SUPPORT = 0.01
DEFAULT_MAX_SIZE = 4
DEFAULT_MIN_CONFIDENCE = 0.1
# A store is mined only when more than this share of its baskets has several lines.
MULTI_LINE_SHARE = 0.05


def basket_items(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store_id, order_id, item) of completed baskets, and per-store basket counts.

    The second frame has one row per store that passes the multi-line guard,
    with ``n`` baskets.
    """
    done = order_lines.where(is_completed() & F.col("order_id").isNotNull())
    per_item = (done.groupBy("store_id", "order_id", "product_id")
                .agg(F.sum("quantity").alias("q")))
    per_basket = done.groupBy("store_id", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    stores = (per_basket.groupBy("store_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lines") > 1).alias("multi"))
              .where(F.col("multi") > MULTI_LINE_SHARE * F.col("n"))
              .select("store_id", "n"))
    items = (per_item.where(F.col("q") > 0)
             .select("store_id", "order_id", F.col("product_id").alias("item")))
    return items, stores


def _mine(order_lines: DataFrame, min_support: float, max_size: int) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets (store_id, items, baskets) and the mined stores (store_id, n).

    Each level is checkpointed before the next one is built, so level k is
    computed once instead of being recomputed inside every later level, and
    mining stops at the first level that finds nothing.
    """
    items, stores = basket_items(order_lines)
    # One row per qualifying store: bounded by the number of stores.
    stores = materialize(stores)
    items = items.join(stores, "store_id", "left_semi")

    def keep_frequent(counted: DataFrame) -> DataFrame:
        return (counted.join(stores, "store_id")
                .where(F.col("baskets") / F.col("n") >= F.lit(min_support))
                .select("store_id", "items", "baskets"))

    level = materialize(keep_frequent(items.groupBy("store_id", F.array("item").alias("items"))
                                      .agg(F.count(F.lit(1)).alias("baskets"))))
    found = [level]
    frequent_items = level.select("store_id", F.col("items")[0].alias("item"))
    basket_frequent = materialize(items.join(frequent_items, ["store_id", "item"], "left_semi"))
    occurrences = basket_frequent.select("store_id", "order_id", F.array("item").alias("items"))
    for _ in range(2, max_size + 1):
        ext = (occurrences.alias("o").join(basket_frequent.alias("b"), ["store_id", "order_id"])
               .where(F.col("b.item") > F.element_at(F.col("o.items"), -1))
               .select("store_id", "order_id",
                       F.concat(F.col("o.items"), F.array(F.col("b.item"))).alias("items")))
        level = materialize(keep_frequent(ext.groupBy("store_id", "items").agg(F.count(F.lit(1)).alias("baskets"))))
        if level.isEmpty():
            break
        found.append(level)
        occurrences = materialize(ext.join(level.select("store_id", "items"), ["store_id", "items"], "left_semi"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out, stores


def frequent_itemsets(order_lines: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      max_size: int = DEFAULT_MAX_SIZE) -> DataFrame:
    """Itemsets of 1..max_size products in at least ``min_support`` of a store's baskets."""
    itemsets, stores = _mine(order_lines, min_support, max_size)
    return (itemsets.join(stores, "store_id")
            .select("store_id", "items", "baskets",
                    round_half_even(F.col("baskets") / F.col("n"), 3).alias("support")))


def association_rules(order_lines: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      max_size: int = DEFAULT_MAX_SIZE,
                      min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Rules A -> C for every split of a frequent itemset, consequents of any size."""
    itemsets, stores = _mine(order_lines, min_support, max_size)
    multi = itemsets.where(F.size("items") >= 2)
    masks = F.sequence(F.lit(1), (F.pow(F.lit(2), F.size("items")) - 2).cast("int"))
    split = multi.select("store_id", "items", "baskets", F.explode(masks).alias("mask"))

    def pick(bit: int):
        return F.filter(F.col("items"),
                        lambda x, i: (F.floor(F.col("mask") / F.pow(F.lit(2), i)) % 2) == bit)

    rules = split.select("store_id", "baskets", pick(1).alias("antecedent"), pick(0).alias("consequent"))
    support = itemsets.select("store_id", "items", F.col("baskets").alias("b"))
    ant = support.withColumnRenamed("items", "antecedent").withColumnRenamed("b", "ant_baskets")
    con = support.withColumnRenamed("items", "consequent").withColumnRenamed("b", "con_baskets")
    joined = (rules.join(ant, ["store_id", "antecedent"]).join(con, ["store_id", "consequent"])
              .join(stores, "store_id"))
    confidence = F.col("baskets") / F.col("ant_baskets")
    lift = confidence / (F.col("con_baskets") / F.col("n"))
    return (joined.where(confidence >= F.lit(min_confidence))
            .select("store_id", "antecedent", "consequent",
                    round_half_even(F.col("baskets") / F.col("n"), 3).alias("support"),
                    round_half_even(confidence, 3).alias("confidence"),
                    round_half_even(lift, 3).alias("lift")))


def recommend_products(order_lines: DataFrame, rules: DataFrame, limit: int = 5) -> DataFrame:
    """Up to ``limit`` products that each buyer lacks, by the best rule whose products they all bought.

    ``rules`` come from ``association_rules``.  A buyer meets a rule once for
    every product of its left side, so a rule applies when it is met as often as
    that side is long; buyers and rules are never paired otherwise.
    """
    bought = materialize(order_lines.where(is_completed()).select("store_id", "customer_id", "product_id").distinct())
    single = (rules.where(F.size("consequent") == 1)
              .select("store_id", "antecedent", F.col("consequent")[0].alias("wanted"), "confidence", "lift"))
    met = (bought.join(single.withColumn("product_id", F.explode("antecedent")), ["store_id", "product_id"])
           .groupBy("store_id", "customer_id", "antecedent", "wanted", "confidence", "lift").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") == F.size("antecedent")))
    best = (met.groupBy("store_id", "customer_id", F.col("wanted").alias("product_id")).agg(F.max(F.struct("confidence", "lift")).alias("b"))
            .join(bought, ["store_id", "customer_id", "product_id"], "left_anti"))
    order = Window.partitionBy("store_id", "customer_id").orderBy(F.desc("b.confidence"), F.desc("b.lift"), "product_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("store_id", "customer_id", "rank", "product_id", "b.confidence", "b.lift"))


_DONE = "status IN ('completed', 'delivered')"

FREQUENT_ITEMSETS_SQL = f"""
WITH pi AS (SELECT store_id, order_id, product_id AS item, sum(quantity) AS q, count(*) AS lines
            FROM order_lines WHERE {_DONE} AND order_id IS NOT NULL GROUP BY 1, 2, 3),
pb AS (SELECT store_id, order_id, sum(lines) AS lines FROM pi GROUP BY 1, 2),
st AS (SELECT store_id, count(*) AS n FROM pb GROUP BY store_id
       HAVING count(*) FILTER (WHERE lines > 1) > 0.05 * count(*)),
b AS (SELECT store_id, order_id, item FROM pi WHERE q > 0),
occ AS (
  SELECT store_id, order_id, [item] AS items FROM b
  UNION ALL SELECT a.store_id, a.order_id, [a.item, c.item] FROM b a JOIN b c USING (store_id, order_id) WHERE a.item < c.item
  UNION ALL SELECT a.store_id, a.order_id, [a.item, c.item, d.item] FROM b a JOIN b c USING (store_id, order_id)
    JOIN b d USING (store_id, order_id) WHERE a.item < c.item AND c.item < d.item
  UNION ALL SELECT a.store_id, a.order_id, [a.item, c.item, d.item, e.item] FROM b a JOIN b c USING (store_id, order_id)
    JOIN b d USING (store_id, order_id) JOIN b e USING (store_id, order_id)
    WHERE a.item < c.item AND c.item < d.item AND d.item < e.item
)
SELECT o.store_id, o.items, count(*) AS baskets, round_even(count(*) / any_value(st.n), 3) AS support
FROM occ o JOIN st USING (store_id)
GROUP BY o.store_id, o.items
HAVING count(*) / any_value(st.n) >= 0.01
"""

ASSOCIATION_RULES_SQL = f"""
WITH fi AS ({FREQUENT_ITEMSETS_SQL}),
pi AS (SELECT store_id, order_id, count(*) AS lines FROM order_lines WHERE {_DONE} AND order_id IS NOT NULL GROUP BY 1, 2),
st AS (SELECT store_id, count(*) AS n FROM pi GROUP BY store_id),
m AS (SELECT fi.*, mask FROM fi, range(1, (1 << len(items)) - 1) t(mask) WHERE len(items) >= 2),
r AS (SELECT store_id, baskets,
             list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
             list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
      FROM m)
SELECT r.store_id, r.antecedent, r.consequent,
       round_even(r.baskets / st.n, 3) AS support,
       round_even(r.baskets / a.baskets, 3) AS confidence,
       round_even((r.baskets / a.baskets) / (c.baskets / st.n), 3) AS lift
FROM r JOIN fi a ON a.store_id = r.store_id AND a.items = r.antecedent
JOIN fi c ON c.store_id = r.store_id AND c.items = r.consequent
JOIN st ON st.store_id = r.store_id
WHERE r.baskets / a.baskets >= 0.1
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH rules AS MATERIALIZED ({ASSOCIATION_RULES_SQL}),
c AS (SELECT store_id, customer_id, list(DISTINCT product_id) AS have FROM order_lines WHERE {_DONE} GROUP BY 1, 2),
m AS (SELECT c.store_id, c.customer_id, r.consequent[1] AS product_id, r.confidence, r.lift,
             row_number() OVER (PARTITION BY c.store_id, c.customer_id, r.consequent[1] ORDER BY r.confidence DESC, r.lift DESC) AS n
      FROM c JOIN rules r ON r.store_id = c.store_id AND len(r.consequent) = 1 AND list_has_all(c.have, r.antecedent)
      AND NOT list_contains(c.have, r.consequent[1])),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id, customer_id ORDER BY confidence DESC, lift DESC, product_id) AS rank FROM m WHERE n = 1)
SELECT store_id, customer_id, CAST(rank AS INTEGER) AS rank, product_id, confidence, lift FROM k WHERE rank <= 5
"""
