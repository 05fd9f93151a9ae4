"""Customer segments per store: k-means on standardised RFM features.

Each store's buying customers are clustered into three groups on total
spend, line count, average line value and days since the last purchase, all
standardised within the store.  Clusters are named by mean spend: VIP,
Regular, Dormant.

The clustering is Lloyd's algorithm written as DataFrame steps so that every
store is fitted in the same pass and no store's customers ever sit in one
task: each customer computes its distances to the store's three centroids and picks the
nearest, and a grouped average per (store, cluster) gives the next centroids.
Ten starts run side by side, with the start's number as one more key: the mean
points of the store's spend tertiles, and nine picks of three customers by the
hash of their id.  After a few steps the start with the smallest total distance
goes on until its centroids settle.  Everything is deterministic.  Points are checkpointed once and centroids every iteration, so
the loop keeps a short lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijara.functions.common import BROADCAST_ROWS, round_half_even
from tijara.operators.customers import customer_features
from tijara.session import materialize

SEGMENT_FEATURES = ("total_spent", "order_count", "avg_order_value", "days_since_last")
SEGMENT_NAMES = ("VIP", "Regular", "Dormant")
K = 3
# Squared distance, in standard deviations, below which a centre counts as settled.
TOLERANCE = 1e-8
STARTS = 10
# Squared distance that rounding alone may move a centre whose customers stay the same.
STILL = 1e-20
# Steps taken in one job, and such rounds before the best start is chosen.
STEPS, TRIAL_ROUNDS = 2, 3


# Columns of a point, and of the centres of one start: c<cluster>_<feature>.
_POINT = [f"z{i}" for i in range(len(SEGMENT_FEATURES))]
_CENTRES = [[f"c{j}_{i}" for i in range(len(SEGMENT_FEATURES))] for j in range(K)]
_ALL_CENTRES = [c for centre in _CENTRES for c in centre]


def _dist2(point: list[str], centre: list[str]) -> str:
    return " + ".join(f"({p} - {c}) * ({p} - {c})" for p, c in zip(point, centre))


def standardised_features(features: DataFrame) -> DataFrame:
    """Feature vector ``z`` per customer, standardised within its store (population sd)."""
    vals = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES]
    base = features.select("store_id", "customer_id", *vals)
    stats = base.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        *[F.avg(c).alias(f"{c}_mean") for c in SEGMENT_FEATURES],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in SEGMENT_FEATURES])
    z = F.array(*[(F.col(c) - F.col(f"{c}_mean"))
                  / F.when(F.col(f"{c}_sd") > 0, F.col(f"{c}_sd")).otherwise(F.lit(1.0))
                  for c in SEGMENT_FEATURES])
    return (base.join(stats.where(F.col("buyers") >= K), "store_id")
            .select("store_id", "customer_id", z.alias("z")))


def _initial_centroids(points: DataFrame) -> DataFrame:
    """Per store, the mean point of each spend tertile, ordered from low to high spend.

    Cut points are approximate per-store quantiles of standardised spend; a
    tertile left empty by ties starts at the vector of feature quantiles at
    (2j+1)/(2K).  Both are deterministic and need no pass over a single store
    in one task.
    """
    probs = [(2 * j + 1) / (2 * K) for j in range(K)]
    cuts = [(j + 1) / K for j in range(K - 1)]
    stats = points.groupBy("store_id").agg(
        F.percentile_approx(_POINT[0], cuts, 10000).alias("cuts"),
        *[F.percentile_approx(z, probs, 10000).alias(f"q{i}") for i, z in enumerate(_POINT)])
    tertile = F.lit(0)
    for j in range(K - 1):
        tertile = tertile + (F.col(_POINT[0]) > F.col("cuts")[j]).cast("int")
    means = (points.join(stats.select("store_id", "cuts"), "store_id")
             .groupBy("store_id", tertile.alias("t"))
             .agg(F.array(*[F.avg(z) for z in _POINT]).alias("m"))
             .groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("t", "m"))).alias("means")))
    return (stats.join(means, "store_id", "left")
            .selectExpr("store_id", "0 AS start", *[f"coalesce(means[{j}][{i}], q{i}[{j}]) AS {c}"
                                                    for j, centre in enumerate(_CENTRES) for i, c in enumerate(centre)]))


def _all_starts(points: DataFrame) -> DataFrame:
    """The centres of every store and start; start 0 has the spend tertiles."""
    hashes = [f"xxhash64(customer_id, {n})" for n in range(K, STARTS * K)]
    # Few customers have a store's least hash of any pick; the picks are made among these.
    least = points.groupBy("store_id").agg(*[F.expr(f"min({h}) AS h{n}") for n, h in enumerate(hashes)])
    least = least.selectExpr("store_id", f"array({', '.join(f'h{n}' for n in range(len(hashes)))}) AS least")
    near = points.join(least, "store_id").where(f"arrays_overlap(array({', '.join(hashes)}), least)")
    picks = near.groupBy("store_id").agg(*[F.expr(f"min_by(struct({', '.join(_POINT)}), {h}) AS p{n}") for n, h in enumerate(hashes)])
    starts = ", ".join(f"struct({start} AS start, " + ", ".join(
        f"p{(start - 1) * K + j}.{z} AS {c}" for j, centre in enumerate(_CENTRES) for z, c in zip(_POINT, centre)) + ")"
        for start in range(1, STARTS))
    return _initial_centroids(points).unionByName(picks.selectExpr("store_id", f"inline(array({starts}))"))


def _assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest centre per point and start with its squared distance; ties go to the lower cluster number."""
    # Plain numbers: this runs for every customer, start and step.
    far = points.join(centres, "store_id").selectExpr(
        "store_id", "start", "customer_id", *_POINT, *_ALL_CENTRES,
        *[f"{_dist2(_POINT, centre)} AS d{j}" for j, centre in enumerate(_CENTRES)])
    least = f"least({', '.join(f'd{j}' for j in range(K))})"
    nearest = " ".join(f"WHEN d{j} = {least} THEN {j}" for j in range(K - 1))
    return far.selectExpr("store_id", "start", "customer_id", *_POINT, *_ALL_CENTRES,
                          f"CASE {nearest} ELSE {K - 1} END AS cluster", f"{least} AS distance")


def _update(assigned: DataFrame) -> DataFrame:
    """Mean of each cluster's points, with the previous centres as ``old_...``; an empty cluster keeps its centre."""
    means = assigned.groupBy("store_id", "start", "cluster").agg(
        *[F.expr(f"avg({z}) AS {z}") for z in _POINT], *[F.expr(f"max({c}) AS {c}") for c in _ALL_CENTRES])
    return means.groupBy("store_id", "start").agg(
        *[F.expr(f"coalesce(max(CASE WHEN cluster = {j} THEN {z} END), max({c})) AS {c}")
          for j, centre in enumerate(_CENTRES) for z, c in zip(_POINT, centre)],
        *[F.expr(f"max({c}) AS old_{c}") for c in _ALL_CENTRES])


def _round(points: DataFrame, centres: DataFrame, few: bool) -> tuple[DataFrame, float | None]:
    """The centres after some steps, and the farthest that any of them ``moved`` in the last one, also per start."""
    for _ in range(STEPS):
        centres = _update(_assign(points, F.broadcast(centres) if few else centres))
    moved = ", ".join(_dist2(centre, [f"old_{c}" for c in centre]) for centre in _CENTRES)
    step = materialize(centres.selectExpr("store_id", "start", *_ALL_CENTRES, f"greatest({moved}) AS moved"))
    return step, step.select(F.max("moved")).first()[0]


def kmeans_segments(points: DataFrame) -> DataFrame:
    """Cluster number per customer from Lloyd iterations for all stores at once, until every centre settles."""
    points = materialize(points.selectExpr("store_id", "customer_id", *[f"z[{i}] AS {z}" for i, z in enumerate(_POINT)]))
    centres, moved = materialize(_all_starts(points)), None
    few = centres.count() <= BROADCAST_ROWS
    for _ in range(TRIAL_ROUNDS):
        centres, moved = _round(points, centres, few)
    # Rounded, so that starts that reached the same clusters tie and the first one wins.
    totals = (_assign(points, F.broadcast(centres) if few else centres)
              .groupBy("store_id", "start").agg(F.round(F.sum("distance"), 6).alias("total")))
    best = totals.groupBy("store_id").agg(F.min(F.struct("total", "start")).alias("b")).select("store_id", F.col("b.start").alias("start"))
    centres = materialize(centres.join(best, ["store_id", "start"], "left_semi"))
    # One start of many is left.
    few = centres.count() <= BROADCAST_ROWS
    settled = []
    while moved is not None and moved > TOLERANCE:
        # Stores whose centres stand still would only repeat their last step.
        settled.append(centres.where(F.col("moved") <= STILL))
        centres, moved = _round(points, centres.where(F.col("moved") > STILL), few)
    for part in settled:
        centres = centres.unionByName(part)
    return _assign(points, centres).select("store_id", "customer_id", "cluster")


def customer_segments(order_lines: DataFrame, products: DataFrame, customers: DataFrame,
                      per_customer: DataFrame | None = None) -> DataFrame:
    """Every buying customer of stores with 3+ buyers, with cluster and segment name."""
    feats = materialize(customer_features(order_lines, products, customers, per_customer))
    clusters = kmeans_segments(standardised_features(feats))
    labelled = clusters.join(feats, ["store_id", "customer_id"])
    means = labelled.groupBy("store_id", "cluster").agg(
        F.avg(F.coalesce(F.col("total_spent").cast("double"), F.lit(0.0))).alias("mean_spent"))
    w = Window.partitionBy("store_id").orderBy(F.desc("mean_spent"), F.asc("cluster"))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    ranks = means.withColumn("segment", names[F.row_number().over(w) - 1]).select("store_id", "cluster", "segment")
    return (labelled.join(ranks, ["store_id", "cluster"])
            .select("store_id", "customer_id", "customer_name", "city", "total_spent", "order_count",
                    "avg_order_value", "days_since_last", F.col("cluster").cast("int"), "segment"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, mean spend (2 places) and mean line count (1 place) per segment."""
    return segments.groupBy("store_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg(F.col("total_spent").cast("double")), 2).alias("avg_spent"),
        round_half_even(F.avg("order_count"), 1).alias("avg_orders"))
