"""Exact nearest neighbours of any vectors, signed ones included.

Stored vectors are divided among a bounded number of pivots, each joining its
nearest one; a cell keeps the largest distance to its pivot.  By the triangle
inequality a query needs only cells whose pivot is no farther than its search
radius plus that distance.  Without a radius, a first round in the nearest cell
finds one that is certain to hold the k best.  Large cells are cut into parts,
and so are the queries that visit them, so every task compares two bounded
blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijara.session import materialize, ship_package

PIVOTS = 64
#: Stored vectors and queries that one task compares.
PART_ITEMS, PART_QUERIES = 4096, 16384
#: Squared distances of equal similarity may differ by the rounding of the similarity.
SLACK = 1e-5


def _matrix(vectors) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors])


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def _parts(df: DataFrame, key: str, size: int) -> dict[int, int]:
    """Parts of at most about ``size`` rows per cell."""
    return {r[key]: -(-r["count"] // size) for r in df.groupBy(key).count().collect()}  # at most PIVOTS rows


def _chosen(parts: dict[int, int]) -> F.Column:
    return F.coalesce(F.create_map(*[F.lit(x) for kv in parts.items() for x in kv])[F.col("_cell")], F.lit(1)) if parts else F.lit(1)


def nearest_vectors(items: DataFrame, queries: DataFrame, item_key: Sequence[str], query_key: str, k: int,
                    similarity: Callable[[np.ndarray], np.ndarray], least: float | None = None, radius: float | None = None,
                    within: str | None = None) -> DataFrame:
    """The ``k`` most similar items of every query as (query, rank, item key, similarity).

    Both frames carry an array column ``vector``.  ``similarity`` turns squared
    Euclidean distances into similarities and never rises with the distance.
    Only those of at least ``least`` count; ``radius`` is the distance that
    ``least`` allows.  Ties go to the smaller item key.  With ``within``, a text
    column of the items, every value of it gets its own ``k`` best.  Null vectors
    take no part.
    """
    ship_package(items.sparkSession)
    keys = list(item_key)
    group = F.col(within) if within else F.lit("")
    stored = items.where("vector IS NOT NULL").select(*keys, group.alias("_group"), "vector")
    pivots = stored.orderBy(F.xxhash64(*keys), *keys).limit(PIVOTS).collect()
    asked = materialize(queries.where("vector IS NOT NULL").select(F.col(query_key).alias("_query"), "vector"))
    key_types = ", ".join(f"`{c}` {t}" for c, t in items.select(*keys).dtypes)
    query_type = dict(queries.dtypes)[query_key]
    schema = f"_group string, _query {query_type}, {key_types}, similarity double, _square double"
    if not pivots:
        found = items.sparkSession.createDataFrame([], schema)
        return _best(found, keys, query_key, k, within)
    centres = _matrix(p["vector"] for p in pivots)

    @F.arrow_udf("cell int, distance double")
    def nearest_pivot(vectors: pa.Array) -> pa.Array:
        square = _square_distances(_matrix(vectors.to_pylist()), centres)
        cell = square.argmin(axis=1)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(np.sqrt(square[np.arange(len(cell)), cell]))],
                                          ["cell", "distance"])

    placed = materialize(stored.withColumn("_at", nearest_pivot("vector")).select("*", F.col("_at.cell").alias("_cell")))
    reach = np.full(len(centres), -np.inf)
    for r in placed.groupBy("_cell").agg(F.max("_at.distance").alias("far")).collect():  # at most PIVOTS rows
        reach[r["_cell"]] = r.far
    item_parts = _parts(placed, "_cell", PART_ITEMS)

    def compare(own: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = []
        own = own.sort_values(keys).reset_index(drop=True)
        for name, rows in own.groupby("_group") if len(own) and len(visitors) else []:
            matrix = _matrix(rows["vector"])
            step = max(1, (1 << 21) // len(rows))
            for start in range(0, len(visitors), step):
                some = visitors.iloc[start:start + step]
                square = _square_distances(_matrix(some["vector"]), matrix)
                alike = similarity(square)
                best = np.argsort(-alike, axis=1, kind="stable")[:, :k]  # rows are in key order
                row, rank = np.nonzero(np.take_along_axis(alike, best, 1) >= (-np.inf if least is None else least))
                column = best[row, rank]
                found.append(pd.DataFrame({"_group": name, "_query": some["_query"].to_numpy()[row],
                                           **{c: rows[c].to_numpy()[column] for c in keys},
                                           "similarity": alike[row, column], "_square": square[row, column]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["_group", "_query", *keys, "similarity", "_square"])

    def search(visits: DataFrame) -> DataFrame:
        """Compare every visit (query, vector, cell) with all items of the cell."""
        visit_parts = _parts(visits, "_cell", PART_QUERIES)
        left = (placed.withColumn("_part", F.pmod(F.xxhash64(*keys), _chosen(item_parts)).cast("int"))
                .withColumn("_turn", F.explode(F.sequence(F.lit(0), _chosen(visit_parts) - 1))))
        right = (visits.withColumn("_turn", F.pmod(F.xxhash64("_query"), _chosen(visit_parts)).cast("int"))
                 .withColumn("_part", F.explode(F.sequence(F.lit(0), _chosen(item_parts) - 1))))
        cell = ["_cell", "_part", "_turn"]
        return (left.drop("_at").groupBy(*cell).cogroup(right.select("_query", "vector", *cell).groupBy(*cell))
                .applyInPandas(compare, schema))

    if radius is None:
        first = search(materialize(asked.withColumn("_cell", nearest_pivot("vector")["cell"])))
        groups = [r[0] for r in stored.select("_group").distinct().limit(PIVOTS + 1).collect()] if within else [""]
        kth = (_ranked(first, keys).where(F.col("rank") == k).groupBy("_query")
               .agg(F.max("_square").alias("far"), F.count(F.lit(1)).alias("full")).where(F.col("full") == len(groups)))
        asked = asked.join(kth, "_query", "left").select("_query", "vector", F.sqrt(F.col("far") + SLACK).alias("_radius"))
    else:
        asked = asked.withColumn("_radius", F.lit(float(np.sqrt(radius * radius + SLACK))))

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        away = np.sqrt(_square_distances(_matrix(vectors.to_pylist()), centres))
        limits = radii.fill_null(np.inf).to_numpy(zero_copy_only=False)[:, None]
        return pa.array([np.flatnonzero(row).tolist() for row in away <= limits + reach + SLACK], pa.list_(pa.int32()))

    visits = materialize(asked.withColumn("_cell", F.explode(cells("vector", "_radius"))))
    return _best(search(visits), keys, query_key, k, within)


def _ranked(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = Window.partitionBy("_query", "_group").orderBy(F.desc("similarity"), *keys)
    return found.withColumn("rank", F.row_number().over(order))


def _best(found: DataFrame, keys: Sequence[str], query_key: str, k: int, within: str | None) -> DataFrame:
    group = [F.col("_group").alias(within)] if within else []
    return (_ranked(found, keys).where(F.col("rank") <= k)
            .select(F.col("_query").alias(query_key), *group, "rank", *keys, "similarity"))
