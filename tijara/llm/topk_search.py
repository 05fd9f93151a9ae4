"""Exact top-k inner-product search over vectors in order of length.

Vectors are sorted by norm, longest first, and stored in blocks.  The longest
block gives every query a first k-th best score.  A query then visits further
blocks only while its norm times the block's largest norm can still reach that
score.  Inside a block, vectors are rotated so that most of their length lies
in the first dimensions: the partial product over those, plus the product of
the remaining lengths (the Cauchy-Schwarz bound), rules out most vectors, and
only the others are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.session import materialize, ship_package

BLOCK = 2048
#: Norms kept to tell how far a query must go; with more blocks than this, one stands for several.
MARKS = 10_000
#: Vectors of a block that are bounded at once.
STEP = 256
#: Rounding error allowed for in bounds, relative to the product of the lengths.
SLACK = 1e-9

_BLOCKS = "block int, norm double, ids binary, vectors binary"


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null if the vector is null, empty or not finite."""
    value = vector.cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(value) > 0), F.transform(value, lambda x: F.floor(x * scale).cast("double")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows padded with zeros to a common width."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, strongest first, from one sum of outer products per task."""
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            m = _matrix(b["vector"], width)
            total += m.T @ m
        yield pa.RecordBatch.from_pydict({"i": np.arange(width * width, dtype=np.int32), "x": total.ravel()})

    sums = vectors.select("vector").mapInArrow(gram, "i int, x double").groupBy("i").agg(F.sum("x").alias("x"))
    total = np.zeros(width * width)
    for r in sums.collect():  # width squared numbers
        total[r.i] = r.x
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1].copy()


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Rows in their present order, packed into matrices of up to ``BLOCK`` vectors."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), BLOCK):
                part = b.slice(i, BLOCK)
                m = _matrix(part["vector"], width)
                yield pa.RecordBatch.from_pylist(
                    [{"block": 1, "norm": float(np.sqrt((m * m).sum(axis=1)).max()),
                      "ids": part["id"].to_numpy(zero_copy_only=False).astype(np.int64).tobytes(), "vectors": m.tobytes()}],
                    schema=pa.schema([("block", pa.int32()), ("norm", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return vectors.select("id", "vector").mapInArrow(fill, _BLOCKS)


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, dtype=np.int64)
    return own, np.frombuffer(vectors).reshape(len(own), -1)


def _best(queries: tuple, least: np.ndarray, vectors: tuple, turn: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row of the query, id and score of the k best vectors of a block for each query.

    Vectors that score below a query's ``least`` are left out.
    """
    (q_ids, q), (v_ids, v) = queries, vectors
    head = max(q.shape[1] // 4, 1)
    q_turned, v_turned = q @ turn, v @ turn
    q_norm, v_norm = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    q_rest, v_rest = np.linalg.norm(q_turned[:, head:], axis=1), np.linalg.norm(v_turned[:, head:], axis=1)
    least = least.copy()
    rows = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for i in range(0, len(v), STEP):
        reach = v_norm[i:i + STEP].max() * q_norm
        active = np.nonzero(reach * (1 + SLACK) >= least)[0]
        if not len(active):
            break
        bound = (q_turned[active, :head] @ v_turned[i:i + STEP, :head].T
                 + q_rest[active, None] * v_rest[None, i:i + STEP] + SLACK * reach[active, None])
        a, b = np.nonzero(bound >= least[active, None])
        a, b = active[a], b + i
        score = np.einsum("ij,ij->i", q[a], v[b])
        keep = (score >= least[a]) & (q_ids[a] != v_ids[b])
        rows = tuple(np.concatenate(x) for x in zip(rows, (a[keep], v_ids[b[keep]], score[keep])))
        order = np.lexsort((rows[1], -rows[2], rows[0]))
        rows = tuple(x[order] for x in rows)
        start = np.searchsorted(rows[0], np.arange(len(q_ids)))
        place = np.arange(len(rows[0])) - start[rows[0]]
        full = place == k - 1
        least[rows[0][full]] = np.maximum(least[rows[0][full]], rows[2][full])
        rows = tuple(x[place < k] for x in rows)
    return rows


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have ``id`` (long) and ``vector`` (whole numbers as
    ``array<double>``; products are exact below 2**53).  A query is not matched
    with vectors of its own id.  Ties go to the smaller id.  Rows that repeat
    an id and a vector count once.  Shorter vectors are padded with zeros.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; a query with
    fewer than ``k`` partners has them all, and empty tables give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "query_id long, id long, score double"
    clean = materialize(vectors.select("id", "vector").where("id is not null and vector is not null").distinct())
    width = clean.agg(F.max(F.size("vector"))).first()[0]
    asked = queries.select("id", "vector").where("id is not null and vector is not null").distinct()
    if not width:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "id", "score")
    width = max(width, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    turn = _rotation(clean, width)

    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    order = [F.col("norm").desc(), F.col("id")]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = clean.withColumn("norm", norm).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    stored = materialize(_blocks(ranged, width).drop("block"))
    by_norm = Window.orderBy(F.col("norm").desc(), "key")  # one narrow row per block
    heads = materialize(stored.select(F.xxhash64("ids").alias("key"), "norm")
                        .withColumn("block", F.row_number().over(by_norm)))
    placed = materialize(stored.withColumn("key", F.xxhash64("ids")).join(heads.select("key", "block"), "key").drop("key"))

    first = placed.where("block = 1").select("block", F.col("ids").alias("v_ids"), F.col("vectors").alias("v"))
    blocks = heads.count()
    stride = -(-blocks // MARKS)
    norms = [r.norm for r in heads.where((F.col("block") - 1) % stride == 0).orderBy("block").collect()]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the longest vectors and note the last block that can still matter."""
        for b in batches:
            for r in b.to_pylist():
                own = _unpack(r["ids"], r["vectors"])
                none = np.full(len(own[0]), -np.inf)
                row, _, score = _best(own, none, _unpack(r["v_ids"], r["v"]), turn, k)
                count = np.bincount(row, minlength=len(none))
                least = np.where(count >= k, [score[row == i].min() if c >= k else 0 for i, c in enumerate(count)], -np.inf)
                reach = np.linalg.norm(own[1], axis=1)
                last = min(stride * sum(bool((reach * n * (1 + SLACK) >= least).any()) for n in norms), blocks)
                yield pa.RecordBatch.from_pylist([{"ids": r["ids"], "vectors": r["vectors"], "least": least.tobytes(), "last": last}],
                                                 schema=pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("least", pa.binary()), ("last", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                own = _unpack(r["ids"], r["vectors"])
                row, ids, scores = _best(own, np.frombuffer(r["least"]), _unpack(r["v_ids"], r["v"]), turn, k)
                yield pa.RecordBatch.from_pydict({"query_id": own[0][row], "id": ids, "score": scores})

    asked_blocks = _blocks(asked.repartition(parts, "id"), width).drop("norm")
    ready = materialize(asked_blocks.join(F.broadcast(first), "block").drop("block").mapInArrow(
        begin, "ids binary, vectors binary, least binary, last int"))
    visits = ready.withColumn("block", F.explode(F.sequence(F.lit(1), F.col("last"))))
    pairs = visits.join(placed.select("block", F.col("ids").alias("v_ids"), F.col("vectors").alias("v")), "block")
    found = pairs.select("ids", "vectors", "least", "v_ids", "v").mapInArrow(score, schema)
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
