"""Near-duplicate documents by the distance of their SimHash fingerprints.

Fingerprints are embedded as the bit counts of their segments.  Flipping one
bit changes one count by one, so the Manhattan distance of two count vectors
never exceeds the bit distance, and vectors at most ``2 r`` apart share a grid
cell within ``r`` steps of both.  The join on such cells runs twice: on
segments of three bits it sets aside the many fingerprints without a neighbour;
on segments of one bit the distance is the bit distance itself and verifies
the rest exactly.  A cell holds a bounded number of different vectors however
large a group of near copies is, and its members are linked to the smallest
one instead of to each other.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.llm.common import whole_row, word_runs
from tijara.llm.components import connected_components
from tijara.session import materialize, ship_package

SEED = 42
SEGMENT_BITS = 3


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit SimHash over runs of ``words`` words, repeats included.

    A to Z count as lower case and words end at ASCII white space.  A text with
    fewer words is one run; a text without words has fingerprint 0.
    """
    seen = 0
    ones = np.zeros(64, dtype=np.int64)
    held: list[bytes] = []
    for held in word_runs((text or "").encode("utf-8", "surrogatepass").lower(), words - 1):
        runs = map(b" ".join, zip(*[held[i:] for i in range(words)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), dtype="<u8")
        seen += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    if not seen:
        if not held:
            return 0
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(held), SEED)], dtype="<u8")
        seen, ones = 1, np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.int64)
    return int(np.packbits(2 * ones > seen, bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, words: int, output: str) -> DataFrame:
    """Add the SimHash of ``text`` as a long column."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], type=pa.int64())

    return documents.withColumn(output, simhash(F.col("text")))


def _embedding(fp: Column) -> tuple[Column, list[int]]:
    """The segments' bit counts as one number, and what one step in each segment adds to it.

    Counts are weighed with unrelated 55-bit numbers, so different vectors have
    different sums but for rare accidents, which the exact comparison sorts out.
    """
    steps = [xxhash.xxh64_intdigest(bytes([i])) >> 9 for i in range(-(-64 // SEGMENT_BITS))]
    mask = (1 << SEGMENT_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned(fp, SEGMENT_BITS * i).bitwiseAND(mask)) * F.lit(s) for i, s in enumerate(steps)]
    return sum(counts[1:], counts[0]), steps


def _cells(vector: Column, steps: list[int], radius: int) -> Column:
    """All grid cells within ``radius`` steps of a vector."""
    if steps:
        reach = {0}
        for _ in range(radius):
            reach |= {r + s for r in reach for t in steps for s in (t, -t)}
        return F.array(*[vector + F.lit(r) for r in sorted(reach)])
    masks = [sum(1 << i for i in chosen) for k in range(radius + 1) for chosen in combinations(range(64), k)]
    return F.array(*[vector.bitwiseXOR(F.lit(m - (1 << 64) if m >> 63 else m).cast("long")) for m in masks])


def _neighbours(vectors: DataFrame, steps: list[int], radius: int) -> DataFrame:
    """Pairs ``(a, b)`` of different vectors that share a cell; b is the smallest vector of the cell."""
    # The rows are few before they are spread over cells; a fixed number of partitions keeps all cores busy.
    # Rows grouped by vector count as partitioned by it already, so another expression spreads them.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = (vectors.repartition(parts, F.xxhash64("vector")).select(F.col("vector"), F.explode(_cells(F.col("vector"), steps, radius)).alias("cell"))
              .groupBy("cell").agg(F.collect_list("vector").alias("vectors")).where(F.size("vectors") > 1))
    pairs = shared.select(F.explode("vectors").alias("a"), F.array_min("vectors").alias("b"))
    return pairs.where("a <> b").distinct()


def fingerprint_classes(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, root)`` for every fingerprint that has another one within reach of ``max_bits`` bits.

    ``fingerprints`` has distinct values in ``fp``; those without a partner are
    left out.  ``max_bits`` is even: two vectors that far apart meet half-way.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    packed, steps = _embedding(F.col("fp"))
    placed = materialize(fingerprints.select("fp", packed.alias("vector")))
    sizes = placed.groupBy("vector").agg(F.count(F.lit(1)).alias("n"))
    near = _neighbours(sizes.select("vector"), steps, radius)
    busy = (near.select(F.explode(F.array("a", "b")).alias("vector"))
            .unionByName(sizes.where("n > 1").select("vector")).distinct())
    kept = placed.join(busy, "vector", "left_semi").select(F.col("fp").alias("vector"))
    links = _neighbours(kept, [], radius).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return connected_components(links).select(F.col("node").alias("fp"), "root")


def near_duplicate_classes(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document its fingerprint and the smallest ``doc_id`` that links lead to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and links carry over.  Null, empty and blank texts have fingerprint 0
    and are linked like any other.  Every row of the table gets a row, repeated
    ones too; a class whose ids are all null has a null id.
    """
    rows = materialize(with_fingerprint(documents.select("doc_id", "text"), words, "fp").select("doc_id", "fp"))
    values = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    classes = materialize(fingerprint_classes(values.select("fp"), max_bits))
    rooted = values.join(classes, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = rooted.join(least, "root").select("fp", "component_id")
    return (rows.join(ids, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_per_class(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of every near-duplicate class, with all its columns.

    The one with the smallest id stays; rows without an id come last.  Rows are
    recognised by two hashes of id and text, so repeated rows count as one.
    An empty table stays empty.  Columns may have any names.
    """
    keys = {"row_key": F.xxhash64("doc_id", "text"), "text_key": F.xxhash64("text")}
    marked = with_fingerprint(documents.select("doc_id", "text"), words, "fp")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *[e.alias(k) for k, e in keys.items()])
    values = materialize(marked.groupBy("fp").agg(F.min(first).alias("first")))
    classes = materialize(fingerprint_classes(values.select("fp"), max_bits))
    kept = (values.join(classes, "fp", "left").groupBy(F.coalesce("root", "fp")).agg(F.min("first").alias("first"))
            .select("first.row_key", "first.text_key"))
    rows = documents.select(whole_row(documents).alias("row"), *[e.alias(k) for k, e in keys.items()])
    return rows.join(kept, [*keys], "left_semi").dropDuplicates([*keys]).select("row.*")
