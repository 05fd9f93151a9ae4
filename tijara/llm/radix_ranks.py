"""Positions of rows in a total order by a distributed radix sort.

Whole-number keys are cut into digits of 12 bits.  Beginning with the least
significant one, a stable counting sort moves every row to its place: rows are
counted by digit and block, a running sum over the counts gives each (digit,
block) its first place, and rows keep their order inside it.  After the most
significant digit the place is the rank.  Only counts are ever summed up in
order; no task sees more rows than a block holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.llm.common import broadcast_if_small
from tijara.session import materialize

DIGIT_BITS = 12
#: Rows that follow one another form a block of up to 2**BLOCK_BITS.
BLOCK_BITS = 14


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its place by ``digit``; equal digits keep their order."""
    rows = rows.withColumn("_digit", digit)
    counts = materialize(rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n")))
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))  # at most 2**DIGIT_BITS rows
    upto = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = digits.select("_digit", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(F.broadcast(digits), "_digit")
              .select("_digit", "_block", (F.col("start") + F.col("before")).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
    moved = (rows.withColumn("_within", within).join(broadcast_if_small(materialize(starts)), ["_digit", "_block"])
             .withColumn("_place", F.col("_start") + F.col("_within"))
             .withColumn("_block", F.shiftright("_place", BLOCK_BITS)))
    return materialize(moved.drop("_digit", "_within", "_start"))


def with_rank(rows: DataFrame, keys: Sequence[str], output: str) -> DataFrame:
    """Number the rows from 1 in ascending order of the long columns ``keys``, the first one foremost.

    Keys must not be null.  Rows with equal keys take consecutive ranks.  Digits
    in which all rows agree are skipped.  Columns whose names begin with an
    underscore are reserved.
    """
    # With the sign bit turned, signed numbers order like unsigned ones.
    unsigned = [F.col(k).bitwiseXOR(F.lit(-1 << 63)) for k in keys]
    placed = rows.withColumn("_place", F.monotonically_increasing_id())  # partition number above 33 bits of row number
    placed = materialize(placed.withColumn("_block", F.shiftright("_place", BLOCK_BITS)))
    differ = placed.agg(*[F.bit_or(k).bitwiseXOR(F.bit_and(k)) for k in unsigned]).first()
    mask, sorted_once = (1 << DIGIT_BITS) - 1, False
    for key, bits in reversed(list(zip(unsigned, differ))):
        for shift in range(0, 64, DIGIT_BITS):
            if (bits or 0) >> shift & mask:
                placed = _counting_pass(placed, F.shiftrightunsigned(key, shift).bitwiseAND(mask).cast("int"))
                sorted_once = True
    if not sorted_once:  # equal keys throughout: one pass makes the places gapless
        placed = _counting_pass(placed, F.lit(0))
    return placed.withColumn(output, F.col("_place") + 1).drop("_place", "_block")
