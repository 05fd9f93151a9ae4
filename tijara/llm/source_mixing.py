"""Bring the sources of a corpus to target weights by repeating or leaving out documents.

Every source gets a budget of words.  Whole multiples of the source's size
repeat all of its documents; the rest goes to the documents whose hash lies
below a threshold.  Thresholds come from histograms: words are summed by
source and hash bucket, the bucket where the running sum meets the budget is
found, and only that bucket is divided further.  Nothing is sorted but the
histograms, and a larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tijara.llm.common import broadcast_if_small, whole_row
from tijara.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Buckets of a histogram are 2**BITS; two levels place a threshold to a millionth of a source.
BITS = 10
#: Sources are matched by these two columns, so that a missing source is a source of its own.
KEYS = ["_no_source", "_source"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _with_keys(df: DataFrame) -> DataFrame:
    """Add the source key and the two hash digits that decide a row's fate."""
    digit = F.xxhash64("doc_id", "text")
    mask = (1 << BITS) - 1
    return df.withColumns({
        KEYS[0]: F.col("source").isNull(),
        KEYS[1]: F.coalesce(F.col("source"), F.lit("")),
        "_coarse": F.shiftrightunsigned(digit, 64 - BITS).bitwiseAND(mask),
        "_fine": F.shiftrightunsigned(digit, 64 - 2 * BITS).bitwiseAND(mask),
    })


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Word budget of every source from its size.

    Sources in code-point order (a missing source last) take the weights in
    turn.  ``share`` times all words are dealt out by weight; a source stops at
    ``limit`` times its own size and the excess goes to the others by weight.
    The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(*KEYS)) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = (sizes.withColumn("_weight", turn)
               .withColumn("_most", F.col("source_size") * float(limit))
               .withColumn("_all", F.sum("source_size").over(Window.partitionBy()) * float(share)))
    # In order of limit per weight, a source is held at its limit if an even deal of what is left exceeds it.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), *KEYS)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_all") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = (F.sum("_weight").over(Window.partitionBy())
                   - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    dealt = weighed.withColumn("_deal", left / weight_left)
    free = F.col("_most") / F.col("_weight") > F.col("_deal")
    # All sources that are not held share the deal of the first of them.
    deal = F.min(F.when(free, F.struct((F.col("_most") / F.col("_weight")).alias("r"), F.col("_deal").alias("d")))
                 ).over(Window.partitionBy()).getField("d")
    return (dealt.withColumn("target", F.when(free, F.least(deal * F.col("_weight"), F.col("_most")))
                             .otherwise(F.col("_most")))
            .select(*KEYS, "source_size", "target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the full copies and the two hash digits below which a document gets one more."""
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = (targets.withColumn("_full", full.cast("long"))
               .withColumn("_rest", F.col("target") - F.col("_full") * F.col("source_size")))

    by_source = Window.partitionBy(*KEYS)
    coarse = rows.groupBy(*KEYS, "_coarse").agg(F.sum("_size").alias("_sum"))
    coarse = coarse.withColumn("_upto", F.sum("_sum").over(by_source.orderBy("_coarse")))
    edge = (coarse.join(budgets.select(*KEYS, "_rest"), KEYS)
            .where((F.col("_rest") > 0) & (F.col("_upto") > F.col("_rest")))
            .groupBy(*KEYS, "_rest")
            .agg(F.min(F.struct("_coarse", (F.col("_upto") - F.col("_sum")).alias("_below"))).alias("_e"))
            .select(*KEYS, "_rest", F.col("_e._coarse").alias("_edge"), F.col("_e._below").alias("_below")))
    edge = materialize(edge)

    fine = (rows.join(broadcast_if_small(edge), KEYS)
            .where(F.col("_coarse") == F.col("_edge"))
            .groupBy(*KEYS, "_edge", "_below", "_rest", "_fine").agg(F.sum("_size").alias("_sum"))
            .withColumn("_upto", F.col("_below") + F.sum("_sum").over(by_source.orderBy("_fine"))))
    # A bucket is taken if the mix comes nearer to the budget with it than without it.
    taken = F.col("_upto") - F.col("_sum") / 2 <= F.col("_rest")
    cut = fine.groupBy(*KEYS, "_edge").agg(
        F.coalesce(F.max(F.when(taken, F.col("_fine"))), F.lit(-1)).alias("_last"))
    return (budgets.join(cut, KEYS, "left")
            .select(*KEYS, "source_size", "target", "_full",
                    F.coalesce("_edge", F.lit(-1)).alias("_edge"), F.coalesce("_last", F.lit(-1)).alias("_last")))


def _with_copies(rows: DataFrame, cuts: DataFrame, copies: str) -> DataFrame:
    more = (F.col("_coarse") < F.col("_edge")) | ((F.col("_coarse") == F.col("_edge")) & (F.col("_fine") <= F.col("_last")))
    return (rows.join(broadcast_if_small(cuts), KEYS)
            .withColumn(copies, (F.col("_full") + F.when(more, 1).otherwise(0)).cast("int")))


def _plan(rows: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    sizes = rows.groupBy(*KEYS).agg(F.sum("_size").alias("source_size"))
    return materialize(_thresholds(rows, materialize(source_targets(sizes, weights, share, limit))))


def mixing_report(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  limit: float = 2.0) -> DataFrame:
    """One row per document with its source's size and target and the words the mix takes from it.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Null and empty texts have size 0.  Repeated rows share a fate.
    A source without words has target 0.  An empty table gives an empty report.
    """
    rows = _with_keys(documents.select("doc_id", "text", "source")).withColumn("_size", word_count(F.col("text")))
    rows = materialize(rows.drop("text", "source"))
    mixed = _with_copies(rows, _plan(rows, weights, share, limit), "_copies")
    return mixed.select("doc_id", F.col("_size").alias("size"), "source_size", "target",
                        (F.col("_size") * F.col("_copies")).alias("taken"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                limit: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    The same rules as in ``mixing_report``.  Documents without words come as
    often as their hash says, at least as often as the full copies of their
    source and never above ``limit``.  Columns may have any names.
    """
    keyed = _with_keys(documents.select("doc_id", "text", "source", whole_row(documents).alias("row")))
    sizes = materialize(keyed.select(*KEYS, "_coarse", "_fine", word_count(F.col("text")).alias("_size")))
    cuts = _plan(sizes, weights, share, limit).drop("source_size", "target")
    mixed = _with_copies(keyed, cuts, "_copies")
    repeated = mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select("row.*")
