"""Stable shards for documents by jump consistent hashing.

A key starts in shard 0 and, as shards are counted up, jumps to a later one
with the probability that keeps all shards equally full.  Where it jumps next
depends only on the key and its present shard, so no table of ring positions
is needed, and one more shard takes its share of the keys from all others
while no key moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.llm.common import number_within
from tijara.session import materialize

#: Jumps followed per key.  A key makes fewer jumps than there are shards, and about ln(shards) on
#: average; more than 128 among 2**31 shards has a chance below 1e-50.
MAX_JUMPS = 128


def jump_shard(keys: list[Column], shards: int) -> Column:
    """Shard number from 0 to ``shards - 1``.  Null keys hash like any other value.

    At most ``MAX_JUMPS`` jumps are followed, which no key is expected to need.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        at = F.when(state.next < shards, state.next).otherwise(state.at)
        # A draw in (0, 1] from 53 bits of the hash of the key and its shard.
        draw = (F.shiftrightunsigned(F.xxhash64(*keys, at), 11) + 1) / F.lit(float(1 << 53))
        return F.struct(at.alias("at"), F.floor((at + 1) / draw).cast("long").alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state.at.cast("int"))


def with_shards(df: DataFrame, keys: list[str], shards: int, output: str = "shard") -> DataFrame:
    """Add the shard of every row; a column already called ``output`` is replaced.

    Rows with equal keys share a shard.  Nothing is shuffled.
    """
    return df.withColumn(output, jump_shard([F.col(k) for k in keys], shards))


def shard_listing(documents: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: its shard, its place there, and its shard if one more is added.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  The
    size is the UTF-8 length plus 1 (null text: 1, with the checksum of an
    empty text).  Places count from 0 without gaps in every shard.  Repeated
    rows and repeated ids get places of their own in one shard; rows without
    an id share a shard.  An empty table gives an empty listing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = with_shards(with_shards(sized, ["doc_id"], shards), ["doc_id"], shards + 1, "grown_shard")
    placed = materialize(placed.withColumn("part", F.spark_partition_id()))
    numbered = number_within(placed, ["shard"], "part", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                           F.col("slot").cast("long").alias("slot"), "grown_shard")
