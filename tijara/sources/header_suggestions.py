"""Columns for upload headers that match no known spelling, such as misspelt ones.

A header is compared with the known spellings of its file's table by the pairs
of neighbouring characters they share.  Within a file the best match is settled
first, so no column is suggested twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.functions.common import broadcast_if_small, round_half_even
from tijara.session import materialize
from tijara.sources.uploads import detect_table_type, map_columns, normalise_header

LEAST_SCORE = 0.5


def character_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring characters; other characters than letters and digits count as one space."""
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(plain) - 1), lambda i: F.substring(plain, i, F.lit(2))))


def _settle(matches: Column) -> Column:
    """Walk the matches from best to worst, keeping those whose header and column are both still free."""
    start = F.array().cast("array<struct<position:int,column_name:string,score:double>>")

    def step(kept: Column, match: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["position"] == match["position"]) | (k["column_name"] == match["column_name"]))
        chosen = F.struct(match["position"].alias("position"), match["column_name"].alias("column_name"), (-match["loss"]).alias("score"))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(chosen)))

    return F.aggregate(F.array_sort(matches), start, step)


def suggest_columns(upload_lines: DataFrame, header_aliases: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """A free column of the file's table, with its score, for every header that no alias matches."""
    tables = detect_table_type(upload_lines, header_aliases).where("accepted").select("file_path", "table_name")
    mapped = materialize(map_columns(upload_lines, header_aliases).join(tables, "file_path"))
    aliases = materialize(header_aliases.select("table_name", "column_name", normalise_header(F.col("alias")).alias("key"),
                                                character_pairs(F.col("alias")).alias("own")).distinct())
    known = broadcast_if_small(aliases.select("table_name", "key").distinct())
    open_ones = (mapped.withColumn("key", normalise_header(F.col("header"))).join(known, ["table_name", "key"], "left_anti")
                 .select("file_path", "position", "header", "table_name", character_pairs(F.col("header")).alias("pairs")))
    used = mapped.where("column_name IS NOT NULL").groupBy("file_path").agg(F.collect_set("column_name").alias("used"))
    total = F.size("pairs") + F.size("own")
    scored = (open_ones.join(broadcast_if_small(aliases), "table_name").join(used, "file_path", "left")
              .where(F.coalesce(~F.array_contains("used", F.col("column_name")), F.lit(True)))
              .groupBy("file_path", "position", "column_name")
              .agg(F.max(2.0 * F.size(F.array_intersect("pairs", "own")) / total).alias("score")).where(F.col("score") >= least))
    # A loss sorts the best match first, then the lowest position and the smallest column.
    settled = (scored.groupBy("file_path").agg(F.collect_list(F.struct((-F.col("score")).alias("loss"), "position", "column_name")).alias("m"))
               .select("file_path", F.inline(_settle(F.col("m")))))
    return (open_ones.join(settled, ["file_path", "position"], "left")
            .select("file_path", "position", "header", "column_name", round_half_even(F.col("score"), 3).alias("score")))
