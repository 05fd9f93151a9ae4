"""Data quality of the stored tables: gaps, invalid values, unknown ids and repeated rows.

Equal rows are counted together first, so every figure comes from one scan and
one shuffle of a table.  Ids are checked as counts per id, not line by line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.functions.common import percent

#: Columns whose values must be above zero.
POSITIVE = ("quantity", "total_price", "cost_price", "selling_price", "budget")
#: Tables whose ids are looked up in another table of the store.
REFERRING = ("order_lines", "carts")
REFERENCES = {"customer_id": "customers", "product_id": "products"}


def _unknown_ids(df: DataFrame, key: str, known: DataFrame) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy("store_id", key).agg(F.count(F.lit(1)).alias("n"))
            .join(known.select("store_id", key), ["store_id", key], "left_anti")
            .groupBy("store_id").agg(F.sum("n").alias("unknown")).withColumn("column_name", F.lit(key)))


def table_quality(df: DataFrame, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per store and column of one table."""
    columns = [c for c in df.columns if c != "store_id"]
    texts = {c for c, kind in df.dtypes if kind == "string"}

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c).rlike(r"(?U)^\s*$") if c in texts else F.lit(False))

    def rows_where(condition: Column, label: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).alias(label)

    counted = df.groupBy("store_id", *columns).agg(F.count(F.lit(1)).alias("_n"))
    stores = counted.groupBy("store_id").agg(
        F.sum("_n").alias("row_count"), (F.sum("_n") - F.count(F.lit(1))).alias("duplicates"),
        *[rows_where(missing(c), f"missing_{c}") for c in columns],
        *[rows_where(F.col(c) <= 0, f"invalid_{c}") for c in columns if c in POSITIVE])
    cell = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"missing_{c}").alias("missing"),
                 (F.col(f"invalid_{c}") if c in POSITIVE else F.lit(0).cast("bigint")).alias("invalid"))
        for c in columns]))
    out = stores.select("store_id", "row_count", "duplicates", cell.alias("c")).select("*", "c.*")
    if name in REFERRING:
        unknown = reduce(DataFrame.unionByName, [_unknown_ids(df, k, tables[t]) for k, t in REFERENCES.items()])
        out = out.join(unknown, ["store_id", "column_name"], "left")
    else:
        out = out.withColumn("unknown", F.lit(None).cast("bigint"))
    return out.select("store_id", F.lit(name).alias("table_name"), "column_name", "row_count", "missing",
                      percent(F.col("missing"), F.col("row_count"), 2).alias("missing_rate"),
                      (F.col("missing") < F.col("row_count")).alias("covered"), "invalid",
                      F.coalesce("unknown", F.lit(0).cast("bigint")).alias("unknown"), "duplicates")


def quality_dashboard(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_quality`` of all stored tables, given by name."""
    return reduce(DataFrame.unionByName, [table_quality(df, name, tables) for name, df in tables.items()])
