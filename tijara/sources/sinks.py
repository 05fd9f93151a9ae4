"""Writing store tables: validated replace or append of stores' rows.

Tables are Parquet datasets partitioned by ``store_id``.  Replacing uses
dynamic partition overwrite, so only the partitions of the stores present in
the new rows are rewritten and every other store's rows stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijara.session import checkpoint_root

# Columns a table must carry before it may be saved.
REQUIRED_COLUMNS = {
    "orders": ("customer_id", "product_id", "quantity", "order_date", "status"),
    "customers": ("customer_id", "customer_name"),
    "products": ("product_id", "product_name", "selling_price"),
    "campaigns": ("campaign_id", "campaign_name", "budget"),
    "carts": ("cart_id", "customer_id", "product_id"),
}
# Stored table name of each upload kind.
STORED_NAME = {"orders": "order_lines", "customers": "customers", "products": "products",
               "campaigns": "campaigns", "carts": "carts"}
UPLOAD_KIND = {v: k for k, v in STORED_NAME.items()}


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``tijara.output.dir`` or below the checkpoint folder."""
    explicit = spark.conf.get("tijara.output.dir", None)
    return explicit.rstrip("/") if explicit else f"{checkpoint_root(spark)}/tables"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so that earlier results stay readable."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def missing_required(columns, table_kind: str) -> list[str]:
    """Required columns of an upload kind ('orders', 'customers', ...) that are absent."""
    have = set(columns)
    return sorted(c for c in REQUIRED_COLUMNS[table_kind] if c not in have)


def gathered_by_store(df: DataFrame) -> DataFrame:
    """Bring each store's rows together before a write partitioned by store; large stores take several files."""
    return df.hint("rebalance", F.col("store_id"))


def save_store_table(df: DataFrame, path: str, table_kind: str, mode: str = "replace") -> None:
    """Validate the required columns, then replace or append the stores in ``df``.

    ``replace`` rewrites only the ``store_id`` partitions present in ``df``;
    ``append`` adds the rows without any de-duplication across batches.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    missing = missing_required(df.columns, table_kind)
    if missing or "store_id" not in df.columns:
        raise ValueError(f"cannot save {table_kind}: missing columns {missing or ['store_id']}")
    writer = gathered_by_store(df).write.partitionBy("store_id").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite" if mode == "replace" else "append").parquet(path)


def store_table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Which stores hold which tables, with row counts, from the data itself."""
    parts = [df.groupBy("store_id").agg(F.count(F.lit(1)).alias("row_count"))
             .select("store_id", F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STORE_TABLE_INVENTORY_SQL = """
SELECT store_id, 'order_lines' AS table_name, count(*) AS row_count FROM order_lines GROUP BY store_id
UNION ALL SELECT store_id, 'customers', count(*) FROM customers GROUP BY store_id
UNION ALL SELECT store_id, 'products', count(*) FROM products GROUP BY store_id
UNION ALL SELECT store_id, 'campaigns', count(*) FROM campaigns GROUP BY store_id
UNION ALL SELECT store_id, 'carts', count(*) FROM carts GROUP BY store_id
"""
