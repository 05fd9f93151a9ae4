"""Canonical store tables and how to load them from a folder of Parquet data.

Each table is a Parquet dataset ``<folder>/<name>.parquet`` (a single file or
a directory, optionally partitioned by ``store_id``).  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of each query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ("order_lines", "customers", "products", "campaigns", "carts")

# Column order of each store table as stored.
ORDER_LINE_COLUMNS = ("order_id", "store_id", "customer_id", "product_id", "quantity", "order_date",
                      "order_time", "visitors", "status", "total_price", "uploaded_at")
CUSTOMER_COLUMNS = ("customer_id", "store_id", "customer_name", "city", "gender", "registration_date")

SCHEMAS = {
    "order_lines": "order_id bigint, store_id string, customer_id bigint, product_id bigint, "
                   "quantity double, order_date date, order_time string, visitors bigint, "
                   "status string, total_price decimal(18,2), uploaded_at timestamp",
    "customers": "customer_id bigint, store_id string, customer_name string, city string, "
                 "gender string, registration_date date",
    "products": "product_id bigint, store_id string, product_name string, category string, "
                "cost_price decimal(18,2), selling_price decimal(18,2), stock_quantity bigint",
    "campaigns": "campaign_id bigint, store_id string, campaign_name string, platform string, "
                 "budget decimal(18,2), clicks bigint, start_date date, end_date date, "
                 "conversions bigint, campaign_revenue decimal(18,2), roi double",
    "carts": "cart_id bigint, store_id string, customer_id bigint, product_id bigint, "
             "quantity double, cart_date date, status string, total_orders bigint",
    "upload_lines": "file_path string, line_no bigint, line string",
    "knowledge": "doc_id bigint, text string, lang string",
    "questions": "question_id bigint, store_id string, lang string, question string, "
                 "expected_category string",
    "chat_messages": "conv_id bigint, turn bigint, role string, text string, sent_at timestamp, "
                     "store_id string",
    "grade_bands": "band_id bigint, metric string, grade string, lo double, hi double, "
                   "lo_inclusive boolean, hi_inclusive boolean",
    "header_aliases": "alias string, table_name string, column_name string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; Parquet carries its own schema."""
    return spark.read.parquet(table_path(folder, name))


class StoreTables:
    """Lazy access to the tables of one folder: ``StoreTables(spark, path).order_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._read("campaigns")

    @cached_property
    def carts(self) -> DataFrame:
        return self._read("carts")

    @cached_property
    def upload_lines(self) -> DataFrame:
        return self._read("upload_lines")

    @cached_property
    def header_aliases(self) -> DataFrame:
        return self._read("header_aliases")

    @cached_property
    def knowledge(self) -> DataFrame:
        return self._read("knowledge")

    @cached_property
    def questions(self) -> DataFrame:
        return self._read("questions")

    @cached_property
    def chat_messages(self) -> DataFrame:
        return self._read("chat_messages")

    @cached_property
    def grade_bands(self) -> DataFrame:
        return self._read("grade_bands")


def load_store(spark: SparkSession, folder: str, store_id: str,
               tables: tuple[str, ...] = STORE_TABLES) -> dict[str, DataFrame]:
    """The tables of one store.  The store filter is pushed into each scan, and
    prunes whole partitions when a table is partitioned by ``store_id``."""
    from pyspark.sql import functions as F
    return {name: read_table(spark, folder, name).where(F.col("store_id") == store_id) for name in tables}


# Short column names that stores use for canonical columns, per table.
COLUMN_ALIASES = {
    "products": {"name": "product_name", "price": "selling_price", "stock": "stock_quantity"},
    "customers": {"name": "customer_name"},
    "campaigns": {"name": "campaign_name"},
}


def resolve_aliases(df: DataFrame, table: str) -> DataFrame:
    """Rename alias columns (such as ``price``) to their canonical names, once at load.

    A canonical column that is already present wins over its alias.
    """
    renames = {a: c for a, c in COLUMN_ALIASES.get(table, {}).items()
               if a in df.columns and c not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df
