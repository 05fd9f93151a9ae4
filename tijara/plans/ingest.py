"""The whole upload job, and saving store tables.

``ingest_uploads`` reads every uploaded file, classifies and maps it, cleans
each table kind with the upload recipe, validates the required columns and
replaces (or appends) the affected stores' rows of each store table.  Files
of one kind in a batch are unioned, not written over one another; orders
files without a price column are priced from the batch's products files.
The result is a manifest with one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijara.functions.common import MONEY
from tijara.functions.pricing import product_prices
from tijara.operators import upload_cleaning as uc
from tijara.plans.workbook_orders import UNIT_PRICES, with_unit_prices
from tijara.sources import sinks, uploads
from tijara.session import materialize
from tijara.sources.tables import STORE_TABLES, StoreTables, read_table

UPLOAD_KINDS = ("orders", "customers", "products", "campaigns", "carts")


def uploaded_at(path) -> F.Column:
    """Upload date from the file name (``<date>_<kind>_<n>.<ext>``) as a timestamp."""
    return F.to_timestamp(F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})_[^/]*$", 1), "yyyy-MM-dd")


def price_from_batch(orders: DataFrame, products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill total_price of orders files that have no total from one unit price each.

    ``catalog`` has the files' mappings with their unit prices.  A file's own
    ``price`` column comes first, then its ``selling_price``, then the selling price
    of the same store's products uploaded in the batch (the largest among repeated
    product ids); without any it stays null.  Files that carry total_price keep
    their values, nulls included.
    """
    has = lambda c: F.map_contains_key("mapping", c)
    source = F.when(has("total_price"), "total")
    for name in UNIT_PRICES:
        source = source.when(has(name), name)
    sources = catalog.select("file_path", source.otherwise("listed").alias("source"))
    prices = product_prices(products.select("store_id", "product_id", "selling_price"))
    unit = (F.when(F.col("source") == "price", F.col("price")).when(F.col("source") == "selling_price", F.col("selling_price"))
            .otherwise(F.col("listed")))
    derived = (F.col("quantity").cast("decimal(18,3)") * unit).cast(MONEY)
    return (orders.join(sources, "file_path", "left").join(prices.withColumnRenamed("selling_price", "listed"), ["store_id", "product_id"], "left")
            .withColumn("total_price", F.when(F.coalesce(F.col("source"), F.lit("total")) == "total", F.col("total_price")).otherwise(derived))
            .drop("source", "listed", *UNIT_PRICES))


def save_uploads(upload_lines: DataFrame, header_aliases: DataFrame, catalog: DataFrame, warehouse: str,
                 mode: str = "replace") -> DataFrame:
    """Clean the files of ``catalog`` by their mapping and save them under ``warehouse``; rows saved per file."""
    cleaned = {kind: uc.clean_uploads(upload_lines, header_aliases, kind, catalog=catalog) for kind in UPLOAD_KINDS}
    orders = materialize(with_unit_prices(upload_lines, catalog))
    cleaned["orders"] = (price_from_batch(uc.clean_uploads(upload_lines, header_aliases, "unit_priced_orders", catalog=orders),
                                          cleaned["products"], orders)
                         .withColumn("uploaded_at", uploaded_at(F.col("file_path"))))
    saved = None
    for kind in UPLOAD_KINDS:
        rows = cleaned[kind]
        table = sinks.STORED_NAME[kind]
        sinks.save_store_table(rows.drop("file_path", "line_no"), f"{warehouse}/{table}", kind, mode)
        counts = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_saved"))
        saved = counts if saved is None else saved.unionByName(counts)
    return saved


def ingest_uploads(upload_lines: DataFrame, header_aliases: DataFrame, warehouse: str,
                   mode: str = "replace") -> DataFrame:
    """Clean and save all uploads under ``warehouse``; return a per-file manifest."""
    detected = uploads.detect_table_type(upload_lines, header_aliases)
    checks = uploads.validate_required(upload_lines, header_aliases)
    catalog = materialize(uc.file_catalog(upload_lines, header_aliases))
    saved = save_uploads(upload_lines, header_aliases, catalog, warehouse, mode)
    lines = (upload_lines.where(F.col("line_no") >= 2).groupBy("file_path")
             .agg(F.count(F.lit(1)).alias("data_lines")))
    return (detected.join(checks.select("file_path", "missing", "valid"), "file_path", "left")
            .join(lines, "file_path", "left").join(saved, "file_path", "left")
            .select("file_path", uploads.store_of(F.col("file_path")).alias("store_id"), "accepted",
                    "table_name", "missing", F.coalesce("valid", F.lit(False)).alias("valid"),
                    F.coalesce("data_lines", F.lit(0).cast("bigint")).alias("data_lines"),
                    F.coalesce("rows_saved", F.lit(0).cast("bigint")).alias("rows_saved"),
                    (F.coalesce("valid", F.lit(False)) & F.col("accepted")).alias("success"),
                    F.coalesce(F.col("error"),
                               F.when(F.col("accepted") & (uploads.extension(F.col("file_path")) != "csv"),
                                      F.lit("workbook files are read by read_workbooks"))
                               .when(~F.coalesce("valid", F.lit(False)),
                                     F.concat(F.lit("missing required columns: "),
                                              F.array_join("missing", ", ")))).alias("error")))


def ingest_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return ingest_uploads(t.upload_lines, t.header_aliases, sinks.run_folder(spark, "ingested"))


def remap_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Map upload headers by the shops' corrections, then clean and save the files that became valid."""
    t = StoreTables(spark, folder)
    mapping = materialize(uploads.correct_mapping(t.upload_lines, t.header_aliases,
                                                  read_table(spark, folder, "mapping_corrections")))
    files = mapping.where("valid").select("file_path", "table_name").distinct()
    catalog = materialize(files.join(uc.field_indexes(mapping), "file_path"))
    save_uploads(t.upload_lines, t.header_aliases, catalog, sinks.run_folder(spark, "remapped"))
    return mapping.select("file_path", "position", "header", "column_name", "corrected", "valid")


def save_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and save the five store tables into a store-partitioned warehouse.

    Each table replaces only the partitions of the stores it holds; the
    inventory of the saved tables is returned.
    """
    warehouse = sinks.run_folder(spark, "warehouse")
    for table in STORE_TABLES:
        sinks.save_store_table(read_table(spark, folder, table), f"{warehouse}/{table}",
                               sinks.UPLOAD_KIND[table], mode="replace")
    return sinks.store_table_inventory({
        t: spark.read.schema(read_table(spark, folder, t).schema).parquet(f"{warehouse}/{t}") for t in STORE_TABLES})
