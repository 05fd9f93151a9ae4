"""Uploads kept as versions of their table, and merged into one row per id.

CSV files and spreadsheet workbooks are read alike: a workbook's first sheet
becomes upload lines under ``<path>#<id>.csv``, and of workbooks with one path
the latest counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tijara.operators import upload_cleaning as uc
from tijara.plans.ingest import UPLOAD_KINDS, uploaded_at
from tijara.plans.workbook_orders import priced_workbook_orders, workbook_lines, workbook_of
from tijara.session import materialize
from tijara.sources import sinks, uploads, versions
from tijara.sources.tables import StoreTables, read_table

#: Tables that hold one row per id, with the id's column.
ID_COLUMNS = {"customers": "customer_id", "products": "product_id", "campaigns": "campaign_id"}


class Uploads(NamedTuple):
    lines: DataFrame
    aliases: DataFrame
    catalog: DataFrame
    failed: DataFrame


def uploaded_path(path: str | Column) -> Column:
    """The path as uploaded, without what marks the lines of a workbook."""
    return F.regexp_replace(path, r"#[0-9]+\.csv$", "")


def read_uploads(spark: SparkSession, folder: str) -> Uploads:
    """All upload lines, the valid files with their mapping, and every file that failed with its error."""
    t = StoreTables(spark, folder)
    books = read_table(spark, folder, "workbooks")
    latest = books.groupBy("file_path").agg(F.max("workbook_id").alias("workbook_id"))
    decoded = materialize(workbook_lines(books.join(latest, ["file_path", "workbook_id"], "left_semi")))
    lines = t.upload_lines.select("file_path", "line_no", "line").unionByName(
        decoded.where("error IS NULL").select("file_path", F.col("line_no").cast("long").alias("line_no"), "line"))
    lacking = F.concat(F.lit("missing required columns: "), F.array_join("missing", ", "))
    failed = (decoded.where("error IS NOT NULL").select("file_path", "error")
              .unionByName(uploads.validate_required(lines, t.header_aliases).where("NOT valid").select("file_path", lacking.alias("error")))
              .unionByName(uploads.detect_table_type(lines, t.header_aliases).where("NOT accepted").select("file_path", "error")))
    return Uploads(lines, t.header_aliases, materialize(uc.file_catalog(lines, t.header_aliases)),
                   failed.withColumn("file_path", uploaded_path("file_path")))


def versioned_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Save every upload as a version of its store's table and list the versions."""
    up = read_uploads(spark, folder)
    warehouse = sinks.run_folder(spark, "versions")
    is_book = workbook_of(F.col("file_path")).isNotNull()
    rows = {kind: uc.clean_uploads(up.lines, up.aliases, kind, catalog=up.catalog) for kind in UPLOAD_KINDS if kind != "orders"}
    book_orders, _ = priced_workbook_orders(up.lines, up.aliases, up.catalog.where(is_book))
    orders = uc.clean_uploads(up.lines, up.aliases, "orders", catalog=up.catalog.where(~is_book))
    rows["orders"] = orders.unionByName(book_orders.drop("price_source")).withColumn("uploaded_at", uploaded_at(uploaded_path("file_path")))
    files = up.catalog.select(uploaded_path("file_path").alias("file_path"), uploads.store_of(F.col("file_path")).alias("store_id"), "table_name")
    saved = versions.save_versions(
        files, {kind: lines.withColumn("file_path", uploaded_path("file_path")) for kind, lines in rows.items()}, warehouse)
    up.failed.write.parquet(f"{warehouse}/failed")
    return versions.current_versions(saved).drop("run")


def latest_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Every row with the file and line that win its id, the latest ones; none for rows without an id.

    ``rows`` may hold stored rows beside a new batch: both keep where they came from.
    """
    keys = ["store_id", id_column]
    winners = (rows.where(F.col(id_column).isNotNull()).groupBy(*keys)
               .agg(F.max(F.struct("file_path", "line_no")).alias("_kept")))
    return (rows.join(winners, keys, "left")
            .withColumns({"kept_file": F.col("_kept.file_path"), "kept_line": F.col("_kept.line_no")}).drop("_kept"))


def merge_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge uploaded customers, products and campaigns into one stored row per store and id.

    The run's folder gets the merged tables, ``quarantine`` (lines that lost or
    lack an id, with file and line) and ``failed`` (files and their errors).
    """
    up = read_uploads(spark, folder)
    run = sinks.run_folder(spark, "merged")
    wins = F.struct("file_path", "line_no") == F.struct("kept_file", "kept_line")
    outcome = F.when(F.col("kept_file").isNull(), "rejected").when(wins, "stored").otherwise("replaced")
    listings = None
    for kind, id_column in ID_COLUMNS.items():
        rows = uc.clean_uploads(up.lines, up.aliases, kind, catalog=up.catalog).withColumn("file_path", uploaded_path("file_path"))
        judged = materialize(latest_by_id(rows, id_column).withColumn("outcome", outcome))
        sinks.save_store_table(judged.where("outcome = 'stored'").drop("outcome", "kept_file", "kept_line"), f"{run}/{kind}", kind)
        listing = judged.select("file_path", "line_no", "store_id", F.lit(kind).alias("table_name"), F.col(id_column).alias("id"),
                                "outcome", "kept_file", "kept_line")
        listings = listing if listings is None else listings.unionByName(listing)
    listings.where("outcome <> 'stored'").write.parquet(f"{run}/quarantine")
    up.failed.write.parquet(f"{run}/failed")
    return listings


