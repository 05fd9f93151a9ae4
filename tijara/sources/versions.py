"""Store tables that keep every uploaded version.

A run writes its rows to folders of its own and then adds one file to the
table's manifest, which names for every upload the store, the version and the
run that holds it.  Readers go by the manifest, so they see the tables as they
were before or after a run, never a mix, and an upload without valid lines
leaves an empty table.  Nothing is overwritten: a run that breaks off leaves
rows that no manifest names.  One writer at a time adds to a warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tijara.functions.common import broadcast_if_small
from tijara.session import materialize
from tijara.sources.sinks import STORED_NAME, gathered_by_store
from tijara.sources.tables import SCHEMAS

MANIFEST = "store_id string, table_name string, version int, file_path string, row_count bigint, run string"


def read_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every version of every store's tables."""
    try:
        return spark.read.schema(MANIFEST).parquet(f"{warehouse}/manifest")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST)


def save_versions(files: DataFrame, rows: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Save each file as the next version of its store's table; the new manifest rows.

    ``files`` has one row per upload (file_path, store_id, table_name), ``rows`` the
    cleaned lines by table name with their file_path and store_id.  Files of one
    store and table follow in the order of their paths, which begin with the date.
    """
    spark, run = files.sparkSession, uuid.uuid4().hex
    last = (read_manifest(spark, warehouse).groupBy("store_id", "table_name").agg(F.max("version").alias("last")))
    order = Window.partitionBy("store_id", "table_name").orderBy("file_path")
    numbered = materialize(files.join(last, ["store_id", "table_name"], "left").select(
        "store_id", "table_name", (F.coalesce("last", F.lit(0)) + F.row_number().over(order)).cast("int").alias("version"), "file_path"))
    by_file = broadcast_if_small(numbered.select("file_path", "version"))
    counts = []
    for name, lines in rows.items():
        path = f"{warehouse}/{STORED_NAME[name]}/run={run}"
        gathered_by_store(lines.join(by_file, "file_path")).write.partitionBy("store_id").parquet(path)
        saved = spark.read.schema("file_path string").parquet(path)
        counts.append(saved.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count")))
    counted = counts[0]
    for part in counts[1:]:
        counted = counted.unionByName(part)
    new = materialize(numbered.join(counted, "file_path", "left").select(
        "store_id", "table_name", "version", "file_path", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(run).alias("run")))
    new.coalesce(1).write.mode("append").parquet(f"{warehouse}/manifest")  # one file: readers see all of it or nothing
    return new


def current_versions(manifest: DataFrame) -> DataFrame:
    """Mark the highest version of each store's table as ``is_current``."""
    newest = F.max("version").over(Window.partitionBy("store_id", "table_name"))
    return manifest.withColumn("is_current", F.col("version") == newest)


def read_versions(spark: SparkSession, warehouse: str, table_name: str, chosen: DataFrame | None = None) -> DataFrame:
    """Rows of one table for all stores, each in its current version or in that of ``chosen`` (store_id, version)."""
    manifest = read_manifest(spark, warehouse).where(F.col("table_name") == table_name)
    if chosen is None:
        picked = current_versions(manifest).where("is_current")
    else:
        picked = manifest.join(chosen.select("store_id", "version"), ["store_id", "version"], "left_semi")
    keys = ["run", "store_id", "version"]
    stored = SCHEMAS[STORED_NAME[table_name]]
    try:
        rows = spark.read.schema(f"{stored}, version int, run string").parquet(f"{warehouse}/{STORED_NAME[table_name]}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], stored)
    return rows.join(broadcast_if_small(materialize(picked.select(*keys))), keys, "left_semi").drop("run", "version")
