"""Jobs for uploaded files: parsing, classification, mapping, cleaning and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tijara.operators import upload_cleaning as uc
from tijara.sources import header_suggestions, uploads
from tijara.sources.tables import StoreTables


def parse_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.parse_upload_files(StoreTables(spark, folder).upload_lines)


def detect_table_type(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return uploads.detect_table_type(t.upload_lines, t.header_aliases)


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return uploads.map_columns(t.upload_lines, t.header_aliases)


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return uploads.validate_required(t.upload_lines, t.header_aliases)


def clean_order_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders uploads; rejected lines are written to a quarantine table."""
    from tijara.sources import sinks

    t = StoreTables(spark, folder)
    rows, rejects = uc.clean_uploads(t.upload_lines, t.header_aliases, "orders", with_rejects=True)
    rejects.write.mode("overwrite").parquet(sinks.run_folder(spark, "quarantine/orders"))
    return rows


def clean_customer_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return uc.clean_customer_uploads(t.upload_lines, t.header_aliases)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return uc.quality_report(t.upload_lines, t.header_aliases)


def suggest_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return header_suggestions.suggest_columns(t.upload_lines, t.header_aliases)
