"""The corpus operations as jobs of ``(spark, folder)`` with their usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tijara.llm import (
    fingerprints, html_extraction, language_id, license_scan, line_quality, packing, repeated_text, sharding, simhash,
    source_mixing, target_sampling, term_divergence, topk_search,
)
from tijara.llm.common import read_table

#: Embedding components become whole numbers of this fraction.
SCALE = 64


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth one, against all others."""
    rows = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), topk_search.whole_components(F.col("embedding"), SCALE).alias("vector"))
    found = topk_search.top_k(rows, rows.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language_id.language_report(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.edit_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packing_listing(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    return html_extraction.page_texts(read_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_listing(read_table(spark, folder, "documents"), 16)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicate_classes(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_text.repeat_report(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return source_mixing.mixing_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return line_quality.quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return term_divergence.source_divergence(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.license_scan(read_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    return target_sampling.resample_to_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
