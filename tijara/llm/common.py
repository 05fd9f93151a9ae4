"""Helpers shared by the corpus operations."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A table this long is still small enough to send to every executor (a few MB of narrow rows).
BROADCAST_ROWS = 50_000

_SPACE = re.compile(rb"[ \t-\r]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that columns added beside it cannot clash with their names."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    ``df`` should be materialized, since its rows are counted here.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def number_within(df: DataFrame, keys: list[str], part: str, order: list[str], output: str) -> DataFrame:
    """Number the rows of every key from 0 without gaps, however large a key is.

    ``part`` is a stored column that splits the rows into pieces of bounded
    size (the partition in which a row was written).  Rows are ranked inside
    (key, part); a running sum over the parts' counts gives each its start, so
    no task sees a whole key.  ``df`` must be materialized: it is read twice.
    """
    parts = df.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*[F.col(k).alias(f"_{k}") for k in (*keys, part)],
                          F.coalesce(F.sum("_n").over(by_key), F.lit(0)).alias("_start"))
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, part).orderBy(*order)))
    same = [F.col(k) == F.col(f"_{k}") for k in (*keys, part)]
    return (ranked.join(starts, same)
            .withColumn(output, F.col("_start") + F.col("_rank") - 1)
            .drop("_start", "_rank", *[f"_{k}" for k in (*keys, part)]))


def word_runs(data: bytes, overlap: int, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """Words of a text between ASCII white space, as lists of bounded size.

    Each list begins with the last ``overlap`` words of the one before, so that
    runs of ``overlap + 1`` words are seen once each, even in very long texts.
    """
    start, tail = 0, []
    while start < len(data):
        end = start + block
        if end < len(data):
            space = _SPACE.search(data, end)
            end = space.start() if space else len(data)
        words = tail + data[start:end].split()
        yield words
        tail = words[-overlap:] if overlap else []
        start = end


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int, line_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows with about ``max_bytes`` of text each.

    Every line break counts as ``line_bytes`` more.  Larger texts stand alone.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).cast(pa.int64())
    if line_bytes:
        breaks = pa.compute.fill_null(pa.compute.count_substring(texts, "\n"), 0).cast(pa.int64())
        lengths = pa.compute.add(lengths, pa.compute.multiply(breaks, line_bytes))
    lengths = lengths.to_pylist()
    start = held = 0
    for i, n in enumerate(lengths):
        if held and held + n > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)
