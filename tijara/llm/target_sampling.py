"""Draw documents so that their words are distributed like those of a target corpus.

Runs of words are hashed into buckets.  An array holds for every bucket how much
likelier the target makes it; a document's weight is the sum over its words.
With Gumbel noise added, the documents with the highest scores are a sample
without replacement in proportion to the exponential of the weight.  A
distributed radix sort ranks them.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijara.llm.common import text_slices, word_runs
from tijara.llm.radix_ranks import with_rank
from tijara.session import materialize, ship_package

BUCKETS = 10_000
SLICE_BYTES = 1 << 24

#: Letters A to Z become lower case, ASCII characters other than letters and digits end a word.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def _runs(text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per piece of a text the number of its words and the bucket of every run of 1 to ``longest`` words."""
    seen = 0
    for words in word_runs(text.translate(_FOLD), longest - 1):
        old = min(longest - 1, seen)
        for n in range(1, longest + 1):
            fresh = words[max(0, old - n + 1):]
            runs = fresh if n == 1 else map(b" ".join, zip(*[fresh[i:] for i in range(n)]))
            buckets = np.fromiter(map(zlib.crc32, runs), np.int64) % BUCKETS
            yield (len(fresh) if n == 1 else 0), buckets
        seen += len(words) - old


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """Occurrences of every bucket in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                for text in part["text"].drop_null().cast(pa.binary()).to_pylist():
                    for _, buckets in _runs(text, longest):
                        total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=object)
    for r in found.collect():  # at most BUCKETS rows
        counts[r.bucket] = r.n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the log of its smoothed share in the target over that in the corpus, in whole thousandths."""
    own_total, target_total = sum(own) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log(((t + 1) * own_total) / ((s + 1) * target_total))) for s, t in zip(own, target)],
                    dtype=np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def scored(documents: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, rows = part["doc_id"].to_pylist(), []
                for doc_id, text in zip(ids, part["text"].cast(pa.binary()).to_pylist()):
                    words = features = weight = 0
                    for n, buckets in _runs(text or b"", longest):
                        words, features, weight = words + n, features + len(buckets), weight + int(gains[buckets].sum())
                    rows.append((words, features, weight, weight + _noise(doc_id, seed)))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), *[pa.array(c, pa.int64()) for c in zip(*rows)]],
                                                 ["doc_id", "n_words", "n_features", "weight", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample_to_target(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                       longest: int = 1, seed: int = 2024) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored.  ``percent`` of the documents with at least
    ``least_words`` words are drawn, the rest have no rank.  Features are runs of 1
    to ``longest`` words.  Null and empty texts have no features and weight 0;
    long texts are read in blocks.  Ties go to the smaller id, a missing id
    comes last; repeated rows are drawn each on its own.  Empty tables give no
    rows, or weights towards an even distribution if only ``target`` is empty.
    """
    ship_package(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    rows = materialize(scored(documents, gains, longest, seed))
    fit = rows.where(F.col("n_words") >= least_words)
    drawn = fit.count() * percent // 100
    keyed = fit.select("doc_id", "n_features", "weight", "score", F.bitwise_not("score").alias("falling"),
                       F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"))
    ranked = with_rank(keyed, ["falling", "id"], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(rows.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))))
