"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur.  Each sample
draws, for every word, two gamma variables and a uniform one from the word's
hash, turns them and the weight into a score and keeps the word with the least
score together with its quantised weight.  Two documents agree on a sample
with the probability of their generalised Jaccard similarity: the sum of the
smaller over the sum of the larger weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijara.session import materialize, ship_package

SAMPLES = 64
#: Samples are worked on in groups of this many, which bounds the memory of a batch.
GROUP = 16
SLICE_BYTES = 2 << 20

_DIGESTS = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, " \
           "near_edited double, near_next double"


def _mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of a 64-bit hash: close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(words: np.ndarray, sample: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers in (0, 1) for every word and sample, from the halves of one hash."""
    bits = _mix(words[:, None] ^ ((sample * 8 + draw + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None, :])
    unit = np.float32(2.0 ** -24)
    high = (bits >> np.uint64(40)).astype(np.float32)
    low = ((bits >> np.uint64(8)) & np.uint64(0xFFFFFF)).astype(np.float32)
    return (high + np.float32(0.5)) * unit, (low + np.float32(0.5)) * unit


def _scores(words: np.ndarray, log_weight: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Score and identity of every (word, weight) for some samples, packed so that the least one wins."""
    u1, u2 = _uniform(words, sample, 0)
    u3, u4 = _uniform(words, sample, 1)
    beta, _ = _uniform(words, sample, 2)
    r, c = -np.log(u1 * u2), -np.log(u3 * u4)  # two gamma variables of shape 2
    level = np.floor(log_weight[:, None] / r + beta)
    score = c * np.exp(-r * (level - beta) - r)
    identity = _mix(words[:, None] ^ (level.astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) >> np.uint64(32)
    return (score.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | identity


def signatures(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """One row of ``samples`` 16-bit sample identities per text; words end at white space.

    Texts without words have zeros.
    """
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    bounds = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), dtype=np.uint64, count=len(names))
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    codes = coded.indices.to_numpy().astype(np.int64)
    keep = np.array([n != b"" for n in names], dtype=bool)[codes] if len(names) else np.zeros(0, bool)
    pair, weight = np.unique(row[keep] * max(len(names), 1) + codes[keep], return_counts=True)
    row, word = np.divmod(pair, max(len(names), 1))
    kinds, index = np.unique(word * (1 << 32) + weight, return_inverse=True)
    hashes, log_weight = hashes[kinds >> 32], np.log((kinds & 0xFFFFFFFF).astype(np.float32))
    out = np.zeros((len(texts), samples), dtype=np.uint16)
    if len(row):
        starts = np.nonzero(np.diff(row, prepend=-1))[0]
        for k in range(0, samples, GROUP):
            table = _scores(hashes, log_weight, np.arange(k, min(k + GROUP, samples)))
            out[row[starts], k:k + GROUP] = np.minimum.reduceat(table[index], starts, axis=0).astype(np.uint16)
    return out


def _compare(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    """Fingerprints of texts and of their edits, from ``(doc_id, text, next text)``."""
    texts, nexts = [r[1] for r in rows], [r[2] for r in rows]
    edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, nexts)]
    # The next text of a row is mostly the text of the row after it.
    own = signatures(texts + edited + [n for i, n in enumerate(nexts) if i + 1 == len(rows) or n is not texts[i + 1]])
    plain, changed, extra = own[:len(rows)], own[len(rows):2 * len(rows)], iter(own[2 * len(rows):])
    after = np.array([next(extra) if i + 1 == len(rows) or n is not texts[i + 1] else plain[i + 1]
                      for i, n in enumerate(nexts)])
    packed = lambda m: pa.array([x.tobytes() for x in m.astype(">u2")], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in edited], pa.binary()),
         packed(plain), packed(changed),
         pa.array((plain == changed).mean(axis=1)), pa.array((plain == after).mean(axis=1))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _compare_all(rows: Iterator[tuple[int | None, str, str]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for r in rows:
        held.append(r)
        size += len(r[1])
        if size > SLICE_BYTES:
            yield _compare(held)
            held, size = [], 0
    if held:
        yield _compare(held)


def with_fingerprint(documents: DataFrame, output: str = "fingerprint", samples: int = SAMPLES) -> DataFrame:
    """Add the fingerprint of ``text`` as a string of four hexadecimal digits per sample.

    Null texts count as empty.  Equal texts have equal fingerprints, and the
    share of equal samples estimates how similar two documents are.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def sample(texts: pa.Array) -> pa.Array:
        values, out = pc.fill_null(texts, "").to_pylist(), []
        for i in range(0, len(values), 500):
            out += [x.tobytes().hex() for x in signatures(values[i:i + 500], samples).astype(">u2")]
        return pa.array(out, pa.string())

    return documents.withColumn(output, sample("text"))


def edit_report(documents: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each document against its edited text and its neighbour.

    The edit replaces the last third of the text by as many characters from the
    start of the next document in descending ``doc_id`` order; after the last
    comes the first.  ``documents`` has ``doc_id`` and ``text``; other columns
    are ignored and null texts are empty.  Rows with equal ids follow each other
    in an order set by their text; rows without an id come last.  A table of one
    row is its own neighbour.

    The texts are range-partitioned once.  A partition's last document has its
    neighbour in the next partition; those few rows are compared afterwards.
    """
    spark = documents.sparkSession
    ship_package(spark)
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(parts, *order).sortWithinPartitions(*order))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ends = TaskContext.get().partitionId(), {}

        def rows() -> Iterator[tuple[int | None, str, str]]:
            held = None
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    if held:
                        yield (*held, text)
                    else:
                        ends["first"] = text
                    held = doc_id, text
            ends["last"] = held

        fields = [pa.field("part", pa.int32()), pa.field("first_text", pa.string()), pa.field("last_text", pa.string())]
        for out in _compare_all(rows()):
            yield pa.RecordBatch.from_arrays(
                [*out.columns, *[pa.nulls(len(out), f.type) for f in fields]], schema=pa.schema([*out.schema, *fields]))
        if ends["last"]:
            row = {"doc_id": ends["last"][0], "part": part, "first_text": ends["first"], "last_text": ends["last"][1]}
            schema = pa.schema([*_compare([(None, "", "")]).schema, *fields])
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    done = materialize(ordered.mapInArrow(compare, _DIGESTS + ", part int, first_text string, last_text string"))
    inner = done.where("part is null").drop("part", "first_text", "last_text")

    ends = done.where("part is not null")
    lone = Window.orderBy("part")  # one narrow row per partition
    after = ends.select("part").withColumn("next_part", F.coalesce(
        F.lead("part").over(lone), F.min("part").over(Window.partitionBy())))
    firsts = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    pairs = (ends.select("doc_id", "part", "last_text").join(after, "part").join(firsts, "next_part")
             .select("doc_id", F.col("last_text").alias("text"), "next_text"))

    def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_all(r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))

    found = inner.unionByName(pairs.mapInArrow(compare_ends, _DIGESTS))
    spelled = ("edited_sha256", "fingerprint", "edited_fingerprint")
    return found.withColumns({c: F.lower(F.hex(c)) for c in spelled})
