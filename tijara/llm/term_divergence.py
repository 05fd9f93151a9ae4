"""How far the word use of a language's sources lies apart, from two passes over the corpus.

The first pass finds the terms that enough documents of a language hold,
exactly.  The most frequent of them are put into minimal perfect hashes, built
in shards on the executors and sent to every worker.  The second pass counts
occurrences in dense arrays, one slot a term, for each language and source.
What is sent has a fixed bound (``SENT_TERMS`` terms of ``SENT_BYTES`` bytes):
terms beyond it, which are the rare ones, are counted through a shuffle.

Shares are whole billionths, so all figures are exact and reruns agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tijara.llm.common import broadcast_if_small, text_slices, word_runs
from tijara.llm.perfect_hash import PerfectHash, Vocabulary, shard_of
from tijara.session import materialize, ship_package

#: Terms sent to the workers, and the longest of them.
SENT_TERMS, SENT_BYTES = 1 << 19, 64
SHARD_TERMS = 1 << 15
#: Text read at once, terms held before they are handed on, and dense slots of one task.
SLICE_BYTES, HELD_TERMS, DENSE_SLOTS = 1 << 24, 1 << 17, 1 << 22
#: Terms, and terms times sources, that are compared at once.
BLOCK_TERMS, BLOCK_CELLS = 1 << 12, 1 << 21
UNIT = 1_000_000_000

#: Letters A to Z become lower case, ASCII characters other than letters end a term.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, str, bytes]]]:
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            yield list(zip(part["lang"].to_pylist(), part["source"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()))


def _batch(columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    strings = {"lang", "source", "term"}
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary() if k == "term" else None).cast(pa.string() if k in strings else pa.int64())
                                       for k, v in columns.items()})


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, term, documents), summed over the task as far as memory allows."""
    held: dict[str, Counter] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield _batch({"lang": [lang] * len(counts), "term": list(counts), "documents": list(counts.values())})
        held.clear()

    for rows in _rows(batches):
        for lang, _, text in rows:
            terms: set[bytes] = set()
            for words in word_runs(text.translate(_FOLD), 0):
                terms.update(words)
            held.setdefault(lang, Counter()).update(terms)
            if sum(map(len, held.values())) > HELD_TERMS:
                yield from hand_on()
    yield from hand_on()


def frequent_terms(documents: DataFrame, least: int) -> DataFrame:
    """(lang, term, documents) of the terms that at least ``least`` documents of a language hold."""
    ship_package(documents.sparkSession)
    return (documents.select("lang", "source", "text")
            .mapInArrow(_document_counts, "lang string, term string, documents long")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least))


def _vocabularies(kept: DataFrame) -> tuple[dict[str, Vocabulary], bool]:
    """The most frequent terms as perfect hashes by language, and whether any term is left out.

    Terms are ranked by the magnitude of their frequency, which needs 64 counts
    instead of an order of all terms.
    """
    magnitude = F.floor(F.log2("documents")).cast("int")
    short = F.octet_length("term") <= SENT_BYTES
    sizes = kept.groupBy(magnitude.alias("m"), short.alias("short")).count().collect()
    total, lowest = 0, 64
    for r in sorted((r for r in sizes if r["short"]), key=lambda r: -r["m"]):
        total += r["count"]
        if total > SENT_TERMS:
            break
        lowest = r["m"]
    sent = kept.where(short & (magnitude >= lowest)).select("lang", "term")
    shards = sent.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).cast("int").alias("shards"))

    @F.arrow_udf("int")
    def home(terms: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([shard_of(t, n) for t, n in zip(terms.cast(pa.binary()).to_pylist(), counts.to_pylist())], pa.int32())

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        built = PerfectHash(sorted(t.encode() for t in rows["term"]))
        return pd.DataFrame({"lang": rows["lang"][:1], "shard": rows["shard"][:1], "seed": built.seed,
                             "slots": [[s.tobytes() for s in built.slots]], "terms": [list(built.terms)]})

    found: dict[str, dict[int, PerfectHash]] = {}
    built = (sent.join(broadcast_if_small(shards), "lang").withColumn("shard", home("term", "shards"))
             .groupBy("lang", "shard").applyInPandas(build, "lang string, shard int, seed int, slots array<binary>, terms array<binary>"))
    counts = {r.lang: r.shards for r in shards.collect()}
    for r in built.collect():  # at most SENT_TERMS terms
        shard = PerfectHash([])
        shard.seed, shard.slots = r.seed, [np.frombuffer(bytes(s), np.int32) for s in r.slots]
        shard.terms = np.empty(len(r.terms), dtype=object)
        shard.terms[:] = [bytes(t) for t in r.terms]
        found.setdefault(r.lang, {})[r.shard] = shard
    empty = PerfectHash([])
    complete = sum(len(s) for shards in found.values() for s in shards.values()) == sum(r["count"] for r in sizes)
    return {lang: Vocabulary([s.get(i, empty) for i in range(counts[lang])]) for lang, s in found.items()}, complete


def group_counts(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, term, n) of the kept terms, and a row without term for every group of documents."""
    vocabularies, complete = _vocabularies(kept)
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, dense, free = shared.value, {}, DENSE_SLOTS
        empty = Vocabulary([PerfectHash([])])

        def listing(lang, source, terms, n):
            return _batch({"lang": [lang] * len(terms), "source": [source] * len(terms), "term": terms, "n": n})

        for rows in _rows(batches):
            groups: dict[tuple[str, str], Counter] = {}
            for lang, source, text in rows:
                counts = groups.setdefault((lang, source), Counter())
                for words in word_runs(text.translate(_FOLD), 0):
                    counts.update(words)
            for (lang, source), counts in groups.items():
                terms, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                vocabulary = known.get(lang, empty)
                slots = vocabulary.find(terms)
                hit = np.flatnonzero(slots >= 0)
                if (lang, source) not in dense:
                    yield listing(lang, source, [None], [0])
                    if len(vocabulary) <= free:
                        dense[lang, source] = np.zeros(len(vocabulary), np.int64)
                        free -= len(vocabulary)
                if (lang, source) in dense:
                    dense[lang, source][slots[hit]] += n[hit]
                else:
                    yield listing(lang, source, [terms[i] for i in hit], n[hit])
                if not complete:
                    rest = np.flatnonzero(slots < 0)
                    yield listing(lang, source, [terms[i] for i in rest], n[rest])
        for (lang, source), counts in dense.items():
            used = np.flatnonzero(counts)
            yield listing(lang, source, known.get(lang, empty).terms_at(used), counts[used])

    counted = (documents.select("lang", "source", "text").mapInArrow(recount, "lang string, source string, term string, n long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))
    if complete:
        return counted
    counted = materialize(counted)  # read twice
    rare = counted.where("term IS NOT NULL").join(kept.select("lang", "term"), ["lang", "term"], "left_semi")
    return rare.select(*counted.columns).unionByName(counted.where("term IS NULL"))


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * terms))``, by long division so that nothing overflows."""
    whole = total + 2 * terms
    share, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Sums over a block of terms for every pair of sources, and each source's ``top`` terms of the block."""
    groups = rows[rows["term"].isna()].sort_values("source")
    sources, total = groups["source"].to_numpy(), groups["total"].to_numpy()
    found = rows[rows["term"].notna()]
    column, terms = pd.factorize(found["term"], sort=True)
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[pd.Index(sources).get_indexer(found["source"]), column] = found["n"]
    kept = int(groups["terms"].iloc[0])
    out = []
    if kept:
        p = shares(counts, total[:, None], kept)
        q = shares(counts.sum(axis=0), np.int64(groups["lang_total"].iloc[0]), kept)
    for i, source in enumerate(sources):
        apart = _distance(p, p[i]).sum(axis=1) if kept else np.zeros(len(sources), np.int64)
        out.append(pd.DataFrame({"source": source, "part": "pair", "item": sources, "value": apart}).drop(index=i))
        if kept:
            high = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            value = _distance(p[i, high], q[high])
            first = np.argsort(-value, kind="stable")[:top]  # terms are in order
            out.append(pd.DataFrame({"source": source, "part": "term", "item": terms[high[first]], "value": value[first]}))
    found = pd.concat(out)
    found.insert(0, "lang", rows["lang"].iloc[0])
    return found


def source_divergence(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    ``documents`` has ``text``, ``lang`` and ``source``, null read as empty;
    other columns are ignored.  A term counts if ``least`` documents of its
    language hold it, repeated documents counted each time.  Part ``pair`` ranks
    the other sources of a language by distance, part ``term`` the ``top`` terms
    that a source uses more than its language does; ties go to the smaller item.
    Long texts are read in blocks.  An empty table gives no rows, a language
    without frequent terms has distances of 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = materialize(frequent_terms(texts, least))
    counts = materialize(group_counts(texts, kept))

    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    langs = langs.join(sizes, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))
    blocks = F.floor(F.col("terms") / BLOCK_TERMS) + F.floor(F.col("terms") * F.col("sources") / BLOCK_CELLS) + 1
    langs = materialize(langs.withColumn("blocks", blocks.cast("int")))

    by_lang = broadcast_if_small(langs)
    nothing = F.lit(None)
    headers = (groups.join(by_lang, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("lang", "block", "source", nothing.cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                       "total", "lang_total", "terms"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    found = (counts.where("term IS NOT NULL").join(by_lang.select("lang", "blocks"), "lang")
             .select("lang", block.alias("block"), "source", "term", "n",
                     *[F.lit(0).cast("long").alias(c) for c in ("total", "lang_total", "terms")]))
    compared = (headers.unionByName(found).groupBy("lang", "block")
                .applyInPandas(lambda rows: _compare(rows, top), "lang string, source string, part string, item string, value long")
                .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return compared.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
