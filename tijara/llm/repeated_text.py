"""Remove passages that repeat an earlier document, byte for byte.

A byte goes if some run of 50 bytes around it also starts in a document with a
smaller id.  To find such runs without sorting every suffix of the corpus in
one place, each run is filed under an anchor: of the 20-byte strings inside
it, the one with the smallest hash.  Equal runs have equal anchors.  The steps:

1. documents are dealt into slices of a few megabytes, which lists its anchors;
2. anchors that occur in one document only are set aside;
3. the text around the others is sent to the anchor's bucket, once per slice
   and spelling;
4. in a bucket, equal spellings settle at once; of different ones, the parts
   whose runs have the hash of another run go through merged Burrows-Wheeler
   transforms (``merged_bwt``), whose intervals of equal 50-byte prefixes show
   every repeated run and its first document;
5. the slices cut the spans out.

The slices are shuffled once and read three times.  A passage that very many
documents share reaches its bucket once per slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tijara.llm.merged_bwt import equal_prefixes
from tijara.session import ship_package

RUN = 50
GRAM = 20
SLICE_BYTES = 2 << 20
#: There are as many buckets as slices up to this number, then one for so many slices.
BUCKETS, BUCKET_SLICES = 128, 8
#: Bytes whose anchors are found at once.
BLOCK = 1 << 20
#: Bytes whose transforms are merged at once.
MERGED = 1 << 19
NO_ID = np.iinfo(np.int64).max

_ANCHORS = "bucket long, slice long, anchors binary"
_FLAGS = "slice long, bucket long, flags binary"
_TEXTS = "bucket long, slice long, tags array<int>, docs array<long>, places array<long>, sizes array<int>, texts binary"
_SPANS = "slice long, places array<long>, sizes array<int>"


class Slice:
    """Documents of one slice in a fixed order, as one run of bytes, with their anchors."""

    def __init__(self, rows: pa.Table, run: int):
        texts = pc.fill_null(rows["text"], "").combine_chunks().cast(pa.large_string())
        ids = pc.fill_null(rows["doc_id"].cast(pa.int64()), NO_ID)
        self.order = pc.sort_indices(pa.table({"id": ids, "text": texts}), [("id", "ascending"), ("text", "ascending")])
        texts = texts.take(self.order).cast(pa.large_binary())
        self.docs = ids.take(self.order).to_numpy()
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.bytes = bytes(memoryview(texts.buffers()[2] or b"")[bounds[0]:bounds[-1]])
        self.data = np.frombuffer(self.bytes, dtype=np.uint8)
        self.bounds = bounds - bounds[0]
        self.run = run

    def find_anchors(self) -> None:
        """Stretches of runs with one anchor: its hash, the first run's start, how many runs, and the document's row.

        The bytes are read in blocks that overlap by a run less one byte.
        """
        found = [self._block_anchors(a, min(a + BLOCK + self.run - 1, len(self.data)))
                 for a in range(0, len(self.data) - self.run + 1, BLOCK)]
        none = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
        anchor, at, start, row, count = (np.concatenate(x) for x in zip(none, *found))
        # A stretch that goes on in the next block is one stretch.
        new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        self.anchor, self.start, self.row = anchor[new], start[new], row[new]
        self.count = np.add.reduceat(count, new) if len(new) else count

    def _block_anchors(self, begin: int, end: int) -> tuple[np.ndarray, ...]:
        gram, run, n = GRAM, self.run, end - begin
        h = self.data[begin:end].astype(np.uint64) + np.uint64(1)
        parts = {}
        for size in (1, 2, 4, 8):
            parts[size] = h
            h = h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + h[size:]
        h = h[:n - gram + 1] * np.uint64(0xD6E8FEB86659FD93) + parts[4][16:16 + n - gram + 1]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        mask = np.uint64((1 << 24) - 1)
        least = h & ~mask | np.arange(len(h), dtype=np.uint64) & mask
        width, size = run - gram + 1, 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
        first = np.arange(len(least))
        at = first + ((least - first.astype(np.uint64)) & mask).astype(np.int64)
        before, upto = np.searchsorted(self.bounds, [begin, begin + len(first) - 1], side="right")
        row = before - 1 + np.cumsum(np.bincount(self.bounds[before:upto] - begin, minlength=len(first)))
        inside = np.flatnonzero(first + begin + run <= self.bounds[row + 1])
        at, row = at[inside], row[inside]
        new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        # The least of many hashes is a small number; the product spreads anchors evenly over the buckets.
        return h[at[new]] * np.uint64(0x9E3779B97F4A7C15), at[new] + begin, inside[new] + begin, row[new], np.diff(np.append(new, len(at)))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Different anchors in order, the last bit telling whether two documents here have it; and each one's number."""
        order = np.argsort(self.anchor, kind="stable")
        hashes, row = self.anchor[order] | np.uint64(1), self.row[order]
        new = np.diff(hashes, prepend=np.uint64(0)) != 0
        starts = np.flatnonzero(new)
        number = np.empty(len(order), dtype=np.int64)
        number[order] = np.cumsum(new) - 1
        if not len(starts):
            return hashes, number
        several = np.minimum.reduceat(row, starts) != np.maximum.reduceat(row, starts)
        return hashes[starts] ^ np.where(several, 0, 1).astype(np.uint64), number


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _list_column(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _run_hashes(data: np.ndarray, run: int) -> np.ndarray:
    """A hash of the ``run`` bytes from every position on, put together from stretches of 1, 2, 4, ... bytes."""
    count = len(data) - run + 1
    hashes, done, size = np.zeros(count, dtype=np.uint64), 0, 1
    h = data.astype(np.uint64) + np.uint64(1)
    while size <= run:
        if run & size:
            hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + h[done:done + count]
            done += size
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + h[size:]
        size *= 2
    return hashes


def _recurring(data: np.ndarray, bounds: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the parts of strings in which every run has the hash of another run.

    No other run can be repeated, so only these parts need a suffix order.
    """
    sizes = np.diff(bounds) - run + 1
    at = np.arange(sizes.sum()) + np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes)
    hashes = _run_hashes(data, run)[at]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return at[:0], at[:0]
    at = at[twice[np.searchsorted(twice, hashes).clip(max=len(twice) - 1)] == hashes]
    # Runs of two strings are never neighbours: a string's last ones are too short.
    new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return at[new], at[np.append(new[1:], len(at)) - 1] + run


def _repeats(texts: pa.Array, tags: np.ndarray, docs: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries, and the spans in them (start and size), that repeat a smaller document of the bucket."""
    coded = texts.dictionary_encode()
    code, spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    first = np.full(len(spelled), NO_ID)
    np.minimum.at(first, code, docs)
    later = np.flatnonzero(docs > first[code])
    found = [(later, np.zeros(len(later), np.int64), pc.binary_length(texts).to_numpy()[later].astype(np.int64))]

    keeps = np.flatnonzero(docs == first[code])
    keeps = keeps[np.argsort(code[keeps], kind="stable")]
    tag = np.zeros(len(spelled), dtype=np.int64)
    tag[code] = tags
    _, group, members = np.unique(tag, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(members[group] > 1)
    mixed = mixed[np.argsort(group[mixed], kind="stable")]
    size = np.cumsum(pc.binary_length(spelled).to_numpy()[mixed], dtype=np.int64)
    # Equal runs have equal anchors, so groups of anchors can be searched a few at a time.
    parts = (size // MERGED)[np.searchsorted(group[mixed], group[mixed])]
    for part in np.split(mixed, np.flatnonzero(np.diff(parts)) + 1) if len(mixed) else []:
        chosen = spelled.take(pa.array(part)).cast(pa.large_binary())
        bounds = np.frombuffer(chosen.buffers()[1], dtype=np.int64)[:len(chosen) + 1]
        data = np.frombuffer(chosen.buffers()[2], dtype=np.uint8)[:bounds[-1]]
        begin, end = _recurring(data, bounds, run)
        if not len(begin):
            continue
        edges = np.append(0, np.cumsum(end - begin))
        shift = begin - edges[:-1]
        position, new = equal_prefixes(data[np.arange(edges[-1]) + np.repeat(shift, end - begin)], edges, run)
        position = position + shift[np.searchsorted(edges, position, side="right") - 1]
        owner = np.searchsorted(bounds, position, side="right") - 1
        own, starts = first[part[owner]], np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(new))))
        hit = np.sort(position[least < own])
        owner = np.searchsorted(bounds, hit, side="right") - 1
        # Entries that are not repeated as a whole get the runs found in their spelling.
        low, high = (np.searchsorted(code[keeps], part[owner], side=s) for s in ("left", "right"))
        times = high - low
        entry = keeps[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
        found.append((entry, np.repeat(hit - bounds[owner], times), np.full(len(entry), run)))
    return tuple(np.concatenate(x) for x in zip(*found))


def cut_repeats(documents: DataFrame, run: int = RUN, as_text: bool = False) -> DataFrame:
    """Every document without the bytes that repeat an earlier one.

    ``documents`` has ``doc_id`` and ``text``; other columns are carried along.
    ``text`` is replaced by ``kept`` (the bytes that stay) or, with ``as_text``,
    by what is left of it as text, without characters cut in half.  ``n_bytes``,
    ``n_removed`` and ``n_spans`` tell what was cut.  Null texts are empty, and
    texts under ``run`` bytes stay whole.  Rows with equal ids do not shorten
    each other; rows without an id come after all others.  Very long texts are
    searched whole, in blocks.  An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    if run < GRAM:
        raise ValueError(f"run must be at least {GRAM}")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // SLICE_BYTES + 1
    # Every slice writes to every bucket, so a large corpus has fewer buckets than slices.
    n_buckets = min(slices, max(BUCKETS, slices // BUCKET_SLICES))
    sliced = (documents.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
              .repartition(F.col("_slice")))
    by_slice = sliced.groupBy("_slice")

    def list_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        part = Slice(rows, run)
        part.find_anchors()
        hashes, _ = part.distinct()
        buckets, starts = np.unique(_bucket(hashes, n_buckets), return_index=True)
        ends = np.append(starts[1:], len(hashes))
        return pa.table({"bucket": buckets, "slice": np.full(len(buckets), key[0].as_py()),
                         "anchors": pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    def flag_shared(key: tuple, rows: pa.Table) -> pa.Table:
        lists = [np.frombuffer(a.as_py(), dtype=np.uint64) for a in rows["anchors"]]
        merged = np.sort(np.concatenate(lists))
        hashes = merged >> np.uint64(1)
        shared = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        flags = []
        for a in lists:
            at = np.searchsorted(shared, a >> np.uint64(1)).clip(max=max(len(shared) - 1, 0))
            known = shared[at] == a >> np.uint64(1) if len(shared) else np.zeros(len(a), bool)
            flags.append(np.packbits(known | (a & np.uint64(1) == 1)).tobytes())
        return pa.table({"slice": rows["slice"], "bucket": rows["bucket"], "flags": pa.array(flags, pa.binary())})

    def send_texts(key: tuple, rows: pa.Table, flags: pa.Table) -> pa.Table:
        part = Slice(rows, run)
        part.find_anchors()
        hashes, number = part.distinct()
        shared = np.zeros(len(hashes), dtype=bool)
        bucket = _bucket(hashes, n_buckets)
        for b, f in zip(flags["bucket"].to_pylist(), flags["flags"]):
            low, high = np.searchsorted(bucket, [b, b + 1])
            shared[low:high] = np.unpackbits(np.frombuffer(f.as_py(), np.uint8), count=high - low).astype(bool)
        use = np.flatnonzero(shared[number])
        anchor, row, start = hashes[number[use]] | np.uint64(1), part.row[use], part.start[use]
        size = part.count[use] + run - 1
        texts = pa.array([part.bytes[a:b] for a, b in zip(start.tolist(), (start + size).tolist())], pa.binary())
        docs, place = part.docs[row], row << 32 | start - part.bounds[row]
        code = texts.dictionary_encode().indices.to_numpy().astype(np.int64) if len(texts) else np.zeros(0, np.int64)
        first = np.full(len(texts), NO_ID)
        np.minimum.at(first, code, docs)
        repeated = docs > first[code]
        # What repeats a document of this slice is settled; the rest goes to the anchors' buckets.
        sent = np.flatnonzero(~repeated)
        sent = sent[np.argsort(_bucket(anchor[sent], n_buckets), kind="stable")]
        buckets, starts = np.unique(_bucket(anchor[sent], n_buckets), return_index=True)
        settled = np.flatnonzero(repeated)
        take = np.concatenate([sent, settled])
        bounds = np.concatenate([starts, [len(sent), len(take)]])
        # Within a bucket half an anchor tells them apart; a mix-up only costs a comparison.
        lists = {"tags": pa.array((anchor[take] >> np.uint64(1)).astype(np.int32)), "docs": pa.array(docs[take]), "places": pa.array(place[take]),
                 "sizes": pa.array(size[take], pa.int32())}
        columns = {"bucket": np.append(buckets, -1 - key[0].as_py()), "slice": np.full(len(buckets) + 1, key[0].as_py())}
        columns |= {k: _list_column(v, bounds) for k, v in lists.items()}
        packed = [zstandard.compress(b"".join(texts.take(pa.array(sent[a:b])).to_pylist()), 1) for a, b in zip(bounds, bounds[1:-1])]
        return pa.table(columns | {"texts": pa.array([*packed, None], pa.binary())})

    def match(key: tuple, rows: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return rows.select(["slice", "places", "sizes"])
        rows = rows.combine_chunks()
        flat = {c: pc.list_flatten(rows[c]).combine_chunks() for c in ("tags", "docs", "places", "sizes")}
        data = b"".join(zstandard.decompress(t.as_py()) for t in rows["texts"])
        ends = np.concatenate([[0], np.cumsum(flat["sizes"].to_numpy(), dtype=np.int32)])
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        home = np.repeat(rows["slice"].to_numpy(), pc.list_value_length(rows["places"]).to_numpy())
        entry, start, size = _repeats(texts, flat["tags"].to_numpy(), flat["docs"].to_numpy(), run)
        order = np.argsort(home[entry], kind="stable")
        entry, start, size = entry[order], start[order], size[order]
        homes, starts = np.unique(home[entry], return_index=True)
        bounds = np.append(starts, len(entry))
        return pa.table({"slice": homes, "places": _list_column(pa.array(flat["places"].to_numpy()[entry] + start), bounds),
                         "sizes": _list_column(pa.array(size, pa.int32()), bounds)})

    carried = [f for f in documents.schema.fields if f.name != "text"]
    added = [T.StructField("text", T.StringType()) if as_text else T.StructField("kept", T.BinaryType()),
             *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]]

    def cut(key: tuple, rows: pa.Table, spans: pa.Table) -> pa.Table:
        part = Slice(rows, run)
        place = pc.list_flatten(spans["places"]).to_numpy()
        start = part.bounds[place >> 32] + (place & 0xFFFFFFFF)
        row, size = place >> 32, pc.list_flatten(spans["sizes"]).to_numpy()
        order = np.argsort(start, kind="stable")
        start, end, row = start[order], (start + size)[order], row[order]
        # Spans that overlap or touch inside a document are one.
        reach = np.maximum.accumulate(end) if len(end) else end
        new = np.flatnonzero((start > np.append(-1, reach[:-1])[:len(start)]) | (np.diff(row, prepend=-1) != 0))
        start, end, row = start[new], reach[np.append(new[1:], len(reach))[:len(new)] - 1], row[new]
        removed, spans_before = (np.concatenate([[0], np.cumsum(np.bincount(row, weights=w, minlength=len(part.docs)))]).astype(np.int64)
                                 for w in (end - start, np.ones(len(row))))
        edges = np.concatenate([[0], np.stack([start, end], axis=1).ravel(), [len(part.bytes)]]).tolist()
        held = memoryview(part.bytes)
        left = b"".join([held[a:b] for a, b in zip(edges[::2], edges[1::2])])
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(part.docs),
            [None, pa.py_buffer(part.bounds - removed), pa.py_buffer(left)])
        out = {f.name: rows[f.name].take(part.order) for f in carried}
        if as_text:
            out["text"] = pa.array([b.as_py().decode("utf-8", "ignore") for b in kept], pa.string())
        else:
            out["kept"] = kept.cast(pa.binary())
        return pa.table(out | {"n_bytes": np.diff(part.bounds), "n_removed": np.diff(removed), "n_spans": np.diff(spans_before)})

    shared = by_slice.applyInArrow(list_anchors, _ANCHORS).groupBy("bucket").applyInArrow(flag_shared, _FLAGS)
    sent = by_slice.cogroup(shared.groupBy("slice")).applyInArrow(send_texts, _TEXTS)
    spans = sent.groupBy("bucket").applyInArrow(match, _SPANS)
    return by_slice.cogroup(spans.groupBy("slice")).applyInArrow(cut, T.StructType([*carried, *added]))


def repeat_report(documents: DataFrame, run: int = RUN) -> DataFrame:
    """What each document loses, and the checksum of the bytes it keeps.  Other columns are ignored."""
    return cut_repeats(documents.select("doc_id", "text"), run).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(documents: DataFrame, run: int = RUN) -> DataFrame:
    """The documents with their own columns and shortened texts.

    Documents of which nothing is left are dropped; empty texts stay.
    ``n_chars``, if there is such a column, follows the text.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    whole = documents.select("doc_id", "text", F.struct(*others, F.col("text").isNull().alias("_no_text")).alias("_row"))
    cut = cut_repeats(whole, run, as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    new = {"text": F.when(~F.col("_row._no_text"), F.col("text"))}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast(documents.schema["n_chars"].dataType)
                                ).otherwise(F.col("_row.n_chars"))
    return cut.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in documents.columns])
