"""Pack documents into as few fixed-length token sequences as possible.

Documents above a third of a sequence decide how many sequences are needed,
and at most two of them share one.  They are matched first, each of the
longest with the longest partner that still fits; smaller documents then go,
longest first, where they leave the least room.  Lengths are whole numbers up
to the capacity, so all of this runs on counts per length: the plan says which
run of equally long pieces goes to which run of sequences, and has a few
thousand lines however many documents there are.  Each piece then finds its
place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijara.llm.common import number_within, text_slices
from tijara.session import materialize, ship_package

END_OF_DOCUMENT = 0
SLICE_BYTES = 4 << 20
#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the split pattern would run out of stack while it looks for its end.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
_MIXED_SPACE = re.compile(r"\s[^\S ]|[^\S ]\s|  ")

PIECES = "doc_id long, piece int, start long, length long, ids binary"


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file, read once per process."""
    return ByteTokenizer(path)


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file (``.json`` or ``.tiktoken``).

    Names of special tokens that occur in a text are ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken

        if path.endswith(".json"):
            ranks = self._ranks(path)
        else:
            with open(path, "rb") as f:
                ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._merge = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @staticmethod
    def _ranks(path: str) -> dict[bytes, int]:
        """The file spells bytes as characters: printable ones as themselves, the others from U+0100 on."""
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        special = {t["content"] for t in content.get("added_tokens", []) if t.get("special")}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spelled = {chr(b): b for b in plain}
        spelled |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        return {bytes(spelled[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}

    def _encode_whole(self, text: str) -> list[int]:
        """Ids of one text.  Long white space is split by hand: its last character belongs to what follows."""
        ids, done = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self._encode(text[done:space.start()]) + self._merge(text[space.start():end])
            done = end
        return ids + self._encode(text[done:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text.

        No token reaches over a single space before a word, so words are
        encoded once each and put together again.  Texts with runs of white
        space, where tokens do span spaces, are encoded whole.
        """
        plain = [_MIXED_SPACE.search(t) is None for t in texts.to_pylist()]
        words = pc.split_pattern(pc.if_else(pa.array(plain), texts, pa.scalar("", texts.type)), " ")
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        first = np.zeros(len(codes), dtype=bool)
        first[bounds[:-1]] = True
        # A word at the start of a text lacks the space before it.
        kinds, codes = np.unique(codes * 2 + first, return_inverse=True)
        spelled = coded.dictionary.to_pylist()
        ids = [self._encode(spelled[k >> 1] if k & 1 else " " + spelled[k >> 1]) for k in kinds.tolist()]
        flat, lengths = _gather(ids, codes)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        counts = sums[bounds[1:]] - sums[bounds[:-1]]
        if all(plain):
            return flat, counts
        ends = np.cumsum(counts)
        parts = [flat[e - n:e] if p else np.array(self._encode_whole(t.as_py()), dtype=np.uint32)
                 for p, t, e, n in zip(plain, texts, ends, counts)]
        return np.concatenate(parts), np.array([len(p) for p in parts])


def _gather(lists: list[list[int]], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``lists[c]`` for every code, and return the lengths too."""
    sizes = np.array([len(x) for x in lists], dtype=np.int64)
    flat = np.fromiter((i for x in lists for i in x), dtype=np.uint32, count=int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    index = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts[codes] - (ends - lengths), lengths)
    return flat[index], lengths


def token_pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Token ids of every document, followed by an end mark, in pieces of at most ``capacity`` ids.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers).  Only
    documents that are too long are cut; their first piece takes the remainder.
    A null or empty text is its end mark alone.  ``vocabulary`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names on the workers.
    """
    ship_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                flat, counts = words.encode(pc.fill_null(part["text"], ""))
                ids = np.insert(flat, np.cumsum(counts), END_OF_DOCUMENT).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = counts - (pieces - 1) * capacity
                length = np.where(number == 0, head[row], capacity)
                start = np.where(number == 0, 0, head[row] + (number - 1) * capacity)
                bounds = np.concatenate([[0], np.cumsum(length)]) * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(number, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), data.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first piece, first bin, pieces a bin, offset)``.

    A line holds until the next line of the same length.  Bins are filled from
    the left, so a piece's offset is what its bin held before.
    """
    left = {s: n for s, n in counts.items() if n}
    done: dict[int, int] = dict.fromkeys(left, 0)
    rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan, bins = [], 0

    def place(size: int, pieces: int, first_bin: int, each: int, offset: int) -> None:
        plan.append((size, done[size], first_bin, each, offset))
        done[size] += pieces
        left[size] -= pieces

    large = sorted((s for s in left if 3 * s > capacity), reverse=True)
    for i, size in enumerate(large):
        for partner in large[i:]:
            if not left[size]:
                break
            if size + partner > capacity or not left[partner]:
                continue
            pairs = left[size] // 2 if partner == size else min(left[size], left[partner])
            if not pairs:
                continue
            if partner == size:
                place(size, 2 * pairs, bins, 2, 0)
            else:
                place(size, pairs, bins, 1, 0)
                place(partner, pairs, bins, 1, size)
            rooms[capacity - size - partner].append((bins, pairs))
            bins += pairs
        if left[size]:
            rooms[capacity - size].append((bins, left[size]))
            place(size, left[size], bins, 1, 0)
            bins = rooms[capacity - size][-1][0] + rooms[capacity - size][-1][1]

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        room = size
        while left[size]:
            while room <= capacity and not rooms[room]:
                room += 1
            if room > capacity:  # no gap is left: open as many new bins as these pieces need
                rooms[capacity].append((bins, -(-left[size] // (capacity // size))))
                bins += rooms[capacity][-1][1]
                room = capacity
            first, count = rooms[room].pop()
            each = min(room // size, left[size])
            used = min(count, left[size] // each)
            place(size, used * each, first, each, capacity - room)
            rooms[room - size * each].append((first, used))
            if used < count:
                rooms[room].append((first + used, count - used))
    return plan




def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Other columns stay.  Sequences have no gaps and begin at offset 0.  The
    plan is made on the driver from one count per length.
    """
    ship_package(pieces.sparkSession)
    pieces = materialize(pieces.withColumn("_part", F.spark_partition_id()))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError("every length must lie between 1 and the capacity")
    plan = np.array(sorted(packing_plan(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    span = max(counts.values(), default=0) + 1
    keys = plan[:, 0] * span + plan[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        size, i = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        line = plan[np.searchsorted(keys, size * span + i, side="right") - 1]
        i = i - line[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(line[:, 2] + i // line[:, 3]), pa.array(line[:, 4] + i % line[:, 3] * size)],
            ["sequence_id", "offset"])

    order = [c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"]
    numbered = number_within(pieces, ["length"], "_part", order, "_number")
    return (numbered.withColumn("_place", find("length", F.col("_number").cast("long")))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_part", "_number", "_place"))


def packing_listing(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with the checksum of its ids and its place.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Repeated rows are packed each on their own.
    """
    pieces = token_pieces(documents, vocabulary, capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests, capacity)
