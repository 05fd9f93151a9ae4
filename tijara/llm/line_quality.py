"""Document quality from lines that a conditional random field labels good or bad.

Features of a line are its mix of letters, capitals, digits, punctuation and
symbols, its length, its word lengths, how many words repeat the one before and
whether it repeats an earlier line, together with those of the lines before and after it.  Training pages are
labelled as a whole, so every line carries its document's label; the chain
learns which lines tell the two kinds apart.  A document's score is the
length-weighted mean of its lines' probability of being good.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijara.llm import crf
from tijara.llm.common import broadcast_if_small, text_slices
from tijara.llm.language_id import held_out
from tijara.session import ship_package

#: Half the number of labelled documents read for training (in expectation).
SAMPLE = 1500
SLICE_BYTES = 2 << 20
#: What a line costs in features, as bytes of text.
LINE_BYTES = 32
#: Characters of a very long text whose lines are looked at together.
PART = 1 << 16
#: Characters of a text that training reads.
TRAIN_CHARS = 1 << 16
GOOD_FROM = 0.7

#: Bytes by kind: capitals, digits, sentence marks, shouting marks, brackets and symbols, spaces.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#$%&*|@~^<>{}[]=+_\\/`", b" \t\r\x0b\x0c")
#: Shares of a line's bytes at which a kind counts as present, common and so on.
STEPS = np.array([0.0, 0.01, 0.03, 0.08, 0.15, 0.3, 0.6])
#: Lengths in bytes and mean word lengths that separate short from long.
LENGTHS = np.array([0, 10, 30, 80, 200, 500, 1500])
WORD_LENGTHS = np.array([2, 3.5, 4.5, 5.5, 7, 9, 14])


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts and, per line, where it starts and ends; and the first line of every text."""
    joined = pc.fill_null(texts, "").cast(pa.large_string())
    parts = pc.split_pattern(joined, "\n")
    flat = parts.flatten().cast(pa.large_binary())
    bounds = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0], parts.offsets.to_numpy()


def _stutter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of every line that equal the word before, judged by length and sums of their bytes."""
    text = np.where(np.isin(data, list(KINDS[-1])), 0, data).astype(np.int64)
    inside = text > 0
    starts = inside & ~np.concatenate([[False], inside[:-1]])
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = inside[edges]
    words = np.nonzero(starts)[0]
    looks = []
    for values in (inside, text, text * text):
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        looks.append(np.diff(sums[np.append(words, len(data))]))
    same = np.zeros(len(words) + 1, dtype=np.int64)
    same[2:] = np.logical_and.reduce([x[1:] == x[:-1] for x in looks])
    line = np.searchsorted(words, bounds)
    same[line[:-1][line[:-1] < len(words)] + 1] = 0
    total = np.cumsum(same)
    return total[line[1:]] - total[line[:-1]]


def _looks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Features that a line has by itself."""
    length = np.diff(bounds)
    size = np.maximum(length, 1)
    columns = [np.ones((len(length), 1), np.float32), (length[:, None] > LENGTHS).astype(np.float32)]
    shares = []
    for kind in KINDS:
        table = np.zeros(256, dtype=np.uint8)
        table[list(kind)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        shares.append((sums[bounds[1:]] - sums[bounds[:-1]]) / size)
        columns.append((shares[-1][:, None] > STEPS).astype(np.float32))
    words = shares[-1] * size + 1
    columns.append(((length / words)[:, None] > WORD_LENGTHS).astype(np.float32))
    columns.append(((_stutter(data, bounds) / words)[:, None] > STEPS).astype(np.float32))
    return np.hstack(columns)


def _hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    return np.fromiter((xxhash.xxh64_intdigest(raw[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())),
                       dtype=np.uint64, count=len(bounds) - 1)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of all lines, their lengths in bytes, and where each text's lines begin."""
    data, bounds, firsts = _lines(texts)
    length, hashes = np.diff(bounds), _hashes(data, bounds)
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    _, seen = np.unique(hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    again = np.ones((len(length), 1), dtype=np.float32)
    again[seen] = 0
    own = np.hstack([_looks(data, bounds), again * (length[:, None] > 0)])
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.hstack([own, before, after]), length, firsts


def long_text_score(text: str, model: crf.Chain) -> float:
    """Score of one very long text.  A few bytes are kept per line; features exist for one part at a time."""
    lines = text.count("\n") + 1
    # How much good gains over bad by each feature of the line itself, the one before and the one after.
    gain = (model.weights[:, 1] - model.weights[:, 0]).reshape(3, -1).T
    lead, weight = np.zeros(lines + 2, dtype=np.float32), np.zeros(lines, dtype=np.float32)
    hashes, places, start, line = [], [], 0, 0

    def add(at: np.ndarray | slice, gains: np.ndarray, shift: int) -> None:
        """Lines tell on themselves and on their neighbours; the ends of ``lead`` take what falls outside."""
        lead[slice(at.start + shift, at.stop + shift) if isinstance(at, slice) else at + shift] += gains

    while start <= len(text):
        end = text.find("\n", start + PART)
        end = len(text) if end < 0 else end
        data, bounds, _ = _lines(pa.array([text[start:end]], pa.large_string()))
        length = np.diff(bounds)
        gains = _looks(data, bounds) @ gain[:-1]
        for i, shift in enumerate((1, 2, 0)):
            add(slice(line, line + len(length)), gains[:, i], shift)
        weight[line:line + len(length)] = length + 1
        filled = np.flatnonzero(length)
        hashes.append(_hashes(data, bounds)[filled])
        places.append(filled + line)
        start, line = end + 1, line + len(length)
    places = np.concatenate(places)
    again = np.ones(len(places), dtype=bool)
    again[np.unique(np.concatenate(hashes), return_index=True)[1]] = False
    for i, shift in enumerate((1, 2, 0)):
        add(places[again], gain[-1, i], shift)

    parts = [slice(i, min(i + PART, lines)) for i in range(0, lines, PART)]
    margins = lead[1:-1]
    found = model.long_marginals(parts, lambda part: np.stack([np.zeros_like(margins[part]), margins[part]], axis=1))
    good = sum(float(weight[part].astype(np.float64) @ chances[:, 1]) for part, chances in zip(parts, found))
    return min(max(good / weight.sum(dtype=np.float64), 0.0), 1.0)


def _begins(lines: int, firsts: np.ndarray) -> np.ndarray:
    marks = np.zeros(lines, dtype=bool)
    marks[firsts[:-1]] = True
    return marks


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> crf.Chain | None:
    """Learn from the texts and ``quality`` (0 or 1) of a bounded sample; None if there are no labels.

    About ``2 * sample`` labelled ids are chosen by their hash before texts are
    read, and of a text its first ``TRAIN_CHARS`` characters.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    share = min(1.0, 2 * sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).distinct()
    texts = documents.select("doc_id", F.left(F.coalesce("text", F.lit("")), F.lit(TRAIN_CHARS)).alias("text"))
    picked = texts.join(broadcast_if_small(chosen), "doc_id").select("text", "quality").collect()
    if not picked:
        return None
    picked.sort(key=lambda r: hashlib.md5(r.text.encode("utf-8", "surrogatepass")).digest())
    values, _, firsts = line_features(pa.array([r.text for r in picked], pa.large_string()))
    labels = np.repeat(np.array([r.quality for r in picked], dtype=np.int64), np.diff(firsts))
    return crf.fit(crf.DenseDesign(values), labels, _begins(len(labels), firsts), 2, rounds=150, rate=0.05, decay=1e-4)


def with_quality(documents: DataFrame, model: crf.Chain | None, output: str = "quality_score") -> DataFrame:
    """Add the score of ``text``, from 0 (bad) to 1 (good).

    A null or empty text is one empty line.  Without a model every score is 0.5.
    Very long texts are read whole, in parts.  Repeated rows get equal scores.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES, LINE_BYTES):
            if model is None:
                out += [0.5] * len(part)
                continue
            text = part["text"][0].as_py() or ""
            if len(part) == 1 and len(text) + LINE_BYTES * text.count("\n") > SLICE_BYTES:
                out.append(long_text_score(text, model))
                continue
            values, length, firsts = line_features(part["text"])
            good = model.marginals(values @ model.weights, _begins(len(length), firsts))[:, 1]
            weight = length + 1.0
            out += (np.add.reduceat(good * weight, firsts[:-1]) / np.add.reduceat(weight, firsts[:-1])).clip(0, 1).tolist()
        return pa.array(out, pa.float64())

    return documents.withColumn(output, rate("text"))


def quality_report(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score of every document by a model that has not seen the held-out ones.

    ``labels`` has ``doc_id`` and ``quality``.  Null labels are ignored.
    """
    model = train(documents, labels.where(~held_out(F.col("doc_id"))), sample)
    found = with_quality(documents.select("doc_id", "text"), model, "score")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted"))
