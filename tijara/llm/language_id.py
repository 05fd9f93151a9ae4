"""Language of every word of code-switched text, and of documents.

A conditional random field labels words.  Its features are the word's
beginnings, endings and inner letter runs of one to four bytes and the word
itself as a lexicon entry; learned transitions say how rarely writers switch.
A document's language is the one that holds most of its letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tijara.llm import crf
from tijara.llm.common import text_slices, whole_row
from tijara.session import ship_package

#: Different labelled texts to learn from, per language.
SAMPLE = 200
FEATURES = 1 << 17
GRAMS = 4
SLICE_BYTES = 4 << 20
#: Longer texts are labelled in parts of this many characters.
PART = 1 << 20
#: Characters of a text that training reads.
TRAIN_CHARS = 1 << 16
UNKNOWN = "und"


def _word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words, end to end, and where each word's begin."""
    mark = [pa.scalar(m, pa.large_string()) for m in ("\x02", "\x03", "")]
    spelled = pc.binary_join_element_wise(mark[0], pc.utf8_lower(words), mark[1], mark[2]).cast(pa.large_binary())
    bounds = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[spelled.offset:spelled.offset + len(spelled) + 1]
    data = np.frombuffer(spelled.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]].astype(np.uint32)
    sizes = np.diff(bounds)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes left in the word
    run, found, place = np.zeros(len(data), dtype=np.uint32), [], []
    for n in range(GRAMS):
        left = max(len(data) - n, 0)  # all words together may be shorter than n
        run[:left] = run[:left] * np.uint32(0x01000193) + data[n:] + np.uint32(n + 1)
        inside = np.nonzero(room > n)[0]
        found.append(run[inside] * np.uint32(0x9E3779B1) >> np.uint32(32 - 17))
        place.append(inside)
    entries = np.fromiter((xxhash.xxh32_intdigest(w) % FEATURES for w in spelled.to_pylist()), np.uint32, len(words))
    found.append(entries)
    place.append(np.cumsum(sizes) - sizes)
    place = np.concatenate(place)
    order = np.argsort(place, kind="stable")
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes)[place], minlength=len(words))
    return np.concatenate(found)[order].astype(np.int64), np.cumsum(counts) - counts


@dataclass
class Words:
    """White-space separated words of some texts: distinct spellings, one code per word, bounds per text."""

    spelled: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        split = pc.utf8_split_whitespace(texts.cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy().astype(np.int64), split.offsets.to_numpy())

    def design(self) -> crf.SetDesign:
        return crf.SetDesign(*_word_features(self.spelled), self.codes, FEATURES)

    def begins(self) -> np.ndarray:
        marks = np.zeros(len(self.codes) + 1, dtype=bool)
        marks[self.bounds[:-1]] = True
        return marks[:-1]

    def letters(self) -> np.ndarray:
        """Letters of every word."""
        kept = pc.utf8_length(pc.replace_substring_regex(self.spelled, r"\P{L}+", ""))
        return kept.to_numpy(zero_copy_only=False).astype(np.float32)[self.codes]


@dataclass
class LanguageModel:
    languages: list[str]
    chain: crf.Chain

    def label(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of some texts and the probability of each language for every word."""
        words = Words.of(texts)
        design = words.design()
        return words, self.chain.marginals(design.kind_scores(self.chain.weights)[design.kinds], words.begins())

    def letters_by_language(self, text: str) -> np.ndarray:
        """Expected letters of each language in a very long text, of which one part is held at a time.

        Parts end at white space; only a run of characters without any that is
        longer than a part is cut, into several words.
        """
        parts, start = [], 0
        while start < len(text):
            end = start + PART
            if end < len(text):
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
            if not text[start:end].isspace():
                parts.append((start, end))
            start = end
        words = lambda part: Words.of(pa.array([text[slice(*part)].strip()], pa.large_string()))
        total = np.zeros(len(self.languages))
        for part, found in zip(parts, self.chain.long_marginals(parts, lambda p: words(p).design().scores(self.chain.weights))):
            total += words(part).letters().astype(np.float64) @ found
        return total


def _switched(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], list[np.ndarray]]:
    """Whole texts, and as many mixed ones made of runs of words from different texts.

    Blank texts are left out, and words are joined by one space, so that every
    word keeps its mark when the texts are split again.
    """
    split = [[w for w in words if w] for words in pc.utf8_split_whitespace(pa.array(texts, pa.large_string())).to_pylist()]
    labels = [y for w, y in zip(split, labels) if w]
    split = [w for w in split if w]
    texts = [" ".join(w) for w in split]
    out, marks = list(texts), [np.full(len(w), y) for w, y in zip(split, labels)]
    for _ in texts:
        words, own = [], []
        for i in rng.integers(0, len(texts), size=4):
            start, n = rng.integers(0, len(split[i])), rng.integers(3, 40)
            words += split[i][start:start + n]
            own += [labels[i]] * len(split[i][start:start + n])
        out.append(" ".join(words))
        marks.append(np.array(own, dtype=np.int64))
    return out, marks


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of a bounded sample; None if no row has both a word and a language.

    Copies of a text count once.  Of every language the first ``sample`` texts
    in the order of a hash are read, so each language is learned however rare it
    is, and by the same rule however many documents there are.  Of a text the
    first ``TRAIN_CHARS`` characters are read.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("_key"))
    counts = {r[0]: r[1] for r in known.select("lang", "_key").distinct().groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    size = dict.fromkeys(counts, sample)
    share = F.lit(0.0)
    for lang, n in counts.items():
        # Hashes are spread evenly only on average: with this many expected, too few is out of the question.
        share = F.when(F.col("lang") == lang, min(1.0, (2 * size[lang] + 50) / n)).otherwise(share)
    near = known.where(F.col("_key") / 2.0 ** 64 + 0.5 <= share).groupBy("lang", "_key").agg(F.min(F.left("text", F.lit(TRAIN_CHARS))).alias("text")).collect()
    picked = []
    for r in sorted(near, key=lambda r: r["_key"]):
        if size[r.lang]:
            size[r.lang] -= 1
            picked.append(r)
    # A fixed order makes reruns agree.
    picked.sort(key=lambda r: hashlib.md5(r.text.encode("utf-8", "surrogatepass")).digest())
    languages = sorted(counts)
    labels = np.array([languages.index(r.lang) for r in picked], dtype=np.int64)
    texts, marks = _switched([r.text for r in picked], labels, np.random.default_rng(7))
    if not texts:
        return None
    words = Words.of(pa.array(texts, pa.large_string()))
    return LanguageModel(languages, crf.fit(words.design(), np.concatenate(marks), words.begins(), len(languages), rounds=25, rate=0.1))


def _held(words: Words, found: np.ndarray) -> np.ndarray:
    """Expected letters of each language in every text."""
    weighed = np.concatenate([np.zeros((1, found.shape[1])),
                              np.cumsum(found * words.letters()[:, None], axis=0, dtype=np.float64)])
    return weighed[words.bounds[1:]] - weighed[words.bounds[:-1]]


def with_language(documents: DataFrame, model: LanguageModel | None, output: str = "language") -> DataFrame:
    """Add a struct of ``lang`` and ``score``, the share of the document's letters in that language.

    Only ``text`` is read.  Null texts and texts without a letter are ``und``
    with score 0, as is everything without a model.  Very long texts are read
    whole, in parts.  Repeated rows get equal results.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES):
            filled = pc.fill_null(part["text"], "")
            if model is None:
                langs += [UNKNOWN] * len(filled)
                scores += [0.0] * len(filled)
                continue
            if len(filled) == 1 and len(filled[0].as_py()) > PART:
                held = model.letters_by_language(filled[0].as_py())[None, :]
            else:
                held = _held(*model.label(filled))
            total = held.sum(axis=1)
            best = held.argmax(axis=1)
            # Sums of differences leave rounding dust, a letter leaves at least 1.
            langs += [model.languages[b] if t > 0.5 else UNKNOWN for b, t in zip(best, total)]
            scores += np.where(total > 0.5, held.max(axis=1) / np.maximum(total, 0.5), 0.0).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return documents.withColumn(output, identify("text"))


def word_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Runs of words in one language: ``doc_id``, ``first_word``, ``last_word`` (from 0) and ``lang``."""
    ship_package(documents.sparkSession)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                words, found = model.label(pc.fill_null(part["text"], ""))
                label = found.argmax(axis=1)
                row = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                starts = np.nonzero((np.diff(label, prepend=-1) != 0) | words.begins())[0]
                ends = np.append(starts[1:], len(label))[:len(starts)] - 1
                first = words.bounds[:-1][row[starts]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()).take(pa.array(row[starts])), pa.array(starts - first),
                     pa.array(ends - first), pa.array([model.languages[i] for i in label[starts]], pa.string())],
                    ["doc_id", "first_word", "last_word", "lang"])

    return documents.select("doc_id", "text").mapInArrow(spans, "doc_id long, first_word long, last_word long, lang string")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Predicted language of every document by a model that has not seen the held-out ones."""
    model = train(documents.where(~held_out(F.col("doc_id"))), sample)
    found = with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def keep_identified(documents: DataFrame, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Drop documents without letters and those of which no language holds ``least`` of the letters.

    The model learns from the documents' own ``lang`` labels.  Without any label
    nothing can be told apart, and every document stays.  An empty table stays
    empty.  Columns may have any names.
    """
    model = train(documents, sample)
    if model is None:
        return documents
    found = with_language(documents.select("text", whole_row(documents).alias("row")), model, "found")
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least)).select("row.*")
