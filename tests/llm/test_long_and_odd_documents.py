"""Very long texts, clashing column names, and exact rules of shards, mixes and packed pieces.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tijara.llm import crf, html_extraction, language_id, line_quality, packing, repeated_text, sharding, simhash, source_mixing
from tijara.llm.sample_pages import labelled_pages


def _texts(count: int) -> list[str]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randrange(1, 60))).replace(" a", "\n") for _ in range(count)]


def test_marginals_of_a_sequence_in_parts():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(700, 3)) * 2
    chain = crf.Chain(np.zeros((1, 3)), rng.normal(size=(3, 3)) * 2, rng.normal(size=3))
    whole = chain.marginals(scores, np.arange(700) == 0)
    parts = [slice(0, 1), slice(1, 300), slice(300, 301), slice(301, 700)]
    assert np.abs(np.concatenate(list(chain.long_marginals(parts, lambda p: scores[p]))) - whole).max() < 1e-5


def test_quality_of_a_text_in_parts(monkeypatch):
    monkeypatch.setattr(line_quality, "PART", 50)
    rng = np.random.default_rng(2)
    width = line_quality.line_features(pa.array(["a"]))[0].shape[1]
    model = crf.Chain(rng.normal(size=(width, 2)) * 0.3, rng.normal(size=(2, 2)), rng.normal(size=2))
    for text in ["", "\n", "\n\na\na\n\n", "é\n" * 90, "\n".join(_texts(20) * 2)]:
        values, length, firsts = line_quality.line_features(pa.array([text], pa.large_string()))
        good = model.marginals(values @ model.weights, line_quality._begins(len(length), firsts))[:, 1]
        want = (good * (length + 1)).sum() / (length + 1).sum()
        assert line_quality.long_text_score(text, model) == pytest.approx(want, abs=1e-5)
    monkeypatch.undo()
    assert 0 <= line_quality.long_text_score("\n" * 1_000_000, model) <= 1


def test_language_of_a_text_in_parts(spark, monkeypatch):
    rows = [("the cat sat on the mat and slept", "en"), ("der Hund lief durch den dunklen Wald", "de")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    text = "  ".join(t for t, _ in rows * 20) + "\n"
    whole = language_id._held(*model.label(pa.array([text])))[0]
    monkeypatch.setattr(language_id, "PART", 64)
    assert model.letters_by_language(text) == pytest.approx(whole, rel=1e-3)
    assert model.letters_by_language(" \n" * 100).sum() == 0
    assert model.letters_by_language("x" * 1000).sum() == pytest.approx(1000, rel=1e-3)


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    texts = ["", *_texts(30), "a" * 400, "", None]
    rows = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    found = []
    for block in (1 << 20, 64):
        monkeypatch.setattr(repeated_text, "BLOCK", block)
        part = repeated_text.Slice(rows, 50)
        part.find_anchors()
        runs = [(r, s + i, a) for r, s, n, a in zip(part.row, part.start, part.count, part.anchor) for i in range(n)]
        found.append(runs)
    assert found[0] == found[1] != []


def test_many_unclosed_tags():
    model = html_extraction.train(labelled_pages())
    story = "<article><h1>Big news</h1><p>The first part of the story is here, and it goes on for a while.</p></article>"
    page = "<nav><a href=/>Home</a></nav>" + story + "<div class='sidebar menu'>x</b></i></section>" * 20_000
    assert html_extraction.main_text(page, model).startswith("Big news\n\nThe first part")


def test_columns_with_any_names_survive(spark):
    names = ["_text", "_row", "row", "found", "_source", "_copies", "_language", "fp", "row_key", "a.b"]
    rows = [(i, t, "en", f"s{i % 2}", *[f"{n}{i}" for n in names]) for i, t in enumerate(_texts(40))]
    columns = ["doc_id", "text", "lang", "source", *names]
    documents = spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c == 'doc_id' else 'string'}" for c in columns))
    given = {tuple(r) for r in rows}
    for stage in (language_id.keep_identified, simhash.keep_one_per_class, source_mixing.mix_sources):
        kept = stage(documents)
        assert kept.columns == columns
        got = [tuple(r) for r in kept.collect()]
        assert got and set(got) <= given


def test_shards_are_even_and_stable(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 7 AS STRING) AS text")
    got = sharding.shard_listing(rows, 9).collect()
    sizes = np.bincount([r["shard"] for r in got], minlength=9)
    assert len(sizes) == 9 and abs(sizes - 20_000 / 9).max() < 6 * (20_000 / 9) ** 0.5
    moved = [r for r in got if r.grown_shard != r["shard"]]
    assert {r.grown_shard for r in moved} == {9}
    assert abs(len(moved) - 2000) < 6 * 2000 ** 0.5


def test_mix_follows_the_weights(spark):
    # Sources of equal size: 150% of all words by 5, 2, 1 (then 5 again) with a limit of twice a source's size.
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)) + f" {i}", "abcd"[i % 4]) for i in range(8000)] + [(8000 + i, " ", "a") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "abcd"}
    weights, left, target = dict(zip("abcd", (5, 2, 1, 5))), 1.5 * sum(sizes.values()), {}
    free = set("abcd")
    while True:
        deal = left / sum(weights[s] for s in free)
        over = {s for s in free if deal * weights[s] > 2 * sizes[s]}
        if not over:
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        free -= over
        left -= sum(target[s] for s in over)
    target |= {s: deal * weights[s] for s in free}
    taken = dict.fromkeys("abcd", 0)
    for r in source_mixing.mixing_report(documents).collect():
        source = rows[r.doc_id][2]
        assert r.target == pytest.approx(target[source]) and r.source_size == sizes[source]
        taken[source] += r.taken
    for s in "abcd":
        assert taken[s] == pytest.approx(target[s], abs=60)
    copies = source_mixing.mix_sources(documents).groupBy("doc_id").count().agg({"count": "max"}).first()[0]
    assert copies == 2


def test_packed_pieces_hold_the_tokens(spark):
    from tokenizers import Tokenizer

    texts = [*_texts(20), None, "", " ".join(_texts(200)), " ".join(_texts(90))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces: dict[int, list] = {}
    for r in packing.packing_listing(documents).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        got, at = pieces[i], 0
        assert [r.piece for r in got] == list(range(-(-len(ids) // 2048)))
        for r in got:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 2048 or r.piece == 0
            at += r.length
        assert at == len(ids)


def test_anchors_fill_buckets_evenly_and_only_recurring_runs_are_ordered():
    # Made-up random letters, so that nothing repeats but the passage put in twice.
    letters = np.random.default_rng(3).integers(97, 123, 200_000).astype(np.uint8)
    part = repeated_text.Slice(pa.table({"doc_id": [1], "text": [letters.tobytes().decode()]}), 50)
    part.find_anchors()
    sizes = np.bincount(repeated_text._bucket(part.distinct()[0], 16), minlength=16)
    assert sizes.min() > 0.8 * sizes.mean() and sizes.max() < 1.2 * sizes.mean()

    letters[1000:1060] = letters[300:360]
    begin, end = repeated_text._recurring(letters[:2000], np.array([0, 700, 2000]), 50)
    assert begin.tolist() == [300, 1000] and end.tolist() == [360, 1060]
