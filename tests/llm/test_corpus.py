"""Corpus operations against plain versions of the same rules, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tijara.llm import (
    crf, fingerprints, html_extraction, language_id, line_quality, merged_bwt, packing, repeated_text, sharding, simhash,
    source_mixing, topk_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, target string, score int"


def _rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, nulls, blanks, repeated rows and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(40), text(120)
    texts = [text(rng.randrange(1, 200)) for _ in range(40)]
    texts += [base] * 5 + [base + " end", base.replace(" ", "\n", 3), text(30) + passage + text(20), passage + text(9)]
    texts += [None, "", "   ", "é" * 80, "é" * 80 + "x", text(4000)]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), "a", "b", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, base, None, None, 1, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(spark, nothing):
    for report in (sharding.shard_listing(nothing, 4), source_mixing.mixing_report(nothing), simhash.near_duplicate_classes(nothing),
                   repeated_text.repeat_report(nothing), packing.packing_listing(nothing), fingerprints.edit_report(nothing),
                   language_id.language_report(nothing), source_mixing.mix_sources(nothing), simhash.keep_one_per_class(nothing)):
        assert report.count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.quality_report(nothing, labels).count() == 0
    assert html_extraction.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert topk_search.top_k(vectors, vectors).count() == 0


def test_shards_move_only_to_the_new_one(documents, rows):
    got = sharding.shard_listing(documents, 5).collect()
    assert len(got) == len(rows)
    for shard in range(5):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r["shard"], 5) for r in got)


def test_mix_meets_targets(documents, rows):
    got = source_mixing.mixing_report(documents).collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in targets)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    mixed = source_mixing.mix_sources(documents)
    assert mixed.columns == documents.columns


def test_near_duplicates_match_all_pairs(documents, rows):
    prints = [simhash.fingerprint(r[1], 3) & (2 ** 64 - 1) for r in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                root = [root[j] if x == root[i] else x for x in root]
    least = {c: min((r[0] for r, x in zip(rows, root) if x == c and r[0] is not None), default=None) for c in root}
    want = sorted((r[0] or -1, f"{p:016x}", least[c]) for r, p, c in zip(rows, prints, root))
    got = sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in simhash.near_duplicate_classes(documents).collect())
    assert got == want
    assert simhash.keep_one_per_class(documents).count() == len(set(root))


def test_repeats_match_a_plain_search(documents, rows, monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 4000)
    last, first = 2 ** 63 - 1, {}
    data = [(last if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for i, b in data:
        for j in range(len(b) - 49):
            first[b[j:j + 50]] = min(first.get(b[j:j + 50], last), i)
    want = []
    for i, b in data:
        gone = [False] * len(b)
        for j in range(len(b) - 49):
            if first[b[j:j + 50]] < i:
                gone[j:j + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = [(last if r.doc_id is None else r.doc_id, *r[1:]) for r in repeated_text.repeat_report(documents).collect()]
    assert sorted(got) == sorted(want)
    assert repeated_text.drop_repeats(documents).columns == documents.columns


def test_merged_transforms_group_equal_prefixes(monkeypatch):
    monkeypatch.setattr(merged_bwt, "SHARD", 50)
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab\x00", k=rng.randrange(1, 40))) for _ in range(20)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
    data, want = b"".join(strings), {}
    for a, b in zip(bounds, bounds[1:]):
        for i in range(a, b - 5):
            want.setdefault(data[i:i + 6], set()).add(int(i))
    position, new = merged_bwt.equal_prefixes(np.frombuffer(data, np.uint8), bounds, 6)
    got = [set(g.tolist()) for g in np.split(position, np.flatnonzero(new)[1:])]
    assert got == [want[k] for k in sorted(want)]


def test_packing_round_trip(documents, rows):
    got = packing.packing_listing(documents).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in got:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 2048
    assert len(end) <= -(-sum(end.values()) // 2048) + 1
    assert sum(r.piece == 0 for r in got) == len(rows)


def test_token_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r[1] or "" for r in _rows()] + ["a  b", " a\n b\t c ", "don't  stop  now", "x  y", "1 000 €!", "\n\n", "a \nb"]
    # Made-up texts with very long white space, and with the name of a special token as ordinary text.
    texts += ["a" + " " * 20000 + "b" + "\n" * 15000 + "c" + " \t" * 9000, " " * 12000, "\n" * 1_500_000 + " x", "end <|endoftext|> start"]
    flat, counts = packing.tokenizer(path).encode(pa.array(texts))
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert flat.tolist() == [i for w in want for i in w]


def test_fingerprints_estimate_weighted_jaccard():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    for _ in range(5):
        a, b = (rng.choices(words, weights=[rng.random() ** 3 for _ in words], k=150) for _ in range(2))
        low = sum(min(a.count(w), b.count(w)) for w in words)
        high = sum(max(a.count(w), b.count(w)) for w in words)
        own = fingerprints.signatures([" ".join(a), " ".join(b)], 1024)
        assert (own[0] == own[1]).mean() == pytest.approx(low / high, abs=0.06)
    assert (fingerprints.signatures(["b a a"]) == fingerprints.signatures(["a  b\na"])).all()


def test_edit_report_uses_the_next_document(documents, rows):
    got = {r.doc_id: r for r in fingerprints.edit_report(documents).collect() if r.doc_id not in (None, 3)}
    for i in range(5, 50):
        text, after = rows[i][1] or "", rows[i - 1][1] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(300, 12)) * rng.gamma(1, 20, size=(300, 1)))
    vectors[50:90] = vectors[50]  # ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (400, None)],
                                  "id long, vector array<double>")
    got = topk_search.top_k(table, table.where("id % 20 = 0"), 15).collect()
    want = []
    for q in range(0, 300, 20):
        best = sorted((-float(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:15]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == want


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    scores, pairs, first = rng.normal(size=(6, 2)), rng.normal(size=(2, 2)), rng.normal(size=2)
    weight = np.zeros((6, 2))
    for n in range(64):
        path = [n >> i & 1 for i in range(6)]
        w = np.exp(first[path[0]] + sum(scores[i, y] for i, y in enumerate(path)) + sum(pairs[a, b] for a, b in zip(path, path[1:])))
        weight[range(6), path] += w
    chain = crf.Chain(np.zeros((1, 2)), pairs, first)
    begins = np.arange(600) % 6 == 0
    got = chain.marginals(np.tile(scores, (100, 1)), begins)
    assert np.abs(got - np.tile(weight / weight.sum(axis=1, keepdims=True), (100, 1))).max() < 1e-5


def test_language_of_held_out_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    found = language_id.language_report(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found) > 0
    # Invented mixed text: the words of two documents in turn.
    texts = {r.lang: r.text for r in documents.where("length(text) > 400").collect()}
    mixed = " ".join(texts["de"].split()[:30] + texts["es"].split()[:30])
    spans = language_id.word_spans(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), language_id.train(documents)).collect()
    label = {w: s.lang for s in spans for w in range(s.first_word, s.last_word + 1)}
    assert sum(label[w] == ("de" if w < 30 else "es") for w in range(60)) >= 54


def test_language_learns_from_untidy_texts(spark):
    # Made-up labelled texts with blanks at both ends, without words, and columns named like the operation's own.
    rows = [(4 * i + j, t, lang, "x") for i in range(12) for j, (t, lang) in enumerate(
        [("  the cat sat on the mat\n\n", "en"), ("\u00a0der Hund lief durch den Wald ", "de"), (" \t", "en"), ("", "de")])]
    docs = spark.createDataFrame(rows + [(None, None, None, None)], "doc_id long, text string, lang string, language string")
    for r in language_id.language_report(docs).collect():
        text = (r.doc_id is not None and rows[r.doc_id][1].strip()) or ""
        assert r.lang_pred == ("und" if not text else "en" if text.startswith("the") else "de")
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 24
    model = language_id.train(docs)
    for text, lang in (("", "und"), (None, "und"), ("a", None)):
        alone = spark.createDataFrame([(text,)], "text string")
        found = language_id.with_language(alone, model).first().language.lang
        assert found == lang if lang else found in ("de", "en")
    blank = docs.where("text is null or trim(text) in ('', '\t')")
    assert {r.lang_pred for r in language_id.language_report(blank).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = line_quality.quality_report(documents, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found) > 0


def test_main_text_of_a_page(spark):
    # A made-up page with unclosed tags and reader comments inside the article.
    page = ("<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            "<div class='cookie-notice'>We use cookies on this site.</div><article><h1>Big &amp; small\n news</h1>"
            "<p>The first part of the story is here,<br>and it goes on for a while.<p>The second part ends it, after some more words.</p>"
            "<section class='comments'><p>Nice story, I liked it very much!</p></section></article><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_extraction.page_texts(pages).collect()}
    assert got[1].text == ("Big & small news\n\nThe first part of the story is here, and it goes on for a while.\n\n"
                           "The second part ends it, after some more words.")
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "")


def test_a_head_may_lack_its_end_tag(spark):
    # Made-up pages.
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><p>No scripts</p></noscript><style>p {}</style>\n"
    story = "<article><h1>Big news</h1><p>The first part of the story is here, and it goes on for a while.</p></article></html>"
    whole = html_extraction.leaf_blocks(f"{head}</head><body>{story}")
    assert [text for text, *_ in whole] == ["Big news", "The first part of the story is here, and it goes on for a while."]
    assert html_extraction.leaf_blocks(f"{head}<body>{story}") == whole
    assert html_extraction.leaf_blocks(head + story) == html_extraction.leaf_blocks(f"{head}</head>{story}")
    for start in ("", "<b>", "<a href=/>"):
        assert [text for text, *_ in html_extraction.leaf_blocks(f"{head}{start}Words<p>More")] == ["Words", "More"]
    pages = spark.createDataFrame([(1, "u", f"{head}<body>{story}")], "page_id long, url string, html string")
    assert html_extraction.page_texts(pages).first().text == "\n\n".join(text for text, *_ in whole)


def test_language_sample_counts_copies_once(spark, monkeypatch):
    # Made-up texts: one language is a single text many times over, one has a few texts with copies, one only different texts.
    rows = [("der Hund lief durch den Wald", "de")] * 300 + [(f"le chat dort {i % 7}", "fr") for i in range(21)]
    rows += [(f"the cat sat on mat {i}", "en") for i in range(300)]
    read, switched = [], language_id._switched
    monkeypatch.setattr(language_id, "_switched", lambda texts, *rest: read.extend(texts) or switched(texts, *rest))
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string").repartition(4), sample=10)
    assert model.languages == ["de", "en", "fr"]
    assert len(read) == len(set(read)) == 1 + 10 + 7


def test_as_many_texts_are_learned_from_however_many_there_are(spark, monkeypatch):
    """A language with a few more documents is learned by the same rule."""
    learned, switched = [], language_id._switched
    monkeypatch.setattr(language_id, "_switched", lambda texts, *rest: learned.append(len(texts)) or switched(texts, *rest))
    for n in (11, 13):
        language_id.train(spark.createDataFrame([(f"made up text {i}", "en") for i in range(n)], "text string, lang string"), sample=3)
    assert learned == [3, 3]
