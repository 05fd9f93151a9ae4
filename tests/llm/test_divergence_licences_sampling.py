"""Source divergence, licence scan and target sampling against plain versions of their rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tijara.llm import license_scan, perfect_hash, radix_ranks, target_sampling, term_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int, n long, _place long"


def _rows() -> list[tuple]:
    """Made-up documents with nulls, blanks, repeated rows, mixed alphabets, licence lines and one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 4))) for _ in range(60)] + ["MIT", "License", "Apache", "x1", "Ärger", "straße"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [text(rng.randrange(1, 80)) for _ in range(60)] + [text(5000)]
    texts += ["Released under the MIT License.", "mit-license, MIT LICENSE; mit  license mit", "GNU General Public License v3, Apache License",
              "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated files",
              "Licensed under CC BY-NC 4.0", "general public", None, "", " .,", "mıt lİcense", "\u212a MIT LICENSE\u212a", "a" * 100 + " tail"]
    rows = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 7 else None, "t", 1, 2, 3) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[61], (None, text(30), "en", "s9", None, None, None, None), (None, text(25), "xx", "s9", None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _divergence(rows, least, top):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _fold(text))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents.keys() | {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in own.items()}, share({t: sum(c[t] for c in own.values()) for t in kept})
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(-f(p[s][t], q[t]), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -v, r) for r, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("sent,dense", [(1 << 18, 1 << 22), (40, 100), (0, 0)])
def test_divergence_matches_a_plain_count(documents, rows, monkeypatch, sent, dense):
    monkeypatch.setattr(term_divergence, "SENT_TERMS", sent)
    monkeypatch.setattr(term_divergence, "DENSE_SLOTS", dense)
    monkeypatch.setattr(term_divergence, "SHARD_TERMS", 16)
    monkeypatch.setattr(term_divergence, "BLOCK_TERMS", 20)
    got = term_divergence.source_divergence(documents, 5, 4)
    assert sorted(tuple(r) for r in got.select("lang", "source", "part", "item", "value", "rank").collect()) == _divergence(rows, 5, 4)


def test_shares_do_not_overflow():
    import numpy as np
    counts, total = np.array([0, 7 * 10 ** 14, 10 ** 15]), np.int64(3 * 10 ** 15)
    assert term_divergence.shares(counts, total, 9).tolist() == [1 + 10 ** 9 * (int(c) + 2) // (int(total) + 18) for c in counts]


def test_perfect_hash_has_no_gaps():
    terms = [f"t{i}".encode() for i in range(5000)]
    built = perfect_hash.PerfectHash(terms)
    assert sorted(built.find(terms)) == list(range(5000))
    assert (built.find([b"t5000", b"", b"x"]) == -1).all()
    assert built.terms[built.find([b"t77"])[0]] == b"t77"


def test_licence_names_match_a_plain_search(documents, rows):
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _fold(text))
        places = [(i, label) for name, label in names.items() for i in range(len(words)) if tuple(words[i:i + len(name)]) == name]
        at = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    found = license_scan.license_scan(documents).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(want, key=key)
    for r in found:
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels)
    labels = {r.doc_id: r.labels for r in found}
    assert (labels[64], labels[65]) == ("mit", "cc-by-nc")  # one word more and one less; a Creative Commons line


def test_rank_of_any_keys(spark):
    rng = random.Random(1)
    edge = [-1 << 63, (1 << 63) - 1, 0, -1, 65535, 65536]
    rows = [(rng.choice(edge + [rng.getrandbits(40)]), rng.choice(edge)) for _ in range(300)]
    got = radix_ranks.with_rank(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"], "rank").orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r["rank"] for r in got] == list(range(1, 301))
    same = radix_ranks.with_rank(spark.createDataFrame([(1,)] * 9, "a long").repartition(3), ["a"], "rank")
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 10))


@pytest.mark.parametrize("longest", [1, 3])
def test_sampling_matches_a_plain_version(spark, documents, rows, longest):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _fold(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    goal = ["straße x1 x1 ab", None, "abc MIT license"]
    own, target = Counter(b for r in rows for b in runs(r[1])[1]), Counter(b for t in goal for b in runs(t)[1])
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (own.total() + 10000) / ((own[b] + 1) * (target.total() + 10000))))
    scored = []
    for doc_id, text, *_ in rows:
        n, found = runs(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((n, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    last = 1 << 63
    fit = sorted((r for r in scored if r[0] >= 20), key=lambda r: (-r[4], last if r[1] is None else r[1]))
    want = [(*r[1:], i if i <= len(fit) * 10 // 100 else None) for i, r in enumerate(fit, 1)] + [(*r[1:], None) for r in scored if r[0] < 20]
    got = target_sampling.resample_to_target(documents, spark.createDataFrame([(t,) for t in goal], "text string"), longest=longest).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_long_texts_are_read_in_blocks(monkeypatch):
    whole = [b for _, b in target_sampling._runs(b"one two three four five six seven", 3)]
    cut = target_sampling.word_runs
    monkeypatch.setattr(target_sampling, "word_runs", lambda data, overlap: cut(data, overlap, 6))
    parts = [b for _, b in target_sampling._runs(b"one two three four five six seven", 3)]
    assert len(parts) > len(whole)
    assert sorted(x for b in parts for x in b) == sorted(x for b in whole for x in b)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert term_divergence.source_divergence(nothing).count() == 0
    assert license_scan.license_scan(nothing).count() == 0
    assert target_sampling.resample_to_target(nothing, nothing).count() == 0
