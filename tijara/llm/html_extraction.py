"""Main text of web pages.

A page is read into leaf blocks: runs of text between block-level tags.  A
conditional random field labels each as article text or furniture from the
tags, classes and ids around it, its length, its share of link text and its
neighbours' labels; the most probable labels of the whole page are found at
once (Viterbi).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tijara.llm import crf
from tijara.llm.sample_pages import labelled_pages
from tijara.session import ship_package

FEATURES = 1 << 14
#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q ruby rt rp "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea button".split())
#: What an opening tag closes: the same tag, or one of these, left open.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
_NAME = re.compile(r"[a-z]+")


@lru_cache(maxsize=1 << 16)
def _feature(name: str) -> int:
    return xxhash.xxh32_intdigest(name) % FEATURES


class _Element(NamedTuple):
    """An open element: its features, whether it holds main text, and the scores of all features open so far."""

    tag: str
    features: tuple[int, ...]
    main: bool
    scores: tuple[float, ...]


class _Blocks(HTMLParser):
    """Collects leaf blocks as ``(text, look, labelled as main)``.

    The features of open elements are counted as tags open and close, so a
    block costs the same however deeply it lies.  With ``weights`` (a list per
    feature) a look is the block's score for each label, otherwise the sorted
    numbers of its features.
    """

    def __init__(self, weights: list[list[float]] | None = None):
        super().__init__(convert_charrefs=True)
        self.weights = weights
        self.root = _Element("", (), False, tuple([0.0] * len(weights[0])) if weights else ())
        self.open: list[_Element] = []
        self.tags: Counter[str] = Counter()
        self.shown: Counter[int] = Counter()
        self.hidden = 0
        self.text: list[str] = []
        self.linked = self.links = 0
        self.blocks: list[tuple[str, tuple[float, ...], bool]] = []

    @property
    def top(self) -> _Element:
        return self.open[-1] if self.open else self.root

    def _scores(self, new: Iterable[int]) -> tuple[float, ...]:
        """Scores of the open elements together with features that none of them has."""
        if not self.weights:
            return ()
        return tuple(map(sum, zip(self.top.scores, *[self.weights[f] for f in new])))

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            text = " ".join(words)
            share = self.linked / max(sum(map(len, self.text)), 1)
            own = {_feature(f) for f in ("", f"long{min(len(text).bit_length(), 11)}", f"links{round(share * 3)}",
                                         f"end{text[-1] in '.!?:\"'}", f"tag {self.top.tag}")}
            look = self._scores(own - self.shown.keys()) if self.weights else tuple(sorted(own | self.shown.keys()))
            self.blocks.append((text, look, self.top.main))
        self.text, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        self.links = 0
        if tag in VOID:
            return
        if tag == "body":
            self._close("head")
        elif tag not in HIDDEN and tag != "noframes":
            self._end_head()
        if self.open and (self.top.tag in CLOSES.get(tag, ()) or self.top.tag == "p"):
            self._pop()
        names = {n for k, v in attrs if k in ("class", "id", "role") for n in _NAME.findall((v or "").lower())}
        features = {_feature(f) for f in (f"in {tag}", f"{self.top.tag}>{tag}", *[f"named {n}" for n in names])}
        main = self.top.main or any(k == "data-main" for k, _ in attrs)
        self.open.append(_Element(tag, tuple(features), main, self._scores(features - self.shown.keys())))
        self.shown.update(features)
        self.tags[tag] += 1
        self.hidden += tag in HIDDEN

    def _pop(self) -> None:
        gone = self.open.pop()
        self.hidden -= gone.tag in HIDDEN
        self.tags[gone.tag] -= 1
        for f in gone.features:
            self.shown[f] -= 1
            if not self.shown[f]:
                del self.shown[f]

    def _close(self, tag: str) -> None:
        """Close the innermost open element of this name and all inside it."""
        if self.tags[tag]:
            while self.top.tag != tag:
                self._pop()
            self._pop()

    def _end_head(self) -> None:
        """The end tag of a head may be left out: what cannot stand in a head ends it."""
        if self.top.tag == "head":
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(self.links - 1, 0)
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * (self.links > 0)


def leaf_blocks(html: str, weights: list[list[float]] | None = None) -> list[tuple[str, tuple[float, ...], bool]]:
    """Text, look (see ``_Blocks``) and main mark of every leaf block."""
    parser = _Blocks(weights)
    parser.feed(html)
    parser.close()
    return parser.blocks


def train(pages: Iterable[str]) -> crf.Chain:
    """Learn from pages in which elements with article text have the attribute ``data-main``."""
    read = [blocks for blocks in map(leaf_blocks, pages) if blocks]
    kinds: dict[tuple[str, ...], int] = {}
    shown = np.array([kinds.setdefault(look, len(kinds)) for page in read for _, look, _ in page])
    sizes = np.array([len(x) for x in kinds])
    design = crf.SetDesign(np.concatenate(list(kinds)), np.cumsum(sizes) - sizes, shown, FEATURES)
    labels = np.array([int(main) for page in read for *_, main in page])
    begins = np.array([i == 0 for page in read for i in range(len(page))])
    return crf.fit(design, labels, begins, 2, rounds=120, rate=0.05, decay=1e-4)


def main_text(html: str, model: crf.Chain, weights: list[list[float]] | None = None) -> str:
    """The article text of one page; ``weights`` are the model's feature weights as lists, to convert them once."""
    blocks = leaf_blocks(html, weights or model.weights.tolist())
    path = model.best_path([scores for _, scores, _ in blocks])
    return "\n\n".join(text for (text, *_), main in zip(blocks, path) if main)


def with_main_text(pages: DataFrame, model: crf.Chain | None = None, output: str = "text") -> DataFrame:
    """Add the main text of ``html``: its blocks in page order with a blank line between them.

    Character references are decoded and white space inside a block becomes one
    space.  Pages without article text, and null or empty ones, have an empty
    text; repeated rows get equal texts.  Pages are read whole, and memory grows
    with their length, not with how deeply tags are left open.  An empty table
    gives an empty result.  ``model`` defaults to one trained on the sample pages.
    """
    ship_package(pages.sparkSession)
    model = model or train(labelled_pages())

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        weights = model.weights.tolist()
        return pa.array([main_text(page.as_py() or "", model, weights) for page in html], pa.string())

    return pages.withColumn(output, extract("html"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page with its length in characters.  Other columns are ignored."""
    found = with_main_text(pages.select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
