"""Labelled web pages to train the extraction of main text on.

Pages are put together from common parts of web sites.  Elements of the
article carry the attribute ``data-main``; everything else is furniture.  The
words are invented, so only the markup and the shape of the text can be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

_SYLLABLES = "ba co di fe gu ha jo ki lu me no pa ri so tu ve wi xo ya zu".split()

#: Elements that hold an article, outermost first.
ARTICLES = ("article", "main", "main article", "div.content", "div.post", "div#content article", "div.entry-content",
            "main div.article-body", "div.page section.story", "article div.text", "section", "div#main", "td.content")
#: Parts around it: the elements that hold them and the kind of text inside.
FURNITURE = (
    ("nav ul", "links"), ("header nav ul", "links"), ("div.menu ul", "links"), ("div#navigation ul", "links"),
    ("ul.breadcrumbs", "links"), ("div.pagination", "links"), ("div.tags", "links"), ("div.share-buttons ul", "links"),
    ("header", "short"), ("header div.logo", "short"), ("div.header", "short"), ("div#header", "short"),
    ("footer", "short"), ("div.footer", "short"), ("footer div.copyright", "short"), ("footer", "text"), ("div#footer", "text"),
    ("aside", "text"), ("aside", "links"), ("aside div.widget", "short"), ("div.sidebar", "text"), ("div#sidebar ul", "links"),
    ("div.ad", "short"), ("div.ad", "text"), ("div.ads", "short"), ("div.advert", "text"), ("div.advertisement", "short"),
    ("div.banner", "short"), ("div.promo", "text"), ("div.sponsored", "text"), ("aside.ad", "text"),
    ("div.cookie-notice", "text"), ("div.cookie", "text"), ("div.notice", "text"), ("div.consent-banner", "text"),
    ("div.alert", "short"), ("div#gdpr", "text"), ("div.popup", "text"),
    ("form", "short"), ("form", "text"), ("form.search", "short"), ("div.newsletter form", "text"), ("form.login", "short"),
    ("section.comments", "text"), ("div.comments", "text"), ("div#comments ul", "items"), ("section#comments article", "text"),
    ("div.comment", "text"), ("ol.comment-list", "items"), ("div.related ul", "links"), ("div.related-posts", "links"),
)
#: Parts that sites put inside the article's own element.
INSIDE = (
    ("div.ad", "text"), ("div.ad", "short"), ("aside", "text"), ("aside.promo", "short"), ("form", "short"), ("div.share", "links"),
    ("section.comments", "text"), ("div.comments", "text"), ("div.comments ul", "items"), ("footer", "links"), ("footer", "short"),
    ("nav", "links"), ("div.newsletter", "text"), ("div.related ul", "links"), ("div.notice", "text"), ("div.sponsored", "text"),
)


class _Writer:
    def __init__(self, rng: Random):
        self.rng = rng

    def words(self, low: int, high: int) -> str:
        words = ["".join(self.rng.choices(_SYLLABLES, k=self.rng.randrange(1, 5))) for _ in range(self.rng.randrange(low, high))]
        return " ".join(words).capitalize() + self.rng.choice([".", ".", ".", "", "!"])

    def wrap(self, path: str, inner: str) -> str:
        for step in reversed(path.split()):
            tag, _, name = step.partition("." if "." in step else "#")
            kind = "class" if "." in step else "id"
            inner = f'<{tag} {kind}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"
        return inner

    def part(self, path: str, kind: str) -> str:
        rows = range(self.rng.randrange(1, 6))
        if kind == "links":
            one = "<li><a href='/x'>{}</a></li>" if path.split()[-1][:2] in ("ul", "ol") else "<a href='/x'>{}</a> "
            return self.wrap(path, "".join(one.format(self.words(1, 4)) for _ in rows))
        if kind == "items":
            return self.wrap(path, "".join(f"<li>{self.words(4, 50)}</li>" for _ in rows))
        if kind == "short":
            return self.wrap(path, self.words(1, 12))
        inner = "".join(f"<p>{self.words(4, 60)}</p>" for _ in rows)
        return self.wrap(path, inner if self.rng.random() < 0.6 else self.words(5, 50))

    def article(self) -> str:
        out = [f"<h1 data-main>{self.words(2, 12)}</h1>"] if self.rng.random() < 0.8 else []
        if out and self.rng.random() < 0.15:
            out = [f"<header>{out[0]}</header>"]
        for _ in range(self.rng.randrange(1, 12)):
            draw = self.rng.random()
            if draw < 0.1:
                out.append(f"<h2 data-main>{self.words(1, 8)}</h2>")
            elif draw < 0.16:
                out.append("<ul>" + "".join(f"<li data-main>{self.words(2, 25)}</li>" for _ in range(3)) + "</ul>")
            elif draw < 0.2:
                out.append(f"<blockquote data-main>{self.words(5, 40)}</blockquote>")
            elif draw < 0.25:
                out.append(f"<table><tr><td data-main>{self.words(1, 6)}</td><td data-main>{self.words(1, 6)}</td></tr></table>")
            elif draw < 0.35:
                out.append(f"<p data-main><b>{self.words(1, 30)}<br>")
            else:
                link = f" <a href='/y'>{self.words(1, 4)}</a> " if self.rng.random() < 0.2 else " "
                out.append(f"<p data-main>{self.words(1, 90)}{link}{self.words(1, 60)}</p>")
            if self.rng.random() < 0.08:
                out.append(self.part(*self.rng.choice(INSIDE)))
        if self.rng.random() < 0.4:
            out.append(self.part(*self.rng.choice(INSIDE)))
        return "".join(out)


def labelled_pages(count: int = 600, seed: int = 11) -> Iterator[str]:
    rng = Random(seed)
    write = _Writer(rng)
    for _ in range(count):
        around = [write.part(*part) for part in rng.choices(FURNITURE, k=rng.randrange(1, 9))]
        place = rng.randrange(len(around) + 1)
        article = write.article()
        if rng.random() < 0.95:
            article = write.wrap(rng.choice(ARTICLES), article)
        yield "<html><body>" + "".join([*around[:place], article, *around[place:]]) + "</body></html>"
