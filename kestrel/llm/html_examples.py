"""Generated labelled pages for training the main-text model. All words and names are made up.

Every block element carries ``data-truth``: ``outer`` for what holds the whole page, ``content`` for the
article and what belongs to it, and ``other`` for everything else.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren tu sol va ne dor pi es an ti ber la qui zu".split()
CONTENT_NAMES = ["article", "post", "entry-content", "content", "story-body", "main-content", "article-body", "post-content", "text"]
#: Names of what surrounds an article, by element.
OTHER_NAMES = {
    "div": [
        "ad", "ads", "advert", "ad-slot", "sponsored", "promo banner", "sidebar", "widget", "menu", "nav-links", "breadcrumb", "footer",
        "site-header", "masthead", "cookie-notice", "consent-banner", "newsletter-signup", "popup", "alert notice", "comments", "comment-list",
        "share-buttons", "social", "related-posts", "recommended", "pagination", "login", "search-box", "copyright", "tags",
    ],
    "section": ["comments", "related", "sidebar", "newsletter", "promo", "replies"],
    "ul": ["menu", "nav", "breadcrumbs", "social", "tags", "pagination"],
}


class _Page:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        """Words with or without signs, so that the signs mean nothing."""
        rng = self.rng
        signs = rng.choice(["", "", "", "###", "&amp;&amp;", "$$$"])
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + signs for _ in range(rng.randint(low, high))) + rng.choice([".", ".", ""])

    def element(self, tag: str, truth: str, inner: str, name: str = "") -> str:
        given = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f'<{tag}{given} data-truth="{truth}">{inner}</{tag}>'

    def prose(self, truth: str, low: int, high: int) -> str:
        """Paragraphs of any length: short ones are no sign of clutter."""
        long = lambda: self.words(1, self.rng.choice([3, 15, 60, 120]))
        return "".join(self.element("p", truth, long()) for _ in range(self.rng.randint(low, high)))

    def links(self, tag: str = "ul") -> str:
        items = "".join(self.element("li", "other", f'<a href="/x">{self.words(1, 3)}</a>') for _ in range(self.rng.randint(2, 8)))
        return self.element(tag, "other", items)

    def clutter(self) -> str:
        """One part of a page around the article, or inside it."""
        rng = self.rng
        tag = rng.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "section", "ul"])
        name = rng.choice(OTHER_NAMES[tag]) if tag in OTHER_NAMES else ""
        inner = rng.choice([self.links, lambda: self.prose("other", 1, 4), lambda: self.words(2, 60), lambda: self.element("h3", "other", self.words(1, 5)) + self.prose("other", 1, 3)])()
        if tag == "form":
            inner = self.element("p", "other", self.words(2, 12)) + "<input><button data-truth=\"other\">ok</button>"
        return self.element(tag, "other", f"{self.words(1, 6)}" if tag == "ul" else inner, name)

    def article(self) -> str:
        rng, parts = self.rng, [self.element("h1", "content", self.words(1, 9))] if self.rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 5)):
            parts.append(self.prose("content", 1, 5))
            kind = rng.random()
            if kind < 0.15:
                parts.append(self.element("h2", "content", self.words(1, 6)))
            elif kind < 0.25:
                parts.append(self.element("ul", "content", "".join(self.element("li", "content", self.words(2, 15)) for _ in range(rng.randint(2, 5)))))
            elif kind < 0.35:
                parts.append(self.element("blockquote", "content", self.prose("content", 1, 2)))
            elif kind < 0.42:
                parts.append(self.element("table", "content", self.element("tr", "content", self.element("td", "content", self.words(1, 5)) * 3)))
            elif kind < 0.5:
                parts.append(self.clutter())
        inner, kind = "".join(parts), rng.random()
        if kind < 0.5:
            return self.element("article", "content", inner, rng.choice(["", "", "", *CONTENT_NAMES]))
        if kind < 0.6:
            return self.element("main", "content", inner)
        if kind < 0.9:
            return self.element("div", "content", inner, rng.choice(CONTENT_NAMES))
        return inner

    def html(self) -> str:
        around = lambda: "".join(self.clutter() for _ in range(self.rng.randint(0, 4)))
        body = around() + self.article() + around()
        for _ in range(self.rng.randint(0, 2)):
            body = self.element("div", "outer", around() + body + around(), self.rng.choice(["", "wrapper", "container", "page"]))
        return f'<html data-truth="outer"><head data-truth="other"><title>t</title></head><body data-truth="outer">{body}</body></html>'


def labelled_pages(count: int, seed: int) -> list[str]:
    """``count`` pages; equal seeds give equal pages."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(count)]
