"""Main text of pages: held-out accuracy, broken markup, and the project's pages. All pages are made up."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from kestrel.llm import main_text, queries
from kestrel.llm.html_blocks import parse
from kestrel.llm.html_examples import labelled_pages

PAGE = """<!doctype html><HTML><head><title>no</title><style>p{a:"<p>"}</style></head><body class="home">
<div class="cookie-notice"><p>We use cookies to make this long sentence about nothing much at all.</p></div>
<nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<article><h1>Caf&eacute; &amp;  co</h1><p>First <b>bold<br>line</b>&nbsp;here.<p>Short.
<script>var x = "</p>";</script><div class="ad">Buy it now, it is cheap and good and fine.</div><p title='a > b'>1 < 2 &#x41;</p></article>
<section class="comments"><p>I liked this article, it was long and full of good words.</p></section>
<footer>&copy; nobody</footer><!-- open"""


def test_one_page():
    text = "Café & co\nFirst bold line here.\nShort.\n1 < 2 A"
    assert main_text.main_texts([PAGE, "", PAGE], main_text.train()) == [text, "", text]


def test_held_out_pages():
    """Blocks of pages that the model has not seen: nearly all are kept or left out rightly."""
    weights, wrong, total = main_text.train(), 0, 0
    for page in labelled_pages(150, 77):
        blocks, found = parse(page)
        want = [text for at, text in found if blocks[at].truth == "content"]
        got = main_text.main_texts([page], weights)[0].split("\n") if want else []
        wrong, total = wrong + len(set(want) ^ set(got)), total + len(found)
    assert wrong / total < 0.01


def test_messages_give_exact_marginals():
    """Compared with a sum over all states of a small tree."""
    blocks = parse("<div><p>a</p><ul><li>b<li>c</ul></div>")[0]
    forest, rng = main_text.Forest([blocks]), np.random.default_rng(1)
    unary, pair = rng.normal(size=(main_text.FEATURES, 3)), rng.normal(size=(3, 3))
    found, pairs = forest.marginals(unary, pair)
    n, total, want, want_pairs = len(blocks), 0.0, np.zeros((len(blocks), 3)), np.zeros((3, 3))
    for states in np.ndindex(*[3] * n):
        score = sum(unary[f, states[i]] for i, f in zip(forest.node, forest.feature))
        score = np.exp(score + sum(pair[states[b.parent], states[i]] for i, b in enumerate(blocks) if b.parent >= 0))
        total += score
        for i, b in enumerate(blocks):
            want[i, states[i]] += score
            if b.parent >= 0:
                want_pairs[states[b.parent], states[i]] += score
    assert np.allclose(found, want / total) and np.allclose(pairs, want_pairs / total)


@pytest.mark.parametrize("page", ["<" * 50000, "<a " * 50000, '<a "' * 50001 + ">", "<div>" * 5000 + "</p>" * 5000, "<!--" * 50000, "<a " * 50000 + "<!--", "</x>" * 50000, "<p>" * 50000, "&" * 50000])
def test_hostile_pages_end_soon(page):
    main_text.main_texts([page], main_text.train())


def test_table_of_pages(spark):
    """Null, empty, repeated and very long pages, and a column with the result's name."""
    long = "<article>" + "<p>word word</p>" * 200_000 + "</article>"
    rows = [(1, None, 5), (2, "", 5), (3, PAGE, 5), (3, PAGE, 5), (4, long, 5), (5, "<nav><a href='/'>x</a></nav>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).select("page_id", "text").collect()}
    assert (got[1], got[2], got[5]) == ("", "", "") and got[3].startswith("Café") and got[4].count("\n") == 199_999
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_query_over_odd_rows(spark, data_root):
    """The article of each page, cut out by its element."""

    def article(page: str | None) -> str:
        inner = re.search(r"<article>(.*?)(</article>|$)", page or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", inner[1].replace("<b>", "").replace("<br>", " ")) if inner else []
        return "\n".join(t for t in (" ".join(html.unescape(p).split()) for p in parts) if t)

    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()
    want = sorted((r.page_id, r.url, article(r.html), len(article(r.html))) for r in pages)
    assert sorted(map(tuple, queries.page_main_text(spark, f"{data_root}/odd").collect())) == want
