"""Extract the main text of web pages with a tree-structured graphical model.

Every block element of a page is a node in one of three states: it holds the page, it belongs to
the article, or it is clutter such as menus, notices and comments. A node's own features speak for
a state, and each parent and child speak for pairs of states: a paragraph looks the same in an
article and in a cookie notice, and only its ancestors tell which it is. Sum-product messages from
the leaves to the root and back give the exact probability of each node's state.

The weights are trained on generated labelled pages (``html_examples``), a fixed number of them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.html_blocks import Block, parse
from kestrel.llm.html_examples import labelled_pages
from kestrel.llm.text import steps

STATES = ("outer", "content", "other")
#: Pages that the weights are trained on.
TRAINING_PAGES = 200
#: Elements with a feature of their own.
TAGS = (
    "page html head body main article section div nav header footer aside form p h1 h2 h3 h4 ul ol li dl dd dt table tr td th "
    "blockquote pre figure figcaption address details button"
).split()
#: Words in an element's class, id or role that hint at its part in the page.
HINTS = {
    "article": "article post entry story text prose", "main": "content main body", "frame": "wrapper container page site layout row",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager", "head": "header masthead topbar logo",
    "foot": "footer copyright colophon legal", "side": "sidebar widget aside complementary rail",
    "advert": "ad ads advert adverts advertisement sponsored sponsor promo promotion banner", "notice": "cookie cookies consent notice alert popup modal gdpr overlay",
    "comments": "comment comments reply replies disqus respond discussion", "share": "share sharing social follow",
    "more": "related recommended recommendations tags trending popular links posts", "form": "newsletter subscribe signup login search form register",
}
_TAG_AT = {tag: i + 1 for i, tag in enumerate(TAGS)}
_HINT_AT = {word: len(TAGS) + 1 + i for i, words in enumerate(HINTS.values()) for word in words.split()}
_LINKED = len(TAGS) + len(HINTS) + 1
FEATURES = _LINKED + 1


def _features(block: Block) -> set[int]:
    """Places of the features that a block has; the first one is common to all."""
    own = {0, *([_TAG_AT[block.tag]] if block.tag in _TAG_AT else [])}
    own.update(_HINT_AT[word] for word in re.findall("[a-z]+", block.names) if word in _HINT_AT)
    if block.linked * 2 > sum(map(len, block.texts)) > 0:
        own.add(_LINKED)
    return own


class Forest:
    """The trees of many pages as arrays, ordered so that messages pass one level at a time."""

    def __init__(self, pages: list[list[Block]]):
        starts = list(accumulate(map(len, pages), initial=0))
        every = [b for blocks in pages for b in blocks]
        own = [_features(b) for b in every]
        sizes = [len(f) for f in own]
        self.node, self.first = np.repeat(np.arange(len(own)), sizes), np.cumsum([0, *sizes[:-1]])
        self.feature = np.array([i for f in own for i in f], int)
        self.parent = np.array([b.parent + start if b.parent >= 0 else -1 for start, blocks in zip(starts, pages) for b in blocks], int)
        depth = np.array([b.depth for b in every], int)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
        self.starts, self.size = starts, len(every)

    def by_feature(self, nodes: np.ndarray) -> np.ndarray:
        """Sums of a value per node and state over the nodes that have each feature."""
        return np.stack([np.bincount(self.feature, column[self.node], FEATURES) for column in nodes.T], 1)

    def marginals(self, unary: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each node's state, and the expected count of each (parent, child) pair of states."""
        own = np.add.reduceat(unary[self.feature], self.first) if self.size else np.zeros((0, 3))
        message = np.zeros((self.size, 3))
        for level in reversed(self.levels):  # from the leaves to the root
            message[level] = np.logaddexp.reduce(own[level][:, None, :] + pair, axis=2)
            np.add.at(own, self.parent[level], message[level])
        belief, pairs = own.copy(), np.zeros((3, 3))
        for level in self.levels:  # and back: what the rest of the page says about the parent
            rest = (belief[self.parent[level]] - message[level])[:, :, None] + pair
            both = rest + own[level][:, None, :]
            both = np.exp(both - np.logaddexp.reduce(both, axis=(1, 2), keepdims=True))
            pairs += both.sum(0)
            belief[level] = own[level] + np.logaddexp.reduce(rest, axis=1)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True)), pairs


@lru_cache(maxsize=2)
def train(pages: int = TRAINING_PAGES, seed: int = 5, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of state pairs that make the labels of generated pages most likely."""
    examples = [parse(page)[0] for page in labelled_pages(pages, seed)]
    forest = Forest(examples)
    truth = np.array([STATES.index(b.truth or "outer") for blocks in examples for b in blocks])
    linked = forest.parent >= 0
    seen, seen_pairs = forest.by_feature(np.eye(3)[truth]), np.zeros((3, 3))
    np.add.at(seen_pairs, (truth[forest.parent[linked]], truth[linked]), 1)
    weights, speed, size = np.zeros((FEATURES + 3, 3)), np.zeros((FEATURES + 3, 3)), np.zeros((FEATURES + 3, 3))
    for step in range(1, rounds + 1):
        found, pairs = forest.marginals(weights[:FEATURES], weights[FEATURES:])
        slope = np.vstack((seen - forest.by_feature(found), seen_pairs - pairs)) / pages - 0.002 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights[:FEATURES], weights[FEATURES:]


def main_texts(pages: list[str], weights: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The article of each page: its blocks in page order, one to a line."""
    parsed = [parse(page) for page in pages]
    forest = Forest([blocks for blocks, _ in parsed])
    chosen = forest.marginals(*weights)[0][:, 1] > 0.5
    return ["\n".join(text for at, text in found if chosen[start + at]) for start, (_, found) in zip(forest.starts, parsed)]


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page; a column of that name is replaced.

    The whole page is read. Null and empty pages, and pages that hold only clutter, have an empty
    text. Repeated rows each keep theirs. Broken markup is read as browsers do: missing end tags are
    implied, and an open comment or script runs to the end.
    """
    weights = train()

    def run(column: pa.Array) -> pa.Array:
        texts = []
        for part in steps(column):
            texts += main_texts([page or "" for page in part.to_pylist()], weights)
        return pa.array(texts, pa.string())

    return pages.withColumn(out, F.arrow_udf(run, "string").asNondeterministic()(F.col(f"`{html}`").cast("string")))
