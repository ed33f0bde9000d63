"""Benchmark passages in a corpus, found by latent semantic retrieval.

Texts are read as overlapping passages of word pairs, weighted by inverse document frequency.
A randomised singular value decomposition of all passages gives a latent space in which each
passage is compared with every benchmark item. Passages that point the same way are then
checked word by word: the longest common subsequence must cover the item, or cover most of it
and hold its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.text import list_array, steps, whole_text
from kestrel.session import materialize

WORD = re.compile(r"\w+")
#: Turns the ASCII characters that are in no word into blanks.
BLANKS = {i: " " for i in range(128) if not WORD.match(chr(i))}
#: A passage is two neighbouring strides, so any run of up to one stride lies whole in a passage.
STRIDE = 32
#: Items whose latent space is built and searched at once.
BLOCK_ITEMS = 256
#: Latent directions beyond the items' own, and further random ones that steady their estimate.
CORPUS_DIRECTIONS, SPARE_DIRECTIONS = 32, 16
#: Least latent cosine of a candidate, or share of the item's weight that it covers, and least shares of an item's words found in order,
#: without and with its answer.
COSINE, VERBATIM, PARAPHRASE = 0.2, 0.8, 0.6
#: Words at an item's end that stand for its answer if none is given.
ANSWER_WORDS = 8
HITS_AT_ONCE = 1 << 14
MATCHES = "array<struct<item_id:long,cosine:double,word_share:double,answer_found:boolean>>"


def _words(text: str | None) -> list[str]:
    text = (text or "").lower()
    # Splitting at blanks finds the same words in half the time.
    return text.translate(BLANKS).split() if text.isascii() else WORD.findall(text)


def common_words(words: list[str], other: dict[str, int], size: int) -> int:
    """Length of the longest common subsequence; ``other`` has the places of each word as bits."""
    row = full = (1 << size) - 1
    for word in words:
        if places := other.get(word):
            hit = row & places
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


def _places(words: list[str]) -> dict[str, int]:
    out: dict[str, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


class Items:
    """A block of benchmark items and the word pairs that occur in them."""

    def __init__(self, rows: list[tuple[int, str, str | None]]):
        self.ids = [r[0] for r in rows]
        self.words = [_words(r[1]) for r in rows]
        self.answers = [_words(r[2]) or words[-ANSWER_WORDS:] for r, words in zip(rows, self.words)]
        pairs = {p for words in self.words for p in zip(words, words[1:])}
        self.terms = {pair: i for i, pair in enumerate(sorted(pairs))}

    def hits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Passage and term of every known word pair; each pair lies in up to two passages."""
        known = self.terms.get
        found = [(i, t) for i, pair in enumerate(zip(words, words[1:])) if (t := known(pair)) is not None]
        if not found:
            return np.array([], np.int32), np.array([], np.int32)
        at, term = np.array(found, dtype=np.int32).T
        stride = at // STRIDE
        passage, term = np.concatenate((stride, stride[stride > 0] - 1)), np.concatenate((term, term[stride > 0]))
        order = np.argsort(passage, kind="stable")
        return passage[order], term[order]


def _hits_table(docs: DataFrame, text: str, items: Items) -> DataFrame:
    def run(texts: pa.Array) -> pa.Array:
        found = [items.hits(_words(t)) for part in steps(texts) for t in part.to_pylist()]
        columns = [list_array([f[side] for f in found], pa.int32()) for side in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["passage", "term"])

    hits = F.arrow_udf(run, "passage array<int>, term array<int>").asNondeterministic()(whole_text(text))
    return materialize(docs.select(hits.alias("hits")).select("hits.*").where(F.size("term") > 0), "passages")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row starts and terms of passages, some thousand hits at a time."""
    for batch in batches:
        lengths = np.diff(batch.column(0).offsets.to_numpy())
        passage, term = (c.flatten().to_numpy() for c in batch.columns)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (passage[1:] != passage[:-1])]) if len(term) else np.array([], int)
        cut = 0
        while cut < len(starts):
            stop = max(cut + 1, int(np.searchsorted(starts, starts[cut] + HITS_AT_ONCE)))
            end = starts[stop] if stop < len(starts) else len(term)
            yield starts[cut:stop] - starts[cut], term[starts[cut] : end]
            cut = stop


def _summed(hits: DataFrame, size: int, part) -> np.ndarray:
    """Sum over all tasks of the matrix that ``part`` makes from a task's passages.

    Tasks send one row for each 256 rows of the matrix; these are summed by group, so the
    driver receives a single matrix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part(_passages(batches))
        blocks = range(0, size, 256)
        values = [total[i : i + 256].astype(np.float32).tobytes() for i in blocks]
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array(values, pa.binary())], ["block", "part"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for value in batch.column("part"):
                total = total + np.frombuffer(value.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["block", "part"])

    rows = hits.mapInArrow(run, "block long, part binary").groupBy("block").applyInArrow(add, "block long, part binary").collect()
    if not rows:
        return np.zeros((size, 1))
    flat = np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(rows, key=lambda r: r["block"])])
    return flat.reshape(size, -1).astype(np.float64)


def _gram_times(weights: np.ndarray, basis: np.ndarray):
    """For a task's passages A (rows of weighted terms): A'A times ``basis``."""
    weighted = (weights[:, None] * basis).astype(np.float32)

    def part(passages) -> np.ndarray:
        total = np.zeros(basis.shape, dtype=np.float32)
        for starts, term in passages:
            seen = np.add.reduceat(weighted[term], starts, axis=0)
            row = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(term)]))
            order = np.argsort(term, kind="stable")
            sorted_terms = term[order]
            first = np.flatnonzero(np.r_[True, sorted_terms[1:] != sorted_terms[:-1]])
            total[sorted_terms[first]] += np.add.reduceat(seen[row[order]], first, axis=0)
        return total * weights[:, None].astype(np.float32)

    return part


class LatentSearch:
    """Scores passages against a block of items, and checks candidates word by word."""

    def __init__(self, docs: DataFrame, items: Items, text: str, seed: int):
        size = len(items.terms)
        hits = _hits_table(docs, text, items)

        def frequency(passages) -> np.ndarray:
            count = np.zeros((size, 1))
            for starts, term in passages:
                row = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(term)]))
                count[:, 0] += np.bincount(np.unique(row * size + term) % size, minlength=size)
            return count

        seen = _summed(hits, size, frequency)[:, 0]
        self.items = items
        self.weights = 1 + np.log((seen.max() + 1) / (seen + 1))  # the most frequent pair still counts
        queries = np.zeros((len(items.ids), size))
        for i, words in enumerate(items.words):
            for pair in zip(words, words[1:]):
                queries[i, items.terms[pair]] += self.weights[items.terms[pair]]
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        queries /= np.where(length > 0, length, 1)
        self.lengths = length[:, 0]

        # The items are rows of the decomposed matrix too, so that a passage leaked once is not lost to truncation.
        rank = len(items.ids) + CORPUS_DIRECTIONS
        start = np.random.default_rng(seed).standard_normal((size, CORPUS_DIRECTIONS + SPARE_DIRECTIONS))
        start = np.hstack((queries.T, start / np.sqrt(size)))
        range_ = _summed(hits, size, _gram_times(self.weights, start))
        own = max(1.0, float(np.linalg.norm(range_, 2)))
        basis, _ = np.linalg.qr(range_ + own * queries.T @ (queries @ start))
        inner = basis.T @ _summed(hits, size, _gram_times(self.weights, basis)) + own * (basis.T @ queries.T) @ (queries @ basis)
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        space = basis @ turn[:, np.argsort(-values)[:rank]]  # right singular vectors
        latent = space @ (space.T @ queries.T)
        length = np.linalg.norm(latent, axis=0)
        self.scorer = (self.weights[:, None] * latent / np.where(length > 0, length, 1)).astype(np.float32)
        self.places = [(_places(w), len(w), _places(a), len(a)) for w, a in zip(items.words, items.answers)]

    def matches(self, words: list[str]) -> list[dict]:
        """The items that a text of these words holds, each with its best passage."""
        passage, term = self.items.hits(words)
        if not len(term):
            return []
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        best: dict[int, dict] = {}
        for cut in range(0, len(starts), 256):
            own = starts[cut : cut + 256]
            end = starts[cut + 256] if cut + 256 < len(starts) else len(term)
            terms = term[own[0] : end]
            row = np.repeat(np.arange(len(own)), np.diff(np.r_[own, end]))
            filled = np.bincount(row, weights=self.weights[terms] ** 2)
            shared = np.add.reduceat(self.scorer[terms], own - own[0], axis=0)
            scores = shared / np.sqrt(np.maximum(filled, 1e-12))[:, None]
            # Rare pairs of other items beside a common one lower its cosine, but not the share it covers.
            for r, item in zip(*np.nonzero((scores >= COSINE) | (shared >= COSINE * self.lengths))):
                places, size, answer, answer_size = self.places[item]
                at = int(passage[own[r]]) * STRIDE
                near = words[max(0, at - size) : at + 2 * STRIDE + size]
                share = common_words(near, places, size) / size
                if share < PARAPHRASE or item in best and share <= best[item]["word_share"]:
                    continue
                answered = common_words(near, answer, answer_size) >= VERBATIM * answer_size
                if share >= VERBATIM or answered:
                    best[item] = {"item_id": self.items.ids[item], "cosine": float(scores[r, item]), "word_share": share, "answer_found": answered}
        return [best[i] for i in sorted(best)]


def matches_column(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", answer: str | None = None, seed: int = 0
) -> Column:
    """An array of the benchmark items found in every whole text, with cosine and word share.

    The items are a query set that the driver reads, in blocks of ``BLOCK_ITEMS``; every block is
    compared with all passages of all texts. Column ``answer`` may hold each item's answer;
    otherwise its last words count. Null and empty texts hold nothing, and items of fewer than
    two words are never found. Repeated items are all reported.
    """
    columns = [F.col(f"`{item}`").cast("long"), F.col("text"), F.col(answer) if answer else F.lit(None).cast("string")]
    rows = [tuple(r) for r in benchmark.select(*columns).toLocalIterator()]
    rows = [r for r in rows if len(_words(r[1])) > 1]
    searches = [LatentSearch(docs, Items(rows[i : i + BLOCK_ITEMS]), text, seed) for i in range(0, len(rows), BLOCK_ITEMS)]
    shared = docs.sparkSession.sparkContext.broadcast(searches)

    def run(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("word_share", pa.float64()), ("answer_found", pa.bool_())]))
        split = (_words(t) for part in steps(texts) for t in part.to_pylist())
        return pa.array([[m for s in shared.value for m in s.matches(words)] for words in split], kind)

    return F.arrow_udf(run, MATCHES).asNondeterministic()(whole_text(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it: ``key``, ``item_id``, ``cosine``,
    ``word_share`` and ``answer_found``. An empty table on either side gives an empty result."""
    found = docs.select(F.col(f"`{key}`").alias(key), matches_column(docs, benchmark, text=text).alias("matches"))
    return found.select(key, F.inline("matches"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = docs.select(F.struct("*").alias("doc"), matches_column(docs, benchmark, text=text).alias("matches"))
    return found.where(F.size("matches") == 0).select("doc.*")
