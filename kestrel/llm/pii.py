"""Personal data in texts: certain formats by rule, doubtful ones by boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers. Looser generators propose further spans, which may overlap. Gradient-boosted trees
score each proposal by its format and the words around it, and those above their kind's
calibrated threshold are added. The strict spans always stay.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm.pii_examples import labelled_examples
from kestrel.llm.text import steps, whole_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match ends where its digits end, so the look-behind skips no start and long numbers take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")
#: No proposal has digits further apart than this.
GAP = 60

#: Wide patterns whose matches are only proposals.
AT_SIGNS = ("@", "(at)", "[at]", "{at}", " at ")
WIDE_EMAIL = re.compile(r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]|\{at\}| at ) ?[a-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]|\{dot\}| dot ) ?[a-z0-9-]{2,63}+){1,4}")
NUMBERS = (
    ("phone", re.compile(r"(?<![\w.+-])(?:00[1-9][0-9]{0,2}[ .-]?)?\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,5}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w.+-])[0-9]{10,15}(?![\w-])")),
    ("card", re.compile(r"(?<![\w.-])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){2}[ ./_-]{1,3}[0-9]{1,7}(?![\w-])")),
    ("ip", re.compile(r"(?i)(?<![\w.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]) ?[0-9]{1,3}){3}(?![\w.])")),
    ("ip", re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}:){3,7}(?::?[0-9a-f]{1,4}){1,4}(?![\w:])")),
)
#: Words that stand near personal data of each kind, and near other numbers.
NEAR = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|reach|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|address|server|client|login|adresse)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment|tarjeta|carte|karte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|cell|teléfono|téléphone|telefon)\b"),
    "other": re.compile(r"(?i)\b(?:order|invoice|isbn|version|date|page|pages|total|id|ref|number|no|serial|from|between|score|year)\b"),
}
CONTEXT = 40
#: Share of accepted held-out proposals that must be right; sets each kind's threshold.
PRECISION = 0.99


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of certain format, leftmost and non-overlapping for each kind, by start and then kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            end = domain.end()
        at = text.find("@", max(at + 1, end))
    first = DIGIT.search(text)
    if not first:
        return found
    for m in IP.finditer(text, first.start()):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text, first.start()):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> list[Span]:
    """Every span that might be personal data; spans may overlap."""
    found, lower = [], text.lower()
    if any(sign in lower for sign in AT_SIGNS):
        found += [("email", *m.span()) for m in WIDE_EMAIL.finditer(text)]
    for start, end in _number_stretches(text):
        found += [(kind, *m.span()) for kind, pattern in NUMBERS for m in pattern.finditer(text, start, end)]
    return list(dict.fromkeys(found))


def _number_stretches(text: str) -> list[list[int]]:
    """Parts of the text around its digits; the rest can hold no number of any form."""
    parts: list[list[int]] = []
    for m in DIGITS.finditer(text):
        if parts and m.start() - GAP <= parts[-1][1]:
            parts[-1][1] = m.end() + GAP
        else:
            parts.append([max(0, m.start() - GAP), m.end() + GAP])
    return parts


def features(text: str, span: Span) -> list[float]:
    """Format of the span, and the words and signs around it."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    digits = "".join(c for c in own if "0" <= c <= "9")
    groups = re.findall(r"[0-9]+", own)
    return [
        *(float(kind == k) for k in KINDS),
        float(len(own)), float(len(digits)), float(len(groups)),
        float(max(map(len, groups), default=0)), float(min(map(len, groups), default=0)), float(len(groups[-1]) if groups else 0),
        float(bool(digits) and luhn(digits)), float(own.startswith(("(", "00"))), float("(" in own), float("/" in own),
        float("-" in own), float("." in own), float(" " in own), float("@" in own), float(bool(re.search(r"(?i)[\[({](?:at|@|dot|\.)[\])}]", own))),
        float(sum(c.isalpha() for c in own)), float(bool(NEAR[kind].search(before))), float(bool(NEAR[kind].search(after))),
        float(bool(NEAR["other"].search(before))), float(before[-1:] in ("$", "€", "£", "#", "=", '"', "/")),
        float(bool(re.match(r"(?:19|20)[0-9]{2}\b", own))), float(bool(groups) and len(set(map(len, groups))) == 1),
        float(". " in own), float(bool(re.match(r"\w*[.%+_-]|[^\W\d]+[0-9]", own))), float(bool(re.search(r"(?i) dot ", own))),
    ]


class BoostedTrees:
    """Trees as flat arrays, and a threshold for each kind; scores many rows at once."""

    def __init__(self, model, spark: SparkSession):
        self.trees, self.weights, self.limits = [], list(model.treeWeights), dict.fromkeys(KINDS, 2.0)
        for tree in model.trees:
            nodes: list[list[float]] = []

            def add(node) -> int:
                at = len(nodes)
                nodes.append([-1, 0.0, 0, 0, node.prediction()])
                if node.subtreeDepth():
                    split = node.split()
                    nodes[at][:2] = split.featureIndex(), split.threshold()
                    nodes[at][2], nodes[at][3] = add(node.leftChild()), add(node.rightChild())
                return at

            add(tree._call_java("rootNode"))
            self.trees.append(np.array(nodes))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row is personal data."""
        margin = np.zeros(len(rows))
        for nodes, weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), dtype=int)
            while (inner := nodes[at, 0] >= 0).any():
                here = nodes[at]
                value = rows[np.arange(len(rows)), np.maximum(here[:, 0], 0).astype(int)]
                at = np.where(inner, np.where(value <= here[:, 1], here[:, 2], here[:, 3]).astype(int), at)
            margin += weight * nodes[at, 4]
        return 1 / (1 + np.exp(-2 * margin))

    def calibrate(self, kinds: list[str], rows: np.ndarray, truth: np.ndarray) -> None:
        """Set each kind's threshold to the lowest that is right often enough on held-out rows."""
        scores = self.score(rows)
        for kind in KINDS:
            own = np.array([k == kind for k in kinds])
            limits = np.unique(np.floor(scores[own & truth] * 1000) / 1000)
            right = [x for x in limits if x >= 0.5 and truth[own & (scores >= x)].mean() >= PRECISION]
            self.limits[kind] = float(min(right, default=2.0))


def _training_rows(seed: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    kinds, rows, truth = [], [], []
    for text, start, end, private in labelled_examples(seed):
        for span in proposals(text):
            if span[1] < end and span[2] > start:
                kinds.append(span[0])
                rows.append(features(text, span))
                truth.append(private == span[0] and (span[1], span[2]) == (start, end))
    return kinds, np.array(rows), np.array(truth)


def train(spark: SparkSession, *, seed: int = 0) -> BoostedTrees:
    """Fit the trees on generated examples, and their thresholds on others."""
    _, rows, truth = _training_rows(seed)
    table = spark.createDataFrame(pa.table({"x": pa.array(rows.tolist()), "label": truth.astype(float)})).coalesce(1)
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed).fit(table.select(array_to_vector("x").alias("features"), "label"))
    trees = BoostedTrees(model, spark)
    trees.calibrate(*_training_rows(seed + 1))
    return trees


class Taken:
    """Stretches of a text that spans cover already, in order and apart from each other."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(s[1:] for s in spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def touches(self, span: Span) -> bool:
        at = bisect_right(self.ends, span[1])
        return at < len(self.ends) and self.starts[at] < span[2]

    def add(self, span: Span) -> None:
        """Cover a span that touches none so far."""
        at = bisect_right(self.ends, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


def all_spans(text: str, trees: BoostedTrees) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these with the accepted proposals that touch none of them or each other."""
    strict = strict_spans(text)
    found, taken = list(strict), Taken(strict)
    doubtful = [s for s in proposals(text) if not taken.touches(s)]
    if doubtful:
        scores = trees.score(np.array([features(text, s) for s in doubtful]))
        for score, span in sorted(zip(scores.tolist(), doubtful), key=lambda x: (-x[0], x[1][1:])):
            if score >= trees.limits[span[0]] and not taken.touches(span):
                taken.add(span)
                found.append(span)
    return strict, sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def spans_column(text: str, trees: BoostedTrees) -> Column:
    """A struct of ``strict`` and ``spans``, each an array of kind, start and end in code points.

    A null text counts as an empty one and has no spans.
    """

    def run(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = [all_spans(t, trees) for part in steps(texts) for t in part.to_pylist()]
        as_rows = lambda side: pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in f[side]] for f in found], kind)
        return pa.StructArray.from_arrays([as_rows(0), as_rows(1)], ["strict", "spans"])

    return F.arrow_udf(run, f"strict {SPANS}, spans {SPANS}").asNondeterministic()(whole_text(text))


def find_personal_data(docs: DataFrame, *, text: str = "text", trees: BoostedTrees | None = None) -> DataFrame:
    """Add ``strict`` and ``spans`` to every row; an empty table stays empty. Columns of these names are replaced."""
    trees = trees or train(docs.sparkSession)
    rows = docs.drop("strict", "spans")
    names = [F.col(f"`{c}`") for c in rows.columns]
    return rows.select(*names, spans_column(text, trees).alias("found")).select(*names, "found.*")


def redact(docs: DataFrame, *, text: str = "text", trees: BoostedTrees | None = None) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets, such as ``<email>``.

    Of overlapping spans the first is replaced along with all it touches. Null texts stay null.
    """
    trees = trees or train(docs.sparkSession)

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in steps(texts):
            for text in part.to_pylist():
                if text is not None:
                    pieces, end = [], 0
                    for kind, a, b in all_spans(text, trees)[1]:
                        if a >= end:
                            pieces += [text[end:a], f"<{kind}>"]
                        end = max(end, b)
                    text = "".join(pieces) + text[end:]
                out.append(text)
        return pa.array(out, pa.string())

    return docs.withColumn(text, F.arrow_udf(run, "string").asNondeterministic()(F.col(f"`{text}`")))
