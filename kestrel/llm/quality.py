"""Quality rules learned as a decision list.

Statistics of labelled texts are covered one rule at a time: a rule grows by the threshold
that gains most information, is pruned on rows it has not seen, and takes the rows it catches
out of the set. The result is an ordered list of readable conditions, emitted as one Spark
conditional expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.text import steps, whole_text
from kestrel.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
#: Whole numbers counted in a text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper_words", "n_digits", "n_stops")
#: What rules may test: counts in proportion to the text, so that long texts are judged as short ones.
MEASURES = {
    "n_words": "double(n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbol_share": "try_divide(n_symbols, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
    "upper_share": "try_divide(n_upper_words, n_words)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "stop_share": "try_divide(n_stops, n_words)",
}
#: Labelled rows that a fit collects at most, and conditions in a rule.
FIT_ROWS, MAX_CONDITIONS = 20_000, 4
#: Share of rejected training rows that must be bad for a rule to be kept.
PRECISION = 0.95


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text.

    Words are runs without ASCII white space. A line is repeated if it holds a word and equals
    an earlier one. Repeated words lie in windows of five that occur twice or more.
    """
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        reach = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 5 - max(reach, i)
                reach = i + 5
    upper = sum(map(str.isupper, words))
    return (
        len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated,
        len(lines), len(set(words)), upper, sum(map(text.count, "0123456789")), text.count(".") + text.count("!") + text.count("?"),
    )


def counts_column(text: str) -> Column:
    """A struct with the counts of every whole text; a null text counts as an empty one."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [text_counts(t) for part in steps(texts) for t in part.to_pylist()]
        columns = zip(*rows) if rows else [[]] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    return F.arrow_udf(run, ", ".join(f"{c} long" for c in COUNTS)).asNondeterministic()(whole_text(text))


def measure(name: str) -> Column:
    """A measure as a column of counted rows; a share of nothing is 0."""
    return F.coalesce(F.expr(MEASURES[name]), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    """One threshold: ``measure >= limit``, or ``measure < limit`` if ``below``."""

    measure: str
    below: bool
    limit: float

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        column = table[self.measure]
        return column < self.limit if self.below else column >= self.limit

    def expression(self) -> Column:
        value = measure(self.measure)
        return value < self.limit if self.below else value >= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'<' if self.below else '>='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    mask = np.ones(size, dtype=bool)
    for condition in rule:
        mask &= condition.mask(table)
    return mask


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for the bad rows it keeps."""
    base, best = np.log2(max(bad.mean(), 1e-9)), (0.0, None)
    for name, column in table.items():
        order = np.argsort(column, kind="stable")
        value, hits = column[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(value[1:] > value[:-1]) + 1  # rows before a cut are below its limit
        if not len(cuts):
            continue
        low = hits[cuts - 1]
        for below, p, n in ((True, low, cuts), (False, hits[-1] - low, len(value) - cuts)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - base)
            at = int(np.argmax(gain))
            if gain[at] > best[0] + 1e-9:
                limit = float((value[cuts[at]] + value[cuts[at] - 1]) / 2)
                best = (float(gain[at]), Condition(name, below, limit))
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, *, seed: int = 0, precision: float = PRECISION) -> list[Rule]:
    """Rules that catch bad rows, in the order in which they were found.

    Two thirds of the rows grow a rule, the others prune it and decide whether it stays.
    Stops at the first rule that is not at least ``precision`` right on the latter. Rows of one
    class alone give no rules.
    """
    rules: list[Rule] = []
    grows = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), dtype=bool)
    while bad[left & grows].any() and bad[left & ~grows].any():
        rule: Rule = ()
        inside = left & grows
        while len(rule) < MAX_CONDITIONS and not bad[inside].all():
            _, condition = _best_condition({k: v[inside] for k, v in table.items()}, bad[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.mask(table)
        test = left & ~grows

        def worth(length: int) -> float:
            caught = _covered(rule[:length], table, len(bad)) & test
            hits = bad[caught].sum()
            return (2 * hits - caught.sum()) / max(1, caught.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        caught = _covered(rule, table, len(bad))
        tested = caught & test
        if not rule or not tested.any() or bad[tested].mean() < precision:
            break
        rules.append(rule)
        left &= ~caught
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.expression()
        out = F.when(test, F.lit(number)).otherwise(out)
    return out


def base_failed() -> Column:
    """Texts that no learned rule can save: under ten words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_rules(counts: DataFrame, labels: DataFrame, *, key: str = "doc_id", quality: str = "quality", fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from the counts of labelled texts that pass the base checks.

    ``labels`` holds ``quality`` 1 (good) or 0 (bad) for some keys; null labels and keys are
    left out. About ``fit_rows`` rows are collected at most, picked by a hash of key and counts. Without
    labels there are no rules.
    """
    known = labels.where(f"{quality} is not null").groupBy(key).agg(F.min(quality).alias("label"))
    rows = counts.where(~base_failed()).join(known, key).select(
        *[measure(name).alias(name) for name in MEASURES], "label", F.xxhash64(key, *COUNTS).alias("pick")
    )
    # An even share by hash, so that tasks send the driver no more than the fit needs.
    share = F.pmod("pick", F.lit(max(1, rows.count()))) < fit_rows
    rows = rows.where(share).orderBy("pick").toPandas()
    return learn_rules({name: rows[name].to_numpy(float) for name in MEASURES}, rows["label"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the counts of every whole text, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects the text, or null. One row per
    document, repeated ones included; a null or empty text has no words and fails the base
    check. An empty table gives an empty result.
    """
    counted = materialize(docs.select(F.col(f"`{key}`").alias(key), counts_column(text).alias("counts")).select(key, "counts.*"), "text-counts")
    rules = fit_rules(counted, labels, key=key)
    return counted.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def keep_good(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns.

    Texts are counted twice, once to learn and once to filter, and never shuffled.
    """
    counted = materialize(docs.select(F.col(f"`{key}`").alias(key), counts_column(text).alias("counts")).select(key, "counts.*"), "text-counts")
    rules = fit_rules(counted, labels, key=key)
    kept = ~base_failed() & verdict(rules).isNull()
    whole = docs.select(F.struct("*").alias("doc"), counts_column(text).alias("counts"))
    return whole.select("doc", "counts.*").where(kept).select("doc.*")
