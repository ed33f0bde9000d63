"""Readable rules for the customer segments that a regression tree finds.

The tree sees prepared features: missing numbers as 0, and category codes as indicators. A rule
states the same choice on the stored columns, so it can be pasted into any SQL filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One step of a path: feature slot, threshold, and whether the rows at or below it are meant.
Step = tuple[int, float, bool]


def leaf_paths(model) -> Iterator[list[Step]]:
    """The steps from the root to each leaf of a fitted tree with continuous features."""
    open_nodes = [(model._java_obj.rootNode(), [])]
    while open_nodes:
        node, path = open_nodes.pop()
        if node.subtreeDepth() == 0:
            yield path
            continue
        split = node.split()
        slot, threshold = split.featureIndex(), split.threshold()
        open_nodes.append((node.rightChild(), [*path, (slot, threshold, False)]))
        open_nodes.append((node.leftChild(), [*path, (slot, threshold, True)]))


def _number(value: float) -> str:
    """A DOUBLE literal that reads back to the same number."""
    text = repr(float(value))
    return text if "e" in text else f"{text}e0"


def _range_rule(name: str, low: float, high: float) -> str:
    """Rows whose number lies in (low, high], where null and NaN count as 0.

    NaN is tested by function: engines that skip data by its smallest and largest value, which leave
    NaN out, may take ``= NaN`` to be false for all rows.
    """
    bounds = [f"{name} > {_number(low)}"] if low > -math.inf else []
    bounds += [f"{name} <= {_number(high)}"] if high < math.inf else []
    if low < 0 <= high:
        return f"({name} IS NULL OR isnan({name}) OR ({' AND '.join(bounds)}))"
    # NaN is above every number, so only a rule without an upper bound has to name it.
    return f"({' AND '.join(bounds if high < math.inf else [*bounds, f'NOT isnan({name})'])})"


def path_rule(path: Sequence[Step], columns: Sequence[tuple[str, int | None]], base: int = 1) -> str:
    """The SQL condition of one leaf.

    ``columns`` lists the stored columns behind the feature slots: a plain number fills one slot,
    a category of the given width one indicator per code from ``base`` on.
    """
    slots = [(name, code) for name, width in columns for code in ([None] if width is None else range(base, base + width))]
    ranges: dict[str, tuple[float, float]] = {}
    codes: dict[str, tuple[list[int], list[int]]] = {}
    for slot, threshold, below in path:
        name, code = slots[slot]
        if code is None:
            low, high = ranges.get(name, (-math.inf, math.inf))
            ranges[name] = (low, min(high, threshold)) if below else (max(low, threshold), high)
        else:
            codes.setdefault(name, ([], []))[below].append(code)
    rules = [_range_rule(name, *ends) for name, ends in ranges.items()]
    for name, (chosen, others) in codes.items():
        if chosen:
            rules.append(f"{name} = {chosen[0]}")
        else:
            rules.append(f"({name} IS NULL OR {name} NOT IN ({', '.join(map(str, sorted(others)))}))")
    return " AND ".join(rules) or "TRUE"


def describe_segments(rules: Sequence[str], customers: DataFrame, train: DataFrame, label: str = "label") -> DataFrame:
    """Customers that meet each rule, and the share of label 1 among the ``train`` rows that do.

    Each table is read once for all rules; a row per rule leaves it.
    """
    def totals(rows: DataFrame, **counts) -> DataFrame:
        each = [
            F.struct(F.lit(rule).alias("rule"), *[count(F.expr(rule)).alias(name) for name, count in counts.items()])
            for rule in rules
        ]
        return rows.agg(F.array(*each).alias("each")).select(F.inline("each"))

    counted = totals(customers, customers=F.count_if)
    rated = totals(train, response_rate=lambda met: F.avg(F.when(met, F.col(label))))
    return counted.join(rated, "rule")
