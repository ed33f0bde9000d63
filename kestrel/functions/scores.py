"""Column expressions for scored-row text lines ``[label,[p0,p1],[raw0,raw1],prediction]``.

Numbers are decimal doubles with an optional exponent (``5.5e-08``); they are parsed in
full. A line of any other shape yields nulls for all six values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One decimal number: sign, digits with an optional fraction, optional exponent.
NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"

#: Whole scored line; groups 1..6 are label, p0, p1, raw0, raw1, prediction.
SCORE_LINE_PATTERN = (
    r"^\[(" + NUMBER + r"),\[(" + NUMBER + r"),(" + NUMBER + r")\],\[("
    + NUMBER + r"),(" + NUMBER + r")\],(" + NUMBER + r")\]$"
)

SCORE_FIELDS = ["label", "p0", "p1", "raw0", "raw1", "prediction"]


def parse_score_line(line: Column) -> list[Column]:
    """The six DOUBLE columns of a scored line (all null when the line has another shape).

    All six read one list of numbers, so each line is matched once.
    """
    numbers = F.split(F.translate(F.regexp_extract(line, SCORE_LINE_PATTERN, 0), "[]", ""), ",")
    return [F.get(numbers, F.lit(i)).try_cast("double").alias(name) for i, name in enumerate(SCORE_FIELDS)]


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double").cast("string"), F.lit("null"))


def format_score_line(
    label: Column, p0: Column, p1: Column, raw0: Column, raw1: Column, prediction: Column
) -> Column:
    """``[label,[p0,p1],[raw0,raw1],prediction]`` with round-trip decimal numbers."""
    return F.concat(
        F.lit("["), _num(label), F.lit(",["), _num(p0), F.lit(","), _num(p1),
        F.lit("],["), _num(raw0), F.lit(","), _num(raw1), F.lit("],"), _num(prediction),
        F.lit("]"),
    )


def format_roc_line(fpr: Column, tpr: Column) -> Column:
    """``(fpr,tpr)`` with round-trip decimal numbers."""
    return F.concat(F.lit("("), _num(fpr), F.lit(","), _num(tpr), F.lit(")"))


#: ``(fpr,tpr)`` line; groups 1 and 2.
ROC_LINE_PATTERN = r"^\((" + NUMBER + r"|null),(" + NUMBER + r"|null)\)$"


def parse_roc_line(line: Column) -> list[Column]:
    """fpr and tpr of a ``(fpr,tpr)`` line (``null`` stays null)."""
    return [
        F.regexp_extract(line, ROC_LINE_PATTERN, 1).try_cast("double").alias("fpr"),
        F.regexp_extract(line, ROC_LINE_PATTERN, 2).try_cast("double").alias("tpr"),
    ]
