"""Writers for reports, predictions and ROC curves, and readers for what they write.

Bounded outputs (a top-k report, an ROC curve thinned to a fixed number of groups) are
written as one file in order; unbounded tables keep one file per task, each sorted.
Every writer replaces the previous output at its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import (
    SCORE_FIELDS,
    format_roc_line,
    format_score_line,
    parse_roc_line,
    parse_score_line,
)
from kestrel.sources.text import read_positional_text

#: No header; a quote inside a quoted field is doubled.
CSV_RULES = {"header": "false", "escape": '"'}


def write_csv_report(
    df: DataFrame, path: str, order_by=None, single_file: bool = False
) -> None:
    """Headerless CSV of ``df``; rows sorted by ``order_by`` within each file.

    ``single_file`` is for bounded reports only (it funnels the rows through one task).
    """
    out = df.repartition(1) if single_file else df
    if order_by is not None:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**CSV_RULES).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headerless CSV report back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_RULES).csv(path)


def write_predictions(scored: DataFrame, path: str, order_by: str | None = None) -> None:
    """Scored rows as text lines ``[label,[p0,p1],[raw0,raw1],prediction]``.

    ``scored`` carries the six value columns; numbers are written so they read back to
    the same doubles. With ``order_by`` each file is sorted by that column.
    """
    out = scored
    if order_by is not None:
        out = out.sortWithinPartitions(order_by)
    line = format_score_line(*[F.col(c) for c in SCORE_FIELDS])
    out.select(line.alias("value")).write.mode("overwrite").text(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Predictions written by ``write_predictions``, without an order."""
    return spark.read.option("lineSep", "\n").text(path).select(*parse_score_line(F.col("value")))


def write_roc(points: DataFrame, path: str) -> None:
    """ROC points as ``(fpr,tpr)`` lines in point order, in one file.

    Callers pass a thinned curve, whose size is bounded by its number of groups.
    """
    (
        points.repartition(1)
        .sortWithinPartitions("point")
        .select(format_roc_line(F.col("fpr"), F.col("tpr")).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def read_roc(spark: SparkSession, path: str) -> DataFrame:
    """ROC lines read back in file order; point is the 0-based line position."""
    lines = read_positional_text(spark, path)
    return lines.select((F.col("row_num") - 1).cast("int").alias("point"), *parse_roc_line(F.col("value")))
