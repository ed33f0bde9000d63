"""Text files read line by line with their position in the file.

Spark's text source yields lines but no line numbers. Each line gets its file name,
the start of the file split it was read from, and a per-task increasing id taken right
at the scan; within a split that id follows file order. Numbering then runs per
(file, split) with a partitioned window, and a small table of per-split line counts
gives each split its offset within the file. No step needs the whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(
    spark: SparkSession, path: str, line_col: str = "line", file_col: str = "log_file",
    number_col: str = "line_no",
) -> DataFrame:
    """One row per line of every file under ``path``: file name, 1-based line number, text.

    Lines end at ``\\n`` only (a ``\\r`` stays in the text); empty lines are kept as empty
    strings; bytes are decoded as UTF-8.
    """
    return _numbered(spark, path).select(
        F.col("_file").alias(file_col), F.col("_number").alias(number_col), F.col("_line").alias(line_col)
    )


def _numbered(spark: SparkSession, path: str) -> DataFrame:
    """Lines with ``_path``, ``_file``, ``_number`` and ``_line``. Files are told apart by their whole path."""
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("value").alias("_line"),
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    split_key = ["_path", "_split"]
    in_split = raw.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*split_key).orderBy("_seq"))
    )
    per_split = raw.groupBy(*split_key).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy("_path").orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_split.select(
        *split_key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return in_split.join(offsets, split_key).select(
        "_path", "_file", (F.col("_offset") + F.col("_local")).cast("long").alias("_number"), "_line"
    )


def read_positional_text(spark: SparkSession, path: str, line_col: str = "value") -> DataFrame:
    """Lines of the files under ``path`` with ``row_num``: 1-based position across the
    files taken in path order, then line order (blank lines included)."""
    lines = _numbered(spark, path)
    counts = lines.groupBy("_path").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_path", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return lines.join(offsets, "_path").select(
        (F.col("_off") + F.col("_number")).cast("long").alias("row_num"), F.col("_line").alias(line_col)
    )
