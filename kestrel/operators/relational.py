"""Equality and range filters that reach the Parquet scan as pushed filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value (case-sensitive, nulls never match)."""
    cond = F.lit(True)
    for col, value in values.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``."""
    return df.where(F.col(col).between(lo, hi))
