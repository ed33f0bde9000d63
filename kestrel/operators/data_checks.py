"""Checks of stored tables against a declared code book."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_columns(table: DataFrame, code_book: Mapping[str, tuple[int, int]], skip: tuple[str, ...] = ()) -> DataFrame:
    """One row per numeric column of ``table``: rows, nulls, NaN values and undocumented codes.

    ``code_book`` gives the lowest and highest code of each coded column; every whole number
    between them is valid. ``bad_codes`` counts the other values, fractions and infinities
    included, and is null for columns without an entry. All columns are counted in one scan.
    """
    checks = []
    for name in table.columns:
        if name in skip:
            continue
        value = F.col(name).cast("double")
        known = F.lit(None).cast("long")
        if name in code_book:
            low, high = code_book[name]
            valid = value.between(low, high) & (value % 1 == 0)
            known = F.count_if(~F.isnan(value) & ~valid)
        checks.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_cnt"), F.count_if(value.isNull()).alias("missing"),
            F.count_if(F.isnan(value)).alias("nans"), known.alias("bad_codes"),
        ))
    return table.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
