"""Global order over a distributed table: positions and running totals.

Spark refuses ``ROW_NUMBER() OVER ()`` and an unpartitioned ordered window moves the
whole table into one task. Instead the rows are cut into ordered *blocks*: a block
number that never decreases along the requested order. Each block is numbered with a
partitioned window, and a small table of per-block totals (one row per block) supplies
the offsets of the earlier blocks. Only that small table is ordered globally.

Blocks come from one of two rules:

- quantile bounds of a numeric key (``approxQuantile`` over the key column, then a
  binary-search ``Bucketizer``), which balances blocks whatever the key distribution;
- a group column plus fixed-width ranges of an integer key, for keys such as
  (file, line number) whose order is lexicographic.

The block rule only affects balance, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def default_blocks(df: DataFrame) -> int:
    """Number of key blocks: a few per shuffle partition, at least 16."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(16, 4 * parts)


def with_quantile_block(
    df: DataFrame, key: str, blocks: int | None = None, descending: bool = False,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``_block``: an ordered block number from approximate quantiles of ``key``.

    Rows with a null key go to the first block (last when descending), matching Spark's
    nulls-first ascending order. One pass over the key column computes the bounds; with
    ``bounds_from`` the bounds come from that table's ``key`` column instead (for
    example the raw rows behind an aggregate, read without a shuffle).
    """
    blocks = blocks or default_blocks(df)
    probs = [i / blocks for i in range(1, blocks)]
    source = df if bounds_from is None else bounds_from
    bounds = source.approxQuantile(key, probs, 1.0 / (4 * blocks)) if probs else []
    # A table without keys has no bounds; the bucketizer still wants one.
    splits = [float("-inf")] + (sorted({b for b in bounds if b == b}) or [0.0]) + [float("inf")]
    tmp = "_bucket_key"
    keyed = df.withColumn(tmp, F.col(key).cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol=tmp, outputCol=BLOCK, handleInvalid="keep"
    ).transform(keyed)
    nan_block = float(len(splits) - 1)
    block = F.when(F.col(tmp).isNull(), F.lit(-1.0)).otherwise(F.col(BLOCK))
    block = F.when(F.col(BLOCK) == nan_block, F.lit(nan_block)).otherwise(block)
    block = -block if descending else block
    return bucketed.withColumn(BLOCK, block.cast("int")).drop(tmp)


def with_range_block(
    df: DataFrame, group: str | None, key: str, width: int = 1 << 20
) -> DataFrame:
    """Add ``_block`` as (group, floor(key / width)) for a lexicographic (group, key) order."""
    part = F.floor(F.col(key) / F.lit(width)).cast("long")
    if group is None:
        return df.withColumn(BLOCK, part)
    return df.withColumn(BLOCK, F.struct(F.col(group).alias("g"), part.alias("k")))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    values: Mapping[str, Column],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Running sums in a global order, computed block by block.

    ``df`` must carry ``_block`` (see ``with_quantile_block`` / ``with_range_block``),
    ordered consistently with ``order_by``. For each value expression ``name`` the
    result has ``cum_<name>`` (inclusive running sum in the order) and
    ``total_<name>`` (sum over the whole table). ``keep`` lists the input columns to
    carry through (all but ``_block`` by default).
    """
    keep = [c for c in (keep or df.columns) if c != BLOCK]
    names = list(values)
    vals = df.select(*keep, BLOCK, *[values[n].alias(f"_v_{n}") for n in names])

    per_block = vals.groupBy(BLOCK).agg(
        *[F.sum(f"_v_{n}").alias(f"_b_{n}") for n in names]
    )
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_block.select(
        BLOCK,
        *[F.coalesce(F.sum(f"_b_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names],
        *[F.sum(f"_b_{n}").over(everything).alias(f"total_{n}") for n in names],
    )

    within = (
        Window.partitionBy(BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = vals.select(
        *keep, BLOCK, *[F.sum(f"_v_{n}").over(within).alias(f"_l_{n}") for n in names]
    )
    joined = local.join(offsets, BLOCK)
    return joined.select(
        *keep,
        *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(f"cum_{n}") for n in names],
        *[F.col(f"total_{n}") for n in names],
    )


def with_row_number(
    df: DataFrame,
    key: str,
    out: str = "row_num",
    group: str | None = None,
    blocks: int | None = None,
    range_width: int | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps in (group, key) order.

    With ``group`` (a string column such as a file name) the order is lexicographic and
    blocks are fixed-width ranges of the integer ``key`` within a group; otherwise blocks
    come from quantiles of ``key``. Ties in the order (identical copies) get distinct
    consecutive numbers.
    """
    if group is not None or range_width is not None:
        blocked = with_range_block(df, group, key, range_width or (1 << 20))
        order = [F.col(group), F.col(key)] if group is not None else [F.col(key)]
    else:
        blocked = with_quantile_block(df, key, blocks)
        order = [F.col(key)]
    numbered = running_totals(blocked, order, {"_n": F.lit(1).cast("long")})
    return numbered.withColumnRenamed("cum__n", out).drop("total__n")
