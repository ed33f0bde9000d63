"""Compress vectors to one byte per part with codebooks learned from all vectors.

Each vector is cut into equal parts, and every part position has a codebook of up to 256 entries.
Lloyd's rounds assign every part to its nearest entry and move each entry to the mean of its parts.
Later rounds move few entries. A part therefore keeps its entry and their exact distance: while
that entry stays, only the entries that moved can be nearer, so only those are compared. A part
whose entry moved is compared with all of them.

All arithmetic is on whole numbers, so the result does not depend on how the rows are split.
Codebooks are bounded (entries x vector length), so they travel to every task and back as sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.session import materialize

#: A vector component becomes floor(SCALE * x).
SCALE = 1024
#: Largest size of a whole component; larger ones count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 28
#: Up to this size, products of components are exact in double precision.
SMALL = 1 << 22


@dataclass
class VectorCodes:
    """``rows`` holds the kept columns, ``entries`` (of each part: its entry) and ``far`` (its squared
    distance); ``codebooks`` are indexed by part, entry and place within the part."""

    rows: DataFrame
    codebooks: np.ndarray


def _usable(vector: Column) -> Column:
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(fine(x.cast("double")), F.lit(False)))


def _whole(x: Column) -> Column:
    limit = F.lit(float(LARGEST))
    return F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * SCALE).cast("double"))).cast("int")


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` to each entry."""
    if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) > SMALL:
        return np.stack([((x - e) ** 2).sum(1) for e in entries], 1)
    a, b = x.astype(float), entries.astype(float)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def nearest(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row of ``x`` and its distance; equal distances go to the lower entry.

    ``own`` and ``far`` are the answer from before the entries flagged in ``moved`` changed.
    """
    own, far = own.copy(), far.copy()
    lost = moved[own]
    if lost.any():
        found = squared_distances(x[lost], entries)
        own[lost] = found.argmin(1)
        far[lost] = found.min(1)
    kept, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(kept) and len(active):
        found = squared_distances(x[kept], entries[active])
        best, least = active[found.argmin(1)], found.min(1)
        nearer = (least < far[kept]) | ((least == far[kept]) & (best < own[kept]))
        own[kept[nearer]], far[kept[nearer]] = best[nearer], least[nearer]
    return own, far


def _lists(values: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))


def _table(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(rows, -1)


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The rows with the nearest entries of all their parts."""
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x, own, far = _table(batch["x"], n).astype(np.int64), _table(batch["entries"], n).copy(), _table(batch["far"], n).copy()
            for p in range(parts):
                own[:, p], far[:, p] = nearest(x[:, p * width : (p + 1) * width], codebooks[p], moved[p], own[:, p], far[:, p])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["x"], _lists(own), _lists(far)], ["row", "x", "entries", "far"])

    return materialize(state.mapInArrow(run, state.schema), "vector-codes")


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; an entry without parts stays."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x, own = _table(batch["x"], n).astype(np.int64), _table(batch["entries"], n)
            for p in range(parts):
                order = np.argsort(own[:, p], kind="stable")
                used, starts = np.unique(own[order, p], return_index=True)
                sums[p, used] += np.add.reduceat(x[order, p * width : (p + 1) * width], starts)
                counts[p] += np.bincount(own[:, p], minlength=size)
        p, e = np.nonzero(counts)
        if len(p):
            columns = [pa.array(p.astype(np.int32)), pa.array(e.astype(np.int32)), pa.array(counts[p, e]), _lists(sums[p, e])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

    found = state.select("x", "entries").mapInArrow(run, "part int, entry int, n long, total array<long>")
    totals = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)])
    means = codebooks.copy()
    for part, entry, n, total in found.groupBy("part", "entry").agg(F.sum("n"), totals).collect():
        means[part, entry] = np.array(total) // n
    return means


def compress_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (),
    parts: int = 4, size: int = 256, rounds: int = 4,
) -> VectorCodes:
    """Learn codebooks from all vectors and encode every vector with them.

    The first codebooks are the vectors with the ``size`` smallest keys. Rows whose vector is null,
    empty or holds a null or non-finite component are left out. Repeated rows each count, and rows
    with equal keys start in the order of their vectors. Fewer than ``size`` rows give a smaller
    codebook; no rows give an empty result. All vectors must have one length, a multiple of
    ``parts``; others end the job with an error. ``keep`` names further columns to carry along.
    """
    columns = [F.col(f"`{c}`") for c in dict.fromkeys([key, *keep])]
    vectors = rows.where(_usable(F.col(f"`{vector}`")) & (F.size(f"`{vector}`") > 0))
    whole = vectors.select(F.struct(*columns).alias("row"), F.transform(f"`{vector}`", _whole).alias("x"))
    first = whole.orderBy(F.col("row")[key], "x").limit(size).collect()
    width = len(first[0].x) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    fits = F.size("x") == width
    checked = whole.select("row", F.when(fits, F.col("x")).otherwise(F.raise_error(F.lit("vectors differ in length"))).alias("x"))
    state = checked.select(
        "row", "x", F.array_repeat(F.lit(0), parts).alias("entries"), F.array_repeat(F.lit(0).cast("long"), parts).alias("far")
    )
    codebooks = np.array([r.x for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds if first else 0):
        state = _assigned(state, codebooks, moved)
        means = _means(state, codebooks)
        moved, codebooks = (means != codebooks).any(2), means
    state = _assigned(state, codebooks, moved) if first else state
    return VectorCodes(state.select("row.*", "entries", "far"), codebooks)
