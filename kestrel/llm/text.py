"""Helpers for Arrow functions over whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

#: Bytes of text that one step of an Arrow function holds as Python strings.
STEP_BYTES = 4 << 20


def whole_text(column: str) -> Column:
    """The text of a row; a null text counts as an empty one."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def steps(texts: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of about ``step_bytes``; a longer text is a run of its own."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + step_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    wide = pa.types.is_large_string(texts.type)
    return texts.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def list_array(rows: list, value_type: pa.DataType) -> pa.Array:
    """A list column from NumPy arrays, one per row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.concatenate(rows) if rows else np.array([], dtype=value_type.to_pandas_dtype())
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, type=value_type))
