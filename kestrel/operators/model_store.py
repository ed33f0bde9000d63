"""Fitted logistic models as small tables, so that later sessions score without fitting.

A stored model holds one row per feature. A category's row has one weight per code, so the
encoding widths are stored with the weights and cannot drift apart from them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from kestrel.operators.logistic import LogisticModel
from kestrel.session import literal_rows

#: ``kind`` is intercept, numeric or codes.
MODEL_SCHEMA = "position int, kind string, feature string, weights array<double>"


def save_logistic(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Store ``model`` in the new folder ``path``; an existing folder is an error."""
    parts = [("intercept", "", [model.intercept])]
    parts += [("numeric", name, [weight]) for name, weight in model.numeric.items()]
    parts += [("codes", name, weights.tolist()) for name, weights in model.codes.items()]
    rows = [(i, kind, name, [float(w) for w in weights]) for i, (kind, name, weights) in enumerate(parts)]
    literal_rows(spark, rows, MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_logistic(spark: SparkSession, path: str) -> LogisticModel:
    """The model stored in ``path``; it scores exactly as the one that was saved."""
    rows = sorted(spark.read.schema(MODEL_SCHEMA).parquet(path).collect(), key=lambda r: r.position)
    return LogisticModel(
        intercept=next(r.weights[0] for r in rows if r.kind == "intercept"),
        numeric={r.feature: r.weights[0] for r in rows if r.kind == "numeric"},
        codes={r.feature: np.array(r.weights, float) for r in rows if r.kind == "codes"},
    )
