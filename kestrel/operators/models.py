"""Model training and scoring for the customer-response data.

Fits use Spark ML estimators, which aggregate gradients or split statistics across
tasks and return a small model to the driver. The one solver Spark ML lacks, plain
full-batch gradient descent with a decaying step, aggregates its gradient per task
with NumPy; only the weight vector and one partial sum per task travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import literal_rows


def as_vectors(points: DataFrame, features: str = "features") -> DataFrame:
    """Points with an ARRAY<DOUBLE> feature column turned into ML vectors."""
    return points.withColumn(features, array_to_vector(F.col(features)))


def logistic(
    fit_intercept: bool = True, max_iter: int = 100, standardization: bool = False,
    features: str = "features", label: str = "label",
) -> LogisticRegression:
    """Unpenalised binary logistic regression (L-BFGS)."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
        elasticNetParam=0.0, fitIntercept=fit_intercept, standardization=standardization,
        family="binomial", tol=1e-6,
    )


def coefficient_table(spark: SparkSession, model, intercept: bool = True, value: str = "coefficient") -> DataFrame:
    """One row per coefficient: slot (0-based feature position, -1 for the intercept)."""
    rows = [(i, float(v)) for i, v in enumerate(np.asarray(model.coefficients))]
    if intercept:
        rows = [(-1, float(model.intercept))] + rows
    return literal_rows(spark, rows, f"slot int, {value} double")


def fit_logistic(train: DataFrame, max_iter: int = 100, fit_intercept: bool = True, standardization: bool = False):
    """Fit the logistic model on ``train`` (label, features vector).

    ``train`` is passed uncached on purpose: the estimator then caches its own compact
    instance blocks once, and every optimiser iteration reads those.
    """
    return logistic(fit_intercept, max_iter, standardization).fit(train)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labels and features of each Arrow batch as the bytes of two NumPy arrays."""
    for batch in batches:
        if batch.num_rows:
            y, x = (c.to_numpy(zero_copy_only=False).astype(float) for c in (batch.column(0), batch.column(1).flatten()))
            yield pa.RecordBatch.from_arrays([pa.array([y.tobytes()]), pa.array([x.tobytes()])], ["y", "x"])


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds each of them exactly."""
    for kind in (np.int8, np.int16, np.int32, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            small = values.astype(kind)
        if np.array_equal(small, values):
            return small
    return values.copy()


def _as_columns(row) -> tuple[np.ndarray, list[np.ndarray]]:
    """Label and feature columns of a block. Each gradient step reads all of them again, so they are kept narrow."""
    y = np.frombuffer(row[0])
    return _narrow(y), [_narrow(column) for column in np.frombuffer(row[1]).reshape(len(y), -1).T]


def _step_gradient(w: np.ndarray):
    """Gradient sum and row count of one block at weights ``w`` (a self-contained
    closure, so tasks need nothing beyond NumPy to run it)."""

    def gradient(block):
        y, columns = block
        x = np.empty((len(columns), len(y)))
        for place, column in enumerate(columns):
            x[place] = column
        p = 1.0 / (1.0 + np.exp(-(w @ x)))
        return x @ (p - y), len(y)

    return gradient


def fit_logistic_sgd(
    points: DataFrame, iterations: int = 1000, step: float = 0.01, tol: float = 0.001,
    features: str = "features", label: str = "label",
) -> tuple[np.ndarray, int]:
    """Full-batch gradient descent for logistic weights without intercept or penalty.

    From w = 0, step t moves by -(step / sqrt(t)) * mean gradient of the log-loss, and
    stops once ||w_t - w_(t-1)|| < tol * max(||w_t||, 1). The points are cached as NumPy
    columns of one Arrow batch each. Each step is one stage, in which every task sums the gradients
    of its blocks; the driver adds one small vector per task. Returns the weights and the steps taken.
    """
    rows = points.select(F.col(label).cast("double"), F.col(features).cast("array<double>"))
    blocks = rows.mapInArrow(_to_blocks, "y binary, x binary").rdd.map(_as_columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = blocks.take(1)
        if not first:
            return np.zeros(0), 0
        w = np.zeros(len(first[0][1]))
        taken = 0
        for t in range(1, iterations + 1):
            grad, n = blocks.map(_step_gradient(w)).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
            new_w = w - (step / math.sqrt(t)) * (grad / n)
            taken = t
            diff = np.linalg.norm(new_w - w)
            w = new_w
            if diff < tol * max(np.linalg.norm(w), 1.0):
                break
        return w, taken
    finally:
        blocks.unpersist()


def regression_tree(max_depth: int = 5, max_bins: int = 32) -> DecisionTreeRegressor:
    """Variance-impurity regression tree with continuous features."""
    return DecisionTreeRegressor(
        featuresCol="features", labelCol="label", maxDepth=max_depth, maxBins=max_bins,
        impurity="variance",
    )


def fit_regression_tree(train: DataFrame, max_depth: int = 5, max_bins: int = 32):
    """Fit the depth-limited tree on ``train`` (label, features vector); the estimator
    caches its own binned copy of the rows."""
    return regression_tree(max_depth, max_bins).fit(train)


def tree_leaves(model) -> int:
    """Number of leaves of a fitted binary tree."""
    return (model.numNodes + 1) // 2


def tree_segments(model, rows: DataFrame) -> DataFrame:
    """Leaves reached by ``rows``: leaf number, the leaf's prediction and the row count."""
    scored = model.copy().setLeafCol("leaf").transform(rows)
    return scored.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.first("prediction").alias("prediction"), F.count(F.lit(1)).alias("cnt")
    )


def tree_rules(model) -> str:
    """The fitted tree's split rules as text (one line per node)."""
    return model.toDebugString


def margin(weights: Sequence[float], intercept: float = 0.0, features: str = "features") -> Column:
    """intercept + weights . features for an ARRAY<DOUBLE> feature column."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    products = F.zip_with(F.col(features), w, lambda a, b: a * b)
    return F.aggregate(products, F.lit(float(intercept)), lambda acc, v: acc + v)


def score_with_weights(
    points: DataFrame, weights: Sequence[float], intercept: float = 0.0, features: str = "features"
) -> DataFrame:
    """Add raw0, raw1 (= -m, m), p0, p1 (sigmoid) and prediction (p1 > 0.5)."""
    return score_margin(points, margin(weights, intercept, features))


def score_margin(rows: DataFrame, margin: Column) -> DataFrame:
    """Add raw0, raw1 (= -m, m), p0, p1 (sigmoid) and prediction (p1 > 0.5) for a margin m."""
    p1 = 1.0 / (1.0 + F.exp(-F.col("_m")))
    return (
        rows.withColumn("_m", margin)
        .withColumn("raw0", -F.col("_m"))
        .withColumn("raw1", F.col("_m"))
        .withColumn("p1", p1)
        .withColumn("p0", 1.0 - F.col("p1"))
        .withColumn("prediction", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0))
        .drop("_m")
    )
