"""Feature encoding edge cases and model laws on small generated tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kestrel.operators import features as fe
from kestrel.operators import models as md
from kestrel.operators.selection import estimator_family, select_model


def test_one_hot_widths_and_invalid_codes(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, 1.0), (3, None), (4, float("nan")), (5, -1.0), (6, 2.5)], "row_num long, sex double"
    )
    filled = fe.fill_missing(df, cols=["sex"])
    widths = fe.category_widths(filled, ["sex"])
    assert widths == {"sex": 31}
    enc = fe.encode_categories(filled, widths).select("row_num", vector_to_array("sex_vectored").alias("v"))
    got = {r.row_num: r.v for r in enc.collect()}
    assert got[1][0] == 1.0 and sum(got[1]) == 1.0
    assert got[2][1] == 1.0
    for k in (3, 4, 5, 6):
        assert sum(got[k]) == 0.0 and len(got[k]) == 31


def test_fixed_one_hot_base_one(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (5.0,), (6.0,), (None,), (2.5,)], "c double")
    got = [r.v for r in df.select(fe.one_hot_fixed(F.col("c"), 5).alias("v")).collect()]
    assert got[0] == [0.0] * 5
    assert got[1] == [1.0, 0, 0, 0, 0]
    assert got[2] == [0, 0, 0, 0, 1.0]
    assert all(sum(v) == 0 for v in got[3:])


def test_keyed_split_is_stable(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "row_num")
    a = df.select("row_num", fe.keyed_split(F.col("row_num")).alias("s"))
    b = df.repartition(7).select("row_num", fe.keyed_split(F.col("row_num")).alias("s"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("s = 'train'").count() / 2000
    assert 0.85 < share < 0.95


def test_alignment_by_position_and_strict_lengths(spark):
    cols = ", ".join(f"{c} double" for c in fe.FEATURE_COLUMNS)
    feats = spark.createDataFrame(
        [(10 * i, *([float(i)] * 50)) for i in range(1, 6)], f"line_no long, {cols}"
    )
    labels = spark.createDataFrame([(i, float(i % 2)) for i in (3, 7, 8, 20, 21)], "line_no long, label double")
    got = fe.align_features_labels(feats, labels).select("row_num", "label", "age").orderBy("row_num").collect()
    assert [(r.row_num, r.label, r.age) for r in got] == [
        (1, 1.0, 1.0), (2, 1.0, 2.0), (3, 0.0, 3.0), (4, 0.0, 4.0), (5, 1.0, 5.0)
    ]
    with pytest.raises(fe.LengthMismatch):
        fe.align_features_labels(feats, labels.where("line_no < 20"))


def _planted(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
        p = 1 / (1 + math.exp(-(0.5 + 1.5 * x1 - 1.0 * x2)))
        rows.append((i + 1, float(rnd.random() < p), [x1, x2]))
    return spark.createDataFrame(rows, "row_num long, label double, features array<double>")


def _logloss(x, y, w, b=0.0):
    m = x @ w + b
    return float(np.mean(np.logaddexp(0, m) - y * m))


def test_logistic_reaches_the_optimum(spark):
    pts = _planted(spark)
    model = md.fit_logistic(md.as_vectors(pts))
    data = pts.collect()
    x = np.array([r.features for r in data])
    y = np.array([r.label for r in data])
    w = model.coefficients.toArray()
    assert w[0] > 0 and w[1] < 0
    # gradient of the mean log-loss is near zero at the fitted point
    m = x @ w + model.intercept
    p = 1 / (1 + np.exp(-m))
    assert np.abs(x.T @ (p - y) / len(y)).max() < 1e-3
    assert abs(np.mean(p - y)) < 1e-3


def test_gradient_descent_matches_numpy(spark):
    pts = _planted(spark, n=500).repartition(3)
    w, steps = md.fit_logistic_sgd(pts, iterations=7)
    data = pts.collect()
    x = np.array([r.features for r in data])
    y = np.array([r.label for r in data])
    ref = np.zeros(2)
    for t in range(1, 8):
        p = 1 / (1 + np.exp(-(x @ ref)))
        ref = ref - 0.01 / math.sqrt(t) * (x.T @ (p - y) / len(y))
    assert steps == 7
    assert np.allclose(w, ref, atol=1e-12)


def test_tree_laws(spark):
    pts = md.as_vectors(_planted(spark, n=800))
    model = md.fit_regression_tree(pts)
    assert model.depth <= 5 and md.tree_leaves(model) <= 32
    seg = md.tree_segments(model, pts).collect()
    assert sum(r.cnt for r in seg) == 800
    means = pts.transform(lambda d: model.copy().setLeafCol("leaf").transform(d)).groupBy("leaf").agg(
        F.avg("label").alias("m"), F.first("prediction").alias("p")
    ).collect()
    for r in means:
        assert r.m == pytest.approx(r.p, abs=1e-9)


def test_cross_validation_reports_mean_auc(spark):
    pts = _planted(spark, n=1200)
    found = select_model(pts, [estimator_family("logistic", md.logistic(), features=md.as_vectors)])
    assert len(found.mean_auc) == 1 and 0.5 < found.mean_auc[0] <= 1.0


def test_scoring_with_weights(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([0.0, 0.0],)], "features array<double>")
    got = md.score_with_weights(df, [1.0, -1.0], intercept=0.5).collect()
    assert got[0].raw1 == pytest.approx(-0.5) and got[0].prediction == 0.0
    assert got[1].p1 == pytest.approx(1 / (1 + math.exp(-0.5))) and got[1].prediction == 1.0
    assert got[1].p0 == pytest.approx(1 - got[1].p1)
