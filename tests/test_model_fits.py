"""Laws of the fitted models: optimality of the solver, and every model query on the project tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import evaluation as ev
from kestrel.operators import features as fe
from kestrel.operators import models as md
from kestrel.operators.logistic import Fit, fit_logistic, fit_logistic_models
from kestrel.operators.selection import estimator_family, fold_of, logistic_family, select_model
from kestrel.plans import response

WIDTHS = {"kind": 4, "empty": 0, "rare": 9}


@pytest.fixture(scope="module")
def customers(spark):
    """Two plain columns of very different size, a constant one, and codes with gaps and invalid values."""
    rng, rows = random.Random(3), []
    for i in range(1, 1501):
        age, income, kind, rare = rng.uniform(18, 80), rng.lognormvariate(10, 0.5), rng.choice([0, 1, 2, 3, 4, -1]), rng.choice([0, 2, 2, 2, 99])
        odds = 0.05 * (age - 50) + 3e-5 * (income - 22000) + (0.9 if kind == 2 else 0)
        rows.append((i, float(rng.random() < 1 / (1 + math.exp(-odds))), age, income, 7.0, float(kind), 1.0, float(rare)))
    return spark.createDataFrame(rows, "row_num long, label double, age double, income double, same double, kind double, empty double, rare double").cache()


def dense(rows):
    """Labels and dense one-hot features of the rows, in slot order."""
    y = np.array([r.label for r in rows])
    codes = [[float(r[name] == k) for name, width in WIDTHS.items() for k in range(width)] for r in rows]
    return y, np.hstack((np.array([[r.age, r.income, r.same] for r in rows]), np.array(codes)))


@pytest.mark.parametrize("strength, share", [(0.0, 0.0), (0.1, 0.1), (0.01, 1.0), (0.01, 0.0)])
def test_no_direction_lowers_the_penalised_loss(customers, strength, share):
    rows = customers.withColumn("fold", fold_of(F.col("row_num")))
    fits = [Fit(strength, share, fold) for fold in (None, 1)]
    for fit, model in zip(fits, fit_logistic_models(rows, ["age", "income", "same"], WIDTHS, fits, tol=1e-12)):
        y, x = dense([r for r in rows.collect() if r.fold != fit.held_out])
        w = model.coefficients
        p = 1 / (1 + np.exp(-(x @ w + model.intercept)))
        scale = np.where(x.std(0) > 0, x.std(0), 1)
        slope = x.T @ (p - y) / len(y) + strength * (1 - share) * w
        free = np.abs(slope + strength * share * np.sign(w))[w != 0] / scale[w != 0]
        assert abs(np.mean(p - y)) < 1e-6 and free.max(initial=0) < 1e-5
        held = (w == 0) & (x.std(0) > 0)
        assert (np.abs(slope[held]) <= strength * share + 1e-6).all()


def test_margin_equals_the_dense_product(customers):
    model = fit_logistic(customers, ["age", "income", "same"], WIDTHS)
    rows = customers.withColumn("margin", model.margin()).collect()
    assert np.allclose([r.margin for r in rows], dense(rows)[1] @ model.coefficients + model.intercept)


def test_fit_without_rows_or_codes(customers):
    none = fit_logistic(customers.limit(0), ["age"], {"kind": 4})
    assert none.intercept == 0 and not none.coefficients.any()
    assert fit_logistic(customers, ["age"], {}).numeric["age"] > 0


def test_auc_of_groups_equals_the_single_one(customers):
    scored = customers.select("label", F.round("age", 0).alias("raw1"), (F.col("row_num") % 3).alias("part"))
    for r in ev.roc_auc_by_group(scored, ["part"]).collect():
        assert r.auc == pytest.approx(ev.roc_auc_exact(scored.where(F.col("part") == r.part)).first().auc)
    one_class = ev.roc_auc_by_group(scored.where("label = 1"), ["part"]).collect()
    assert len(one_class) == 3 and all(r.auc is None for r in one_class)


def test_selection_takes_models_of_different_kinds(customers):
    vectors = lambda df: md.as_vectors(df.withColumn("features", F.array("age", "income")))
    families = [
        logistic_family(["same"], {}),
        estimator_family("tree", md.regression_tree(max_depth=3), features=vectors),
        estimator_family("spark", md.logistic(), [{}, {md.logistic().maxIter: 0}], features=vectors),
        logistic_family(["age", "income"], {"kind": 4}),
    ]
    found = select_model(customers, families)
    assert [name for name, _ in found.candidates] == ["logistic", "tree", "spark", "spark", "logistic"]
    assert found.best == 4 and found.mean_auc[0] == 0.5 and found.mean_auc[4] > max(found.mean_auc[:4])
    auc = ev.roc_auc_exact(found.score(customers, "raw1")).first().auc
    assert auc > found.mean_auc[4] - 0.05


@pytest.fixture(scope="module")
def points(spark, sf001):
    return response.points_with_split(spark, sf001).toPandas()


def test_model_selection_query(spark, sf001):
    rows = response.select_response_model(spark, sf001).orderBy("candidate").collect()
    assert [(r.candidate, r.model) for r in rows] == [(1, "logistic"), (2, "logistic"), (3, "logistic"), (4, "logistic"), (5, "tree")]
    assert [r.chosen for r in rows] == [r.mean_auc == max(q.mean_auc for q in rows) for r in rows]


def test_whole_response_job(spark, data_root):
    folder = f"{data_root}/sf0.1"
    run = response.response_model(spark, folder).first()
    rows = response.aligned(spark, folder).where("label is not null").select("label", fe.keyed_split(F.col("row_num")).alias("split"))
    test = rows.where("split = 'test'")
    assert (run.test_rows, run.test_positives) == (test.count(), test.where("label = 1").count())
    assert run.auc >= 0.6


def test_prospect_scores(spark, sf001):
    scores = response.score_prospects(spark, sf001)
    assert scores.columns == ["line_no", "p1"]
    seen = scores.agg(F.count("*"), F.count_distinct("line_no"), F.min("p1"), F.max("p1")).first()
    assert seen[0] == seen[1] == response.prospects(spark, sf001).count() and 0 <= seen[2] <= seen[3] <= 1


def test_cross_validated_logistic_query(spark, sf001):
    (row,) = response.cross_validate_logistic(spark, sf001).collect()
    assert (row.grid_point, row.standardization) == (0, False) and 0.5 < row.mean_auc <= 1


def test_fit_without_intercept_query(spark, sf001, points):
    weights = np.array([r.coefficient for r in response.fit_logistic_lbfgs(spark, sf001).orderBy("slot").collect()])
    train = points[points.split == "train"]
    x, y = np.vstack(train.features), train.label.to_numpy()
    loss = lambda w: np.mean(np.logaddexp(0, x @ w) - y * (x @ w))
    best, scale = weights.copy(), np.where(x.std(0) > 0, x.std(0), 1)
    for _ in range(20):  # Newton steps from the query's weights end at the lowest loss
        p = 1 / (1 + np.exp(-(x @ best)))
        z = x / scale
        best = best - np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(y) + 1e-9 * np.eye(len(best)), z.T @ (p - y) / len(y)) / scale
    assert loss(weights) - loss(best) < 1e-4


def test_tree_queries(spark, sf001, points):
    tree = response.fit_regression_tree(spark, sf001).first()
    train, test = (points[points.split == part] for part in ("train", "test"))
    assert tree.depth <= 5 and tree.leaves <= 32 and tree.train_mse < train.label.var(ddof=0)
    segments = response.tree_segments(spark, sf001).collect()
    assert sum(r.cnt for r in segments) == len(test) and len(segments) <= tree.leaves
    assert all(0 <= r.prediction <= 1 for r in segments)


def test_gradient_descent_and_comparison_queries(spark, sf0001, monkeypatch):
    points = response.points_with_split(spark, sf0001).toPandas()
    train, test = (points[points.split == part] for part in ("train", "test"))
    x, y, w = np.vstack(train.features), train.label.to_numpy(), np.zeros(20)
    for step in range(1, 1001):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -700, 700)))
        new = w - 0.01 / math.sqrt(step) * (x.T @ (p - y) / len(y))
        moved, w = np.linalg.norm(new - w), new
        if moved < 0.001 * max(np.linalg.norm(w), 1):
            break
    rows = response.fit_logistic_sgd(spark, sf0001).orderBy("slot").collect()
    assert {r.iterations for r in rows} == {step} and np.allclose([r.weight for r in rows], w, rtol=1e-6, atol=1e-9)
    monkeypatch.setattr(md, "fit_logistic_sgd", lambda train: (w, step))  # the same fit, already made
    found = {(r.model, r.metric): r.value for r in response.compare_models(spark, sf0001).collect()}
    assert set(found) == {("tree", "mse"), ("sgd", "error"), ("sgd", "hard_auc"), ("lbfgs", "error"), ("lbfgs", "hard_auc")}
    chosen = (np.vstack(test.features) @ w > 0).astype(float)
    assert found["sgd", "error"] == pytest.approx(np.mean(chosen != test.label))
