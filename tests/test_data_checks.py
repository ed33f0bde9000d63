"""Column checks, stored models and segment rules, against plain versions of the same answers."""

from __future__ import annotations

import hashlib
import os

import duckdb
import numpy as np

from kestrel.operators.data_checks import check_columns
from kestrel.operators.logistic import LogisticModel
from kestrel.operators.model_store import load_logistic, save_logistic
from kestrel.operators.segments import path_rule
from kestrel.plans import response
from kestrel.session import work_path


def test_each_kind_of_value_is_counted_once(spark):
    values = [None, float("nan"), 0.0, -0.0, 1.0, 2.0, 0.5, float("inf"), -1.0]
    table = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "line_no long, sex double, age double")
    found = {r.column_name: tuple(r)[1:] for r in check_columns(table, {"sex": (0, 1)}, skip=("line_no",)).collect()}
    assert found == {"sex": (9, 1, 1, 4), "age": (9, 1, 1, None)}
    empty = check_columns(table.limit(0), {"sex": (0, 1)}).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0, None), (0, 0, 0, 0), (0, 0, 0, None)]


def test_every_feature_and_the_label_have_a_row(spark, sf0001):
    rows = response.offer_data_quality(spark, sf0001).collect()
    assert len({r.column_name for r in rows}) == len(rows) == 51
    assert all(r.missing + r.nans + (r.bad_codes or 0) <= r.row_cnt for r in rows)


def test_a_loaded_model_scores_as_the_saved_one(spark):
    model = LogisticModel(0.1, {"age": 1 / 3, "none": 0.0}, {"kind": np.array([0.0, -1e-9, 2.5]), "empty": np.zeros(0)})
    path = work_path(spark, "model")
    save_logistic(spark, model, path)
    later = spark.newSession()
    loaded = load_logistic(later, path)
    assert (loaded.intercept, loaded.numeric) == (model.intercept, model.numeric)
    assert all((loaded.codes[name] == weights).all() for name, weights in model.codes.items())
    rows = later.createDataFrame([(30.0, 0.0, k, 1.0) for k in (0.0, 1.0, 2.0, 3.0, -1.0)], "age double, none double, kind double, empty double")
    expected = [0.1 + 30 / 3 + w for w in (0.0, -1e-9, 2.5, 0.0, 0.0)]
    assert np.allclose([r[0] for r in rows.select(loaded.margin()).collect()], expected, rtol=1e-14)


def test_rules_split_missing_values_as_the_tree_does(spark):
    values = [None, float("nan"), -2.0, 0.0, 1.0, 3.0]
    rows = spark.createDataFrame([(a, k) for a in values for k in (None, float("nan"), 1.0, 2.0, 9.0)], "age double, kind double")
    columns = [("age", None), ("kind", 3)]
    for threshold in (-1.0, 0.0, 1.5):
        for slot in (1, 2):
            sides = [
                [(0, threshold, low), (slot, 0.5, other)] for low in (True, False) for other in (True, False)
            ]
            seen = 0
            for path in sides:
                met = rows.where(path_rule(path, columns)).collect()
                seen += len(met)
                for r in met:
                    age = 0.0 if r.age is None or np.isnan(r.age) else r.age
                    assert (age <= threshold) == path[0][2] and (r.kind != slot) == path[1][2]
            assert seen == 30


def test_every_customer_meets_one_segment_rule(spark, sf0001):
    rows = response.segment_rules(spark, sf0001).collect()
    table = f"read_parquet('{os.path.join(sf0001, 'prospects.parquet')}')"
    counts = ", ".join(f"count(*) FILTER ({r.rule})" for r in rows)
    total, *found = duckdb.sql(f"SELECT count(*), {counts} FROM {table}").fetchall()[0]
    assert found == [r.customers for r in rows] and sum(found) == total
    assert 1 < len(rows) <= 32 and all(0 <= r.response_rate <= 1 for r in rows)


def test_new_customers_are_those_the_fit_never_saw(spark, sf0001):
    scores = response.score_new_customers(spark, sf0001).collect()
    rows = response.aligned(spark, sf0001).select("row_num", "label").collect()
    known = [r for r in rows if r.label in (0.0, 1.0) and hashlib.md5(f"11:{r.row_num}".encode()).hexdigest()[:8] < "e6666666"]
    assert len(scores) == len({r.line_no for r in scores}) == len(rows) - len(known)
    assert all(0 <= r.p1 <= 1 for r in scores)
