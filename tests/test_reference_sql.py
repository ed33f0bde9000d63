"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import evaluation, flights, response, weblog
from kestrel.plans.oracle import reference_sql
from tests.compare import assert_same

MODULES = [flights, weblog, evaluation, response]


def library_query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(n for n in reference_sql() if library_query(n) is not None)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    df = library_query(name)(spark, sf001)
    assert_same(df, sf001, reference_sql()[name], name)


ODD_CASES = ["busiest_airports", "flights_served_by_city", "flights_served_by_city_once", "top_carrier",
             "movements_by_city_month", "flights_per_carrier_month", "traffic_by_ip", "browser_clients",
             "number_log_lines", "read_prediction_dump", "roc_curve", "roc_auc_exact",
             "cumulative_hit_curve", "align_features_labels", "fill_missing", "assemble_features",
             "labeled_points"]
