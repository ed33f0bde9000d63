"""Physical plans: no Python evaluation, one scan of the fact table, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from kestrel.plans import evaluation, flights, weblog


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "fn",
    [flights.busiest_airports, flights.flights_served_by_city, weblog.traffic_by_ip,
     weblog.browser_counts, evaluation.roc_curve, evaluation.read_prediction_dump],
)
def test_no_python_evaluation(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("fn", [flights.busiest_airports, flights.flights_served_by_city])
def test_one_fact_scan_with_pushed_month_filter(spark, sf0001, fn):
    df = fn(spark, sf0001)
    plan = _plan(df)
    assert plan.count("flights.parquet") == 1
    assert "PushedFilters: [IsNotNull(Month)" in plan


def test_log_scan_reads_only_the_needed_column(spark, sf0001):
    plan = _plan(weblog.traffic_by_ip(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan
