"""Inputs that are easily misread: huge numbers, quotes, equal file names, lost stores, grown tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import features as fe
from kestrel.functions.weblog import log_groups
from kestrel.operators import flights as fl
from kestrel.operators import models as md
from kestrel.operators import weblog as wl
from kestrel.operators.logistic import fit_logistic
from kestrel.plans import response, weblog
from kestrel.sources import sinks
from kestrel.sources.text import read_positional_text
from kestrel.streaming.merge import TotalsStore

LINE = 'h - - [01/Mar/2016:00:00:00 +0000] "GET /" 200 {} "-" "Mozilla"'


def test_oversized_number_gives_null_bytes(spark):
    lines = spark.createDataFrame([("f", 1, LINE.format("9" * 30)), ("f", 2, LINE.format(5))], "log_file string, line_no long, line string")
    assert [r.bytes for r in wl.parse_access_log(lines).orderBy("line_no").collect()] == [None, 5]


def test_browser_counts_parse_no_time(spark, sf0001):
    plan = weblog.browser_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "timestamp" not in plan.lower()


def test_grown_dimension_is_not_broadcast(spark, tmp_path):
    flights = spark.range(10).select(F.lit(1).alias("Month"), F.concat(F.lit("c"), F.col("id") % 3).alias("UniqueCarrier"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        for rows, broadcast in ((10, True), (200_000, False)):
            carriers = spark.range(rows).select(F.concat(F.lit("c"), "id").alias("code"), F.uuid().alias("description"))
            carriers.write.mode("overwrite").parquet(str(tmp_path / "carriers"))
            joined = fl.flights_per_carrier_month(flights, spark.read.parquet(str(tmp_path / "carriers")))
            assert ("BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_report_doubles_inner_quotes(spark, tmp_path):
    rows = spark.createDataFrame([('a"b', 1)], "ip string, n int")
    sinks.write_csv_report(rows, str(tmp_path / "r"), single_file=True)
    assert [r.value for r in spark.read.text(str(tmp_path / "r")).collect()] == ['"a""b",1']
    assert sinks.read_csv_report(spark, str(tmp_path / "r"), "ip string, n int").collect() == rows.collect()


def test_positions_with_equal_file_names(spark, tmp_path):
    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.txt").write_text(f"{folder}1\n{folder}2\n")
    lines = read_positional_text(spark, str(tmp_path / "*")).collect()
    assert sorted((r.row_num, r.value) for r in lines) == [(1, "a1"), (2, "a2"), (3, "b1"), (4, "b2")]


def test_unreadable_store_stays_as_it_is(spark, tmp_path):
    store = TotalsStore(spark, str(tmp_path / "store"))
    lines = spark.createDataFrame([("f1", LINE.format(5)), ("f2", LINE.format(7))], "log_file string, line string")
    assert store.merge_files(lines.where("log_file = 'f1'")) == 1
    ledger = next((tmp_path / "store/merged/version=1").glob("part-*.parquet"))
    good = ledger.read_bytes()
    ledger.write_bytes(b"deliberately not a table")
    (ledger.parent / f".{ledger.name}.crc").unlink()
    with pytest.raises(Exception):
        store.merge_files(lines)
    ledger.write_bytes(good)
    assert [tuple(r) for r in store.current().collect()] == [("h", 1, 5.0, 5)]
    assert store.merge_files(lines) == 1
    store.compact()
    assert store.merge_files(lines) == 0
    assert [tuple(r) for r in store.current().collect()] == [("h", 2, 6.0, 12)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_logistic_fit_reaches_the_lowest_loss(spark, data_root, scale):
    """No direction lowers the convex loss by over 1e-4: more steps end at the same loss."""
    prep = response.prepare(spark, f"{data_root}/{scale}")
    train, columns = prep.rows.where("split = 'train'"), (fe.NUMERIC_COLUMNS, prep.widths)
    fit, best = fit_logistic(train, *columns), fit_logistic(train, *columns, max_iter=30, tol=1e-9)
    assert fit.iterations < 100 and fit.loss - best.loss < 1e-5
    rows = fe.assemble(train, prep.widths).select("label", "features").toPandas()
    margin = np.array([v.dot(fit.coefficients) for v in rows.features]) + fit.intercept
    assert abs(np.mean(np.logaddexp(0, margin) - rows.label * margin) - fit.loss) < 1e-6


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_line_is_matched_once(spark):
    lines = spark.createDataFrame([("f", 1, LINE.format(5))], "log_file string, line_no long, line string")
    assert _plan(lines.select(log_groups(F.col("line")).alias("groups"))).count("regexp_replace") == 1


def test_a_merged_file_is_not_read_again(spark, tmp_path):
    store = TotalsStore(spark, str(tmp_path / "store"))
    lines = spark.createDataFrame([(LINE.format(5),)], "line string")
    assert store.merge_file("f1", lines)
    unreadable = lines.where(F.raise_error(F.concat(F.lit("read again: "), "line")).cast("boolean"))
    assert not store.merge_file("f1", unreadable)
    assert [tuple(r) for r in store.current().collect()] == [("h", 1, 5.0, 5)]


def test_gradient_steps_read_narrow_columns():
    made = np.array([[1.0, 0.1, 300.0], [0.0, 2.0, 7.0]])
    label, columns = md._as_columns((np.array([1.0, 0.0]).tobytes(), made.tobytes()))
    assert [c.dtype.name for c in (label, *columns)] == ["int8", "int8", "float64", "int16"]
    assert np.array_equal(np.column_stack(columns), made)


def test_tree_features_have_no_slots_for_unused_codes(spark):
    rows = spark.createDataFrame([(0.0,), (70.0,), (98.0,), (99.0,), (-1.0,)], "code double")
    rows = rows.withColumns({c: F.lit(1.5) for c in fe.NUMERIC_COLUMNS})
    used = fe.used_codes(rows, {"code": 99})
    assert used == {"code": [0, 70, 98]}
    got = {r.code: r.features.toArray()[-3:].tolist() for r in fe.assemble_used(rows, used).collect()}
    assert got == {0.0: [1, 0, 0], 70.0: [0, 1, 0], 98.0: [0, 0, 1], 99.0: [0, 0, 0], -1.0: [0, 0, 0]}


def test_unused_slots_do_not_change_the_tree(spark):
    n = F.col("id")
    rows = spark.range(600).select("id", (n * 7 % 5 * 20).cast("double").alias("code"), (n * n % 3 % 2).cast("double").alias("label"))
    rows = rows.withColumns({c: (n * (i + 3) % 11).cast("double") for i, c in enumerate(fe.NUMERIC_COLUMNS)})
    ready = [fe.assemble(rows, {"code": 80}), fe.assemble_used(rows, fe.used_codes(rows, {"code": 80}))]
    whole, packed = ([r.prediction for r in md.fit_regression_tree(df).transform(df).orderBy("id").collect()] for df in ready)
    assert len(set(whole)) > 2 and whole == packed
