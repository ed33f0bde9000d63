"""Readers and writers: positions from file order, exact round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kestrel.functions.scores import parse_score_line
from kestrel.sources import sinks
from kestrel.sources.text import read_text_lines


def test_text_lines_keep_blank_lines_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-text-")
    with open(os.path.join(folder, "b.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("first\n\nthird \r with cr\nété\n")
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 2001)))
    rows = read_text_lines(spark, folder).collect()
    b = sorted((r.line_no, r.line) for r in rows if r.log_file == "b.log")
    assert b == [(1, "first"), (2, ""), (3, "third \r with cr"), (4, "été")]
    a = sorted((r.line_no, r.line) for r in rows if r.log_file == "a.log")
    assert a == [(i, f"line {i}") for i in range(1, 2001)]


def test_score_lines_parse_exponents_and_reject_shapes(spark):
    # Made-up scored lines for the test.
    df = spark.createDataFrame(
        [("[1.0,[0.3,0.7],[-0.8,0.8],1.0]",), ("[0.0,[1.0,5.5e-08],[16.7,-16.7],0.0]",), ("[bad]",)],
        "line string",
    )
    rows = df.select(*parse_score_line(F.col("line"))).collect()
    assert rows[1].p1 == 5.5e-08 and rows[0].raw1 == 0.8
    assert all(v is None for v in rows[2])


def test_predictions_and_roc_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-sink-")
    rows = [(float(i % 2), 1 - i / 7.0, i / 7.0, -(i / 3.0), i / 3.0, float(i > 3), i) for i in range(8)]
    rows.append((0.0, 0.9999999695963058, 3.0403694188805405e-08, 17.308701686144822, -17.308701686144822, 0.0, 9))
    df = spark.createDataFrame(rows, "label double, p0 double, p1 double, raw0 double, raw1 double, prediction double, row_num long")
    sinks.write_predictions(df, folder + "/p", order_by="row_num")
    back = sinks.read_predictions(spark, folder + "/p")
    assert sorted(back.collect()) == sorted(df.drop("row_num").collect())
    pts = spark.createDataFrame([(0, 0.0, 0.0), (1, 0.25, 1 / 3), (2, 1.0, 1.0)], "point int, fpr double, tpr double")
    sinks.write_roc(pts, folder + "/roc")
    assert sorted(sinks.read_roc(spark, folder + "/roc").collect()) == sorted(pts.collect())


def test_positions_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="kestrel-splits-")
    lines = [("x" * (i % 97)) + f" {i}" if i % 50 else "" for i in range(1, 20001)]
    with open(os.path.join(folder, "big.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        splits = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
        got = sorted((r.line_no, r.line) for r in read_text_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 1
    assert got == list(enumerate(lines, start=1))
