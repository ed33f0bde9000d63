"""ROC, AUC and confusion operators against brute-force answers on small tables."""

from __future__ import annotations

import random

import pytest

from kestrel.operators import evaluation as ev
from kestrel.operators.ordering import with_row_number


def _scored(spark, rows):
    return spark.createDataFrame(rows, "line_no long, label double, raw1 double, prediction double, p1 double")


def brute_auc(rows):
    pos = [s for _, y, s, _, _ in rows if y == 1.0 and s is not None]
    neg = [s for _, y, s, _, _ in rows if y == 0.0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count(spark):
    rnd = random.Random(3)
    rows = [(i, float(rnd.random() < 0.3), round(rnd.gauss(0, 1), 1), 0.0, 0.5) for i in range(400)]
    rows.append((401, None, 1.0, 1.0, 0.5))
    rows.append((402, 2.0, 1.0, 1.0, 0.5))
    got = ev.roc_auc_exact(_scored(spark, rows)).first().auc
    assert got == pytest.approx(brute_auc(rows), abs=1e-12)
    approx = ev.approx_roc_auc(_scored(spark, rows)).first().auc
    assert abs(approx - got) <= 0.002
    all_thresholds = ev.roc_auc(_scored(spark, rows), bins=0).first().auc
    assert all_thresholds == pytest.approx(got, abs=1e-12)


def test_all_equal_scores_give_half(spark):
    rows = [(i, float(i % 2), 0.3, 0.0, 0.5) for i in range(10)]
    assert ev.roc_auc_exact(_scored(spark, rows)).first().auc == pytest.approx(0.5)
    assert ev.roc_auc(_scored(spark, rows)).first().auc == pytest.approx(0.5)


def test_one_class_gives_null(spark):
    rows = [(i, 1.0, float(i), 1.0, 0.9) for i in range(5)]
    assert ev.roc_auc_exact(_scored(spark, rows)).first().auc is None
    assert ev.roc_auc(_scored(spark, rows)).first().auc is None
    assert ev.hard_label_auc(_scored(spark, rows)).first().auc is None


def test_roc_groups_and_end_points(spark):
    rows = [(i, float(i % 3 == 0), float(i), 0.0, 0.5) for i in range(1000)]
    pts = sorted(ev.roc_curve(_scored(spark, rows)).collect())
    # 1000 distinct scores, g = 4: 250 groups plus the two end points
    assert len(pts) == 252
    assert (pts[0].fpr, pts[0].tpr) == (0.0, 0.0) and (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)


def test_running_totals_do_not_depend_on_partitioning(spark):
    rows = [(i, float(i % 2), float(i % 37), 0.0, 0.5) for i in range(3000)]
    df = _scored(spark, rows)
    a = sorted(ev.roc_curve(df).collect())
    b = sorted(ev.roc_curve(df.repartition(7)).collect())
    assert a == b
    n1 = sorted(with_row_number(df, "line_no").select("line_no", "row_num").collect())
    n2 = sorted(with_row_number(df.repartition(11), "line_no", blocks=5).select("line_no", "row_num").collect())
    assert n1 == n2 and [r.row_num for r in n1] == list(range(1, 3001))


def test_confusion_and_rates(spark):
    rows = [(1, 1.0, 0.0, 1.0, 0.9), (2, 0.0, 0.0, 1.0, 0.8), (3, 0.0, 0.0, 0.0, 0.1),
            (4, 1.0, 0.0, 0.0, 0.2), (5, None, 0.0, 1.0, 0.7)]
    c = ev.confusion_matrix(_scored(spark, rows)).first()
    assert (c.tp, c.fp, c.tn, c.fn) == (1, 1, 1, 1)
    assert ev.error_rate(_scored(spark, rows)).first().error == pytest.approx(0.5)
    assert ev.mean_squared_error(_scored(spark, rows)).first().mse == pytest.approx(
        (0.01 + 0.64 + 0.01 + 0.64) / 4
    )


def test_hit_curve_null_without_positives(spark):
    rows = [(i, 0.0, 0.0, 0.0, 0.1) for i in range(50)]
    got = ev.cumulative_hit_curve(_scored(spark, rows)).collect()
    assert [r.row_num for r in sorted(got)] == [4 * k for k in range(1, 13)]
    assert all(r.tp_share is None and r.fp_share is None for r in got)


def test_exact_auc_equals_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import functions as F
    from pyspark.sql.types import DoubleType, StructField, StructType

    rnd = random.Random(11)
    rows = [(float(rnd.random() < 0.4), round(rnd.gauss(0, 1), 2)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "label double, raw1 double")
    schema = StructType([StructField("label", DoubleType()), StructField("rawPrediction", VectorUDT())])
    vec = spark.createDataFrame([(y, Vectors.dense([-s, s])) for y, s in rows], schema)
    spark_auc = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    ours = ev.roc_auc_exact(df.withColumn("prediction", F.lit(0.0))).first().auc
    assert ours == pytest.approx(spark_auc, abs=1e-12)
    binned = ev.roc_auc(df, bins=0).first().auc
    assert binned == pytest.approx(spark_auc, abs=1e-12)


def test_gains_with_a_score_shared_by_many(spark):
    """One score across several bands is cut by line number, whatever the order of the rows."""
    rng = random.Random(8)
    rows = [(i * 3_000_000, rng.choice([0.5, 0.5, rng.random(), 0.9]), float(rng.random() < 0.3)) for i in range(997)]
    rows += [(-1, 0.7, None), (-2, None, 1.0), (-3, 0.7, 2.0)]
    got = ev.gains_table(spark.createDataFrame(rows[::-1], "line_no long, raw1 double, label double")).orderBy("band").collect()
    ranked = sorted((r for r in rows if r[1] is not None and r[2] in (0, 1)), key=lambda r: (-r[1], r[0]))
    bands = [[r[2] for i, r in enumerate(ranked, 1) if -(-10 * i // len(ranked)) == band] for band in range(1, 11)]
    assert [(r.band, r.customers, r.responders) for r in got] == [(i, len(b), sum(b)) for i, b in enumerate(bands, 1)]
    assert got[-1].cum_share == got[-1].lift == 1.0


def test_gains_without_responders_or_rows(spark):
    rows = spark.createDataFrame([(i, 0.1, 0.0) for i in range(3)], "line_no long, raw1 double, label double")
    assert sorted(map(tuple, ev.gains_table(rows).collect())) == [(4, 1, 0, None, None), (7, 1, 0, None, None), (10, 1, 0, None, None)]
    assert ev.gains_table(rows.limit(0)).count() == 0
