"""Laws of the approximate, random and incremental queries on the project tables."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from kestrel.operators import weblog as wl
from kestrel.plans import response, weblog
from kestrel.streaming.merge import TotalsStore


def test_rejects_and_requests_cover_every_line_once(spark, sf001):
    lines = weblog.log_lines(spark, sf001)
    parsed = weblog.parse_access_log(spark, sf001).select("log_file", "line_no")
    rejects = wl.log_parse_rejects(lines).select("log_file", "line_no")
    both = parsed.unionByName(rejects)
    assert both.count() == lines.count()
    assert both.distinct().count() == lines.select("log_file", "line_no").distinct().count()


def test_approximate_distinct_clients_within_five_percent(spark, sf001):
    approx = {r.browser: r.approx_clients for r in weblog.approx_clients_per_browser(spark, sf001).collect()}
    exact = {r.browser: r.clients for r in weblog.browser_clients(spark, sf001).collect()}
    for family, n in exact.items():
        assert abs(approx[family] - n) <= 0.05 * n


def test_approximate_size_quantiles_within_one_percent_of_rank(spark, sf001):
    req = wl.classify_browser(weblog.requests(spark, sf001)).select(
        "browser", F.coalesce("bytes", F.lit(0)).alias("size")
    )
    sizes = {}
    for r in req.collect():
        sizes.setdefault(r.browser, []).append(r.size)
    for row in weblog.approx_bytes_quantiles_by_browser(spark, sf001).collect():
        values = sorted(sizes[row.browser])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_random_split_proportion(spark, sf001):
    split = response.random_split(spark, sf001)
    n = split.count()
    t = split.where("split = 'train'").count()
    assert abs(t / n - 0.9) <= 3 * math.sqrt(0.09 / n) + 1 / n
    assert split.select("row_num").distinct().count() == n


def test_per_file_merge_is_idempotent(spark, sf0001):
    lines = weblog.log_lines(spark, sf0001)
    store = TotalsStore(spark, tempfile.mkdtemp(prefix="kestrel-merge-") + "/store")
    names = [r[0] for r in lines.select("log_file").distinct().orderBy("log_file").collect()]
    for name in names:
        assert store.merge_file(name, lines.where(F.col("log_file") == name))
    before = sorted(store.current().collect())
    assert not store.merge_file(names[0], lines.where(F.col("log_file") == names[0]))
    assert sorted(store.current().collect()) == before
    batch = weblog.traffic_by_ip(spark, sf0001).select("ip", "requests", "avg_bytes", "total_bytes")
    assert before == sorted(batch.collect())


def test_approximate_auc_within_bound(spark, data_root):
    import os

    from kestrel.plans import evaluation

    for scale in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, scale)
        exact = evaluation.roc_auc_exact(spark, folder).first().auc
        approx = evaluation.approx_roc_auc(spark, folder).first().auc
        assert abs(approx - exact) <= 0.002


def test_batch_merge_equals_file_by_file(spark, sf0001):
    lines = weblog.log_lines(spark, sf0001)
    store = TotalsStore(spark, tempfile.mkdtemp(prefix="kestrel-batch-merge-") + "/store")
    merged = store.merge_files(lines)
    assert merged == lines.select("log_file").distinct().count()
    assert store.merge_files(lines) == 0
    batch = weblog.traffic_by_ip(spark, sf0001).select("ip", "requests", "avg_bytes", "total_bytes")
    assert sorted(store.current().collect()) == sorted(batch.collect())
