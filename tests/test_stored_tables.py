"""Tables stored by month and bucket, and daily client sketches."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from collections import Counter

from pyspark.sql import functions as F

from kestrel.operators import weblog as wl
from kestrel.plans import flights
from kestrel.session import work_path
from kestrel.sources.catalog import create_partitioned_table, replace_partitions
from kestrel.streaming.active_clients import ClientDays, active_clients


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_a_delivery_replaces_its_months_only(spark):
    rows = spark.createDataFrame([(2008, m, f"{m}-{i}") for m in (1, 2, 3) for i in range(3)], "Year int, Month int, flight string")
    name = create_partitioned_table(spark, rows, "months", "kept", ["Year", "Month"], location=work_path(spark, "months.db"))
    delivery = spark.createDataFrame([(2008, 2, "new"), (2009, 1, "first")], "Year int, Month int, flight string")
    for _ in range(2):
        replace_partitions(spark, delivery, name)
        assert {tuple(r) for r in spark.table(name).groupBy("Year", "Month").count().collect()} == {
            (2008, 1, 3), (2008, 2, 1), (2008, 3, 3), (2009, 1, 1)
        }
    pruned = spark.table(name).where("Month = 2")
    assert "PartitionFilters: [isnotnull(Month" in plan(pruned) and pruned.inputFiles() and all("Month=2" in f for f in pruned.inputFiles())


def test_bucketed_tables_join_without_a_shuffle(spark):
    rows = spark.range(500).select((F.col("id") % 2).alias("part"), (F.col("id") % 50).alias("aircraft"), "id")
    here = work_path(spark, "buckets.db")
    left, right = (create_partitioned_table(spark, rows, "buckets", n, ["part"], ["aircraft"], 4, here) for n in ("a", "b"))
    joined = spark.table(left).hint("merge").join(spark.table(right), "aircraft")
    assert "Exchange" not in plan(joined) and joined.count() == 5000


def log_line(ip: str, at: dt.datetime) -> str:
    return f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 5 "-" "made-up agent"'


def test_sketches_answer_any_span_of_days(spark):
    rng, start = random.Random(5), dt.datetime(2020, 1, 1)
    events = [(f"10.0.0.{rng.randrange(200)}", start + dt.timedelta(days=rng.choice([0, 1, 2, 8, 50]), seconds=rng.randrange(86400))) for _ in range(900)]
    lines = spark.createDataFrame([(f"{i % 3}.log", log_line(*e)) for i, e in enumerate(events)] + [("0.log", "broken")], "log_file string, line string")
    days = ClientDays(spark, work_path(spark, "days"))
    for arrived in (lines.where("log_file < '2'"), lines.where("log_file = '2.log'"), lines.where("log_file = '1.log'")):
        days.add(arrived)
    found = {r.day: tuple(r)[1:] for r in active_clients(days.summaries()).collect()}
    assert len(found) == 51
    for day, counts in found.items():
        for span, count in zip((1, 7, 30), counts):
            exact = len({ip for ip, at in events if 0 <= (day - at.date()).days < span})
            assert abs(count - exact) <= 0.05 * exact
    assert active_clients(days.summaries().where("false")).count() == 0


def test_busiest_minute_equals_a_plain_count(spark):
    rng, start = random.Random(7), dt.datetime(2020, 1, 1, 0, 59)
    events = [(rng.choice("aab"), start + dt.timedelta(seconds=rng.randrange(150))) for _ in range(120)] + [("c", start)]
    rows = spark.createDataFrame(events, "ip string, ts timestamp")
    found = {r.ip: (r.peak_requests, r.peak_start) for r in wl.request_bursts(rows).collect()}
    for ip in "abc":
        times = sorted(at for who, at in events if who == ip)
        spans = Counter({t: sum(t <= o < t + dt.timedelta(seconds=60) for o in times) for t in times})
        most = max(spans.values())
        assert found[ip] == (most, min(t for t, n in spans.items() if n == most))


def test_december_is_scored_from_the_other_months(spark, sf0001):
    row = flights.flight_delay_model(spark, sf0001).first()
    arrived = flights.read_table(spark, sf0001, "flights").where("ArrDelay is not null")
    assert row.train_rows == arrived.where("Month < 12").count() and row.test_rows == arrived.where("Month = 12").count()
    assert row.test_late == arrived.where("Month = 12 and ArrDelay >= 15").count() and (row.auc is None or row.auc > 0.7)
