"""Sessions, hourly reply classes, broken links and aircraft delays on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators import features as fe
from kestrel.operators import flights as fl
from kestrel.operators import weblog as wl

START = dt.datetime(2016, 3, 1, 0, 50)
REQUESTS = "ip string, ts timestamp, request string, status int, referer string"


def _requests(spark, rows):
    """Made-up requests: (ip, minutes after the start, request, status, referer)."""
    made = [(ip, None if m is None else START + dt.timedelta(minutes=m), r, s, ref) for ip, m, r, s, ref in rows]
    return spark.createDataFrame(made, REQUESTS)


def test_sessions_equal_a_plain_loop(spark):
    minutes = {"a": [0, 30, 60.5, 61, 61, 200, 229.5, 260], "b": [5], "c": [0, 30.5, 60.5]}
    rows = [(ip, m, "GET / x", 200, None) for ip, times in minutes.items() for m in times]
    expected = []
    for ip, times in minutes.items():
        sessions = []
        for m in times:
            if sessions and m - sessions[-1][-1] <= 30:
                sessions[-1].append(m)
            else:
                sessions.append([m])
        expected += [(ip, START + dt.timedelta(minutes=s[0]), START + dt.timedelta(minutes=s[-1]), len(s)) for s in sessions]
    rows.append(("d", None, "GET / x", 200, None))
    assert sorted(map(tuple, wl.client_sessions(_requests(spark, rows[::-1])).collect())) == sorted(expected)


def test_hourly_mix_lists_silent_hours(spark):
    rows = [("a", 0, "GET / x", 200, None), ("a", 1, "GET / x", 503, None), ("a", 2, "GET / x", 199, None), ("a", 130, "GET / x", 304, None)]
    got = [tuple(r) for r in wl.hourly_status_mix(_requests(spark, rows)).orderBy("hour_start").collect()]
    assert got == [
        (dt.datetime(2016, 3, 1, 0), 3, pytest.approx(1 / 3), 0.0, 0.0, pytest.approx(1 / 3)),
        (dt.datetime(2016, 3, 1, 1), 0, None, None, None, None),
        (dt.datetime(2016, 3, 1, 2), 0, None, None, None, None),
        (dt.datetime(2016, 3, 1, 3), 1, 0.0, 1.0, 0.0, 0.0),
    ]
    assert wl.hourly_status_mix(_requests(spark, rows[:0])).count() == 0


def test_broken_links_by_path_and_referer(spark):
    rows = [
        ("a", 0, "GET /x?q=1 HTTP/1.1", 404, "-"), ("a", 1, "GET /x HTTP/1.1", 404, None), ("b", 1, "GET /x", 404, ""),
        ("b", 1, "GET /x HTTP/1.1", 404, "http://page"), ("b", 1, "GET /X HTTP/1.1", 200, None), ("b", 1, "GET", 404, None),
    ]
    got = {tuple(r) for r in wl.broken_links(_requests(spark, rows)).collect()}
    assert got == {("/x", None, 3, 2), ("/x", "http://page", 1, 1)}


def test_delay_follows_the_aircraft(spark):
    day = (2008, 1, 1)
    rows = [
        ("N1", *day, 600, "AAA", 0, 20), ("N1", *day, 600, "AAA", 0, 0), ("N1", *day, 800, "BBB", 15, 3),
        ("N1", *day, 900, "BBB", 14, 3), ("N1", 2008, 1, 2, 700, "BBB", 90, 90), ("N1", *day, 950, "CCC", None, 3),
        ("000 ", *day, 600, "AAA", 50, 50), ("000 ", *day, 700, "BBB", 50, 50), (None, *day, 700, "BBB", 50, 50),
    ]
    schema = "TailNum string, Year int, Month int, DayofMonth int, CRSDepTime int, Origin string, DepDelay int, ArrDelay int"
    got = [tuple(r) for r in fl.delay_knock_on(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("BBB", 2, 1, 1.0, 0.0)]


def test_features_of_any_numeric_table(spark):
    rows = spark.createDataFrame([(1.0, 0, 5.0), (0.0, 2, float("nan")), (0.0, 1, None)], "label double, kind int, size double")
    got = [r.features.toArray().tolist() for r in fe.table_features(rows, categorical=["kind", "absent"]).collect()]
    assert got == [[5.0, 1.0, 0.0], [31.0, 0.0, 0.0], [31.0, 0.0, 1.0]]
    assert len(fe.table_features(rows).first().features) == 2
