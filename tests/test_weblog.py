"""Log grammar, browser families and per-client traffic on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators import weblog as wl

# Made-up log lines for the test (hosts, paths and agents are invented).
GOOD = [
    ('a.log', 1, 'ip1 - - [01/Mar/2016:00:00:35 -0400] "GET /a HTTP/1.1" 200 10 "-" "Mozilla/4.0 (compatible; MSIE 8.0)"'),
    ('a.log', 2, 'ip1 - - [01/Mar/2016:00:00:36 -0400] "GET /b HTTP/1.1" 304 - "-" "Mozilla/5.0 (X11; rv:1.7) Gecko/2006"'),
    ('a.log', 3, '10.0.0.1 ident bob [01/Mar/2016:01:00:00 +0000] "GET /q?x=\\"y\\" HTTP/1.0" 200 16777216'),
    ('a.log', 4, 'host.example.org - - [02/Mar/2016:00:00:00 +0100] "GET /MSIE.html HTTP/1.1" 200 1 "-" "Mozilla/5.0 Firefox/4.0"'),
]
BAD = [
    ('a.log', 5, ''),
    ('a.log', 6, '#Fields: comment line'),
    ('a.log', 7, 'ip1 - - [01/Mar/2016:00:00:35 -0400 "GET / HTTP/1.1" 200 10'),
    ('a.log', 8, 'ip1 - - [01/Mar/2016:00:00:35 -0400] GET / HTTP/1.1" 200 10'),
    ('a.log', 9, 'ip1 - - [01/Mar/2016:00:00:35 -0400] "GET / HTTP/1.1" 200 10 "-" "cut'),
    ('a.log', 10, 'ip1 - - [01/Mar/2016:00:00:35 -0400] "GET / HTTP/1.1" 200 10\r'),
    ('a.log', 11, 'ip1  - - [01/Mar/2016:00:00:35 -0400] "GET / HTTP/1.1" 200 10'),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(GOOD + BAD, "log_file string, line_no bigint, line string")


def test_parse_keeps_good_lines_and_fields(lines):
    rows = {r.line_no: r for r in wl.parse_access_log(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].ip == "ip1" and rows[1].bytes == 10 and rows[1].status == 200
    assert rows[1].ts == dt.datetime(2016, 3, 1, 4, 0, 35)
    assert rows[2].bytes is None
    assert rows[3].referer is None and rows[3].user_agent is None
    assert rows[3].request == 'GET /q?x=\\"y\\" HTTP/1.0'
    assert rows[1].user_agent == "Mozilla/4.0 (compatible; MSIE 8.0)"


def test_rejects_cover_the_rest(lines):
    rejected = sorted(r.line_no for r in wl.log_parse_rejects(lines).collect())
    assert rejected == [5, 6, 7, 8, 9, 10, 11]


def test_strict_mode_fails_on_malformed(lines):
    with pytest.raises(Exception):
        wl.parse_access_log(lines, on_error="fail").collect()


def test_line_holding_the_group_separator(spark):
    line = 'ip9 - - [01/Mar/2016:00:00:35 -0400] "GET /\u0001 HTTP/1.1" 200 5'
    df = spark.createDataFrame([("b.log", 1, line)], "log_file string, line_no bigint, line string")
    row = wl.parse_access_log(df).first()
    assert row.request == "GET /\u0001 HTTP/1.1" and row.bytes == 5


def test_browser_families(spark):
    agents = [
        ("Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1) Opera 8.50", "OTHER"),
        ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE"),
        ("Mozilla/5.0 (X11; Linux i686; rv:1.7.13) Gecko/20060417", "MOZILLA"),
        ("Mozilla/5.0 (compatible; Googlebot/2.1)", "OTHER"),
        ("-", "OTHER"),
        (None, "OTHER"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in agents], "user_agent string")
    got = [r.browser for r in wl.classify_browser(df).collect()]
    assert got == [b for _, b in agents]


def test_browser_counts_three_rows_with_zero(spark):
    df = spark.createDataFrame([("ip1", "Mozilla/5.0 Firefox/4.0")], "ip string, user_agent string")
    got = {r.browser: r.cnt for r in wl.browser_counts(df).collect()}
    assert got == {"IE": 0, "MOZILLA": 0, "OTHER": 1}


def test_traffic_and_top_k(spark):
    rows = [("a", 10), ("a", 10), ("a", 10), ("b", 20), ("c", None), ("c", 10),
            ("d", 16777216), ("d", 1)]
    df = spark.createDataFrame(rows, "ip string, bytes bigint")
    t = {r.ip: r for r in wl.traffic_by_ip(df).collect()}
    assert t["c"].avg_bytes == 5.0 and t["c"].total_bytes == 10
    assert t["d"].total_bytes == 16777217
    top = wl.top_ips_by_bytes(df, 2).collect()
    assert [(r.rank, r.ip) for r in top] == [(1, "d"), (2, "a")]


def test_top_k_ties_take_smaller_ip(spark):
    df = spark.createDataFrame([(f"ip{i}", 7) for i in range(6)], "ip string, bytes bigint")
    assert [r.ip for r in wl.top_ips_by_bytes(df, 5).collect()] == [f"ip{i}" for i in range(5)]


def test_report_line_format(spark):
    df = spark.createDataFrame([("ip1", 10), ("ip1", 20)], "ip string, bytes bigint")
    line = wl.format_traffic_report(wl.top_ips_by_bytes(df)).first().line
    assert line == "ip1, 15.0, 30.0"


def test_parse_does_not_depend_on_partitioning(lines):
    a = sorted(wl.parse_access_log(lines).collect())
    b = sorted(wl.parse_access_log(lines.repartition(5)).collect())
    assert a == b
