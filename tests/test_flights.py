"""Flight operators on hand-built rows, including unknown codes and ties."""

from __future__ import annotations

import random
from collections import Counter

from kestrel.operators import flights as fl


def _flights(spark, rows):
    return spark.createDataFrame(rows, "Month int, UniqueCarrier string, Origin string, Dest string")


def _airports(spark):
    return spark.createDataFrame(
        [("NY1", "A", "New York", "USA"), ("NY2", "B", "New York", "USA"),
         ("LNY", "C", "new york", "USA"), ("TNY", "D", "New York ", "USA"),
         ("FOR", "E", None, "Other")],
        "iata string, airport string, city string, country string",
    )


def test_city_counts_both_ends_and_once(spark):
    f = _flights(spark, [(6, "C1", "NY1", "NY2"), (6, "C1", "NY1", "FOR"), (5, "C1", "NY1", "NY2"),
                         (6, "C1", "LNY", "TNY")])
    a = _airports(spark)
    assert fl.flights_served_by_city(f, a).first().cnt == 3
    assert fl.flights_served_by_city_once(f, a).first().cnt == 2


def test_city_count_zero_when_nothing_matches(spark):
    f = _flights(spark, [(6, "C1", "XXX", "YYY")])
    assert fl.flights_served_by_city(f, _airports(spark)).first().cnt == 0


def test_busiest_only_summer_and_known_codes(spark):
    f = _flights(spark, [(5, "C", "NY1", "NY1"), (6, "C", "NY2", "ZZZ"), (8, "C", "FOR", "NY2"),
                         (9, "C", "FOR", "FOR")])
    got = [(r.rank, r.iata, r.cnt) for r in fl.busiest_airports(f, _airports(spark)).collect()]
    assert got == [(1, "NY2", 2), (2, "FOR", 1)]
    us = [r.iata for r in fl.busiest_airports(f, _airports(spark), country="USA").collect()]
    assert us == ["NY2"]


def test_top_carrier_missing_from_dimension(spark):
    f = _flights(spark, [(1, "XX", "A", "B"), (1, "XX", "A", "B"), (1, "C1", "A", "B")])
    carriers = spark.createDataFrame([("C1", "One")], "code string, description string")
    assert fl.top_carrier(f, carriers).count() == 0
    per = fl.flights_per_carrier(f, carriers).collect()
    assert [(r.code, r.cnt) for r in per] == [("C1", 1)]


def test_movements_rank_and_counts(spark):
    f = _flights(spark, [(1, "C", "A", "B"), (1, "C", "A", "B"), (2, "C", "B", "Q")])
    got = {r.code: (r.departures, r.arrivals, r.movements, r.rank) for r in fl.movements_per_airport(f).collect()}
    assert got == {"B": (1, 2, 3, 1), "A": (2, 0, 2, 2), "Q": (0, 1, 1, 3)}


def test_airport_movements_two_rows_per_flight(spark):
    f = _flights(spark, [(1, "C", "A", "B"), (1, "C", "A", "B")])
    assert fl.airport_movements(f).count() == 4


def _connections(rows):
    """Connections and missed ones per airport, by comparing every flight with every other."""
    minute = lambda t: t // 100 * 60 + t % 100 if t is not None and 1 <= t <= 2400 and t % 100 < 60 else None
    found, missed = Counter(), Counter()
    for *day, leaves, due, _, arrived, came_from, airport in rows:
        leaves, due = minute(leaves), minute(due)
        for *other, onward, _, departed, _, at, goes_to in rows:
            onward = minute(onward)
            if None in (leaves, due, onward, came_from, airport, goes_to, *day) or due <= leaves or day != other or at != airport:
                continue
            if goes_to != came_from and 45 <= onward - due <= 180:
                found[airport] += 1
                missed[airport] += arrived is None or departed is None or onward + departed - due - arrived < 30
    return {a: (n, missed[a], missed[a] / n) for a, n in found.items()}


def test_missed_connections_of_repeated_and_odd_rows(spark):
    """The flights are made up for the test."""
    rng = random.Random(3)
    times = [None, 0, 1, 59, 60, 2400, 2401, *(h * 100 + m for h in range(5, 24) for m in (0, 14, 15, 59))]
    delay = lambda: rng.choice([None, -9, 0, 20, 95])
    rows = [(2007, rng.choice([1, None]), rng.choice([1, 2]), rng.choice(times), rng.choice(times), delay(), delay(), *rng.choices(["A", "B", "C", None], k=2)) for _ in range(500)]
    rows += rows[:90] + [(2007, 1, 1, 700, 800, 0, 0, "A", "B"), (2007, 1, 1, 900, 1000, 0, 0, "B", "C")] * 20
    table = spark.createDataFrame(rows, "Year int, Month int, DayofMonth int, CRSDepTime int, CRSArrTime int, DepDelay int, ArrDelay int, Origin string, Dest string")
    want = _connections(rows)
    for slot in (None, 7, 60):
        got = fl.missed_connections(table, slot_minutes=slot).collect()
        assert {r.airport: (r.connections, r.missed, r.missed_share) for r in got} == want and len(got) == len(want)


def test_missed_connections_shuffles_landing_flights_once(spark):
    table = spark.createDataFrame([(2007, 1, 1, 700, 800, 0, 0, "A", "B")], "Year int, Month int, DayofMonth int, CRSDepTime int, CRSArrTime int, DepDelay int, ArrDelay int, Origin string, Dest string")
    plan = fl.missed_connections(table)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 4  # two steps each for onward flights and for airports
