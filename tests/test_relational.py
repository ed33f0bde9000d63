"""The small relational helpers."""

from __future__ import annotations

from kestrel.operators import flights as fl
from kestrel.operators import relational as rel


def test_helpers(spark):
    df = spark.createDataFrame(
        [(6, "New York", "a", 1), (6, "new york", "b", 2), (7, "New York", "c", 3), (6, None, "d", 4)],
        "Month int, city string, row_num_x string, n int",
    )
    assert rel.filter_equals(df, Month=6, city="New York").count() == 1
    assert rel.filter_range(df, "Month", 6, 6).count() == 3


def test_join_airport_by_role(spark):
    flights = spark.createDataFrame(
        [(1, "C", "AAA", "BBB"), (1, "C", "AAA", "ZZZ")], "Month int, UniqueCarrier string, Origin string, Dest string"
    )
    airports = spark.createDataFrame(
        [("AAA", "A", "x", None, "USA"), ("BBB", "B", "y", None, "USA")],
        "iata string, airport string, city string, state string, country string",
    )
    assert fl.join_airport(flights, airports, "Origin").count() == 2
    dest = fl.join_airport(flights, airports, "Dest").collect()
    assert len(dest) == 1 and dest[0].city == "y"
