"""Streaming flight counters over a folder of arriving flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.flights import known_airports, rank_airports
from kestrel.streaming.common import VersionedTable
from kestrel.streaming.weblog import StreamJob


def read_flight_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream of flight rows from the files arriving in ``source``."""
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    )


def flights_per_carrier_job(flights: DataFrame, table_path: str) -> StreamJob:
    """Running flight rows per carrier code."""
    agg = flights.groupBy(F.col("UniqueCarrier").alias("code")).agg(F.count(F.lit(1)).alias("cnt"))
    return StreamJob(agg, VersionedTable(table_path, ["code"]))


def flights_per_carrier_result(spark: SparkSession, table_path: str, carriers: DataFrame) -> DataFrame:
    """Current counts of the codes known to ``carriers``, named, largest first."""
    state = VersionedTable(table_path, ["code"]).current(spark, "code string, cnt bigint")
    named = state.join(carriers.select("code", "description"), "code", "inner")
    return named.select("cnt", "code", "description").orderBy(F.col("cnt").desc(), "code")


def summer_movements_job(flights: DataFrame, table_path: str, months: tuple[int, int] = (6, 8)) -> StreamJob:
    """Running movements per airport code in the month range."""
    lo, hi = months
    ends = F.explode(F.array(F.col("Origin"), F.col("Dest"))).alias("iata")
    agg = (
        flights.where(F.col("Month").between(lo, hi))
        .select(ends)
        .groupBy("iata")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return StreamJob(agg, VersionedTable(table_path, ["iata"]))


def busiest_airports_result(spark: SparkSession, table_path: str, airports: DataFrame, k: int = 5) -> DataFrame:
    """Current top ``k`` known airports by movements, ties by iata."""
    state = VersionedTable(table_path, ["iata"]).current(spark, "iata string, cnt bigint")
    return rank_airports(known_airports(state, airports), k).select("rank", "cnt", "iata")
