"""Distinct clients of any days and log files, answered from stored daily sketches.

The store keeps one sketch per log file and day. Sketches of one client set merge into
themselves, so a file that is added twice, or a retried write, changes no answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.weblog import parse_access_log

SUMMARY_SCHEMA = "log_file string, day date, clients binary"
#: Logarithm of a sketch's registers: 16 KB each, with a standard error of about 0.8%.
SKETCH_SIZE = 14


class ClientDays:
    """Daily client sketches in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, lines: DataFrame) -> None:
        """Summarise newly arrived log lines (log_file, line); earlier files are not read."""
        requests = parse_access_log(lines.select("log_file", "line")).where("ts is not null")
        day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("day")
        daily = requests.groupBy("log_file", day).agg(F.hll_sketch_agg("ip", SKETCH_SIZE).alias("clients"))
        daily.write.mode("append").parquet(self.path)

    def summaries(self) -> DataFrame:
        """log_file, day and sketch; filter it to ask about some files or days only."""
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path)


def active_clients(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct clients in the ``spans`` of days that end with each day.

    Every day from the first to the last of ``summaries`` has a row, silent days included.
    """
    number = F.unix_date("day")
    daily = summaries.groupBy(number.alias("_day")).agg(F.hll_union_agg("clients").alias("clients"))
    ends = summaries.agg(F.min(number).alias("first"), F.max(number).alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("_end"))
    reach = daily.select("clients", "_day", F.explode(F.sequence(F.col("_day"), F.col("_day") + max(spans) - 1)).alias("_end"))
    counted = reach.groupBy("_end").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_end") - F.col("_day") < span, F.col("clients")))).alias(f"clients_{span}d")
        for span in spans
    ])
    return calendar.join(counted, "_end", "left").select(
        F.date_from_unix_date("_end").alias("day"),
        *[F.coalesce(F.col(f"clients_{span}d"), F.lit(0)).cast("double").alias(f"clients_{span}d") for span in spans],
    )
