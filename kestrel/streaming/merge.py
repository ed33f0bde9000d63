"""Idempotent merge of arriving log files into stored per-client totals.

The store is a folder of small deltas. ``deltas/version=N`` holds what merge N adds for
each client, and ``merged/version=N`` the names of the files it covers. Current totals are
the sum of all deltas, so a new file costs its own clients only, not a rewrite of all
totals. ``compact`` folds the deltas into one now and then.

A merge writes ``deltas`` first and ``merged`` last, and only versions listed in ``merged``
count; what an interrupted merge leaves is overwritten by the next. Merging a file again
changes nothing. Only an absent store is empty: one that cannot be read raises its error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.weblog import mark_lines
from kestrel.session import path_exists

DELTA_SCHEMA = "ip string, requests bigint, total_bytes bigint"
#: ``since`` is the first version whose deltas still count; a compaction moves it up.
MERGED_SCHEMA = "log_file string, since int"


class TotalsStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        schema = f"{schema}, version int"
        path = f"{self.path}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _versions(self) -> tuple[int, int]:
        """The latest version and the first one whose deltas count (0 and 1 for a new store)."""
        row = self._read("merged", MERGED_SCHEMA).agg(F.max("version"), F.max("since")).first()
        return row[0] or 0, row[1] or 1

    def merged_files(self) -> DataFrame:
        """The names of all files merged so far."""
        return self._read("merged", MERGED_SCHEMA).where("log_file is not null").select("log_file")

    def totals(self) -> DataFrame:
        """ip, requests and total_bytes over all merges so far."""
        last, since = self._versions()
        counted = self._read("deltas", DELTA_SCHEMA).where(F.col("version").between(since, last))
        return counted.groupBy("ip").agg(F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes"))

    def _store(self, version: int, deltas: DataFrame, files: DataFrame) -> None:
        deltas.write.mode("overwrite").parquet(f"{self.path}/deltas/version={version}")
        files.write.mode("overwrite").parquet(f"{self.path}/merged/version={version}")

    def merge_file(self, log_file: str, lines: DataFrame) -> bool:
        """Merge the lines of one newly arrived file; returns False when it was merged before.

        The record of merged files is asked first, so a repeated file is not read at all.
        """
        merged = self._read("merged", MERGED_SCHEMA)
        last, since, known = merged.agg(F.max("version"), F.max("since"), F.count_if(F.col("log_file") == log_file)).first()
        if known or lines.isEmpty():
            return False
        name = self.spark.range(0, 1, 1, 1).select(F.lit(log_file).alias("log_file"), F.lit(since or 1).alias("since"))
        self._store((last or 0) + 1, self._delta(lines), name)
        return True

    @staticmethod
    def _delta(lines: DataFrame) -> DataFrame:
        """What ``lines`` add to each client's totals."""
        return mark_lines(lines).where("_ok").groupBy(F.col("_f.ip").alias("ip")).agg(
            F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce(F.col("_f.bytes"), F.lit(0))).alias("total_bytes")
        )

    def merge_files(self, lines: DataFrame) -> int:
        """Merge every file of ``lines`` (log_file, line) not merged before, in one version.

        Returns the number of files merged now. Their names stay in Spark.
        """
        last, since = self._versions()
        fresh = lines.join(self.merged_files(), "log_file", "left_anti")
        names = fresh.select("log_file").distinct()
        count = names.count()
        if count:
            self._store(last + 1, self._delta(fresh), names.withColumn("since", F.lit(since)))
        return count

    def compact(self) -> None:
        """Fold all deltas into one, which later reads start from. Nothing is deleted."""
        last, _ = self._versions()
        if last:
            marker = self.spark.range(1).select(F.lit(None).cast("string").alias("log_file"), F.lit(last + 1).alias("since"))
            self._store(last + 1, self.totals(), marker)

    def current(self) -> DataFrame:
        """ip, requests, avg_bytes, total_bytes after all merges so far."""
        return self.totals().select(
            "ip", "requests", (F.col("total_bytes") / F.col("requests")).alias("avg_bytes"), "total_bytes"
        )
