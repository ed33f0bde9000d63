"""Catalog tables: databases, stored tables and session-scoped staging tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist yet (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def create_table_as(
    spark: SparkSession, df: DataFrame, database: str, name: str, location: str | None = None
) -> str:
    """Store ``df`` as ``database.name``, creating the database if absent and replacing
    an earlier table of that name. Returns the qualified name."""
    create_database(spark, database, location)
    qualified = f"{_quote(database)}.{_quote(name)}"
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    return f"{database}.{name}"


def create_partitioned_table(
    spark: SparkSession, df: DataFrame, database: str, name: str, partition_by: Sequence[str],
    bucket_by: Sequence[str] = (), buckets: int = 0, location: str | None = None,
) -> str:
    """Store ``df`` with one folder per value of ``partition_by``, replacing an earlier table.

    A filter on these columns reads its folders only. With ``buckets``, rows are also kept apart
    by a hash of ``bucket_by``: tables with equal buckets join on these columns without a shuffle.
    Returns the qualified name. The partition columns come last in the stored table.
    """
    create_database(spark, database, location)
    if buckets:
        # One task per bucket, so that a partition has one file for each.
        writer = df.repartition(buckets, *bucket_by).write.bucketBy(buckets, *bucket_by)
    else:
        # Gathers each partition in few files, and splits the large ones.
        writer = df.hint("rebalance", *partition_by).write
    writer.mode("overwrite").format("parquet").partitionBy(*partition_by).saveAsTable(f"{_quote(database)}.{_quote(name)}")
    return f"{database}.{name}"


def replace_partitions(spark: SparkSession, df: DataFrame, qualified_name: str) -> None:
    """Replace the partitions that ``df`` holds rows of; all others stay as they are.

    The same delivery may come again: it replaces itself.
    """
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")  # tables in the catalog take it from the session only
    try:
        df.select(*spark.table(qualified_name).columns).write.mode("overwrite").insertInto(qualified_name)
    finally:
        spark.conf.set(mode, before)


def load_staging_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` (typically a file read) as the session table ``name``.

    A reload replaces the view; the source files stay where they are.
    """
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Scan a catalog table by (database-qualified) name."""
    return spark.table(qualified_name)
