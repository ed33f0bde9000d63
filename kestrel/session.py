"""Session-level helpers: where jobs keep scratch tables, checkpoints and outputs.

A cluster names one shared folder in ``spark.checkpoint.dir``; every job that needs to
cut lineage, checkpoint a stream or write an intermediate table puts it below that
folder. Only a local session without that setting gets a private temporary folder,
because there the driver and the executors share one file system.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession, functions as F

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    SparkContext). A local-mode session without one gets a temporary folder, which is
    also registered as its checkpoint folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="kestrel-")
        sc.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = sc.getCheckpointDir() or folder
    return _LOCAL_FALLBACK[key].rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/kestrel/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches.

    Only absence gives False; a store that cannot be asked raises its own error.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage before iterative work (model fits, several actions over one
    prepared table), so no pass recomputes the steps that produced ``df``, and a lost
    executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def literal_rows(spark: SparkSession, rows, schema: str):
    """A small DataFrame of literal rows, built JVM-side (no Python task runs for it).

    ``schema`` is a DDL string such as ``"slot int, coefficient double"``. Meant for
    results the driver already holds, such as model coefficients or a few labels. The rows
    are one literal, so thousands of them cost no more planning than one.
    """
    names = [field.split()[0] for field in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))
