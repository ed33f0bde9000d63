"""Web access-log queries and the whole log job.

Query functions take (spark, data_dir) and read the table ``access_log``
(log_file, line_no, line) from that folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import weblog as wl
from kestrel.operators.ordering import with_row_number
from kestrel.session import literal_rows, read_table, work_path
from kestrel.sources import sinks
from kestrel.sources.text import read_positional_text
from kestrel.streaming.active_clients import ClientDays, active_clients
from kestrel.streaming.merge import TotalsStore

TRAFFIC_CSV_SCHEMA = "ip string, avg_bytes double, total_bytes bigint"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log table."""
    return read_table(spark, data_dir, "access_log")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests (malformed lines dropped)."""
    return wl.parse_access_log(log_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request table: one row per parsable line."""
    return requests(spark, data_dir).select(*wl.REQUEST_COLUMNS)


def log_parse_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Malformed lines, written to a quarantine folder and read back from it."""
    quarantine = quarantine or work_path(spark, "quarantine")
    rejects = wl.log_parse_rejects(log_lines(spark, data_dir))
    rejects.select("log_file", "line_no", "line").write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def classify_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser family of every parsed request."""
    return wl.classify_browser(requests(spark, data_dir)).select(
        "log_file", "line_no", "user_agent", "browser"
    )


def browser_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per browser family (three rows)."""
    return wl.browser_counts(requests(spark, data_dir))


def browser_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per browser family (three rows)."""
    return wl.browser_clients(requests(spark, data_dir))


def approx_clients_per_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per browser family."""
    return wl.approx_clients_per_browser(requests(spark, data_dir))


def approx_bytes_quantiles_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate size percentiles per browser family."""
    return wl.approx_bytes_quantiles_by_browser(requests(spark, data_dir))


def traffic_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, mean and total bytes per client."""
    return wl.traffic_by_ip(requests(spark, data_dir))


def top_ips_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five heaviest clients by total bytes."""
    return wl.top_ips_by_bytes(requests(spark, data_dir), 5)


def format_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines ``ip, mean, total`` of the five heaviest clients."""
    return wl.format_traffic_report(wl.top_ips_by_bytes(requests(spark, data_dir), 5))


def session_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client session; 30 minutes of inactivity end a session."""
    return wl.client_sessions(requests(spark, data_dir))


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each reply class per hour, silent hours included, to spot outages."""
    return wl.hourly_status_mix(requests(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested paths that were not found, with the pages that link to them."""
    return wl.broken_links(requests(spark, data_dir))


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest minute of every client."""
    return wl.request_bursts(requests(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Estimated distinct clients of each day and of the 7 and 30 days ending with it.

    The latest log file arrives after the others; the answer comes from the stored sketches alone.
    """
    lines = log_lines(spark, data_dir)
    days = ClientDays(spark, store or work_path(spark, "client-days"))
    latest = F.col("log_file") == F.lit(lines.agg(F.max("log_file")).first()[0])
    for arrived in (lines.where(~latest), lines.where(latest)):
        days.add(arrived)
    return active_clients(days.summaries())


def write_csv_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per-client traffic written as headerless CSV (largest totals first in each file), read back."""
    path = path or work_path(spark, "traffic-csv")
    traffic = wl.traffic_by_ip(requests(spark, data_dir)).select("ip", "avg_bytes", "total_bytes")
    sinks.write_csv_report(traffic, path, order_by=[F.col("total_bytes").desc(), F.col("ip")])
    return sinks.read_csv_report(spark, path, TRAFFIC_CSV_SCHEMA)


def number_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered 1..N by (log_file, line_no)."""
    lines = log_lines(spark, data_dir).select("log_file", "line_no")
    return with_row_number(lines, "line_no", group="log_file")


@dataclass
class LogReport:
    """Outputs of one run of the log job."""

    top: DataFrame
    browsers: DataFrame
    malformed: int
    report_path: str


def traffic_report(
    spark: SparkSession, lines: DataFrame, report_path: str, k: int = 5, show: bool = True
) -> LogReport:
    """Parse raw lines, count browser families, rank clients by total bytes and write the
    top ``k`` as a one-file headerless CSV report (replacing an earlier report).

    The log is scanned once: a per-(parsed, client, family) summary, far smaller than the
    log, is kept for the three answers. Malformed lines are counted, not fatal.
    """
    summary = wl.client_browser_summary(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        malformed = (
            summary.where(~F.col("parsed")).agg(F.coalesce(F.sum("requests"), F.lit(0))).first()[0]
        )
        parsed = summary.where(F.col("parsed"))
        sums = {b: F.sum(F.when(F.col("browser") == F.lit(b), F.col("requests"))) for b in wl.BROWSER_FAMILIES}
        browsers = wl.family_rows(parsed.agg(*wl.per_family(sums)), "cnt")
        per_ip = parsed.groupBy("ip").agg(
            F.sum("requests").cast("long").alias("requests"),
            F.sum("total_bytes").cast("long").alias("total_bytes"),
        ).select("ip", (F.col("total_bytes") / F.col("requests")).alias("avg_bytes"), "total_bytes")
        top = wl.rank_top(per_ip, "total_bytes", "ip", k)
        sinks.write_csv_report(
            top.select("ip", "avg_bytes", "total_bytes"), report_path,
            order_by=[F.col("total_bytes").desc(), F.col("ip")], single_file=True,
        )
        browser_rows = browsers.collect()
        if show:
            print(f"malformed lines: {malformed}")
            for row in browser_rows:
                print(f"{row['browser']}: {row['cnt']}")
    finally:
        summary.unpersist()
    browsers_df = literal_rows(spark, [tuple(r) for r in browser_rows], "browser string, cnt bigint")
    return LogReport(read_report(spark, report_path), browsers_df, int(malformed), report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The top-clients report read back; rank is the line position."""
    lines = read_positional_text(spark, report_path)
    parsed = lines.select("row_num", F.from_csv("value", TRAFFIC_CSV_SCHEMA, sinks.CSV_RULES).alias("r"))
    return parsed.select(
        F.col("row_num").cast("int").alias("rank"), "r.ip", "r.avg_bytes", "r.total_bytes"
    )


def weblog_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log job over ``access_log``; returns the report as written."""
    report = traffic_report(spark, log_lines(spark, data_dir), work_path(spark, "traffic-report"))
    return report.top


def upsert_traffic_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge log files into stored per-client totals one after another, and return these.

    The first file then comes again, which changes nothing.
    """
    lines = lines_by_file(log_lines(spark, data_dir), work_path(spark, "log-arrivals"))
    totals = TotalsStore(spark, store or work_path(spark, "traffic-totals"))
    names = [row[0] for row in lines.select("log_file").distinct().orderBy("log_file").toLocalIterator()]
    for name in [*names, *names[:1]]:
        totals.merge_file(name, lines.where((F.col("arrival") == F.md5(F.lit(name))) & (F.col("log_file") == name)))
    return totals.current()


def lines_by_file(lines: DataFrame, path: str) -> DataFrame:
    """The log stored with a folder for each log file, so that one file is read without the others.

    ``arrival``, the MD5 of the file name, names the folder: any name is safe in it.
    """
    # Stretches of the log: a long file is written by many tasks, and a task meets few files.
    stretches = lines.repartitionByRange("log_file", "line_no")
    stored = stretches.select("log_file", "line", F.md5("log_file").alias("arrival"))
    stored.write.partitionBy("arrival").parquet(path)
    return lines.sparkSession.read.schema("log_file string, line string, arrival string").parquet(path)
