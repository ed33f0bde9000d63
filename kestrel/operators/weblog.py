"""Web access-log operators: parsing, rejects, browser families, per-client traffic.

All of them are column expressions plus built-in aggregates, so a scan of raw lines
runs inside whole-stage code generation and every aggregate is combined map-side
before its shuffle. One very busy client therefore costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.weblog import (
    BROWSER_FAMILIES,
    browser_family,
    fields_from_groups,
    is_log_line,
    log_groups,
)
from kestrel.session import materialize

REQUEST_COLUMNS = [
    "log_file", "line_no", "ip", "ts", "request", "status", "bytes", "referer", "user_agent",
]


def mark_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_ok`` (the line follows the log grammar) and ``_f`` (its parsed fields).

    The capture groups are computed once per line. They leave through a generator, so
    filters on _ok stay above it instead of running the regular expression a second time.
    The fields are plain expressions over the groups, so a query that reads two of them
    never computes the others.
    """
    groups = lines.select(*lines.columns, F.explode(F.array(log_groups(F.col(line_col)))).alias("_g"))
    return groups.select(*lines.columns, F.col("_g").isNotNull().alias("_ok"), fields_from_groups(F.col("_g")).alias("_f"))


def parse_access_log(
    lines: DataFrame, on_error: str = "drop", line_col: str = "line"
) -> DataFrame:
    """Typed request table from raw lines.

    Keeps every other column of ``lines`` (such as log_file and line_no) and adds ip, ts,
    request, status, bytes, referer and user_agent. Malformed lines are dropped, or with
    ``on_error="fail"`` the job stops at the first one.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    marked = mark_lines(lines, line_col)
    if on_error == "fail":
        # raise_error sits in the filter condition, so column pruning cannot remove it.
        marked = marked.where(
            F.when(F.col("_ok"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed log line: "), F.col(line_col)))
            )
        )
    else:
        marked = marked.where(F.col("_ok"))
    keep = [c for c in lines.columns if c != line_col]
    return marked.select(*keep, "_f.*")


def log_parse_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that do not follow the log grammar, unchanged, with their other columns."""
    return lines.where(~is_log_line(F.col(line_col)))


def classify_browser(requests: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add ``browser`` (IE, MOZILLA or OTHER) from the user agent.

    The agent is lower-cased once in its own projection, which the optimizer keeps
    because every rule reads it.
    """
    lowered = requests.withColumn("_agent_lc", F.lower(F.col(agent_col)))
    classified = lowered.withColumn("browser", browser_family(F.col("_agent_lc"), lowered=True))
    return classified.drop("_agent_lc")


def per_family(counts: dict[str, Column]) -> list[Column]:
    """One aggregate per family, unpacked later by ``family_rows``."""
    return [counts[b].alias(f"_{b}") for b in BROWSER_FAMILIES]


def family_rows(totals: DataFrame, value: str, cast: str = "long") -> DataFrame:
    """Turn the one-row table of per-family aggregates into the three family rows."""
    rows = F.array(
        *[F.struct(F.lit(b).alias("browser"), F.coalesce(F.col(f"_{b}"), F.lit(0)).cast(cast).alias(value))
          for b in BROWSER_FAMILIES]
    )
    return totals.select(F.inline(rows))


def browser_counts(requests: DataFrame) -> DataFrame:
    """Requests per browser family; always the three rows IE, MOZILLA, OTHER.

    One global aggregate of three conditional counts (three numbers per task), then
    unpivoted, so the result has all three rows even when a family is absent.
    """
    classified = requests if "browser" in requests.columns else classify_browser(requests)
    counts = {b: F.count_if(F.col("browser") == F.lit(b)) for b in BROWSER_FAMILIES}
    return family_rows(classified.agg(*per_family(counts)), "cnt")


def browser_clients(requests: DataFrame) -> DataFrame:
    """Distinct clients per browser family; a client using two families counts in both."""
    classified = requests if "browser" in requests.columns else classify_browser(requests)
    pairs = classified.select("browser", "ip").distinct()
    counts = {b: F.count_if(F.col("browser") == F.lit(b)) for b in BROWSER_FAMILIES}
    return family_rows(pairs.agg(*per_family(counts)), "clients")


def approx_clients_per_browser(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct clients per family (relative error ``rsd``)."""
    classified = requests if "browser" in requests.columns else classify_browser(requests)
    counts = {
        b: F.approx_count_distinct(F.when(F.col("browser") == F.lit(b), F.col("ip")), rsd)
        for b in BROWSER_FAMILIES
    }
    return family_rows(classified.agg(*per_family(counts)), "approx_clients", "double")


def approx_bytes_quantiles_by_browser(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per family.

    Sizes of ``-`` count as 0. ``percentile_approx`` keeps a bounded summary per task, so
    a family holding most requests still costs one small sketch per partition.
    """
    classified = requests if "browser" in requests.columns else classify_browser(requests)
    size = F.coalesce(F.col("bytes"), F.lit(0)).cast("long")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return classified.groupBy("browser").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "browser", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def traffic_by_ip(requests: DataFrame) -> DataFrame:
    """requests, exact 64-bit total_bytes (``-`` as 0) and avg_bytes per client ip."""
    size = F.coalesce(F.col("bytes"), F.lit(0)).cast("long")
    return (
        requests.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("total_bytes"))
        .select(
            "ip", "requests",
            (F.col("total_bytes") / F.col("requests")).alias("avg_bytes"),
            "total_bytes",
        )
    )


def rank_top(df: DataFrame, by: str, tie: str, k: int) -> DataFrame:
    """Top ``k`` rows by ``by`` descending, ties by ``tie`` ascending, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k that keeps k rows per task before one
    final merge, so no task holds more than k rows per input partition.
    """
    top = df.orderBy(F.col(by).desc(), F.col(tie).asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(by).desc(), F.col(tie).asc())).cast("int")
    )


def top_ips_by_bytes(requests: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` clients with the largest total bytes; ties by smaller ip."""
    ranked = rank_top(traffic_by_ip(requests), "total_bytes", "ip", k)
    return ranked.select("rank", "ip", "avg_bytes", "total_bytes")


def double_text(c: Column) -> Column:
    """Decimal text of a double that reads back to the same value (e.g. ``15.0``)."""
    return c.cast("double").cast("string")


def format_traffic_report(top: DataFrame) -> DataFrame:
    """Report line ``ip, mean, total`` for each ranked client summary."""
    line = F.concat_ws(
        ", ", F.col("ip"), double_text(F.col("avg_bytes")), double_text(F.col("total_bytes"))
    )
    return top.select("rank", "ip", line.alias("line"))


def session_slots(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """First and last time and number of requests of each client (ip) and time slot.

    Slots are as long as the pause that ends a session, so requests of one slot always share a
    session. A busy client costs at most one row per slot. Requests without a time are left out.
    """
    slot = F.floor(F.unix_seconds("ts") / gap_seconds).alias("slot")
    return requests.where(F.col("ts").isNotNull()).groupBy("ip", slot).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests")
    )


def merge_slots(slots: DataFrame) -> DataFrame:
    """One row per client and slot from slots that were summed apart, such as those of several files."""
    return slots.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))


def sessions_of_slots(slots: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each client from one row per client and slot: ip, session_start, session_end, requests."""
    by_time = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_time))
    marked = slots.withColumn("_new", F.when(pause <= gap_seconds, 0).otherwise(1))
    numbered = marked.withColumn("_session", F.sum("_new").over(by_time))
    return numbered.groupBy("ip", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests")
    ).drop("_session")


def client_sessions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each client; one ends when more than ``gap_seconds`` pass without a request."""
    return sessions_of_slots(session_slots(requests, gap_seconds), gap_seconds)


def request_bursts(requests: DataFrame, seconds: int = 60, block_seconds: int = 3600) -> DataFrame:
    """The busiest span of ``seconds`` of each client: ip, peak_requests and its earliest peak_start.

    A span opens with a request and ends before ``seconds`` have passed. Requests are first counted
    per second. Spans are then summed per client and block of time, where the start of the next
    block is known too, so that a busy client is spread over many tasks.
    """
    second = F.unix_seconds("ts").alias("second")
    counted = requests.where(F.col("ts").isNotNull()).groupBy("ip", second).agg(F.count(F.lit(1)).alias("requests"))
    own = F.floor(F.col("second") / block_seconds)
    first = F.floor((F.col("second") - (seconds - 1)) / block_seconds)
    blocks = counted.withColumn("block", F.explode(F.sequence(first, own)))
    ahead = Window.partitionBy("ip", "block").orderBy("second").rangeBetween(0, seconds - 1)
    spans = blocks.withColumn("peak", F.sum("requests").over(ahead)).where(F.col("block") == own)
    best = spans.groupBy("ip").agg(F.max(F.struct("peak", (-F.col("second")).alias("before"))).alias("best"))
    return best.select("ip", F.col("best.peak").alias("peak_requests"), F.timestamp_seconds(-F.col("best.before")).alias("peak_start"))


def hourly_status_mix(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour and the shares of 2xx, 3xx, 4xx and 5xx replies.

    Every hour from the first request to the last has a row; an hour without requests has null
    shares. The counts are stored once, as both the span of hours and the rows come from them.
    """
    classes = {f"share_{digit}xx": F.count_if(F.floor(F.col("status") / 100) == digit) for digit in (2, 3, 4, 5)}
    timed = requests.where(F.col("ts").isNotNull())
    counted = materialize(
        timed.groupBy(F.floor(F.unix_seconds("ts") / 3600).alias("_hour")).agg(
            F.count(F.lit(1)).alias("requests"), *[count.alias(name) for name, count in classes.items()]
        ),
        "hourly-status",
    )
    first, last = counted.agg(F.min("_hour"), F.max("_hour")).first()
    hours = requests.sparkSession.range(first or 0, 0 if last is None else last + 1).withColumnRenamed("id", "_hour")
    return hours.join(counted, "_hour", "left").select(
        F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
        *[(F.col(name) / F.col("requests")).alias(name) for name in classes],
    )


def broken_links(requests: DataFrame) -> DataFrame:
    """Paths answered with 404 and the pages that link to them: misses and distinct clients.

    The path is the request's second word without its query string. A missing, empty or ``-``
    referer is null. Requests without a second word or a time are left out.
    """
    target = F.regexp_extract("request", r"^ *[^ ]+ +([^ ]+)", 1)
    missed = requests.where((F.col("status") == 404) & F.col("ts").isNotNull() & (target != "")).select(
        F.substring_index(target, "?", 1).alias("path"),
        F.when(~F.col("referer").isin("", "-"), F.col("referer")).alias("referer"),
        "ip",
    )
    return missed.groupBy("path", "referer").agg(
        F.count(F.lit(1)).alias("misses"), F.count_distinct("ip").alias("clients")
    )


def client_browser_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One pass over raw lines: counts and bytes per (parsed?, ip, browser).

    The result is tiny next to the log (distinct clients x families) and answers the
    malformed count, the browser counts and the per-client traffic without rescanning.
    """
    marked = mark_lines(lines, line_col).withColumn("_agent_lc", F.lower("_f.user_agent"))
    size = F.coalesce(F.col("_f.bytes"), F.lit(0)).cast("long")
    return marked.groupBy(
        F.col("_ok").alias("parsed"),
        F.col("_f.ip").alias("ip"),
        F.when(F.col("_ok"), browser_family(F.col("_agent_lc"), lowered=True)).alias("browser"),
    ).agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("total_bytes"))
