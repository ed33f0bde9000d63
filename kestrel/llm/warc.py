"""Web pages as WARC archives with a two-level capture index.

Captures are sorted by their URL with the host reversed, so pages of one site and its
subdomains lie together, and packed into compressed blocks. A sparse directory keeps the
first key of every block. A look-up searches the directory by bisection, reads one block,
and then reads only the record's own bytes from the archive.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm.text import steps, whole_text

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT = 1000
#: Size at which a task begins another archive, and captures in a block of the index.
ARCHIVE_BYTES, BLOCK_CAPTURES = 256 << 20, 2000
#: Bytes of an archive that one task reads on average.
READ_BYTES = 8 << 20
CAPTURES = "url_key string, page_id long, archive string, offset long, length long"
DIRECTORY = "first_key string, captures long, block_file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def url_key(url: str) -> str:
    """A sort key with the host reversed: ``http://Blog.example.com/a?b`` gives ``com,example,blog)/a?b``."""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or ""), parts.port
    except ValueError:  # a malformed address is its own key
        return url
    if not host:
        return url
    port = f":{port}" if port not in (None, 80, 443) else ""
    return ",".join(reversed(host.split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _header(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    """One compressed WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http if refers_to is not None else http + payload
    revisit = refers_to is not None
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url, safe="".join(map(chr, range(33, 127)))) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    })
    return gzip.compress(head + body + b"\r\n\r\n", compresslevel=6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(packed: bytes) -> tuple:
    """The columns of ``RECORDS`` from one compressed record. Size and digest of a response are taken anew."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(warc[name]) if name in warc else None
    common = (number("X-Page-ID"), warc.get("WARC-Target-URI"), warc["WARC-Type"], number("X-Refers-To-Page-ID"))
    if warc["WARC-Type"] == "revisit":
        return *common, int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return *common, len(payload), hashlib.sha1(payload).hexdigest(), payload.decode()


def _write_archives(folder: str, captured: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                ids, urls, digests, refers = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
                row = 0
                for part in steps(batch.column(2)):
                    for payload in part.to_pylist():
                        if out is None or at >= ARCHIVE_BYTES:
                            if out is not None:
                                out.close()
                            # A repeated task writes new files; the index names only those of the one that counts.
                            name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                            out = store.open_output_stream(f"{root}/{name}", compression=None)
                        packed = record(ids[row], urls[row], payload.encode(), digests[row], refers[row], captured)
                        out.write(packed)
                        rows.append((url_key(urls[row]), ids[row], name, at, len(packed)))
                        at += len(packed)
                        row += 1
                yield _batch(rows, CAPTURES)
        finally:
            if out is not None:
                out.close()

    return run


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [tuple(f.split()) for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _write_blocks(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        held, out, name, at = [], None, "", 0

        def block() -> tuple:
            nonlocal held, out, name, at
            if out is None:
                name = f"{uuid.uuid4().hex}.cdx.gz"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            packed = gzip.compress("\n".join(map(json.dumps, held)).encode(), mtime=0)
            out.write(packed)
            entry = (held[0][0], len(held), name, at, len(packed))
            held, at = [], at + len(packed)
            return entry

        try:
            for batch in batches:
                entries = []
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    held.append(row)
                    if len(held) == BLOCK_CAPTURES:
                        entries.append(block())
                yield _batch(entries, DIRECTORY)
            if held:
                yield _batch([block()], DIRECTORY)
        finally:
            if out is not None:
                out.close()

    return run


def write_archives(
    pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
    captured: datetime | None = None,
) -> None:
    """Write one record per page below ``folder``, with captures index.

    ``folder`` is new and in a store that all executors reach. Of pages with equal payloads
    of at least ``LEAST_REVISIT`` bytes the one with the largest ``key`` is stored as a
    response, and the others as revisits that refer to it. A null payload is an empty one,
    and a null address has an empty key. Rows that repeat the largest key are all responses;
    rows without a key are revisits if another row has one. Further columns are left out.
    An empty table gives an empty index.
    """
    spark = pages.sparkSession
    store, root = _store(folder)
    for part in ("archives", "blocks"):
        store.create_dir(f"{root}/{part}", recursive=True)
    rows = pages.select(
        F.col(f"`{key}`").cast("long").alias("page_id"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"), whole_text(payload).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    copies = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    dealt = rows.join(copies, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to")
    )
    stamp = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    dealt.mapInArrow(_write_archives(f"{folder}/archives", stamp), CAPTURES).write.parquet(f"{folder}/captures")
    (
        spark.read.schema(CAPTURES).parquet(f"{folder}/captures")
        .repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
        .mapInArrow(_write_blocks(f"{folder}/blocks"), DIRECTORY).write.parquet(f"{folder}/directory")
    )


def _range(store: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(length, offset)


def _captures(packed: bytes) -> list[tuple]:
    return [tuple(json.loads(line)) for line in gzip.decompress(packed).decode().split("\n")]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records below ``folder``, found through the index's blocks.

    Columns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1, both of the full payload) and ``payload``, null for revisits.
    """

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(f"{folder}/blocks")
        for batch in batches:
            for _, _, name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                yield _batch(_captures(_range(store, f"{root}/{name}", offset, length)), CAPTURES)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(f"{folder}/archives")
        name, file = None, None
        try:
            for batch in batches:
                rows, held = [], 0
                for _, _, archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                    if archive != name:
                        if file is not None:
                            file.close()
                        name, file = archive, store.open_input_file(f"{root}/{archive}")
                    rows.append(parse_record(file.read_at(length, offset)))
                    held += rows[-1][4]
                    if held > 8 << 20:
                        yield _batch(rows, RECORDS)
                        rows, held = [], 0
                yield _batch(rows, RECORDS)
        finally:
            if file is not None:
                file.close()

    found = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory").mapInArrow(captures, CAPTURES)
    size = spark.read.schema(CAPTURES).parquet(f"{folder}/captures").agg(F.sum("length")).first()[0] or 0
    near = F.floor(F.col("offset") / READ_BYTES)  # tasks read neighbouring records one after the other
    return found.repartition(1 + size // READ_BYTES, "archive", near).sortWithinPartitions("archive", "offset").mapInArrow(records, RECORDS)


class CaptureIndex:
    """Look-ups by address. Holds the sparse directory: one key for each block."""

    def __init__(self, spark: SparkSession, folder: str):
        rows = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory").collect()
        self.folder = folder
        # Keys order as UTF-8 bytes, as Spark sorts them.
        self.blocks = sorted((tuple(r) for r in rows), key=lambda r: r[0].encode())
        self.first = [r[0].encode() for r in self.blocks]

    def lookup(self, url: str) -> list[tuple]:
        """The records of an address, as tuples with the columns of ``read_archives``."""
        key, found = url_key(url), []
        at = max(0, bisect.bisect_left(self.first, key.encode()) - 1)
        store, root = _store(self.folder)
        while at < len(self.blocks) and self.first[at] <= key.encode():
            _, _, name, offset, length = self.blocks[at]
            rows = _captures(_range(store, f"{root}/blocks/{name}", offset, length))
            low = bisect.bisect_left(rows, key.encode(), key=lambda r: r[0].encode())
            for own, _, archive, start, size in rows[low:]:
                if own != key:
                    break
                found.append(parse_record(_range(store, f"{root}/archives/{archive}", start, size)))
            at += 1
        return found
