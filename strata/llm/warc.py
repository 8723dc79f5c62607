"""Web archives: pages written as WARC records and read back as captures.

A capture is a transaction of several records: the request, the response (or
the revisit that stands for it) and metadata.  The others name the response in
``WARC-Concurrent-To``, through which they are assembled into one nested row.
A payload that was stored before is not stored again: its capture is a revisit
that refers to the one response with that payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dimensional import bounded_broadcast
from strata.sources.storage import materialize, read_source, scratch_path

# Smaller payloads are always stored.
REVISIT_BYTES = 1000
# Captures per file, which bounds what a reading task holds.
FILE_CAPTURES = 5000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _uuid(*parts: Column) -> Column:
    code = F.md5(F.concat_ws("\x1f", *(F.coalesce(p.cast("string"), F.lit("\x1e")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A whole record as text; headers that are NULL are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers]
    lines.append(("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        *(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines),
        F.lit("\r\n"),
        block,
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write every row of ``pages`` as a capture into compressed archives in ``folder``.

    The payload is the html in UTF-8; NULL is empty.  Of equal payloads of at
    least ``REVISIT_BYTES`` bytes, that with the largest id is the response and
    the others are revisits of it.  ``date`` is the time of the captures in ISO
    8601.  NULL addresses are left out, as are line breaks in addresses.  Rows
    that are equal in id, address and html are the same capture.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(url_col, r"[\r\n]", "").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("name", _uuid(F.col("id"), F.col("url"), F.col("digest")))
    copies = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct(F.col("id").isNotNull(), "id", "name"))["name"].alias("stored"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "stored")
    )
    copies = bounded_broadcast(materialize(copies, "warc-copies"))
    rows = rows.join(copies, "digest", "left").withColumn("revisit", F.coalesce(F.col("stored") != F.col("name"), F.lit(False)))
    target = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    beside = [*target, ("WARC-Concurrent-To", F.col("name"))]
    answer = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
        F.when(F.col("revisit"), "").otherwise(F.col("html")),
    )
    site = F.regexp_extract(F.coalesce("url", F.lit("")), "(?s)^.*?://([^/?#]*)(.*)", 1)
    wanted = F.regexp_extract(F.coalesce("url", F.lit("")), "(?s)^.*?://([^/?#]*)([^#]*)", 2)
    records = F.array(
        _record(
            F.when(F.col("revisit"), "revisit").otherwise("response"),
            F.col("name"),
            [
                *target,
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                ("WARC-Refers-To", F.when(F.col("revisit"), F.col("stored"))),
                ("WARC-Profile", F.when(F.col("revisit"), _PROFILE)),
                ("Content-Type", F.lit("application/http;msgtype=response")),
            ],
            answer,
        ),
        _record(
            "request",
            _uuid(F.lit("request"), F.col("name")),
            [*beside, ("Content-Type", F.lit("application/http;msgtype=request"))],
            F.concat(F.lit("GET "), F.when(wanted == "", "/").otherwise(wanted), F.lit(" HTTP/1.1\r\nHost: "), site, F.lit("\r\n\r\n")),
        ),
        _record(
            "metadata",
            _uuid(F.lit("metadata"), F.col("name")),
            [*beside, ("Content-Type", F.lit("application/warc-fields"))],
            F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")),
        ),
    )
    (
        rows.select(F.explode(records).alias("record"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * FILE_CAPTURES)
        .text(folder)
    )


RECORD = (
    "type string, id string, concurrent_to string, refers_to string, url string, "
    "digest string, payload_bytes long, block binary"
)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    out = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def parse_records(archive: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of one archive, compressed or not; lengths come from the headers alone."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(iter(stream.readline, b""))
        block = stream.read(int(head.get("content-length", 0)))
        record = {"type": head.get("warc-type"), "id": head.get("warc-record-id"), "url": head.get("warc-target-uri")}
        record |= {"concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to")}
        if record["type"] in ("response", "revisit"):
            answer, _, body = block.partition(b"\r\n\r\n")
            sent = _fields(iter(answer.split(b"\r\n")[1:]))
            if record["type"] == "response":
                record |= {"digest": hashlib.sha1(body).hexdigest(), "payload_bytes": len(body)}
            else:
                stored = head.get("warc-payload-digest", "").removeprefix("sha1:")
                record |= {"digest": stored, "payload_bytes": int(sent.get("content-length", 0))}
            block = body
        yield record | {"block": block if payloads or record["type"] == "metadata" else None}


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``; without ``payloads`` only metadata has a block."""
    schema = pa.schema(
        [(c.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string())) for c in RECORD.split(", ")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                held = []
                for record in parse_records(archive.as_py(), payloads):
                    held.append(record)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``id``, ``response``, ``requests`` and ``metadata``.

    ``response`` is the response or revisit record; the other two are arrays of
    the records that are concurrent to it.  Records of a transaction without a
    response keep their capture, with a NULL ``response``.  A record stored
    twice counts once.
    """
    one = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    return (
        records.groupBy(F.coalesce("concurrent_to", "id").alias("id"))
        .agg(
            F.first(F.when(F.col("type").isin("response", "revisit"), one), ignorenulls=True).alias("response"),
            F.collect_set(F.when(F.col("type") == "request", one)).alias("requests"),
            F.collect_set(F.when(F.col("type") == "metadata", one)).alias("metadata"),
        )
    )


def archive_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and return a row per capture."""
    archives = scratch_path(spark, "warc")
    write_archives(read_source(spark, folder, "pages"), archives, date="2025-01-01T00:00:00Z")
    found = captures(read_records(spark, archives, payloads=False))
    page = F.regexp_extract(F.col("metadata")[0]["block"].cast("string"), r"page-id: (-?\d+)", 1)
    rows = materialize(
        found.select(
            "id",
            F.when(page != "", page.cast("long")).alias("page_id"),
            F.col("response.payload_bytes").alias("payload_bytes"),
            F.col("response.digest").alias("payload_digest"),
            F.col("response.type").alias("record_type"),
            F.col("response.refers_to").alias("stored"),
        ),
        "warc-captures",
    )
    responses = rows.join(rows.select(F.col("stored").alias("id")).distinct(), "id", "left_semi")
    responses = responses.select(F.col("id").alias("stored"), F.col("page_id").alias("refers_to"))
    return rows.join(bounded_broadcast(responses), "stored", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
