"""Web archives: write captures as WARC files and assemble their transactions again.

Every capture is three records: the request, the response with the payload, and metadata.  The
request and the metadata name the response in ``WARC-Concurrent-To``, and reading joins them on
it into one row per capture.  A payload that several captures share is stored once, in the
response of one of them; the others are ``revisit`` records without a payload.

Spark's text writer makes the files: a record is one value and the blank lines that end a record
are the separator, so the part files are plain WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table, stored
from sluice.workspace import run_folder

RECORD_END = "\r\n\r\n"
# Captures in one archive file at most; an archive is read by one task.
CAPTURES_PER_FILE = 2000

# What a revisit record has in common with the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(value: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32, the usual form of payload digests."""
    digits = F.sha1(value.cast("binary"))
    # Five hex digits are four base32 digits.
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record without its final blank lines; headers with a null value are left out."""
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", record_id), ("WARC-Date", now), *headers]
    lines.append(("Content-Length", F.octet_length(block).cast("string")))
    text = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines])
    return F.concat(text, F.lit(RECORD_END), block)


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new ``folder``.

    Of captures with the same payload of at least ``min_shared_bytes`` bytes, the one with the
    largest ``page_id`` is the response and the others revisit it.  A null payload is empty, a
    null url is left out.  Repeated rows are captures of their own; those that share the largest
    id are all responses.  ``pages`` must give the same rows in the same order each time, as stored data
    does, since record ids number them.  An empty table gives archives without a record.
    """
    captures = pages.select(
        F.monotonically_increasing_id().alias("capture"),
        "page_id",
        F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumns({"digest": sha1_base32(F.col("payload")), "bytes": F.octet_length("payload")})
    shared = stored(
        captures.where(F.col("bytes") >= min_shared_bytes)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "capture")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "shared_payloads",
    )

    def named(page: str, capture: str) -> Column:
        number = F.coalesce(F.col(page).cast("string"), F.lit("none"))
        return F.concat(F.lit("<urn:page:"), number, F.lit(":"), F.col(capture).cast("string"))

    earlier = F.coalesce(F.col("page_id") < F.col("first.page_id"), F.col("first.page_id").isNotNull())
    first = F.when(earlier, F.concat(named("first.page_id", "first.capture"), F.lit(">")))
    name = named("page_id", "capture")
    main = F.concat(name, F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(RECORD_END))
    path = F.coalesce(F.regexp_extract("url", r"^[a-z]+://[^/]*(/[^#\s]*)", 1), F.lit(""))
    target = ("WARC-Target-URI", F.col("url"))
    with_first = captures.join(shared, "digest", "left").withColumn("refers_to", first)
    response = _record(
        F.when(F.col("refers_to").isNull(), F.lit("response")).otherwise(F.lit("revisit")),
        main,
        [
            target,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Refers-To", F.col("refers_to")),
            ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(SAME_PAYLOAD))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(""))),
    )
    request = _record(
        "request",
        F.concat(name, F.lit(":request>")),
        [target, ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.when(path == "", F.lit("/")).otherwise(path), F.lit(" HTTP/1.1" + RECORD_END)),
    )
    metadata = _record(
        "metadata",
        F.concat(name, F.lit(":metadata>")),
        [target, ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
    )
    (
        with_first.select(F.concat_ws(RECORD_END, request, response, metadata))
        .write.option("lineSep", RECORD_END)
        .option("maxRecordsPerFile", CAPTURES_PER_FILE)
        .text(folder)
    )


RECORDS = (
    "type string, record_id string, concurrent_to string, refers_to string, url string,"
    " payload_digest string, page string, payload_bytes long, payload binary"
)
HEADER = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)")


def parse_archive(content: bytes, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one WARC file, framed by their ``Content-Length`` alone.

    A response's size and digest are those of the payload found, a revisit's those it states.
    """
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = {k.lower(): v.decode() for k, v in HEADER.findall(content, at, body)}
        end = body + int(head[b"content-length"])
        kind, size, payload, page = head[b"warc-type"], None, None, None
        digest = head.get(b"warc-payload-digest", "").removeprefix("sha1:") or None
        if kind in ("response", "revisit"):
            start = content.index(b"\r\n\r\n", body, end) + 4
            if kind == "response":
                payload = content[start:end]
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            else:
                size = int(dict((k.lower(), v) for k, v in HEADER.findall(content, body, start))[b"content-length"])
        elif kind == "metadata":
            page = dict(HEADER.findall(content, body, end)).get(b"page", b"").decode() or None
        yield (
            kind, head[b"warc-record-id"], head.get(b"warc-concurrent-to"), head.get(b"warc-refers-to"),
            head.get(b"warc-target-uri"), digest, page, size, payload if with_payload else None,
        )
        at = end + 4


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, one task per file or group of small files."""
    columns = [x.split()[0] for x in RECORDS.split(",")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame(list(parse_archive(content, with_payload)), columns=columns).astype(
                    {"payload_bytes": "Int64"}
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, RECORDS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` (also for
    revisits) and ``metadata``, joined through the concurrent-to ids; a missing record is null."""
    whole = F.struct(*records.columns)

    def only(*kinds: str) -> Column:
        return F.max_by(F.when(F.col("type").isin(*kinds), whole), F.col("type").isin(*kinds))

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        only("request").alias("request"),
        only("response", "revisit").alias("response"),
        only("metadata").alias("metadata"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture's payload and type."""
    archives = run_folder(spark, "archives")
    write_archives(corpus_table(spark, folder, "pages"), archives)
    captures = assemble_transactions(read_records(spark, archives, with_payload=False).drop("payload"))
    return captures.select(
        F.col("metadata.page").cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r":(-?\d+):\d+>$", 1).try_cast("long").alias("refers_to"),
        "response.url",
    )
