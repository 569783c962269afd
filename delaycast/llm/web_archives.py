"""Web archives (WARC 1.1) in which equal payloads are stored once.

Only headers are grouped by payload digest: of the captures of one payload, the
one with the smallest id stays a response and all others become revisit records
that refer to it.  Spark's text writer puts one record after the other into
gzipped archives, so tasks that fail or run twice leave no trace in them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.storage import apart, shared_folder, stored

RECORDS_PER_FILE = 5000
BATCH_BYTES = 4 << 20  # payloads that a reading task holds at a time
END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The digest as archives write it: 32 characters, each of 5 bits."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The captures that repeat an earlier payload: page_id, payload_digest, refers_to, refers_to_url, each once.

    ``headers`` has page_id, url, payload_digest and payload_bytes.  Payloads
    under ``least_bytes`` are never shared.
    """
    headers = headers.where(F.col("payload_bytes") >= least_bytes)
    originals = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.min_by("url", "page_id").alias("refers_to_url"), F.count("*").alias("n"))
    repeated = apart(originals.where("n > 1").drop("n"))
    return headers.join(repeated, "payload_digest").where("page_id > refers_to").select("page_id", "payload_digest", "refers_to", "refers_to_url").distinct()


def _lines(*lines: tuple[str, Column]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)) for name, value in lines])


def write_archives(pages: DataFrame, folder: str, captured: str, least_bytes: int = 0) -> None:
    """Write a record for each row of page_id, url and html, repeated rows included; ``captured`` is the time of the crawl.

    A null html is an empty payload and a null url becomes the record's own id.
    """
    payload = F.coalesce("html", F.lit(""))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.concat(F.lit("urn:page:"), "page_id"))
    pages = pages.select("page_id", url.alias("url"), payload.alias("html"), base32_sha1(payload).alias("payload_digest"), F.octet_length(payload).alias("payload_bytes"))
    revisits = resolve_revisits(stored(pages.drop("html"), "captures"), least_bytes)

    again = F.col("refers_to").isNotNull()
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes"))), F.lit(END))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _lines(
            ("WARC-Type", F.when(again, "revisit").otherwise("response")),
            ("WARC-Record-ID", name(F.col("page_id"))),
            ("WARC-Date", F.lit(captured)),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
            ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", name(F.col("refers_to"))),
            ("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("Content-Length", F.octet_length(answer) + F.when(again, 0).otherwise(F.col("payload_bytes"))),
        ),
        F.lit(END), answer, F.when(again, "").otherwise(F.col("html")))
    rows = pages.join(revisits, ["page_id", "payload_digest"], "left").select(record.alias("value"))
    rows.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Headers, headers of the web server and payload of each record."""
    def headers() -> dict[str, str]:
        out = {}
        while (line := archive.readline().strip()):
            key, _, value = line.decode().partition(":")
            out[key.lower()] = value.strip()
        return out

    while (first := archive.readline()):
        if first.startswith(b"WARC/"):
            record = headers()
            before = archive.tell()
            archive.readline()
            answer = headers()
            yield record, answer, archive.read(int(record["content-length"]) - (archive.tell() - before))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records: page_id, url, payload_bytes, payload_digest, record_type, refers_to, html.

    A response's size and digest are those of the payload as read; a revisit has
    no payload (null html) and names the size and digest of the one it refers to.
    """
    number = lambda name: int(m[1]) if (m := re.search(r"page:(-?\d+)", name or "")) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{root}/{name}", compression=None) as packed:
                for record, answer, payload in parse_archive(io.BufferedReader(gzip.open(packed))):
                    again = record["warc-type"] == "revisit"
                    digest = record["warc-payload-digest"].removeprefix("sha1:") if again else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append({
                        "page_id": number(record.get("warc-record-id")), "url": record["warc-target-uri"],
                        "payload_bytes": int(answer["content-length"]) if again else len(payload), "payload_digest": digest,
                        "record_type": record["warc-type"], "refers_to": number(record.get("warc-refers-to")), "html": None if again else payload.decode()})
                    size += len(payload) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select(F.regexp_extract("path", "[^/]+$", 0).alias("name"))
    files = names.repartition(F.xxhash64("name"))  # archives are read one by one, as streams
    return files.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
