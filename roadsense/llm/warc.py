"""Web archives in which repeated payloads are stored once.

Records meet their payload's original by SHA-1 digest. The original is written as a
response, every other record as a revisit that refers to it and has no payload, each
with headers of its own. The files are ordinary WARC files, compressed as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.llm.common import PAGES
from roadsense.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, eight letters for every ten hex digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to records of ``(page_id, url, payload)``.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is the original, and the others refer to it. ``refers_to`` is null for
    originals and for smaller payloads.
    """
    records = records.withColumn("digest", base32_sha1(F.col("payload")))
    large = F.octet_length("payload") >= min_bytes
    originals = records.where(large).groupBy("digest").agg(F.max("page_id").alias("original"))
    found = F.when(large & (F.col("original") != F.col("page_id")), F.col("original"))
    return records.join(originals, "digest", "left").withColumn("refers_to", found).drop("original")


def write_archives(records: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write resolved records as WARC files below ``path``, which must not exist."""
    date_text = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(RECORD_END),
    )
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"),
        F.lit(f"WARC-Date: {date_text}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\n"), F.format_string("WARC-Refers-To: <urn:page:%d>", "refers_to"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(RECORD_END)),
    )
    lines = records.withColumn("block", block).select(F.concat(headers.cast("binary"), F.col("block")).cast("string"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of one file."""
    raw = io.BytesIO(content)
    with gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record begins with {line[:40]!r}")
            headers = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            yield headers, file.read(int(headers["content-length"]))
            file.read(len(RECORD_END))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: one row for each record, digests checked against payloads.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, payload)``.
    Revisits have the size and digest of the payload they refer to, and a null payload.
    """

    def number(urn: str | None) -> int | None:
        return urn and int(urn.strip("<>").rpartition(":")[2])

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b": ")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    kind = headers["warc-type"]
                    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                        raise ValueError(f"damaged record {headers['warc-record-id']}")
                    rows.append((number(headers["warc-record-id"]), size, digest, kind, number(headers.get("warc-refers-to")), payload if kind == "response" else None))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    path = out_dir or scratch_path(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/{PAGES}")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    write_archives(resolve_revisits(pages.select("page_id", "url", payload)), path)
    return read_archives(spark, path).drop("payload")
