"""WARC archives without repeated payloads.

Pages whose payload another page already has are written as revisit records that name the original
response. Which page is the original is settled on payload digests alone; pages look it up by
their digest when the archives are written.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 32 << 20
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hexadecimal digits give four letters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload_bytes``, ``payload_digest`` and ``refers_to``, one row for each of theirs.

    ``refers_to`` is the smallest ``page_id`` with an equal payload, null for rows of that page itself,
    for payloads that only pages without an id have and for those of fewer than ``least_bytes``
    bytes. A null ``html`` is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": payload_digest(payload)})
    originals = (pages.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                 .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
                 .filter("copies > 1").drop("copies"))
    return (pages.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("original"))


def _record_id(page: Column) -> Column:
    return F.coalesce(F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))


def _page(record_id: str | None) -> int | None:
    return int(record_id[len("<urn:page:"):-1]) if record_id and record_id.startswith("<urn:page:") else None


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) as gzip-compressed WARC files.

    Other columns are ignored. Null urls give records without a target address, null page ids records
    under an id of their own; a page id that occurs again gives a record each time. Archives hold about
    ``ARCHIVE_BYTES`` of payload each, or one page.
    """
    pages = pages.select("page_id", "url", "html")
    size = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    per_file = max(1, int(ARCHIVE_BYTES * size[0] / max(size[1] or 0, 1)))
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, http).otherwise(F.concat(http, F.coalesce("html", F.lit(""))))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")))
    (resolve_revisits(pages, least_bytes).select(F.concat(header, F.lit(END), body).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an open WARC file."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while line := archive.readline().strip(b"\r\n"):
            key, _, value = line.decode("utf-8", "replace").partition(": ")
            headers[key] = value
        yield headers, archive.read(int(headers["Content-Length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per record of the archives: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``. A response whose payload doesn't match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [_row(*record) for record in read_records(gzip.open(io.BytesIO(content.as_buffer())))]
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long")


def _row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(END.encode())
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {"page_id": _page(headers.get("WARC-Record-ID")), "url": headers.get("WARC-Target-URI"), "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b": ")[2]), "record_type": headers["WARC-Type"], "refers_to": _page(headers.get("WARC-Refers-To"))}
