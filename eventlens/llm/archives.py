"""WARC archives: writing captures, reading records, assembling transactions.

A capture is written as three records: the request, the response (or a revisit
that refers to an earlier record of the same payload) and a metadata record. The
request and the metadata name the response as concurrent to them; reading joins
the three again into one nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared import scratch_path, stored, table, text_or_empty

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "captured_at string, payload_digest string, payload_bytes long, payload binary")
BATCH_BYTES = 4_000_000


def base32_sha1(column: Column) -> Column:
    """SHA-1 in base32: every five hexadecimal digits give four characters."""
    digits = F.sha1(column)
    groups = [F.conv(F.substring(digits, at, 5), 16, 10).cast("int") for at in range(1, 41, 5)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for s in (15, 10, 5, 0)))


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``original``: the page whose equal payload a page revisits.

    Of pages with equal payloads of at least ``min_bytes`` that with the largest
    ``page_id`` is the original; it and all single pages have a null ``original``.
    """
    hashed = pages.select(
        "page_id", F.coalesce(F.regexp_replace("url", r"[\s\x00-\x1F]", "%20"), F.lit("")).alias("url"),
        text_or_empty("html").alias("html"))
    hashed = hashed.select("*", base32_sha1(F.col("html").cast("binary")).alias("digest"),
                           F.octet_length("html").cast("long").alias("payload_bytes"))
    repeated = stored(hashed.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                      .where("copies > 1").drop("copies"), "repeated-payloads")
    return hashed.join(repeated, "digest", "left").withColumn(
        "original", F.when(F.col("original") != F.col("page_id"), F.col("original")))


def _record(kind: Column | str, record_id: Column, headers: list[Column], block: Column) -> Column:
    """One record without its closing blank lines, which the writer puts between records."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), record_id,
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'\r\nWARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z\r\n'"), *headers,
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, pages_per_file: int = 2000) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files below ``path``.

    A null or empty html is an empty payload, a null url an empty target. Other
    columns are ignored. An empty table gives a folder without records.
    """
    def name(page_id: str, part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(page_id).cast("string"), F.lit(f":{part}>"))

    repeated, response = F.col("original").isNotNull(), name("page_id", "response")
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"), F.lit("\r\n"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response, F.lit("\r\n"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"))
    refers = F.when(repeated, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        name("original", "response"), F.lit("\r\n"))).otherwise("")

    def http(part: str) -> Column:
        return F.lit(f"Content-Type: application/http;msgtype={part}\r\n")

    records = F.array(
        _record("request", name("page_id", "request"), [target, concurrent, http("request")],
                F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(F.when(repeated, "revisit").otherwise("response"), response, [target, digest, refers, http("response")],
                F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                         F.when(repeated, "").otherwise(F.col("html")))),
        _record("metadata", name("page_id", "metadata"),
                [target, concurrent, F.lit("Content-Type: application/warc-fields\r\n")],
                F.concat(F.lit("payload-length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n"))))
    (with_revisits(pages, min_bytes).select(F.explode(records).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * pages_per_file).text(path))


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, as rows of ``RECORDS``.

    HTTP blocks lose their HTTP header. A record that is cut off or lacks its
    length raises ``ValueError``.
    """
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        if end < 0 or not lines[0].startswith("WARC/") or not fields.get("content-length", "").isdigit():
            raise ValueError(f"no WARC record at byte {at}")
        start, stop = end + 4, end + 4 + int(fields["content-length"])
        block, at = content[start:stop], stop + 4
        if len(content) < stop:
            raise ValueError(f"the record before byte {stop} is cut off")
        kind, size = fields.get("warc-type"), None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
            size = len(block) if kind == "response" else None
            if kind == "response" and digest not in (None, base64.b32encode(hashlib.sha1(block).digest()).decode()):
                raise ValueError(f"the payload before byte {stop} does not match its digest")
        elif kind == "metadata":
            length = dict(line.partition(b":")[::2] for line in block.split(b"\r\n")).get(b"payload-length")
            size = int(length) if length else None
        yield (fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
               fields.get("warc-target-uri"), fields.get("warc-date"), digest, size, block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ``.gz`` archives below ``path``; a task holds one file at a time."""
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                        for name, kind in (column.split() for column in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for files in batches:
            for content in files.column("content"):
                rows, size = [], 0
                for row in parse_records(gzip.decompress(content.as_py())):
                    rows.append(row)
                    size += len(row[-1])
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORDS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture with nested ``request``, ``response`` and ``metadata``.

    Requests and metadata meet the response, or revisit, that they name as
    concurrent. A missing part has null fields; copies of a record, such as an
    archive read twice, count once; other record types are left out. The nested
    rows hold the columns that ``records`` has: drop ``payload`` before if only
    headers matter, and no payload is shuffled.
    """
    parts = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    columns = [c for c in records.columns if c != "concurrent_to"]
    flat = (records.where(F.col("record_type").isin("request", "response", "revisit", "metadata"))
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(*(F.first(F.when(F.col("record_type").isin(kinds), F.col(c)), ignorenulls=True).alias(f"{part}_{c}")
                   for part, kinds in parts.items() for c in columns)))
    return flat.select("capture_id", *(F.struct(*(F.col(f"{part}_{c}").alias(c) for c in columns)).alias(part)
                                       for part in parts))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each page's record."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:capture:(-?\d+):", 1)

    return assemble_transactions(read_archives(spark, path).drop("payload")).select(
        page("capture_id").cast("long").alias("page_id"),
        F.col("metadata.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.when(F.col("response.refers_to").isNotNull(), page("response.refers_to").cast("long")).alias("refers_to"))
