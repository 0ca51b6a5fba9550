"""Write pages to WARC archives and read archives as a table of chunks.

Payloads never need to fit in memory at once when archives are read: a record becomes rows
of (record, chunk number, data), each with the length and SHA-1 of the payload so far.
Large payloads are written as segments: the record and its continuation records, as the
format has them.  Both ways go through Spark's own text files, so archives can be in any
store that Spark reaches; compressed files are read by one task each, from start to end.

Pages with equal payloads are stored once.  The others are revisit records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from ..sources.stored import stored
from ..sources.tables import read_table
from .texts import batches

SEGMENT_BYTES = 1 << 20
#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
RECORD = "urn:x-page:"
CHUNKS = ("record_id string, record_type string, refers_to string, chunk int, data binary,"
          " payload_bytes long, payload_digest string, last boolean")


def with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): the page that holds an equal payload, null for that page itself."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    groups = stored(hashed.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy(F.col("digest").alias("of")).agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"), "payloads")
    return hashed.join(groups, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines; those whose value is null are left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields))


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped archives in ``path``.

    A null html is an empty payload.  A null url gives way to the record's own name.
    """
    size, revisit = F.octet_length("payload"), F.col("refers_to").isNotNull()
    count = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(size / segment_bytes))).cast("int")
    name = F.concat(F.lit(f"<{RECORD}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    rows = with_originals(pages).select(
        "*", size.alias("size"), count.alias("count"), F.explode(F.sequence(F.lit(1), count)).alias("segment"))
    first, several = F.col("segment") == 1, F.col("count") > 1
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _fields(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))), F.lit("\r\n"))).otherwise("")
    data = F.when(revisit, F.lit(b"")).otherwise(
        F.substring("payload", ((F.col("segment") - 1) * segment_bytes + 1).cast("int"), F.lit(segment_bytes)))
    rows = rows.select("*", http.alias("http"), data.alias("data"))
    head = F.concat(F.lit("WARC/1.1\r\n"), _fields(
        ("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        ("WARC-Record-ID", F.concat(name, F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("segment").cast("string"))), F.lit(">"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.when(first, F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", ""), F.concat(F.lit(RECORD), F.col("page_id").cast("string"))))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{RECORD}"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Segment-Number", F.when(several, F.col("segment").cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(name, F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when(several & (F.col("segment") == F.col("count")), F.col("size").cast("string"))),
        ("Content-Type", F.when(first, "application/http;msgtype=response")),
        ("Content-Length", (F.octet_length("http") + F.octet_length("data")).cast("string"))), F.lit("\r\n"))
    record = F.concat(F.encode(F.concat(head, "http"), "UTF-8"), "data").cast("string")
    # The separator of rows is what the format wants after each record.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", 0).text(path)


class _Reader:
    """Turns the lines of archives into rows of chunks."""

    def __init__(self) -> None:
        self.number = self.seen = 0
        self.sha1 = hashlib.sha1()

    def _row(self, head: dict[str, str], data: bytes, last: bool) -> tuple:
        self.sha1.update(data)
        self.seen += len(data)
        self.number += 1
        return (self.record, "response", None, self.number - 1, data, self.seen, self.sha1.hexdigest(), last)

    def rows(self, lines: Iterator[bytes]) -> Iterator[tuple]:
        for line in lines:
            if line in (b"\r", b""):
                continue
            if not line.startswith(b"WARC/1."):
                raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
            head = self._head(lines)
            yield from self._record(head, lines, int(head["content-length"]))

    @staticmethod
    def _head(lines: Iterator[bytes]) -> dict[str, str]:
        head = {}
        for line in lines:
            if line == b"\r":
                break
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        return head

    def _record(self, head: dict[str, str], lines: Iterator[bytes], left: int) -> Iterator[tuple]:
        kind, http = head["warc-type"], {}
        if kind != "continuation":
            self.__init__()
            self.record = head["warc-record-id"].strip("<>")
        elif head["warc-segment-origin-id"].strip("<>") != self.record:
            raise ValueError(f"{head['warc-record-id']} doesn't follow the record that it continues")
        if head.get("content-type", "").startswith("application/http"):
            for line in lines:
                left -= len(line) + 1
                name, _, value = line.decode("latin-1").partition(":")
                http[name.lower()] = value.strip()
                if line == b"\r":
                    break
        last = "warc-segment-number" not in head or "warc-segment-total-length" in head
        held, size = [], 0
        while left > 0:
            line = next(lines) + b"\n"
            held.append(line[:left])
            size += len(held[-1])
            left -= len(held[-1])
            if size >= SEGMENT_BYTES and left:
                yield self._row(head, b"".join(held), False)
                held, size = [], 0
        if kind == "revisit":
            # Archives of others may leave these out.
            refers_to, length, digest = head.get("warc-refers-to"), http.get("content-length"), head.get("warc-payload-digest")
            yield (self.record, kind, refers_to and refers_to.strip("<>"), 0, b"", int(length) if length else None,
                   digest and digest.removeprefix("sha1:"), True)
        elif kind in ("response", "continuation"):
            yield self._row(head, b"".join(held), last)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of gzipped archives as chunks: see ``CHUNKS``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the row's
    chunk; on the last row, all of it.  A revisit is one row with the figures of the
    payload that it refers to, null where its archive leaves them out.  An empty payload is one empty chunk.
    """
    def parsed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for part in parts for line in part.column(0).to_pylist())
        yield from batches(schema, _Reader().rows(lines), 64)

    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()),
        ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary")).mapInArrow(parsed, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each page's record says."""
    pages = read_table(spark, folder, "pages")
    path = fresh_folder(spark, "warc")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    number = lambda c: F.substring_index(c, ":", -1).cast(kind)
    return read_archives(spark, path).where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
