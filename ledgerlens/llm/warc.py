"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a reader
that salvages damaged files.

The writer is a DataFrame plan: records are text, and Spark's text sink writes
each one followed by the blank lines that end a record. Of the pages with equal
payloads of some size, the one with the largest id becomes a response and the
others revisit it.

The reader takes archives of plain records or of one gzip member per record.
Every record is checked: the version line, the declared length, the blank lines
behind it and the payload's digest. After a failed check it searches for the
next place at which a record can begin, a version line or the start of a gzip
member, and goes on from there. What it skipped is logged as a gap.

Defined results: a null payload counts as empty. Line breaks and spaces in a
URL are stored percent-encoded. A null id is stored as an empty one and read
back as null. An empty table makes an archive without records, and an empty
file has neither records nor gaps.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
BEGINNING = re.compile(re.escape(VERSION) + rb"[01]\r?\n|" + re.escape(MEMBER))
END = "\r\n\r\n"
HEAD = 500  # usual bytes of a record before its payload
PIECE = 1 << 14  # bytes of a gzip member read at a time
RECORDS = ("path string, start bigint, end bigint, problem string, type string, record_id string, "
           "uri string, refers_to string, digest string, payload_bytes bigint, payload binary")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 1000, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html",
                date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 1 << 27) -> None:
    """Write one record per page below ``path``; payloads from ``least_bytes`` on only once.

    A file holds as many records as make ``archive_bytes`` at their mean size, so that one task
    can read it back.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha1(F.col("html").cast("binary"))
    long = rows.where(size >= least_bytes).select("id", digest.alias("digest"))
    repeated = stored(long.groupBy("digest").agg(F.max("id").alias("first"),
                                                 F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.withColumn("size", size).withColumn("digest", digest).join(
        repeated.withColumnRenamed("digest", "same"),
        (F.col("digest") == F.col("same")) & (F.col("size") >= least_bytes), "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def urn(c: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")),
                        F.lit(">"))

    url = F.coalesce("url", F.lit(""))
    for sign in (" ", "\r", "\n", "\t"):
        url = F.replace(url, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), "size", F.lit(END))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("id")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                  "identical-payload-digest\r\nWARC-Refers-To: "), urn("first"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "),
                 F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))),
    ]
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    mean = rows.agg(F.avg("size")).first()[0] or 0
    rows.select(F.concat(F.concat_ws("\r\n", *fields), F.lit(END), body)).write.option(
        "lineSep", END).option("maxRecordsPerFile", int(archive_bytes / (mean + HEAD)) + 1).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\n")
             if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def _same_digest(given: str, payload: bytes) -> bool:
    """Whether a digest field, in hexadecimal or base 32, is that of the payload."""
    kind, _, value = given.partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return True  # not one that can be checked
    own = hashlib.new(kind.lower(), payload)
    return value.lower() == own.hexdigest() or value.upper() == base64.b32encode(
        own.digest()).decode().rstrip("=")


def _record(data: bytes, start: int) -> tuple[int, tuple]:
    """The end and the content of the record at ``start``; ValueError says what is wrong."""
    if not BEGINNING.match(data, start) or data.startswith(MEMBER, start):
        raise ValueError("no version line")
    found = re.compile(rb"\r?\n\r?\n").search(data, start)
    if not found:
        raise ValueError("header without end")
    fields = _fields(data[start:found.start()])
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no length")
    end = found.end() + int(fields["content-length"])
    if data[end:end + 4] != END.encode():
        raise ValueError("cut short" if end + 4 > len(data) else "wrong length")
    block = payload = data[found.end():end]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(END.encode())
        declared = _fields(head).get("content-length", "")
        size = int(declared) if declared.isdigit() else None
    digest, kind = fields.get("warc-payload-digest", ""), fields.get("warc-type")
    if kind != "revisit" and not _same_digest(digest, payload):
        raise ValueError("wrong digest")
    return end + 4, (kind, fields.get("warc-record-id"), fields.get("warc-target-uri"),
                     fields.get("warc-refers-to"), digest.partition(":")[2] or None,
                     size if kind == "revisit" else len(payload), payload)


def _member(data: bytes, start: int) -> tuple[int, bytes]:
    """The end and the content of the gzip member at ``start``, read in small pieces."""
    member, text, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at >= len(data):
            raise ValueError("member cut short")
        piece = data[at:at + PIECE]
        try:
            text.append(member.decompress(piece))
        except zlib.error as e:
            raise ValueError("damaged member") from e
        at += len(piece)
    return at - len(member.unused_data), b"".join(text)


def salvage(data: bytes) -> Iterator[tuple]:
    """All sound records of an archive file, and the gaps between them.

    Yields (start, end, problem, type, record_id, uri, refers_to, digest,
    payload_bytes, payload); ``problem`` is null for a record, and for a gap
    names the check that failed. In a gzip file, positions are those of members.
    """
    at = 0
    gap: tuple[int, str] | None = None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                end, text = _member(data, at)
                used, record = _record(text, 0)
                if used != len(text):
                    raise ValueError("more than a record in a member")
            else:
                end, record = _record(data, at)
        except ValueError as e:
            gap = gap or (at, str(e))
            later = BEGINNING.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap:
            yield (gap[0], at, gap[1], *[None] * 7)
            gap = None
        yield (at, end, None, *record)
        at = end
    if gap:
        yield (gap[0], len(data), gap[1], *[None] * 7)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archive files below ``path``, with file and byte positions.

    A file is read by one task, whole; foreign archives of a gigabyte, as they
    are usual, need executors with a few times that memory.
    """
    names = [c.strip().split(" ")[0] for c in RECORDS.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("start", "end", "payload_bytes") else
                             pa.binary() if n == "payload" else pa.string()) for n in names])
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append((file.as_py(), *(row if payloads else (*row[:-1], None))))
                    size += len(row[-1] or b"") if payloads else 0
                    if len(rows) == 10_000 or size > 1 << 25:
                        yield pa.RecordBatch.from_pylist(
                            [dict(zip(names, r)) for r in rows], schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    files = spark.read.format("binaryFile").load(path)
    return files.where("length > 0").select("path", "content").mapInArrow(read, RECORDS)


def gaps(archives: DataFrame) -> DataFrame:
    """The quarantine log of what was read: file, byte range and the check that failed."""
    return archives.where("problem is not null").select("path", "start", "end", "problem")


def page_id(urn: str) -> F.Column:
    """The page id in a record's name column."""
    return F.expr(f"try_cast(regexp_extract({urn}, '^<urn:page:(.+)>$', 1) as bigint)")
