"""Web archives: writing pages as WARC records, and a reader that salvages damaged files.

The writer makes one record per page.  Of pages with equal payloads the one
with the smallest id is stored as a response; the others become revisit
records that name it.  Spark's text writer lays the records into files, as
the blank lines that must end a record serve as its line separator.

The reader walks a file record by record, plain or with each record in a gzip
member of its own.  A record must have a readable header, its full length, the
closing blank lines and, if it names a digest, a payload that fits it.  Where a
check fails, the reader searches for the next version line or gzip member that
passes, goes on from there, and reports the bytes between as a gap.

A null page is an empty payload, a null URL an empty one, and extra columns are
ignored.  Repeated rows of the page that others refer to are responses each.
An empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.tables import keep, new_folder, read

END = b"\r\n\r\n"
VERSION = b"WARC/1."
VERSION_LINE = re.compile(rb"WARC/1\.[^\r\n]*\r\n[^\r\n:]+:")
MEMBER = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORDS_PER_FILE = 20_000
ID_PREFIX = "urn:page:"


def sha1_base32(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1: five hex digits (20 bits) make four base32 digits."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into the new folder ``path``."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        payload.alias("payload"), sha1_base32(payload).alias("digest"))
    repeated = keep(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select(F.col("digest").alias("of"), "first"), "repeated-payloads")
    size = F.octet_length("payload")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      size.cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(answer, F.when(revisit, F.lit("")).otherwise(F.col("payload")))

    def urn(page: Column) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), urn(F.col("first")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    (rows.join(repeated, F.col("digest") == F.col("of"), "left").withColumn("block", block)
     .select(F.concat(header, F.col("block")).alias("value"))
     .write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


@dataclass
class Found:
    """A record, or a gap if ``problem`` is set."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None


class Damaged(ValueError):
    """No valid record starts here."""


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def http_payload(headers: dict[str, str], block: bytes) -> bytes:
    """What follows the HTTP header of an ``application/http`` block; other blocks are payload throughout."""
    if headers.get("content-type", "").startswith("application/http"):
        return block.partition(END)[2]
    return block


def _checked(headers: dict[str, str], block: bytes) -> None:
    named = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and named.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(http_payload(headers, block)).digest()).decode() != named[5:]:
            raise Damaged("payload does not fit its digest")


def _read_plain(source: BinaryIO, at: int) -> Found:
    source.seek(at)
    start = bytearray(source.read(4096))
    if not start.startswith(VERSION):
        raise Damaged("no version line")
    searched = 0
    while start.find(END, searched) < 0 and VERSION_LINE.match(start) and (more := source.read(CHUNK)):
        searched = len(start) - len(END) + 1
        start += more
    lines, end, _ = bytes(start).partition(END)
    headers = _headers(lines)
    size = headers.get("content-length", "")
    if not end or not re.fullmatch(r"[0-9]{1,18}", size):
        raise Damaged("unreadable header")
    source.seek(0, 2)
    first, last = at + len(lines) + len(END), source.tell()
    if first + int(size) + len(END) > last:
        raise Damaged("record is cut off")
    source.seek(first)
    block = source.read(int(size))
    if source.read(len(END)) != END:
        raise Damaged("record has the wrong length")
    _checked(headers, block)
    return Found(at, len(lines) + 2 * len(END) + int(size), headers, block)


def _read_member(source: BinaryIO, at: int) -> Found:
    source.seek(at)
    member, parts, used = zlib.decompressobj(31), [], 0
    try:
        while not member.eof:
            packed = source.read(CHUNK)
            if not packed:
                raise Damaged("gzip member is cut off")
            parts.append(member.decompress(packed))
            used += len(packed) - len(member.unused_data)
            if not parts[0].startswith(VERSION[:len(parts[0])]):
                raise Damaged("gzip member holds no record")
    except zlib.error as error:
        raise Damaged("broken gzip member") from error
    lines, _, rest = b"".join(parts).partition(END)
    headers = _headers(lines)
    if headers.get("content-length") != str(len(rest) - len(END)) or not rest.endswith(END):
        raise Damaged("record has the wrong length")
    _checked(headers, rest[:-len(END)])
    return Found(at, used, headers, rest[:-len(END)])


def _next_start(source: BinaryIO, at: int) -> int | None:
    """First place from ``at`` on where a version line or gzip member may begin."""
    overlap = len(VERSION) - 1
    source.seek(at)
    held = b""
    while more := source.read(CHUNK):
        held += more
        if starts := [i for i in (held.find(VERSION), held.find(MEMBER)) if i >= 0]:
            return at + min(starts)
        at += max(0, len(held) - overlap)
        held = held[-overlap:]
    return None


def read_archive(source: BinaryIO) -> Iterator[Found]:
    """Records and gaps of one archive in file order; together they cover every byte."""
    source.seek(0, 2)
    size, at = source.tell(), 0
    gap: Found | None = None
    while at < size:
        source.seek(at)
        packed = source.read(len(MEMBER)) == MEMBER
        try:
            record = _read_member(source, at) if packed else _read_plain(source, at)
        except Damaged as problem:
            gap = gap or Found(at, 0, problem=str(problem))
            following = _next_start(source, at + 1)
            at = size if following is None else following
            continue
        if gap:
            gap.length = at - gap.offset
            yield gap
            gap = None
        yield record
        at += record.length
    if gap:
        gap.length = size - gap.offset
        yield gap


RECORDS = ("archive string, offset long, length long, record_type string, record_id string, url string, "
           "payload_digest string, payload_bytes long, refers_to string, payload binary, problem string")


def _row(archive: str, found: Found, with_payload: bool) -> tuple:
    if found.problem:
        return archive, found.offset, found.length, None, None, None, None, None, None, None, found.problem
    headers, payload = found.headers, http_payload(found.headers, found.block)
    size = len(payload)
    if headers.get("warc-type") == "revisit":  # the HTTP header still tells the length of what isn't stored again
        told = _headers(b"\r\n" + found.block.partition(END)[0]).get("content-length", "")
        size = int(told) if told.isdecimal() else None
    bare = {name: headers[name].strip("<>") for name in ("warc-record-id", "warc-refers-to") if name in headers}
    return (archive, found.offset, found.length, headers.get("warc-type"), bare.get("warc-record-id"),
            headers.get("warc-target-uri"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            size, bare.get("warc-refers-to"), payload if with_payload else None, None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records under ``path``, and a row with ``problem`` for each gap of bytes that had to be skipped.

    Each file is a task of its own, which reads it in pieces and holds one record at a time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        for archive in (name for batch in batches for name in batch["path"]):
            store, inner = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", archive))
            with store.open_input_file(inner) as source:
                rows, held = [], 0
                for found in read_archive(source):
                    rows.append(_row(archive, found, with_payload))
                    held += len(found.block) if with_payload else 1 << 10
                    if held > CHUNK * 8:
                        yield _frame(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _frame(rows, names)

    # Paths are tiny, so tasks of a number that is not given would be merged into one.
    return files.select("path").repartition(max(1, files.count())).mapInPandas(records, RECORDS)


def undamaged(records: DataFrame) -> DataFrame:
    """``records`` as they are; reading them fails at the first gap."""
    message = F.concat(F.lit("gap in "), "archive", F.lit(" at byte "), F.col("offset").cast("string"), F.lit(": "), "problem")
    return records.where(F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"payload_bytes": "Int64"})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to new archives and read back: what each page's record says of its payload.

    A gap in these archives would be a lost page, so it is an error.
    """
    path = new_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)

    def page(urn: str) -> Column:
        return F.nullif(F.replace(F.col(urn), F.lit(ID_PREFIX), F.lit("")), F.lit("")).cast("bigint")

    return undamaged(read_archives(spark, path, with_payload=False)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
