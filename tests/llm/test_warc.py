from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from formshift.llm.tables import new_folder
from formshift.llm.warc import archive_pages, read_archive, read_archives, undamaged, write_archives


def record(payload: bytes, name: str = "a") -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


def names(data: bytes) -> list[str | None]:
    found = list(read_archive(io.BytesIO(data)))
    at = 0
    for f in found:  # records and gaps cover every byte
        assert f.offset == at
        at += f.length
    assert at == len(data)
    return [None if f.problem else f.headers["warc-record-id"][5:-1] for f in found]


PARTS = [record(b"one", "1"), record(b"two WARC/1.1\r\n\r\n inside", "2"), record(b"", "3"), record(b"x" * 3_000_000, "4")]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_and_salvages(pack):
    one, two, three, four = map(pack, PARTS)
    assert names(one + two + three + four) == ["1", "2", "3", "4"]
    assert names(b"") == []
    assert names(b"not an archive") == [None]
    assert names(one + two[:-20] + three) == ["1", None, "3"]            # cut off
    broken = bytearray(two)
    broken[-12] ^= 1                                                      # a changed payload or checksum
    assert names(one + bytes(broken) + three) == ["1", None, "3"]
    assert names(b"junk" + one + b"\0" * 2_000_000 + four + three[:9]) == [None, "1", None, "4", None]


def test_plain_and_packed_records_in_one_file():
    assert names(PARTS[0] + gzip.compress(PARTS[1]) + PARTS[2]) == ["1", "2", "3"]


def test_pages_come_back(spark):
    pages = [(3, "http://a/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/\r\nX: y", None), (4, "u", ""),
             (5, "u", "WARC/1.1\r\n\r\nWARC/1.1\r\n"), (None, "n", "no id"), (6, "u", "z" * 2_000_000), (7, "u", "solo")]
    path = new_folder(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS first"), path)
    found = read_archives(spark, path).collect()
    assert all(r.problem is None for r in found)
    texts = {i: (t or "").encode() for i, _, t in pages}
    refers = {3: "urn:page:1", 4: "urn:page:2"}
    for r in found:
        i = int(r.record_id[9:]) if r.record_id[9:] else None
        text = texts.pop(i)
        assert (r.payload_bytes, r.payload_digest) == (len(text), base64.b32encode(hashlib.sha1(text).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", refers[i]) if i in refers else ("response", None))
        assert bytes(r.payload) == (b"" if i in refers else text)
    assert not texts


def test_page_with_a_very_long_url(spark, tmp_path):
    pages = [(1, "http://a/" + "x" * 2_500_000, "one"), (2, "http://b/", "two")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(r.page_id for r in archive_pages(spark, str(tmp_path)).collect()) == [1, 2]


def test_gaps_are_errors_where_none_may_be(spark, tmp_path):
    (tmp_path / "whole.warc").write_bytes(PARTS[0] + PARTS[1])
    assert undamaged(read_archives(spark, str(tmp_path))).count() == 2
    (tmp_path / "cut.warc").write_bytes(PARTS[0] + PARTS[1][:-20])  # made up for the test: a record without its end
    with pytest.raises(Exception, match="gap in .*cut.warc at byte"):
        undamaged(read_archives(spark, str(tmp_path))).count()


def test_archives_are_read_side_by_side(spark, tmp_path):
    for i in range(12):
        (tmp_path / f"{i}.warc").write_bytes(record(b"page", str(i)))
    records = read_archives(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    assert records.select("archive").distinct().count() == 12
    assert records.select("task").distinct().count() > 6


def test_no_pages(spark):
    path = new_folder(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
