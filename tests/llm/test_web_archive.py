"""Web archives: what was written is read back, whatever wrote the ZIP file."""

import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docpool.llm import web_archive as W

LONG = "<p>" + "sträße " * 40
PAGES = [(5, "http://a.example/1", LONG), (3, "http://a.example/2\r\nX: y", LONG), (9, None, LONG), (1, "u", None), (2, "u", ""),
         (4, "u", "short"), (6, "u", "short"), (7, "u", "z" * 300_000), (3, "again", LONG), (None, "no id", LONG),
         (8, "u", "\r\n\r\nWARC/1.1\r\n" * 9)]


def test_pages_come_back_and_equal_ones_are_stored_once(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, _size int").repartition(3)
    archives = W.write_archives(pages, f"{tmp_path}/a", archive_bytes=500)
    assert archives.count() > 3 and archives.agg(F.sum("records")).first()[0] == len(PAGES)
    records = W.read_archives(archives, split_bytes=300).withColumn("id", W.row_id(F.col("record_id")).cast("long"))
    got = {(r.id, r.url): r for r in records.collect()}
    assert len(got) == len(PAGES)
    for page, url, html in PAGES:
        body = (html or "").encode()
        row = got[page, (url or "").replace("\r\n", "%0D%0A").replace(" ", "%20")]
        repeat = body == LONG.encode() and page is not None and page > 3
        assert (row.record_type, row.refers_to) == (("revisit", "urn:row:3") if repeat else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.payload == (None if repeat else body)


def test_a_folder_of_archives_and_an_empty_table(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    W.write_archives(pages, str(tmp_path / "b"))
    found = W.archive_files(spark, str(tmp_path / "b"))
    assert W.read_archives(found, payloads=False).count() == len(PAGES)
    assert W.read_archives(W.write_archives(pages.limit(0), str(tmp_path / "c"))).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_archives_without_an_index(spark, tmp_path, packed):
    """Made-up records in a ZIP file with a comment, other members and no index."""
    record = W._record("response", "1", "u", "2025-01-01T00:00:00Z", "", 4, None, b"page")
    data = b"".join(gzip.compress(r) if packed else r for r in (record, record))
    with zipfile.ZipFile(tmp_path / "x.wacz", "w") as file:
        file.comment = b"PK\x05\x06 is also the end record's mark"
        file.writestr("datapackage.json", "{}" * 50, zipfile.ZIP_DEFLATED)
        file.writestr("archive/x.warc" + ".gz" * packed, data)
    rows = W.read_archives(W.archive_files(spark, str(tmp_path))).collect()
    assert [r.payload for r in rows] == [b"page"] * 2


def test_the_directory_of_a_zip64_file():
    """ZIP64 fields are written for every member that is opened with them, however small."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        for i in range(66_000):  # more members than the old end record can count
            file.writestr(f"m{i}", str(i))
    members = W.zip_members(pa.BufferReader(buffer.getvalue()))
    assert len(members) == 66_000
    for i in (0, 65_999):
        start, size, method = members[f"m{i}"]
        assert (buffer.getvalue()[start:start + size], method) == (str(i).encode(), 0)
    extra = b"\x99\x00\x02\x00ab" + b"\x01\x00\x10\x00" + (5 << 32).to_bytes(8, "little") + (6 << 32).to_bytes(8, "little")
    assert W._zip64_values(extra, 2) == [5 << 32, 6 << 32]
    with pytest.raises(ValueError):
        W.zip_members(pa.BufferReader(b"not an archive"))
