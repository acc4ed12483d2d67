"""Web archives: WARC records packed into ZIP files, written and read by Spark tasks.

An archive is a ZIP file with the layout of a packaged web archive: one stored
(uncompressed) WARC member, in which every record is a gzip member of its own,
and an index that gives each record's place. Readers parse the ZIP directory,
cut the WARC member at record boundaries and fetch only such ranges, so one large
archive is read by many tasks and nothing is ever unpacked to disk.

Tasks reach the files through ``pyarrow.fs``, by the URI of any store that it
knows. Every write attempt makes files of its own; only those named in the
returned table belong to the result, so a repeated task does no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import urllib.parse
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpool.llm.rows import stored, texts, unused
from docpool.runtime import join_lookup

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
ID_PREFIX = "urn:row:"
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 8 << 20
MIN_REPEAT_BYTES = 100
_ENTRY_BYTES = 120  # of one repeated payload in a broadcast table, at most


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), urllib.parse.unquote(urllib.parse.urlsplit(path).path)
    return fs.FileSystem.from_uri(path)


# --- writing ------------------------------------------------------------------


def _header_text(value: str) -> str:
    """``value`` without characters that would end a header line."""
    return "".join(urllib.parse.quote(c) if c <= " " or c == "\x7f" else c for c in value)


def _record(kind: str, row_id: str, url: str, date: str, digest: str, size: int, refers_to: str | None,
            payload: bytes) -> bytes:
    """One WARC record; a revisit holds the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{ID_PREFIX}{row_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_text(url)}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if kind == "revisit":
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Archive:
    """A ZIP file that grows record by record; only its index is held in memory."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, inner = _filesystem(self.path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, record: bytes, url: str, date: str) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.member.write(data)
        place = json.dumps({"offset": self.size, "length": len(data), "filename": WARC_MEMBER.rpartition("/")[2]})
        self.index.append(f"{_header_text(url) or '-'} {''.join(c for c in date if c.isdigit())} {place}\n")
        self.size += len(data)

    def close(self) -> tuple[str, int, int]:
        self.member.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX_MEMBER), "".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index), self.size


def _with_first_ids(pages: DataFrame, page_id: str, html: str, min_bytes: int, names: dict[str, str]) -> DataFrame:
    """Each page with its payload's size and digest, and the smallest id that has the same payload.

    Only payloads that repeat are looked up. Their table is broadcast if it
    is small; otherwise the pages are shuffled, and a payload that a third of
    them share is split by adaptive execution.
    """
    body = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    known = pages.select("*", F.octet_length(body).cast("long").alias(names["size"]),
                         F.sha2(body.cast("binary"), 256).alias(names["digest"]))
    repeated = (
        known.where(F.col(names["size"]) >= min_bytes)
        .groupBy(names["digest"])
        .agg(F.min(f"`{page_id}`").alias(names["first"]), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").drop("_n")
    )
    repeated = stored(repeated, "repeated-payloads")
    return join_lookup(known, repeated, names["digest"], "left", repeated.count() * _ENTRY_BYTES)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_repeat_bytes: int = MIN_REPEAT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a WARC record below ``folder``; returns the archives: ``path, records, bytes``.

    Of pages with equal payloads of ``min_repeat_bytes`` or more, the one with
    the smallest id is a response and the others revisit it. All rows that
    repeat the smallest id are responses, and so are rows without an id, which
    nothing refers to. A null ``html`` is an empty payload, a null ``url`` an empty
    address. Without rows there are no archives.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = {n: unused(pages, f"_{n}") for n in ("size", "digest", "first")}
    marked = _with_first_ids(pages, page_id, html, min_repeat_bytes, names)
    key, first = F.col(f"`{page_id}`"), F.col(names["first"])
    rows = marked.select(
        F.coalesce(key.cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"),
        F.col(f"`{html}`").alias("html"), F.col(names["size"]).alias("size"), F.col(names["digest"]).alias("digest"),
        F.when(key > first, first.cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive = [], None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("id", "url", "size", "digest", "refers_to")]
            for row_id, address, size, digest, other, payload in zip(*columns, texts(batch, "html"), strict=True):
                archive = archive or _Archive(folder)
                kind = "response" if other is None else "revisit"
                archive.add(_record(kind, urllib.parse.quote(row_id), address, date, digest, size,
                                    other and urllib.parse.quote(other), payload), address, date)
                if archive.size >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("path", "records", "bytes"), a)) for a in done],
            schema=pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


# --- the ZIP directory ----------------------------------------------------------


def _zip64_values(extra: bytes, wanted: int) -> list[int]:
    """The first ``wanted`` 8-byte numbers of the ZIP64 field among the extra fields."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return list(struct.unpack_from(f"<{wanted}Q", extra, at + 4))
        at += 4 + size
    raise ValueError("a ZIP entry lacks its ZIP64 sizes")


def zip_members(file) -> dict[str, tuple[int, int, int]]:
    """Name to (start of the data, packed size, method) of each member, read from the ZIP directory alone."""
    size = file.size()

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        kind, _, at, _ = struct.unpack("<4sIQI", read(tail_at + end - 20, 20))
        if kind != b"PK\x06\x07":
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack_from("<QQQ", read(at, 56), 32)
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        large = [v == 0xFFFFFFFF for v in (whole, packed, offset)]
        if any(large):
            values = iter(_zip64_values(directory[at + 46 + names:at + 46 + names + extras], sum(large)))
            whole, packed, offset = (next(values) if big else v for big, v in zip(large, (whole, packed, offset)))
        own = struct.unpack_from("<HH", read(offset, 30), 26)
        found[name] = (offset + 30 + sum(own), packed, method)
        at += 46 + names + extras + comments
    return found


# --- reading --------------------------------------------------------------------


class _Range(io.RawIOBase):
    """A stretch of a file as a stream."""

    def __init__(self, file, start: int, stop: int):
        self.file, self.at, self.stop = file, start, stop

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        self.file.seek(self.at)
        data = self.file.read(min(len(target), self.stop - self.at))
        target[:len(data)] = data
        self.at += len(data)
        return len(data)


def _stream(file, start: int, stop: int, packed: bool):
    plain = io.BufferedReader(_Range(file, start, stop), 1 << 20)
    return gzip.GzipFile(fileobj=plain) if packed else plain


def _record_offsets(file, members: dict, warc: str) -> list[int]:
    """Where the records of a WARC member start, as far as the archive's indexes tell."""
    found = set()
    for name, (start, size, method) in members.items():
        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")) and method == 0:
            for line in _stream(file, start, start + size, name.endswith(".gz")):
                place = line[line.find(b"{"):] if b"{" in line else b""
                entry = json.loads(place) if place else {}
                if entry.get("filename") == warc.rpartition("/")[2]:
                    found.add(int(entry["offset"]))
    return sorted(found)


def _splits(path: str, split_bytes: int) -> Iterator[tuple[str, int, int, bool]]:
    """Ranges of about ``split_bytes`` that begin and end with a record."""
    store, inner = _filesystem(path)
    with store.open_input_file(inner) as file:
        members = zip_members(file)
        for name, (start, size, method) in members.items():
            if not name.endswith((".warc", ".warc.gz")):
                continue
            if method != 0:
                raise ValueError(f"{name} in {path} is compressed by ZIP, so no range of it can be read")
            begin = 0
            for offset in [*_record_offsets(file, members, name), size]:
                if offset - begin >= split_bytes or offset == size > begin:
                    yield path, start + begin, start + offset, name.endswith(".gz")
                    begin = offset


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each WARC record of a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _page(headers: dict[str, str], block: bytes) -> dict:
    """A response's or revisit's row; the digest of a response is that of the payload as it was read."""
    http, _, payload = block.partition(b"\r\n\r\n")
    row = {
        "record_id": headers.get("warc-record-id", "").strip("<>"), "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
    }
    if row["record_type"] == "revisit":
        sizes = [v for n, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if n.lower() == b"content-length"]
        return row | {"payload_bytes": int(sizes[0]) if sizes else None, "payload": None,
                      "payload_digest": headers.get("warc-payload-digest", "").rpartition(":")[2] or None}
    return row | {"payload_bytes": len(payload), "payload": payload, "payload_digest": hashlib.sha256(payload).hexdigest()}


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary())])
_BATCH_BYTES = 16 << 20


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The packaged archives below ``folder``: ``path``. Only names are read, not the files."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.wacz")
    return found.load(folder).select("path")


def read_archives(archives: DataFrame, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The page records of the archives in column ``path``, one row for each response or revisit.

    Columns: ``record_id, record_type, url, refers_to, payload_bytes,
    payload_digest`` (lower-case hexadecimal SHA-256) and, unless ``payloads``
    is false, ``payload``, which is null in a revisit. An archive without an index is
    read by one task. An archive that the table names twice gives its rows twice.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"path": pa.string(), "start": pa.int64(), "stop": pa.int64(), "packed": pa.bool_()}
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = [dict(zip(kinds, s)) for s in _splits(path, split_bytes)]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(kinds.items())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = RECORD if payloads else pa.schema([f for f in RECORD if f.name != "payload"])
        rows, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                store, inner = _filesystem(split["path"])
                with store.open_input_file(inner) as file:
                    for headers, block in _records(_stream(file, split["start"], split["stop"], split["packed"])):
                        if headers.get("warc-type") not in ("response", "revisit"):
                            continue
                        row = _page(headers, block)
                        size += 500 + (len(block) if payloads else 0)
                        rows.append({f.name: row[f.name] for f in schema})
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    splits = stored(archives.select("path").mapInArrow(find, "path string, start long, stop long, packed boolean"),
                    "archive-ranges")
    columns = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
               "payload_digest string" + (", payload binary" if payloads else ""))
    return splits.repartition(max(1, splits.count())).mapInArrow(read, columns)


def row_id(record_id):
    """The id of the row that a record was written from; null where it had none."""
    text = F.when(record_id.startswith(ID_PREFIX), F.substring(record_id, len(ID_PREFIX) + 1, 1 << 20))
    return F.url_decode(F.when(text != "", text))
