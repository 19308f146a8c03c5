"""Web archives: WARC records packed in ZIP packages, written and read back through Spark.

A package is a ZIP file with two stored members: the compressed WARC records and an index with the place of
every record. The reader works on any source of byte ranges. It finds the central directory from the end of
the file (with the ZIP64 records where sizes need them), locates the members, reads the index, and fetches
each record by its range; nothing is extracted.

Packages are written with Spark's text writer, one row a file, so they can lie in any store Spark reaches.
That writer ends each row with a newline, which the package declares as its one-byte comment.

Records with equal payloads are stored once: the smallest ``page_id`` keeps a response record, and the others
are revisits that refer to it.

Defined results: a null ``html`` is an empty payload; rows without ``page_id`` are left out, since a record
needs a name; a repeated row is archived as often as it comes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import scratch_path

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdx"

#: Uncompressed payload bytes after which a package is closed.
PACKAGE_BYTES = 16 << 20

_END, _END64, _LOCATOR64, _ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"

Fetch = Callable[[int, int], bytes]


def _header(lines: dict[str, object], first: str = "WARC/1.1") -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines.items()), "", ""]).encode()


def warc_record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the response's HTTP header, which states the payload's length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}, "HTTP/1.1 200 OK")
    body = http + (payload if refers_to is None else b"")
    lines = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": "".join(url.splitlines()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    return _header(lines) + body + b"\r\n\r\n"


def package(records: list[bytes]) -> bytes:
    """A ZIP file of compressed records and their index, without its last byte: a newline comes after it."""
    places, data = [], io.BytesIO()
    for record in records:
        packed = gzip.compress(record, 5, mtime=0)
        places.append(f"{data.tell()} {len(packed)}\n")
        data.write(packed)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.comment = b"\n"
        for name, content in ((RECORDS, data.getvalue()), (INDEX, "".join(places).encode())):
            archive.writestr(zipfile.ZipInfo(name), content)
    return out.getvalue()[:-1]


def members(fetch: Fetch, size: int) -> dict[str, tuple[int, int]]:
    """``{name: (offset, length)}`` of the stored members of a ZIP file of ``size`` bytes."""
    tail_at = max(0, size - 65557 - 20)
    tail = fetch(tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
        (where,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        record = fetch(where, 56)
        if record[:4] != _END64:
            raise ValueError("broken ZIP64 end of central directory")
        count, length, at = struct.unpack("<QQQ", record[32:56])
    directory, found, p = fetch(at, length), {}, 0
    for _ in range(count):
        if directory[p : p + 4] != _ENTRY:
            raise ValueError("broken central directory")
        method, packed, full, name_n, extra_n, note_n, offset = struct.unpack("<10xH8xIIHHH8xI", directory[p : p + 46])
        name = directory[p + 46 : p + 46 + name_n].decode("utf-8")
        extra = directory[p + 46 + name_n : p + 46 + name_n + extra_n]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            extra = extra[4 + n :]
        if method == 0:
            local = struct.unpack("<HH", fetch(offset + 26, 4))
            found[name] = (offset + 30 + sum(local), packed)
        p += 46 + name_n + extra_n + note_n
    return found


def read_records(fetch: Fetch, size: int) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``(WARC header, HTTP header, payload)`` of every record that the package's index names."""
    found = members(fetch, size)
    start, _ = found[RECORDS]
    for line in fetch(*found[INDEX]).splitlines():
        offset, length = map(int, line.split())
        head, _, rest = gzip.decompress(fetch(start + offset, length)).partition(b"\r\n\r\n")
        warc = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
        yield warc, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def _package_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
            payload = (html.as_py() or "").encode()
            held.append(warc_record(page_id.as_py(), url.as_py() or "", payload, refers_to.as_py()))
            size += len(payload)
            if size >= PACKAGE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([package(held)], pa.binary())], names=["content"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([package(held)], pa.binary())], names=["content"])


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_buffer()
            rows = []
            for warc, http, payload in read_records(lambda at, n: data[at : at + n].to_pybytes(), data.size):
                digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                kind = warc["WARC-Type"]
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
                names = [warc.get(k, "")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                rows.append(
                    {
                        "page_id": int(names[0]),
                        "url": warc["WARC-Target-URI"],
                        "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": digest,
                        "record_type": kind,
                        "refers_to": int(names[1]) if names[1] else None,
                        "payload": payload if kind == "response" else None,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes ``pages(page_id, url, html)`` as packages in the new ``folder``.

    Payloads below ``least_bytes`` are never stored as revisits.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").where("page_id IS NOT NULL")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    prints = pages.select("page_id", F.sha2(payload, 256).alias("print"), F.octet_length(payload).alias("n"))
    prints = prints.where(F.col("n") >= least_bytes)
    first = prints.groupBy("print").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    revisits = (
        prints.join(first.where("copies > 1"), "print")
        .where("page_id != refers_to")
        .select("page_id", "print", "refers_to")
        .distinct()
    )
    (
        pages.withColumn("print", F.sha2(payload, 256))
        .join(revisits.hint("merge"), ["page_id", "print"], "left")
        .select("page_id", "url", "html", "refers_to")
        .mapInArrow(_package_batches, "content binary")
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the packages in ``folder``, with their payloads; revisits have none of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        _record_batches,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload binary",
    )


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archives ``pages`` in the session's shared folder and returns the records read back."""
    folder = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, folder, least_bytes)
    return read_archives(pages.sparkSession, folder)
