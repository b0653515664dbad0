"""Web archives: pages written as WARC records and read back one gzip member at a time.

Every record is a gzip member of its own, so an archive can be read from its start with
memory for one record: members are unpacked step by step, records framed by their
Content-Length and checked against the digests in their headers.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.folders import open_folder
from wardstat.llm.tables import read_table
from wardstat.session import work_folder

BREAK = b"\r\n\r\n"
#: Bytes read from an archive at a time, and bytes after which a writer starts the next archive.
STEP, ARCHIVE_BYTES = 1 << 18, 1 << 30
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT = 100
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the page holding it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + BREAK
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)])
    return head.encode() + BREAK + block + BREAK


def read_members(archive: BinaryIO) -> Iterator[bytes]:
    """The unpacked content of each gzip member; a member that breaks off is an error."""
    left = archive.read(STEP)
    while left:
        unpack, parts = zlib.decompressobj(zlib.MAX_WBITS | 16), []
        while not unpack.eof:
            if not left:
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(left))
            left = unpack.unused_data if unpack.eof else archive.read(STEP)
        left = left or archive.read(STEP)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _check(digest: str, content: bytes) -> None:
    kind, _, value = digest.partition(":")
    if hashlib.new(kind, content).hexdigest() != value:
        raise ValueError(f"a record's content does not have the digest {digest}")


def parse_record(member: bytes) -> dict:
    """The fields of `RECORD` from one record, with its length and digests verified."""
    head, _, rest = member.partition(BREAK)
    warc = _fields(head)
    length = int(warc["content-length"])
    block = rest[:length]
    if rest[length:] != BREAK or len(block) != length:
        raise ValueError("a record is not as long as its Content-Length says")
    _check(warc["warc-block-digest"], block)
    http, _, payload = block.partition(BREAK)
    whole = warc["warc-type"] == "response"
    if whole:
        _check(warc["warc-payload-digest"], payload)
    number = lambda name: int(n) if (n := warc.get(name, "").strip("<>").rpartition(":")[2]) else None
    return {
        "page_id": number("warc-record-id"), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
        "refers_to": number("warc-refers-to"), "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": warc["warc-payload-digest"].partition(":")[2], "payload": payload if whole else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write `pages` (page_id, url, html) as archives in `folder`; returns their (archive, records).

    The payload is the html in UTF-8, a null html an empty one. Of pages with equal payloads
    of at least 100 bytes the smallest page_id is stored and the others refer to it. Pages
    with a null page_id are always stored and never referred to; rows that repeat a page_id
    with its payload are stored as often as they occur. Other columns are left out. A page
    copied very often only makes one key of a join hot, which adaptive execution splits.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        out, name, written, records = None, "", 0, 0
        done = lambda: pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([records], pa.int64())})
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    name, written, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(posixpath.join(root, name), compression=None)
                member = gzip.compress(warc_record(*(v.as_py() for v in row), date), 6, mtime=0)
                out.write(member)
                written, records = written + len(member), records + 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        hashed.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    rows = hashed.join(repeated, "digest", "left").withColumn("refers_to", refers_to)
    rows.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the named `archives` (archive) in `folder`, as `RECORD`; a damaged one is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(posixpath.join(root, name), compression=None) as archive:
                    for member in read_members(archive):
                        rows.append(parse_record(member))
                        held += len(member)
                        if held > STEP * 32:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    each = archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "archive")
    return each.mapInArrow(read, RECORD)


SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages and list the records read back: size, digest, type and page referred to."""
    folder = work_folder(spark, "archives")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
