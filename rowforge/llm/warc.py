"""Web archives: write pages as gzipped WARC records and read them back record by record.

Every record is one gzip member, so a reader can start at any record and a broken one spoils no other.
Pages with equal payloads of at least :data:`SMALLEST_SHARED` bytes are stored once: the page with the
smallest id is the ``response``, the others are ``revisit`` records that name it.

The reader goes through an archive from front to back.  It feeds the compressed bytes to zlib piece by
piece, frames each record by its ``Content-Length`` and checks the payload's SHA-256 digest, so it holds one
record at a time, however long the archive.

Archives are written to and read from any store that ``pyarrow.fs`` opens; on a cluster that must be a
folder shared by all executors.  An archive appears under its final name only when it is complete, and that
name depends on the partition alone, so a repeated task replaces its own file.

A NULL page body is an empty payload, a NULL url an empty target.  Rows that repeat a page id with the same
payload are written as often as they occur.  Pages with a NULL id get a record id of their own and are read back
with a NULL id.  No other page can name them, so equal payloads that only such pages have are written in full.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.session import run_dir

SMALLEST_SHARED = 100
ARCHIVE_BYTES = 1 << 30  # a new archive is begun beyond this size
READ_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One archived record: its WARC headers, its HTTP headers and the payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _headers(pairs: dict[str, object]) -> bytes:
    return "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in pairs.items()).encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A complete gzip member.  A revisit keeps the HTTP headers of its page, but not the payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8",
                                              "Content-Length": len(payload)}) + b"\r\n"
    block = http if revisit else http + payload
    headers: dict[str, object] = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + _headers(headers) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[bytearray]:
    """The decompressed content of every gzip member, read and unpacked piece by piece."""
    rest = stream.read(READ_BYTES)
    while rest:
        unpacker, content = zlib.decompressobj(wbits=31), bytearray()
        while not unpacker.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            content += unpacker.decompress(rest)
            rest = unpacker.unused_data if unpacker.eof else stream.read(READ_BYTES)
        yield content
        rest = rest or stream.read(READ_BYTES)


def _parse(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if line)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; a wrong length or digest raises ValueError."""
    for content in _members(stream):
        end = content.index(b"\r\n\r\n")
        headers = _parse(content[:end + 2])
        start, length = end + 4, int(headers["Content-Length"])
        if not content.startswith(b"WARC/") or content[start + length:] != b"\r\n\r\n":
            raise ValueError(f"{headers.get('WARC-Record-ID')}: the record's length is wrong")
        block = bytes(content[start:start + length])
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't have its digest")
        yield Record(headers, _parse(head + b"\r\n"), payload)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns their paths and record counts."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    # Written first, so that the join below has an exchange on both sides and a hot payload can be split.
    firsts_path = run_dir(spark, "first-payloads")
    (rows.filter(F.octet_length("html") >= SMALLEST_SHARED).groupBy("digest")
     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
     .write.parquet(firsts_path))
    firsts = spark.read.schema("digest string, first_id long").parquet(firsts_path)
    revisits = rows.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        partition, number, written, stream = TaskContext.get().partitionId(), 0, 0, None
        paths, counts = [], []

        def close() -> None:
            stream.close()
            store.move(draft, paths[-1])

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch.column(i) for i in range(5))):
                if stream is None or written >= archive_bytes:
                    if stream is not None:
                        close()
                    paths.append(f"{root}/pages-{partition:06d}-{number:04d}.warc.gz")
                    counts.append(0)
                    draft = f"{root}/.{uuid.uuid4().hex}.part"
                    stream, number, written = store.open_output_stream(draft, compression=None), number + 1, 0
                record = write_record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(),
                                      refers_to.as_py())
                stream.write(record)
                written += len(record)
                counts[-1] += 1
        if stream is not None:
            close()
        yield pa.record_batch([pa.array(paths, pa.string()), pa.array(counts, pa.int64())], names=["path", "records"])

    listed_path = run_dir(spark, "archive-list")
    (revisits.select("page_id", "url", "html", "digest", "refers_to")
     .mapInArrow(write, "path string, records long").write.parquet(listed_path))
    return spark.read.schema("path string, records long").parquet(listed_path)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed ``archives`` of ``folder``: ids, target, type, digest, length and payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        page = lambda name: (int(name.removeprefix("<urn:page:").removesuffix(">"))
                             if name and name.startswith("<urn:page:") else None)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        yield pa.RecordBatch.from_pylist([{
                            "page_id": page(record.headers["WARC-Record-ID"]),
                            "url": record.headers["WARC-Target-URI"],
                            "record_type": record.headers["WARC-Type"],
                            "refers_to": page(record.headers.get("WARC-Refers-To")),
                            "payload_digest": record.headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload_bytes": int(record.http["Content-Length"]),
                            "payload": None if record.headers["WARC-Type"] == "revisit" else record.payload,
                        }], schema=_RECORD)

    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    folder = run_dir(spark, "archives")
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
