"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members, one record each, into archive files below a shared folder.
The index sorts captures by reversed-host URL key into compressed blocks; a sparse directory
keeps the first key of every block.  A lookup binary-searches the directory, then the block,
and reads only the bytes of the record.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.common import Staging

LEAST_REVISIT_BYTES = 1000
BLOCK_LINES = 1000
CAPTURE = "key string, page_id long, path string, start long, length long"


def url_key(url: str | None, page_id: int) -> str:
    """Sort key of a capture: host labels reversed, then path and query, then the page's id."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        rest = parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:  # not a URL: kept as it is
        host, rest = "", url or ""
    return f"{host}){rest} {page_id:020d}".replace("\n", "%0A").replace("\t", "%09")


def _record(page_id: int, url: str, payload: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, whose length is that of the whole payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Target-URI: " + " ".join((url or "").split()), f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if original is not None:
        header += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, ids, payload size and digest of a record; for a response both are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    found = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}
    if found["record_type"] == "response":
        return found | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    return found | {"payload": None, "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"][len("sha1:") :]}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of (page_id, url, html) below ``folder``; returns where each capture lies.

    A null html is an empty payload.  Of equal payloads of ``LEAST_REVISIT_BYTES`` or more the
    largest page_id is kept as response, the others refer to it.  The result writes files when
    it runs, so save it once.  A task that is tried again writes new files; only the files that
    the result names count.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    kept = pages.where(large).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("equal")).where("equal > 1")
    pages = pages.join(kept.drop("equal"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, end = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as file:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, original in zip(*(column for column in batch.columns)):
                    page_id, original = page_id.as_py(), original.as_py()
                    record = _record(page_id, url.as_py(), payload.as_py(), digest.as_py(), original if original != page_id else None)
                    member = gzip.compress(record, 6, mtime=0)
                    file.write(member)
                    rows.append((url_key(url.as_py(), page_id), page_id, path, end, len(member)))
                    end += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["key", "page_id", "path", "start", "length"])

    return pages.select("page_id", "url", "payload", "digest", "original").mapInArrow(write, CAPTURE)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write captures, sorted by key, as compressed blocks; returns the block directory
    (first key, path, start, length).  Save the result once, as it writes files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, end, lines, directory = f"{root}/{uuid.uuid4().hex}.cdx.gz", 0, [], []

        def close_block() -> None:
            nonlocal end
            member = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            file.write(member)
            directory.append((lines[0].split("\t")[0], path, end, len(member)))
            end += len(member)
            lines.clear()

        with store.open_output_stream(path, compression=None) as file:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    lines.append("\t".join(map(str, row)))
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
        if directory:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*directory)], ["first", "path", "start", "length"])

    ordered = captures.select("key", "path", "start", "length").repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(write, "first string, path string, start long, length long")


def save_directory(directory: DataFrame, folder: str) -> str:
    """Write the sparse directory, a line per block of ``BLOCK_LINES`` captures, as one sorted file."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/directory.gz", compression="gzip") as file:
        for row in directory.orderBy("first").toLocalIterator():
            file.write(("\t".join(map(str, row)) + "\n").encode())
    return f"{folder}/directory.gz"


@lru_cache(maxsize=2)
def _directory(uri: str) -> tuple[list[str], list[list[str]]]:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path, compression="gzip") as file:
        rows = [line.split("\t") for line in file.read().decode().split("\n") if line]
    return [row[0] for row in rows], rows


def read_captures(requests: DataFrame, directory: str) -> DataFrame:
    """The records of requested captures (page_id, url), one row for each that the index has."""
    found = "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    names = [field.split()[0] for field in found.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [url_key(url, page_id) for page_id, url in zip(*(column.to_pylist() for column in batch.columns))]
            firsts = _directory(directory)[0]
            blocks = [bisect.bisect_right(firsts, key) - 1 for key in keys]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(blocks, pa.int64())], ["key", "block"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, lines, rows, held = -1, [], [], [], 0
        files: dict[str, pa.NativeFile] = {}
        store, _ = fs.FileSystem.from_uri(directory)

        def range_of(path: str, start: str, length: str) -> bytes:
            if path not in files:
                files[path] = store.open_input_file(path)
            return zlib.decompress(files[path].read_at(int(length), int(start)), wbits=31)

        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in zip(names, kinds)], names)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for key, block in zip(*(column.to_pylist() for column in batch.columns)):
                if block < 0:
                    continue
                if block != current:
                    current, lines = block, range_of(*_directory(directory)[1][block][1:]).decode().split("\n")
                    keys = [line.split("\t")[0] for line in lines]
                at = bisect.bisect_left(keys, key)
                while at < len(keys) and keys[at] == key:
                    rows.append(parse_record(range_of(*lines[at].split("\t")[1:])))
                    held += rows[-1]["payload_bytes"]
                    at += 1
                if held > 1 << 24 or len(rows) >= 4096:
                    yield as_batch()
                    rows, held = [], 0
        if rows:
            yield as_batch()
        for file in files.values():
            file.close()

    located = requests.select("page_id", "url").distinct().mapInArrow(find, "key string, block long")
    return located.repartition("block").sortWithinPartitions("block", "key").mapInArrow(read, found)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives with their index below the shared folder, then read every capture back."""
    spark = pages.sparkSession
    staging = Staging(spark, "web-archive")
    captures = staging.save(write_archives(pages, f"{staging.root}/archives"))
    blocks = staging.save(write_index(captures, f"{staging.root}/index"))
    return read_captures(pages, save_directory(blocks, f"{staging.root}/index"))


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and record type of every page as read back from its archive."""
    read = archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
