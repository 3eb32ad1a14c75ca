"""Web pages as WARC archives with a two-level capture index.

Pages are written as gzipped records, one member each, so that a record can be read alone.
Of pages with equal content only the first is stored; the others refer to it. The index has
one line for each record, sorted by a key that starts with the reversed host, in compressed
blocks; a sparse directory holds the first key of each block. A look-up bisects the
directory, reads one block by its byte range, bisects its lines, and reads the records' own
ranges.

Archives and index live in a folder that every executor reaches: a plain path, or an address
for which pyarrow has a file system (file, hdfs, s3, gs).
"""

from __future__ import annotations

import bisect
import gzip
import json
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir

#: Contents of fewer bytes are stored again each time.
LEAST_SHARED = 100
BLOCK_LINES = 3000
CAPTURES = "page_id long, key string, file string, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def url_key(url: str | None) -> str:
    """The host's parts from the last to the first, then the path: ``com,example)/news?id=1``.

    The scheme, a port, upper case in the host and the fragment don't matter. A null address
    has the empty key, one that cannot be split is its own key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def warc_record(page_id: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or a revisit that has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # Line ends would end the header field.
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None
        if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of RECORDS; the payload of a revisit is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page, first = (re.search(r"page:(-?\d+)>", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (
        int(page[1]) if page else None,
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        int(first[1]) if first else None,
        size,
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload if fields["WARC-Type"] == "response" else None,
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files; returns where each record lies.

    A null page counts as empty. Of equal contents of at least LEAST_SHARED bytes, the page with
    the smallest id is stored and the others become revisits of it. A page without an id is
    stored, unless a page with one has its content. Repeated rows are written again.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    # Ids and digests alone decide who refers to whom; contents then move once, by digest and
    # id, so that many equal pages do not meet in one task.
    known = pages.select("page_id", "digest", F.length("payload").alias("size")).where(f"size >= {LEAST_SHARED}")
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        known.join(firsts, "digest")
        .where("not (page_id <=> refers_to)")
        .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to")
        .distinct()
    )
    placed = pages.join(
        revisits.hint("merge"), F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"
    )

    def write(batches):
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            at = 0
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    record = gzip.compress(
                        warc_record(row["page_id"], row["url"], row["digest"], row["payload"], row["refers_to"], date), 4
                    )
                    out.write(record)
                    rows.append((row["page_id"], url_key(row["url"]), name, at, len(record)))
                    at += len(record)
                if rows:
                    yield _batch(rows, CAPTURES)

    captures = shared_dir(pages.sparkSession, "captures")
    placed.select("page_id", "url", "digest", "payload", "refers_to").mapInArrow(write, CAPTURES).write.parquet(captures)
    return pages.sparkSession.read.parquet(captures)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.record_batch([pa.array(c, kinds[t]) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> str:
    """Write the captures in order of key as compressed blocks; returns the directory's path.

    The directory is a Parquet table (first_key, file, offset, length), one row a block.
    """

    def write(batches):
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, lines, at, rows = f"{uuid.uuid4().hex}.cdx.gz", [], 0, []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def close_block(own: list[str]) -> None:
                nonlocal at
                block = gzip.compress("\n".join(own).encode())
                out.write(block)
                rows.append((json.loads(own[0])[0], name, at, len(block)))
                at += len(block)

            for batch in batches:
                lines += [json.dumps(list(r.values())) for r in batch.to_pylist()]
                while len(lines) >= block_lines:
                    close_block(lines[:block_lines])
                    lines = lines[block_lines:]
            if lines:
                close_block(lines)
        if rows:
            yield _batch(rows, "first_key string, file string, offset long, length long")

    path = f"{folder}/directory"
    captures.select("key", "file", "offset", "length").repartitionByRange("key", "file", "offset").sortWithinPartitions(
        "key", "file", "offset"
    ).mapInArrow(write, "first_key string, file string, offset long, length long").write.parquet(path)
    return path


def _read_range(store: pafs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return gzip.decompress(file.read_at(length, offset))


def _block_lines(store: pafs.FileSystem, root: str, block: dict) -> list[list]:
    text = _read_range(store, f"{root}/{block['file']}", block["offset"], block["length"]).decode()
    return [json.loads(line) for line in text.split("\n")]


def look_up(folder: str, url: str) -> Iterator[tuple]:
    """The records (fields of RECORDS) of one address, by bisecting directory and block."""
    store, root = pafs.FileSystem.from_uri(folder)
    key = url_key(url)
    directory = ds.dataset(f"{root}/directory", filesystem=store, format="parquet")
    blocks = sorted(directory.to_table().to_pylist(), key=lambda b: b["first_key"].encode())
    first = max(0, bisect.bisect_left(blocks, key.encode(), key=lambda b: b["first_key"].encode()) - 1)
    for block in blocks[first:]:
        if block["first_key"].encode() > key.encode():
            return
        lines = _block_lines(store, root, block)
        at = bisect.bisect_left(lines, key.encode(), key=lambda x: x[0].encode())
        while at < len(lines) and lines[at][0] == key:
            yield parse_record(_read_range(store, f"{root}/{lines[at][1]}", *lines[at][2:]))
            at += 1


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that the index in ``folder`` lists, read by its byte range."""

    def read(batches):
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.to_pylist():
                lines = sorted(_block_lines(store, root, block), key=lambda x: x[1:])
                for low in range(0, len(lines), 200):
                    rows = []
                    name, file = None, None
                    for _, own, offset, length in lines[low : low + 200]:
                        if own != name:
                            name, file = own, store.open_input_file(f"{root}/{own}")
                        rows.append(parse_record(gzip.decompress(file.read_at(length, offset))))
                    yield _batch(rows, RECORDS)

    directory = spark.read.parquet(f"{folder}/directory")
    blocks = max(1, directory.count())
    return directory.repartition(min(blocks, 10_000), "file", "offset").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives with an index, and describe each record as read back."""
    archive = shared_dir(spark, "archive")
    captures = write_archives(spark.read.parquet(os.path.join(folder, "pages.parquet")), archive)
    write_index(captures, archive)
    records = read_archives(spark, archive)
    # The digest of a stored page is that of the bytes read back, not of its header.
    return records.select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
