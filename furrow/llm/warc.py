"""Web pages as WARC archives, read back as a table of bounded chunks.

Archives are gzip files with one member per record.  A page whose payload
occurs on another page is stored as a revisit of that page's record, without
the payload.  Readers never hold a record whole: each yields rows of a record
id, a chunk number and at most ``CHUNK`` bytes, with the length and digest of
the payload up to there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.shared_files import new_file, open_filesystem
from furrow.sources.sinks import new_run_folder, written
from furrow.sources.tables import read_table

CHUNK = 1 << 20
CHUNKS = (
    "page_id long, chunk int, is_last boolean, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, data binary"
)


def payload_digest(sha1) -> str:
    """A SHA-1 state as WARC writes it: upper-case base32."""
    return base64.b32encode(sha1.digest()).decode()


def with_revisits(spark: SparkSession, pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to`` of each page.

    ``refers_to`` is the largest page_id with an equal payload, or NULL for
    that page itself, for unique payloads and for those under ``min_bytes``.
    NULL html is an empty payload.  Rows that repeat a page_id stay rows of
    their own; if they have the largest one, all of them are responses.  Only payloads that occur twice are kept for
    the lookup, in a stored table, so Spark can split a payload that a large
    share of the pages have.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = (
        rows.where(F.octet_length("payload") >= min_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = rows.join(written(spark, repeated, "repeated_payloads"), "sha1", "left")
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> list[str]:
    """Write the rows of ``with_revisits`` as archives under ``folder``, one per task, and return their paths."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, files, path = new_file(folder, ".warc.gz")
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    data = memoryview(payload.as_buffer())
                    digest = hashlib.sha1(data, usedforsecurity=False)
                    head = [
                        "WARC/1.1",
                        f"WARC-Type: {'revisit' if refers_to.is_valid else 'response'}",
                        f"WARC-Record-ID: <urn:page:{page_id}>",
                        f"WARC-Date: {now}",
                        f"WARC-Payload-Digest: sha1:{payload_digest(digest)}",
                    ]
                    if url.is_valid:
                        head.append("WARC-Target-URI: " + "".join(str(url).split()))
                    if refers_to.is_valid:
                        head += [
                            f"WARC-Refers-To: <urn:page:{refers_to}>",
                            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                            f"Payload-Length: {len(data)}",
                        ]
                        block, data = b"", data[:0]
                    else:
                        head.append("Content-Type: application/http; msgtype=response")
                        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                    head.append(f"Content-Length: {len(block) + len(data)}")
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                        member.write("\r\n".join(head).encode() + b"\r\n\r\n" + block)
                        for start in range(0, len(data), CHUNK):
                            member.write(data[start : start + CHUNK])
                        member.write(b"\r\n\r\n")
        yield pa.RecordBatch.from_arrays([pa.array([uri])], ["path"])

    return [row.path for row in records.mapInArrow(write, "path string").collect()]


def read_headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; empty at the end of the archive."""
    headers: dict[str, str] = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def read_record(stream) -> Iterator[tuple]:
    """The chunk rows of the next record, in the columns of ``CHUNKS``."""
    head = read_headers(stream)
    if not head:
        return
    number = lambda name: int(head[name].strip("<>").rpartition(":")[2]) if name in head else None
    page_id, kind, refers_to = number("warc-record-id"), head["warc-type"], number("warc-refers-to")
    left = int(head["content-length"])
    if kind == "revisit":
        stream.read(left)
        digest = head["warc-payload-digest"].partition(":")[2]
        yield page_id, 0, True, kind, refers_to, int(head["payload-length"]), digest, None
    else:
        while line := stream.readline():  # the HTTP headers are no part of the payload
            left -= len(line)
            if line == b"\r\n":
                break
        chunk, length, sha1 = 0, 0, hashlib.sha1(usedforsecurity=False)
        while True:
            data = stream.read(min(left, CHUNK))
            left -= len(data)
            length += len(data)
            sha1.update(data)
            yield page_id, chunk, left == 0, kind, refers_to, length, payload_digest(sha1), data
            if left == 0:
                break
            if not data:
                raise EOFError(f"the record of page {page_id} is cut off")
            chunk += 1
    stream.read(4)


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All records of the archives as chunk rows; a record's last row has the length and digest of its payload."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("chunk", pa.int32()), ("is_last", pa.bool_()), ("record_type", pa.string()),
         ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())]
    )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch[0].to_pylist():
                files, path = open_filesystem(uri)
                with files.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    while stream.peek(1):
                        for row in read_record(stream):
                            rows.append(row)
                            size += len(row[-1] or b"") + 100
                            if size > 4 * CHUNK:
                                yield batch_of(rows)
                                rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    table = spark.createDataFrame([(path,) for path in paths], "path string").repartition(max(1, len(paths)))
    return table.mapInArrow(read, CHUNKS)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, and describe each record as read back."""
    records = with_revisits(spark, read_table(spark, root, "pages"))
    paths = write_archives(records, new_run_folder(spark, "page_archives"))
    last = read_archives(spark, paths).where("is_last")
    return last.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
