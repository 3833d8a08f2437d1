"""Web archives (WARC) written from pages and read back as a table of chunks.

Every page becomes a record of a gzip-compressed WARC file, each record its own
gzip member. Pages with the payload of an earlier page are written as revisits
that refer to it. Reading gives a row per record and chunk: a payload of any
size passes through a task a chunk at a time, with the digest of all bytes so
far, so no record is ever held as a whole and the last chunk's row describes
the full payload.

Tasks reach the archive folder through pyarrow's file systems. Each attempt of
a task writes a file of its own, and only files of finished tasks are listed, so
lost executors leave no half-written archives in the table.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
LEAST_REVISIT = 100
_ID = "urn:page:"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_FILES = "path string, records long"
_CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk_no long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def with_record_types(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """page_id, url, html with payload_digest, payload_bytes and refers_to.

    Of pages with one payload of at least `least` bytes, all but the one with
    the smallest page_id refer to that one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    again = pages.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers = F.when(F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(True)), F.col("first_id"))
    return pages.join(again, "payload_digest", "left").withColumn("refers_to", refers).drop("first_id", "n")


def _record(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """Everything of a record before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = lambda key: f"<{_ID}{'' if key is None else key}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to is not None and name(refers_to),
        "WARC-Profile": refers_to is not None and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (size if refers_to is None else 0),
    }
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v), "\r\n"]).encode() + http


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least: int = LEAST_REVISIT) -> DataFrame:
    """Write a WARC file per task to `folder` (a path or URI that all machines share).

    Returns path and records of each file; evaluating it again writes again. A
    missing html is an empty payload. Rows without page_id get a record without
    number. `date` is the capture time noted in every record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, records, file = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if file is None and batch.num_rows:
                store.create_dir(root)
                file = store.open_output_stream(path, compression=None)
            columns = [batch.column(c) for c in ("page_id", "url", "payload_digest", "payload_bytes", "refers_to")]
            payloads = batch.column("html").cast(pa.large_binary())
            for k in range(batch.num_rows):
                packer = zlib.compressobj(6, wbits=31)
                fields = [c[k].as_py() for c in columns]
                file.write(packer.compress(_record(*fields, date)))
                if fields[-1] is None and payloads[k].is_valid:
                    payload = memoryview(payloads[k].as_buffer())
                    for at in range(0, len(payload), CHUNK_BYTES):
                        file.write(packer.compress(payload[at : at + CHUNK_BYTES]))
                file.write(packer.compress(b"\r\n\r\n") + packer.flush())
                records += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["path", "records"])

    return with_record_types(pages, least).mapInArrow(run, _FILES)


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    out = {}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(":")
        out[name.lower()] = value.strip()
    return out


def _number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def record_chunks(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of `_CHUNKS` for every record of an archive, in order."""
    while stream.readline():
        record = _fields(stream)
        left = int(record["content-length"])
        before = stream.tell()
        stream.readline()
        http = _fields(stream)
        left -= stream.tell() - before
        about = _number(record["warc-record-id"]), record.get("warc-target-uri"), record["warc-type"], _number(record.get("warc-refers-to"))
        if record["warc-type"] == "revisit":
            yield *about, 0, None, int(http["content-length"]), record["warc-payload-digest"].partition(":")[2], True
        else:
            digest, size, number = hashlib.sha256(), 0, 0
            while left or not number:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError("an archive ends within a record")
                left -= len(data)
                size += len(data)
                digest.update(data)
                yield *about, number, data, size, digest.hexdigest(), not left
                number += 1
        stream.read(4)


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives that `write_archives` listed.

    A row per record and chunk: page_id, url, record_type, refers_to, chunk_no
    from 0, data, then payload_bytes and payload_digest (SHA-256) of the payload
    up to this chunk, and whether it is the last. Revisits have one row without
    data that describes the payload they refer to.
    """
    names = [c.split()[0] for c in _CHUNKS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(c.split()[0], types[c.split()[1]]) for c in _CHUNKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream, chunk_bytes):
                        rows.append(row)
                        held += 200 + len(row[5] or b"")
                        if held > 4 * chunk_bytes:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], names)

    # The list is tiny, so without a number all archives would be read by one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInArrow(run, _CHUNKS)
