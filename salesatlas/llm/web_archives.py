"""Web pages in WARC archives, written and read as a table of payload chunks.

A payload is a run of rows with a record identifier and a chunk number, so no
worker ever holds more of it than a few chunks, however long it is. While a
payload streams by, its digest grows with it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import string
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import new_folder, written

#: Bytes of a payload in one row.
CHUNK = 1 << 20
#: Bytes of chunks that a reader hands over at once.
BATCH = 4_000_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """``(id, digest, refers_to)`` of the rows ``(id, size, digest)`` whose payload a larger id has too.

    Payloads under ``least`` bytes never refer to others. The largest ids are
    written before they meet the rows, so that adaptive execution can split a
    payload that a third of all pages have.
    """
    long = written(pages.where(F.col("size") >= least))
    latest = long.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    latest = written(latest.where("n > 1").drop("n"))
    older = F.coalesce(F.col("id") < F.col("refers_to"), F.col("refers_to").isNotNull())
    return written(long.join(latest, ["digest", "size"]).where(older).select("id", "digest", "refers_to").distinct())


def headers(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields).encode() + b"\r\n"


def record_start(page: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """All of a record that comes before its payload. A record that refers to another ends there."""
    name = f"<{RECORD}{'' if page is None else page}>"
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\n" + headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size))
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", name),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe=string.punctuation) if url else name[1:-1]),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(http) + (size if kind == "response" else 0)),
    ]
    if kind == "revisit":
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<{RECORD}{refers_to}>")]
    return b"WARC/1.1\r\n" + headers(*fields) + http


def write_archives(
    pages: DataFrame, folder: str | None = None, least: int = 1000, date: str | None = None, archive_bytes: int = 1 << 28,
    id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
) -> DataFrame:
    """Write a record for every page to gzip-compressed archives; returns ``(path, records)`` of each archive.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id has the payload, and the others are revisits that refer to it.
    Archives have names of their own for each attempt of a task, and only those
    of finished attempts are returned: files that a lost executor leaves behind
    are ignored. ``folder`` is a new folder under ``spark.checkpoint.dir``
    unless it is given, and must be open to all executors. ``date`` is the
    records' time in ISO form, now if left out. A task begins a new archive where
    one has reached ``archive_bytes``.

    A null payload is an empty one. A null url is written as the record's own
    identifier. Rows without an id come before all others and refer to them; if
    no row with their payload has an id, all are responses. Rows equal in id and
    payload are written alike. Without pages there is no archive.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    known = revisits(rows.select("id", "size", "digest"), least)
    known = known.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "refers_to")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    whole = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.ceil(whole / CHUNK) - 1, F.lit(0)).cast("int")
    chunks = rows.join(known, same, "left").select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    data = F.when(whole > 0, F.substr("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    chunks = chunks.select("id", "url", "size", "digest", "refers_to", "chunk", data.alias("data"))

    def saved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        out, path, records, number, packer = None, "", 0, 0, None

        def finished() -> pa.RecordBatch:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], names=["path", "records"])

        for batch in batches:
            columns = (batch.column(c) for c in ("id", "url", "size", "digest", "refers_to", "chunk", "data"))
            for page, url, size, digest, refers_to, chunk, data in zip(*columns, strict=True):
                if chunk.as_py() == 0:
                    if out and out.tell() >= archive_bytes:
                        yield finished()
                        out = None
                    if out:  # a record ends when the next one begins
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    else:
                        store.create_dir(root, recursive=True)
                        path = f"{root}/pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number}.warc.gz"
                        out, records, number = store.open_output_stream(path, compression=None), 0, number + 1
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    start = (x.as_py() for x in (page, url, size, digest, refers_to))
                    out.write(packer.compress(record_start(*start, date)))
                    records += 1
                if data.is_valid:
                    out.write(packer.compress(data.as_buffer()))
        if out:
            yield finished()

    return written(chunks.mapInArrow(saved, "path string, records long"))


def fields_of(file: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """The header fields up to an empty line, by lower-case name, and their length in bytes."""
    fields, length = {}, 0
    while True:
        line = file.readline()
        length += len(line)
        if not line.strip():
            return fields, length
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()


def record_chunks(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive as rows of chunks; see ``read_archives``."""
    while True:
        version = file.readline()
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        warc, _ = fields_of(file)
        left = int(warc["content-length"])
        name, kind = warc["warc-record-id"].strip("<>"), warc["warc-type"]
        declared = warc.get("warc-payload-digest", "").partition(":")[2]
        refers_to = warc.get("warc-refers-to", "").strip("<>") or None
        http: dict[str, str] = {}
        if warc.get("content-type", "").startswith("application/http"):
            left -= len(file.readline())
            http, length = fields_of(file)
            left -= length
        if kind == "revisit":
            yield name, kind, refers_to, 0, None, int(http["content-length"]), base64.b32decode(declared).hex(), True
        else:
            digest, size, chunk = hashlib.sha1(), 0, 0
            while chunk == 0 or left:
                data = file.read(min(left, CHUNK))
                if left and not data:
                    raise ValueError(f"record {name} is cut short")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                if not left and declared and base64.b32decode(declared) != digest.digest():
                    raise ValueError(f"the payload of record {name} doesn't have the digest that its header names")
                yield name, kind, refers_to, chunk, data, size, digest.hexdigest(), not left
                chunk += 1
            left = 0
        file.read(left + 4)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives ``(path)`` as a table of chunks.

    Returns ``(record_id, record_type, refers_to, chunk, data, payload_bytes,
    payload_digest, last)``. ``payload_bytes`` and ``payload_digest`` (SHA-1 in
    hexadecimal digits) cover the payload up to this chunk, so in the row that
    is ``last`` they are those of the whole. A revisit is one row without data
    that tells size and digest of the payload it refers to. A payload that
    doesn't fit its header's digest, and a record that is cut short, fail.
    Each archive is read by one task, a chunk at a time.
    """
    names = ["record_id", "record_type", "refers_to", "chunk", "data", "payload_bytes", "payload_digest", "last"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_stream(inner, compression="gzip") as stream:
                rows, held = [], 0
                for row in record_chunks(io.BufferedReader(stream, CHUNK)):
                    rows.append(row)
                    held += len(row[4] or b"") + 200
                    if held > BATCH:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    paths = archives.select("path")
    paths = paths.repartition(max(1, paths.count()))
    return paths.mapInArrow(
        read, "record_id string, record_type string, refers_to string, chunk int, data binary, "
        "payload_bytes long, payload_digest string, last boolean"
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record that ``read_archives`` returns."""

    def page(column: str):
        return F.substr(column, F.lit(len(RECORD) + 1)).try_cast("long").alias("page_id" if column == "record_id" else column)

    return chunks.where("last").select(page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))
