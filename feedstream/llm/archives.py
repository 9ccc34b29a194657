"""Write pages to WARC archives and read archives of any size back in parallel.

Each record is a gzip member of its own, so a reader can start anywhere: a task looks for the
bytes that open a member in its range of a file, takes those that decode to a record, and reads
every record that starts in the range to its end. Of records with equal payloads, one holds the
payload and the others refer to it.

Archives lie in any store that `pyarrow.fs` can open from every executor.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream import paths
from feedstream.llm.tables import broadcast_if_small, saved

#: How a gzip member opens: two magic bytes and the one known compression method.
MAGIC = b"\x1f\x8b\x08"
#: Bytes of a file that one task looks for records in.
RANGE_BYTES = 64_000_000
_BATCH_BYTES = 8_000_000
_CONTROL = re.compile(r"[\x00-\x20\x7f<>]")

RECORD = "path string, offset bigint, record_type string, record_id string, uri string, date string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def with_revisits(pages: DataFrame, least_bytes: int = 0, *, id: str = "record_id") -> DataFrame:
    """Add `refers_to`: the page that a page's payload is left to, or null if it keeps its own.

    Of the pages (`id`, payload, any others) with equal payloads of at least `least_bytes`,
    the one with the greatest `id` keeps it. Null payloads count as empty ones. Pages without
    an id keep theirs.
    """
    body = F.coalesce("payload", F.lit(b""))
    large = (F.octet_length(body) >= least_bytes) & F.col(id).isNotNull()
    digests = pages.select(id, F.when(large, F.sha2(body, 256)).alias("_body")).where("_body is not null")
    latest = digests.groupBy("_body").agg(F.max(id).alias("_latest"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    marked = pages.withColumn("_body", F.when(large, F.sha2(body, 256)))
    joined = marked.join(broadcast_if_small(saved(latest, "repeated-payloads")), "_body", "left")
    return joined.select(*pages.columns, F.when(F.col("_latest") != F.col(id), F.col("_latest")).alias("refers_to"))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _printable(value: str) -> str:
    """A header value without the characters that would end it, as in URLs."""
    return _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", value)


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the headers of the response alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_printable(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _printable(uri) if uri else None,
        "WARC-Refers-To": f"<{_printable(refers_to)}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in head.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, *, date: datetime | None = None) -> None:
    """Write a record for each page (record_id, uri, payload, refers_to) to a new folder.

    Every task writes one archive. It gets its name when it is whole, and a task that runs again
    replaces it, so lost executors leave no part of an archive and no record twice. A null
    payload is an empty one; a page without a record_id gets one made from its payload.
    """
    spark = pages.sparkSession
    if paths.exists(spark, folder):
        raise ValueError(f"{folder} exists already; write archives into a new folder")
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = _store(folder)
        name, out, n = f"part-{task.partitionId():06}.warc.gz", None, 0
        unfinished = f"{root}/_{name}.{task.taskAttemptId()}"
        for batch in batches:
            for i, uri, payload, refers_to in zip(*(batch.column(c).to_pylist() for c in ("record_id", "uri", "payload", "refers_to")), strict=True):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(unfinished, compression=None)
                payload = payload or b""
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
                made = record(i or f"urn:sha1:{payload_digest(payload)}", uri, payload, refers_to, when)
                out.write(squeeze.compress(made) + squeeze.flush())
                n += 1
        if out:
            out.close()
            store.move(unfinished, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"records": [n]})

    rows = pages.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    rows.mapInArrow(write, "records bigint").write.format("noop").mode("overwrite").save()
    paths.write_small_text(spark, f"{folder}/_SUCCESS", "")


def _member(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at a place, and where the member ends; None if there is none."""
    file.seek(at)
    inflate, parts, size = zlib.decompressobj(31), [], 0
    try:
        while not inflate.eof:
            data = file.read(16_384)
            if not data:
                return None  # cut off
            at += len(data)
            parts.append(inflate.decompress(data))
            size += len(parts[-1])
            if len(parts) == 1 and size >= 5 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    found = b"".join(parts)
    return (found, at - len(inflate.unused_data)) if found.startswith(b"WARC/") else None


def records_in(file: io.BufferedReader, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """(place, record) of every record that starts in a range of an archive."""
    at = start
    while at < stop:
        file.seek(at)
        data = file.read(min(1_000_000, stop - at) + len(MAGIC) - 1)
        if len(data) < len(MAGIC):
            return  # the end of the file
        found, look = None, data.find(MAGIC)
        while look >= 0 and not (found := _member(file, at + look)):
            look = data.find(MAGIC, look + 1)
        if not found:
            at += len(data) - len(MAGIC) + 1
            continue
        place = at + look
        # Records follow each other, so the next one needs no search.
        while found:
            yield place, found[0]
            at = place = found[1]
            found = _member(file, at) if at < stop else None


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(data: bytes) -> dict:
    """The fields of `RECORD` that a record tells. The payload of an HTTP record is what follows
    the HTTP headers; a revisit has the size and digest of a payload, but not the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    size = warc.get("content-length", "")
    block = rest[: int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    kind, payload, length = warc.get("warc-type"), block, ""
    if warc.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = _headers(http).get("content-length", "")
    revisit = kind == "revisit"
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return {
        "record_type": kind, "record_id": bare("warc-record-id"), "uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"), "refers_to": bare("warc-refers-to"),
        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": (int(length) if length.isdecimal() else None) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str, *, range_bytes: int | None = None) -> DataFrame:
    """The records of all `.warc.gz` files in a folder, with the columns of `RECORD`.

    Large files are read by many tasks, each taking the records that start in its range.
    Damaged records, and one that is cut off at the end of a file, are left out; reading goes on
    behind them. A record that itself holds an archive, stored without compression, can be
    mistaken for its records where a range starts inside it. A record is held in memory whole.
    """
    step = range_bytes or RANGE_BYTES
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long")))
    ranges = saved(files.select("path", starts.alias("start")), "ranges")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, place = _store(path)
                with io.BufferedReader(store.open_input_file(place), 1_000_000) as file:
                    for offset, data in records_in(file, start, start + step):
                        rows.append({"path": path, "offset": offset, **parse_record(data)})
                        size += len(data)
                        if size > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD)


_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in RECORD.split(", "))])
