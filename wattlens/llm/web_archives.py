"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damaged files.

The reader checks every record: the gzip member must end with its checksum,
the block must have its stated length, and a payload must match its digest.
After a failed check it searches for the next gzip member or version line
that begins a valid record and reports the bytes between as quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm import shared_files
from wattlens.llm.text_batches import slices
from wattlens.session import job_folder, table_path

#: Compressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_END = re.compile(rb"\r\n\r\n")
_MEMBER_STEP = 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": name(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return zlib.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", level=5, wbits=31)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _plain_record(data: memoryview, at: int) -> tuple[dict, int] | str:
    """The record that begins at ``at`` and where it ends, or what is wrong with it."""
    if not _START.match(data, at):
        return "no record begins here"
    end = _HEADER_END.search(data, at)
    if not end:
        return "header does not end"
    fields = _fields(bytes(data[at:end.start()]))
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    stop = end.end() + int(fields["content-length"])
    if bytes(data[stop:stop + 4]) != b"\r\n\r\n":
        return "block is not as long as stated"
    block = data[end.end():stop]
    http = _HEADER_END.search(block)
    payload = block[http.end():] if http and "http" in fields.get("content-type", "") else block
    size, digest = len(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") == "revisit":
        size = int(_fields(bytes(block[:http.start()])).get("content-length", 0)) if http else None
    elif digest and digest != payload_digest(payload):
        return "payload does not match its digest"
    return fields | {"payload_bytes": size, "digest": digest, "payload": payload}, stop + 4


def _member(data: memoryview, at: int) -> tuple[bytes, int] | str:
    """The content of the gzip member that begins at ``at`` and where it ends, or what is wrong with it."""
    unpack, parts, end = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpack.eof:
            if end >= len(data):
                return "compressed record is cut short"
            parts.append(unpack.decompress(data[end:end + _MEMBER_STEP]))
            end = min(end + _MEMBER_STEP, len(data))
    except zlib.error:
        return "compressed record is damaged"
    return b"".join(parts), end - len(unpack.unused_data)


def salvage(data: memoryview) -> Iterator[dict]:
    """All valid records of an archive, compressed or plain, in order, with their ``start`` and ``end``.

    Bytes that belong to none come as dicts with ``problem``, the first check that failed there.
    """
    at, lost, problem = 0, None, ""
    while at < len(data):
        found: tuple | str = _plain_record(data, at) if bytes(data[at:at + 2]) != b"\x1f\x8b" else _member(data, at)
        if isinstance(found, tuple) and isinstance(found[0], bytes):
            content, end = found
            found = _plain_record(memoryview(content), 0)
            found = found if isinstance(found, str) else (found[0], end)
        if isinstance(found, str):
            if lost is None:
                lost, problem = at, found
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield {"start": lost, "end": at, "problem": problem}
            lost = None
        yield found[0] | {"start": at, "end": found[1]}
        at = found[1]
    if lost is not None:
        yield {"start": lost, "end": len(data), "problem": problem}


def write_archives(pages: DataFrame, folder: str) -> list[str]:
    """Write one record per row of ``page_id``, ``url`` and ``html``; returns the archives' names.

    Of the pages with equal payloads the one with the largest id is stored in
    full as a response and the others as revisits of it.  A null payload is
    empty; rows that repeat the largest id are responses too, and so are
    pages without an id unless a page with one has their payload.
    """
    shared_files.make_folder(folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    kept = rows.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(kept.drop("n"), "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"  # an attempt that fails leaves a file nobody lists
                    out = shared_files.open_for_write(f"{folder}/{name}")
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                out.write(format_record(row["page_id"], row["url"], row["html"].encode("utf-8", "replace"), digest, row["refers_to"], date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"name": name}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"name": name}])

    return [r["name"] for r in rows.mapInArrow(write, "name string").collect()]


_RECORD = "archive string, start long, end long, problem string, record_type string, record_id string, uri string, " \
          "payload_bytes long, payload_digest string, refers_to string"


def read_archives(spark: SparkSession, folder: str, names: list[str], with_payload: bool = False) -> DataFrame:
    """Every record of the archives, one archive per task, with its place in the file.

    Rows with a ``problem`` are the log of quarantined byte ranges; they have
    no other field than their place.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (names[i] for batch in batches for i in batch.column("id").to_pylist()):
            rows, size = [], 0
            for r in salvage(memoryview(shared_files.read_buffer(f"{folder}/{name}"))):
                rows.append((name, r["start"], r["end"], r.get("problem"), r.get("warc-type"), r.get("warc-record-id"),
                             r.get("warc-target-uri"), r.get("payload_bytes"), r.get("digest"), r.get("warc-refers-to"),
                             *([bytes(r.get("payload", b""))] if with_payload else [])))
                size += 500 + (len(rows[-1][-1]) if with_payload else 0)
                if size > 4_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    schema = spark.createDataFrame([], _RECORD + ", payload binary" * with_payload).schema
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    columns, types = schema.names, [kinds[f.dataType.simpleString()] for f in schema]
    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(read, schema)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    folder = job_folder(spark, "archives")
    names = write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder, names).where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
