"""Web archive (WARC) files, as crawlers write them, loaded into a page table.

Every task streams through its files record by record, so neither a file nor
its unpacked content has to fit in memory. A page that had not changed is
stored by crawlers as a 'revisit', which names an earlier record instead of
repeating its body; the body can lie in another file or an earlier import.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..session import ship_package
from .publish import publish_table, read_parts

PAGE_TABLE = "page_id bigint, url string, html string, status int, fetched_at timestamp"
RECORDS = "record string, refers_to string, url string, status int, micros bigint, html string"
BATCH_BYTES = 8 << 20
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, each after a line with its size in hexadecimal digits."""
    parts, at = [], 0
    while size := re.match(rb"\s*([0-9A-Fa-f]+)[^\n]*\n", body[at : at + 1024]):
        at += size.end()
        parts.append(body[at : at + int(size[1], 16)])
        at += len(parts[-1])
    return b"".join(parts)


def page_of(response: bytes) -> tuple[int, str] | None:
    """Status and text of an HTTP response; None if it is none. Bytes that are no text become U+FFFD."""
    head, _, body = response.partition(b"\r\n\r\n")
    first, *lines = head.split(b"\r\n")
    status = re.match(rb"HTTP/\S+ +(\d{3})\b", first)
    if not status:
        return None
    fields = _fields(lines)
    # Many crawlers store the body unpacked but keep the fields that say how it was sent.
    if "chunked" in fields.get("transfer-encoding", "") and re.match(rb"[0-9A-Fa-f]+\s*(;[^\n]*)?\r\n", body):
        body = _unchunked(body)
    if body[:2] == b"\x1f\x8b":
        try:
            body = zlib.decompressobj(31).decompress(body)
        except zlib.error:  # damaged: kept as stored
            pass
    charset = re.search(r"charset=[\"']?([\w.:-]+)", fields.get("content-type", ""), re.I)
    try:
        return int(status[1]), body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # an encoding that does not exist
        return int(status[1]), body.decode("utf-8", "replace")


def pages_in(archive: BinaryIO) -> Iterator[tuple]:
    """``RECORDS`` of an unpacked archive: its responses and revisits; other records are passed over."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        fields = _fields(list(iter(lambda: archive.readline().rstrip(b"\r\n"), b"")))
        block = archive.read(int(fields["content-length"]))
        kind = fields.get("warc-type")
        page = page_of(block) if kind in ("response", "revisit") else None
        if page:
            moment = datetime.fromisoformat(fields["warc-date"]).astimezone(timezone.utc)
            refers_to = fields.get("warc-refers-to", "") if kind == "revisit" else None
            url = fields["warc-target-uri"].strip("<>")
            yield fields["warc-record-id"], refers_to, url, page[0], (moment - _EPOCH) // timedelta(microseconds=1), None if kind == "revisit" else page[1]


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("status", pa.int32()), ("micros", pa.int64()), ("html", pa.string())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for path in batch.column("path").to_pylist():
            files, name = FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as stored:
                archive = gzip.GzipFile(fileobj=stored) if path.endswith(".gz") else BufferedReader(stored)
                rows, size = [], 0
                for row in pages_in(archive):
                    rows.append(row)
                    size += len(row[-1] or "") + 200
                    if size > BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)


def _page_id(record: str) -> Column:
    """The number at the end of a record id such as ``<urn:capture:12>``; a hash of ids without one."""
    number = F.regexp_extract(record, r":(\d+)>?$", 1).try_cast("bigint")
    return F.coalesce(number, F.xxhash64(record))


def import_archives(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Add the pages of all archives in ``folder`` to the page table at ``table``; return the whole table.

    The table has one row per record: page_id, url, html, status, fetched_at.
    Records that it holds already are passed over, so files can be imported
    again. A revisit gets the html of the record that it names; while that
    record is unknown the revisit waits for a later import of its file.
    ``folder`` is a path that both Spark and pyarrow's file systems can open.
    """
    ship_package(spark)
    # Only the names are read here.
    paths = spark.read.format("binaryFile").load(folder).select("path")
    records = paths.mapInArrow(_read_files, RECORDS).select(
        _page_id("record").alias("page_id"),
        "url", "html", "status",
        F.timestamp_micros("micros").alias("fetched_at"),
        F.when(F.col("refers_to").isNotNull(), _page_id("refers_to")).alias("first_id"),
    )
    records = materialize(records, "archive-records")
    known = read_parts(spark, table, PAGE_TABLE)
    added = records.join(known.select("page_id"), "page_id", "left_anti")
    full = added.where("first_id is null").drop("first_id")
    revisits = added.where("first_id is not null").drop("html")
    bodies = records.where("first_id is null").select("page_id", "html").unionByName(known.select("page_id", "html"))
    # Only bodies that are named travel to the revisits, each once.
    named = bodies.join(revisits.select(F.col("first_id").alias("page_id")), "page_id", "left_semi").dropDuplicates(["page_id"])
    filled = revisits.join(named.withColumnRenamed("page_id", "first_id"), "first_id").drop("first_id")
    rows = materialize(full.unionByName(filled).dropDuplicates(["page_id"]), "archive-pages")
    if not rows.isEmpty():
        publish_table(rows, table)
    return read_parts(spark, table, PAGE_TABLE)
