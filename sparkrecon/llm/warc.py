"""WARC archives as a Spark data source.

``format("warc")`` writes records to archive files and reads them back. Reading plans one
task per file and parses a record's headers first: filters on record type and other header
fields are pushed down, and the payload of a record that they drop, or that is not
asked for, is skipped without being read or decompressed.

Columns: ``record_type``, ``record_id``, ``target_uri``, ``refers_to``, ``payload_digest``
(hexadecimal SHA-1), ``payload_length`` (of the whole payload, also where a revisit leaves
it out) and ``payload``.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import run_dir

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
ARROW = pa.schema(
    [(name, pa.string()) for name in ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")]
    + [("payload_length", pa.int64()), ("payload", pa.binary())]
)
#: Header fields of the columns that come from one.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: HTTP header with the length of the payload before compression.
DECODED = "X-Decoded-Length"
#: A file is closed once it has so many bytes; a batch of rows is handed on at so many.
FILE_BYTES, BATCH_BYTES = 1 << 27, 1 << 23


def record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    payload = row["payload"] or b""
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    coded = b"" if row["record_type"] == "revisit" else gzip.compress(payload, 3, mtime=0)
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
        f"Content-Length: {len(coded)}\r\n{DECODED}: {length}\r\n\r\n"
    )
    block = http.encode() + coded
    headers = ["WARC/1.1", f"WARC-Date: {date}"]
    for column, name in FIELDS.items():
        if (value := row[column]) is not None:
            # Control characters would end the header line.
            value = "".join(quote(c) if c < " " else c for c in value)
            value = f"<{value}>" if column in ("record_id", "refers_to") else value
            headers.append(f"{name}: {'sha1:' * (column == 'payload_digest')}{value}")
    if row["record_type"] == "revisit":
        headers.append(f"WARC-Profile: {REVISIT}")
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Every task writes files of its own; they get their final names once all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, base = fs.FileSystem.from_uri(self.path)
        store.create_dir(base, recursive=True)
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        files: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc")
                    out, size = store.open_output_stream(f"{base}/_{files[-1]}"), 0
                size += out.write(data := record(row, date)) or len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, base = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{base}/_{name}", f"{base}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, base = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{base}/_{name}")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list) -> Iterator:  # noqa: N802
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if name in FIELDS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, base = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(base, recursive=True))
        return [InputPartition(f.path) for f in found if f.is_file and f.base_name[0] not in "._"]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(partition.value), 1 << 16) as stream:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                headers = _headers(stream)
                end = stream.tell() + int(headers["content-length"])
                row = {column: headers.get(name.lower()) for column, name in FIELDS.items()}
                for column in ("record_id", "refers_to"):
                    row[column] = row[column] and row[column].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if all(row[column] in values for column, values in self.wanted.items()):
                    http = {}
                    if headers.get("content-type", "").startswith("application/http"):
                        stream.readline()
                        http = _headers(stream)
                    length = http.get(DECODED.lower()) or http.get("content-length") or end - stream.tell()
                    row["payload_length"], row["payload"] = int(length), None
                    if self.payloads and row["record_type"] != "revisit":
                        coded = stream.read(end - stream.tell())
                        row["payload"] = gzip.decompress(coded) if http.get("content-encoding") == "gzip" else coded
                    rows.append(row)
                    size += 200 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
                stream.seek(end)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


class WarcSource(DataSource):
    """Options: ``path`` (a folder that every executor reaches), ``payloads`` (false: headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def _path(self) -> str:
        path = self.options["path"]
        return path if "://" in path else "file://" + path.removeprefix("file:")

    def reader(self, schema) -> WarcReader:
        return WarcReader(self._path(), self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self._path())


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Records for ``pages`` (``page_id``, ``url``, ``html``) that store equal payloads once.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id is
    the response and the others revisit it. NULL html is an empty payload. Repeated rows of
    that largest id, and equal pages without any id, all stay responses.
    """
    stored = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    stored = stored.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.length("payload").cast("long"))
    kept = (
        stored.where(F.col("payload_length") >= least)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1 and kept is not null")
    )
    joined = stored.join(kept, F.col("payload_digest") == F.col("digest"), "left")
    again = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return joined.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(again, name("kept")).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold for each page.

    Size and digest of a response are taken from the payload as read; a revisit has none
    and states those of the page it refers to.
    """
    register(spark)
    path = f"{run_dir(spark, 'archives')}/warc"
    revisits(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), F.col("payload_length")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
