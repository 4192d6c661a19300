"""Web archives (WARC) as a Spark data source, for reading and writing.

Reading plans whole files into partitions of even size. Within a file the headers of a
record come first; if they do not meet the filters pushed down, or if nobody asked for
the payload, the reader jumps over the record's content.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import IO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

RECORD = (
    "record_id string, record_type string, target_uri string, date string, refers_to string,"
    " payload_digest string, payload_length bigint, payload binary"
)
#: Columns taken from a record's own headers, known before any content is read.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
COMPRESSION = 4
#: Equal payloads shorter than this are stored again instead of being referred to.
REVISIT_BYTES = 1000
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


class WarcSource(DataSource):
    """``format("warc")``: a folder of ``.warc`` and ``.warc.gz`` files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


@dataclass
class Files(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads the columns of ``schema``; without ``payload`` among them, content stays unread."""

    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.names = path, schema.fieldNames()
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep the filters that headers alone can answer; Spark applies the others."""
        for one in filters:
            if isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)) and one.attribute[0] in HEADERS:
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> list[Files]:
        files, root = pafs.FileSystem.from_uri(self.path)
        found = files.get_file_info(pafs.FileSelector(root))
        found = [f for f in found if f.is_file and re.match(r"[^._].*\.warc(\.gz)?$", f.base_name)]
        groups: list[Files] = []
        room = 0
        for file in sorted(found, key=lambda f: f.path):
            if not groups or room < file.size:
                groups.append(Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(file.path)
            room -= file.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, _ = pafs.FileSystem.from_uri(self.path)
        kinds = {"payload": pa.binary(), "payload_length": pa.int64()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.names])
        rows: list[dict] = []
        held = 0
        for path in partition.paths:
            with files.open_input_file(path) as raw:
                plain = io.BufferedReader(raw, 1 << 20)
                stream = gzip.GzipFile(fileobj=plain) if path.endswith(".gz") else plain
                for row in records(stream, self._wanted, "payload" in self.names):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted(self, row: dict) -> bool:
        return all(_passes(one, row[one.attribute[0]]) for one in self.filters)


def _passes(one: Filter, value: str | None) -> bool:
    if value is None:
        return False
    if isinstance(one, EqualTo):
        return value == one.value
    if isinstance(one, In):
        return value in one.value
    return value.startswith(one.value) if isinstance(one, StringStartsWith) else True


def records(stream: IO[bytes], wanted, with_payload: bool) -> Iterator[dict]:
    """Rows of the records whose headers are ``wanted``."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields, _ = _fields(stream)
        left = int(fields["content-length"])
        row = {name: fields.get(header) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if not wanted(row):
            stream.seek(left, 1)
            continue
        row["payload_length"], row["payload"] = left, None
        if left and fields.get("content-type", "").startswith("application/http"):
            left -= len(stream.readline())
            http, used = _fields(stream)
            left -= used
            # A revisit keeps the headers of the response, which state its length.
            stated = http.get("content-length", "") if row["record_type"] == "revisit" else ""
            row["payload_length"] = int(stated) if stated.isdigit() else left
        if with_payload and row["record_type"] != "revisit":
            row["payload"], left = stream.read(left), 0
        stream.seek(left, 1)
        yield row


def _fields(stream: IO[bytes]) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, names in lower case, and the bytes they took."""
    fields, used = {}, 0
    while True:
        line = stream.readline()
        used += len(line)
        if not line.strip():
            return fields, used
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()


@dataclass
class Written(WriterCommitMessage):
    """A file that a task finished, still under its temporary name."""

    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes a file for each task, each record compressed on its own; files get their final names when all tasks are done.

    Takes rows with the columns of ``RECORD`` but for ``date``. A file of a lost or
    repeated task keeps its temporary name, which readers pass over.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = pafs.FileSystem.from_uri(self.path)
        files.create_dir(root)
        path = f"{root}/_{uuid.uuid4().hex}.warc.gz"
        empty = True
        with files.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(self.record(row), COMPRESSION, mtime=0))
                    empty = False
        return Written(None if empty else path)

    def record(self, row: dict) -> bytes:
        """One record; a revisit has the response's headers but not its payload."""
        payload = row["payload"] or b""
        http = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_length']}\r\n\r\n"
        ).encode()
        fields = {
            "WARC-Type": row["record_type"],
            "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": _one_line(row["target_uri"]),
            "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
            "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
            "WARC-Profile": row["refers_to"]
            and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(http) + len(payload),
        }
        head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
        return f"WARC/1.1\r\n{head}\r\n".encode() + http + payload + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = pafs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.path:
                folder, _, name = message.path.rpartition("/")
                files.move(message.path, f"{folder}/{name[1:]}")


def _one_line(uri: str | None) -> str | None:
    """Control characters and spaces would break the header, so they are percent-encoded."""
    return uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Turn pages (page_id, target_uri, payload) into records, equal payloads stored once.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id
    is the response and the others revisit it; shorter payloads are stored each time. A
    null payload is empty. If that largest id occurs more than once, each of its rows is
    a response. Record ids are ``urn:page:`` and the page's id.
    """
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select(
        "page_id",
        "target_uri",
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_length"),
    )
    copied = (
        pages.where(F.col("payload_length") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisit = F.coalesce(F.col("kept") != F.col("page_id"), F.lit(False))
    name = F.lit("urn:page:")
    return pages.join(copied, "payload_digest", "left").select(
        F.concat(name, "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, F.concat(name, "kept")).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files into a new folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Read a folder of WARC files; without ``payload`` all content is skipped.

    Filters on the header columns reach the reader. Spark only allows that where its
    setting for Python sources is on, so this turns it on.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set(PUSHDOWN, "true")
    schema = RECORD if payload else RECORD.rpartition(",")[0]
    return spark.read.format("warc").schema(schema).load(path)
