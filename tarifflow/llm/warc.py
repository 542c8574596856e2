"""WARC archives as a Spark data source, and web pages archived without storing equal payloads twice.

Every header field is a string column named after it: ``WARC-Target-URI`` is ``warc_target_uri``. Besides,
``payload`` holds a record's content (for HTTP messages what follows the HTTP head) and ``payload_length``
its length, which for a revisit is that of the payload it stands for.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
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

from tarifflow.llm.skew import join_groups
from tarifflow.runtime import output_path
from tarifflow.sources import read_table

COLUMNS = ("warc_type string, warc_record_id string, warc_date string, warc_target_uri string, warc_refers_to string, "
           "warc_payload_digest string, content_type string, payload_length long, payload binary")
PARTITION_BYTES = 128 << 20
FILE_BYTES = 1 << 30
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20
CHUNK = 1 << 16
HTTP = "application/http; msgtype=response"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class Member(io.RawIOBase):
    """The content of the gzip member that starts at the file's position.

    An extra field "sl" holds the member's length, so that a reader who has seen enough can skip the rest
    without inflating it.
    """

    def __init__(self, file: io.BufferedReader):
        self.file, self.start, self.inflater = file, file.tell(), zlib.decompressobj(31)
        head = file.read(24)
        self.length = struct.unpack("<I", head[16:20])[0] if head[3:4] == b"\x04" and head[10:16] == b"\x0c\x00sl\x08\x00" else 0
        file.seek(self.start)

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while not self.inflater.eof:
            data = self.inflater.unconsumed_tail or self.file.read(CHUNK)
            if not data:
                raise EOFError("the archive ends within a record")
            if content := self.inflater.decompress(data, len(out)):
                out[:len(content)] = content
                return len(content)
        return 0

    def leave(self, skip: bool) -> None:
        """Puts the file at the next member; without ``skip`` the rest is inflated, which checks the content."""
        if skip and self.length and not self.inflater.eof:
            self.file.seek(self.start + self.length)
            if (magic := self.file.read(2)) in (b"", b"\x1f\x8b"):
                self.file.seek(-len(magic), io.SEEK_CUR)
                return
            raise ValueError("a record's length field does not lead to the next record")
        while self.readinto(bytearray(CHUNK)):
            pass
        self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields by column name up to the blank line, and their length in bytes."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower().replace("-", "_")] = value.strip()
    return found, size


def read_records(file: io.BufferedReader, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """Records of an archive whose headers are wanted; the content of others is skipped unread."""
    while magic := file.read(2):
        file.seek(-len(magic), io.SEEK_CUR)
        member = Member(file) if magic == b"\x1f\x8b" else None
        stream = io.BufferedReader(member, CHUNK) if member else file
        record, size = _fields(stream)
        if "content_length" not in record:
            if size > 4:
                raise ValueError("a record has no Content-Length")
            continue  # blank lines
        left = int(record["content_length"])
        if wanted(record):
            length = None
            if record.get("content_type", "").replace(" ", "").startswith("application/http"):
                head, size = _fields(stream)
                left -= size
                if record["warc_type"] == "revisit" and head.get("content_length", "").isdigit():
                    length = int(head["content_length"])
            record["payload_length"] = left if length is None else length
            if with_payload:
                record["payload"] = stream.read(left)
                left = 0
            yield record
        if member:
            member.leave(skip="payload" not in record)
        else:
            file.seek(left, io.SEEK_CUR)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Reads whole files, several small ones together, and only what the schema and the filters ask for."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "starts", IsNotNull: "present"}
        for f in filters:
            if type(f) in kinds and f.attribute[0] not in ("payload", "payload_length"):
                self.tests.append((f.attribute[0], kinds[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def wanted(self, record: dict) -> bool:
        for name, kind, value in self.tests:
            own = record.get(name)
            if own is None or not {"equal": lambda: own == value, "in": lambda: own in value,
                                   "starts": lambda: own.startswith(value), "present": lambda: True}[kind]():
                return False
        return True

    def partitions(self) -> list[Files]:
        system, path = file_system(self.path)
        files = system.get_file_info([path])
        if files[0].type == fs.FileType.Directory:
            files = [f for f in system.get_file_info(fs.FileSelector(path, recursive=True))
                     if f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "_."]
        groups, size = [Files([])], 0
        for f in sorted(files, key=lambda f: f.path):
            if groups[-1].paths and size + f.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        names = self.schema.names
        types = [{"payload": pa.binary(), "payload_length": pa.int64()}.get(name, pa.string()) for name in names]
        system, _ = file_system(self.path)
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names=names)

        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), CHUNK) as file:
                for record in read_records(file, self.wanted, "payload" in names):
                    rows.append(record)
                    size += len(record.get("payload", b""))
                    if len(rows) == BATCH_ROWS or size > BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()


def _member(content: bytes) -> bytes:
    """``content`` as one gzip member that states its own length."""
    deflater = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflater.compress(content) + deflater.flush()
    length = 24 + len(body) + 8
    if length >> 32:
        raise ValueError("a record is too long for its length field")
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(content) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF))


def _field_name(column: str) -> str:
    return "-".join(p.upper() if p in ("warc", "id", "uri") else p.title() for p in column.split("_"))


def record_bytes(record: dict) -> bytes:
    """A record as written: header, HTTP head if it is a message, payload. Line breaks in fields are encoded."""
    payload = record.get("payload") or b""
    if record.get("content_type") == HTTP:
        length = len(payload) if record.get("payload_length") is None else record["payload_length"]
        payload = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % length + payload
    lines = [f"{_field_name(name)}: " + str(value).replace("\r", "%0D").replace("\n", "%0A")
             for name, value in record.items() if value is not None and name not in ("payload", "payload_length")]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(payload)}", "", ""])
    return head.encode() + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files that get their final names once all tasks have ended, so no failed attempt shows."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = file_system(self.path)
        system.create_dir(folder, recursive=True)
        names, file = [], None
        for batch in iterator:
            for record in batch.to_pylist():
                if file is None or file.tell() >= FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{folder}/_{names[-1]}", compression=None)
                file.write(_member(record_bytes(record)))
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{folder}/_{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, columns: str = COLUMNS) -> DataFrame:
    """The records below ``path`` with the named header fields; filters on these reach the reader.

    Ask only for what is needed: without ``payload`` no content is inflated. This switches on filter
    pushdown for Python data sources in the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Adds a record per row to the archives in ``path``; columns are named as when reading, nulls left out."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as archives write it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record per page (``page_id``, ``url``, ``html``), storing equal payloads only once.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response and the others revisit it; smaller payloads are all stored. A null text is an empty payload. Rows
    that repeat the smallest id are responses too, and a null id is only kept as such where it is alone.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    copied = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    joined = join_groups(rows, copied, ["digest"], "copies")
    revisit = F.coalesce(F.col("first_id") != F.coalesce("page_id", F.col("first_id") - 1), F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_warc(joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("warc_type"), name(F.col("page_id")).alias("warc_record_id"),
        F.lit(now).alias("warc_date"), F.col("url").alias("warc_target_uri"),
        F.when(revisit, name(F.col("first_id"))).alias("warc_refers_to"),
        F.when(revisit, SAME_PAYLOAD).alias("warc_profile"),
        F.concat(F.lit("sha1:"), "digest").alias("warc_payload_digest"), F.lit(HTTP).alias("content_type"),
        F.length("payload").cast("long").alias("payload_length"), F.when(~revisit, F.col("payload")).alias("payload")), path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives written by :func:`archive_pages` say of each page; digests are taken anew from payloads."""
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = read_warc(spark, path, "warc_type string, warc_record_id string, warc_refers_to string, "
                                     "warc_payload_digest string, payload_length long, payload binary")
    return records.select(
        page("warc_record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.when(F.col("warc_type") == "response", sha1_base32(F.col("payload")))
        .otherwise(F.substring_index("warc_payload_digest", ":", -1)).alias("payload_digest"),
        F.col("warc_type").alias("record_type"), page("warc_refers_to").alias("refers_to"))


def archived_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all ``pages`` and reads the archives back."""
    path = output_path(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return archived_pages(spark, path)
