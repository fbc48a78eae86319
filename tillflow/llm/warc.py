"""Reads and writes WARC 1.1 (ISO 28500) web archives on any file system supported by Spark."""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.runtime import SLICE_BYTES, ship_library, iter_batch_slices
from tillflow.sources.filesystem import Folder

ARCHIVE_BYTES = 64 << 20
UNREADABLE = "unreadable"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.utf8(),
        "record_type": pa.utf8(),
        "date": pa.utf8(),
        "target_uri": pa.utf8(),
        "refers_to": pa.utf8(),
        "payload_digest": pa.utf8(),
        "content_type": pa.utf8(),
        "concurrent_to": pa.list_(pa.utf8()),
        "other_fields": pa.map_(pa.utf8(), pa.utf8()),
        "http_head": pa.utf8(),
        "payload": pa.binary(),
    }
)

# Maps each single-valued column to its WARC header field.
_COLUMN_TO_HEADER = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_TO_COLUMN = {
    field.lower(): column for column, field in _COLUMN_TO_HEADER.items()
}
_CONCURRENT_TO = "WARC-Concurrent-To"
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31


def write_archives(
    records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES, level: int = 1
) -> None:
    """Write records to `.warc.gz` files in the new directory `path`, with one gzip member per record.

    Input follows `RECORD_SCHEMA`; missing columns are treated as null and extra columns are ignored. Null header
    fields are omitted, null payloads are written as empty, and control characters in header fields are
    percent-encoded. `http_head` holds the start line and headers of an `application/http` record. Each task rolls over
    to a new file after `archive_bytes`. Spark commits the files, so task retries do not create duplicates.
    """
    spark = records.sparkSession
    ship_library(spark)
    columns = (
        (F.col(field.name) if field.name in records.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in from_arrow_schema(RECORD_SCHEMA)
    )
    aligned = records.select(*columns).withColumn(
        "payload", F.coalesce("payload", F.lit(b""))
    )
    members = aligned.mapInArrow(
        lambda batches: _compress(batches, archive_bytes, level),
        "volume bigint, value binary",
    )
    # Spark's text writer copies bytes unchanged but appends a line separator to each row. Using NUL as the separator
    # restores the trailing zero byte that `_compress` stripped from each member.
    lines = members.withColumn("value", F.col("value").cast("string"))
    lines.write.partitionBy("volume").text(path, compression="none", lineSep="\0")
    folder = Folder(spark, path)
    for name in folder.glob("volume=*/part-*.txt"):
        folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path` into `RECORD_SCHEMA` columns plus the source `archive`.

    Each task holds one raw file in memory at a time and parses records in batches of a few megabytes. A truncated or
    corrupt file yields the records before the error, then an `unreadable` record with the error message as payload.
    """
    ship_library(spark)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = RECORD_SCHEMA.append(pa.field("archive", pa.utf8()))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_records(parse_records(content.as_py())):
                    yield pa.RecordBatch.from_pylist(
                        [record | {"archive": file_path} for record in records], schema
                    )

    return (
        reader.load(path)
        .select("path", "content")
        .mapInArrow(parse_archives, from_arrow_schema(schema))
    )


def format_record(record: dict) -> bytes:
    """Serialize a record with `RECORD_SCHEMA` keys to uncompressed WARC bytes."""
    http_head = record["http_head"]
    block = (
        record["payload"]
        if http_head is None
        else http_head.encode() + _BLANK_LINE + record["payload"]
    )
    fields = [
        *((field, record[column]) for column, field in _COLUMN_TO_HEADER.items()),
        *((_CONCURRENT_TO, record_id) for record_id in record["concurrent_to"] or ()),
        *(record["other_fields"] or ()),
        ("Content-Length", len(block)),
    ]
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    if not "".join(lines).isprintable():
        lines = [
            _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line)
            for line in lines
        ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield records from a plain or gzipped archive. Blocks are read by Content-Length, so parsing is binary-safe."""
    stream = (
        io.BufferedReader(_MultiMemberGzipReader(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError(f"expected the start of a record, found {line[:40]!r}")
    except (ValueError, EOFError, zlib.error) as error:
        yield {"record_type": UNREADABLE, "payload": str(error).encode()}


class _MultiMemberGzipReader(io.RawIOBase):
    """Reads gzip members as one stream, avoiding the stdlib reader's setup cost, which dominates for small members."""

    def __init__(self, members: bytes):
        self._members = members
        self._at = 0
        self._member = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (self._member.eof and self._at == len(self._members)):
            if self._member.eof:
                self._member = zlib.decompressobj(_GZIP_WBITS)
            chunk = self._members[self._at : self._at + io.DEFAULT_BUFFER_SIZE]
            decompressed = self._member.decompress(chunk, len(buffer))
            self._at += len(chunk) - len(
                self._member.unused_data or self._member.unconsumed_tail
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not chunk and not self._member.eof:
                raise EOFError("the archive ends within a gzip member")
        return 0


def _parse_record(stream: BinaryIO) -> dict:
    header = bytearray()
    while (line := stream.readline()).strip():
        header += line
    record = {"concurrent_to": [], "other_fields": {}}
    content_length = -1
    for field in _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\n"
    )[:-1]:
        name, _, value = field.partition(":")
        lower_name = name.lower()
        value = value.strip(" \t\r")
        if lower_name in _HEADER_TO_COLUMN:
            record[_HEADER_TO_COLUMN[lower_name]] = value
        elif lower_name == "content-length":
            content_length = int(value)
        elif lower_name == _CONCURRENT_TO.lower():
            record["concurrent_to"].append(value)
        else:
            record["other_fields"][name] = value
    record["payload"] = _read_block(stream, content_length)
    if record.get("content_type", "").startswith("application/http"):
        http_head, separator, payload = record["payload"].partition(_BLANK_LINE)
        if separator:
            record.update(http_head=http_head.decode(errors="replace"), payload=payload)
    return record


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks so that a corrupt Content-Length cannot trigger an oversized allocation."""
    if length < 0:
        raise ValueError("a record has no valid Content-Length")
    chunks = []
    while length:
        chunks.append(stream.read(min(length, SLICE_BYTES)))
        if not chunks[-1]:
            raise EOFError("the archive ends within a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _compress(
    batches: Iterator[pa.RecordBatch], archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["payload"]):
            volumes, members = [], []
            for record in batch[batch_slice].to_pylist():
                member = zlib.compress(format_record(record), level, _GZIP_WBITS)
                if member[-1]:
                    # Pad with an empty member to end in a zero byte. The size trailer already ends in one below 16 MiB.
                    member += zlib.compress(b"", level, _GZIP_WBITS)
                volumes.append(bytes_written // archive_bytes)
                members.append(member[:-1])
                bytes_written += len(member)
            yield pa.record_batch([volumes, members], ["volume", "value"])


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    estimated_header_bytes = 500
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"]) + estimated_header_bytes
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
