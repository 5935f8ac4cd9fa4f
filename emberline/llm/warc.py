"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Spark identifies duplicate payloads and distributes the files across tasks. Each file is read
sequentially: the reader decompresses incrementally, frames each record by its Content-Length and verifies
its digests, so it holds only one record in memory regardless of file size.
"""

import hashlib
import io
import re
import string
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.filesystem import SharedPath
from emberline.llm.batches import iter_batch_rows
from emberline.llm.file_sets import (
    TARGET_FILE_BYTES,
    FileChunk,
    read_files,
    read_manifest,
    write_files,
)
from emberline.llm.grouping import SALT, with_group_aggregates

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, date string, url string, page_id bigint, "
    "refers_to_record string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string, "
    "fault string"
)
# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_HTTP_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d{1,18})\s")
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per page to ``*.warc.gz`` files in a new folder and return their manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the rest as revisit records. This also applies to duplicate rows, and null ids sort last.
    Null payloads are written as empty, null URLs as ``about:blank``, and invalid URL characters are
    percent-encoded. Other columns are ignored. Empty input produces no files.
    """
    SharedPath(pages.sparkSession, folder).make_folder()
    normalized = pages.select(
        col(id_column).cast("bigint").alias("id"),
        make_valid_utf8(coalesce(url_column, lit("about:blank"))).alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    grouped = with_group_aggregates(
        normalized, "content", "id", {"first_id": ("min", "id")}
    )
    copy_number = row_number().over(
        Window.partitionBy("content", SALT, "id").orderBy("url")
    )
    is_duplicate = ~col("id").eqNullSafe(col("first_id")) | (col("copy") > 1)
    is_revisit = is_duplicate & (F.length("payload") >= min_revisit_bytes)
    records = grouped.withColumn("copy", copy_number).select(
        "id", "copy", "url", "payload", "first_id", is_revisit
    )
    writer = _RecordWriter(uuid4(), (date or datetime.now(UTC)).astimezone(UTC))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[FileChunk]:
        return (FileChunk(writer.page(*row), 1) for row in iter_batch_rows(batches))

    return write_files(records, folder, ".warc.gz", encode, writer.info, file_bytes)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row per record from the manifest's files, falling back to the folder's ``*.warc.gz``.

    ``offset`` is the byte offset of the record's gzip member. Revisit records have no payload but carry the original
    payload's size and digest. A corrupt record yields a row with ``fault`` set, and reading resumes at the next member.
    """
    if SharedPath(spark, f"{folder}/manifest").exists():
        files = read_manifest(spark, folder)
    else:
        listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
        files = listing.select(
            substring_index("path", "/", -1).alias("file"), col("length").alias("bytes")
        )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for record in read_records(stream):
            rows.append({"file": entry["file"], **record})
            batch_bytes += 1024 + len(record.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(files, folder, decode, RECORD_SCHEMA)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an open archive in order, each with its available ``RECORD_SCHEMA`` fields."""
    member_reader = _GzipMemberReader(stream)
    while member_reader.start_next():
        reader = io.BufferedReader(member_reader)
        try:
            record = _parse_record(reader)
        except (zlib.error, EOFError, ValueError) as error:
            record = {"fault": str(error)}
        reader.detach()
        yield {"offset": member_reader.offset, **record}


class _RecordWriter:
    """Builds compressed records. Ids are derived from content, so a revisit can reference its response."""

    def __init__(self, archive: UUID, date: datetime):
        self._archive = archive
        self._date = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def info(self, file_name: str) -> bytes:
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        return self._record(
            "warcinfo",
            file_name,
            fields,
            b"software: emberline\r\nformat: WARC File Format 1.1\r\n",
        )

    def page(
        self,
        page_id: int | None,
        copy_number: int,
        url: str,
        payload: bytes,
        first_id: int | None,
        is_revisit: bool,
    ) -> bytes:
        digest = _compute_digest(payload)
        http_header = _HTTP_HEAD % len(payload)
        fields = {
            "WARC-Target-URI": quote(url, safe=string.punctuation),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        if not is_revisit:
            return self._record(
                "response",
                f"{page_id}/{digest}/{copy_number}",
                fields,
                http_header + payload,
            )
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = self._record_id(f"{first_id}/{digest}/1")
        fields["WARC-Refers-To-Page-ID"] = first_id
        return self._record(
            "revisit", f"{page_id}/{digest}/{copy_number}", fields, http_header
        )

    def _record_id(self, name: str) -> str:
        return f"<{uuid5(self._archive, name).urn}>"

    def _record(self, record_type: str, name: str, fields: dict, block: bytes) -> bytes:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(name),
            "WARC-Date": self._date,
            **fields,
        }
        header |= {
            "WARC-Block-Digest": f"sha1:{_compute_digest(block)}",
            "Content-Length": len(block),
        }
        lines = [
            "WARC/1.1",
            *(
                f"{field}: {value}"
                for field, value in header.items()
                if value is not None
            ),
        ]
        return zlib.compress(
            _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
            wbits=_GZIP_WBITS,
        )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses a gzip stream one member at a time, reporting EOF at the end of the current member."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._bytes_read = 0
        self._inflater = None
        self.offset = -1

    def start_next(self) -> bool:
        """Advance to the next member, or return False at EOF. After a corrupt member, scan for the gzip magic bytes."""
        if self._inflater and not self._inflater.eof:
            self._skip_to_magic()
        if not self._pending and not self._fill():
            return False
        self.offset = self._bytes_read - len(self._pending)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return True

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            has_input = bool(self._pending) or self._fill()
            data = self._inflater.decompress(self._pending, len(buffer))
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not has_input:
                raise EOFError("the file ends within a record")
        return 0

    def _fill(self) -> bool:
        data = self._stream.read(_READ_BYTES)
        self._pending += data
        self._bytes_read += len(data)
        return bool(data)

    def _skip_to_magic(self) -> None:
        if self._bytes_read - len(self._pending) == self.offset:
            self._pending = self._pending[1:]
        while (magic_index := self._pending.find(_GZIP_MAGIC)) < 0:
            self._pending = self._pending[1 - len(_GZIP_MAGIC) :]
            if not self._fill():
                magic_index = len(self._pending)
                break
        self._pending = self._pending[magic_index:]


def _parse_record(reader: BinaryIO) -> dict:
    fields = _read_header(reader)
    block = _read_block(reader, _parse_int64(fields.get("content-length")))
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload_start = _HTTP_HEAD_END.search(block).end() if is_http else 0
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("warc-refers-to-page-id")),
    }
    if record["record_type"] == "revisit":
        length_match = _HTTP_LENGTH.search(block, 0, payload_start)
        record["payload_bytes"] = int(length_match[1]) if length_match else None
        record["payload_digest"] = (
            fields.get("warc-payload-digest", "").partition(":")[2].upper() or None
        )
    else:
        payload = block[payload_start:]
        record |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": _compute_digest(payload),
        }
        if not _matches_digest(payload, fields.get("warc-payload-digest")):
            record["fault"] = "the payload does not match its digest"
    if not _matches_digest(block, fields.get("warc-block-digest")):
        record["fault"] = "the block does not match its digest"
    return record


def _read_header(reader: BinaryIO) -> dict[str, str]:
    if not reader.readline(16).startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    fields, name = {}, None
    while line := reader.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_block(reader: BinaryIO, length: int | None) -> bytes:
    # Read in chunks so that a corrupt Content-Length cannot trigger an oversized allocation.
    chunks, remaining = [], length or 0
    while remaining > 0 and (chunk := reader.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if length is None or remaining or reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    return b"".join(chunks)


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text and _INTEGER.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _compute_digest(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Verify a base32 or hex ``algorithm:value`` digest. Return True if the algorithm is missing or unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
