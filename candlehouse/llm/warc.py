"""WARC 1.1 records (ISO 28500): writing them as gzip members, and reading folders of archives into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlehouse.llm.storage import list_files, open_file

HTTP_RESPONSE = "application/http;msgtype=response"

_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_GZIP_LEVEL = 4
_BATCH_BYTES = 4 << 20
_COLUMNS = """file string, record_id string, record_type string, target_uri string, date string, refers_to string,
    payload_digest string, http_headers string, payload binary"""
_COLUMN_HEADERS = (
    "record-id",
    "type",
    "target-uri",
    "date",
    "refers-to",
    "payload-digest",
)


class WarcRecord(NamedTuple):
    """A WARC record's headers (excluding Content-Length) and content block."""

    headers: dict[str, str | None]
    block: bytes

    def compressed(self) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access. Null headers are omitted."""
        fields = {**self.headers, "Content-Length": len(self.block)}
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return gzip.compress(
            f"WARC/1.1\r\n{lines}\r\n".encode() + self.block + _RECORD_END,
            _GZIP_LEVEL,
            mtime=0,
        )


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the `sha1:` prefix that WARC tools expect."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the blank line) and payload. Accepts bare LF from old servers."""
    separator = _BLANK_LINE.search(message)
    header_end = separator.end() if separator else len(message)
    return message[:header_end], message[header_end:]


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed stream, with lowercase header names. Raises on a corrupt record."""
    for line in stream:
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, but found {line[:40]!r}.")
        headers = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.pop("content-length")))
        expected_digest = headers.get("warc-block-digest", "")
        if (
            stream.read(len(_RECORD_END)) != _RECORD_END
            or expected_digest.startswith("sha1:")
            and expected_digest != digest(block)
        ):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} does not match its length or digest."
            )
        yield WarcRecord(headers, block)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream and validate a folder's `.warc` and `.warc.gz` files, returning one row per record.

    The columns are `file`, `record_id`, `record_type`, `target_uri`, `date`, `refers_to`, `payload_digest`,
    `http_headers` (if the block is an HTTP message) and `payload` (empty for revisit records).
    """

    def read_rows(path: str) -> Iterator[tuple]:
        with open_file(path) as stream:
            for headers, block in read_warc(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_headers, payload = split_http(block) if is_http else (b"", block)
                fields = (headers.get(f"warc-{name}") for name in _COLUMN_HEADERS)
                yield path, *fields, http_headers.decode("latin-1") or None, payload

    return flat_map_files(
        list_files(spark, folder, "*.{warc,warc.gz}"), read_rows, _COLUMNS
    )


def flat_map_files(
    files: DataFrame, read_rows: Callable[[str], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map `read_rows` over each `path`. Batches are flushed by byte size because record sizes vary widely."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in chain.from_iterable(
            read_rows(path) for batch in batches for path in batch["path"].to_pylist()
        ):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return files.mapInArrow(read_partition, schema)
