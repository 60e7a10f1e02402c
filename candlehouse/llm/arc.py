"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record consists of a header line, a content block of the declared length, and a line feed. The first record, the
version block, determines the header format of the remaining records:

    version 1    URL IP date content-type length
    version 2    URL IP date content-type result-code checksum location offset filename length
"""

import re
import string
from collections.abc import Iterator
from datetime import datetime
from enum import Enum, auto
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

UNKNOWN_DATE = datetime(1970, 1, 1)

# Old crawlers left spaces in URLs and content types, and wrote dates without seconds or with hundredths.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,16}) (?P<type>.*?)"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,15})\r?\n"),
    2: re.compile(_COMMON_FIELDS + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,15})\r?\n"),
}
_VERSION_PATTERN = re.compile(rb"([12]) \d")
_READ_CHUNK_BYTES = 1 << 24


class ArcRecordKind(Enum):
    VERSION_BLOCK = auto()
    CAPTURE = auto()
    UNREADABLE = auto()


class ArcRecord(NamedTuple):
    """An ARC record. `truncated` is true if the file ended before the record's declared length was read."""

    kind: ArcRecordKind
    block: bytes
    url: str | None = None
    ip_address: str | None = None
    date: datetime = UNKNOWN_DATE
    content_type: str = "application/octet-stream"
    truncated: bool = False


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files. Unparseable lines are yielded as `UNREADABLE` records."""
    version, unreadable = 1, bytearray()
    for line in stream:
        is_file_header = line.startswith(b"filedesc:")
        candidate_versions = (2, 1) if is_file_header else (version,)
        header = next(
            filter(
                None, (_HEADER_PATTERNS[v].fullmatch(line) for v in candidate_versions)
            ),
            None,
        )
        if not header and (unreadable or line.strip()):
            unreadable += line
        if unreadable and (header or len(unreadable) >= _READ_CHUNK_BYTES):
            yield ArcRecord(ArcRecordKind.UNREADABLE, bytes(unreadable))
            unreadable.clear()
        if header:
            record = _parse_capture(header, _read_up_to(stream, int(header["length"])))
            if is_file_header and (
                version_match := _VERSION_PATTERN.match(record.block)
            ):
                version = int(version_match[1])
                record = record._replace(kind=ArcRecordKind.VERSION_BLOCK)
            yield record
    if unreadable:
        yield ArcRecord(ArcRecordKind.UNREADABLE, bytes(unreadable))


def _parse_capture(header: re.Match, block: bytes) -> ArcRecord:
    url, ip_address = (
        quote(header[name], safe=string.punctuation) for name in ("url", "ip")
    )
    content_type = quote(header["type"], safe=f"{string.punctuation} ")
    truncated = len(block) < int(header["length"])
    return ArcRecord(
        ArcRecordKind.CAPTURE,
        block,
        url,
        ip_address,
        _parse_date(header["date"].decode()),
        content_type,
        truncated,
    )


def _parse_date(digits: str) -> datetime:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        return UNKNOWN_DATE


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that file size bounds memory use even if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
