"""Tests for ARC parsing and ARC-to-WARC conversion. All captures, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

import pytest

from candlehouse.llm.arc import UNKNOWN_DATE, ArcRecordKind, read_arc
from candlehouse.llm.arc_conversion import convert_arc_files
from candlehouse.llm.warc import WarcRecord, digest, read_warc, read_warc_files

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics both ARC and WARC record boundaries.
ADVERSARIAL_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://fake.test/ 0.0.0.0 19990101000000 text/html 3\n"
LARGE_PAYLOAD = bytes(range(256)) * 20_000


def make_arc_record(version, url, block, date="19990102030405", declared_length=None):
    v2_fields = " 200 - - 0 made-up.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {declared_length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *captures):
    version_block = make_arc_record(
        version,
        "filedesc://made-up.arc",
        f"{version} 0 tests\nURL and so on\n".encode(),
    )
    return version_block + b"".join(
        make_arc_record(version, *capture) for capture in captures
    )


def sha1_label(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_splits_records_by_declared_length(version):
    captures = [
        ("http://a.test/", ADVERSARIAL_PAYLOAD),
        ("http://a.test/a b", b"", "199901020304"),
        ("dns:a", b"x", "9" * 14),
    ]
    first_record, *records = read_arc(io.BytesIO(make_arc_file(version, *captures)))
    assert first_record.kind is ArcRecordKind.VERSION_BLOCK
    assert [
        (record.url, record.block, record.date, record.content_type)
        for record in records
    ] == [
        (
            "http://a.test/",
            ADVERSARIAL_PAYLOAD,
            datetime(1999, 1, 2, 3, 4, 5),
            "text/html",
        ),
        ("http://a.test/a%20b", b"", datetime(1999, 1, 2, 3, 4), "text/html"),
        ("dns:a", b"x", UNKNOWN_DATE, "text/html"),
    ]


def test_read_arc_preserves_bytes_of_concatenated_malformed_and_truncated_input():
    concatenated = (
        make_arc_file(1, ("a:1", b"one"))
        + b"garbage\n"
        + make_arc_file(2, ("a:2", b"two", "19990102030405", 10**14))
    )
    assert [
        (record.kind, record.block, record.truncated)
        for record in read_arc(io.BytesIO(concatenated))
    ][1:] == [
        (ArcRecordKind.CAPTURE, b"one", False),
        (ArcRecordKind.UNREADABLE, b"garbage\n", False),
        (ArcRecordKind.VERSION_BLOCK, b"2 0 tests\nURL and so on\n", False),
        (ArcRecordKind.CAPTURE, b"two\n", True),
    ]


def test_conversion_deduplicates_payloads_and_is_deterministic(
    spark, planned_as_large, tmp_path
):
    source_dir = tmp_path / "old archives"
    source_dir.mkdir()
    later_captures = [
        ("a:late", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        ("a:empty", HTTP_HEADERS),
        ("a:empty", HTTP_HEADERS),
        ("a:plain", b"no HTTP"),
    ]
    (source_dir / "a.arc").write_bytes(make_arc_file(1, *later_captures) + b"garbage\n")
    earlier_captures = [
        ("b:early", b"HTTP/1.0 200 OK\n\n" + ADVERSARIAL_PAYLOAD, "19960101000000"),
        ("b:large", HTTP_HEADERS + LARGE_PAYLOAD),
    ]
    (source_dir / "b.arc.gz").write_bytes(
        gzip.compress(make_arc_file(2, *earlier_captures))
    )
    for target in ("first", "second"):
        convert_arc_files(spark, str(source_dir), str(tmp_path / target))

    records = sorted(
        read_warc_files(spark, str(tmp_path / "first")).collect(),
        key=lambda row: row.file,
    )
    urls_by_id = {row.record_id: row.target_uri for row in records}
    assert len(urls_by_id) == len(records)
    assert [
        (
            row.record_type,
            row.target_uri,
            urls_by_id.get(row.refers_to),
            row.payload_digest,
        )
        for row in records
    ] == [
        ("warcinfo", None, None, None),
        ("revisit", "a:late", "b:early", sha1_label(ADVERSARIAL_PAYLOAD)),
        ("response", "a:empty", None, sha1_label(b"")),
        ("revisit", "a:empty", "a:empty", sha1_label(b"")),
        ("resource", "a:plain", None, sha1_label(b"no HTTP")),
        ("metadata", None, None, None),
        ("warcinfo", None, None, None),
        ("response", "b:early", None, sha1_label(ADVERSARIAL_PAYLOAD)),
        ("response", "b:large", None, sha1_label(LARGE_PAYLOAD)),
    ]
    assert [records[index].payload for index in (1, 5, 7, 8)] == [
        b"",
        b"garbage\n",
        ADVERSARIAL_PAYLOAD,
        LARGE_PAYLOAD,
    ]
    assert (records[1].date, records[7].date) == (
        "1999-01-02T03:04:05Z",
        "1996-01-01T00:00:00Z",
    )
    for name in ("a.arc.warc.gz", "b.arc.gz.warc.gz"):
        assert (tmp_path / "first" / name).read_bytes() == (
            tmp_path / "second" / name
        ).read_bytes()
    with pytest.raises(FileExistsError):
        convert_arc_files(spark, str(source_dir), str(tmp_path / "first"))


def test_deduplication_skips_small_payloads_and_breaks_ties_by_header(spark, tmp_path):
    blocks = (
        b"HTTP/1.0 200 OK\r\nRank: %d\r\n\r\n%b" % (rank, body)
        for body in (b"ab", b"abc")
        for rank in (10, 9)
    )
    (tmp_path / "a.arc").write_bytes(
        make_arc_file(1, *(("a:page", block) for block in blocks))
    )
    convert_arc_files(
        spark,
        str(tmp_path),
        str(tmp_path / "warc"),
        min_revisit_bytes=3,
        order_header="rank",
    )
    record_types = [
        row.record_type
        for row in read_warc_files(spark, str(tmp_path / "warc")).collect()
    ]
    assert record_types == ["warcinfo", "response", "response", "revisit", "response"]


def test_empty_source_directory_produces_no_records(spark, tmp_path):
    convert_arc_files(spark, str(tmp_path), str(tmp_path / "warc"))
    assert read_warc_files(spark, str(tmp_path / "warc")).isEmpty()


@pytest.mark.parametrize(
    ("sound", "damaged"),
    [(b"block", b"black"), (b"Length: 5", b"Length: 4"), (b"WARC/", b"")],
)
def test_read_warc_rejects_corrupt_record(sound, damaged):
    record_bytes = gzip.decompress(
        WarcRecord({"WARC-Block-Digest": digest(b"block")}, b"block").compressed()
    )
    assert [record.block for record in read_warc(io.BytesIO(record_bytes))] == [
        b"block"
    ]
    with pytest.raises(ValueError):
        list(read_warc(io.BytesIO(record_bytes.replace(sound, damaged))))
