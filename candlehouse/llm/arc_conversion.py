"""Conversion of a directory of legacy ARC files to WARC, deduplicating payloads across all files.

The first pass builds a narrow index of the captures, from which Spark selects the original of each payload. The second
pass streams each ARC file into a WARC file. Payloads are never shuffled, and each task holds one record at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.arc import ArcRecord, ArcRecordKind, read_arc
from candlehouse.llm.scratch import StageFn, staging
from candlehouse.llm.storage import list_files, new_file, new_folder, open_file
from candlehouse.llm.warc import (
    HTTP_RESPONSE,
    WarcRecord,
    digest,
    flat_map_files,
    split_http,
)
from candlehouse.operators.lookup import join_dimension

# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def convert_arc_files(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    min_revisit_bytes: int = 0,
    order_header: str | None = None,
) -> None:
    """Convert each `.arc` or `.arc.gz` file in `source_dir` to `<file name>.warc.gz` in a new or empty `target_dir`.

    No data is dropped: the version block becomes a warcinfo record, HTTP captures become responses, other captures
    become resources, and unreadable bytes become metadata records. Incomplete captures are marked as truncated, and
    invalid dates become 1970-01-01. Record ids derive from file name and position, so the output is deterministic.

    Complete responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the earliest is kept
    and the rest become revisit records. Ties are broken by the numeric HTTP header `order_header`, if present, then by
    file and position. A source without archives produces an empty directory; a corrupt gzip stream fails the job.
    """
    files_df = list_files(spark, source_dir, "*.{arc,arc.gz}")
    with new_folder(spark, target_dir) as output_dir, staging(spark) as stage:
        revisits_df = _revisits_by_file(
            stage(_build_payload_index(files_df, min_revisit_bytes, order_header)),
            stage,
        )

        def convert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, originals in zip(batch["path"], batch["originals"]):
                    _convert_file(
                        path.as_py(), dict(originals.as_py() or []), output_dir
                    )
                yield batch.select(["path"])

        tasks_df = files_df.join(revisits_df, "path", "left").repartition(
            max(files_df.count(), 1)
        )
        tasks_df.mapInArrow(convert_partition, "path string").write.format("noop").mode(
            "overwrite"
        ).save()


def _build_payload_index(
    files_df: DataFrame, min_bytes: int, order_header: str | None
) -> DataFrame:
    """Return one row per response eligible for deduplication. Hash payloads with SHA-256, as SHA-1 has collisions."""
    order_pattern = order_header and re.compile(
        rb"(?im)^%b: *(-?\d{1,19})\r?$" % re.escape(order_header).encode()
    )

    def index_file(path: str) -> Iterator[tuple]:
        with open_file(path) as stream:
            for position, record in enumerate(read_arc(stream)):
                http_headers, payload = split_http(record.block)
                if (
                    _is_http_response(record)
                    and not record.truncated
                    and len(payload) >= min_bytes
                ):
                    order_match = order_pattern and order_pattern.search(http_headers)
                    order_value = order_match[1].decode() if order_match else None
                    yield hashlib.sha256(payload).digest(), _format_timestamp(
                        record
                    ), order_value, path, position, record.url

    schema = "content binary, date string, number string, path string, position bigint, url string"
    return flat_map_files(files_df, index_file, schema).withColumn(
        "number", F.col("number").try_cast("bigint")
    )


def _revisits_by_file(index_df: DataFrame, stage: StageFn) -> DataFrame:
    """Build an `originals` map for each `path`, from the position of each revisit to its original capture."""
    capture = F.struct(
        "date",
        F.isnull("number").alias("unnumbered"),
        "number",
        "path",
        "position",
        "url",
    )
    payloads_df = index_df.groupBy("content").agg(
        F.min(capture).alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = join_dimension(
        index_df, stage(payloads_df.filter("copies > 1")), ["content"], "position"
    )
    revisits_df = duplicates_df.filter(
        "original.path != path OR original.position != position"
    )
    originals = F.map_from_entries(F.collect_list(F.struct("position", "original")))
    return revisits_df.groupBy("path").agg(originals.alias("originals"))


def _convert_file(path: str, originals: dict[int, dict], output_dir: str) -> None:
    output_name = f"{_file_name(path)}.warc.gz"
    with open_file(path) as source, new_file(output_dir, output_name) as target:
        for position, record in enumerate(read_arc(source)):
            headers, block = _to_warc_record(
                record, output_name, originals.get(position)
            )
            common_headers = {
                "WARC-Record-ID": _record_id(path, position),
                "WARC-Date": _format_timestamp(record),
                "WARC-Block-Digest": digest(block),
                "WARC-Truncated": "unspecified" if record.truncated else None,
            }
            target.write(WarcRecord(headers | common_headers, block).compressed())


def _to_warc_record(
    record: ArcRecord, file_name: str, original: dict | None
) -> WarcRecord:
    """Convert an ARC record to the matching WARC record type, with its type-specific headers and content block."""
    content_headers = {"Content-Type": record.content_type}
    if record.kind is ArcRecordKind.VERSION_BLOCK:
        return WarcRecord(
            {"WARC-Type": "warcinfo", "WARC-Filename": file_name, **content_headers},
            record.block,
        )
    if record.kind is ArcRecordKind.UNREADABLE:
        return WarcRecord({"WARC-Type": "metadata", **content_headers}, record.block)
    capture_headers = {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip_address,
    }
    if not _is_http_response(record):
        capture_headers |= {
            "WARC-Payload-Digest": digest(record.block),
            **content_headers,
        }
        return WarcRecord({"WARC-Type": "resource", **capture_headers}, record.block)
    http_headers, payload = split_http(record.block)
    capture_headers |= {
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": HTTP_RESPONSE,
    }
    if original is None:
        return WarcRecord({"WARC-Type": "response", **capture_headers}, record.block)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["path"], original["position"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return WarcRecord(
        {"WARC-Type": "revisit", **capture_headers, **revisit_headers}, http_headers
    )


def _is_http_response(record: ArcRecord) -> bool:
    return record.kind is ArcRecordKind.CAPTURE and record.block.startswith(b"HTTP/")


def _record_id(path: str, position: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'filedesc://{_file_name(path)}#{position}').urn}>"


def _file_name(path: str) -> str:
    return path.rpartition("/")[2]


def _format_timestamp(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"
