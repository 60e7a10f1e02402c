"""Binary format for a tokenized corpus. Token ids are stored as frequency ranks, so most take a single data byte.

A folder contains `tokens-<start>.svb` files which, sorted by name, hold the documents in `doc_id` order. Each file
can be read independently. All integers are little-endian:

    file     "SVBTOK01", u32 number of ranks, u32 token id of each rank, blocks until EOF
    block    u64 token offset in the corpus, u64 document count, u64 body size in bytes, u32 CRC-32 of the body, body
    body     per document: i64 id, u8 null flag for the id, u32 token count;
             then the control bytes and data bytes encoding the ranks of all tokens (see `varbyte`)
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm import varbyte
from candlehouse.llm.batches import (
    Ragged,
    sum_partition_arrays,
    to_sparse_batch,
    lengths_to_offsets,
    broadcast_with_code,
    split_batches,
    sanitize_text,
)
from candlehouse.llm.scratch import staging
from candlehouse.llm.storage import (
    is_complete,
    list_files,
    new_file,
    new_folder,
    open_file,
)
from candlehouse.llm.subwords import ENCODING_SLICE_BYTES, SubwordEncoder

_MAGIC = b"SVBTOK01"
_FILE_HEADER = "<8sI"
_BLOCK_HEADER = "<QQQI"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("length", "<u4")])


class TokenBlock(NamedTuple):
    """A block of consecutive documents and its starting token offset in the corpus."""

    start: int
    doc_ids: pa.Array
    ids: Ragged


def write_token_files(
    documents: DataFrame, folder: str, encoder: SubwordEncoder
) -> None:
    """Tokenize all documents, append the EOS token to each, and write them to a new or empty folder.

    Tokens are ranked by corpus-wide frequency, with ties broken by token id. A null or empty text yields only the
    EOS token. Documents with a null id sort last, and those with the same id are ordered by text hash.
    """
    spark = documents.sparkSession
    with new_folder(spark, folder) as output_uri, staging(spark) as stage:
        encoded = stage(_encode_in_order(documents, encoder))
        broadcast_lookups = broadcast_with_code(
            spark,
            (
                _rank_tokens_by_frequency(encoded, encoder),
                _compute_part_offsets(encoded),
            ),
        )
        dtype = encoder.dtype

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ranked_tokens, part_offsets = broadcast_lookups.value
            for start, blocks in groupby(
                _with_run_starts(_iter_blocks(batches, part_offsets, dtype)),
                itemgetter(0),
            ):
                with new_file(output_uri, f"tokens-{start:020d}.svb") as stream:
                    write_blocks(stream, map(itemgetter(1), blocks), ranked_tokens)
                yield pa.record_batch({"start": [start]})

        encoded.mapInArrow(write_partition, "start bigint").write.format("noop").mode(
            "overwrite"
        ).save()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start`, `n_tokens`, and `token_ids` as little-endian 32-bit integers."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no completely written token files.")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as stream:
                for start, doc_ids, ids in read_blocks(stream):
                    columns = [
                        doc_ids,
                        start + ids.offsets[:-1],
                        ids.lengths,
                        ids.to_binary(),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                    )

    files = list_files(spark, folder, "tokens-*.svb")
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def write_blocks(
    stream: BinaryIO, blocks: Iterable[TokenBlock], ranked_tokens: np.ndarray
) -> None:
    """Write one token file. `ranked_tokens` lists all token ids that occur, most frequent first."""
    ranks = np.zeros(ranked_tokens.max() + 1, np.uint32)
    ranks[ranked_tokens] = np.arange(len(ranked_tokens))
    stream.write(
        struct.pack(_FILE_HEADER, _MAGIC, len(ranked_tokens))
        + ranked_tokens.astype("<u4").tobytes()
    )
    for start, doc_ids, ids in blocks:
        entries = np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_null(), ids.lengths], _ENTRY_DTYPE
        )
        body = b"".join(
            section.tobytes()
            for section in (entries, *varbyte.encode(ranks.take(ids.values)))
        )
        stream.write(
            struct.pack(_BLOCK_HEADER, start, len(entries), len(body), zlib.crc32(body))
            + body
        )


def read_blocks(stream: BinaryIO) -> Iterator[TokenBlock]:
    """Read one token file block by block. A training data loader can call this without Spark."""
    magic, num_ranks = struct.unpack(
        _FILE_HEADER, stream.read(struct.calcsize(_FILE_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError("This is not a token file.")
    ranked_tokens = np.frombuffer(stream.read(4 * num_ranks), "<u4")
    while header := stream.read(struct.calcsize(_BLOCK_HEADER)):
        start, num_documents, body_size, checksum = struct.unpack(_BLOCK_HEADER, header)
        body = stream.read(body_size)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"The block at token {start} is damaged.")
        entries = np.frombuffer(body, _ENTRY_DTYPE, num_documents)
        num_tokens = int(entries["length"].sum())
        control, data = np.split(
            np.frombuffer(body, np.uint8, offset=entries.nbytes),
            [-(-num_tokens // varbyte.GROUP_SIZE)],
        )
        ids = Ragged.from_lengths(
            ranked_tokens.take(varbyte.decode(control, data, num_tokens)),
            entries["length"],
        )
        yield TokenBlock(
            start, pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy()), ids
        )


def _encode_in_order(documents: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Range-partition, sort and tokenize documents into `ids`, with each one's token offset (`before`) in its `part`."""
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in split_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids = broadcast_encoder.value.encode(batch["text"])
            partition_ids = np.full(len(batch), TaskContext.get().partitionId())
            columns = [
                batch["doc_id"],
                partition_ids,
                token_offset + ids.offsets[:-1],
                ids.lengths,
                ids.to_binary(),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "part", "before", "length", "ids"]
            )
            token_offset += len(ids.values)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sort_key = F.asc_nulls_last("doc_id")
    ordered = texts.repartitionByRange(
        sort_key, F.xxhash64("text")
    ).sortWithinPartitions(sort_key, F.xxhash64("text"))
    return ordered.mapInArrow(
        encode_partition,
        "doc_id bigint, part bigint, before bigint, length bigint, ids binary",
    )


def _rank_tokens_by_frequency(
    encoded: DataFrame, encoder: SubwordEncoder
) -> np.ndarray:
    vocab_size, dtype = encoder.size, encoder.dtype

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                Ragged.from_binary(batch["ids"], dtype).values, minlength=vocab_size
            )
        yield to_sparse_batch(counts)

    totals = sum_partition_arrays(encoded.select("ids"), count_tokens, vocab_size)
    return np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]


def _compute_part_offsets(encoded: DataFrame) -> np.ndarray:
    token_counts = dict(encoded.groupBy("part").sum("length").collect())
    return lengths_to_offsets(
        [token_counts.get(part, 0) for part in range(max(token_counts, default=0))]
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], part_offsets: np.ndarray, dtype: np.dtype
) -> Iterator[TokenBlock]:
    """Split a task's rows into blocks of bounded size, starting a new block where corpus offsets are not contiguous."""
    for batch in split_batches(batches, "ids"):
        starts = part_offsets[batch["part"].to_numpy()] + batch["before"].to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(starts) != batch["length"].to_numpy()[:-1]) + 1
        )
        for start_row, end_row in pairwise([0, *boundaries.tolist(), len(batch)]):
            rows = batch[start_row:end_row]
            yield TokenBlock(
                int(starts[start_row]),
                rows["doc_id"],
                Ragged.from_binary(rows["ids"], dtype),
            )


def _with_run_starts(blocks: Iterator[TokenBlock]) -> Iterator[tuple[int, TokenBlock]]:
    """Pair each block with the start offset of the contiguous run it belongs to."""
    run_start = previous_end = None
    for block in blocks:
        if block.start != previous_end:
            run_start = block.start
        previous_end = block.start + len(block.ids.values)
        yield run_start, block
