"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap (remaining capacity) of g tokens. Each chunk is placed to
minimize the sum of all N(g)^2, which keeps gaps of every size available. See Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing" (2006). Since all lengths are known up front, chunks are placed longest first, ties are
broken by best fit, and a new sequence is opened only if no gap is large enough.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlehouse.llm.batches import (
    Ragged,
    ragged_ranges,
    broadcast_with_code,
    split_batches,
    sanitize_text,
)
from candlehouse.llm.scratch import materialize
from candlehouse.llm.subwords import ENCODING_SLICE_BYTES, SubwordEncoder

SEQUENCE_TOKENS = 4096
# Each shard may end with one partially filled sequence, which is negligible among the thousands it produces.
CHUNKS_PER_SHARD = 20_000


def chunk_documents(
    documents: DataFrame, encoder: SubwordEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split it into chunks of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full chunks plus a remainder. Each row has `doc_id`, the
    chunk index `piece`, its `start` offset in the document, its `length`, and `token_ids` as little-endian 32-bit
    integers. A null or empty text yields one chunk containing only the EOS token.
    """
    broadcast_encoder = broadcast_with_code(documents.sparkSession, encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids = broadcast_encoder.value.encode(batch["text"])
            starts = ragged_ranges(
                np.zeros(len(batch), np.int64), -(-ids.lengths // capacity), capacity
            )
            doc_indices = starts.rows()
            lengths = np.minimum(ids.lengths[doc_indices] - starts.values, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": starts.places().astype(np.int32),
                    "start": starts.values,
                    "length": lengths,
                    "token_ids": Ragged.from_lengths(
                        ids.values.astype("<u4"), lengths
                    ).to_binary(),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each row of `chunk_documents` a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Chunks are repartitioned evenly into shards of bounded size, regardless of id, and each shard is packed in one
    streaming pass. Chunks of equal length are placed in `doc_id` order, and duplicate rows are placed separately.
    Other columns pass through unchanged.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            local_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()]
            ).T
            sequence_ids = TaskContext.get().partitionId() << 32 | local_ids
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    chunks = materialize(chunks.drop("sequence_id", "offset"))
    shards = chunks.repartition(max(math.ceil(chunks.count() / pieces_per_shard), 1))
    output_schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return shards.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(
        pack_partition, output_schema
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with its `token_ids` and chunk `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """Bin packer for a single shard that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._counts = np.zeros(capacity, np.int32)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {self.capacity}."
            )
        gap = self._best_gap(length)
        if gap == self.capacity:
            sequence_index, self.opened = self.opened, self.opened + 1
        else:
            sequence_index = self._sequences[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._sequences[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        new_gaps = np.flatnonzero(self._counts[length:] > 0)
        if not len(new_gaps):
            return self.capacity
        # Placing a chunk decrements the old gap's count and, unless it fills the sequence, increments the new gap's.
        cost_deltas = (
            1
            - 2 * self._counts[new_gaps + length]
            + (2 * self._counts[new_gaps] + 1) * (new_gaps > 0)
        )
        return int(new_gaps[cost_deltas.argmin()]) + length
