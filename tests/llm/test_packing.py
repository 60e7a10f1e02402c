"""Tests for sum-of-squares packing: exact token coverage, no gaps or overflow, efficiency and the placement rule."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlehouse.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from candlehouse.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    token_ids,
)


def pieces_by_brute_force(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def sequence_lengths(packed_chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for row in sorted(packed_chunks, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_chunk_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)
    remaining_capacities = []

    def compute_placement_cost(sequence_id, length):
        counts = Counter(
            remaining - length * (index == sequence_id)
            for index, remaining in enumerate(remaining_capacities)
        )
        return sum(count**2 for remaining, count in counts.items() if remaining)

    for length in (rng.randint(1, 20) for _ in range(500)):
        costs = {
            index: compute_placement_cost(index, length)
            for index, remaining in enumerate(remaining_capacities)
            if remaining >= length
        }
        sequence_id, offset = packer.place(length)
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            remaining_capacities.append(20)
        assert offset == 20 - remaining_capacities[sequence_id]
        remaining_capacities[sequence_id] -= length


@pytest.mark.parametrize("length", [0, 21])
def test_rejects_empty_or_oversized_chunk(length):
    with pytest.raises(ValueError, match="does not suit"):
        SumOfSquaresPacker(20).place(length)


def test_edge_case_documents_round_trip_through_packed_sequences(spark, encoder):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((word_count, "a " * word_count) for word_count in (254, 255, 256, 511)),
    ]
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, rows), encoder, 256),
        256,
        pieces_per_shard=200,
    )
    assert collect_multiset(
        packed_df, "doc_id", "piece", "start", "length", "token_ids"
    ) == Counter(pieces_by_brute_force(rows, 256))
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert max(sequence_lengths(chunks)) == 256
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.token_ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.token_ids
        )
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, sample_documents):
    packed_chunks = packed_pieces(spark, sample_dir).collect()
    expected = (
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in pieces_by_brute_force(sample_documents, 4096)
    )
    assert Counter(row[:5] for row in packed_chunks) == Counter(expected)
    lengths = sequence_lengths(packed_chunks)
    assert max(lengths) <= 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
