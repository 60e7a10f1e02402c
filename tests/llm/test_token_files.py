"""Tests for token files: lossless varbyte and corpus round trips, and handling of corrupt files."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse.llm import varbyte
from candlehouse.llm.batches import Ragged
from candlehouse.llm.queries import token_file_index
from candlehouse.llm.token_files import (
    TokenBlock,
    read_blocks,
    read_token_files,
    write_blocks,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    token_ids,
)

BYTE_BOUNDARIES = [0, 2**8 - 1, 2**8, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(BYTE_BOUNDARIES) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trips_with_minimal_encoded_size(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers
    assert len(control) == -(-len(numbers) // 4)
    assert (
        len(data)
        == sum(max(-(-number.bit_length() // 8), 1) for number in numbers)
        + -len(numbers) % 4
    )


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, planned_as_large, encoder, tmp_path
):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), output_dir, encoder
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *token_ids(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in EDGE_CASE_DOCUMENTS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    files = sorted((tmp_path / "token files").glob("*.svb"))
    counts = Counter(
        token for _, text in EDGE_CASE_DOCUMENTS for token in token_ids(text)
    )
    ranked_tokens = np.frombuffer(
        files[-1].read_bytes(), "<u4", count=len(counts), offset=12
    )
    assert len(files) > 1
    assert ranked_tokens.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), output_dir, encoder)


def test_sample_corpus_round_trips(spark, sample_dir, sample_documents):
    expected, start = Counter(), 0
    for doc_id, text in sorted(sample_documents):
        ids = np.array(token_ids(text), "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_multiset(token_file_index(spark, sample_dir)) == expected


def test_read_blocks_rejects_truncated_block():
    stream = io.BytesIO()
    write_blocks(
        stream,
        [TokenBlock(0, pa.array([7]), Ragged.from_lengths(np.array([5, 1]), [2]))],
        np.array([1, 5]),
    )
    assert [
        block.ids.values.tolist()
        for block in read_blocks(io.BytesIO(stream.getvalue()))
    ] == [[5, 1]]
    with pytest.raises(ValueError, match="damaged"):
        list(read_blocks(io.BytesIO(stream.getvalue()[:-1])))


def test_read_token_files_rejects_incomplete_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
