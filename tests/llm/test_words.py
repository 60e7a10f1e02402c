"""Test vectorised splitting, hashing and tokenisation against reference implementations."""

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from candlehouse.llm.batches import slice_by_bytes
from candlehouse.llm.subwords import SubwordEncoder
from candlehouse.llm.words import NormalizedWords, split_on_whitespace
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, token_ids, tokenizer_path

EDGE_CASE_TEXTS = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
TEXTS = st.lists(
    st.text("abAB1'é\u0301ßΣ漢.\x01\x1c\u00a0 \t\n", max_size=30) | st.text(max_size=9),
    min_size=1,
)
DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def ragged_to_lists(ragged):
    return [
        row.tolist()
        for row in np.split(np.asarray(ragged.values), ragged.offsets[1:-1])
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, SubwordEncoder(tokenizer_path(request.param), cached_words=50)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    assert ragged_to_lists(split_on_whitespace(pa.array(texts))) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_normalized_words_and_prefixes_share_a_hash_iff_equal(texts):
    words = [
        re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).casefold())
        for text in texts
    ]
    prefixes = [[f"{word[:3]}-" for word in row if len(word) >= 3] for row in words]
    normalized = NormalizedWords(pa.array(texts))
    hashes = ragged_to_lists(normalized.hashes()) + ragged_to_lists(
        normalized.beginnings(3)
    )
    pairs = {
        pair
        for rows in zip(words + prefixes, hashes, strict=True)
        for pair in zip(*rows, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert (
        ragged_to_lists(NormalizedWords(pa.array(texts[-1:])).hashes())
        == ragged_to_lists(normalized.hashes())[-1:]
    )


@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_encoder_ids_match_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    assert ragged_to_lists(encoder.encode(pa.array(texts))) == [
        token_ids(text, name) for text in texts
    ]


def test_slices_cover_all_texts_and_exceed_max_bytes_by_at_most_one_text():
    assert slice_by_bytes(pa.array(["ab", "", "c" * 9, "d", "ef"]), max_bytes=4) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
