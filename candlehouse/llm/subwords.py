"""Batch encoding with a pretrained tokenizer. Produces the same ids as per-text encoding, several times faster."""

import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candlehouse.llm.batches import Ragged
from candlehouse.llm.words import split_on_whitespace

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Large slices let many occurrences of a word share one lookup.
ENCODING_SLICE_BYTES = 6 << 20

_WORDS_PER_CALL = 512
_SEPARATOR = "\x01"
_SPACING_SAMPLE = "  It's 12  o'clock,\tin New York .\r\n\nÉté \n"


class SubwordEncoder:
    """Encoder backed by a `tokenizers` file, by default `DEFAULT_TOKENIZER` in the `TOKENIZER_DIR` folder.

    If the tokenizer discards whitespace, a text's token ids are the concatenated ids of its words. Each distinct word
    is then tokenized once, and the first `cached_words` words are cached. Broadcast the encoder with
    `broadcast_with_code` so that workers keep the cache across tasks. Other tokenizers encode whole texts.
    """

    def __init__(
        self, path: str | None = None, end_id: int = 1, cached_words: int = 1_500_000
    ):
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = tokenizer_path.read_text(encoding="utf-8")
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self.end_id = end_id
        self.size = max(
            Tokenizer.from_str(self._definition).get_vocab_size(), end_id + 1
        )
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids, followed by the EOS token `end_id`."""
        ids = (
            self._by_word(texts)
            if self._drops_white_space
            else self._by_text(texts.to_pylist())
        )
        return Ragged.from_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return np.array_equal(
            self._by_text([_SPACING_SAMPLE]).values,
            self._by_text(_SPACING_SAMPLE.split()).values,
        )

    def _by_text(self, texts: Sequence[str]) -> Ragged:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        rows = [np.array(encoding.ids, self.dtype) for encoding in encodings]
        return Ragged.from_lengths(np.concatenate(rows), [len(row) for row in rows])

    def _by_word(self, texts: pa.Array) -> Ragged:
        words = split_on_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = Ragged.from_binary(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), self.dtype
        )
        return Ragged(ids.values, ids.offsets[words.offsets])

    def _ids_of(self, distinct_words: pa.Array) -> pa.BinaryArray:
        """Look up the token ids of distinct words in the cache, falling back to the tokenizer on a miss."""
        positions = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [
            self._in_one_call(batch.to_numpy(zero_copy_only=False)).to_binary()
            for batch in batches
        ]
        all_ids = pa.concat_arrays(
            [self._word_ids.filter(positions.is_valid()), *new_ids]
        )
        if len(self._words) < self._cached_words:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        order = np.empty(len(distinct_words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(distinct_words)
        )
        return all_ids.take(order)

    def _in_one_call(self, words: Sequence[str]) -> Ragged:
        """Encode words as one separator-delimited text, or individually if the separator id occurs inside a word."""
        encoded = self._by_text([_SEPARATOR, f" {_SEPARATOR} ".join([*words, ""])])
        separator_ids, ids = np.split(encoded.values, encoded.offsets[1:2])
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else []
        )
        if len(word_ends) != len(words):
            return self._by_text(words)
        return Ragged.from_lengths(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )
