"""Unigram model with add-one smoothing over exact corpus counts, used as a baseline for language model scores.

Texts are ASCII-lowercased and split on ASCII whitespace. An end-of-text token, stored as the empty string, is then
appended, so a null or empty text has one token.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.batches import (
    Ragged,
    broadcast_with_code,
    split_batches,
    sanitize_text,
)
from candlehouse.llm.documents import KEY_TYPE, document_key
from candlehouse.llm.scratch import materialize
from candlehouse.llm.words import split_on_whitespace

MAX_BROADCAST_WORDS = 1_000_000

_MAX_BROADCAST_WORD_LENGTH = 64
# Large slices let many occurrences of a word share one row or one lookup.
_SLICE_BYTES = 14 << 20


def count_words(documents: DataFrame) -> DataFrame:
    """Return a materialized table of each distinct token (`word`) and its `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            dictionary, token_ids = _dictionary_encode_tokens(batch["text"])
            yield pa.record_batch(
                {"word": dictionary, "count": np.bincount(token_ids.values)}
            )

    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def score_words(
    documents: DataFrame,
    word_counts: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's `key`, `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    The score sums log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's count, N the total token count
    and V the vocabulary size. Up to `max_broadcast_words` of the most frequent words are broadcast, and only the rest
    use a shuffle join. This supports an unbounded vocabulary and keeps frequent words from skewing the join.
    """
    histogram = sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    total_tokens = sum(count * num_words for count, num_words in histogram)
    vocab_size = sum(num_words for _, num_words in histogram)
    cutoff_index = np.searchsorted(
        np.cumsum([num_words for _, num_words in histogram]),
        max_broadcast_words,
        side="right",
    )
    max_rare_count = histogram[cutoff_index][0] if cutoff_index < len(histogram) else 0
    is_frequent = (F.col("count") > max_rare_count) & (
        F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )

    partial_scores = materialize(
        _score_frequent_tokens(documents, word_counts.filter(is_frequent)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_tokens = partial_scores.select("row", F.explode("others").alias("word")).join(
        word_counts.filter(~is_frequent), "word"
    )
    rare_scores = rare_tokens.groupBy("row").agg(
        F.count("*").alias("rare_known"), F.expr("sum(log10(count + 1)) AS rare_logs")
    )
    combined = (
        partial_scores.drop("others")
        .join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
    )
    return combined.select(
        "key",
        "n_tokens",
        F.expr("known + rare_known AS n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            F.expr("logs + rare_logs")
            - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _score_frequent_tokens(
    documents: DataFrame, frequent_counts: DataFrame
) -> DataFrame:
    """Sum log10(count + 1) over each document's frequent tokens, and list the remaining tokens in `others`."""
    broadcast_counts = broadcast_with_code(
        documents.sparkSession, frequent_counts.toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            dictionary, token_ids = _dictionary_encode_tokens(batch["text"])
            indices = pc.index_in(broadcast_counts.value["word"], value_set=dictionary)
            log_counts = np.zeros(len(dictionary))
            counts = (
                broadcast_counts.value["count"].filter(indices.is_valid()).to_numpy()
            )
            log_counts[indices.drop_null().to_numpy()] = np.log10(counts + 1)
            log_counts = log_counts.take(token_ids.values)
            unmatched = token_ids.select(log_counts == 0)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_tokens": token_ids.lengths,
                    "known": token_ids.lengths - unmatched.lengths,
                    "logs": np.add.reduceat(log_counts, token_ids.offsets[:-1]),
                    "others": Ragged(
                        dictionary.take(unmatched.values), unmatched.offsets
                    ).to_lists(),
                }
            )

    texts = documents.select(document_key(), sanitize_text().alias("text"))
    return texts.mapInArrow(
        score_partition,
        f"key {KEY_TYPE}, n_tokens bigint, known bigint, logs double, others array<string>",
    )


def _dictionary_encode_tokens(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the dictionary of distinct tokens, and each text's tokens as indices into it."""
    words = split_on_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    encoded = words.values.dictionary_encode()
    indices = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    return pa.concat_arrays([encoded.dictionary, pa.array([""])]), Ragged.from_lengths(
        indices, words.lengths + 1
    )
