"""Variable-order Markov models over the UTF-8 bytes of short texts.

All n-grams of all texts are counted, and orders are interpolated with Witten-Bell smoothing. As in a probabilistic
suffix tree, n-grams whose count is below `min_share` of all symbols are pruned, and their probability mass backs off
to the next shorter context. The order thus adapts to the data, and a model has at most (order + 1) / min_share n-grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.llm.batches import Ragged, find_in_sorted, split_batches, sanitize_text

ORDER = 5
MIN_SHARE = 1e-5
# Pseudo-counts reserved for unseen symbols, per distinct successor of a context. With 1, the model overfits ids in URLs.
ESCAPE_WEIGHT = 6

# An n-gram is packed into one integer, last symbol in the low bits. Bytes map to 1-256; 257 marks both ends of a text.
_SYMBOL_BITS = 9
_BOUNDARY_SYMBOL = 257
_MAX_ORDER = 6


class MarkovModel(NamedTuple):
    """Sorted n-grams with their discounted probabilities, and sorted contexts with their backoff weights."""

    order: int
    grams: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    def mean_log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean natural log probability per symbol, including the end-of-text symbol."""
        symbols = _encode_symbols(texts)
        ngram_probs = np.append(self.chances, 0)
        backoffs = np.append(self.escapes, 1)
        probs = np.full(len(symbols.values), 1 / _BOUNDARY_SYMBOL)
        for ngrams in _iter_ngrams(symbols, self.order):
            probs = (
                ngram_probs[find_in_sorted(self.grams, ngrams)]
                + backoffs[find_in_sorted(self.contexts, ngrams >> _SYMBOL_BITS)]
                * probs
            )
        return symbols.sums(np.log(probs)) / symbols.lengths


def train_markov_model(
    df: DataFrame, column: str, order: int = ORDER, min_share: float = MIN_SHARE
) -> MarkovModel:
    """Fit a Markov model to a text column. Empty input gives a uniform distribution over symbols."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            for ngrams in _iter_ngrams(_encode_symbols(batch["text"]), order):
                yield pa.record_batch(
                    list(np.unique(ngrams, return_counts=True)), names=["gram", "count"]
                )

    texts = df.select(sanitize_text(column).alias("text"))
    num_symbols = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    counts = (
        texts.mapInArrow(count_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    context_window = Window.partitionBy(F.shiftright("gram", _SYMBOL_BITS))
    with_probs = counts.withColumn(
        "chance",
        F.col("count") / F.sum(F.col("count") + ESCAPE_WEIGHT).over(context_window),
    )
    frequent_ngrams = (
        with_probs.filter(F.col("count") >= min_share * num_symbols)
        .toArrow()
        .sort_by("gram")
    )
    ngrams = frequent_ngrams["gram"].to_numpy()
    probs = frequent_ngrams["chance"].to_numpy()
    contexts, context_indices = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    return MarkovModel(
        order, ngrams, probs, contexts, 1 - np.bincount(context_indices, probs)
    )


def _encode_symbols(texts: pa.Array) -> Ragged:
    text_bytes = Ragged.from_binary(texts, np.uint8)
    return Ragged.from_lengths(
        np.insert(
            text_bytes.values + np.int64(1), text_bytes.offsets[1:], _BOUNDARY_SYMBOL
        ),
        text_bytes.lengths + 1,
    )


def _iter_ngrams(symbols: Ragged, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each symbol, as one array per context length from 0 to `order`."""
    ngrams = symbols.values
    positions = symbols.places()
    yield ngrams
    for lag in range(1, order + 1):
        ngrams = (
            ngrams
            | np.where(positions < lag, _BOUNDARY_SYMBOL, np.roll(symbols.values, lag))
            << _SYMBOL_BITS * lag
        )
        yield ngrams
