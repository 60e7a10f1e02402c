"""Vectorized tokenization and word and shingle hashing for batches of texts, with no per-word Python loop."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlehouse.llm.batches import Ragged, lengths_to_offsets, ragged_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def split_on_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace into non-empty Arrow strings."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = Ragged.from_lengths(
        word_lists.flatten(), pc.list_value_length(word_lists).to_numpy()
    )
    is_non_empty = pc.binary_length(words.values).to_numpy() > 0
    return words if is_non_empty.all() else words.select(is_non_empty)


class NormalizedWords:
    """The alphanumeric tokens of each text, after NFKC normalization and case folding."""

    def __init__(self, texts: pa.Array):
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *normalized, ""]).encode("utf-32-le"), np.uint32
        )
        is_alnum = np.strings.isalnum(
            np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
        ).take(code_points)
        boundaries = np.flatnonzero(is_alnum[1:] != is_alnum[:-1])
        self._before = boundaries[0::2]
        self._last = boundaries[1::2]
        self._offsets = np.searchsorted(
            self._before, lengths_to_offsets([len(text) + 1 for text in normalized])
        )
        powers = np.cumprod(np.full(len(code_points), _GOLDEN, np.uint64))
        self._running = np.cumsum(code_points * powers)
        # These factors cancel the power at each word's start offset, making its polynomial hash position-independent.
        self._rewind = powers[-1 - self._before] * np.uint64(
            pow(_GOLDEN, -len(code_points), 2**64)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self._offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word."""
        return Ragged(
            mix64(
                (self._running[self._last] - self._running[self._before]) * self._rewind
            ),
            self._offsets,
        )

    def beginnings(self, length: int) -> Ragged:
        """Return a 64-bit hash of each word's `length`-character prefix, skipping shorter words.

        The bits are inverted to keep prefix hashes distinct from whole-word hashes.
        """
        word_indices = Ragged(np.arange(len(self._last)), self._offsets).select(
            self._last - self._before >= length
        )
        before_start = self._before[word_indices.values]
        inverse_powers = self._rewind[word_indices.values]
        return Ragged(
            ~mix64(
                (self._running[before_start + length] - self._running[before_start])
                * inverse_powers
            ),
            word_indices.offsets,
        )


def shingle_spans(words: Ragged, size: int) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's shingles in the flattened word array.

    A text with fewer than `size` words has one shingle, or none if it has no words.
    """
    counts = np.maximum(words.lengths - size + 1, np.minimum(words.lengths, 1))
    starts = ragged_ranges(words.offsets[:-1], counts)
    return starts, starts.values + np.repeat(np.minimum(words.lengths, size), counts)


def shingle_hashes(texts: pa.Array, size: int) -> Ragged:
    """Return a 64-bit hash of every shingle of `size` normalized words, including duplicates."""
    word_hashes = NormalizedWords(texts).hashes()
    starts, ends = shingle_spans(word_hashes, size)
    hash_sums = np.zeros(len(ends), np.uint64)
    for offset, multiplier in enumerate(generate_odd_multipliers(size)):
        indices = starts.values + offset
        hash_sums += (
            word_hashes.values.take(indices, mode="clip")
            * multiplier
            * (indices < ends)
        )
    return Ragged(mix64(hash_sums), starts.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(_MIX_A)
    values = (values ^ values >> 27) * np.uint64(_MIX_B)
    return values ^ values >> 31


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN) + np.uint64(seed)
    ) | np.uint64(1)
