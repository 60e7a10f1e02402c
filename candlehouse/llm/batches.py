"""Helpers for processing Arrow batches of text with NumPy in bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kernels allocate several arrays of 8 bytes per character. This slice size keeps them roughly within the CPU caches.
SLICE_BYTES = 1 << 18


class Ragged(NamedTuple):
    """Variable-length rows stored in one flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: Any
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: Any, lengths: Any) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        return cls.from_lengths(
            lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def from_binary(cls, array: pa.BinaryArray, dtype: Any) -> "Ragged":
        """Return a zero-copy view of each row's bytes as `dtype` values."""
        array = array.cast(pa.binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(
            offsets, np.int32, len(array) + 1, 4 * array.offset
        ).astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, by row."""
        return np.bincount(self.rows(), weights, len(self.offsets) - 1).astype(
            np.float64
        )

    def select(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask. Rows may become empty."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values.take(indices), np.searchsorted(indices, self.offsets))

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = np.concatenate(
            [np.sort(row) for row in np.split(self.values, self.offsets[1:-1])]
        )
        is_first = self.places() == 0
        is_first[1:] |= values[1:] != values[:-1]
        return Ragged(values, self.offsets).select(is_first), np.diff(
            np.flatnonzero(is_first), append=len(values)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.offsets) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> Ragged:
    """Build one range per row from the given starts, lengths and step."""
    repeated_starts = Ragged.from_lengths(np.repeat(starts, lengths), lengths)
    return Ragged(
        repeated_starts.values + step * repeated_starts.places(),
        repeated_starts.offsets,
    )


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string or binary array into slices that exceed `max_bytes` by at most their last element."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // max_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of `column`."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It receives sanitized, non-null texts in slices."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(sanitize_text(text))


def to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    """Encode the nonzero entries of a flat array as a task's partial result for `sum_partition_arrays`."""
    nonzero_indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": nonzero_indices, "amount": values[nonzero_indices].astype(np.float64)}
    )


def sum_partition_arrays(
    df: DataFrame, partition_func: Callable[[Iterator], Iterator], size: int
) -> np.ndarray:
    """Sum the per-partition arrays from `partition_func`. Spark aggregates them, so only the total is collected."""
    sparse_sums = (
        df.mapInArrow(partition_func, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    sums = np.zeros(size)
    sums[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    return sums


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its code. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
