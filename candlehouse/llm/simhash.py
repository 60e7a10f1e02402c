"""Near-duplicate detection using SimHash fingerprints, with Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, then by the pigeonhole
principle one segment is equal, and the next differs in at most two bits and so shares a fuzzy hash. Pairing each
segment with each fuzzy hash of the next gives about 16 join keys per fingerprint. For Hamming distances of three or
four, two adjacent segments each differ in at most two bits, and both are fuzzy-hashed. Fingerprints are joined on
the keys and then verified, so there are no false negatives or false positives.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlehouse.llm import golay
from candlehouse.llm.batches import Ragged, map_texts
from candlehouse.llm.documents import document_key
from candlehouse.llm.groups import keep_first_per_group, group_documents
from candlehouse.llm.scratch import StageFn, materialize, staging
from candlehouse.llm.words import shingle_spans, split_on_whitespace
from candlehouse.operators.lookup import join_dimension

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints in larger buckets are connected through their midpoints instead of being compared pairwise.
MAX_PAIRWISE_BUCKET_SIZE = 32

_SEED = 42
_MAX_SUPPORTED_DISTANCE = 4
# The bit offset and length of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, its `fingerprint` in hex, and the `component_id` of its group.

    Texts are split into words on ASCII whitespace, with only A to Z lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 shingle hashes, so a tie gives 0. A text shorter than the shingle size yields one
    shingle; a null, empty or blank text has fingerprint zero and is matched like any other.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. A group's id is its
    smallest `doc_id`, and is null only if all its ids are null. Duplicate input rows each produce an output row.
    """
    return _compute_groups(documents, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each `simhash_groups` group to the single row with the smallest id, preserving all columns.

    Null ids sort last. Ties on id are broken deterministically by row content.
    """
    return keep_first_per_group(
        documents, _compute_groups(documents, shingle_words, max_distance)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the 64-bit SimHash fingerprint of each text."""
    words = split_on_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    delimited_words = Ragged.from_binary(
        pc.binary_join_element_wise(words.values, "", " "), np.uint8
    )
    starts, ends = shingle_spans(words, shingle_words)
    text_bytes = delimited_words.values.tobytes()
    spans = zip(
        delimited_words.offsets[starts.values].tolist(),
        (delimited_words.offsets[ends] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], _SEED) for start, end in spans], "<u8"
    )
    # Count set bits one byte at a time: multiply each text's histogram of byte values by the bits of those values.
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bin_offsets = starts.rows() * 256
    histograms = (
        np.bincount(bin_offsets + byte_col, minlength=256 * len(texts))
        for byte_col in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bit_table for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > starts.lengths[:, None], bitorder="little").view(
            "<i8"
        )
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, stage: StageFn
) -> DataFrame:
    """Build edges (`left`, `right`) between distinct fingerprints (`node`).

    The edges yield the same connected components as the set of all pairs within `max_distance`.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The bit distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE}."
        )

    @F.arrow_udf("array<bigint>")
    def bucket_keys_udf(simhashes: pa.Array) -> pa.Array:
        return _bucket_keys(simhashes.to_numpy(), max_distance).to_lists()

    bucketed = nodes.select("node", F.explode(bucket_keys_udf("node")).alias("bucket"))
    bucket_sizes = stage(bucketed.groupBy("bucket").count().filter("count > 1"))
    candidates = stage(
        join_dimension(bucketed, bucket_sizes, ["bucket"], "node").dropna(
            subset="count"
        )
    )
    small_buckets = candidates.filter(F.col("count") <= MAX_PAIRWISE_BUCKET_SIZE)
    left, right = (
        small_buckets.select("bucket", F.col("node").alias(side))
        for side in ("left", "right")
    )
    is_match = (F.col("left") < F.col("right")) & (
        F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
    )
    pairs = left.join(right, "bucket").filter(is_match).select("left", "right")
    large_bucket_nodes = (
        candidates.filter(F.col("count") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("node")
        .distinct()
    )
    return pairs.union(_build_midpoint_edges(large_bucket_nodes, max_distance))


def _compute_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = map_texts(
        partial(fingerprints, shingle_words=shingle_words), "text", "bigint"
    )
    with staging(documents.sparkSession) as stage:
        fingerprinted = stage(
            documents.select(document_key(), fingerprint.alias("node"))
        )
        edges = build_fingerprint_edges(
            fingerprinted.select("node").distinct(), max_distance, stage
        )
        return materialize(group_documents(fingerprinted, edges, stage))


def _bucket_keys(simhashes: np.ndarray, max_distance: int) -> Ragged:
    segments = [simhashes >> offset & (1 << length) - 1 for offset, length in _SEGMENTS]
    fuzzy_hashes = np.stack(
        [golay.fuzzy_hashes(segment) for segment in segments], axis=1
    )
    anchors = (
        np.stack(segments, axis=1)[:, :, None]
        if max_distance <= golay.TOLERATED_ERRORS
        else fuzzy_hashes
    )
    anchors = anchors[:, :, :, None]
    next_hashes = np.roll(fuzzy_hashes, -1, axis=1)[:, :, None, :]
    segment_indices = np.arange(len(segments))[:, None, None]
    keys = (
        segment_indices << golay.WORD_BITS | anchors
    ) << golay.INDEX_BITS | next_hashes
    is_valid = (anchors >= 0) & (next_hashes >= 0)
    return Ragged.from_lengths(keys[is_valid], is_valid.sum(axis=(1, 2, 3)))


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges in time linear in the number of fingerprints, however densely they cluster.

    Two fingerprints match if and only if some midpoint lies within `max_distance // 2` bits of one and within the
    remaining distance of the other. Each fingerprint is therefore exploded to all points within that remaining
    distance, and connected to the smallest fingerprint within `max_distance // 2` bits of each point.
    """
    radius = max_distance // 2
    bit_combinations = (
        bits
        for count in range(max_distance - radius + 1)
        for bits in combinations(range(64), count)
    )
    flip_masks = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    probes = nodes.withColumn(
        "flip", F.explode(F.lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    midpoint_window = Window.partitionBy(F.col("node").bitwiseXOR(F.col("flip")))
    min_node = F.min(F.when(F.bit_count("flip") <= radius, F.col("node"))).over(
        midpoint_window
    )
    return probes.select(min_node.alias("left"), F.col("node").alias("right")).filter(
        F.col("left") != F.col("right")
    )
