"""MinHash signatures and near-duplicate clustering with exact Jaccard similarity verification."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.batches import Ragged, map_texts, slice_by_bytes, sanitize_text
from candlehouse.llm.documents import document_key
from candlehouse.llm.groups import find_connected_components, group_documents
from candlehouse.llm.scratch import StageFn, broadcast_if_small, materialize, staging
from candlehouse.llm.tiles import build_similarity_edges, pairwise_intersection_sizes
from candlehouse.llm.words import generate_odd_multipliers, shingle_hashes
from candlehouse.operators.lookup import join_dimension

_SIGNATURE_DTYPE = np.dtype(">u4")
# Skip exact verification for pairs whose estimated similarity is over this many standard deviations below threshold.
_ESTIMATE_MARGIN = 4.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and operations for comparing texts.

    Words are case-folded runs of letters and digits. A text shorter than the shingle size yields one shingle. Texts
    without words, including null and empty texts, have no shingles and are treated as duplicates of one another.

    With the defaults, the false negative rate is about one in ten thousand for pairs at the threshold, and below
    one in a million at a similarity of 0.85.
    """

    shingle_words: int = 5
    permutations: int = 128
    band_rows: int = 5
    threshold: float = 0.8

    def signature(self, text: Column | str = "text") -> Column:
        """Return a binary column with the minimum 32-bit shingle hash of the text under each permutation."""
        return map_texts(self._signatures, text, "binary")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of permutations on which two signatures match."""
        hash_bytes = F.lit(_SIGNATURE_DTYPE.itemsize)
        positions = F.sequence(F.lit(1), self.permutations * hash_bytes, hash_bytes)
        matches = F.filter(
            positions,
            lambda i: F.substring(left, i, hash_bytes)
            == F.substring(right, i, hash_bytes),
        )
        return F.size(matches) / self.permutations

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `class_id`, the smallest id in its connected component of near-duplicates.

        Exact duplicates are merged first. Texts that share a signature band become candidates, are filtered on their
        full signatures, and are connected if the exact Jaccard similarity of their shingle sets meets the threshold.
        Only texts that pass the signature filter are shuffled. `class_id` is null only if all ids in the component
        are null. Duplicate input rows each produce an output row.
        """
        node = document_key()["text_hash"].alias("node")
        with staging(documents.sparkSession) as stage:
            signatures = stage(
                documents.select(document_key(), node, self.signature().alias("item"))
            )
            candidates = broadcast_if_small(
                self._suspects(signatures.dropDuplicates(["node"]), stage)
            )
            texts = (
                documents.select(document_key(), sanitize_text().alias("item"))
                .join(candidates, "key")
                .drop("key")
            )
            edges = build_similarity_edges(
                texts.dropDuplicates(["node"]), self._similar_texts, stage
            )
            groups = group_documents(signatures.drop("item"), edges, stage)
            return materialize(
                groups.select("key.doc_id", F.col("first.doc_id").alias("class_id"))
            )

    def _suspects(self, nodes: DataFrame, stage_result: StageFn) -> DataFrame:
        """Build candidate groups for exact comparison. Each node is in at most one group and has a single `key`."""
        with staging(nodes.sparkSession) as stage:
            nodes = stage(nodes)
            members = self._shared_buckets(nodes, stage).join(nodes.drop("key"), "node")
            components = find_connected_components(
                stage(build_similarity_edges(members, self._similar_signatures, stage))
            )
            endpoints = components.select(
                F.col("parent").alias("group"),
                F.explode(F.array("node", "parent")).alias("node"),
            )
            return stage_result(endpoints.distinct().join(nodes.drop("item"), "node"))

    def _shared_buckets(self, nodes: DataFrame, stage: StageFn) -> DataFrame:
        """Return the members of LSH buckets with two or more nodes, deduplicating buckets with identical members."""
        band_bytes = self.band_rows * _SIGNATURE_DTYPE.itemsize
        starts = range(1, self.permutations // self.band_rows * band_bytes, band_bytes)
        band_hashes = F.array(
            *(
                F.xxhash64(F.lit(start), F.substring("item", start, band_bytes))
                for start in starts
            )
        )
        banded = nodes.select("node", F.explode(band_hashes).alias("group"))
        buckets = banded.groupBy("group").agg(
            F.count("*").alias("size"), F.bit_xor("node").alias("members")
        )
        shared_buckets = stage(
            buckets.filter("size > 1")
            .groupBy("members")
            .agg(F.min("group").alias("group"))
        )
        return (
            join_dimension(banded, shared_buckets, ["group"], "node")
            .dropna(subset="members")
            .drop("members")
        )

    def _signatures(self, texts: pa.Array) -> pa.Array:
        """Compute signatures by multiply-add-shift universal hashing: the upper 32 bits of (a * x + b) mod 2^64."""
        shingles = shingle_hashes(texts, self.shingle_words)
        has_shingles = shingles.lengths > 0
        starts = shingles.offsets[:-1][has_shingles]
        min_hashes = np.empty((self.permutations, len(starts)), np.uint64)
        permuted = np.empty_like(shingles.values)
        for row, multiplier, increment in zip(
            min_hashes,
            generate_odd_multipliers(self.permutations, 1),
            generate_odd_multipliers(self.permutations, 2),
        ):
            np.multiply(shingles.values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.full(
            (len(texts), self.permutations), 2**32 - 1, _SIGNATURE_DTYPE
        )
        signatures[has_shingles] = min_hashes.T >> 32
        return Ragged.from_lengths(
            signatures.ravel(), [self.permutations] * len(texts)
        ).to_binary()

    def _similar_signatures(self, signatures: pa.Array) -> np.ndarray:
        hashes = Ragged.from_binary(signatures, _SIGNATURE_DTYPE)
        match_counts = pairwise_intersection_sizes(
            Ragged(hashes.places() << 32 | hashes.values, hashes.offsets)
        )
        stddev = math.sqrt(self.permutations * self.threshold * (1 - self.threshold))
        return (
            match_counts
            >= self.permutations * self.threshold - _ESTIMATE_MARGIN * stddev
        )

    def _similar_texts(self, texts: pa.Array) -> np.ndarray:
        batches = [
            shingle_hashes(texts[rows], self.shingle_words).distinct()[0]
            for rows in slice_by_bytes(texts)
        ]
        sizes = np.concatenate([batch.lengths for batch in batches])
        intersection = pairwise_intersection_sizes(
            Ragged.from_lengths(
                np.concatenate([batch.values for batch in batches]), sizes
            )
        )
        union = sizes[:, None] + sizes - intersection
        return (
            np.divide(intersection, union, out=np.ones(union.shape), where=union > 0)
            >= self.threshold
        )
