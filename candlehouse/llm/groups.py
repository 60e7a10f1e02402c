"""Group near-duplicate documents by connected component, and keep one document per group."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.documents import select_one_per_key, exclude_by_keys
from candlehouse.llm.scratch import StageFn, materialize
from candlehouse.operators.components import lowest_connected
from candlehouse.operators.lookup import join_dimension

LINKS_PER_TASK = 1_000_000


def group_documents(
    documents: DataFrame, edges: DataFrame, stage: StageFn
) -> DataFrame:
    """Add `first` to rows (`key`, `node`): the smallest key in their connected component of `edges` (`left`, `right`)."""
    roots = stage(find_connected_components(stage(edges)))
    with_roots = join_dimension(documents, roots, ["node"], "key").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    with_roots = stage(with_roots)
    min_keys = stage(with_roots.groupBy("parent").agg(F.min("key").alias("first")))
    return join_dimension(with_roots, min_keys, ["parent"], "key").select(
        "key", "node", "first"
    )


def keep_first_per_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row per group from `group_documents`, even if the group's first document is duplicated."""
    key_counts = (
        groups.groupBy("key", "first")
        .count()
        .withColumn("stays", F.col("key") == F.col("first"))
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").select("key", "stays")
    )
    unique_docs = exclude_by_keys(documents, duplicate_keys)
    retained_keys = duplicate_keys.filter("stays")
    return (
        unique_docs
        if retained_keys.isEmpty()
        else unique_docs.union(select_one_per_key(documents, retained_keys))
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to the smallest node in their component, using vectorised union-find."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its `parent`, the smallest node in its connected component.

    Each task first contracts bounded chunks of edges into star graphs, which avoids most distributed iterations.
    """
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    return lowest_connected(
        edges.coalesce(num_partitions).mapInArrow(
            _contract_edges, "node bigint, parent bigint"
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["left"].to_numpy(), edges["right"].to_numpy()]),
        return_inverse=True,
    )
    parents = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)
