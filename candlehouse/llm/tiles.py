"""Link similar members within candidate groups of any size, using bounded tasks and without materializing pairs.

Each group is hash-partitioned into blocks. A task compares the members of one tile (at most two blocks) using a
matrix product and returns one edge per member. Most groups fit in a single block and need no further work.

A larger group is first compared against its block 0 only. Members connected to that block's highest-degree node
form the group's core and need no further comparison with each other, so large sets of near-duplicates take linear
time. Members outside the core are then compared against all members, tile by tile, so that no connection is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.llm.batches import Ragged
from candlehouse.llm.groups import find_component_roots
from candlehouse.llm.scratch import StageFn, broadcast_if_small

BLOCK_MEMBERS = 256
BLOCK_BYTES = 1 << 20

_COLUMNS_PER_PRODUCT = 2048

SimilarityFn = Callable[[pa.Array], np.ndarray]


def build_similarity_edges(
    members: DataFrame, similarity_fn: SimilarityFn, stage: StageFn
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all similar pairs within each group.

    `members` has the columns `group`, `node` and `item`. `similarity_fn` maps items to a symmetric boolean matrix.
    """
    load = F.greatest(
        F.least(F.octet_length("item") / BLOCK_BYTES, F.lit(1)),
        F.lit(1 / BLOCK_MEMBERS),
    )
    members = stage(members.withColumn("load", load))
    large_groups = stage(
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .filter("blocks > 1")
    )
    large_groups = broadcast_if_small(large_groups)
    edges = stage(
        _compare_tiles(_tiles_with_block_zero(members, large_groups), similarity_fn)
    )
    if not large_groups.isEmpty():
        core = (
            edges.join(large_groups, "group")
            .groupBy("group", "node")
            .agg(F.bool_or("in_core").alias("in_core"))
        )
        flagged_members = stage(
            members.join(large_groups, "group", "left_semi").join(
                core, ["group", "node"]
            )
        )
        edges = edges.union(
            _compare_tiles(_tiles_outside_core(flagged_members, stage), similarity_fn)
        )
    return edges.filter("lowest != node").select(
        F.col("lowest").alias("left"), F.col("node").alias("right")
    )


def pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of rows. Values must be unique within each row."""
    order = np.argsort(sets.values)
    _, freqs = np.unique(sets.values[order], return_counts=True)
    # Only values that appear in multiple rows get a column in the incidence matrix.
    columns = Ragged.from_lengths(
        sets.rows()[order][np.repeat(freqs > 1, freqs)], freqs[freqs > 1]
    )
    column_indices = columns.rows()
    num_rows = len(sets.lengths)
    counts = np.zeros((num_rows, num_rows), np.float32)
    for start in range(0, len(columns.offsets) - 1, _COLUMNS_PER_PRODUCT):
        offsets = columns.offsets[start : start + _COLUMNS_PER_PRODUCT + 1]
        entries = slice(offsets[0], offsets[-1])
        incidence = np.zeros((num_rows, len(offsets) - 1), np.float32)
        incidence[columns.values[entries], column_indices[entries] - start] = 1
        counts += incidence @ incidence.T
    np.fill_diagonal(counts, sets.lengths)
    return counts


def _tiles_with_block_zero(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    assigned = (
        members.join(large_groups, "group", "left")
        .fillna({"blocks": 1})
        .withColumn("block", _block("blocks"))
    )
    tile_ids = F.expr(
        "if(block = 0 AND blocks > 1, sequence(1, blocks - 1), array(block))"
    )
    return assigned.withColumn("tile", F.explode(tile_ids))


def _tiles_outside_core(flagged_members: DataFrame, stage: StageFn) -> DataFrame:
    """Reassign members to blocks and build a tile for each pair that includes a non-core block.

    The `outside` (non-core) blocks are numbered first, followed by the `inside` (core) blocks.
    """
    block_counts = flagged_members.groupBy("group").agg(
        F.expr("ceil(sum(if(in_core, 0, load))) AS outside"),
        F.expr("ceil(sum(if(in_core, load, 0))) AS inside"),
    )
    block_id = F.when(F.col("in_core"), F.col("outside") + _block("inside")).otherwise(
        _block("outside")
    )
    return (
        flagged_members.join(
            broadcast_if_small(stage(block_counts.filter("outside > 0"))), "group"
        )
        .withColumn("block", block_id)
        .withColumn(
            "partner",
            F.explode(F.expr("sequence(0, outside + if(in_core, 0, inside) - 1)")),
        )
        .withColumn(
            "tile",
            F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
        )
    )


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _compare_tiles(tiles: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    def label_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        adjacency = similarity_fn(tile["item"].combine_chunks())
        roots = find_component_roots(*np.nonzero(np.triu(adjacency, 1)), len(tile))
        block0 = np.flatnonzero(tile["block"].to_numpy() == 0)
        core_root = (
            roots[block0[adjacency[np.ix_(block0, block0)].sum(axis=1).argmax()]]
            if len(block0)
            else -1
        )
        nodes = tile["node"].to_numpy()
        return pa.table(
            {
                "group": tile["group"],
                "node": nodes,
                "lowest": nodes[roots],
                "in_core": roots == core_root,
            }
        )

    grouped = tiles.select("group", "tile", "block", "node", "item").groupBy(
        "group", "tile"
    )
    return grouped.applyInArrow(
        label_components, "group bigint, node bigint, lowest bigint, in_core boolean"
    )
