"""Test the skew-resistant operators against their single-task reference implementations."""

import random
import tracemalloc
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from candlehouse.operators.components import lowest_connected
from candlehouse.operators.correlation import BLOCK_STOCKS, _correlate_tile
from candlehouse.operators.histories import rebatch_by_stock
from candlehouse.operators.lookup import join_dimension
from candlehouse.operators.ordering import (
    number_rows,
    number_within_group,
    apply_blocked_window,
    rank_within_group,
)
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in a third of rows, null keys in another third, and many tied or null scores."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 9), 0) AS score"
    )


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def make_full_tile(history_days):
    """Build two full blocks of synthetic stocks with random returns and random start days within a 4,000-day range."""
    rng = np.random.default_rng(3)
    ids = np.arange(2 * BLOCK_STOCKS)
    start_days = rng.integers(4000 - history_days, size=len(ids))
    days = [
        np.arange(start, start + history_days, dtype=np.int32) for start in start_days
    ]
    stocks = pd.DataFrame(
        {
            "stock_id": ids,
            "days": days,
            "returns": list(rng.normal(size=(len(ids), history_days))),
        }
    )
    return stocks.assign(block=ids // BLOCK_STOCKS, row_block=0, column_block=1)


def correlate_with_peak_memory(stocks):
    tracemalloc.start()
    try:
        return (
            _correlate_tile(stocks, min_shared_days=60),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_number_rows_assigns_consecutive_numbers(planned_as_large, skewed):
    numbered_df = number_rows(skewed, [F.desc("score"), "id"], "number", start=-4)
    expected_df = skewed.withColumn(
        "number", F.row_number().over(Window.orderBy(F.desc("score"), "id")) - 5
    )
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(expected_df)
    assert largest_task_share(numbered_df) < 0.3


def test_number_within_group_matches_window_functions(planned_as_large, skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id",
        F.row_number().over(window.orderBy("score", "id")),
        F.count("*").over(window),
    )
    assert collect_sorted_tuples(
        number_within_group(skewed, ["key"], ["score", "id"]),
        "id",
        "position",
        "group_size",
    ) == collect_sorted_tuples(expected_df)


def test_ties_share_a_rank_across_partitions(planned_as_large, skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("score")))
    expected_df = skewed.withColumn("rank", F.when(F.isnotnull("score"), rank))
    assert collect_sorted_tuples(
        rank_within_group(skewed, ["key"], "score", "id", "rank")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("block_rows", [6, 100])
def test_blocked_window_spans_blocks_but_not_partition_keys(
    planned_as_large, skewed, block_rows
):
    def add_recent_ids(df, window):
        return df.withColumn(
            "recent", F.collect_list("id").over(window.rowsBetween(-6, 0))
        )

    numbered_df = number_rows(skewed, ["key", "id"], "position")
    actual_df = apply_blocked_window(
        numbered_df, ["key"], "position", 6, add_recent_ids, block_rows
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        add_recent_ids(numbered_df, Window.partitionBy("key").orderBy("id"))
    )


def test_join_dimension_broadcasts_small_dimension(spark, skewed):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_dimension(skewed, spark.range(40).toDF("key"), ["key"], "id")
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_join_dimension_salts_hot_keys_when_too_large_to_broadcast(
    spark, planned_as_large, skewed, key_type
):
    df = skewed.withColumn("key", F.col("key").cast(key_type))
    dimension_df = spark.range(40).selectExpr(f"{key_type}(id) AS key", "-id AS label")
    joined_df = join_dimension(df, dimension_df, ["key"], "id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(dimension_df, "key", "left")
    )
    assert largest_task_share(joined_df) < 1 / 3


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(1000), 90)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    edges = [
        {"node": max(pair), "parent": min(pair)}
        for chain in chains
        for pair in zip(chain, chain[1:])
    ]
    components_df = lowest_connected(spark.createDataFrame(pa.Table.from_pylist(edges)))
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_full_tile_of_short_histories_allocates_no_memory_for_missing_days():
    stocks = make_full_tile(history_days=200)
    tile, peak_bytes = correlate_with_peak_memory(stocks)
    assert peak_bytes < 50_000_000
    returns = [
        pd.Series(values, days)
        for days, values in zip(stocks["days"], stocks["returns"])
    ]
    for row in (0, BLOCK_STOCKS // 2, BLOCK_STOCKS - 1):
        expected = [
            returns[row].corr(other, min_periods=60) for other in returns[BLOCK_STOCKS:]
        ]
        np.testing.assert_allclose(tile.correlation[row], expected, rtol=0, atol=1e-12)


def test_full_tile_of_long_histories_and_its_transpose_share_bounded_memory():
    tile, peak_bytes = correlate_with_peak_memory(make_full_tile(history_days=3900))
    assert peak_bytes < 100_000_000
    original, transposed = tile.both_ways()
    assert [*original.row_ids, *transposed.row_ids] == list(range(2 * BLOCK_STOCKS))
    assert np.array_equal(original.correlation, transposed.correlation.T)
    assert np.shares_memory(original.correlation, transposed.correlation)


def test_rebatch_by_stock_keeps_each_stock_in_one_batch():
    pdf = pd.DataFrame({"stock_id": [1] * 7 + [2] + [3] * 4 + [4] * 9 + [5]})
    input_batches = (pdf.iloc[start : start + 3] for start in range(0, len(pdf), 3))
    output_batches = list(rebatch_by_stock(input_batches, frame_rows=4))
    assert [list(batch["stock_id"].unique()) for batch in output_batches] == [
        [1, 2],
        [3],
        [4],
        [5],
    ]
    assert list(pd.concat(output_batches)["stock_id"]) == list(pdf["stock_id"])
