"""Row numbers, ranks and trailing windows over groups that are too large for one task.

A standard window sends each group to a single task. These operators range-partition and sort the rows instead, then
combine only the per-partition row counts. The sort key must be unique, so that ties can also span partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.runtime import checkpoint

BLOCK_ROWS = 1_000


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], into: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as the column `into`, ordered by `order_by` and beginning at `start`."""
    partitioned = _sort_into_slices(df, order_by)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _row"
    )
    return partitioned.withColumn(into, row_number).drop("_slice", "_row")


def number_within_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`. Null keys form their own group."""
    partitioned = _sort_into_slices(df, [*group_cols, *order_by])
    return _with_position(partitioned, partitioned, group_cols).drop("_slice", "_row")


def rank_within_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, id_col: str, into: str
) -> DataFrame:
    """Add the SQL RANK within each group, by descending `score_col`, as `into`. Null scores get a null rank."""
    partitioned = _sort_into_slices(
        df, [*group_cols, F.desc_nulls_last(score_col), id_col]
    )
    numbered = (
        _with_position(partitioned, partitioned, group_cols)
        .withColumnRenamed("position", into)
        .drop("group_size")
    )
    with_tie_position = _with_position(numbered, partitioned, [*group_cols, score_col])
    rank = F.when(F.col(score_col).isNotNull(), F.col(into) - F.col("position") + 1)
    return with_tie_position.select(*df.columns, rank.alias(into))


def apply_blocked_window(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    block_size: int = BLOCK_ROWS,
) -> DataFrame:
    """Evaluate window functions that need at most `lookback` preceding rows, over groups of any size.

    `position_col` must number each group's rows consecutively. Groups are split into blocks, each overlapping the
    previous one by `lookback` rows. `transform` receives the DataFrame and window spec, and adds the window columns.
    """
    if lookback > block_size:
        raise ValueError(
            f"A block of {block_size} rows cannot lend {lookback} rows to the next."
        )
    primary_block_sql = f"{position_col} div {block_size}"
    block_ids = F.expr(
        f"sequence({primary_block_sql}, ({position_col} + {lookback}) div {block_size})"
    )
    overlapping = df.withColumn("_block", F.explode(block_ids))
    windowed = transform(
        overlapping, Window.partitionBy(*group_cols, "_block").orderBy(position_col)
    )
    return windowed.filter(f"_block = {primary_block_sql}").drop("_block")


def _sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition id (`_slice`) and the row index within it (`_row`).

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same ids and indices.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    return checkpoint(
        partitioned.withColumns({"_slice": F.spark_partition_id(), "_row": row_index})
    )


def _with_position(
    df: DataFrame, partitioned: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `position` and `group_size` to `df`, which must have the `_slice` and `_row` values of `partitioned`."""
    group_key = F.struct(*group_cols).alias("_group")
    partition_stats = partitioned.groupBy(group_key, "_slice").agg(
        F.min("_row").alias("first_row"), F.count("*").alias("size")
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "_slice",
        "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - size - first_row + 1 AS _shift",
        "sum(size) OVER (PARTITION BY _group) AS group_size",
    )
    with_offsets = df.select("*", group_key).join(offsets, ["_group", "_slice"])
    return with_offsets.withColumn("position", F.expr("_row + _shift")).drop(
        "_group", "_shift"
    )
