"""Point-in-time replay of insert-only daily loads, using only the bars available on each load date."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.measures import (
    MOVING_AVERAGE_ROWS,
    daily_return,
    moving_avg,
    trailing_measures,
)
from candlehouse.layouts import BAR_KEY
from candlehouse.operators.histories import map_histories
from candlehouse.plans.archive import DELIVERY_ORDER, get_first_copies

_CLOSE_COLUMNS = [f"close_{lag}" for lag in range(MOVING_AVERAGE_ROWS)]


def replay_loads(archive: DataFrame) -> DataFrame:
    """Compute each bar's window measures as of its load date, using only the bars loaded by then.

    Symbols loaded in date order use a regular window. Otherwise each bar depends on a different subset of the
    history, which no window frame can express, so its preceding bars are found with a logarithmic-time search.
    """
    deduplicated = get_first_copies(
        archive.select(*BAR_KEY, *DELIVERY_ORDER, "close_price")
    )
    bars = deduplicated.select(
        *BAR_KEY, F.to_date("ingestion_timestamp").alias("load_date"), "close_price"
    )
    window = Window.partitionBy("symbol").orderBy("trade_date")
    flagged = bars.withColumn(
        "overtakes", F.lag("load_date").over(window) > F.col("load_date")
    )
    flagged = flagged.withColumn(
        "in_order", F.count_if("overtakes").over(Window.partitionBy("symbol")) == 0
    )
    measures = {"moving_avg": moving_avg(window), "daily_return": daily_return(window)}
    in_order_results = (
        flagged.where("in_order").select(bars.columns).withColumns(measures)
    )

    out_of_order = flagged.where("NOT in_order").selectExpr(
        "symbol",
        "unix_date(trade_date) AS day",
        "unix_date(load_date) AS load_day",
        "close_price AS close_0",
    )
    schema = f"symbol string, day int, load_day int, {', '.join(f'{name} double' for name in _CLOSE_COLUMNS)}"
    search_results = map_histories(
        out_of_order, _with_point_in_time_closes, schema, stock="symbol", day="day"
    ).select(
        "symbol",
        F.date_from_unix_date("day"),
        F.date_from_unix_date("load_day"),
        "close_0",
        *trailing_measures(F.array(*_CLOSE_COLUMNS)).values(),
    )
    return in_order_results.union(search_results)


def find_previous_smaller_or_equal(
    values: np.ndarray, group_starts: np.ndarray, count: int
) -> list[np.ndarray]:
    """For each index, find the `count` nearest earlier ones in its group with a smaller or equal value, or -1.

    `sparse_table[level][end]` is the minimum of the 2**level values before `end`, so a search can skip whole ranges.
    """
    ends = np.arange(len(values))
    sparse_table = [np.roll(values, 1)]
    while 2 ** len(sparse_table) <= (ends - group_starts).max():
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.roll(sparse_table[-1], 2 ** (len(sparse_table) - 1)),
            )
        )
    matches = []
    for _ in range(count):
        for level in reversed(range(len(sparse_table))):
            ends = ends - 2**level * (
                (ends - 2**level >= group_starts) & (sparse_table[level][ends] > values)
            )
        matches.append(np.where(ends > group_starts, ends - 1, -1))
        ends = np.maximum(ends - 1, group_starts)
    return matches


def _with_point_in_time_closes(bars: pd.DataFrame) -> pd.DataFrame:
    group_starts = np.arange(len(bars)) - bars.groupby("symbol").cumcount().to_numpy()
    predecessors = find_previous_smaller_or_equal(
        bars["load_day"].to_numpy(), group_starts, MOVING_AVERAGE_ROWS - 1
    )
    closes = np.append(bars["close_0"].to_numpy(), np.nan)
    return bars.assign(
        **{
            name: closes[indices]
            for name, indices in zip(_CLOSE_COLUMNS[1:], predecessors)
        }
    )
