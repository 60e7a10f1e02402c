"""Time series operations on per-stock price histories, which are bounded at one row per calendar day."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.functions.measures import percent_change, prev_close

FRAME_ROWS = 200_000


def stock_history_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("stock_id").orderBy("date_id")


def first_non_null(value_col: str) -> Column:
    """Return an aggregate for the non-null value of `value_col` with the earliest `date_id`."""
    return F.expr(
        f"min_by({value_col}, date_id) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def last_non_null(value_col: str) -> Column:
    """Return an aggregate for the non-null value of `value_col` with the latest `date_id`."""
    return F.expr(
        f"max_by({value_col}, date_id) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def trailing_mean(value: Column, window_size: int) -> Column:
    """Return the mean of `value` over up to `window_size` preceding rows of the same stock.

    Uses a difference of cumulative sums so that, unlike a sliding frame, the cost is independent of `window_size`.
    `value` must be non-null, finite and free of extreme magnitudes.
    """
    window = stock_history_window()
    end_sum, start_sum = (
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -lag))
        for lag in (1, window_size + 1)
    )
    return F.try_divide(
        end_sum - F.coalesce(start_sum, F.lit(0.0)),
        F.least(F.row_number().over(window) - 1, F.lit(window_size)),
    )


def select_positive_closes(facts: DataFrame) -> DataFrame:
    """Select the key and close price of facts with a positive close, as required to compute returns."""
    return facts.where("close_price > 0").select("stock_id", "date_id", "close_price")


def compute_close_to_close_returns(facts: DataFrame) -> DataFrame:
    """Compute `prev_close` and `return_pct` for each positive close after a stock's first, spanning any date gaps."""
    lagged = select_positive_closes(facts).withColumn(
        "prev_close", prev_close(stock_history_window())
    )
    return lagged.where("prev_close IS NOT NULL").withColumn(
        "return_pct", percent_change("close_price", "prev_close")
    )


def map_histories(
    df: DataFrame,
    transform: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    stock: str = "stock_id",
    day: str = "date_id",
) -> DataFrame:
    """Apply `transform` to pandas batches of complete stock histories, sorted by the `stock` and `day` columns.

    Use this for recurrences, which window functions cannot express. Each batch holds about `FRAME_ROWS` rows, which
    amortises the call overhead across many short histories.
    """

    def transform_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(transform, rebatch_by_stock(batches, stock))

    return (
        df.repartition(stock)
        .sortWithinPartitions(stock, day)
        .mapInPandas(transform_partition, schema)
    )


def rebatch_by_stock(
    batches: Iterator[pd.DataFrame],
    stock: str = "stock_id",
    frame_rows: int = FRAME_ROWS,
) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by stock so that no stock is split across batches."""
    buffer = None
    for batch in batches:
        buffer = pd.concat([buffer, batch], ignore_index=True)
        last_stock_start = buffer[stock].searchsorted(buffer[stock].iloc[-1])
        if last_stock_start >= frame_rows:
            yield buffer.iloc[:last_stock_start]
            buffer = buffer.iloc[last_stock_start:]
    if buffer is not None:
        yield buffer


def exponential_moving_average(
    values: pd.Series, stock_ids: pd.Series, alpha: float
) -> pd.Series:
    """Compute each stock's EMA with smoothing factor `alpha`, seeded with its first non-null value."""
    return values.groupby(stock_ids).ewm(alpha=alpha, adjust=False).mean().droplevel(0)


def build_dense_matrix(
    days: pd.Series, values: pd.Series, fill: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a dense stocks-by-days matrix from per-stock arrays of days and values."""
    unique_days, column_indices = np.unique(
        np.concatenate(days.to_list()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(days)), days.map(len))
    matrix = np.full((len(days), len(unique_days)), fill)
    matrix[row_indices, column_indices] = np.concatenate(values.to_list())
    return unique_days, matrix
