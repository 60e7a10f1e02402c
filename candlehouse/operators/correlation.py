"""Exact pairwise correlations within groups of stocks, without materialising a row per pair.

Each group is hash-partitioned into blocks of stocks. A pair of blocks forms a tile, which one task computes with a
few matrix products and reduces to a few rows per stock with the caller's function. A group of any size is therefore
split into tasks of bounded size. Each task builds dense return arrays only for the periods in which a stock trades,
and computes the sums for one strip of the tile's rows at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.operators.lookup import join_dimension

BLOCK_STOCKS = 1_000
_PERIOD_DAYS = 256
_STRIP_STOCKS = 128
# One-pass sums lose precision when the variance on the shared days is this small relative to the sum of squares.
_ILL_CONDITIONED_THRESHOLD = 1e-4


class Tile(NamedTuple):
    """Matrices indexed by ascending `row_ids` and `column_ids`. `correlation` is NaN for excluded pairs.

    The two sets of ids are either disjoint or identical. If identical, the matrices are symmetric.
    """

    row_ids: np.ndarray
    column_ids: np.ndarray
    correlation: np.ndarray
    shared_days: np.ndarray

    def both_ways(self) -> list["Tile"]:
        """Return the tile and, if off-diagonal, its transpose, so each stock appears as a row exactly once."""
        if np.array_equal(self.row_ids, self.column_ids):
            return [self]
        return [
            self,
            Tile(self.column_ids, self.row_ids, self.correlation.T, self.shared_days.T),
        ]


class _ReturnHistory(NamedTuple):
    """A stock's non-NaN returns, with unique days in ascending order."""

    days: np.ndarray
    returns: np.ndarray


class _Period(NamedTuple):
    """Indices of the stocks that trade in a period, with a daily presence mask and centred returns (0 if missing)."""

    stocks: np.ndarray
    present: np.ndarray
    values: np.ndarray


def reduce_correlations(
    returns: DataFrame,
    members: DataFrame,
    reduce_tile: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_shared_days: int,
    block_size: int = BLOCK_STOCKS,
) -> DataFrame:
    """Apply `reduce_tile` to tiles that together cover every pair of stocks within a group exactly once.

    `returns` has `stock_id`, `date_id` and `return_pct`; `members` has `stock_id` and `group`. Pearson correlation is
    computed over a pair's shared days if there are at least `min_shared_days` and neither series is constant on them.
    """
    points = F.sort_array(F.collect_list(F.struct("date_id", "return_pct")))
    series = (
        returns.groupBy("stock_id")
        .agg(points.alias("points"))
        .where(F.size("points") >= min_shared_days)
    )
    vectors = series.selectExpr(
        "stock_id", "points.date_id AS days", "points.return_pct AS returns"
    )
    non_constant = vectors.where("array_min(returns) < array_max(returns)")

    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_counts = join_dimension(members, block_counts, ["group"], "stock_id")
    bucketed = non_constant.join(with_counts, "stock_id").withColumn(
        "block", F.pmod(F.xxhash64("stock_id"), "blocks")
    )
    replicated = bucketed.selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
    tiles = replicated.selectExpr(
        "*",
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
    )

    def process_tile(stocks: pd.DataFrame) -> pd.DataFrame:
        return reduce_tile(
            _correlate_tile(stocks.sort_values("stock_id"), min_shared_days)
        )

    return tiles.groupBy("group", "row_block", "column_block").applyInPandas(
        process_tile, schema
    )


def _correlate_tile(stocks: pd.DataFrame, min_shared_days: int) -> Tile:
    rows, columns = (
        stocks[stocks["block"] == stocks[side]]
        for side in ("row_block", "column_block")
    )
    left, right = (
        list(map(_build_history, side["days"], side["returns"]))
        for side in (rows, columns)
    )
    days = np.unique(np.concatenate(stocks["days"].to_list()))
    right_periods = list(_iter_periods(right, days))
    correlation = np.empty((len(left), len(right)))
    shared_days = np.empty(correlation.shape, dtype=np.int32)
    for start in range(0, len(left), _STRIP_STOCKS):
        strip = slice(start, start + _STRIP_STOCKS)
        sums = _compute_pairwise_sums(
            _iter_periods(left[strip], days), right_periods, correlation[strip].shape
        )
        correlation[strip], shared_days[strip] = _pearson_from_sums(
            sums, left[strip], right, min_shared_days
        )
    if rows.index.equals(columns.index):
        np.fill_diagonal(correlation, np.nan)
        correlation = np.fmax(correlation, correlation.T)
    return Tile(
        rows["stock_id"].to_numpy(),
        columns["stock_id"].to_numpy(),
        correlation,
        shared_days,
    )


def _build_history(days: np.ndarray, returns: np.ndarray) -> _ReturnHistory:
    """Deduplicate by day, keeping the last return, then drop NaNs. Arrays that are already clean are not copied."""
    is_valid = np.append(days[:-1] != days[1:], True) & ~np.isnan(returns)
    return (
        _ReturnHistory(days, returns)
        if is_valid.all()
        else _ReturnHistory(days[is_valid], returns[is_valid])
    )


def _iter_periods(
    histories: Sequence[_ReturnHistory], days: np.ndarray
) -> Iterator[_Period]:
    """Split the sorted `days` into periods and yield the dense, mean-centred returns for each."""
    start_days = days[::_PERIOD_DAYS]
    means = [history.returns.mean() for history in histories]
    bounds = np.empty((len(start_days) + 1, len(histories)), dtype=int)
    for stock_index, history in enumerate(histories):
        bounds[:-1, stock_index], bounds[-1, stock_index] = history.days.searchsorted(
            start_days
        ), len(history.days)
    for start, lower_bounds, upper_bounds in zip(
        range(0, len(days), _PERIOD_DAYS), bounds, bounds[1:]
    ):
        period_days = days[start : start + _PERIOD_DAYS]
        stock_indices = np.flatnonzero(lower_bounds < upper_bounds)
        values = np.full((len(stock_indices), len(period_days)), np.nan)
        for row, stock_index in zip(values, stock_indices):
            history, span = histories[stock_index], slice(
                lower_bounds[stock_index], upper_bounds[stock_index]
            )
            row[period_days.searchsorted(history.days[span])] = (
                history.returns[span] - means[stock_index]
            )
        present = ~np.isnan(values)
        yield _Period(stock_indices, present, np.where(present, values, 0))


def _compute_pairwise_sums(
    left: Iterable[_Period], right: Iterable[_Period], shape: tuple[int, int]
) -> np.ndarray:
    """Sum 1, x, y, x*x, y*y and x*y for each pair of stocks over the days on which both have a value.

    Most stocks cover only a small part of the date range, so each period multiplies only the stocks that trade in it.
    """
    sums = np.zeros((6, *shape))
    for (rows, has_x, x), (columns, has_y, y) in zip(left, right, strict=True):
        has_x = has_x.astype(float)
        has_y = has_y.astype(float)
        pairs = np.ix_(rows, columns)
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (left_factor, right_factor) in zip(sums, factors, strict=True):
            total[pairs] += left_factor @ right_factor.T
    return sums


def _pearson_from_sums(
    sums: np.ndarray,
    left: Sequence[_ReturnHistory],
    right: Sequence[_ReturnHistory],
    min_shared_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the correlation and shared-day count from `sums` for every pair of `left` and `right` histories."""
    shared_days, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / shared_days
        centred_yy = sum_yy - sum_y**2 / shared_days
        correlation = (sum_xy - sum_x * sum_y / shared_days) / np.sqrt(
            centred_xx * centred_yy
        )

    has_min_days = shared_days >= min_shared_days
    ill_conditioned = has_min_days & (
        (centred_xx <= _ILL_CONDITIONED_THRESHOLD * sum_xx)
        | (centred_yy <= _ILL_CONDITIONED_THRESHOLD * sum_yy)
    )
    for row, column in zip(*np.nonzero(ill_conditioned)):
        correlation[row, column] = _pearson_two_pass(left[row], right[column])
    return np.where(has_min_days, correlation.clip(-1, 1), np.nan), shared_days


def _pearson_two_pass(left: _ReturnHistory, right: _ReturnHistory) -> float:
    """Compute Pearson correlation after centring the pair on its shared days. Slower, but numerically stable."""
    _, left_indices, right_indices = np.intersect1d(
        left.days, right.days, assume_unique=True, return_indices=True
    )
    x = left.returns[left_indices]
    y = right.returns[right_indices]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return x @ y / (np.linalg.norm(x) * np.linalg.norm(y))
