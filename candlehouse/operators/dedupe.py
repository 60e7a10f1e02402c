"""Deduplicate rows by key. Both variants use aggregates, so partial aggregation drops duplicates before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, key_cols, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(values, F.struct(*order_by)).alias("chosen"))
        .select(*key_cols, "chosen.*")
    )
