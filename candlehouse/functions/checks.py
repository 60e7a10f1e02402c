"""Data quality checks for bars and company rows, expressed as non-null boolean columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlehouse.functions.dates import in_calendar
from candlehouse.layouts import OHLCV_COLUMNS, LENGTH_LIMITS, PRICE_COLUMNS


def bar_quality_checks() -> dict[str, Column]:
    """Return named conditions that flag incomplete or invalid bars. Comparisons with null count as false."""
    return {
        "bad_date": ~in_calendar("trade_date") | _any_of(["weekday(trade_date) >= 5"]),
        "missing_value": _any_of(f"{col_name} IS NULL" for col_name in OHLCV_COLUMNS),
        "non_positive_price": _any_of(f"{col_name} <= 0" for col_name in PRICE_COLUMNS),
        "broken_range": _any_of(
            [
                "high_price < greatest(open_price, low_price, close_price)",
                "low_price > least(open_price, close_price)",
            ]
        ),
        "negative_volume": _any_of(["trade_volume < 0"]),
    }


def too_long(*attributes: str) -> Column:
    """Check whether any of the given attributes exceeds its maximum length in the company dimension."""
    return _any_of(
        f"length({attribute}) > {LENGTH_LIMITS[attribute]}" for attribute in attributes
    )


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(f"({' OR '.join(conditions)}) IS TRUE")
