"""The eight measures derived from daily bars. Results are unrounded; null operands and division by zero yield null."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

MOVING_AVERAGE_ROWS = 7


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from `base` to `value`."""
    value, base = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (value, base)
    )
    return F.try_divide(value - base, base) * 100


def price_change() -> Column:
    """Return the price change from open to close."""
    return F.expr("close_price - open_price")


def price_change_pct() -> Column:
    """Return the percentage change from open to close."""
    return percent_change("close_price", "open_price")


def range_pct() -> Column:
    """Return the high-low range as a percentage of the open. Stored as `daily_volatility_pct`."""
    return F.expr("try_divide(high_price - low_price, open_price) * 100")


def approximate_vwap() -> Column:
    """Approximate the volume-weighted average price as the mean of the OHLC prices."""
    return F.expr("(open_price + high_price + low_price + close_price) / 4")


def is_bullish() -> Column:
    """Check whether the close is above the open. Return false if either price is null."""
    return F.expr("(close_price > open_price) IS TRUE")


def is_bearish() -> Column:
    """Check whether the close is below the open. Return false if either price is null."""
    return F.expr("(close_price < open_price) IS TRUE")


def moving_avg(history: WindowSpec, window_size: int = MOVING_AVERAGE_ROWS) -> Column:
    """Average the close over the last `window_size` rows. Nulls count toward the window size but not the average."""
    return F.avg("close_price").over(history.rowsBetween(1 - window_size, 0))


def prev_close(history: WindowSpec) -> Column:
    """Return the previous row's close in the `history` window, regardless of date gaps."""
    return F.lag("close_price").over(history)


def daily_return(history: WindowSpec) -> Column:
    """Return the percentage change from the previous row's close to the current close."""
    return percent_change("close_price", prev_close(history))


def with_measures(bars: DataFrame, history: WindowSpec) -> DataFrame:
    """Add all eight measure columns. The `history` window defines how bars are partitioned and ordered."""
    return bars.withColumns(
        {
            "moving_avg": moving_avg(history),
            "price_change": price_change(),
            "price_change_pct": price_change_pct(),
            "daily_volatility_pct": range_pct(),
            "approximate_vwap": approximate_vwap(),
            "is_bullish_day": is_bullish(),
            "is_bearish_day": is_bearish(),
            "daily_return": daily_return(history),
        }
    )


def trailing_measures(closes: Column) -> dict[str, Column]:
    """Compute `moving_avg` and `daily_return` from an array of trailing closes, starting with the current bar's."""
    non_null_closes = F.array_compact(closes)
    return {
        "moving_avg": F.try_divide(
            F.aggregate(non_null_closes, F.lit(0.0), lambda acc, x: acc + x),
            F.size(non_null_closes),
        ),
        "daily_return": percent_change(F.get(closes, 0), F.get(closes, 1)),
    }
