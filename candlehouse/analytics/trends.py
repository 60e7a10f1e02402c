"""Per-stock price trends: resampling, smoothing, forward filling and split adjustment."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlehouse.analytics.star import with_company_attributes
from candlehouse.functions import measures
from candlehouse.functions.dates import day_number, date_from_id
from candlehouse.layouts import FACT_KEY
from candlehouse.operators.histories import (
    first_non_null,
    exponential_moving_average,
    last_non_null,
    map_histories,
    select_positive_closes,
    stock_history_window,
)

_SPLIT_RATIOS = (2, 10)
_SPLIT_TOLERANCE = 0.04
# Relative tolerance within which a difference between two averages is treated as floating-point error.
_CROSSING_TOLERANCE = 1e-9


def price_trends(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate each stock's prices and volume by month, then roll the months up to quarters and years."""
    daily = facts.withColumn("moving_avg", measures.moving_avg(stock_history_window()))
    monthly = daily.groupBy(
        "stock_id", F.trunc(date_from_id(), "month").alias("month_start")
    ).agg(
        F.count("*").alias("trading_days"),
        F.sum("close_price").alias("close_sum"),
        F.count("close_price").alias("closes"),
        last_non_null("close_price").alias("last_close"),
        F.max_by("moving_avg", "date_id").alias("last_moving_avg"),
        F.sum("trade_volume").alias("total_volume"),
        F.max("date_id").alias("date_id"),
    )
    with_grain = monthly.selectExpr(
        "*", "explode(array('month', 'quarter', 'year')) AS grain"
    )
    periods = with_grain.groupBy(
        "stock_id", "grain", F.expr("trunc(month_start, grain) AS period_start")
    ).agg(
        F.sum("trading_days").alias("trading_days"),
        F.expr("try_divide(sum(close_sum), sum(closes)) AS mean_close"),
        last_non_null("last_close").alias("last_close"),
        F.max_by("last_moving_avg", "date_id").alias("last_moving_avg"),
        F.sum("total_volume").alias("total_volume"),
    )
    return with_company_attributes(periods, companies, "symbol").select(
        "symbol", *periods.drop("stock_id").columns
    )


def weekly_candles(facts: DataFrame) -> DataFrame:
    """Resample each stock's daily bars to weekly candles (Monday to Sunday), with a volume-weighted price."""
    typical_price = measures.approximate_vwap()
    weight = F.when(
        typical_price.isNotNull() & (F.col("trade_volume") > 0),
        F.col("trade_volume").cast("double"),
    )
    return facts.groupBy(
        "stock_id", F.trunc(date_from_id(), "week").alias("week_start")
    ).agg(
        F.expr("int(count(*)) AS trading_days"),
        first_non_null("open_price").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        last_non_null("close_price").alias("close_price"),
        F.sum("trade_volume").alias("trade_volume"),
        F.try_divide(F.sum(typical_price * weight), F.sum(weight)).alias(
            "weighted_price"
        ),
    )


def filled_daily_closes(facts: DataFrame) -> DataFrame:
    """Forward-fill closes for every calendar day between a stock's first and last fact row."""
    window = stock_history_window()
    closes = facts.select(*FACT_KEY, "close_price", date_from_id().alias("fact_date"))
    close_date = F.expr("if(close_price IS NULL, NULL, fact_date)")
    fill_ranges = closes.select(
        "stock_id",
        "fact_date",
        F.last("close_price", ignorenulls=True).over(window).alias("close_price"),
        F.max(close_date).over(window).alias("source_date"),
        F.coalesce(F.date_sub(F.lead("fact_date").over(window), 1), "fact_date").alias(
            "carried_until"
        ),
    )
    filled = fill_ranges.withColumn(
        "date", F.explode(F.sequence("fact_date", "carried_until"))
    )
    return filled.selectExpr(
        "stock_id", "date", "close_price", "source_date", "date = fact_date AS has_fact"
    )


def moving_average_crossovers(
    facts: DataFrame, fast_rows: int = 7, slow_rows: int = 30
) -> DataFrame:
    """Find the days on which the fast moving average crosses the slow one, once the slow window is full."""
    window = stock_history_window()
    averages = select_positive_closes(facts).select(
        *FACT_KEY,
        measures.moving_avg(window, fast_rows).alias("fast_avg"),
        measures.moving_avg(window, slow_rows).alias("slow_avg"),
        F.row_number().over(window).alias("rows_seen"),
    )
    valid = averages.where(
        f"rows_seen >= {slow_rows} AND abs(fast_avg - slow_avg) > {_CROSSING_TOLERANCE} * slow_avg"
    )
    signals = valid.withColumn(
        "direction", F.expr("if(fast_avg > slow_avg, 'up', 'down')")
    )
    crossovers = signals.withColumn(
        "side_before", F.lag("direction").over(window)
    ).where("direction != side_before")
    return crossovers.select(*FACT_KEY, "direction", "fast_avg", "slow_avg")


def yearly_highs_and_lows(facts: DataFrame) -> DataFrame:
    """Return each close with its 52-week closing high and low, and flag new highs and lows."""
    with_extremes = _with_prior_high_low(select_positive_closes(facts), days=52 * 7)
    return with_extremes.selectExpr(
        *FACT_KEY,
        "close_price",
        "greatest(close_price, high_before) AS high_52w",
        "least(close_price, low_before) AS low_52w",
        "(close_price > high_before) IS TRUE AS is_new_high",
        "(close_price < low_before) IS TRUE AS is_new_low",
    )


def streaks(facts: DataFrame) -> DataFrame:
    """Find each stock's streaks of consecutive bullish or bearish days. A flat or incomplete day ends a streak."""
    window = stock_history_window()
    direction = F.when(measures.is_bullish(), "bullish").when(
        measures.is_bearish(), "bearish"
    )
    with_direction = facts.withColumn("direction", direction)
    flagged = with_direction.withColumn(
        "turned", ~F.lag("direction").over(window).eqNullSafe(F.col("direction"))
    )
    with_streak_start = flagged.withColumn(
        "from_date_id", F.expr("max(if(turned, date_id, NULL))").over(window)
    )
    change_pct = measures.percent_change(
        F.max_by("close_price", "date_id"), F.min_by("open_price", "date_id")
    )
    by_streak = with_streak_start.where("direction IS NOT NULL").groupBy(
        "stock_id", "from_date_id", "direction"
    )
    return by_streak.agg(
        F.max("date_id").alias("to_date_id"),
        F.expr("int(count(*)) AS days"),
        change_pct.alias("change_pct"),
    ).select(
        "stock_id", "from_date_id", "to_date_id", "direction", "days", "change_pct"
    )


def exponential_trend(facts: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs of the close, their difference (MACD) and its 9-period signal line."""

    def compute_macd(closes: pd.DataFrame) -> pd.DataFrame:
        stock_ids = closes["stock_id"]
        fast, slow = (
            exponential_moving_average(closes["close_price"], stock_ids, 2 / (span + 1))
            for span in (12, 26)
        )
        signal = exponential_moving_average(fast - slow, stock_ids, 2 / (9 + 1))
        return closes[list(FACT_KEY)].assign(
            ema_12=fast, ema_26=slow, macd=fast - slow, macd_signal=signal
        )

    schema = "stock_id bigint, date_id int, ema_12 double, ema_26 double, macd double, macd_signal double"
    return map_histories(select_positive_closes(facts), compute_macd, schema)


def split_factors(facts: DataFrame) -> DataFrame:
    """Return each close with its `split_factor`, inferred from overnight price gaps with a near-integer ratio."""
    bars = facts.where("open_price > 0 AND close_price > 0")
    split = _match_split_ratio(F.expr("prev_close / open_price"))
    reverse_split = 1 / _match_split_ratio(F.expr("open_price / prev_close"))
    return bars.withColumn(
        "prev_close", measures.prev_close(stock_history_window())
    ).select(
        *FACT_KEY,
        "close_price",
        F.coalesce(split, reverse_split, F.lit(1.0)).alias("split_factor"),
    )


def split_adjusted_closes(facts: DataFrame) -> DataFrame:
    """Adjust each close for all later splits, so the price series is continuous across split dates."""
    # Descending date order makes this an expanding frame, so Spark updates the product instead of recomputing it.
    later_rows = (
        Window.partitionBy("stock_id")
        .orderBy(F.desc("date_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = F.coalesce(
        F.product("split_factor").over(later_rows), F.lit(1.0)
    )
    return split_factors(facts).withColumn(
        "adjusted_close", F.try_divide("close_price", adjustment_factor)
    )


def _with_prior_high_low(closes: DataFrame, days: int) -> DataFrame:
    """Add `high_before` and `low_before`: the stock's max and min close from 1 to `days` calendar days earlier.

    Spark would rescan a sliding frame for every row. Splitting the history into blocks of `days` turns each lookback
    into a prefix of the current block plus a suffix of the previous one, both of which are cheap running aggregates.
    """
    block_window = Window.partitionBy("stock_id", "block")
    prefix_window = block_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("day"))
    lookback = (
        Window.partitionBy("stock_id")
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, days)
    )

    def high_low_over(window: WindowSpec) -> Column:
        high = F.max("close_price").over(window)
        low = F.min("close_price").over(window)
        return F.struct("block", high.alias("high"), low.alias("low"))

    day_offset = F.col("day") - F.min("day").over(Window.partitionBy("stock_id"))
    with_block = closes.withColumn("day", day_number()).withColumn(
        "block", F.floor(day_offset / days)
    )
    with_extremes = with_block.withColumns(
        {"head": high_low_over(prefix_window), "tail": high_low_over(suffix_window)}
    )
    return with_extremes.withColumn("oldest", F.last("tail").over(lookback)).selectExpr(
        *closes.columns,
        "greatest(head.high, if(oldest.block < block, oldest.high, NULL)) AS high_before",
        "least(head.low, if(oldest.block < block, oldest.low, NULL)) AS low_before",
    )


def _match_split_ratio(ratio: Column) -> Column:
    """Return the supported integer split ratio within tolerance of `ratio`, or null if there is none."""
    rounded = F.rint(ratio)
    return F.when(
        rounded.between(*_SPLIT_RATIOS)
        & (F.abs(F.try_divide(ratio, rounded) - 1) <= _SPLIT_TOLERANCE),
        rounded,
    )
