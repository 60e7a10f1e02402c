"""Risk reports: volatility, drawdown, value at risk, volume spikes and return distributions."""

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.analytics.star import with_company_attributes
from candlehouse.functions import measures
from candlehouse.functions.dates import date_from_id
from candlehouse.layouts import FACT_KEY
from candlehouse.operators.histories import (
    compute_close_to_close_returns,
    exponential_moving_average,
    map_histories,
    select_positive_closes,
    stock_history_window,
)

TRADING_DAYS_PER_YEAR = 252


def volatility_insights(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Summarise daily ranges and the standard deviation of daily returns, per symbol and pooled per sector."""
    daily_metrics = facts.select(
        "stock_id",
        measures.range_pct().alias("range_pct"),
        measures.daily_return(stock_history_window()).alias("return_pct"),
    )
    unpivoted = with_company_attributes(
        daily_metrics, companies, "symbol", "sector"
    ).unpivot(["range_pct", "return_pct"], ["symbol", "sector"], "scope", "label")
    return unpivoted.groupBy("scope", "label").agg(
        F.count("*").alias("bars"),
        F.avg("range_pct").alias("mean_range_pct"),
        F.max("range_pct").alias("max_range_pct"),
        F.stddev_samp("return_pct").alias("return_stddev"),
    )


def rolling_volatility(facts: DataFrame) -> DataFrame:
    """Compute annualised volatility (%) over each stock's last 20 and 60 returns; null until the window is full.

    Spark recomputes a sliding frame for every row, so only the 20-row frame is aggregated directly. The 60-row
    result is pooled from three 20-row frames by adding their within-group and between-group sums of squares.
    """
    window = stock_history_window()
    returns = select_positive_closes(facts).withColumns(
        {
            "return_pct": measures.daily_return(window),
            "returns_seen": F.row_number().over(window) - 1,
        }
    )
    short_window = window.rowsBetween(-19, 0)
    rolling_stats = returns.withColumns(
        {
            "mean": F.avg("return_pct").over(short_window),
            "squares": F.when(
                F.col("returns_seen") >= 20,
                20 * F.var_pop("return_pct").over(short_window),
            ),
        }
    )
    means, sum_squares = (
        [F.lag(name, offset).over(window) for offset in (0, 20, 40)]
        for name in ("mean", "squares")
    )
    pooled_sum_squares = sum(sum_squares) + 20 / 3 * sum(
        (a - b) ** 2 for a, b in combinations(means, 2)
    )
    return rolling_stats.select(
        *FACT_KEY,
        F.sqrt(F.col("squares") / 19 * TRADING_DAYS_PER_YEAR).alias("volatility_20"),
        F.sqrt(pooled_sum_squares / 59 * TRADING_DAYS_PER_YEAR).alias("volatility_60"),
    )


def max_drawdown(facts: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown, with its peak, trough and recovery dates."""
    peaks = select_positive_closes(facts).withColumn(
        "peak", F.max("close_price").over(stock_history_window())
    )
    drawdowns = peaks.withColumn(
        "drawdown", F.expr("(peak - close_price) / peak * 100")
    )
    earliest_trough = F.expr(
        "max_by(if(drawdown > 0, struct(date_id, peak), NULL), struct(drawdown, -date_id))"
    )
    with_trough = drawdowns.withColumn(
        "trough", earliest_trough.over(Window.partitionBy("stock_id"))
    )
    at_peak = "close_price >= trough.peak"
    return with_trough.groupBy("stock_id").agg(
        F.max("drawdown").alias("max_drawdown_pct"),
        F.expr(
            f"max(date_id) FILTER (WHERE {at_peak} AND date_id < trough.date_id) AS peak_date_id"
        ),
        F.max("trough.date_id").alias("trough_date_id"),
        F.expr(
            f"min(date_id) FILTER (WHERE {at_peak} AND date_id > trough.date_id) AS recovery_date_id"
        ),
    )


def value_at_risk(facts: DataFrame) -> DataFrame:
    """Compute historical one-day 95% VaR and expected shortfall: the cutoff and mean of the worst 5% of returns."""
    window = Window.partitionBy("stock_id")
    ranked = compute_close_to_close_returns(facts).withColumns(
        {
            "place": F.row_number().over(window.orderBy("return_pct")),
            "observations": F.count("*").over(window),
        }
    )
    tail_returns = ranked.where(
        "observations >= 20 AND place <= ceil(observations / 20)"
    )
    return tail_returns.groupBy("stock_id", "observations").agg(
        F.max("return_pct").alias("var_95"),
        # Clamp the mean, since floating-point error can push the mean of equal returns outside their range.
        F.expr(
            "greatest(min(return_pct), least(avg(return_pct), max(return_pct))) AS expected_shortfall_95"
        ),
        F.min("return_pct").alias("worst_return"),
    )


def volume_spikes(
    facts: DataFrame, min_ratio: float = 3.0, lookback: int = 20
) -> DataFrame:
    """Find days when a stock's volume is at least `min_ratio` times the median of its previous `lookback` rows."""
    volumes = F.sort_array(
        F.collect_list("trade_volume").over(
            stock_history_window().rowsBetween(-lookback, -1)
        )
    )
    valid_bars = facts.where("trade_volume >= 0").select(
        *FACT_KEY, "trade_volume", measures.price_change_pct().alias("price_change_pct")
    )
    with_lookback = valid_bars.withColumn("earlier", volumes).where(
        f"size(earlier) = {lookback}"
    )
    median = F.expr(
        f"(double(get(earlier, {(lookback - 1) // 2})) + get(earlier, {lookback // 2})) / 2"
    )
    with_baseline = with_lookback.withColumn("usual_volume", median)
    return with_baseline.where(
        f"usual_volume > 0 AND trade_volume >= {min_ratio} * usual_volume"
    ).selectExpr(
        *FACT_KEY,
        "trade_volume",
        "usual_volume",
        "trade_volume / usual_volume AS volume_ratio",
        "price_change_pct",
    )


def average_true_range(facts: DataFrame, period: int = 14) -> DataFrame:
    """Compute the daily true range and its average (ATR), using Wilder's smoothing over each stock's full history."""

    def compute_atr(bars: pd.DataFrame) -> pd.DataFrame:
        stock_ids = bars["stock_id"]
        prices = bars[["high_price", "low_price"]].assign(
            prev_close=bars["close_price"].groupby(stock_ids).shift()
        )
        true_range = prices.max(axis="columns") - prices.min(axis="columns")
        row_number = true_range.groupby(stock_ids).cumcount() + 1
        initial_atr = (true_range.groupby(stock_ids).cumsum() / period).where(
            row_number == period
        )
        atr = exponential_moving_average(
            true_range.where(row_number > period, initial_atr), stock_ids, 1 / period
        )
        return bars[list(FACT_KEY)].assign(
            true_range=true_range, atr=atr, atr_pct=atr / bars["close_price"] * 100
        )

    valid_bars = facts.where(
        "low_price > 0 AND high_price >= low_price AND close_price > 0"
    )
    schema = (
        "stock_id bigint, date_id int, true_range double, atr double, atr_pct double"
    )
    return map_histories(
        valid_bars.select(*FACT_KEY, "high_price", "low_price", "close_price"),
        compute_atr,
        schema,
    )


def return_quantiles(
    facts: DataFrame, companies: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate daily return percentiles per sector and year, using mergeable sketches of bounded size."""
    percentiles = (1, 5, 50, 95, 99)
    estimates = F.percentile_approx(
        "return_pct", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    returns = with_company_attributes(
        compute_close_to_close_returns(facts), companies, "sector"
    )
    sector_years = returns.groupBy("sector", F.year(date_from_id()).alias("year")).agg(
        F.count("*").alias("observations"), estimates.alias("quantiles")
    )
    quantile_columns = (
        f"quantiles[{index}] AS p{p:02d}" for index, p in enumerate(percentiles)
    )
    return sector_years.selectExpr("sector", "year", "observations", *quantile_columns)
