"""Dashboard queries over the star schema: trends, performance, market-wide metrics and volatility."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.analytics import comovement, market, performance, risk, star, trends
from candlehouse.functions.dates import build_calendar
from candlehouse.functions.measures import with_measures
from candlehouse.layouts import COMPANIES, FACTS, MEASURE_COLUMNS
from candlehouse.operators.histories import stock_history_window
from candlehouse.runtime import ensure_parallelism
from candlehouse.sources.table import find_missing_columns, read_table


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with company and calendar attributes. Also register them, with measures, as temp view `star_view`."""
    facts = _read_facts(spark, data_dir)
    if find_missing_columns(spark, data_dir, FACTS) & MEASURE_COLUMNS.keys():
        facts = with_measures(facts, stock_history_window())
    view = star.star_view(facts, _companies(spark, data_dir), build_calendar(spark))
    view.createOrReplaceTempView("star_view")
    return spark.table("star_view").drop(*MEASURE_COLUMNS)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks traded on each day of the date dimension."""
    return star.trading_calendar(_read_facts(spark, data_dir), build_calendar(spark))


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's prices and volume by month, quarter and year, for the trend dashboard."""
    return trends.price_trends(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly candles with a volume-weighted price."""
    return trends.weekly_candles(_read_facts(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every stock and calendar day, forward-filled over weekends and gaps."""
    return trends.filled_daily_closes(_read_facts_by_stock(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend changes where the 7-row moving average crosses the 30-row moving average."""
    return trends.moving_average_crossovers(_read_facts_by_stock(spark, data_dir))


def yearly_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's 52-week high and low, and the days that set new ones."""
    return trends.yearly_highs_and_lows(_read_facts_by_stock(spark, data_dir))


def bullish_bearish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's streaks of consecutive bullish or bearish days."""
    return trends.streaks(_read_facts_by_stock(spark, data_dir))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD signal over each stock's full history."""
    return trends.exponential_trend(_read_facts_by_stock(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock splits and compute split-adjusted closes."""
    return trends.split_adjusted_closes(_read_facts_by_stock(spark, data_dir))


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's overall return, day counts and sector rank, for the performance dashboard."""
    return performance.stock_performance(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return performance.top_movers(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return over the trailing week, month, quarter and year, as of every trading day."""
    return performance.trailing_returns(_read_facts_by_stock(spark, data_dir))


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each stock's monthly returns into one row per year, for a heat map."""
    return performance.monthly_return_matrix(_read_facts(spark, data_dir))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure momentum as next month's return by quintile of the past quarter's return."""
    return performance.momentum_quintiles(_read_facts(spark, data_dir))


def ipo_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise company survival and median return by IPO year."""
    return performance.ipo_cohorts(
        _read_facts(spark, data_dir), _companies(spark, data_dir)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining stocks per exchange and day, with the cumulative advance-decline line."""
    return market.market_breadth(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily price index for each sector."""
    return market.sector_index(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded value per year, with drill-down by exchange, sector and industry."""
    return market.turnover_rollup(
        _read_facts(spark, data_dir), _companies(spark, data_dir)
    )


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading metrics by weekday, by month of the year and by both."""
    return market.calendar_seasonality(_read_facts(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta against the overall market."""
    return market.market_beta(_read_facts_by_stock(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top five industry peers by return correlation."""
    return comovement.correlated_peers(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks linked by correlation, directly or transitively, to reveal concentration risk."""
    return comovement.comovement_clusters(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def volatility_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily ranges and return dispersion per stock and per sector, for the volatility dashboard."""
    return risk.volatility_insights(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualised volatility over rolling windows of 20 and 60 returns."""
    return risk.rolling_volatility(_read_facts_by_stock(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and its recovery date."""
    return risk.max_drawdown(_read_facts_by_stock(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's historical one-day value at risk and expected shortfall at 95%."""
    return risk.value_at_risk(_read_facts_by_stock(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock traded at least three times its baseline volume."""
    return risk.volume_spikes(_read_facts_by_stock(spark, data_dir))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's average true range (ATR): its smoothed daily range, including overnight gaps."""
    return risk.average_true_range(_read_facts_by_stock(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate central and tail quantiles of daily returns for each sector and year."""
    return risk.return_quantiles(
        _read_facts_by_stock(spark, data_dir), _companies(spark, data_dir)
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FACTS)


def _read_facts_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts for a query that starts with a window partitioned by stock."""
    return ensure_parallelism(_read_facts(spark, data_dir), "stock_id")


def _companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMPANIES)
