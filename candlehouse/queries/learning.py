"""Training and scoring jobs. Each saves its fitted model and evaluation metrics to a new run folder."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.layouts import BAR_ARCHIVE, COMPANIES, FACTS, OVERVIEW_RESPONSES
from candlehouse.models import (
    anomalies,
    daily_range,
    direction,
    garch,
    market_factor,
    sectors,
    segments,
)
from candlehouse.runtime import new_run_folder, ensure_parallelism
from candlehouse.sources.table import read_table, read_tables

FIRST_TEST_DATE_ID = 20250201


def forecast_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on prior trading history and forecast each stock's daily range from February 2025 onwards."""
    facts = _read_facts_by_stock(spark, data_dir)
    return daily_range.forecast_daily_range(
        facts, FIRST_TEST_DATE_ID, new_run_folder(spark, "range-forecast")
    )


def predict_bullish_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on prior trading history and predict the probability that each day from February 2025 on is bullish."""
    facts = _read_facts_by_stock(spark, data_dir)
    return direction.predict_bullish_day(
        facts, FIRST_TEST_DATE_ID, new_run_folder(spark, "bullish-day")
    )


def segment_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five segments by volatility, liquidity and price level."""
    return segments.segment_stocks(
        read_table(spark, data_dir, FACTS), new_run_folder(spark, "segments")
    )


def predict_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on company descriptions and predict a sector for every company, labelled or not."""
    return sectors.predict_sectors(
        read_table(spark, data_dir, OVERVIEW_RESPONSES),
        new_run_folder(spark, "sectors"),
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dominant common factor from all daily returns, with each stock's factor loading."""
    return market_factor.compute_market_factor_loadings(
        _read_facts_by_stock(spark, data_dir)
    )


def conditional_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every stock's returns, and forecast its volatility ten trading days ahead."""
    return garch.forecast_conditional_volatility(read_table(spark, data_dir, FACTS))


def anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for each stock from the archive, and rank anomalous bars for review."""
    archive, companies = read_tables(spark, data_dir, BAR_ARCHIVE, COMPANIES)
    return anomalies.detect_anomalous_bars(
        archive, companies, new_run_folder(spark, "anomalies")
    )


def _read_facts_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, FACTS), "stock_id")
