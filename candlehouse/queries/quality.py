"""Data-quality reports on the landing table, the warehouse and the bar archive."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse.analytics import archive_checks, constraints, load_checks
from candlehouse.functions.dates import build_calendar
from candlehouse.layouts import (
    BAR_ARCHIVE,
    COMPANIES,
    FACTS,
    LANDING,
    PAYLOADS,
    SERIES_RESPONSES,
    STAGED_COMPANIES,
)
from candlehouse.runtime import new_run_folder, ensure_parallelism
from candlehouse.sources.table import Table, read_table, read_tables


def landing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the landing table is ready to load, and how many of its keys are not loaded yet."""
    return load_checks.landing_readiness(
        read_table(spark, data_dir, LANDING), read_table(spark, data_dir, FACTS)
    )


def landing_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (stock, day) keys in the landing table."""
    return load_checks.duplicate_keys(read_table(spark, data_dir, LANDING))


def reconcile_landing_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing and fact tables per stock to detect missing loads and price mismatches."""
    return load_checks.reconcile(
        read_table(spark, data_dir, LANDING), read_table(spark, data_dir, FACTS)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging and warehouse rows that violate each key, not-null, length and foreign-key constraint."""
    tables = read_tables(
        spark, data_dir, PAYLOADS, STAGED_COMPANIES, LANDING, COMPANIES, FACTS
    )
    return constraints.audit_constraints(*tables, calendar=build_calendar(spark))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that differ between staging and the warehouse. Insert-only loads never fix this drift."""
    staged_df, published_df = read_tables(spark, data_dir, STAGED_COMPANIES, COMPANIES)
    return load_checks.dimension_drift(staged_df, published_df)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each stock's history so that they can be refetched."""
    return load_checks.missing_trading_days(read_table(spark, data_dir, FACTS))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each company's facts lag behind the latest bar received from the provider."""
    companies_df, responses_df, facts_df = read_tables(
        spark, data_dir, COMPANIES, SERIES_RESPONSES, FACTS
    )
    return load_checks.symbol_freshness(
        companies_df, ensure_parallelism(responses_df), facts_df
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's incomplete and implausible bars in the archive."""
    return archive_checks.bar_quality(read_table(spark, data_dir, BAR_ARCHIVE))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived bars that were restated with different values, and when they first changed."""
    return archive_checks.restated_bars(read_table(spark, data_dir, BAR_ARCHIVE))


def approx_archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of the archive and use them to estimate symbol and bar counts per period."""
    summary_table = Table(
        spark,
        new_run_folder(spark, "archive-coverage"),
        archive_checks.COVERAGE_SUMMARIES,
    )
    sketches_df = summary_table.replace(
        archive_checks.monthly_coverage(read_table(spark, data_dir, BAR_ARCHIVE))
    )
    return archive_checks.coverage_by_period(sketches_df)


def frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for at least 2% of the archive's rows, using bounded memory."""
    return archive_checks.frequent_symbols(read_table(spark, data_dir, BAR_ARCHIVE))
