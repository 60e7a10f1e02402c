"""Maintenance of the bar archive and the fact table: compaction, backfill, corrections, repairs and exports."""

from pyspark.sql import DataFrame, SparkSession

from candlehouse import layouts
from candlehouse.functions.dates import build_calendar
from candlehouse.layouts import (
    BAR_ARCHIVE,
    BAR_KEY,
    OHLCV_COLUMNS,
    COMPANY_ATTRIBUTES,
    FACT_KEY,
    FACTS,
    MEASURE_COLUMNS,
)
from candlehouse.operators.changes import union_with_new_flag
from candlehouse.plans import archive, maintenance, replay
from candlehouse.queries.scratch import ScratchWorkspace
from candlehouse.runtime import materialise, new_run_folder, ensure_parallelism
from candlehouse.sources.stores import Warehouse
from candlehouse.sources.table import Table, read_table, read_tables


def compact_bar_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the first delivery per symbol and day, and write it partitioned by year."""
    folder = new_run_folder(spark, "compact-archive")
    compacted_table = Table(spark, folder, layouts.COMPACT_ARCHIVE)
    rejected_table = Table(spark, folder, layouts.REJECTED_ARCHIVE_BARS)
    compacted_df = archive.compact_archive(
        read_table(spark, data_dir, BAR_ARCHIVE), compacted_table, rejected_table
    )
    return compacted_df.select(
        *BAR_KEY, "bar_id", *OHLCV_COLUMNS, "ingestion_timestamp", "copies"
    )


def register_unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert placeholder companies for unknown archived symbols, and return the dimension with new rows flagged."""
    workspace = ScratchWorkspace(spark, data_dir, "register-symbols")
    workspace.copy_in(workspace.staging.companies)
    existing_df = workspace.staging.companies.read()
    inserted_df = archive.register_symbols(
        read_table(spark, data_dir, BAR_ARCHIVE), workspace.staging.companies
    )
    return union_with_new_flag(existing_df, inserted_df).select(
        "symbol", "stock_id", *COMPANY_ATTRIBUTES, "is_new"
    )


def backfill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing history from the archive, and return the new facts with IDs assigned in archive order."""
    inserted_df = archive.backfill_from_archive(
        read_table(spark, data_dir, BAR_ARCHIVE),
        _copy_warehouse(spark, data_dir, "backfill"),
    )
    return inserted_df.select(*FACT_KEY, "stock_price_id", *OHLCV_COLUMNS)


def merge_restated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the provider's latest version of each bar, and return the fact table with each row's merge action."""
    warehouse = _copy_warehouse(spark, data_dir, "merge-restatements")
    changes_df = archive.merge_restatements(
        read_table(spark, data_dir, BAR_ARCHIVE), warehouse
    )
    merged_df = (
        warehouse.facts.read()
        .join(changes_df, list(FACT_KEY), "left")
        .fillna({"action": "kept"})
    )
    return merged_df.select(*FACT_KEY, "stock_price_id", *OHLCV_COLUMNS, "action")


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each bar's point-in-time moving average and return as of its load date."""
    return replay.replay_loads(read_table(spark, data_dir, BAR_ARCHIVE))


def rebuild_fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with all eight measures recomputed over each stock's full history."""
    rebuilt_df = materialise(
        maintenance.with_fresh_measures(read_table(spark, data_dir, FACTS))
    )
    Table(spark, new_run_folder(spark, "rebuild-measures"), FACTS).replace(rebuilt_df)
    return rebuilt_df.select(
        *FACT_KEY, "stock_price_id", *OHLCV_COLUMNS, "prev_close", *MEASURE_COLUMNS
    )


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recomputed window measures for the existing facts that late-arriving landing bars would make stale."""
    landing_df, facts_df = read_tables(spark, data_dir, layouts.LANDING, FACTS)
    return maintenance.stale_windows(landing_df, facts_df, build_calendar(spark))


def export_decimal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts with exact decimal columns, then read the export back and return it."""
    facts_df = ensure_parallelism(read_table(spark, data_dir, FACTS))
    return maintenance.export_decimals(
        facts_df, new_run_folder(spark, "decimal-export")
    )


def _copy_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    workspace = ScratchWorkspace(spark, data_dir, job)
    workspace.copy_in(
        workspace.warehouse.calendar,
        workspace.warehouse.companies,
        workspace.warehouse.facts,
    )
    return workspace.warehouse
