"""Queries that run the streaming jobs by replaying stored tables through an inbox.

Each job stops after a delivery and restarts for the next one using only its checkpointed state.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse import layouts
from candlehouse.layouts import BAR_ARCHIVE, SERIES_RESPONSES, Layout
from candlehouse.plans.series import outline_series
from candlehouse.queries.scratch import ScratchWorkspace
from candlehouse.runtime import new_run_folder
from candlehouse.sources.table import Table, read_table, read_tables
from candlehouse.streaming import boards, ingest, monitors, profiles
from candlehouse.streaming.inbox import (
    Inbox,
    assign_shuffled_deliveries,
    assign_ordered_deliveries,
    replay_tables,
)
from candlehouse.streaming.ledgers import LEDGER_VERSION

NUM_DELIVERIES = 3


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load two deliveries of series responses in capture order, and return the new facts."""
    workspace = ScratchWorkspace(spark, data_dir, "incremental-refresh")
    staging = workspace.staging
    warehouse = workspace.warehouse
    workspace.copy_in(
        staging.payloads, warehouse.calendar, warehouse.companies, warehouse.facts
    )
    max_existing_id = warehouse.facts.highest("stock_price_id")
    responses_df = read_table(spark, data_dir, SERIES_RESPONSES)
    delivery = assign_ordered_deliveries(responses_df, "response_id", deliveries=2)
    for inbox in replay_tables(
        spark, workspace.folder, [(SERIES_RESPONSES, responses_df)], delivery
    ):
        ingest.load_new_responses(
            inbox, staging, warehouse, f"{workspace.folder}/progress"
        )
    return (
        warehouse.facts.read()
        .filter(F.col("stock_price_id") > max_existing_id)
        .drop("stock_price_id")
    )


def stream_stage_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming series payloads, deduplicated by content, and summarise the newly staged ones."""
    workspace = ScratchWorkspace(spark, data_dir, "stream-staging")
    workspace.copy_in(workspace.staging.payloads)
    max_existing_id = workspace.staging.payloads.highest("id")
    for inbox in _replay_out_of_order(
        spark, data_dir, workspace.folder, "response_id", SERIES_RESPONSES
    ):
        ingest.stage_new_responses(
            inbox, workspace.staging, f"{workspace.folder}/progress"
        )
    staged_df = workspace.staging.payloads.read().filter(F.col("id") > max_existing_id)
    return outline_series(staged_df).selectExpr(
        "data_hash", "symbol", "bigint(size(entry_names)) AS entries"
    )


def stream_blend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming overview to the listing fetched within one minute after it."""
    folder = new_run_folder(spark, "stream-profiles")
    feeds = (layouts.OVERVIEW_RESPONSES, layouts.LISTING_RESPONSES)
    for inbox in _replay_out_of_order(spark, data_dir, folder, "response_id", *feeds):
        profiles.blend_arrivals(inbox, folder)
    return (
        Table(spark, folder, profiles.BLENDED_PROFILES)
        .read()
        .drop("request_symbol", "fetched_at")
    )


def stream_latest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest close, moving average and return as bars arrive."""
    folder = new_run_folder(spark, "stream-board")
    for inbox in _replay_out_of_order(spark, data_dir, folder, "bar_id", BAR_ARCHIVE):
        boards.update_latest_measures(inbox, folder)
    return Table(spark, folder, boards.LATEST_MEASURES).read().drop("recent_bars")


def stream_monthly_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sector totals from the deduplicated bar stream."""
    folder = new_run_folder(spark, "stream-sector-totals")
    companies_df = read_table(spark, data_dir, layouts.COMPANIES)
    for inbox in _replay_out_of_order(spark, data_dir, folder, "bar_id", BAR_ARCHIVE):
        boards.update_sector_totals(inbox, companies_df, folder)
    return boards.read_sector_totals(spark, folder)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price feed's valid and failed responses per hour, including notices sent with a success status."""
    folder = new_run_folder(spark, "stream-feed-health")
    for inbox in _replay_out_of_order(
        spark, data_dir, folder, "response_id", SERIES_RESPONSES
    ):
        monitors.update_feed_health(inbox, folder)
    return Table(spark, folder, monitors.FEED_HEALTH).read().drop(LEDGER_VERSION)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's failed requests into outages as the responses arrive."""
    folder = new_run_folder(spark, "stream-failure-bursts")
    for inbox in _replay_out_of_order(
        spark, data_dir, folder, "response_id", *layouts.FEED_TABLES.values()
    ):
        monitors.update_failure_bursts(inbox, folder)
    return Table(spark, folder, monitors.FAILURE_BURSTS).read()


def _replay_out_of_order(
    spark: SparkSession, data_dir: str, folder: str, row_id: str, *tables: Layout
) -> Iterator[Inbox]:
    sources = list(zip(tables, read_tables(spark, data_dir, *tables), strict=True))
    return replay_tables(
        spark, folder, sources, assign_shuffled_deliveries(row_id, NUM_DELIVERIES)
    )
