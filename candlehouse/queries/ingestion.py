"""Ingest captured responses into the staging store: validation, company profiles, payloads and their bars."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlehouse import layouts
from candlehouse.operators.changes import union_with_new_flag
from candlehouse.plans import payloads, profiles, screening, series
from candlehouse.queries.scratch import ScratchWorkspace
from candlehouse.runtime import new_run_folder, ensure_parallelism, run_concurrently
from candlehouse.sources.feeds import capture_feed, read_feeds, union_feeds
from candlehouse.sources.table import Table, read_table, read_tables


def read_response_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the three feeds as JSON Lines and read them back as one table, with each body's size and digest."""
    folder = new_run_folder(spark, "response-feeds")
    feeds = read_feeds(spark, data_dir, "parquet")._asdict()
    run_concurrently(
        spark,
        *(
            partial(capture_feed, responses, folder, feed)
            for feed, responses in feeds.items()
        )
    )
    captured = union_feeds(read_feeds(spark, folder, "json")._asdict())
    metadata_exprs = [
        "bigint(octet_length(raw_json)) AS body_bytes",
        "sha2(raw_json, 256) AS body_sha256",
    ]
    return captured.selectExpr("*", *metadata_exprs).drop("raw_json")


def screen_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected responses to separate tables, and return each response's validation result."""
    folder = new_run_folder(spark, "screening")
    accepted = Table(spark, folder, layouts.ACCEPTED_RESPONSES)
    rejected = Table(spark, folder, layouts.REJECTED_RESPONSES)
    screening.split_responses(
        read_feeds(spark, data_dir, "parquet"), accepted, rejected
    )
    responses = rejected.read().unionByName(accepted.read(), allowMissingColumns=True)
    return responses.selectExpr(
        "feed",
        "response_id",
        "request_symbol",
        "coalesce(reason, 'accepted') AS verdict",
    )


def stage_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new companies into the staging dimension, and return the dimension with the new rows flagged."""
    scratch = ScratchWorkspace(spark, data_dir, "stage-profiles")
    scratch.copy_in(scratch.staging.companies)
    existing = scratch.staging.companies.read()
    feeds = _read_profile_feeds(spark, data_dir)
    inserted = profiles.stage_profiles(*feeds, scratch.staging)
    return union_with_new_flag(existing, inserted).select(
        "symbol", "stock_id", *layouts.COMPANY_ATTRIBUTES, "is_new"
    )


def upsert_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profiles into the staging dimension, and return it with each company's `action`."""
    scratch = ScratchWorkspace(spark, data_dir, "upsert-profiles")
    companies = scratch.staging.companies
    scratch.copy_in(companies)
    changes = profiles.upsert_profiles(*_read_profile_feeds(spark, data_dir), companies)
    with_actions = (
        companies.read().join(changes, "symbol", "left").fillna({"action": "kept"})
    )
    return with_actions.select(
        "symbol", "stock_id", *layouts.COMPANY_ATTRIBUTES, "action"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each company's name, sector, industry and exchange, with validity intervals."""
    history = Table(
        spark, new_run_folder(spark, "profile-history"), profiles.PROFILE_HISTORY
    )
    return history.replace(
        profiles.build_profile_history(
            read_table(spark, data_dir, layouts.OVERVIEW_RESPONSES)
        )
    )


def stage_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage the series payloads, and return each staged hash with its source response."""
    scratch = ScratchWorkspace(spark, data_dir, "stage-payloads")
    scratch.copy_in(scratch.staging.payloads)
    payloads.stage_payloads(
        read_table(spark, data_dir, layouts.SERIES_RESPONSES), scratch.staging
    )
    return scratch.staging.payloads.read().select("data_hash", "id", "response_id")


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staged series documents into typed daily bars, keeping duplicates."""
    return series.flatten_series(_read_staged_payloads(spark, data_dir))


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 flattened bars by symbol and date, as a sanity check on parsing."""
    return series.preview_bars(_read_staged_payloads(spark, data_dir))


def payload_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged payload with its metadata, date range and number of new bars."""
    return series.catalog_payloads(_read_staged_payloads(spark, data_dir))


def _read_profile_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, layouts.OVERVIEW_RESPONSES, layouts.LISTING_RESPONSES
    )


def _read_staged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, layouts.PAYLOADS))
