"""Batch jobs for the bar archive, which stores every ingested version of every bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.checks import first_violated_rule
from candlehouse.functions.measures import MOVING_AVERAGE_ROWS
from candlehouse.layouts import BAR_KEY, OHLCV_COLUMNS, FACT_KEY
from candlehouse.operators.changes import detect_changes, generate_ids_above
from candlehouse.operators.dedupe import first_per_key, last_per_key
from candlehouse.operators.histories import stock_history_window
from candlehouse.operators.ordering import number_rows
from candlehouse.plans.landing import unloadable_reason, with_warehouse_keys
from candlehouse.plans.maintenance import measured_among
from candlehouse.plans.profiles import assign_stock_ids
from candlehouse.runtime import materialise, run_concurrently
from candlehouse.sources.stores import Warehouse
from candlehouse.sources.table import Table

DELIVERY_ORDER = ("ingestion_timestamp", "bar_id")


def get_first_copies(archive: DataFrame) -> DataFrame:
    """Return the earliest ingested row per symbol and trade date, excluding rows where either is null."""
    return first_per_key(archive.dropna(subset=BAR_KEY), BAR_KEY, DELIVERY_ORDER)


def get_rows_missing_keys(archive: DataFrame) -> DataFrame:
    """Return the distinct rows with a null symbol or trade date, adding a rejection `reason`."""
    reason = first_violated_rule(
        {"no_symbol": F.isnull("symbol"), "no_date": F.isnull("trade_date")}
    )
    return (
        archive.filter("symbol IS NULL OR trade_date IS NULL")
        .distinct()
        .withColumn("reason", reason)
    )


def compact_archive(archive: DataFrame, compacted: Table, rejected: Table) -> DataFrame:
    """Overwrite `compacted` with each bar's earliest version and its number of `copies`; return the written rows."""
    first_version = F.min(F.struct(*DELIVERY_ORDER, *OHLCV_COLUMNS)).alias("first_copy")
    versions = archive.dropna(subset=BAR_KEY).distinct()
    bars = versions.groupBy(*BAR_KEY).agg(first_version, F.count("*").alias("copies"))
    written, _ = run_concurrently(
        compacted.spark,
        lambda: compacted.replace(bars.select("*", "first_copy.*")),
        lambda: rejected.replace(get_rows_missing_keys(archive)),
    )
    return written


def register_symbols(archive: DataFrame, companies: Table) -> DataFrame:
    """Insert and return placeholder companies for archived symbols missing from the dimension, in archive order."""
    symbols = (
        archive.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.min("bar_id").alias("first_bar_id"))
    )
    return companies.append(
        assign_stock_ids(companies.missing(symbols), "first_bar_id", companies)
    )


def backfill_from_archive(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert and return the earliest version of each bar missing from the fact table.

    New facts get consecutive ids in archive order, and their measures are computed over the stock's full history.
    Measures of existing facts are not recomputed.
    """
    companies = warehouse.companies.read()
    calendar = warehouse.calendar.read()
    facts = warehouse.facts

    def insert_missing_facts() -> DataFrame:
        keyed = materialise(
            with_warehouse_keys(get_first_copies(archive), companies, calendar).dropna(
                subset=FACT_KEY
            )
        )
        missing = keyed.join(facts.read_near(keyed), list(FACT_KEY), "left_anti")
        numbered = number_rows(
            missing,
            ["bar_id"],
            "stock_price_id",
            start=facts.last_issued("stock_price_id") + 1,
        )
        return facts.append(
            facts.clustered(measured_among(numbered, facts.read()).filter("is_new"))
        )

    def quarantine_invalid_bars() -> None:
        keyed = with_warehouse_keys(archive, companies, calendar, copy_id="bar_id")
        validated = keyed.withColumn("reason", unloadable_reason())
        warehouse.rejected_archive_bars.insert_missing(
            validated.filter("reason IS NOT NULL")
        )

    inserted, _ = run_concurrently(
        warehouse.spark, insert_missing_facts, quarantine_invalid_bars
    )
    return inserted


def merge_restatements(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest version of each bar into the fact table, and return the key and `action` of each changed row.

    Only the years present in the archive are compared, and window functions run only on stocks with changes. The same
    write updates the measures of the changed facts and of any fact whose lookback window includes one.
    """
    facts = warehouse.facts
    latest = last_per_key(archive.dropna(subset=BAR_KEY), BAR_KEY, DELIVERY_ORDER)
    keyed = with_warehouse_keys(
        latest, warehouse.companies.read(), warehouse.calendar.read()
    )
    incoming = materialise(
        keyed.dropna(subset=FACT_KEY).select(*FACT_KEY, *OHLCV_COLUMNS)
    )
    existing = facts.read_near(incoming).select("stock_price_id", *incoming.columns)
    surrogate_key = F.coalesce(
        "stock_price_id", generate_ids_above(facts.last_issued("stock_price_id"))
    )
    changes = materialise(
        detect_changes(existing, incoming, FACT_KEY, OHLCV_COLUMNS).withColumn(
            "stock_price_id", surrogate_key
        )
    )

    is_stale = F.bool_or("is_new").over(
        stock_history_window().rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
    )
    recomputed = (
        measured_among(changes, facts.read())
        .withColumn("stale", is_stale)
        .filter("stale")
    )
    facts.upsert(materialise(facts.clustered(recomputed)))
    return changes.select(*FACT_KEY, "action")
