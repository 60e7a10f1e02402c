"""The daily refresh, from captured responses to the star schema.

Every write is atomic and idempotent. To recover from a failure at any point, rerun the refresh; it depends only
on persisted state.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.plans.backlog import load_from_landing
from candlehouse.plans.landing import replace_landing, stage_bars
from candlehouse.plans.payloads import stage_payloads
from candlehouse.plans.profiles import stage_profiles
from candlehouse.plans.publish import Steps, publish_steps
from candlehouse.runtime import run_concurrently
from candlehouse.sources.feeds import Feeds, read_feeds
from candlehouse.sources.stores import Staging, Warehouse, create_stores


def refresh(
    spark: SparkSession,
    feeds_folder: str,
    staging_folder: str,
    warehouse_folder: str,
    feed_format: str = "json",
) -> dict[str, DataFrame]:
    """Run the refresh end to end and return the rows written by each step, keyed by step name.

    The last entry, 'quarantine', has the `step`, `item` and `reason` of each record newly rejected by this run.
    """
    staging = Staging(spark, staging_folder)
    warehouse = Warehouse(spark, warehouse_folder)
    baseline = _snapshot_quarantines(staging, warehouse)
    outputs = dict(
        run_refresh_steps(
            read_feeds(spark, feeds_folder, feed_format), staging, warehouse
        )
    )
    return {
        **outputs,
        "quarantine": _snapshot_quarantines(staging, warehouse).join(
            baseline, baseline.columns, "left_anti"
        ),
    }


def run_refresh_steps(feeds: Feeds, staging: Staging, warehouse: Warehouse) -> Steps:
    """Run the refresh step by step: 'profiles', 'payloads', 'bars', 'landing', 'companies' and 'facts'."""
    create_stores(staging, warehouse)
    profiles, (payloads, bars) = run_concurrently(
        staging.spark,
        lambda: stage_profiles(
            feeds.overview, feeds.listing, staging, copies=[warehouse.companies]
        ),
        lambda: (stage_payloads(feeds.series, staging), stage_bars(staging)),
    )
    yield from [("profiles", profiles), ("payloads", payloads), ("bars", bars)]
    yield from run_load_steps(staging, warehouse)


def run_load_steps(staging: Staging, warehouse: Warehouse) -> Steps:
    """Run the last three steps. Landing holds all staged bars, but only pending ones are compared with stored facts."""
    companies = staging.companies.read()
    landing = replace_landing(
        staging.bars.read(), companies, staging.calendar.read(), staging.landing
    )
    yield "landing", landing
    yield from publish_steps(
        landing, companies, warehouse, load=partial(load_from_landing, staging)
    )


def _snapshot_quarantines(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the quarantine tables that a refresh writes to. `item` is the row's key as JSON."""
    step_by_table = {
        staging.rejected_responses: F.col("feed"),
        staging.rejected_payloads: F.lit("series"),
        staging.rejected_bars: F.lit("enrich"),
        warehouse.rejected_companies: F.lit("load_companies"),
        warehouse.quarantined_bars: F.lit("load_facts"),
    }
    snapshots = (
        table.read().select(
            step.alias("step"),
            F.to_json(F.struct(*table.layout.key)).alias("item"),
            "reason",
        )
        for table, step in step_by_table.items()
    )
    return reduce(DataFrame.union, snapshots)
