"""The pipeline's staging and warehouse stores, each a folder of tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from candlehouse import layouts
from candlehouse.functions.dates import build_calendar
from candlehouse.runtime import run_concurrently
from candlehouse.sources.table import Table


class Staging:
    """The staging tables, where responses are ingested and prepared for loading."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.calendar = Table(spark, root, layouts.CALENDAR)
        self.companies = Table(spark, root, layouts.STAGED_COMPANIES)
        self.payloads = Table(spark, root, layouts.PAYLOADS)
        self.seen_bodies = Table(spark, root, layouts.SEEN_BODIES)
        self.bars = Table(spark, root, layouts.STAGED_BARS)
        self.parsed_payloads = Table(spark, root, layouts.PARSED_PAYLOADS)
        self.landing = Table(spark, root, layouts.TRACED_LANDING)
        self.rejected_responses = Table(spark, root, layouts.REJECTED_RESPONSES)
        self.rejected_payloads = Table(spark, root, layouts.REJECTED_PAYLOADS)
        self.rejected_bars = Table(spark, root, layouts.REJECTED_BARS)


class Warehouse:
    """The star schema that dashboards read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.calendar = Table(spark, root, layouts.CALENDAR)
        self.companies = Table(spark, root, layouts.COMPANIES)
        self.facts = Table(spark, root, layouts.FACTS)
        self.offered_years = Table(spark, root, layouts.OFFERED_YEARS)
        self.quarantined_bars = Table(spark, root, layouts.QUARANTINED_BARS)
        self.rejected_companies = Table(spark, root, layouts.REJECTED_COMPANIES)
        self.rejected_landing = Table(spark, root, layouts.REJECTED_LANDING)
        self.rejected_archive_bars = Table(spark, root, layouts.REJECTED_ARCHIVE_BARS)


def count_rejects(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Count the quarantined rows in both stores by quarantine table and reason."""
    reject_tables = (
        staging.rejected_responses,
        staging.rejected_payloads,
        staging.rejected_bars,
        warehouse.rejected_companies,
        warehouse.quarantined_bars,
        warehouse.rejected_landing,
        warehouse.rejected_archive_bars,
    )
    reason_dfs = (
        table.read().selectExpr(f"'{table.layout.name}' AS quarantine", "reason")
        for table in reject_tables
    )
    return (
        reduce(lambda left, right: left.unionByName(right), reason_dfs)
        .groupBy("quarantine", "reason")
        .count()
    )


def create_stores(staging: Staging, warehouse: Warehouse) -> None:
    """Create the two calendar tables and the five main tables if they do not exist."""
    calendar_df = build_calendar(staging.spark)
    tables = (
        staging.companies,
        staging.payloads,
        staging.landing,
        warehouse.companies,
        warehouse.facts,
    )
    run_concurrently(
        staging.spark,
        partial(staging.calendar.create, calendar_df),
        partial(warehouse.calendar.create, calendar_df),
        *(table.create for table in tables),
    )
