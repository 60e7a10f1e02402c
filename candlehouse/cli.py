"""Command-line interface. Each command's function signature defines its arguments, and its docstring is the help text."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from candlehouse import layouts
from candlehouse.plans import archive, backlog, exchange, maintenance
from candlehouse.plans import refresh as daily
from candlehouse.queries.catalog import all_queries
from candlehouse.runtime import build_session
from candlehouse.sources.database import Database
from candlehouse.sources.stores import Staging, Warehouse, count_rejects, create_stores
from candlehouse.sources.table import Table, read_table, stale_folders
from candlehouse.streaming import boards, monitors, profiles
from candlehouse.streaming.inbox import Inbox
from candlehouse.streaming.ingest import load_new_responses

_STORE_TABLES = {
    spec.name: spec
    for module in (layouts, boards, monitors, profiles)
    for spec in vars(module).values()
    if isinstance(spec, layouts.Layout) and spec.key
}
_IMPORTABLE_TABLES = [
    spec.name
    for spec in (
        layouts.PAYLOADS,
        layouts.STAGED_COMPANIES,
        layouts.COMPANIES,
        layouts.FACTS,
    )
]
_LIVE_TABLES = {
    profiles.BLENDED_PROFILES.name: profiles.blend_arrivals,
    boards.LATEST_MEASURES.name: boards.update_latest_measures,
    boards.SECTOR_TOTALS.name: lambda inbox, warehouse: boards.update_sector_totals(
        inbox, read_table(inbox.spark, warehouse, layouts.COMPANIES), warehouse
    ),
    monitors.FEED_HEALTH.name: monitors.update_feed_health,
    monitors.FAILURE_BURSTS.name: monitors.update_failure_bursts,
}
_CHOICES = {
    "feed_format": ("json", "parquet"),
    "live_table": _LIVE_TABLES,
    "name": all_queries(),
    "table": _STORE_TABLES,
    "target": _IMPORTABLE_TABLES,
}


def refresh(
    spark: SparkSession,
    feeds: str,
    staging: str,
    warehouse: str,
    feed_format: str = "json",
) -> None:
    """Run the daily refresh, loading the captured responses into the star schema."""
    for step, written_df in daily.refresh(
        spark, feeds, staging, warehouse, feed_format
    ).items():
        print(f"{step}: {written_df.count()} rows written")


def follow(
    spark: SparkSession,
    feeds: str,
    staging: str,
    warehouse: str,
    feed_format: str = "json",
) -> None:
    """Incrementally load the series responses that have arrived since the last run."""
    stores = Staging(spark, staging), Warehouse(spark, warehouse)
    create_stores(*stores)
    load_new_responses(
        Inbox(spark, feeds, feed_format),
        *stores,
        progress_folder=f"{staging}/follow.progress",
    )


def update(
    spark: SparkSession,
    live_table: str,
    feeds: str,
    warehouse: str,
    feed_format: str = "json",
) -> None:
    """Update a live table in the warehouse directory from the files that have arrived since the last run."""
    _LIVE_TABLES[live_table](Inbox(spark, feeds, feed_format), warehouse)


def retry(spark: SparkSession, staging: str, warehouse: str) -> None:
    """Load new companies from staging and retry the quarantined bars that depend on them."""
    retried_df = backlog.retry_quarantined(
        Staging(spark, staging), _open_existing_warehouse(spark, warehouse)
    )
    for outcome, bar_count in sorted(retried_df.groupBy("outcome").count().collect()):
        print(f"{outcome}: {bar_count}")


def backfill(spark: SparkSession, data: str, warehouse: str) -> None:
    """Insert archived bars missing from the warehouse. Existing facts keep their measures until a rebuild."""
    inserted_df = archive.backfill_from_archive(
        read_table(spark, data, layouts.BAR_ARCHIVE),
        _open_existing_warehouse(spark, warehouse),
    )
    print(f"{inserted_df.count()} facts inserted")


def merge(spark: SparkSession, data: str, warehouse: str) -> None:
    """Upsert the latest archived version of each bar to apply corrections to the warehouse."""
    upserted_df = archive.merge_restatements(
        read_table(spark, data, layouts.BAR_ARCHIVE),
        _open_existing_warehouse(spark, warehouse),
    )
    print(f"{upserted_df.count()} facts inserted or updated")


def rebuild(spark: SparkSession, warehouse: str) -> None:
    """Recompute all measures to repair facts made stale by late-arriving bars."""
    fact_table = _open_existing_warehouse(spark, warehouse).facts
    maintenance.rebuild_measures(fact_table.read(), fact_table)


def rejects(spark: SparkSession, staging: str, warehouse: str) -> None:
    """Count the quarantined rows by table and reason."""
    counts_df = count_rejects(
        Staging(spark, staging), _open_existing_warehouse(spark, warehouse)
    )
    for table_name, reason, row_count in sorted(counts_df.collect()):
        print(f"{table_name}, {reason}: {row_count}")


def compact(spark: SparkSession, store: str, table: str) -> None:
    """Compact a table's loads into a single load."""
    target = Table(spark, store, _STORE_TABLES[table])
    if not target.exists():
        raise FileNotFoundError(f"{store} holds no table {table}")
    target.compact()


def stale(spark: SparkSession, store: str) -> None:
    """List the directories of superseded and incomplete loads. They are safe to delete when no job is running."""
    for path in stale_folders(spark, store):
        print(path)


def import_table(
    spark: SparkSession, store: str, target: str, source: str | None = None
) -> None:
    """Import a table's missing rows from the configured database. The source table may have a different name."""
    table = Table(spark, store, _STORE_TABLES[target])
    print(
        f"{exchange.import_table(Database.from_settings(spark), source or target, table).count()} rows imported"
    )


def enrich_database(spark: SparkSession, quarantine: str) -> None:
    """Rebuild the landing table in the configured staging database. Write rejected bars to the quarantine directory."""
    exchange.enrich_in_database(
        Database.from_settings(spark), Table(spark, quarantine, layouts.REJECTED_BARS)
    )


def publish(spark: SparkSession, warehouse: str) -> None:
    """Insert new warehouse rows into the configured database for use by dashboards."""
    inserted_by_table = exchange.publish_star_schema(
        _open_existing_warehouse(spark, warehouse), Database.from_settings(spark)
    )
    for table, inserted_df in inserted_by_table.items():
        print(f"{table}: {inserted_df.count()} rows inserted")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a query on a store or directory of tables. Preview the result, or write it to a new Parquet directory."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


_COMMANDS = (
    *(refresh, follow, update, retry, backfill, merge),
    *(rebuild, rejects, compact, stale),
    *(import_table, enrich_database, publish, query),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    spark_conf = options.pop("conf")
    if command is None:
        for name, query_fn in all_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
    else:
        command(build_session(master, dict(spark_conf)), **options)


def _open_existing_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open a warehouse, raising if it is missing so that a mistyped path is not treated as an empty warehouse."""
    warehouse = Warehouse(spark, path)
    if not warehouse.calendar.exists():
        raise FileNotFoundError(
            f"{path} holds no warehouse; the refresh command creates one."
        )
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlehouse", description="A Spark warehouse for daily stock data."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit gives"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    choices = _CHOICES.get(parameter.name)
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, choices=choices, metavar=parameter.name.upper()
        )
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            choices=choices,
            default=parameter.default,
        )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
