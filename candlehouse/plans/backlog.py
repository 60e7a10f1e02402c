"""Incremental loading of pending staged bars: unprocessed bars, and quarantined bars whose company now exists.

A staged bar has not necessarily been loaded, so the warehouse tracks its own watermark in `offered_years`: the last
processed version of the staged bars. Every bar up to that version is either a fact or in `quarantined_bars`.
The watermark is written last, so a retry after a failure repeats the work without creating duplicates. If the
version is no longer available in staging, after a compaction or a rebuild, all bars are reprocessed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.checks import first_violated_rule
from candlehouse.functions.measures import MOVING_AVERAGE_ROWS
from candlehouse.layouts import FACT_KEY
from candlehouse.plans.landing import enrich_bars, with_warehouse_keys
from candlehouse.plans.publish import (
    calendar_days_in,
    facts_on_days,
    insert_facts,
    load_companies,
)
from candlehouse.runtime import materialise, run_concurrently
from candlehouse.sources.stores import Staging, Warehouse

_LOOKBACK_ROWS = MOVING_AVERAGE_ROWS - 1


def load_from_landing(
    staging: Staging, landing: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Insert the pending rows of a landing table that holds all staged bars, and return the new facts."""
    backlog = _Backlog(staging, warehouse, staging.companies.read())
    return (
        backlog.load(landing)
        if backlog.has_bars
        else warehouse.facts.read(partitions=[])
    )


def load_from_staged_bars(staging: Staging, warehouse: Warehouse) -> None:
    """Enrich and insert pending bars using the warehouse's company keys, without building a landing table."""
    companies = warehouse.companies.read()
    backlog = _Backlog(staging, warehouse, companies)
    if backlog.has_bars:
        backlog.load(
            enrich_bars(
                backlog.with_predecessors(), companies, warehouse.calendar.read()
            )
        )


def retry_quarantined(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Load new companies from staging, then the quarantined bars whose keys now resolve, reusing stored measures.

    Returns every retried bar with its `outcome`: either 'loaded', with its fact keys and id, or its rejection
    reason. Bars are removed from quarantine only after they are inserted, so an interrupted run loses no data.
    """
    companies = staging.companies.read()
    load_companies(companies, warehouse)
    keyed_bars = with_warehouse_keys(
        warehouse.quarantined_bars.read(), companies, warehouse.calendar.read()
    )
    valid, rejected = _validate_bars(keyed_bars, companies, warehouse)
    days = calendar_days_in(valid)
    insert_facts(valid, warehouse.facts, days)
    remaining = warehouse.quarantined_bars.replace(rejected).withColumnRenamed(
        "reason", "outcome"
    )
    fact_ids = facts_on_days(warehouse.facts, days).selectExpr(
        *FACT_KEY, "stock_price_id", "'loaded' AS outcome"
    )
    return (
        valid.drop("reason")
        .join(fact_ids, list(FACT_KEY))
        .unionByName(remaining, allowMissingColumns=True)
    )


class _Backlog:
    """The pending bars for a load that looks up its `stock_id`s in `companies`."""

    def __init__(self, staging: Staging, warehouse: Warehouse, companies: DataFrame):
        self._staged = staging.bars
        self._warehouse = warehouse
        self._companies = companies
        self._version = staging.bars.version()
        processed = warehouse.offered_years.read()
        (last_version, last_payload_id), self._released = run_concurrently(
            staging.spark,
            processed.agg(F.max("version"), F.max("payload_id")).first,
            self._released_symbols,
        )
        new_bars = staging.bars.appended_since(last_version)
        self._is_fresh = F.col("payload_id") > last_payload_id
        self._all_are_due = new_bars is None
        if self._all_are_due:
            processed = processed.limit(0)
            new_bars = staging.bars.read()
            self._is_fresh = F.lit(True)
        self._years = _summarise_symbol_years(processed, new_bars)
        self.has_bars = last_version != self._version or self._released is not None

    def with_predecessors(self) -> DataFrame:
        """Read the staged bars for each symbol and year with a pending bar or one of the six before it, at any age."""
        if self._all_are_due:
            return self._staged.read()
        self._years = materialise(self._years)
        window = Window.partitionBy("symbol").orderBy("year")
        counts = self._flag_released(self._years).withColumn(
            "bars_so_far", F.sum(F.size("first_days")).over(window)
        )
        tail_count = F.size(
            F.filter(
                "first_days",
                lambda day: F.col("released") | (day >= F.col("first_fresh")),
            )
        )
        is_pending = F.col("released") | F.col("first_fresh").isNotNull()
        skip_count = F.when(
            is_pending, F.col("bars_so_far") - tail_count - _LOOKBACK_ROWS
        )
        is_needed = F.col("bars_so_far") > F.min(skip_count).over(
            Window.partitionBy("symbol").orderBy(F.desc("year"))
        )
        years = counts.withColumn("needed", is_needed).filter("needed")
        return self._staged.read_near(
            years.selectExpr("symbol", "make_date(year, 1, 1) AS trade_date"),
            ["symbol"],
        )

    def load(self, enriched_bars: DataFrame) -> DataFrame:
        """Insert or quarantine the pending rows of `enriched_bars`, update the watermark, and return the new facts."""
        facts = self._warehouse.facts
        quarantine = self._warehouse.quarantined_bars
        pending = self._flag_released(enriched_bars).filter(
            self._is_fresh | F.col("released")
        )
        valid, rejected = _validate_bars(pending, self._companies, self._warehouse)
        inserted, _ = run_concurrently(
            facts.spark,
            lambda: insert_facts(valid, facts, calendar_days_in(valid)),
            lambda: quarantine.append_new(rejected),
        )
        if self._released is not None:
            remaining = quarantine.read().join(self._released, "symbol", "left_anti")
            quarantine.replace(
                remaining.unionByName(
                    rejected.filter("released").select(remaining.columns)
                )
            )
        self._warehouse.offered_years.replace(
            self._years.withColumn("version", F.lit(self._version))
        )
        return inserted

    def _released_symbols(self) -> DataFrame | None:
        """Return the symbols quarantined for a missing company that is now in the warehouse, or None if empty."""
        symbols = (
            self._warehouse.quarantined_bars.read()
            .filter("reason != 'null_date'")
            .select("symbol")
            .distinct()
        )
        released = symbols.join(
            _get_loadable_symbols(self._companies, self._warehouse),
            "symbol",
            "left_semi",
        )
        return None if released.isEmpty() else materialise(released)

    def _flag_released(self, df: DataFrame) -> DataFrame:
        if self._released is None:
            return df.withColumn("released", F.lit(False))
        return df.join(
            self._released.withColumn("released", F.lit(True)), "symbol", "left"
        )


def _summarise_symbol_years(
    processed_years: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Aggregate per symbol and year: the six `first_days`, max `payload_id` and earliest new date (`first_fresh`).

    Six dates are enough to tell whether a lookback extends past its own year, and whether an earlier year completes it.
    """
    processed_days = processed_years.select(
        "symbol", F.explode("first_days").alias("trade_date"), "payload_id"
    )
    new_days = new_bars.selectExpr(
        "symbol", "trade_date", "payload_id", "trade_date AS fresh_date"
    )
    days = processed_days.unionByName(new_days, allowMissingColumns=True)
    return days.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.slice(F.sort_array(F.collect_list("trade_date")), 1, _LOOKBACK_ROWS).alias(
            "first_days"
        ),
        F.max("payload_id").alias("payload_id"),
        F.min("fresh_date").alias("first_fresh"),
    )


def _validate_bars(
    bars: DataFrame, companies: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Split bars, unique per symbol and day, into valid rows and rejected rows with a `reason`."""
    known = _get_loadable_symbols(companies, warehouse).withColumn("known", F.lit(True))
    rules = {
        "null_stock": F.isnull("stock_id"),
        "unknown_stock": F.isnull("known"),
        "null_date": F.isnull("date_id"),
    }
    checked = materialise(
        bars.join(known, "symbol", "left")
        .withColumn("reason", first_violated_rule(rules))
        .drop("known")
    )
    return checked.filter("reason IS NULL"), checked.filter("reason IS NOT NULL")


def _get_loadable_symbols(companies: DataFrame, warehouse: Warehouse) -> DataFrame:
    return companies.join(warehouse.companies.read(), "stock_id", "left_semi").select(
        "symbol"
    )
