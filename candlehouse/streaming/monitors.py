"""Monitor incoming feed responses for failures."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.dates import epoch_second, from_epoch_second
from candlehouse.functions.json_text import is_json
from candlehouse.layouts import BY_FETCH_DAY, FEED_TABLES, SERIES_RESPONSES, Layout
from candlehouse.operators.lookup import join_dimension
from candlehouse.plans.screening import has_bad_status
from candlehouse.plans.series import outline_series
from candlehouse.runtime import checkpoint, materialise, run_concurrently
from candlehouse.sources.feeds import union_feeds
from candlehouse.sources.table import Table
from candlehouse.streaming.inbox import Inbox, process_available_batches
from candlehouse.streaming.ledgers import LEDGER_VERSION, update_totals_from_ledger

BURST_GAP_SECONDS = 600
_BURST_GAP_INTERVAL = f"INTERVAL {BURST_GAP_SECONDS} SECONDS"
_BODY_CLASSES = ("with_bars", "without_bars", "not_json")

CLASSIFIED_RESPONSES = Layout(
    "classified_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body_class": "string",
        "bad_status": "boolean",
    },
    ("response_id",),
    BY_FETCH_DAY,
)
FEED_HEALTH = Layout(
    "feed_health",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("responses", *_BODY_CLASSES, "bad_status"), "bigint"),
        LEDGER_VERSION: "string",
    },
    ("hour_start",),
)
FAILED_REQUESTS = Layout(
    "failed_requests",
    {
        "feed": "string",
        "response_id": "bigint",
        "request_symbol": "string",
        "fetched_at": "timestamp_ntz",
    },
    ("feed", "response_id"),
    BY_FETCH_DAY,
)
FAILURE_BURSTS = Layout(
    "failure_bursts",
    {
        "feed": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "failures": "bigint",
        "symbols": "bigint",
    },
    ("feed", "started_at"),
)


class _TimeRange(NamedTuple):
    feed: str
    since: datetime
    until: datetime


def update_feed_health(inbox: Inbox, folder: str) -> None:
    """Update the table in `folder` with hourly counts of price feed responses by class.

    Each response is counted once, however late it arrives. Seen ids are stored in a ledger partitioned by day
    instead of Spark's state store, so a batch touches only its own partitions and executors hold no state
    between batches.
    """
    ledger = Table(inbox.spark, folder, CLASSIFIED_RESPONSES)
    health_table = Table(inbox.spark, folder, FEED_HEALTH)

    def compute_health_deltas(entries_df: DataFrame) -> DataFrame:
        return entries_df.select(
            from_epoch_second(F.floor(epoch_second("fetched_at") / 3600) * 3600).alias(
                "hour_start"
            ),
            F.lit(1).alias("responses"),
            *(
                (F.col("body_class") == name).cast("int").alias(name)
                for name in _BODY_CLASSES
            ),
            F.col("bad_status").cast("int"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialise(batch_df)
        ledger.insert_missing(incoming_df, ledger.partitions_of(incoming_df))
        update_totals_from_ledger(ledger, health_table, compute_health_deltas)

    responses_df = outline_series(
        inbox.stream(SERIES_RESPONSES).withColumn("is_json", is_json(F.col("raw_json")))
    )
    body_class = F.expr(
        "if(is_json, if(size(entry_names) > 0, 'with_bars', 'without_bars'), 'not_json')"
    )
    classified_df = responses_df.withColumns(
        {"body_class": body_class, "bad_status": has_bad_status()}
    )
    process_available_batches(
        classified_df.select(*CLASSIFIED_RESPONSES.columns),
        f"{health_table.path}.progress",
        process_batch,
    )


def update_failure_bursts(inbox: Inbox, folder: str) -> None:
    """Update the table in `folder` with each feed's failure bursts.

    A late failure can extend a burst or merge two, and Spark's session windows cannot retract emitted results.
    Failures are therefore stored by day, and each batch recomputes the bursts in the time ranges it can affect.
    """
    ledger = Table(inbox.spark, folder, FAILED_REQUESTS)
    bursts_table = Table(inbox.spark, folder, FAILURE_BURSTS)

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = bursts_table.read()
        affected_ranges = _find_affected_ranges(batch_df, existing_df)
        affected_days = {
            day
            for _, since, until in affected_ranges
            for day in _date_range(since.date(), until.date())
        }
        failures_df = (
            ledger.read(affected_days)
            .unionByName(batch_df)
            .filter(_in_time_ranges(affected_ranges, "fetched_at"))
        )
        unaffected_df = existing_df.filter(
            ~_in_time_ranges(affected_ranges, "started_at")
        )
        run_concurrently(
            inbox.spark,
            lambda: ledger.insert_missing(batch_df, affected_days),
            lambda: bursts_table.replace(
                unaffected_df.unionByName(group_into_bursts(failures_df))
            ),
        )

    responses_df = union_feeds(
        {feed: inbox.stream(table_spec) for feed, table_spec in FEED_TABLES.items()}
    )
    process_available_batches(
        responses_df.filter(has_bad_status()).select(*FAILED_REQUESTS.columns),
        f"{bursts_table.path}.progress",
        process_batch,
    )


def group_into_bursts(failures: DataFrame) -> DataFrame:
    """Sessionise each feed's distinct failures into bursts, starting a new one after a gap of over ten minutes.

    Failures in the same ten-minute bucket always belong to one burst. Only the buckets need sorting (at most 144
    per day), so the failures of even the longest outage stay distributed across the cluster.
    """
    time_bucket = F.struct(
        "feed", F.floor(epoch_second("fetched_at") / BURST_GAP_SECONDS).alias("number")
    ).alias("slot")
    aggregations = map(
        F.expr,
        [
            "min(fetched_at) AS first_at",
            "max(fetched_at) AS last_at",
            "count(*) AS failures",
        ],
    )
    symbol_stats_df = checkpoint(
        failures.distinct().groupBy(time_bucket, "request_symbol").agg(*aggregations)
    )
    buckets_df = symbol_stats_df.groupBy("slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    feed_window = Window.partitionBy("slot.feed").orderBy("slot.number")
    lagged_df = buckets_df.withColumn("quiet_since", F.lag("last_at").over(feed_window))
    started_at = F.expr(
        f"max(if(first_at <= quiet_since + {_BURST_GAP_INTERVAL}, NULL, first_at))"
    ).over(feed_window)
    sessionised_df = join_dimension(
        symbol_stats_df,
        lagged_df.select("slot", started_at.alias("started_at")),
        ["slot"],
        "request_symbol",
    )
    return sessionised_df.groupBy("slot.feed", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
        F.count_distinct("request_symbol").alias("symbols"),
    )


def _find_affected_ranges(
    failures: DataFrame, bursts_df: DataFrame
) -> list[_TimeRange]:
    """Return the time ranges covering each feed's new failures and any bursts within the burst gap of them.

    Ranges of the same feed that are less than a day apart are merged.
    """
    time_bounds = (
        F.min("fetched_at").alias("since"),
        F.max("fetched_at").alias("until"),
    )
    daily_ranges_df = failures.groupBy(
        "feed", F.to_date("fetched_at").alias("day")
    ).agg(*time_bounds)
    within_gap = F.expr(
        f"burst_feed = feed AND started_at <= until + {_BURST_GAP_INTERVAL} AND ended_at >= since - {_BURST_GAP_INTERVAL}"
    )
    grouped_ranges = daily_ranges_df.join(
        bursts_df.withColumnRenamed("feed", "burst_feed"), within_gap, "left"
    ).groupBy("feed", "day")
    expanded_df = grouped_ranges.agg(
        F.expr("min(least(since, started_at))"),
        F.expr("max(greatest(until, ended_at))"),
    )
    merged_ranges: list[_TimeRange] = []
    for feed, since, until in sorted(expanded_df.drop("day").collect()):
        if (
            merged_ranges
            and merged_ranges[-1].feed == feed
            and since - merged_ranges[-1].until < timedelta(days=1)
        ):
            merged_ranges[-1] = merged_ranges[-1]._replace(
                until=max(until, merged_ranges[-1].until)
            )
        else:
            merged_ranges.append(_TimeRange(feed, since, until))
    return merged_ranges


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _in_time_ranges(time_ranges: list[_TimeRange], timestamp_column: str) -> Column:
    """Return whether a row's `timestamp_column` falls within any of the time ranges for its feed."""
    conditions = (
        f"feed = '{feed}' AND {timestamp_column} BETWEEN TIMESTAMP_NTZ '{since}' AND TIMESTAMP_NTZ '{until}'"
        for feed, since, until in time_ranges
    )
    return F.expr(" OR ".join(conditions) or "false")
