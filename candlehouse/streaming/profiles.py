"""Join the two providers' response streams into one company profile per overview fetch."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.dates import epoch_second
from candlehouse.layouts import (
    BY_FETCH_DAY,
    COMPANY_ATTRIBUTES,
    LISTING_RESPONSES,
    OVERVIEW_RESPONSES,
    Layout,
)
from candlehouse.operators.dedupe import first_per_key
from candlehouse.plans.screening import (
    LISTING_ATTRIBUTES,
    OVERVIEW_ATTRIBUTES,
    is_readable,
    screen_listings,
    screen_overviews,
)
from candlehouse.runtime import checkpoint, run_concurrently
from candlehouse.sources.feeds import union_feeds
from candlehouse.sources.table import Table
from candlehouse.streaming.inbox import Inbox, process_available_batches

PAIRING_WINDOW_SECONDS = 60

_FETCH_COLUMNS = {"request_symbol": "string", "fetched_at": "timestamp_ntz"}
_OVERVIEW_COLUMNS = ("overview_id", "symbol", *OVERVIEW_ATTRIBUTES)
_LISTING_COLUMNS = ("listing_id", *LISTING_ATTRIBUTES)

SEEN_LISTINGS = Layout(
    "seen_listings",
    {
        "listing_id": "bigint",
        "ipo_date": "string",
        "is_active": "boolean",
        **_FETCH_COLUMNS,
    },
    ("listing_id",),
    BY_FETCH_DAY,
)
BLENDED_PROFILES = Layout(
    "blended_profiles",
    {
        "overview_id": "bigint",
        "listing_id": "bigint",
        "symbol": "string",
        **COMPANY_ATTRIBUTES,
        **_FETCH_COLUMNS,
    },
    ("overview_id",),
    BY_FETCH_DAY,
)


def blend_arrivals(inbox: Inbox, folder: str) -> None:
    """Update the blended profiles table in `folder` from new overviews and listings.

    Either side may arrive arbitrarily late, which rules out a watermark. Both are therefore stored in tables
    partitioned by day, and each batch recomputes the join for the affected partitions.
    """
    profiles_table = Table(inbox.spark, folder, BLENDED_PROFILES)
    listings_table = Table(inbox.spark, folder, SEEN_LISTINGS)

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = checkpoint(batch_df)
        lookback_expr = f"explode(array(fetched_at, fetched_at - INTERVAL {PAIRING_WINDOW_SECONDS} SECONDS)) AS fetched_at"
        affected_days = profiles_table.partitions_of(
            incoming_df.selectExpr(lookback_expr)
        )
        new_listings_df = incoming_df.filter("listing_id IS NOT NULL").select(
            *SEEN_LISTINGS.columns
        )
        overviews_df = profiles_table.read(affected_days).unionByName(
            incoming_df.filter("overview_id IS NOT NULL")
        )
        candidate_listings_df = listings_table.read(
            {*affected_days, *(day + timedelta(days=1) for day in affected_days)}
        ).unionByName(new_listings_df)
        run_concurrently(
            inbox.spark,
            lambda: listings_table.insert_missing(new_listings_df, affected_days),
            lambda: profiles_table.replace_partitions(
                join_next_listing(overviews_df, candidate_listings_df)
            ),
        )

    feed_streams = {
        "overview": screen_overviews(
            inbox.stream(OVERVIEW_RESPONSES)
        ).withColumnRenamed("response_id", "overview_id"),
        "listing": screen_listings(inbox.stream(LISTING_RESPONSES)).withColumnRenamed(
            "response_id", "listing_id"
        ),
    }
    readable_df = (
        union_feeds(feed_streams)
        .filter(is_readable())
        .select(*BLENDED_PROFILES.columns)
    )
    process_available_batches(
        readable_df, f"{profiles_table.path}.progress", process_batch
    )


def join_next_listing(overviews_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Join each distinct overview to the earliest listing for its symbol fetched up to a minute after it.

    This is a forward as-of join. Both sides are unioned and partitioned by symbol and minute, with each listing
    replicated into the previous minute. A window in descending time order finds each match without generating
    candidate pairs, even for a heavily skewed symbol.
    """
    minute_bucket = F.floor(epoch_second("fetched_at") / PAIRING_WINDOW_SECONDS)
    bucketed_overviews_df = overviews_df.select(
        *_FETCH_COLUMNS,
        F.struct(*_OVERVIEW_COLUMNS).alias("overview"),
        minute_bucket.alias("minute"),
    ).distinct()
    bucketed_listings_df = first_per_key(
        listings_df, list(_FETCH_COLUMNS), ["listing_id"]
    ).select(
        *_FETCH_COLUMNS,
        F.struct(*_LISTING_COLUMNS).alias("listing"),
        F.explode(F.array(minute_bucket - 1, minute_bucket)).alias("minute"),
    )
    descending_window = Window.partitionBy("request_symbol", "minute").orderBy(
        F.desc("fetched_at")
    )
    next_listing = F.expr(
        "last(if(listing IS NULL, NULL, struct(fetched_at, listing)), true)"
    ).over(descending_window)
    combined_df = bucketed_overviews_df.unionByName(
        bucketed_listings_df, allowMissingColumns=True
    ).withColumn("upcoming", next_listing)
    within_tolerance = F.expr(
        f"upcoming.fetched_at <= fetched_at + INTERVAL {PAIRING_WINDOW_SECONDS} SECONDS"
    )
    joined_df = combined_df.filter("overview IS NOT NULL").withColumn(
        "listing", F.when(within_tolerance, F.col("upcoming.listing"))
    )
    return joined_df.select(*_FETCH_COLUMNS, "overview.*", "listing.*")
