"""Build the staging company dimension from two providers: insert-only, upsert or SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlehouse.layouts import COMPANY_ATTRIBUTES, Layout
from candlehouse.operators.changes import detect_changes
from candlehouse.operators.dedupe import first_per_key, last_per_key
from candlehouse.operators.lookup import join_dimension
from candlehouse.operators.ordering import (
    number_rows,
    number_within_group,
    apply_blocked_window,
)
from candlehouse.plans.screening import (
    LISTING_ATTRIBUTES,
    OVERVIEW_ATTRIBUTES,
    is_readable,
    screen_listings,
    screen_overviews,
)
from candlehouse.runtime import checkpoint, materialise, run_concurrently
from candlehouse.sources.feeds import union_feeds
from candlehouse.sources.stores import Staging
from candlehouse.sources.table import Table, conform_to_layout

PROFILE_HISTORY = Layout(
    "profile_history",
    {
        "symbol": "string",
        "version": "int",
        "name": "string",
        "sector": "string",
        "industry": "string",
        "exchange": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "responses": "bigint",
    },
    ("symbol", "version"),
)


def stage_profiles(
    overviews: DataFrame,
    listings: DataFrame,
    staging: Staging,
    copies: Sequence[Table] = (),
) -> DataFrame:
    """Insert new companies into the dimension and return them. Existing rows are never updated.

    Uses each provider's first accepted response per requested ticker. Rejected responses, and those with no
    accepted match from the other provider, are quarantined. New surrogate keys also avoid collisions with `copies`,
    the downstream dimensions that the companies will be copied into.
    """
    screened = materialise(_screen_profile_feeds(overviews, listings))
    accepted = screened.filter("reason IS NULL").drop("raw_json")
    profiles = checkpoint(
        _merge_provider_responses(
            first_per_key(accepted, ["feed", "request_symbol"], ["response_id"])
        )
    )

    def insert_new_companies() -> DataFrame:
        new_companies = staging.companies.missing(
            first_per_key(profiles, ["symbol"], ["response_id"])
        )
        return staging.companies.append(
            assign_stock_ids(new_companies, "response_id", staging.companies, *copies)
        )

    def quarantine_responses() -> None:
        matched = profiles.selectExpr("request_symbol", "true AS paired")
        reason = F.expr("coalesce(reason, if(paired, NULL, 'unpaired'))")
        checked = join_dimension(
            screened, matched, ["request_symbol"], "response_id"
        ).withColumn("reason", reason)
        staging.rejected_responses.insert_missing(checked.filter("reason IS NOT NULL"))

    inserted, _ = run_concurrently(
        staging.spark, insert_new_companies, quarantine_responses
    )
    return inserted


def upsert_profiles(
    overviews: DataFrame, listings: DataFrame, companies: Table
) -> DataFrame:
    """Upsert each provider's latest accepted response into the dimension, preserving all surrogate keys.

    Returns the `symbol` and `action` of the rows that were inserted or updated.
    """
    order_by = ["fetched_at", "response_id"]
    accepted = (
        _screen_profile_feeds(overviews, listings)
        .filter("reason IS NULL")
        .drop("raw_json")
    )
    profiles = last_per_key(
        _merge_provider_responses(
            last_per_key(accepted, ["feed", "request_symbol"], order_by)
        ),
        ["symbol"],
        order_by,
    )
    changes = checkpoint(
        detect_changes(companies.read(), profiles, ["symbol"], COMPANY_ATTRIBUTES)
    )
    new_companies = changes.filter("action = 'inserted'").drop("ingestion_timestamp")
    inserted = conform_to_layout(
        assign_stock_ids(new_companies, "response_id", companies), companies.layout
    )
    updated = conform_to_layout(changes.filter("action = 'updated'"), companies.layout)
    companies.upsert(updated.unionByName(inserted))
    return changes.select("symbol", "action")


def assign_stock_ids(
    new_companies: DataFrame, order_by: str, *dimensions: Table
) -> DataFrame:
    """Assign consecutive `stock_id`s, sorted by `order_by`, starting after the highest id in `dimensions`."""
    max_stock_id = max(dimension.highest("stock_id") for dimension in dimensions)
    return number_rows(new_companies, [order_by], "stock_id", start=max_stock_id + 1)


def build_profile_history(overviews: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension from the overviews: one row per symbol and run of unchanged attributes.

    Responses can be heavily skewed towards one ticker, so no step processes a whole symbol in a single task.
    """
    readable = screen_overviews(overviews).filter(is_readable())
    attributes = F.struct(*OVERVIEW_ATTRIBUTES).alias("attributes")
    snapshots = checkpoint(
        readable.select("symbol", "fetched_at", "response_id", attributes).distinct()
    )

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "changed", ~F.lag("attributes").over(window).eqNullSafe(F.col("attributes"))
        )

    numbered = number_within_group(snapshots, ["symbol"], ["fetched_at", "response_id"])
    changes = apply_blocked_window(
        numbered, ["symbol"], "position", 1, flag_changes
    ).filter("changed")
    version_starts = changes.selectExpr(
        "symbol",
        "attributes.*",
        "fetched_at AS valid_from",
        "position AS start",
        "group_size AS sightings",
    )
    versions = number_within_group(
        version_starts, ["symbol"], ["start"]
    ).withColumnRenamed("position", "version")
    next_versions = versions.selectExpr(
        "symbol", "version - 1 AS version", "valid_from AS valid_to", "start AS stop"
    )
    history = versions.join(next_versions, ["symbol", "version"], "left")
    return conform_to_layout(
        history.withColumn(
            "responses", F.expr("coalesce(stop, sightings + 1) - start")
        ),
        PROFILE_HISTORY,
    )


def _screen_profile_feeds(overviews: DataFrame, listings: DataFrame) -> DataFrame:
    return union_feeds(
        {"overview": screen_overviews(overviews), "listing": screen_listings(listings)}
    )


def _merge_provider_responses(responses: DataFrame) -> DataFrame:
    """Merge one response per provider into a profile per requested ticker, dropping tickers that lack either."""
    overview = F.struct("response_id", "fetched_at", "symbol", *OVERVIEW_ATTRIBUTES)
    structs_by_feed = {"overview": overview, "listing": F.struct(*LISTING_ATTRIBUTES)}
    pivoted = responses.groupBy("request_symbol").agg(
        *(
            F.max(F.when(F.col("feed") == feed, struct)).alias(feed)
            for feed, struct in structs_by_feed.items()
        )
    )
    return pivoted.dropna().select("request_symbol", "overview.*", "listing.*")
