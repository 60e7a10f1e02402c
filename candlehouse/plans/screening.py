"""Validate captured responses and extract company attributes from the valid ones.

Each `screen_*` function keeps every response and adds `reason`: null if the response is accepted, otherwise the
first rule that it violates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.checks import first_violated_rule, too_long
from candlehouse.functions.json_text import (
    evaluate_once,
    is_json,
    parse_json,
    get_typed_value,
)
from candlehouse.runtime import checkpoint, run_concurrently
from candlehouse.sources.feeds import Feeds, union_feeds
from candlehouse.sources.table import Table

OVERVIEW_ATTRIBUTES = ("name", "sector", "exchange", "industry")
LISTING_ATTRIBUTES = ("ipo_date", "is_active")

# Fields parsed from the two providers' response bodies. `variant` preserves the JSON type where it matters.
_OVERVIEW_BODY_SCHEMA = (
    "Symbol variant, Name string, Sector string, Exchange string, Industry string"
)
_LISTING_ELEMENT_SCHEMA = "ipoDate string, isActivelyTrading variant"
_ARRAY_STARTING_WITH_OBJECT = r"^\s*\[\s*\{"


def has_bad_status() -> Column:
    """Check whether the request timed out or returned a non-200 status."""
    return F.expr("status IS DISTINCT FROM 200")


def is_readable() -> Column:
    """Check whether a screened response passed every rule, ignoring the dimension's length limits."""
    return F.expr("reason IS NULL OR reason = 'too_long'")


def screen_overviews(responses: DataFrame) -> DataFrame:
    """Add `symbol`, the overview attributes and `reason`."""
    fields = {name: F.col("body")[name.capitalize()] for name in OVERVIEW_ATTRIBUTES}
    parsed = _with_parsed_body(responses, parse_json("raw_json", _OVERVIEW_BODY_SCHEMA))
    flattened = parsed.withColumns(
        {"symbol": get_typed_value(F.col("body.Symbol"), "string"), **fields}
    )
    return _with_rejection_reason(
        flattened, no_symbol=F.isnull("symbol"), too_long=too_long(*OVERVIEW_ATTRIBUTES)
    )


def screen_listings(responses: DataFrame) -> DataFrame:
    """Add the listing attributes of the body's first element, and `reason`."""
    first_element = F.get(parse_json("raw_json", "array<string>"), 0)
    first_object = F.when(
        F.col("raw_json").rlike(_ARRAY_STARTING_WITH_OBJECT), first_element
    )
    flattened = _with_parsed_body(
        responses, parse_json(first_object, _LISTING_ELEMENT_SCHEMA)
    ).withColumns(
        {
            "ipo_date": F.col("body.ipoDate"),
            "is_active": get_typed_value(F.col("body.isActivelyTrading"), "boolean"),
        }
    )
    return _with_rejection_reason(
        flattened, no_listing=F.isnull("body"), too_long=too_long("ipo_date")
    )


def screen_series(responses: DataFrame) -> DataFrame:
    """Add `reason`. The status is not checked because this provider also sends valid bodies with non-200 statuses."""
    return responses.withColumn(
        "reason", F.when(~is_json(F.col("raw_json")), "not_json")
    )


def split_responses(feeds: Feeds, accepted: Table, rejected: Table) -> None:
    """Overwrite the two tables with the deduplicated accepted and rejected responses from all feeds."""
    screened = union_feeds(
        {
            "overview": screen_overviews(feeds.overview),
            "listing": screen_listings(feeds.listing),
            "series": screen_series(feeds.series),
        }
    )
    deduplicated = checkpoint(
        screened.select(*rejected.layout.columns).dropDuplicates(
            ["feed", "response_id"]
        )
    )
    run_concurrently(
        accepted.spark,
        lambda: accepted.replace(deduplicated.filter("reason IS NULL")),
        lambda: rejected.replace(deduplicated.filter("reason IS NOT NULL")),
    )


def _with_parsed_body(responses: DataFrame, body: Column) -> DataFrame:
    parsed = F.struct(is_json(F.col("raw_json")).alias("is_json"), body.alias("body"))
    return responses.withColumn("parsed", evaluate_once(parsed)).select(
        *responses.columns, "parsed.*"
    )


def _with_rejection_reason(responses: DataFrame, **content_rules: Column) -> DataFrame:
    reason = first_violated_rule(
        {"bad_status": has_bad_status(), "not_json": ~F.col("is_json"), **content_rules}
    )
    return responses.withColumn("reason", reason).drop("is_json", "body")
