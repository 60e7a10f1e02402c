"""The star schema as one wide view."""

from pyspark.sql import DataFrame

from candlehouse.functions.dates import broadcast_calendar
from candlehouse.layouts import (
    OHLCV_COLUMNS,
    CALENDAR,
    COMPANY_ATTRIBUTES,
    FACT_KEY,
    MEASURE_COLUMNS,
)


def star_view(facts: DataFrame, companies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact with its company and calendar attributes. Companies are broadcast only while they are few enough."""
    day_attributes = [name for name in CALENDAR.columns if name not in CALENDAR.key]
    joined = facts.join(broadcast_calendar(calendar), "date_id").join(
        companies, "stock_id"
    )
    return joined.select(
        *FACT_KEY,
        "symbol",
        *COMPANY_ATTRIBUTES,
        *day_attributes,
        *OHLCV_COLUMNS,
        *MEASURE_COLUMNS
    )


def trading_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """The date dimension with the number of stocks traded on each day, which reveals holidays and missed loads."""
    counted = calendar.join(facts.groupBy("date_id").count(), "date_id", "left")
    return counted.selectExpr(*CALENDAR.columns, "coalesce(count, 0) AS stocks_traded")


def with_company_attributes(
    rows: DataFrame, companies: DataFrame, *attributes: str
) -> DataFrame:
    """Add the named company columns to rows that have a `stock_id`."""
    return rows.join(companies.select("stock_id", *attributes), "stock_id")
