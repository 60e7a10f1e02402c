"""Schemas, keys, defaults and partitioning for the input, staging and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class PartitionSpec(NamedTuple):
    """A partition column: its name and the SQL expression that computes its integer or date value."""

    name: str
    expression: str


@dataclass(frozen=True)
class Layout:
    """A table definition. `columns` maps names to SQL types, and `defaults` maps names to SQL expressions."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioning: PartitionSpec | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


PRICE_COLUMNS = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
}
OHLCV_COLUMNS = {**PRICE_COLUMNS, "trade_volume": "bigint"}
MEASURE_COLUMNS = {
    "moving_avg": "double",
    "price_change": "double",
    "price_change_pct": "double",
    "daily_volatility_pct": "double",
    "approximate_vwap": "double",
    "is_bullish_day": "boolean",
    "is_bearish_day": "boolean",
    "daily_return": "double",
}
COMPANY_ATTRIBUTES = {
    "name": "string",
    "sector": "string",
    "exchange": "string",
    "industry": "string",
    "ipo_date": "string",
    "is_active": "boolean",
}
# Maximum length, in characters, of each string attribute in the company dimension.
LENGTH_LIMITS = {
    "name": 255,
    "sector": 100,
    "exchange": 50,
    "industry": 50,
    "ipo_date": 50,
}

FACT_KEY = ("stock_id", "date_id")
BAR_KEY = ("symbol", "trade_date")

BY_TRADE_YEAR = PartitionSpec("year", "year(trade_date)")
BY_FETCH_DAY = PartitionSpec("fetch_day", "to_date(fetched_at)")

_UTC_NOW = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND"
_INGESTION_DEFAULTS = {"ingestion_timestamp": _UTC_NOW}
_COMPANY_DEFAULTS = {**_INGESTION_DEFAULTS, "is_active": "true"}

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "request_symbol": "string",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "raw_json": "string",
}
_COMPANY_COLUMNS = {
    "stock_id": "bigint",
    "symbol": "string",
    **COMPANY_ATTRIBUTES,
    "ingestion_timestamp": "timestamp_ntz",
}
_FACT_COLUMNS = {
    "stock_price_id": "bigint",
    "stock_id": "bigint",
    "date_id": "int",
    **OHLCV_COLUMNS,
    **MEASURE_COLUMNS,
}
_BAR_COLUMNS = {"symbol": "string", "trade_date": "date", **OHLCV_COLUMNS}
_STAGED_BAR_COLUMNS = {"payload_id": "bigint", "date_text": "string", **_BAR_COLUMNS}
_ARCHIVED_BAR_COLUMNS = {
    "bar_id": "bigint",
    **_BAR_COLUMNS,
    "ingestion_timestamp": "timestamp_ntz",
}
_REJECTION_COLUMNS = {"reason": "string"}

# Input data from the providers.
OVERVIEW_RESPONSES = Layout("overview_responses", _RESPONSE_COLUMNS)
LISTING_RESPONSES = Layout("listing_responses", _RESPONSE_COLUMNS)
SERIES_RESPONSES = Layout("series_responses", _RESPONSE_COLUMNS)
FEED_TABLES = {
    "overview": OVERVIEW_RESPONSES,
    "listing": LISTING_RESPONSES,
    "series": SERIES_RESPONSES,
}
BAR_ARCHIVE = Layout("daily_bars", _ARCHIVED_BAR_COLUMNS)
ACCEPTED_RESPONSES = Layout(
    "accepted_responses",
    {"feed": "string", **_RESPONSE_COLUMNS},
    ("feed", "response_id"),
)
COMPACT_ARCHIVE = Layout(
    "compact_bars",
    {**_ARCHIVED_BAR_COLUMNS, "copies": "bigint"},
    BAR_KEY,
    BY_TRADE_YEAR,
)

# Staging tables.
PAYLOADS = Layout(
    "staging_stock_data",
    {
        "id": "bigint",
        "raw_json": "string",
        "data_hash": "string",
        "ingestion_timestamp": "timestamp_ntz",
        "response_id": "bigint",
    },
    ("data_hash",),
    defaults=_INGESTION_DEFAULTS,
)
STAGED_COMPANIES = Layout(
    "dim_profile_data", _COMPANY_COLUMNS, ("symbol",), defaults=_COMPANY_DEFAULTS
)
# SHA-256 of every valid raw body, used to skip duplicates without parsing them.
SEEN_BODIES = Layout("seen_bodies", {"body_hash": "string"}, ("body_hash",))
STAGED_BARS = Layout("staged_daily_bars", _STAGED_BAR_COLUMNS, BAR_KEY, BY_TRADE_YEAR)
# Single-row high-water mark: the payload table version that the staged bars were parsed from, and its maximum id.
PARSED_PAYLOADS = Layout("parsed_payloads", {"version": "string", "id": "bigint"})
LANDING = Layout("landing_stock_prices", _FACT_COLUMNS, ("stock_price_id",))
# The loader's view of the landing table. Lineage columns identify the source bar even when a row's keys are null.
TRACED_LANDING = Layout(
    LANDING.name,
    {**_FACT_COLUMNS, "payload_id": "bigint", "symbol": "string", "trade_date": "date"},
    LANDING.key,
)

# Warehouse tables. The date dimension is stored in both staging and the warehouse.
COMPANIES = Layout(
    "warehouse_profile_data",
    _COMPANY_COLUMNS,
    ("stock_id",),
    defaults=_COMPANY_DEFAULTS,
)
FACTS = Layout(
    "fact_stock_prices_daily",
    _FACT_COLUMNS,
    FACT_KEY,
    PartitionSpec("year", "date_id div 10000"),
)
CALENDAR = Layout(
    "dim_date",
    {
        "date_id": "int",
        "date": "date",
        "day_of_week": "int",
        "day_name": "string",
        "day_of_month": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    ("date_id",),
)
# Tracks which staged bars have been submitted for loading into the warehouse; see `plans.backlog`.
OFFERED_YEARS = Layout(
    "offered_years",
    {
        "symbol": "string",
        "year": "int",
        "first_days": "array<date>",
        "payload_id": "bigint",
        "version": "string",
    },
    ("symbol", "year"),
)

# Quarantine tables: rejected rows and their rejection reasons.
REJECTED_RESPONSES = Layout(
    "rejected_responses",
    {**ACCEPTED_RESPONSES.columns, **_REJECTION_COLUMNS},
    ("feed", "response_id"),
)
REJECTED_PAYLOADS = Layout(
    "rejected_payloads", {**_RESPONSE_COLUMNS, **_REJECTION_COLUMNS}, ("response_id",)
)
REJECTED_BARS = Layout(
    "rejected_bars",
    {**_STAGED_BAR_COLUMNS, **_REJECTION_COLUMNS},
    ("payload_id", "date_text"),
)
REJECTED_ARCHIVE_BARS = Layout(
    "rejected_archive_bars",
    {**_ARCHIVED_BAR_COLUMNS, **_REJECTION_COLUMNS},
    ("bar_id",),
)
REJECTED_COMPANIES = Layout(
    "rejected_companies", {**_COMPANY_COLUMNS, **_REJECTION_COLUMNS}, ("stock_id",)
)
REJECTED_LANDING = Layout(
    "rejected_landing_rows",
    {**_FACT_COLUMNS, **_REJECTION_COLUMNS},
    ("stock_price_id",),
)
QUARANTINED_BARS = Layout(
    "quarantined_bars",
    {**_BAR_COLUMNS, **MEASURE_COLUMNS, **_REJECTION_COLUMNS},
    BAR_KEY,
    BY_TRADE_YEAR,
)
