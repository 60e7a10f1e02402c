"""Shared test helpers for building small tables, running SQL in DuckDB and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlehouse import layouts
from candlehouse.layouts import Layout
from candlehouse.sources.table import Table

NOON = datetime(2025, 5, 5, 12)
SERIES_KEY = "Time Series (Daily)"
# Plan small tables like large ones by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Each input table's spec, paired with the columns excluded from its export.
_EXPORTS = [
    *((spec, ()) for spec in layouts.FEED_TABLES.values()),
    (layouts.PAYLOADS, ("response_id",)),
    (layouts.STAGED_COMPANIES, ()),
    (layouts.COMPANIES, ()),
    (layouts.BAR_ARCHIVE, ()),
    (layouts.LANDING, layouts.MEASURE_COLUMNS),
    (layouts.FACTS, layouts.MEASURE_COLUMNS),
]


def date_id(day: date) -> int:
    """Convert a date to its YYYYMMDD calendar key."""
    return day.year * 10000 + day.month * 100 + day.day


def make_response(
    response_id: int,
    body: object,
    symbol: str = "AAA",
    status: int | None = 200,
    seconds: float = 0,
) -> dict:
    """Build a response record fetched `seconds` after noon. Serialise `body` as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "request_symbol": symbol,
        "fetched_at": NOON + timedelta(seconds=seconds),
        "status": status,
        "raw_json": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_series_body(symbol: str | None, closes: Mapping[str, float]) -> dict:
    """Build a daily-series payload from closing prices keyed by date string. Every bar opens at 100."""
    bar = {"1. open": "100", "2. high": "200", "3. low": "1", "5. volume": "1000"}
    return {
        "Meta Data": {"2. Symbol": symbol},
        SERIES_KEY: {day: {**bar, "4. close": str(closes[day])} for day in closes},
    }


def make_large_responses(count: int, padding: int = 200_000) -> list[dict]:
    """Build single-bar series responses for consecutive days, each with `padding` bytes of synthetic filler."""
    days = (str(date(2024, 1, 1) + timedelta(offset)) for offset in range(count))
    bodies = (
        {**make_series_body("AAA", {day: 100}), "Filler": "x" * padding} for day in days
    )
    return [
        make_response(response_id, body) for response_id, body in enumerate(bodies, 1)
    ]


def make_archived_bar(
    bar_id: int,
    trade_date: date | None,
    close: float,
    symbol: str = "AAA",
    minutes: int = 0,
) -> dict:
    """Build an archived bar record that opens at 100 and was ingested `minutes` after noon."""
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "trade_date": trade_date,
        "open_price": 100,
        "close_price": close,
        "ingestion_timestamp": NOON + timedelta(minutes=minutes),
    }


def make_stock_history(
    stock_id: int, closes: Iterable[float | None], start_date: date = date(2024, 1, 1)
) -> list[dict]:
    """Build fact rows for one stock on consecutive days."""
    return [
        {
            "stock_id": stock_id,
            "date_id": date_id(start_date + timedelta(offset)),
            "close_price": close,
        }
        for offset, close in enumerate(closes)
    ]


def with_ids(facts: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Return the fact rows with `stock_price_id` assigned in steps of ten, starting at `first_id`."""
    return [
        {**fact, "stock_price_id": first_id + 10 * index}
        for index, fact in enumerate(facts)
    ]


def make_arrow_table(spec: Layout, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `spec`, filling missing fields with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spark: SparkSession, spec: Layout, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of `spec`, filling missing fields with nulls."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write all nine input tables to `output_dir` and return its path. Tables are empty unless rows are provided."""
    for spec, excluded_columns in _EXPORTS:
        table = make_arrow_table(spec, rows_by_table.get(spec.name, [])).drop_columns(
            list(excluded_columns)
        )
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unreadable(table: Table, *years: int) -> Iterator[None]:
    """Temporarily corrupt the files in the given year partitions so that any job reading them fails."""
    files = {
        file: file.read_bytes()
        for year in years
        for file in Path(table.path).glob(f"*/year={year}/*.parquet")
    }
    assert files
    for file, content in files.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in files.items():
            file.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring order and floating-point rounding."""
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [(name, "ascending") for name in columns]
    for got, wanted in zip(
        *(
            table.select(columns).sort_by(sort_keys).to_pylist()
            for table in (actual, expected)
        )
    ):
        assert got == wanted or all(
            map(_approx_equal, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
