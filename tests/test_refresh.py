"""Tests for the daily refresh: reruns, incremental loads and recovery from partial failures. All companies are fictional."""

import pytest

from candlehouse import layouts
from candlehouse.plans.backlog import retry_quarantined
from candlehouse.plans.refresh import refresh, run_refresh_steps
from candlehouse.sources.feeds import Feeds
from candlehouse.sources.stores import Staging, Warehouse
from candlehouse.sources.table import Table
from tests.support import (
    make_df,
    make_response,
    make_series_body,
    collect_sorted_tuples,
    unreadable,
    write_tables,
)

FIRST_DAY_SERIES = [
    make_response(
        1,
        make_series_body(
            "AAA", {"2009-12-31": 80, "2025-04-28": 100, "2025-04-30": 120, "n/a": 1}
        ),
    ),
    make_response(2, make_series_body("UNKNOWN", {"2025-04-28": 5})),
    make_response(3, "<html>"),
]
FIRST_DAY_FACTS = [(20250428, 100, 90, 25), (20250430, 120, 100, 20)]


def make_feeds(spark, series):
    feed_rows = (
        [make_response(1, {"Symbol": "AAA"})],
        [make_response(1, [{}])],
        series,
    )
    return Feeds(
        *(make_df(spark, layouts.SERIES_RESPONSES, rows) for rows in feed_rows)
    )


def run_refresh(spark, series, staging, warehouse):
    """Run every refresh step using new store instances, so no in-memory state carries over."""
    return dict(
        run_refresh_steps(
            make_feeds(spark, series),
            Staging(spark, staging.root),
            Warehouse(spark, warehouse.root),
        )
    )


def collect_measures(warehouse):
    return collect_sorted_tuples(
        warehouse.facts.read(), "date_id", "close_price", "moving_avg", "daily_return"
    )


def snapshot_stores(*stores):
    tables = (
        table
        for store in stores
        for table in vars(store).values()
        if isinstance(table, Table)
    )
    return {table.path: collect_sorted_tuples(table.read()) for table in tables}


def test_refresh_recovers_from_each_write_failure(
    spark, staging, warehouse, failing_writes
):
    for table in (
        staging.payloads,
        staging.rejected_bars,
        staging.landing,
        warehouse.companies,
        warehouse.facts,
    ):
        with failing_writes(table), pytest.raises(OSError, match="storage is down"):
            run_refresh(spark, FIRST_DAY_SERIES, staging, warehouse)
        assert warehouse.facts.read().isEmpty()
    rows_before = [
        collect_sorted_tuples(table.read())
        for table in (staging.companies, staging.payloads, warehouse.companies)
    ]

    run_refresh(spark, FIRST_DAY_SERIES, staging, warehouse)
    assert collect_measures(warehouse) == FIRST_DAY_FACTS
    assert [
        collect_sorted_tuples(table.read())
        for table in (staging.companies, staging.payloads, warehouse.companies)
    ] == rows_before
    assert (
        staging.rejected_bars.read().count()
        == staging.rejected_payloads.read().count()
        == 1
    )


def test_empty_landing_table_skips_load(spark, staging, warehouse):
    run_refresh(
        spark, [make_response(1, {"Information": "limit reached"})], staging, warehouse
    )
    assert staging.companies.read().count() == staging.payloads.read().count() == 1
    assert warehouse.companies.read().isEmpty()
    assert warehouse.calendar.read().count() == staging.calendar.read().count() == 7670


def test_incremental_refresh_reads_only_affected_fact_partitions(
    spark, staging, warehouse
):
    run_refresh(
        spark,
        [
            make_response(
                1, make_series_body("AAA", {"2015-06-01": 10, "2025-04-28": 20})
            )
        ],
        staging,
        warehouse,
    )
    run_refresh(
        spark,
        [make_response(2, make_series_body("AAA", {"2025-04-29": 30}))],
        staging,
        warehouse,
    )
    with unreadable(warehouse.facts, 2015):
        run_refresh(
            spark,
            [make_response(3, make_series_body("AAA", {"2025-04-30": 60}))],
            staging,
            warehouse,
        )
    assert collect_measures(warehouse)[2:] == [
        (20250429, 30, 20, 50),
        (20250430, 60, 30, 100),
    ]


def test_quarantined_bars_are_loaded_once_their_company_arrives(
    spark, staging, warehouse, failing_writes
):
    run_refresh(spark, FIRST_DAY_SERIES, staging, warehouse)
    staging.companies.append(
        make_df(spark, layouts.STAGED_COMPANIES, [{"stock_id": 9, "symbol": "UNKNOWN"}])
    )
    with failing_writes(warehouse.quarantined_bars), pytest.raises(
        OSError, match="storage is down"
    ):
        retry_quarantined(staging, warehouse)
    facts = collect_sorted_tuples(warehouse.facts.read())

    retried = collect_sorted_tuples(
        retry_quarantined(staging, warehouse),
        "symbol",
        "outcome",
        "stock_id",
        "stock_price_id",
    )
    assert retried == [
        ("AAA", "null_date", None, None),
        ("UNKNOWN", "loaded", 9, facts[-1][0]),
    ]
    assert collect_sorted_tuples(
        retry_quarantined(staging, warehouse), "symbol", "outcome"
    ) == [("AAA", "null_date")]
    assert collect_sorted_tuples(warehouse.facts.read()) == facts
    assert len(facts) == 3


def test_next_refresh_loads_quarantined_bars_with_recomputed_measures(
    spark, staging, warehouse
):
    run_refresh(spark, FIRST_DAY_SERIES, staging, warehouse)
    staging.companies.append(
        make_df(spark, layouts.STAGED_COMPANIES, [{"stock_id": 9, "symbol": "UNKNOWN"}])
    )
    inserted_df = run_refresh(
        spark,
        [make_response(4, make_series_body("UNKNOWN", {"2024-04-25": 3}))],
        staging,
        warehouse,
    )["facts"]
    assert collect_sorted_tuples(
        inserted_df, "stock_id", "close_price", "moving_avg"
    ) == [(9, 3, 3), (9, 5, 4)]
    assert collect_sorted_tuples(
        warehouse.quarantined_bars.read(), "symbol", "reason"
    ) == [("AAA", "null_date")]


def test_refresh_reports_only_newly_quarantined_rows(
    spark, tmp_path, staging, warehouse
):
    def refresh_and_collect_quarantined(series):
        data_dir = write_tables(tmp_path, {layouts.SERIES_RESPONSES.name: series})
        return collect_sorted_tuples(
            refresh(spark, data_dir, staging.root, warehouse.root, "parquet")[
                "quarantine"
            ],
            "step",
            "reason",
        )

    assert refresh_and_collect_quarantined(FIRST_DAY_SERIES[1:]) == [
        ("load_facts", "null_stock"),
        ("series", "not_json"),
    ]
    overlapping = [
        make_response(response_id, make_series_body("AAA", {"n/a": response_id // 2}))
        for response_id in (4, 5, 6)
    ]
    no_symbol_response = make_response(7, make_series_body(None, {"n/a": 1}))
    assert refresh_and_collect_quarantined(
        [*FIRST_DAY_SERIES[1:], *overlapping, no_symbol_response]
    ) == [
        ("enrich", "bad_date"),
        ("enrich", "bad_date"),
        ("enrich", "no_symbol"),
    ]
