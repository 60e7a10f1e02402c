"""Test the CLI end to end, from JSON Lines feeds to a report on the live warehouse. All companies are synthetic."""

from datetime import date

import pytest

from candlehouse import layouts
from candlehouse.cli import main
from candlehouse.queries.catalog import all_queries
from candlehouse.sources.feeds import capture_feed
from candlehouse.sources.table import read_table
from candlehouse.streaming.monitors import FAILURE_BURSTS
from tests.support import (
    make_archived_bar,
    make_df,
    make_response,
    make_series_body,
    collect_sorted_tuples,
    write_tables,
)


def test_builds_updates_and_queries_warehouse(
    spark, tmp_path, staging, warehouse, capsys
):
    feeds_dir = str(tmp_path / "feeds")
    report_dir = str(tmp_path / "report")

    def capture_response(feed, row):
        capture_feed(make_df(spark, layouts.SERIES_RESPONSES, [row]), feeds_dir, feed)

    capture_response("overview", make_response(1, {"Symbol": "AAA"}))
    capture_response("listing", make_response(1, [{}]))
    capture_response(
        "series", make_response(1, make_series_body("AAA", {"2025-04-02": 110}))
    )
    main(["refresh", feeds_dir, staging.root, warehouse.root])
    capture_response(
        "series", make_response(2, make_series_body("AAA", {"2025-04-03": 120}))
    )
    capture_response("series", make_response(3, None, status=None))
    main(["follow", feeds_dir, staging.root, warehouse.root])
    bars = [
        make_archived_bar(1, date(2025, 4, 1), 100),
        make_archived_bar(2, date(2025, 4, 3), 150),
    ]
    archive_dir = write_tables(tmp_path, {layouts.BAR_ARCHIVE.name: bars})
    main(["backfill", archive_dir, warehouse.root])
    main(["merge", archive_dir, warehouse.root])
    main(["update", "failure_bursts", feeds_dir, warehouse.root])
    main(["compact", warehouse.root, "failed_requests"])
    main(["retry", staging.root, warehouse.root])
    main(["rejects", staging.root, warehouse.root])
    main(["compact", warehouse.root, layouts.FACTS.name])
    main(["stale", warehouse.root])
    main(["query", "stock_performance", warehouse.root, "--output", report_dir])

    assert collect_sorted_tuples(
        spark.read.parquet(report_dir), "symbol", "trading_days", "total_return_pct"
    ) == [("AAA", 3, 50)]
    assert collect_sorted_tuples(
        read_table(spark, warehouse.root, FAILURE_BURSTS), "feed", "failures"
    ) == [("series", 1)]
    stdout_lines = capsys.readouterr().out.splitlines()
    assert "facts: 1 rows written" in stdout_lines
    assert "rejected_payloads, not_json: 1" in stdout_lines
    assert f"{warehouse.facts.path}/load=00000002-append" in stdout_lines


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "somewhere"])


def test_rejects_nonexistent_warehouse_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["rebuild", str(tmp_path / "typo")])
