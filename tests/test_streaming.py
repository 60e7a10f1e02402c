"""Tests for streaming jobs with late data, duplicates, failures and restarts. All companies are fictional."""

import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlehouse import layouts
from candlehouse.functions.dates import build_calendar
from candlehouse.layouts import (
    BAR_ARCHIVE,
    LISTING_RESPONSES,
    OVERVIEW_RESPONSES,
    SERIES_RESPONSES,
)
from candlehouse.plans.refresh import run_refresh_steps
from candlehouse.queries.catalog import read_sql_text
from candlehouse.queries.streams import incremental_refresh
from candlehouse.sources.feeds import Feeds
from candlehouse.sources.table import Table
from candlehouse.streaming import boards, ingest, monitors, profiles
from candlehouse.streaming.inbox import Inbox
from tests.support import (
    NOON,
    make_archived_bar,
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_response,
    run_sql,
    make_series_body,
    collect_sorted_tuples,
    unreadable,
)

HOUR = 3600


@pytest.fixture
def inbox(spark, tmp_path):
    for layout in (BAR_ARCHIVE, *layouts.FEED_TABLES.values()):
        (tmp_path / "inbox" / layout.name).mkdir(parents=True)
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(inbox):
    def write(layout, *rows):
        pq.write_table(
            make_arrow_table(layout, rows),
            f"{inbox.root}/{layout.name}/{uuid.uuid4()}.parquet",
        )

    return write


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def companies(spark):
    return make_df(
        spark,
        layouts.COMPANIES,
        [{"stock_id": 1, "symbol": "AAA"}, {"stock_id": 2, "symbol": "BBB"}],
    )


def test_facts_retain_original_batch_measures_after_failure(
    spark, inbox, deliver, folder, staging, warehouse, companies, failing_writes
):
    warehouse.calendar.create(build_calendar(spark))
    warehouse.companies.create(companies)
    staged_response = make_response(0, make_series_body("BBB", {"2025-04-01": 7}))
    staging.payloads.create(
        make_df(
            spark, layouts.PAYLOADS, [{**staged_response, "id": -1, "data_hash": "0"}]
        )
    )
    ingest.load_new_responses(inbox, staging, warehouse, folder)
    assert warehouse.facts.read().count() == 1

    deliver(
        SERIES_RESPONSES,
        make_response(
            1,
            make_series_body(
                "AAA", {"2025-04-01": 10, "2025-04-03": 30, "2009-01-01": 20}
            ),
        ),
    )
    with failing_writes(warehouse.offered_years), pytest.raises(
        StreamingQueryException
    ):
        ingest.load_new_responses(inbox, staging, warehouse, folder)
    deliver(
        SERIES_RESPONSES,
        make_response(
            2,
            make_series_body(
                "AAA", {"2025-04-02": 60, "2025-04-03": 99, "2025-04-04": 5}
            ),
        ),
    )
    ingest.load_new_responses(inbox, staging, warehouse, folder)

    facts_df = warehouse.facts.read()
    assert collect_sorted_tuples(
        facts_df.filter("stock_id = 1"), "date_id", "close_price", "moving_avg"
    ) == [
        (20250401, 10, 15),
        (20250402, 60, 30),
        (20250403, 30, 20),
        (20250404, 5, 25),
    ]
    assert facts_df.select("stock_price_id").distinct().count() == 5
    assert collect_sorted_tuples(
        warehouse.quarantined_bars.read(), "trade_date", "reason"
    ) == [(date(2009, 1, 1), "null_date")]


def test_loads_bars_staged_by_interrupted_refresh(
    spark, inbox, deliver, folder, staging, warehouse
):
    first_response = make_response(
        1, make_series_body("AAA", {"2025-04-01": 10, "2025-04-02": 20})
    )
    feed_rows = (
        make_response(1, {"Symbol": "AAA"}),
        make_response(1, [{}]),
        first_response,
    )
    steps = run_refresh_steps(
        Feeds(*(make_df(spark, SERIES_RESPONSES, [row]) for row in feed_rows)),
        staging,
        warehouse,
    )
    assert "companies" in (step for step, _ in steps)
    deliver(
        SERIES_RESPONSES,
        first_response,
        make_response(2, make_series_body("AAA", {"2025-04-03": 30})),
    )
    ingest.load_new_responses(inbox, staging, warehouse, folder)
    assert collect_sorted_tuples(
        warehouse.facts.read(), "close_price", "moving_avg"
    ) == [(10, 10), (20, 15), (30, 20)]


def test_bars_are_quarantined_until_their_company_arrives(
    spark, inbox, deliver, folder, staging, warehouse, companies
):
    warehouse.calendar.create(build_calendar(spark))
    deliver(
        SERIES_RESPONSES,
        make_response(
            1,
            make_series_body(
                "AAA", {"2009-04-01": 10, "2020-04-02": 20, "2025-04-02": 30}
            ),
        ),
    )
    ingest.load_new_responses(inbox, staging, warehouse, folder)
    assert (
        collect_sorted_tuples(warehouse.quarantined_bars.read(), "reason")
        == [("null_stock",)] * 3
    )
    warehouse.companies.create(companies)
    ingest.load_new_responses(inbox, staging, warehouse, folder)
    assert collect_sorted_tuples(
        warehouse.facts.read(), "close_price", "moving_avg"
    ) == [(20, 15), (30, 20)]
    assert collect_sorted_tuples(
        warehouse.quarantined_bars.read(), "close_price", "reason"
    ) == [(10, "null_date")]


def test_batch_reads_only_year_partitions_needed_for_lookback(
    spark, inbox, deliver, folder, staging, warehouse, companies
):
    def make_daily_closes(year, closes):
        return {f"{year}-03-{day:02}": close for day, close in enumerate(closes, 10)}

    warehouse.calendar.create(build_calendar(spark))
    warehouse.companies.create(companies)
    dense = {
        **make_daily_closes(2011, [900] * 9),
        **make_daily_closes(2024, [900] * 9),
        **make_daily_closes(2025, [7] * 6),
    }
    sparse = {
        **make_daily_closes(2011, [900]),
        **make_daily_closes(2015, [900, 900, 14, 14, 14]),
        **make_daily_closes(2020, [14] * 2),
        **make_daily_closes(2025, [14] * 9),
    }
    deliver(
        SERIES_RESPONSES,
        make_response(1, make_series_body("AAA", dense)),
        make_response(2, make_series_body("BBB", sparse)),
    )
    ingest.load_new_responses(inbox, staging, warehouse, folder)
    max_id = warehouse.facts.highest("stock_price_id")

    late_body = make_series_body("BBB", {"2025-03-09": 10})
    deliver(
        SERIES_RESPONSES,
        make_response(3, make_series_body("AAA", {"2025-04-01": 14})),
        make_response(4, late_body),
    )
    with unreadable(staging.bars, 2011, 2024):
        ingest.load_new_responses(inbox, staging, warehouse, folder)
    inserted_df = warehouse.facts.read().filter(f"stock_price_id > {max_id}")
    assert collect_sorted_tuples(inserted_df, "stock_id", "moving_avg") == [
        (1, 8),
        (2, 140),
    ]

    facts_before = collect_sorted_tuples(warehouse.facts.read())
    staging.bars.compact()
    ingest.load_new_responses(inbox, staging, warehouse, folder)
    assert collect_sorted_tuples(warehouse.facts.read()) == facts_before


def test_batch_boundaries_affect_only_windows_with_late_bars(spark, awkward_dir):
    expected = run_sql(
        read_sql_text("incremental_refresh_settled_windows"), awkward_dir
    )
    inserted = (
        incremental_refresh(spark, awkward_dir).select(expected.column_names).toArrow()
    )
    assert 0 < expected.num_rows < inserted.num_rows
    assert_same_rows(
        inserted.join(expected, list(layouts.FACT_KEY), join_type="left semi"), expected
    )


def test_backlog_is_batched_and_checkpoint_loss_creates_no_duplicates(
    spark, inbox, deliver, tmp_path, staging
):
    deliver(SERIES_RESPONSES, make_response(1, {"Note": 1}), make_response(2, ""))
    deliver(
        SERIES_RESPONSES,
        make_response(3, '{ "Note":1 }'),
        make_response(2, ""),
        make_response(4, {"Note": 2}),
    )
    ingest.stage_new_responses(
        Inbox(spark, inbox.root, bytes_per_batch=1), staging, str(tmp_path / "progress")
    )
    assert (tmp_path / "progress" / "commits" / "1").exists()
    ingest.stage_new_responses(inbox, staging, str(tmp_path / "other-progress"))
    assert (
        staging.payloads.read().count(),
        staging.rejected_payloads.read().count(),
    ) == (2, 1)


def test_late_listing_replaces_previous_match_across_midnight(
    spark, inbox, deliver, folder
):
    before_midnight = 12 * HOUR - 10
    profiles_table = Table(spark, folder, profiles.BLENDED_PROFILES)
    overview = make_response(1, {"Symbol": "AAA"}, seconds=before_midnight)
    deliver(OVERVIEW_RESPONSES, overview, overview)
    for listing_id, delay, expected_listing_id in [
        (5, 60.000001, None),
        (6, 60, 6),
        (7, -0.000001, 6),
        (8, 0, 8),
    ]:
        deliver(
            LISTING_RESPONSES,
            make_response(listing_id, [{}], seconds=before_midnight + delay),
        )
        profiles.blend_arrivals(inbox, folder)
        assert collect_sorted_tuples(
            profiles_table.read(), "overview_id", "listing_id"
        ) == [(1, expected_listing_id)]


def test_latest_measures_retain_seven_bars_and_apply_corrections(
    spark, inbox, deliver, folder
):
    deliver(
        BAR_ARCHIVE,
        *(make_archived_bar(day, date(2025, 4, day), 10) for day in range(1, 21)),
    )
    boards.update_latest_measures(inbox, folder)
    earlier_duplicate = make_archived_bar(90, date(2025, 4, 20), 17, minutes=-1)
    later_duplicate = make_archived_bar(91, date(2025, 4, 19), 99)
    deliver(
        BAR_ARCHIVE,
        earlier_duplicate,
        later_duplicate,
        make_archived_bar(92, date(2026, 1, 1), 99),
    )
    boards.update_latest_measures(inbox, folder)
    (row,) = Table(spark, folder, boards.LATEST_MEASURES).read().collect()
    assert (row.trade_date, row.moving_avg, row.daily_return, len(row.recent_bars)) == (
        date(2025, 4, 20),
        11,
        70,
        7,
    )


@pytest.mark.parametrize(
    "failing",
    [boards.SECTOR_TOTALS, boards.COUNTED_BARS],
    ids=lambda layout: layout.name,
)
def test_earlier_duplicate_replaces_counted_bar_after_failure(
    spark, inbox, deliver, folder, companies, failing_writes, failing
):
    deliver(
        BAR_ARCHIVE,
        make_archived_bar(1, date(2025, 3, 3), 101),
        make_archived_bar(2, date(2025, 4, 1), 101),
    )
    boards.update_sector_totals(inbox, companies, folder)
    deliver(BAR_ARCHIVE, make_archived_bar(3, date(2025, 4, 1), 99, minutes=-1))
    with failing_writes(Table(spark, folder, failing)), pytest.raises(
        StreamingQueryException
    ):
        boards.update_sector_totals(inbox, companies, folder)
    boards.update_sector_totals(inbox, companies, folder)
    totals_df = Table(spark, folder, boards.SECTOR_TOTALS).read()
    assert collect_sorted_tuples(totals_df, "month_start", "bars", "bullish_bars") == [
        (date(2025, 3, 1), 1, 1),
        (date(2025, 4, 1), 1, 0),
    ]
    assert Table(spark, folder, boards.COUNTED_BARS).read().count() == 3


def test_sector_totals_retract_superseded_volumes_and_survive_compaction(
    spark, inbox, deliver, folder, companies
):
    def update_totals(*bars):
        deliver(BAR_ARCHIVE, *bars)
        boards.update_sector_totals(inbox, companies, folder)
        return collect_sorted_tuples(
            boards.read_sector_totals(spark, folder),
            "month_start",
            "bars",
            "total_volume",
        )

    counted_bars = Table(spark, folder, boards.COUNTED_BARS)
    old_date = date(2020, 3, 1)
    new_date = date(2025, 4, 1)
    update_totals(
        {**make_archived_bar(1, old_date, 101), "trade_volume": 3},
        {**make_archived_bar(2, new_date, 101), "trade_volume": 5},
    )
    with unreadable(counted_bars, old_date.year):
        assert update_totals(make_archived_bar(3, new_date, 99, minutes=-1)) == [
            (old_date, 1, 3),
            (new_date, 1, None),
        ]
    counted_bars.compact()
    assert update_totals(
        {**make_archived_bar(4, new_date, 99, symbol="BBB"), "trade_volume": 0}
    ) == [(old_date, 1, 3), (new_date, 2, 0)]


def test_feed_health_counts_late_responses_once_without_a_state_store(
    spark, inbox, deliver, folder, failing_writes
):
    health_table = Table(spark, folder, monitors.FEED_HEALTH)
    deliver(
        SERIES_RESPONSES,
        make_response(1, {}),
        make_response(2, None, seconds=10 * HOUR),
    )
    monitors.update_feed_health(inbox, folder)
    deliver(
        SERIES_RESPONSES, make_response(1, {}), make_response(3, {}, seconds=HOUR - 1)
    )
    with failing_writes(health_table), pytest.raises(StreamingQueryException):
        monitors.update_feed_health(inbox, folder)
    monitors.update_feed_health(inbox, folder)
    assert collect_sorted_tuples(health_table.read(), "hour_start", "responses") == [
        (NOON, 2),
        (NOON + timedelta(hours=10), 1),
    ]
    assert not Path(f"{health_table.path}.progress", "state").exists()


def test_distant_failures_produce_separate_affected_ranges(spark, folder):
    failures = [
        make_response(days, None, status=None, seconds=24 * HOUR * days - days)
        for days in (0, 1, 300)
    ]
    batch_df = make_df(spark, SERIES_RESPONSES, failures).selectExpr(
        "'series' AS feed", "*"
    )
    affected_ranges = monitors._find_affected_ranges(
        batch_df, Table(spark, folder, monitors.FAILURE_BURSTS).read()
    )
    timestamps = [failure["fetched_at"] for failure in failures]
    assert affected_ranges == [
        ("series", timestamps[0], timestamps[1]),
        ("series", timestamps[2], timestamps[2]),
    ]


def test_late_failure_merges_two_bursts_across_midnight(
    spark, inbox, deliver, folder, failing_writes
):
    def make_failure(response_id, minutes_after_midnight):
        return make_response(
            response_id,
            None,
            status=None,
            seconds=12 * HOUR + 60 * minutes_after_midnight,
        )

    bursts_table = Table(spark, folder, monitors.FAILURE_BURSTS)
    deliver(
        SERIES_RESPONSES,
        make_failure(1, -19),
        make_failure(2, -9),
        make_failure(3, 11),
        make_failure(4, 21.001),
    )
    deliver(LISTING_RESPONSES, make_failure(1, 0))
    monitors.update_failure_bursts(inbox, folder)
    assert collect_sorted_tuples(bursts_table.read(), "feed", "failures") == [
        ("listing", 1),
        ("series", 1),
        ("series", 1),
        ("series", 2),
    ]

    deliver(SERIES_RESPONSES, make_failure(5, 1))
    with failing_writes(Table(spark, folder, monitors.FAILED_REQUESTS)), pytest.raises(
        StreamingQueryException
    ):
        monitors.update_failure_bursts(inbox, folder)
    deliver(SERIES_RESPONSES, make_response(6, {}))
    monitors.update_failure_bursts(inbox, folder)
    assert collect_sorted_tuples(bursts_table.read(), "feed", "failures") == [
        ("listing", 1),
        ("series", 1),
        ("series", 4),
    ]
