"""Tests for bar archive and fact table maintenance jobs: quarantine handling and idempotency."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlehouse import layouts
from candlehouse.plans import archive, replay
from candlehouse.sources.table import Table
from tests.support import make_archived_bar, make_df, collect_sorted_tuples


@pytest.fixture
def bars(spark):
    rows = [
        make_archived_bar(9, date(2024, 12, 1), 1),
        make_archived_bar(5, date(2024, 12, 2), 2),
        make_archived_bar(1, date(2024, 12, 2), 3, minutes=1),
        make_archived_bar(2, date(2024, 12, 31), 17),
        *2
        * [
            make_archived_bar(3, date(2024, 12, 31), 4, symbol="NEW"),
            make_archived_bar(4, None, 5),
        ],
    ]
    return make_df(spark, layouts.BAR_ARCHIVE, rows)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=70), min_size=1, max_size=4
    )
)
def test_predecessor_search_matches_linear_scan(histories):
    loads = np.concatenate(histories)
    lengths = list(map(len, histories))
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    actual = np.column_stack(
        replay.find_previous_smaller_or_equal(loads, starts, 3)
    ).tolist()
    for idx, start in enumerate(starts):
        predecessors = [
            prev_idx
            for prev_idx in reversed(range(start, idx))
            if loads[prev_idx] <= loads[idx]
        ]
        assert actual[idx] == [*predecessors, -1, -1, -1][:3]


def test_predecessor_search_scales_to_long_history_loaded_in_reverse():
    loads = np.append(0, np.arange(500_000, 0, -1))
    nearest, second_nearest = replay.find_previous_smaller_or_equal(
        loads, np.zeros_like(loads), 2
    )
    assert (set(nearest[1:]), set(second_nearest)) == ({0}, {-1})


def test_compaction_overwrites_year_partitions(spark, tmp_path, bars, warehouse):
    compacted_table = Table(spark, str(tmp_path), layouts.COMPACT_ARCHIVE)
    for _ in range(2):
        archive.compact_archive(bars, compacted_table, warehouse.rejected_archive_bars)
    assert collect_sorted_tuples(compacted_table.read([2024]), "bar_id", "copies") == [
        (2, 1),
        (3, 1),
        (5, 2),
        (9, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_archive_bars.read(), "bar_id", "reason"
    ) == [(4, "no_date")]


def test_unknown_symbols_are_registered_once_with_defaults(bars, staging):
    inserted_df = archive.register_symbols(bars, staging.companies)
    assert collect_sorted_tuples(
        inserted_df.dropna(subset="ingestion_timestamp"),
        "stock_id",
        "symbol",
        "is_active",
    ) == [
        (1, "AAA", True),
        (2, "NEW", True),
    ]
    assert archive.register_symbols(bars, staging.companies).isEmpty()
