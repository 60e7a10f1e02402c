"""Tests for Table: atomic writes, snapshot isolation, partitioning and column defaults."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from candlehouse import layouts
from candlehouse.sources.table import Table, read_table
from tests.support import make_df, session_settings, collect_sorted_tuples


def facts(spark, *rows):
    columns = ("stock_price_id", "stock_id", "date_id", "close_price")
    return make_df(spark, layouts.FACTS, [dict(zip(columns, row)) for row in rows])


def get_close_prices(df):
    return collect_sorted_tuples(df, "date_id", "close_price")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), layouts.FACTS)
    table.create(facts(spark, (1, 1, 20240101, 1.0), (2, 1, 20250101, 2.0)))
    return table


def test_table_reads_as_empty_before_first_write(spark, tmp_path):
    table = Table(spark, str(tmp_path), layouts.FACTS)
    assert not table.exists()
    assert table.read().dtypes == list(layouts.FACTS.columns.items())
    assert table.read().isEmpty()
    assert table.highest("stock_price_id") == table.last_issued("stock_price_id") == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), layouts.FACTS)


def test_snapshot_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.append(facts(spark, (3, 1, 20250102, 3.0)))
    table.replace(table.read().filter("close_price > 1"))
    assert get_close_prices(snapshot_df) == [(20240101, 1), (20250101, 2)]
    assert get_close_prices(table.read()) == [(20250101, 2), (20250102, 3)]


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, Table.replace_partitions]
)
def test_failed_write_raises_and_leaves_table_unchanged(spark, table, write):
    fail_on_last_row_expr = "if(id = 7, raise_error('disk full'), 1) AS stock_id"
    failing_df = spark.range(8).selectExpr(
        "20250101 + id AS date_id", fail_on_last_row_expr
    )
    with pytest.raises(PySparkException, match="disk full"):
        write(table, failing_df)
    assert get_close_prices(table.read()) == [(20240101, 1), (20250101, 2)]
    table.append(facts(spark, (3, 1, 20250102, 3.0)))
    assert table.read().count() == 3


def test_append_rejects_rows_missing_key_columns(table):
    with pytest.raises(ValueError, match="date_id"):
        table.append(table.read().drop("date_id"))


def test_read_ignores_uncommitted_load(spark, table):
    uncommitted_path = f"{table.path}/load=00000002-replace"
    facts(spark, (9, 9, 20250909, 9.0)).write.parquet(f"{uncommitted_path}/year=2025")
    assert get_close_prices(table.read()) == [(20240101, 1), (20250101, 2)]
    assert table.stale_folders() == [uncommitted_path]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.append(facts(spark, (3, 1, 20250102, 3.0)))
    files_2024 = table.read([2024]).inputFiles()
    table.upsert(facts(spark, (2, 1, 20250101, None), (4, 1, 20250103, 4.0)))
    assert get_close_prices(table.read()) == [
        (20240101, 1),
        (20250101, None),
        (20250102, 3),
        (20250103, 4),
    ]
    assert table.read([2024]).inputFiles() == files_2024


def test_last_issued_id_survives_empty_appends_and_upserts_of_old_rows(spark, table):
    table.append(facts(spark, (70, 1, 20250102, 3.0)))
    table.append(facts(spark))
    table.upsert(facts(spark, (1, 1, 20240101, 5.0)))
    assert table.last_issued("stock_price_id") == table.highest("stock_price_id") == 70


def test_compaction_preserves_rows_and_deletes_no_files(spark, table):
    table.insert_missing(
        facts(
            spark, (8, 1, 20250101, 8.0), (3, 1, 20250102, 3.0), (3, 1, 20250102, 3.0)
        )
    )
    table.compact()
    assert get_close_prices(table.read()) == [
        (20240101, 1),
        (20250101, 2),
        (20250102, 3),
    ]
    assert [Path(path).is_dir() for path in table.stale_folders()] == [
        True,
        False,
        True,
        False,
    ]


def test_read_ignores_empty_appends(spark, table):
    version = table.version()
    files = sorted(table.read().inputFiles())
    for _ in range(3):
        assert table.append(facts(spark)).isEmpty()
    assert (table.version(), sorted(table.read().inputFiles())) == (version, files)
    assert list(table._current_loads()) == ["load=00000001-replace"]
    assert f"{table.path}/load=00000004-append" in table.stale_folders()


def test_committed_load_is_visible_without_load_metadata(spark, table):
    appended_df = facts(spark, (9, 9, 20250909, 9.0)).selectExpr("*", "2025 AS year")
    appended_df.write.partitionBy("year").parquet(f"{table.path}/load=00000002-append")
    assert table.read([2025]).count() == 2


def test_superseded_partitions_are_stale(spark, table):
    for close in (3.0, 4.0):
        table.upsert(facts(spark, (2, 1, 20250101, close)))
    superseded = ["load=00000001-replace/year=2025", "load=00000002-patch/year=2025"]
    assert table.stale_folders() == [f"{table.path}/{folder}" for folder in superseded]


def test_appends_can_be_read_incrementally_until_rows_are_rewritten(spark, table):
    version = table.version()
    assert table.appended_since(version).isEmpty()
    table.append(facts(spark, (3, 1, 20250102, 3.0)))
    assert get_close_prices(table.appended_since(version)) == [(20250102, 3)]
    assert (
        table.appended_since(None)
        is table.appended_since("load=00000001-replace.elsewhere")
        is None
    )
    table.upsert(facts(spark, (1, 1, 20240101, 5.0)))
    assert table.appended_since(version) is None


def test_only_partitions_with_many_lookup_keys_are_read_in_full(
    spark, table, monkeypatch
):
    table.append(
        facts(
            spark, (3, 2, 20240101, 3.0), (4, 2, 20250101, 4.0), (5, 1, 20230101, 5.0)
        )
    )
    lookup_df = facts(
        spark, (0, 1, 20240101, 0.0), (0, 1, 20250101, 0.0), (0, 7, 20250101, 0.0)
    )
    assert get_close_prices(table.read_near(lookup_df)) == [
        (20240101, 1),
        (20250101, 2),
    ]
    monkeypatch.setattr("candlehouse.sources.table._MOST_BROADCAST_HASHES", 2)
    assert get_close_prices(table.read_near(lookup_df)) == [
        (20240101, 1),
        (20250101, 2),
        (20250101, 4),
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, tmp_path):
    companies = Table(spark, str(tmp_path), layouts.COMPANIES)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        defaulted_row = companies.append(spark.sql("SELECT 1 AS stock_id")).first()
    explicit_null_row = companies.append(
        spark.sql("SELECT 2 AS stock_id, NULL AS is_active")
    ).first()
    assert (
        defaulted_row.is_active,
        defaulted_row.name,
        explicit_null_row.is_active,
    ) == (True, None, None)
    assert abs(
        datetime.now(UTC) - defaulted_row.ingestion_timestamp.replace(tzinfo=UTC)
    ) < timedelta(minutes=10)
