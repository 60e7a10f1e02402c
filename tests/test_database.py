"""Test the JDBC source and sink against an in-memory database in the Spark session's JVM."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from candlehouse import layouts
from candlehouse.functions.dates import build_calendar
from candlehouse.sources.database import SETTING_PREFIX, Database
from candlehouse.sources.table import Table
from tests.support import (
    make_df,
    make_stock_history,
    session_settings,
    collect_sorted_tuples,
    with_ids,
)


@pytest.fixture
def database():
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        {"pushDownPredicate": "false"},
        connections=4,
    )


def test_replace_preserves_table_definition(spark, database):
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ddl = (
        'CREATE TABLE numbers ("id" BIGINT CONSTRAINT not_thirteen CHECK ("id" <> 13))'
    )
    connection.createStatement().execute(ddl)
    connection.close()
    database.replace("numbers", spark.range(5))
    database.replace("numbers", spark.range(2))
    assert collect_sorted_tuples(database.read(spark, "numbers", "id")) == [(0,), (1,)]
    with pytest.raises(Py4JJavaError, match="NOT_THIRTEEN"):
        database.replace("numbers", spark.range(13, 14))


def test_replace_reruns_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_write = Database._write
    duplicate_batches = [spark.range(2)]

    def write_with_one_retry(self, table, df, mode):
        original_write(self, table, df, mode)
        if duplicate_batches:
            original_write(self, table, duplicate_batches.pop(), "append")

    monkeypatch.setattr(Database, "_write", write_with_one_retry)
    database.replace("numbers", spark.range(3))
    assert collect_sorted_tuples(database.read(spark, "numbers", "id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_partitioned_read_returns_each_row_once(spark, database):
    source_df = spark.range(-50, 50).selectExpr(f"nullif(id, 7) * {2**56} AS id")
    database.replace("numbers", source_df)
    actual_df = database.read(spark, "numbers", "id")
    assert actual_df.rdd.getNumPartitions() == 4
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(source_df)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse with two synthetic companies whose symbols differ only by a trailing space."""
    companies = [
        {"stock_id": 1, "symbol": "Äa "},
        {"stock_id": 2**40, "symbol": "Äa", "name": "\U0001f4c8" * 255},
    ]
    warehouse.calendar.create(build_calendar(spark))
    warehouse.companies.create(make_df(spark, layouts.COMPANIES, companies))
    warehouse.facts.create(
        make_df(
            spark,
            layouts.FACTS,
            with_ids(make_stock_history(1, [1.0, None]), first_id=2**50),
        )
    )
    return warehouse


def test_trial_leaves_configured_database_unchanged(spark, database):
    database.replace("numbers", spark.range(3))
    with session_settings(spark, {f"{SETTING_PREFIX}url": database.url}):
        with Database.for_trial(spark, "numbers", "never_made") as trial_db:
            trial_db.replace("numbers", spark.range(1))
    assert database.read(spark, "numbers", "id").count() == 3
    with pytest.raises(Exception, match="does not exist"):
        trial_db.read(spark, "numbers", "id")


def test_loads_url_and_credentials_from_settings_and_omits_password_from_repr(spark):
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/prices",
        "user": "loader",
        "password": "not-a-real-password",
    }
    with session_settings(
        spark, {SETTING_PREFIX + name: value for name, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert {"url": database.url, **database.properties} == settings
    assert "password" not in repr(database)
