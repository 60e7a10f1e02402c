"""Date helpers and the warehouse date dimension, keyed by `date_id` in yyyyMMdd format."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_DAY = date(2010, 1, 1)
LAST_DAY = date(2030, 12, 31)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_from_id() -> Column:
    """Convert a valid `date_id` to a date."""
    return F.expr(
        "make_date(int(date_id div 10000), int(date_id div 100 % 100), date_id % 100)"
    )


def day_number() -> Column:
    """Convert a valid `date_id` to days since the Unix epoch, for range windows over calendar days."""
    return F.unix_date(date_from_id())


def in_calendar(date_col: str) -> Column:
    """Check whether `date_col` is within the calendar's date range. Return false for null."""
    return F.expr(
        f"({date_col} BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}') IS TRUE"
    )


def epoch_second(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to whole seconds since the Unix epoch, regardless of the session time zone."""
    return F.expr(f"bigint({timestamp_col} - {_EPOCH})")


def from_epoch_second(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Generate the date dimension for an inclusive range. Names are padded to nine characters, as dashboards expect."""
    days_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days_df.selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS date"
    ).selectExpr(
        "year(date) * 10000 + month(date) * 100 + day(date) AS date_id",
        "date",
        "weekday(date) + 1 AS day_of_week",
        "rpad(date_format(date, 'EEEE'), 9, ' ') AS day_name",
        "day(date) AS day_of_month",
        "month(date) AS month",
        "rpad(date_format(date, 'MMMM'), 9, ' ') AS month_name",
        "quarter(date) AS quarter",
        "year(date) AS year",
        "weekday(date) >= 5 AS is_weekend",
    )


def broadcast_calendar(calendar_df: DataFrame) -> DataFrame:
    """Broadcast a table with at most one row per calendar day, so at most 7,670 rows regardless of data volume."""
    return F.broadcast(calendar_df)
