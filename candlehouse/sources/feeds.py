"""Captured provider responses: one envelope per request, containing the raw response body."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.layouts import FEED_TABLES
from candlehouse.sources.table import read_table

# Fail fast on malformed envelopes: they indicate a capture error, not a provider error. Bodies can be very large.
ENVELOPE_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
_MICROSECOND_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class Feeds(NamedTuple):
    """The responses of the three feeds: company overviews, listing profiles and daily price series."""

    overview: DataFrame
    listing: DataFrame
    series: DataFrame


def read_feeds(spark: SparkSession, folder: str, file_format: str = "json") -> Feeds:
    """Read each feed's `<feed>_responses` from `folder`, as JSON Lines subfolders or Parquet tables."""
    if file_format == "parquet":
        return Feeds(
            **{
                feed: read_table(spark, folder, layout)
                for feed, layout in FEED_TABLES.items()
            }
        )
    reader = spark.read.format(file_format).options(**ENVELOPE_READ_OPTIONS)
    return Feeds(
        **{
            feed: reader.load(f"{folder}/{layout.name}", schema=layout.schema)
            for feed, layout in FEED_TABLES.items()
        }
    )


def capture_feed(responses: DataFrame, folder: str, feed: str) -> None:
    """Append responses to the feed's JSON Lines subfolder of `folder`, for `read_feeds` to read."""
    writer = responses.write.options(
        timestampNTZFormat=_MICROSECOND_TIMESTAMP, ignoreNullFields=False
    )
    writer.json(f"{folder}/{FEED_TABLES[feed].name}", mode="append")


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, adding a `feed` column with each row's source."""
    labelled_dfs = (
        df.select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
