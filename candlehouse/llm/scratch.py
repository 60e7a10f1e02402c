"""Intermediate tables in shared scratch storage. They truncate lineage, so only a lost executor's tasks are rerun."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.runtime import new_run_folder, get_scratch_folder
from candlehouse.sources.files import Folder

StageFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute `df` once into a scratch table that is retained, because a returned DataFrame may depend on it."""
    return _write_and_reload(
        df, new_run_folder(df.sparkSession, "corpus"), *partition_by
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with Folder(spark, get_scratch_folder(spark)).temporary("staging") as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few fixed-width columns if it has at most a million rows."""
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def _write_and_reload(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Its shuffle files are no longer needed, so they are deleted eagerly."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(
            folder, partitionBy=list(partition_by) or None, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)
