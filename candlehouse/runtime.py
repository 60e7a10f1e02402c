"""Spark session setup and runtime helpers: shared scratch space, checkpoints and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session: the original Arrow batch size, followed by the overrides of its running jobs.
_batch_sizes: dict[SparkSession, list[str]] = {}
_batch_sizes_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect results, so any session works."""
    builder = SparkSession.builder.appName("candlehouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. A checkpoint directory is required except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlehouse-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for one job run inside the shared scratch folder."""
    return f"{get_scratch_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_folder(df.sparkSession))
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint`, this gives later joins accurate size statistics."""
    folder = new_run_folder(df.sparkSession, "materialised")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def arrow_batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `size`, such as '1m'. A row over the limit is not split.

    If jobs overlap, the latest override applies to all of them. The original size is restored when the last one exits.
    """
    with _batch_sizes_lock:
        sizes = _batch_sizes.get(spark) or [spark.conf.get(BATCH_BYTES_SETTING)]
        spark.conf.set(BATCH_BYTES_SETTING, size)
        _batch_sizes[spark] = [*sizes, size]
    try:
        yield
    finally:
        with _batch_sizes_lock:
            original_size, *overrides = _batch_sizes.pop(spark)
            overrides.remove(size)
            if overrides:
                _batch_sizes[spark] = [original_size, *overrides]
            spark.conf.set(
                BATCH_BYTES_SETTING, overrides[-1] if overrides else original_size
            )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them before returning or raising."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan to use every core before expensive work, unless it already has enough partitions.

    If that work groups by `keys`, pass them so that it can reuse this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
