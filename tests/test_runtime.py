"""Tests for scratch directories and concurrent actions."""

import time
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from candlehouse.runtime import (
    BATCH_BYTES_SETTING,
    CHECKPOINT_SETTING,
    arrow_batches_of,
    new_run_folder,
    get_scratch_folder,
    ensure_parallelism,
    run_concurrently,
)


def test_each_run_gets_unique_folder_under_checkpoint_dir(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_SETTING))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_folder(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    partitioned_df = spark.range(
        100, numPartitions=2 * spark.sparkContext.defaultParallelism
    )
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_arrow_batch_size_is_restored_only_after_last_overlapping_job(spark):
    original_setting = spark.conf.get(BATCH_BYTES_SETTING)
    with ExitStack() as later_job:
        with arrow_batches_of(spark, "1m"):
            later_job.enter_context(arrow_batches_of(spark, "1m"))
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1m"
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_setting
