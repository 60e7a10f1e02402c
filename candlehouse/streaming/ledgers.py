"""Maintain running totals over an append-only ledger, processing only newly appended entries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.sources.table import Table

LEDGER_VERSION = "ledger_version"


def update_totals_from_ledger(
    ledger: Table, totals_table: Table, compute_deltas: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `compute_deltas` to unprocessed ledger entries and add the results to `totals_table` by key.

    The totals are written together with the ledger version they cover, so the update is idempotent under failures
    and redelivery. After the ledger is compacted, the totals are fully recomputed.
    """
    existing_df = totals_table.read()
    current_version = ledger.version()
    (applied_version,) = existing_df.select(LEDGER_VERSION).first() or [None]
    if applied_version == current_version:
        return
    appended_df = ledger.appended_since(applied_version)
    partial_totals_df = (
        compute_deltas(ledger.read())
        if appended_df is None
        else compute_deltas(appended_df).unionByName(existing_df.drop(LEDGER_VERSION))
    )
    sums = (
        F.sum(name).alias(name)
        for name in partial_totals_df.columns
        if name not in totals_table.layout.key
    )
    totals_table.replace(
        partial_totals_df.groupBy(*totals_table.layout.key)
        .agg(*sums)
        .withColumn(LEDGER_VERSION, F.lit(current_version))
    )
