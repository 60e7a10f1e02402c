"""Reconcile the measures of a warehouse whose loader did not deduplicate overlapping payloads.

Such a loader includes duplicate bars in its windows, which distorts the moving average and the daily return.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.functions.measures import (
    MOVING_AVERAGE_ROWS,
    daily_return,
    moving_avg,
    with_measures,
)
from candlehouse.operators.dedupe import first_per_key
from candlehouse.operators.ordering import number_rows, apply_blocked_window
from candlehouse.plans.landing import with_warehouse_keys
from candlehouse.plans.series import flatten_series
from candlehouse.runtime import checkpoint, ensure_parallelism

_ROUNDING_TOLERANCE = 1e-9


def enrich_all_copies(
    payloads: DataFrame, companies: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Enrich every entry of every payload, without filtering or deduplicating.

    Windows are partitioned by stock, and all unknown symbols share one partition. Partitions grow without bound
    as payloads arrive, so the windows are computed in blocks.
    """
    entries = checkpoint(flatten_series(ensure_parallelism(payloads)))
    keyed_bars = with_warehouse_keys(
        entries, companies, calendar, copy_id="payload_id"
    ).drop("symbol")
    numbered = number_rows(
        keyed_bars, ["stock_id", "date_text", "payload_id"], "stock_price_id"
    )
    return apply_blocked_window(
        numbered, ["stock_id"], "stock_price_id", MOVING_AVERAGE_ROWS - 1, with_measures
    )


def measure_overlap_distortion(bars_with_duplicates: DataFrame) -> DataFrame:
    """Per known stock, compare the measures of each bar's first `enrich_all_copies` row with deduplicated ones."""
    key = ["stock_id", "trade_date"]
    deduplicated = first_per_key(
        bars_with_duplicates.dropna(subset=key), key, ["payload_id"]
    )
    window = Window.partitionBy("stock_id").orderBy("trade_date")
    expected_measures = {
        "moving_avg": moving_avg(window),
        "daily_return": daily_return(window),
    }
    comparison = deduplicated.withColumns(
        {f"correct_{name}": measure for name, measure in expected_measures.items()}
    )
    metrics = [F.count("*").alias("days")]
    for name in expected_measures:
        error = f"abs({name} - correct_{name})"
        is_wrong = f"{error} > {_ROUNDING_TOLERANCE} OR isnull({name}) != isnull(correct_{name})"
        metrics += [
            F.expr(f"count_if({is_wrong}) AS wrong_{name}_days"),
            F.expr(f"max({error}) AS max_{name}_error"),
        ]
    return comparison.filter("date_id IS NOT NULL").groupBy("stock_id").agg(*metrics)
