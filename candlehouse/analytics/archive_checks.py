"""Reports on the bar archive: data quality, restatements, coverage and symbol skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.checks import bar_quality_checks
from candlehouse.layouts import BAR_KEY, OHLCV_COLUMNS, Layout
from candlehouse.operators.lookup import join_dimension
from candlehouse.plans.archive import DELIVERY_ORDER
from candlehouse.runtime import checkpoint, materialise

COVERAGE_SUMMARIES = Layout(
    "monthly_coverage",
    {
        "year": "string",
        "month": "string",
        "row_count": "bigint",
        "symbols": "binary",
        "symbol_days": "binary",
    },
    ("month",),
)

# HyperLogLog with 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch that tracks m items has a count error below this factor times (total rows / m).
_FREQUENT_ITEMS_ERROR = 4


def bar_quality(archive: DataFrame) -> DataFrame:
    """Count, per symbol, the distinct bars that fail each quality check and those that pass all checks."""
    checks = bar_quality_checks()
    bars = archive.withColumns(checks).select("bar_id", "symbol", *checks).distinct()
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        *(F.count_if(name).alias(name) for name in checks),
        F.count_if(~F.greatest(*checks)).alias("clean"),
    )


def restated_bars(archive: DataFrame) -> DataFrame:
    """Find bars that were redelivered with different values, which a first-write-wins load never corrects."""
    bars = archive.dropna(subset=BAR_KEY)
    # Restatements are rare, so find their keys with a cheap aggregation before sorting any deliveries.
    differs = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in OHLCV_COLUMNS
    )
    restated_keys = materialise(
        bars.groupBy(*BAR_KEY).agg(F.expr(differs).alias("varies")).filter("varies")
    )
    deliveries = (
        join_dimension(bars, restated_keys, BAR_KEY, "bar_id")
        .filter("varies")
        .distinct()
    )
    delivery_order = F.struct(*DELIVERY_ORDER)
    bounds = [
        F.min(delivery_order).alias("first_delivery"),
        F.max(delivery_order).alias("last_delivery"),
    ]
    versions = checkpoint(
        deliveries.groupBy(*BAR_KEY, *OHLCV_COLUMNS).agg(
            F.count("*").alias("copies"), *bounds
        )
    )
    summaries = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min_by("close_price", "first_delivery").alias("first_close"),
        F.max_by("close_price", "last_delivery").alias("last_close"),
        F.min("first_delivery.ingestion_timestamp").alias("first_seen"),
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY symbol, trade_date ORDER BY first_delivery)"
    )
    ranked = versions.selectExpr(
        *BAR_KEY,
        "first_delivery.ingestion_timestamp AS restated_at",
        f"{rank_sql} AS place",
    )
    return summaries.join(ranked.filter("place = 2").drop("place"), list(BAR_KEY))


def monthly_coverage(archive: DataFrame) -> DataFrame:
    """Build a fixed-size, mergeable summary per month: a row count and HLL sketches of symbols and symbol-days."""
    bars = archive.dropna(subset=BAR_KEY)
    summaries = bars.groupBy(F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _HLL_LG_CONFIG_K).alias("symbol_days"),
    )
    period_columns = {
        "year": F.date_format("month_start", "yyyy"),
        "month": F.date_format("month_start", "yyyy-MM"),
    }
    return summaries.withColumns(period_columns).drop("month_start")


def coverage_by_period(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into monthly, yearly and overall estimates without rescanning the archive."""
    aggregates = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(symbols)) AS symbols"),
        F.expr("hll_sketch_estimate(hll_union_agg(symbol_days)) AS symbol_days"),
    ]
    periods = (
        summaries.withColumn("period", F.explode(F.array("month", "year")))
        .groupBy("period")
        .agg(*aggregates)
    )
    return periods.unionByName(summaries.agg(F.lit("all").alias("period"), *aggregates))


def frequent_symbols(
    archive: DataFrame, min_support: float = 0.02, tolerance: float = 0.005
) -> DataFrame:
    """Find symbols whose fraction of all rows is at least `min_support`, in one pass with a fixed-size sketch.

    The count error is at most `tolerance` times the total row count, so the result may include false positives
    up to `2 * tolerance` below `min_support`.
    """
    threshold = min_support - tolerance
    top_k = math.ceil(1 / (threshold - tolerance))
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    summary = archive.filter("symbol IS NOT NULL").selectExpr(
        f"approx_top_k(symbol, {top_k}, {max(max_tracked, top_k)}) AS top",
        "count(*) AS total_rows",
    )
    symbol_counts = summary.selectExpr(
        "inline(top) AS (symbol, estimated_rows)", "total_rows"
    )
    return symbol_counts.filter(
        F.col("estimated_rows") >= threshold * F.col("total_rows")
    )
