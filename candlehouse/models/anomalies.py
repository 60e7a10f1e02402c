"""Anomaly detection for price bars: fit per-stock baselines and rank outliers for review before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.checks import bar_quality_checks, first_violated_rule
from candlehouse.layouts import BAR_KEY, OHLCV_COLUMNS, REJECTED_ARCHIVE_BARS, Layout
from candlehouse.operators.lookup import join_dimension
from candlehouse.operators.ordering import number_rows
from candlehouse.plans.archive import DELIVERY_ORDER, get_rows_missing_keys
from candlehouse.runtime import materialise, run_concurrently
from candlehouse.sources.table import Table

# Log-scale bar features, mapped to (SQL expression, minimum spread).
# `price_level` is the distance to the nearer neighbouring close: large for a one-day spike, small for a split.
_FEATURES = {
    "price_level": (
        "least(abs(ln(close_price / close_before)), abs(ln(close_price / close_after)))",
        0.005,
    ),
    "price_change": ("ln(try_divide(close_price, open_price))", 0.005),
    "price_range": ("ln(1 + 100 * ln(try_divide(high_price, low_price)))", 0.1),
    "volume": ("ln(trade_volume)", 0.1),
}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Weight, in days, for shrinking a stock's spread towards the sector median. This stabilizes short histories.
_SECTOR_PRIOR_DAYS = 20

BAR_BASELINES = Layout(
    "normal_bars",
    {
        "symbol": "string",
        **{
            f"{feature}_{stat}": "double"
            for feature in _FEATURES
            for stat in ("centre", "spread")
        },
    },
    ("symbol",),
)


def detect_anomalous_bars(
    archive: DataFrame, companies: DataFrame, folder: str, min_score: float = 6.0
) -> DataFrame:
    """Return a ranked review queue of bars that fail a quality check or score at least `min_score`.

    Every distinct version of a bar is scored, using the `bar_id` of its first delivery. `score` is the largest absolute
    robust z-score of any feature against the symbol's baseline. `reason` names the violated rule, or otherwise that
    feature. Invalid bars rank first, followed by descending score. An unknown symbol has a null `stock_id`.

    The fitted baselines are written to the `normal_bars` table in `folder`. Rows missing a symbol or trade date cannot
    be assigned to a time series and are written to `rejected_archive_bars`.
    """
    spark = archive.sparkSession
    versions, _ = run_concurrently(
        spark,
        lambda: materialise(_get_distinct_versions(archive)),
        lambda: Table(spark, folder, REJECTED_ARCHIVE_BARS).replace(
            get_rows_missing_keys(archive)
        ),
    )
    daily_bars = materialise(_get_daily_bars_with_neighbours(versions, companies))
    baselines = Table(spark, folder, BAR_BASELINES).replace(
        _fit_baselines(_with_features(daily_bars.filter("broken_rule IS NULL")))
    )
    context = daily_bars.select(
        *BAR_KEY, "stock_id", "close_before", "close_after"
    ).join(baselines, "symbol", "left")
    z_scores = (
        F.expr(
            f"struct(abs({feature} - {feature}_centre) / {feature}_spread AS score, '{feature}' AS trait)"
        )
        for feature in _FEATURES
    )
    scored = _with_features(
        join_dimension(versions, context, BAR_KEY, "bar_id")
    ).withColumn("worst", F.greatest(*z_scores))
    anomalies = scored.filter(
        f"broken_rule IS NOT NULL OR worst.score >= {min_score}"
    ).selectExpr(
        "stock_id",
        *BAR_KEY,
        "bar_id",
        *OHLCV_COLUMNS,
        "worst.score AS score",
        "coalesce(broken_rule, worst.trait) AS reason",
        "broken_rule IS NOT NULL AS is_impossible",
    )
    ranked = number_rows(
        materialise(anomalies),
        [F.desc("is_impossible"), F.desc("score"), "bar_id"],
        "review_rank",
    )
    return ranked.select("review_rank", *anomalies.columns)


def _get_distinct_versions(archive: DataFrame) -> DataFrame:
    delivery_order = F.struct(*DELIVERY_ORDER)
    grouped = archive.dropna(subset=BAR_KEY).groupBy(*BAR_KEY, *OHLCV_COLUMNS)
    versions = grouped.agg(
        F.min_by("bar_id", delivery_order).alias("bar_id"),
        F.max(delivery_order).alias("last_delivery"),
    )
    return versions.withColumn("broken_rule", first_violated_rule(bar_quality_checks()))


def _get_daily_bars_with_neighbours(
    versions: DataFrame, companies: DataFrame
) -> DataFrame:
    """Select the latest version per symbol and day, preferring valid ones, and add the previous and next closes."""
    preferred_version = F.max_by(
        F.struct(*OHLCV_COLUMNS, "broken_rule"),
        F.struct(F.isnull("broken_rule"), "last_delivery"),
    )
    daily_bars = versions.groupBy(*BAR_KEY).agg(preferred_version.alias("bar"))
    valid_close_sql = "(if(bar.close_price > 0, bar.close_price, NULL)) IGNORE NULLS"
    window_sql = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    return daily_bars.join(companies, "symbol", "left").selectExpr(
        *BAR_KEY,
        "stock_id",
        "coalesce(upper(trim(sector)), '') AS sector",
        "bar.*",
        f"lag{valid_close_sql} {window_sql} AS close_before",
        f"lead{valid_close_sql} {window_sql} AS close_after",
    )


def _with_features(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {feature: F.expr(expression) for feature, (expression, _) in _FEATURES.items()}
    )


def _fit_baselines(daily_bars: DataFrame) -> DataFrame:
    """Compute each feature's per-stock median and IQR-based spread, which are robust to the outliers being detected."""
    quartiles = daily_bars.groupBy("symbol", "sector").agg(
        F.count("*").alias("days"),
        *(
            F.percentile_approx(feature, [0.25, 0.5, 0.75]).alias(feature)
            for feature in _FEATURES
        ),
    )
    spread_exprs = (
        f"({feature}[2] - {feature}[0]) / {_NORMAL_IQR} AS {feature}_own"
        for feature in _FEATURES
    )
    stock_stats = quartiles.selectExpr("*", *spread_exprs)
    sector_stats = stock_stats.groupBy("sector").agg(
        *(
            F.percentile_approx(f"{feature}_own", 0.5).alias(f"{feature}_typical")
            for feature in _FEATURES
        )
    )

    def shrink_spread(feature: str, min_spread: float) -> Column:
        weighted_avg = f"(days * {feature}_own + {_SECTOR_PRIOR_DAYS} * {feature}_typical) / (days + {_SECTOR_PRIOR_DAYS})"
        return F.expr(f"greatest({weighted_avg}, {min_spread}) AS {feature}_spread")

    return join_dimension(stock_stats, sector_stats, ["sector"], "symbol").select(
        "symbol",
        *(F.expr(f"{feature}[1] AS {feature}_centre") for feature in _FEATURES),
        *(
            shrink_spread(feature, min_spread)
            for feature, (_, min_spread) in _FEATURES.items()
        ),
    )
