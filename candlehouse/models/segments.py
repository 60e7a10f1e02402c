"""Cluster stocks by volatility, liquidity and price level."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.measures import range_pct
from candlehouse.layouts import OHLCV_COLUMNS, Layout
from candlehouse.runtime import checkpoint, run_concurrently
from candlehouse.sources.table import Table

_FEATURES = ("mean_range_pct", "mean_log_volume", "mean_log_close")
_MIN_DAYS = 20
# Spark's default k-means|| initialisation can waste clusters on single outliers; random initialisation rarely does.
_INIT_MODES = ("k-means||", "random")

SEGMENT_CENTRES = Layout(
    "segment_centres",
    {"segment": "int", "stocks": "bigint", **dict.fromkeys(_FEATURES, "double")},
    ("segment",),
)


def segment_stocks(
    facts: DataFrame, output_dir: str, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each stock a `segment` using k-means on standardised features, and write the cluster centres and sizes."""
    valid_facts = facts.filter(
        " AND ".join(f"{name} > 0" for name in OHLCV_COLUMNS)
    ).filter("high_price >= low_price")
    features = valid_facts.groupBy("stock_id").agg(
        F.count("*").alias("days"),
        F.avg(range_pct()).alias("mean_range_pct"),
        F.avg(F.ln("trade_volume")).alias("mean_log_volume"),
        F.avg(F.ln("close_price")).alias("mean_log_close"),
    )
    stocks = checkpoint(features.filter(F.col("days") >= _MIN_DAYS).drop("days"))
    segmented = (
        stocks.withColumn("segment", F.lit(0))
        if stocks.isEmpty()
        else _fit_best_kmeans(stocks, num_segments, seed)
    )
    means = (F.avg(name).alias(name) for name in _FEATURES)
    centres = segmented.groupBy("segment").agg(F.count("*").alias("stocks"), *means)
    Table(facts.sparkSession, output_dir, SEGMENT_CENTRES).replace(centres)
    return segmented


def _fit_best_kmeans(stocks: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Fit a model per initialisation mode and apply the one with the fewest empty clusters, then the lowest cost."""
    # Round first, or scaling would amplify floating-point noise in a constant feature to unit variance.
    vectors = stocks.withColumn(
        "unscaled", array_to_vector(F.array(*(F.round(name, 9) for name in _FEATURES)))
    )
    scaled = (
        StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )

    def fit(run_index: int, init_mode: str) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_segments,
            initMode=init_mode,
            seed=seed + run_index,
            maxIter=50,
            tol=0.02,
        ).fit(scaled)
        return model.summary.clusterSizes.count(0), model.summary.trainingCost, model

    results = run_concurrently(
        stocks.sparkSession, *(partial(fit, *args) for args in enumerate(_INIT_MODES))
    )
    *_, best_model = min(results, key=lambda result: result[:2])
    return best_model.transform(scaled).selectExpr(
        *stocks.columns, "prediction AS segment"
    )
