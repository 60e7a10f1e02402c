"""Forecast a stock's intraday price range from its historical ranges."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.measures import range_pct
from candlehouse.layouts import FACT_KEY
from candlehouse.models.artifacts import write_metrics, save_and_reload
from candlehouse.operators.histories import trailing_mean, stock_history_window
from candlehouse.runtime import checkpoint

# About a day, a week, a month and a quarter of trading.
_LOOKBACK_ROWS = (1, 5, 20, 60)


def forecast_daily_range(
    facts: DataFrame, first_test_date_id: int, folder: str
) -> DataFrame:
    """Train on the days before `first_test_date_id`, and forecast each remaining day from its preceding history.

    The model regresses the log range on its trailing means over several lookback windows. The log scale reduces the
    influence of outliers and puts the forecast near the median, which minimises absolute error.
    If there is no training data, the forecast falls back to the previous range.
    """
    examples = checkpoint(_build_examples(facts)).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    train_df = examples.filter(F.col("date_id") < first_test_date_id)
    test_df = examples.filter(F.col("date_id") >= first_test_date_id)
    if train_df.isEmpty():
        scored = test_df.withColumn("forecast_pct", F.col("previous_range_pct"))
    else:
        model = save_and_reload(
            Pipeline(stages=[LinearRegression(regParam=1e-4)]).fit(train_df), folder
        )
        scored = model.transform(test_df).withColumn(
            "forecast_pct", F.expr("expm1(greatest(prediction, 0))")
        )
    metrics = scored.selectExpr(
        "'mean_absolute_error' AS metric",
        "avg(abs(forecast_pct - range_pct)) AS model",
        "avg(abs(previous_range_pct - range_pct)) AS baseline",
        "count(*) AS examples",
    )
    write_metrics(metrics, folder)
    return scored.select(*FACT_KEY, "range_pct", "previous_range_pct", "forecast_pct")


def _build_examples(facts: DataFrame) -> DataFrame:
    window = stock_history_window()
    valid_facts = facts.filter(
        "open_price > 0 AND low_price > 0 AND high_price >= low_price"
    )
    daily_ranges = valid_facts.select(
        *FACT_KEY, range_pct().alias("range_pct")
    ).withColumn("label", F.log1p("range_pct"))
    features = F.array(
        *(trailing_mean(F.col("label"), lookback) for lookback in _LOOKBACK_ROWS)
    )
    examples = daily_ranges.withColumns(
        {"previous_range_pct": F.lag("range_pct").over(window), "features": features}
    )
    return examples.filter("previous_range_pct IS NOT NULL")
