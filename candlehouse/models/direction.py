"""Predict the probability that a stock closes above its open from its historical price changes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.measures import is_bullish, price_change_pct
from candlehouse.layouts import FACT_KEY
from candlehouse.models.artifacts import write_metrics, save_and_reload
from candlehouse.operators.histories import stock_history_window
from candlehouse.runtime import checkpoint, run_concurrently

# Keep probabilities away from 0 and 1, even if all training examples have the same label.
_PROBABILITY_EPSILON = 1e-6


def predict_bullish_day(
    facts: DataFrame, first_test_date_id: int, folder: str
) -> DataFrame:
    """Fit a logistic regression on days before `first_test_date_id`, and score the rest from their preceding history.

    If there is no training data, every day gets probability 0.5.
    """
    examples = checkpoint(_build_examples(facts)).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    train_df = examples.filter(F.col("date_id") < first_test_date_id)
    test_df = examples.filter(F.col("date_id") >= first_test_date_id)
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate is None:
        base_rate = 0.5
        scored = test_df.withColumn("probability", F.lit(0.5))
    else:
        classifier = LogisticRegression(regParam=0.01, tol=1e-4, family="binomial")
        model = save_and_reload(Pipeline(stages=[classifier]).fit(train_df), folder)
        bullish_probability = vector_to_array(F.col("probability"))[1]
        scored = model.transform(test_df).withColumn(
            "probability", _clip_probability(bullish_probability)
        )
    write_metrics(
        _compute_metrics(
            scored.withColumn("bullish_share", _clip_probability(F.lit(base_rate)))
        ),
        folder,
    )
    return scored.select(*FACT_KEY, "is_bullish_day", "probability")


def _build_examples(facts: DataFrame) -> DataFrame:
    window = stock_history_window()
    daily_returns = facts.filter("open_price > 0 AND close_price > 0").select(
        *FACT_KEY,
        is_bullish().alias("is_bullish_day"),
        price_change_pct().alias("move"),
    )
    lagged_returns = daily_returns.withColumns(
        {
            "last_move": F.lag("move").over(window),
            "week_move": F.avg("move").over(window.rowsBetween(-5, -1)),
            "usual_move": F.avg(F.abs("move")).over(window.rowsBetween(-20, -1)),
        }
    )
    # tanh keeps price outliers from dominating the fit; 0.1 avoids division by zero for halted stocks.
    features = "array(tanh(last_move / 3), tanh(last_move / (3 * usual_move + 0.1)), tanh(week_move / 3)) AS features"
    return lagged_returns.filter("last_move IS NOT NULL").selectExpr(
        *FACT_KEY,
        "is_bullish_day",
        "double(is_bullish_day) AS label",
        "last_move",
        features,
    )


def _clip_probability(probability: Column) -> Column:
    return F.greatest(
        F.lit(_PROBABILITY_EPSILON),
        F.least(probability, F.lit(1 - _PROBABILITY_EPSILON)),
    )


def _compute_metrics(scored: DataFrame) -> DataFrame:
    """Compute log loss (baseline: the training base rate) and ROC AUC (baseline: ranking by `last_move`)."""
    model_auc, baseline_auc = run_concurrently(
        scored.sparkSession,
        lambda: BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored
        ),
        lambda: BinaryClassificationEvaluator(rawPredictionCol="last_move").evaluate(
            scored
        ),
    )
    metrics = scored.agg(
        F.expr(
            "-avg(ln(if(is_bullish_day, probability, 1 - probability))) AS model_loss"
        ),
        F.expr(
            "-avg(ln(if(is_bullish_day, bullish_share, 1 - bullish_share))) AS baseline_loss"
        ),
        F.lit(model_auc).alias("model_area"),
        F.lit(baseline_auc).alias("baseline_area"),
        F.count("*").alias("examples"),
    )
    unpivot_expr = "stack(2, 'log_loss', model_loss, baseline_loss, 'area_under_roc', model_area, baseline_area)"
    return metrics.selectExpr(
        f"{unpivot_expr} AS (metric, model, baseline)", "examples"
    )
